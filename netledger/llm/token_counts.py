"""Token counts of whole texts, without keeping any token ids."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pieces import PieceCache, in_batches, load_tokenizer, slices_by_bytes, tokenizer_file


@lru_cache(maxsize=4)
def _lengths(path: str) -> PieceCache:
    tokenizer = load_tokenizer(path)

    def encode(words: list[bytes]) -> list[int]:
        return [len(e) for batch in in_batches(words)
                for e in tokenizer.encode_batch_fast([w.decode() for w in batch], add_special_tokens=False)]

    return PieceCache(encode)


def token_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer: str | None = None) -> DataFrame:
    """``id_col, n_bytes, n_tokens`` for every row, by a tokenizer that drops white space.

    Batch encoding runs inside an Arrow function and only lengths leave it. Texts are split at
    ASCII white space, which no token of such a tokenizer crosses; the distinct words of a slice
    are encoded in batches balanced by bytes, and a text's count is the sum over its words.
    Special strings inside a text count as the tokenizer's own default has it.

    A NULL or empty text has 0 bytes and 0 tokens. Repeated rows give repeated results, an empty
    table an empty one, and a text of any length is counted in full.
    """
    path = tokenizer or tokenizer_file("word_bpe_49k.json")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _lengths(path)
        for rows, texts in slices_by_bytes(batches, "text"):
            raw = [t.encode() for t in texts]
            words = [r.split() for r in raw]
            length_of = lengths.learn(set().union(*words)).__getitem__
            yield pa.RecordBatch.from_arrays(
                [rows["id"], pa.array(map(len, raw), pa.int64()),
                 pa.array((sum(map(length_of, w)) for w in words), pa.int64())],
                ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", id_col)
