"""Packing documents into fixed-length training sequences by vector best fit."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pieces import BYTE_BPE_PATTERN, read_ranks, slices_by_bytes, tokenizer_file


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds: tokens, documents, and attention cost (sum of squared lengths).

    ``weights`` say how much an unused share of each capacity counts when a sequence is chosen.
    ``block_pieces`` pieces are packed together; it bounds the memory of a task.
    """

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024
    weights: tuple[float, float, float] = (1.0, 0.02, 0.02)
    block_pieces: int = 8192

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention], np.float64)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> np.ndarray:
    """Bin of each piece. Longest pieces first, each goes to the open bin that keeps the smallest
    weighted norm of unused capacity among those it fits under every limit, else to a new bin.
    """
    limits = capacity.limits()
    weights = np.array(capacity.weights) / limits ** 2
    left = np.empty((3, len(lengths)))
    number = np.arange(len(lengths))
    bins, used, opened = np.empty(len(lengths), np.int64), 0, 0
    shortest = lengths.min(initial=capacity.tokens)
    for turn, item in enumerate(np.argsort(-lengths, kind="stable")):
        if turn % 512 == 511:  # full bins take no further piece
            room = np.flatnonzero((left[0, :used] >= shortest) & (left[1, :used] >= 1))
            left[:, :len(room)], number[:len(room)], used = left[:, room], number[room], len(room)
        need = np.array([lengths[item], 1.0, float(lengths[item]) ** 2])
        rest = left[:, :used] - need[:, None]
        norm = np.where(rest.min(axis=0) >= 0, weights @ (rest * rest), np.inf) if used else np.array([np.inf])
        best = int(norm.argmin())
        if norm[best] == np.inf:
            best, used = used, used + 1
            left[:, best], number[best], opened = limits, opened, opened + 1
        left[:, best] -= need
        bins[item] = number[best]
    return bins


@lru_cache(maxsize=2)
def _encoder(ranks: str, special: tuple[tuple[str, int], ...]) -> Callable[[str], bytes]:
    """Encoder of a rank file: whole texts to little-endian unsigned 32-bit ids. It keeps nothing of the texts."""
    import tiktoken

    known = read_ranks(ranks)
    full, quick = (tiktoken.Encoding("packing", pat_str=pattern, mergeable_ranks=known, special_tokens=dict(special))
                   for pattern in (BYTE_BPE_PATTERN, BYTE_BPE_PATTERN.replace(r"|\s+(?!\S)", "")))

    def encode(text: str) -> bytes:
        # The look-ahead only matters in runs of white space, and matching is faster without it.
        single = len(" ".join(text.split())) == len(text)
        return (quick if single else full).encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    return encode


def _cut(ids: bytes, size: int) -> Iterator[tuple[int, bytes]]:
    """Pieces of at most ``size`` ids with their starts; only the first may be shorter."""
    start, total = 0, len(ids) // 4
    end = total % size or min(size, total)
    while start < total:
        yield start, ids[4 * start:4 * end]
        start, end = end, end + size


def _in_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of all batches in their order, ``size`` at a time; the last block may be smaller."""
    held, rows = [], 0
    for batch in batches:
        while batch.num_rows:
            held.append(batch.slice(0, size - rows))
            batch = batch.slice(held[-1].num_rows)
            rows += held[-1].num_rows
            if rows == size:
                block, held, rows = pa.Table.from_batches(held).combine_chunks(), [], 0
                yield block
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   ranks: str | None = None, special: tuple[tuple[str, int], ...] = (("<|endoftext|>", 50256),),
                   end_id: int = 2, capacity: Capacity = Capacity(), keep_ids: bool = False) -> DataFrame:
    """Place every document in sequences of at most ``capacity.tokens`` tokens, one row per piece.

    A document is its token ids and ``end_id``; only documents over the limit are cut. ``ranks`` is a
    byte-level BPE rank file; strings of ``special`` stand for their ids. Columns:
    ``id_col``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length``,
    ``ids_crc32``, ``sequence_id``, ``offset`` (place in the sequence), and ``ids`` (little-endian
    unsigned 32-bit) if ``keep_ids``.

    Texts are encoded where they are read. Their pieces, a few numbers each (and the ids if
    ``keep_ids``), are then dealt by hash, so that every block mixes long and short ones however the
    table is ordered. No task holds more than a block; each block may leave its last sequence part
    empty. The texts' sizes, read first, only decide the number of tasks. A NULL or empty text is
    a document of one token, ``end_id``. Repeated rows are packed once each; an empty table gives
    no rows.
    """
    path = ranks or tokenizer_file("byte_bpe_50k.tiktoken")
    end_bytes = end_id.to_bytes(4, "little")
    names = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(path, special)
        for rows, texts in slices_by_bytes(batches, "text"):
            pieces = []
            for key, text in zip(rows["id"].to_pylist(), texts, strict=True):
                for piece, (start, part) in enumerate(_cut(encode(text) + end_bytes, capacity.tokens)):
                    row = (key, piece, start, len(part) // 4, zlib.crc32(part))
                    pieces.append((*row, part) if keep_ids else row)
            columns = zip(zip(*pieces, strict=True), [rows["id"].type, *types], strict=False)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 36
        for block in _in_blocks(batches, capacity.block_pieces):
            lengths = block["length"].to_numpy()
            bins = best_fit(lengths, capacity)
            order = np.argsort(bins, kind="stable")
            before = np.cumsum(lengths[order]) - lengths[order]
            opens = np.r_[True, bins[order][1:] != bins[order][:-1]]
            offsets = np.empty(len(bins), np.int64)
            offsets[order] = before - np.maximum.accumulate(np.where(opens, before, 0))
            placed = (block.add_column(5, "sequence_id", pa.array(bins + sequence))
                      .add_column(6, "offset", pa.array(offsets)))
            sequence += int(bins.max()) + 1
            yield from placed.to_batches(max_chunksize=1024)  # with their ids, a whole block is a large batch

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    numbers = f"id {rows.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    ids = ", ids binary" * keep_ids
    # A token has about four bytes of text.
    pieces = 1 + F.floor(F.coalesce(F.octet_length("text"), F.lit(0)) / (4 * capacity.tokens))
    blocks = 1 + (rows.agg(F.sum(pieces)).first()[0] or 0) // capacity.block_pieces
    dealt = (rows.mapInArrow(cut, numbers + ids).repartition(blocks, "id", "piece")
             .sortWithinPartitions(F.xxhash64("id", "piece"), "ids_crc32"))
    return (dealt.mapInArrow(pack, f"{numbers}, sequence_id long, offset long{ids}")
            .withColumnRenamed("id", id_col))
