"""Byte-level BPE encoding and decoding in numpy, from a file of token ranks."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pieces import SpacedEncoder, byte_bpe_pattern, read_ranks, slices_by_bytes, tokenizer_file

_NONE = np.int64(1 << 40)
#: Widths of the padded matrices; longer pieces are merged one by one with a heap.
_WIDTHS = (4, 8, 12, 16, 24, 32, 48, 64, 128, 512)


class PairTable:
    """Merged token of a pair of tokens, by open addressing in numpy arrays."""

    def __init__(self, pairs: dict[int, int], bits: int = 21):
        self.mask = np.int64((1 << bits) - 1)
        self.keys = np.full(1 << bits, -1, np.int64)
        self.ranks = np.full(1 << bits, _NONE, np.int64)
        keys = np.fromiter(pairs.keys(), np.int64, len(pairs))
        ranks = np.fromiter(pairs.values(), np.int64, len(pairs))
        self.probes = 0
        while len(keys):
            slot = self._slot(keys, self.probes)
            free = np.flatnonzero(self.keys[slot] == -1)
            first = free[np.unique(slot[free], return_index=True)[1]]
            self.keys[slot[first]], self.ranks[slot[first]] = keys[first], ranks[first]
            left = np.ones(len(keys), bool)
            left[first] = False
            keys, ranks = keys[left], ranks[left]
            self.probes += 1

    def _slot(self, keys: np.ndarray, probe: int) -> np.ndarray:
        return ((keys * np.int64(0x9E3779B1) >> np.int64(15)) + probe) & self.mask

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; a large number where the pair does not merge or holds padding (-1)."""
        keys = np.where((left < 0) | (right < 0), np.int64(-2), (left << np.int64(20)) | right)
        out = np.full(keys.shape, _NONE, np.int64)
        for probe in range(self.probes):
            slot = self._slot(keys, probe)
            hit = self.keys[slot] == keys
            out[hit] = self.ranks[slot[hit]]
        return out


class ByteBPE:
    """Encoder and decoder for one rank file (a line per token: base64 bytes and rank)."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        tokens = [b""] * (max(self.ranks.values()) + 1)
        pairs = {}
        for token, rank in self.ranks.items():
            tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 20 | right] = rank
        self.pair_rank = PairTable(pairs)
        self.pairs = pairs
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.encode_texts = SpacedEncoder(self._encode_strings)

    def _encode_strings(self, strings: list[str]) -> list[bytes]:
        """Ids of each string, after the split pattern, as little-endian unsigned 32-bit integers."""
        split = [[w.encode() for w in byte_bpe_pattern().findall(s)] for s in strings]
        ids = self.encode_pieces(list(set().union(*split)))
        return [b"".join(map(ids.__getitem__, words)) for words in split]

    def encode_pieces(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Ids of each piece: a piece that is itself a token has one, others are merged by rank."""
        out, by_width = {}, {}
        for piece in pieces:
            rank = self.ranks.get(piece)
            if rank is not None:
                out[piece] = rank.to_bytes(4, "little")
            elif len(piece) > _WIDTHS[-1]:
                out[piece] = self._merge_long(piece)
            else:
                by_width.setdefault(next(w for w in _WIDTHS if len(piece) <= w), []).append(piece)
        for width, rows in by_width.items():
            step = max(1, (1 << 20) // width)
            for i in range(0, len(rows), step):
                out.update(zip(rows[i:i + step], self._merge_rows(rows[i:i + step], width), strict=True))
        return out

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Merge all rows of a padded matrix: each round, every row joins its leftmost pair of
        smallest rank; rows without a pair left are taken out and the others close the gap."""
        padded = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        lengths = np.array([len(p) for p in pieces])
        ids = np.where(np.arange(width) < lengths[:, None], self.byte_ids[padded], -1)
        rank = self.pair_rank(ids[:, :-1], ids[:, 1:])
        rows, out = np.arange(len(pieces)), [b""] * len(pieces)
        while len(rows):
            at = rank.argmin(axis=1) if rank.shape[1] else np.zeros(len(rows), np.int64)
            best = rank[np.arange(len(rows)), at] if rank.shape[1] else np.full(len(rows), _NONE)
            for r in np.flatnonzero(best == _NONE):
                out[rows[r]] = ids[r][ids[r] >= 0].astype("<u4").tobytes()
            live = best < _NONE
            rows, ids, rank, at, best = rows[live], ids[live], rank[live], at[live], best[live]
            if not len(rows):
                break
            n, cols = np.arange(len(rows)), ids.shape[1]
            ids[n, at] = best
            ids = ids[np.arange(cols) != at[:, None] + 1].reshape(len(rows), cols - 1)
            rank = rank[np.arange(cols - 1) != at[:, None]].reshape(len(rows), cols - 2)
            for left in (at - 1, at):
                ok = np.flatnonzero((left >= 0) & (left < cols - 2))
                rank[ok, left[ok]] = self.pair_rank(ids[ok, left[ok]], ids[ok, left[ok] + 1])
        return out

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one very long piece, in n log n steps."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(self.pairs[k], i, k) for i in range(len(ids) - 1) if (k := ids[i] << 20 | ids[i + 1]) in self.pairs]
        heapq.heapify(heap)
        while heap:
            rank, i, key = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= len(ids) or ids[i] << 20 | ids[j] != key:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < len(ids):
                    new = ids[left] << 20 | ids[after[left]]
                    if new in self.pairs:
                        heapq.heappush(heap, (self.pairs[new], left, new))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        """The bytes that encoded ids stand for."""
        out = []
        for i in range(0, len(ids), 1 << 20):
            part = np.frombuffer(ids[i:i + (1 << 20)], "<u4")
            size = self.sizes[part]
            shift = self.starts[part] - (np.cumsum(size) - size)
            out.append(self.bytes[np.repeat(shift, size) + np.arange(size.sum())].tobytes())
        return b"".join(out)


@lru_cache(maxsize=2)
def load_byte_bpe(path: str) -> ByteBPE:
    """The encoder of a rank file, built once per Python worker."""
    return ByteBPE(path)


def encode_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     ranks: str | None = None, decode: bool = False) -> DataFrame:
    """``id_col, ids`` (binary: little-endian unsigned 32-bit token ids) for every row, and ``decoded``
    (the bytes that these ids stand for) if ``decode``.

    Distinct words are merged together in length-bucketed numpy matrices. A NULL or empty text
    has no ids; special strings are ordinary text; repeated rows give repeated results.
    """
    path = ranks or tokenizer_file("byte_bpe_50k.tiktoken")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_byte_bpe(path)
        for rows, texts in slices_by_bytes(batches, "text", 1 << 20):
            ids = bpe.encode_texts(texts)
            columns = [rows["id"], pa.array(ids, pa.binary())]
            if decode:
                columns.append(pa.array(map(bpe.decode, ids), pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["id", "ids", "decoded"][:len(columns)])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    more = ", decoded binary" * decode
    return rows.mapInArrow(encode, f"id {id_type}, ids binary{more}").withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, id_col: str = "doc_id", ids_col: str = "ids",
                     ranks: str | None = None) -> DataFrame:
    """``id_col, ids, decoded`` (binary: the bytes the ids stand for); NULL ids decode to nothing."""
    path = ranks or tokenizer_file("byte_bpe_50k.tiktoken")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_byte_bpe(path)
        for batch in batches:
            ids = [i or b"" for i in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.binary())],
                ["id", "ids", "decoded"])

    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"id {id_type}, ids binary, decoded binary").withColumnRenamed("id", id_col)
