"""Exact top-k inner-product search over a bit-sliced index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class BitSlicedIndex:
    """Integer vectors stored as bitmaps: slice ``b`` of attribute ``d`` holds bit ``b`` of every row.

    Rows are stored in ascending id order, so the first rows of a bitmap have the smallest ids.
    """

    def __init__(self, vectors: np.ndarray):
        self.rows = len(vectors)
        self.low = vectors.min(axis=0, initial=0)
        shifted = (vectors - self.low).astype(np.int64)  # attributes start at 0, so slices are plain bits
        words = -(-self.rows // 64)
        self.slices = []
        for column in shifted.T:
            bits = int(column.max(initial=0)).bit_length()
            planes = np.zeros((bits, words * 64), np.uint8)
            planes[:, :self.rows] = column >> np.arange(bits)[:, None] & 1
            self.slices.append(np.packbits(planes, axis=1, bitorder="little").view(np.uint64))
        self.words = words
        self.all = np.packbits(np.arange(words * 64) < self.rows, bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Bitmaps of ``query . row - base`` from the least significant slice up, and ``base``.

        A slice counts once for each signed binary digit of its weight; a negative digit adds the
        slice's complement, which changes the sum by a constant. Slices of equal power are summed
        with full adders, whose carries join the next power.
        """
        base = int(query @ self.low)
        columns: list[list[np.ndarray]] = [[] for _ in range(64)]
        for weight, planes in zip(query.tolist(), self.slices, strict=True):
            power = 0
            while weight:
                if weight & 1:
                    digit = 2 - (weight & 3)
                    weight -= digit
                    for bit, plane in enumerate(planes, power):
                        columns[bit].append(plane if digit > 0 else ~plane)
                    if digit < 0:
                        base -= (1 << power + len(planes)) - (1 << power)
                weight, power = weight >> 1, power + 1
        total = []
        for k, waiting in enumerate(columns):
            carries = columns[k + 1] if k < 63 else []
            while len(waiting) > 2:
                a, b, c = waiting.pop(), waiting.pop(), waiting.pop()
                half = a ^ b
                waiting.append(half ^ c)
                carries.append((a & b) | (half & c))
            if len(waiting) == 2:
                a, b = waiting
                waiting[:] = [a ^ b]
                carries.append(a & b)
            if not waiting and not any(columns[k + 1:]):
                break
            total.append(waiting[0] if waiting else np.zeros(self.words, np.uint64))
        return total, base

    def top(self, query: np.ndarray, k: int, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the ``k`` largest scores and the scores; ties go to earlier rows.

        From the most significant slice down, rows with the bit set are taken while they fit in
        ``k`` and otherwise become the only candidates left. What remains at the end ties exactly.
        ``without`` is a row to leave out.
        """
        slices, base = self.scores(query)
        ties, sure = self.all.copy(), np.zeros(self.words, np.uint64)
        if without >= 0:
            ties[without // 64] &= ~(np.uint64(1) << np.uint64(without % 64))
        need = k
        for plane in reversed(slices):
            hit = ties & plane
            count = int(np.bitwise_count(hit).sum())
            if count > need:
                ties = hit
            else:
                sure |= hit
                ties &= ~plane
                need -= count
                if not need:
                    break
        chosen = np.r_[self._rows(sure), self._rows(ties)[:need]]
        scores = np.full(len(chosen), base, np.int64)
        word, bit = chosen // 64, (chosen % 64).astype(np.uint64)
        for power, plane in enumerate(slices):
            scores += (plane[word] >> bit & np.uint64(1)).astype(np.int64) << power
        return chosen, scores

    @staticmethod
    def _rows(bitmap: np.ndarray) -> np.ndarray:
        words = np.flatnonzero(bitmap)
        bits = np.unpackbits(bitmap[words].view(np.uint8), bitorder="little").reshape(-1, 64)
        row, bit = np.nonzero(bits)
        return words[row] * 64 + bit


def quantised(vector: Column, scale: float = 64.0) -> Column:
    """``floor(scale * x)`` of each component as integers; NULL for a vector that is NULL or holds
    a NULL, NaN or infinite component. Search is exact while inner products stay below 2**62."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_k_search(vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id",
                 vector_col: str = "embedding", scale: float = 64.0, rows_per_index: int = 65_536) -> DataFrame:
    """The ``k`` rows with the largest integer inner product for every row where ``queries`` holds.

    Returns ``query_id, rank`` (from 1), the found row's ``id_col`` and ``score``; equal scores
    rank by smaller id and a query never finds itself. Vectors that :func:`quantised` makes NULL
    take no part. With fewer than ``k`` other rows all are returned; vectors must have one length,
    and ids be unique. An empty table gives no rows.

    Rows are dealt into blocks of bounded size, one for each task, and every row is sent once. Its
    block comes first in the task and becomes a bit-sliced index; all queries then stream past the
    index, which returns ``k`` rows for each.
    """
    whole = vectors.select(F.col(id_col).cast("long").alias("id"), quantised(F.col(vector_col), scale).alias("v"),
                           F.coalesce(queries, F.lit(False)).alias("is_query")).filter(F.col("v").isNotNull())
    blocks = max(1, -(-vectors.count() // rows_per_index))
    rows = whole.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                        F.lit(False).alias("asks"), "id", "v")
    asked = whole.filter("is_query").select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                                            F.lit(True).alias("asks"), "id", "v")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, index = [], [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            asks = batch["asks"].to_numpy(zero_copy_only=False)
            keys = batch["id"].to_numpy()
            values = batch["v"].flatten().to_numpy().reshape(len(keys), -1)
            ids.append(keys[~asks])
            vectors.append(values[~asks])
            if not asks.any():
                continue
            if index is None:
                ids, index = [np.concatenate(ids)], BitSlicedIndex(np.concatenate(vectors))
                vectors = []
            found = []
            for query, vector in zip(keys[asks], values[asks], strict=True):
                at = int(np.searchsorted(ids[0], query))
                own = at if at < len(ids[0]) and ids[0][at] == query else -1
                best, scores = index.top(vector, k, own)
                found.append((np.full(len(best), query), ids[0][best], scores))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)],
                                             ["query_id", "id", "score"])

    best = (rows.union(asked).repartitionById(blocks, "block").sortWithinPartitions("asks", "id")
            .select("asks", "id", "v").mapInArrow(search, "query_id long, id long, score long"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (best.withColumn("rank", place).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
