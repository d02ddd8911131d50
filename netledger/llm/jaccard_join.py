"""Near duplicates by the Jaccard similarity of word shingles: an exact, size-aware join."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import output_path
from .components import connected_components
from .pieces import slices_by_bytes
from .shingles import mix, shingle_sets

#: Sets of up to this size may be joined by their subsets; beyond it there are too many.
MAX_LIGHT = 24

#: Bytes of text whose shingles one task counts at a time.
CLASS_BYTES = 16 << 20


def least_overlap(a: int, b: int, percent: int) -> int:
    """Smallest intersection that makes sets of sizes ``a`` and ``b`` similar enough."""
    return -(-percent * (a + b) // (100 + percent))


def _dealt(part: np.ndarray, parts: np.ndarray) -> list[np.ndarray]:
    """For each of ``parts`` (ascending) the positions where ``part`` has that value."""
    order = np.argsort(part, kind="stable")
    first, last = (np.searchsorted(part[order], parts, side=side) for side in ("left", "right"))
    return [order[a:b] for a, b in zip(first, last, strict=True)]


def _profiles(docs: DataFrame, words: int, parts: int) -> DataFrame:
    """``id, n, print_a, print_b, shared`` for every row: size of the shingle set, a 128-bit
    fingerprint of it, and how many of its shingles occur in a set that is not equal to it.

    Shingles are dealt to ``parts`` classes of hashes, packed with their documents into one row for
    each class and slice of text, and counted class by class; the counts return to groups of
    documents packed in the same way. Of equal sets in a slice only the first is counted; the others
    have 0 as ``shared``. A shingle that different sets of a slice hold is counted there, and only its
    hash travels on. So a class gets each of its shingles once at most from a slice, however many
    documents hold it.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices_by_bytes(batches, "text", 2 << 20):
            shingles, sizes = shingle_sets(texts, words)
            ids = rows["id"].to_numpy().astype(np.int64)
            full = np.flatnonzero(sizes)
            sums = np.zeros((2, len(texts)), np.uint64)
            if len(full):
                for total, salt in zip(sums, (1, 2), strict=True):
                    total[full] = np.add.reduceat(mix(shingles + np.uint64(salt)), (np.cumsum(sizes) - sizes)[full])
            prints = sums.view(np.int64)
            counted = np.zeros(len(texts), bool)
            counted[full[np.unique(prints[0, full], return_index=True)[1]]] = True
            owner = np.repeat(np.arange(len(texts)), sizes)
            shingles, owner = shingles[counted[owner]], owner[counted[owner]]
            order = np.argsort(shingles, kind="stable")
            ordered = shingles[order]
            first = np.r_[True, ordered[1:] != ordered[:-1]][:len(ordered)]
            alone = first & np.r_[first[1:], True][:len(ordered)]
            known = ordered[first & ~alone]
            here = np.bincount(owner[order[~alone]], minlength=len(texts))
            single = np.sort(order[alone])  # back in the order of documents
            shingles, owner = shingles[single], owner[single]
            own = np.stack([ids, sizes, *prints, here]).astype(np.int64)
            homes = group_of(ids), class_of(shingles), class_of(known)
            chosen = np.unique(np.concatenate(homes))
            columns: list[list] = [[] for _ in range(6)]
            for mine, met, seen in zip(*(_dealt(home, chosen) for home in homes), strict=True):
                docs_here, counts = np.unique(owner[met], return_counts=True)
                for column, value in zip(columns, (
                        own[:, mine], ids[docs_here], prints[0, docs_here], counts.astype(np.uint32),
                        shingles[met].astype(np.uint32), known[seen].astype(np.uint32)), strict=True):
                    column.append(value.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(chosen, pa.int64()), *[pa.array(c, pa.binary()) for c in columns]],
                                             ["part", "own", "ids", "prints", "counts", "shingles", "known"])

    def joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table[name].to_pylist()), kind)

    def side_by_side(table: pa.Table, name: str, height: int) -> np.ndarray:
        return np.concatenate([np.frombuffer(x, np.int64).reshape(height, -1) for x in table[name].to_pylist()], axis=1)

    def count(table: pa.Table) -> pa.Table:
        own, ids = side_by_side(table, "own", 5), joined(table, "ids", np.int64)
        prints, shingles = joined(table, "prints", np.int64), joined(table, "shingles", np.uint32)
        owner = np.repeat(np.arange(len(ids)), joined(table, "counts", np.uint32))
        shared = np.empty(0, np.int64)
        if len(shingles):
            order = np.argsort(shingles, kind="stable")
            starts = np.flatnonzero(np.r_[True, np.diff(shingles[order]) != 0])
            print_of = prints[owner[order]]
            differ = np.maximum.reduceat(print_of, starts) != np.minimum.reduceat(print_of, starts)
            differ |= np.isin(shingles[order[starts]], joined(table, "known", np.uint32))
            shared = owner[order][np.repeat(differ, np.diff(np.r_[starts, len(order)]))]
        n_shared = np.bincount(shared, minlength=len(ids))
        some = np.flatnonzero(n_shared)
        found = np.stack([ids[some], n_shared[some]])
        homes = group_of(own[0]), group_of(found[0])
        chosen = np.unique(np.concatenate(homes))
        packed = [(own[:, mine].tobytes(), found[:, theirs].tobytes())
                  for mine, theirs in zip(*(_dealt(home, chosen) for home in homes), strict=True)]
        return pa.table([pa.array(chosen, pa.int64()), pa.array([p[0] for p in packed], pa.binary()),
                         pa.array([p[1] for p in packed], pa.binary())], ["group", "own", "shared"])

    def class_of(shingles: np.ndarray) -> np.ndarray:
        return ((shingles >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)

    def group_of(ids: np.ndarray) -> np.ndarray:
        return (mix(ids.view(np.uint64)) % np.uint64(parts)).astype(np.int64)

    def total(table: pa.Table) -> pa.Table:
        own, shared = side_by_side(table, "own", 5), side_by_side(table, "shared", 2)
        own = own[:, np.argsort(own[0])]
        sums = np.bincount(np.searchsorted(own[0], shared[0]), shared[1], minlength=own.shape[1]).astype(np.int64)
        return pa.table([*own[:4], own[4] + sums], ["id", "n", "print_a", "print_b", "shared"])

    packed = docs.mapInArrow(deal, "part long, own binary, ids binary, prints binary, counts binary, shingles binary, "
                                   "known binary")
    counted = packed.groupBy("part").applyInArrow(count, "group long, own binary, shared binary")
    return counted.groupBy("group").applyInArrow(total, "id long, n long, print_a long, print_b long, shared long")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """``id, n, shingles`` (array of longs) for every row."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices_by_bytes(batches, "text"):
            shingles, sizes = shingle_sets(texts, words)
            offsets = pa.array(np.r_[0, np.cumsum(sizes)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [rows["id"], pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(shingles.view(np.int64)))],
                ["id", "n", "shingles"])

    return docs.mapInArrow(build, "id long, n long, shingles array<long>")


def subset_keys(n: int, percent: int) -> dict[int, int]:
    """Partner sizes up to :data:`MAX_LIGHT` of a set of ``n`` shingles, and the size of the subset
    that it must share with such a partner."""
    overlaps = {s: least_overlap(n, s, percent) for s in range(1, MAX_LIGHT + 1)}
    return {s: o for s, o in overlaps.items() if o <= min(n, s)}


def _light_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links between small sets, from subsets of the size that two sets of their sizes must share.

    A key is a pair of sizes and a subset; whoever has it is similar to any set of the smaller size
    that has it too. Each key ties its sets to one such set, which connects them all.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for key, n, shingles in zip(*(batch[c].to_pylist() for c in ("id", "n", "shingles")), strict=True):
                values = mix(np.array(shingles, np.int64).view(np.uint64)).tolist()
                total = sum(values)
                for partner, size in subset_keys(n, percent).items():
                    small, large = min(n, partner), max(n, partner)
                    out.extend((key, n, small, large, (total - sum(left) + 2 ** 63) % 2 ** 64 - 2 ** 63)
                               for left in combinations(values, n - size))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)] if out else
                                             [pa.array([], pa.int64())] * 5, ["id", "n", "small", "large", "subset"])

    rows = sets.mapInArrow(keys, "id long, n long, small long, large long, subset long")
    same = ["small", "large", "subset"]
    centres = rows.filter("n = small").groupBy(*same).agg(F.min("id").alias("a"))
    return rows.join(centres, same).filter("id != a").select("a", F.col("id").alias("b"))


def _light_limit(postings: DataFrame, sizes: DataFrame, percent: int) -> int:
    """Largest size for which enumerating subsets costs less than scanning inverted lists."""
    scans = dict(postings.filter(F.col("n") <= MAX_LIGHT).groupBy("n").agg(F.sum("lists")).collect())
    rows = dict(sizes.filter(F.col("n") <= MAX_LIGHT).groupBy("n").count().collect())
    best, limit, balance = 0, 0, 0
    for n in range(1, MAX_LIGHT + 1):
        subsets = sum(comb(n, size) for size in subset_keys(n, percent).values())
        balance += subsets * rows.get(n, 0) - scans.get(n, 0)
        if balance <= best:
            best, limit = balance, n
    return limit


def _heavy_links(lists: DataFrame, sets: DataFrame, percent: int, light: int, folder: str) -> DataFrame:
    """Links found in inverted lists between sets of which one at least is large.

    In every round each list chooses some of its sets as centres and compares the others with them.
    ``label`` is the exact component of a set by all links found so far. Sets of one component are not
    compared again, and a centre, once compared with its whole list, leaves it. Lists of near copies so
    end after a round or two, without pairing all their members; any other list ends when all its sets
    have been centres. The result ties every set that lost its label to the component that took it.

    ``room`` is the number of shingles from the list's own one to the end of a set's order. Two sets
    share no more than that if this is their first common shingle, and most pairs that are not
    similar fail this test without their sets being read. ``before`` is the shingle ahead of it in
    that order: two sets that agree there too met in an earlier list and are not paired again.
    """
    spark = lists.sparkSession
    links, step, centres = [], 0, 1
    lists = lists.select("shingle", "id", "n", "room", "before", F.col("id").alias("label"))
    while True:
        spread = F.pmod(F.xxhash64("id", F.lit(step)), F.lit(centres))
        chosen = (lists.groupBy("shingle", spread.alias("_s"))
                  .agg(F.min(F.struct(F.xxhash64("id"), "id", "n", "room", "before", "label")).alias("c"))
                  .select("shingle", *[F.col(f"c.{c}").alias(f"a_{c}") for c in ("id", "n", "room", "before", "label")]))
        enough = (100 + percent) * F.least("room", "a_room") >= percent * (F.col("n") + F.col("a_n"))
        first_met = F.coalesce(F.col("before") != F.col("a_before"), F.lit(True))
        pairs = (lists.join(chosen, "shingle")
                 .filter((F.col("label") != F.col("a_label")) & first_met & enough & (F.greatest("n", "a_n") > light))
                 .select(F.struct("id", "label").alias("x"),
                         F.struct(F.col("a_id").alias("id"), F.col("a_label").alias("label")).alias("y"))
                 .select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct()
                 .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"), F.col("x.label").alias("a_label"),
                         F.col("y.label").alias("b_label")))
        left = sets.select(F.col("id").alias("a"), F.col("n").alias("a_n"), F.col("shingles").alias("a_set"))
        right = sets.select(F.col("id").alias("b"), F.col("n").alias("b_n"), F.col("shingles").alias("b_set"))
        both = F.size(F.array_intersect("a_set", "b_set"))
        alike = (pairs.join(left, "a").join(right, "b").withColumn("both", both)
                 .filter(100 * F.col("both") >= percent * (F.col("a_n") + F.col("b_n") - F.col("both"))))
        merged = connected_components(alike.select(F.col("a_label").alias("a"), F.col("b_label").alias("b")))
        links.append(merged.filter("node != component").select(F.col("node").alias("a"), F.col("component").alias("b")))
        rest = (lists.join(chosen.select("shingle", F.col("a_id").alias("id")), ["shingle", "id"], "left_anti")
                .join(merged.withColumnRenamed("node", "label"), "label", "left")
                .withColumn("label", F.coalesce("component", "label")).drop("component"))
        # A centre that left has met everyone, so what remains matters only between labels.
        open_lists = (rest.groupBy("shingle").agg(F.min("label").alias("x"), F.max("label").alias("y"), F.max("n").alias("n"))
                      .filter((F.col("x") != F.col("y")) & (F.col("n") > light)))
        rest.join(open_lists.select("shingle"), "shingle", "left_semi").write.parquet(f"{folder}/lists-{step}")
        lists = spark.read.parquet(f"{folder}/lists-{step}")
        if lists.isEmpty():
            break
        step, centres = step + 1, centres * 8
    out = links[0]
    for more in links[1:]:
        out = out.union(more)
    return out


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """``id_col, n_shingles, component_id`` for every row.

    Two documents link when the Jaccard similarity of their sets of ``words``-word shingles is at
    least ``percent`` / 100, and ``component_id`` is the smallest id reachable by links. The result is
    exact up to 64-bit hashes of shingles.

    1. Documents with equal sets are one class, represented by its smallest id.
    2. A set can only link to a different one if ``percent`` of its shingles occur in different sets.
       Few documents pass, and only their sets go on.
    3. Small sets meet through shared subsets, large ones through the inverted lists of their rarest
       shingles; which sets are small is decided by comparing both costs.

    A NULL or empty text, or one of white space only, has no shingles and links with nothing. Ids
    must be unique integers and not NULL; an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = output_path(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def needed(n: str) -> Column:
        return F.ceil(F.col(n) * percent / 100)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // CLASS_BYTES))
    profiles = stored(_profiles(texts, words, parts), "profiles")
    same = ["n", "print_a", "print_b"]
    classes = profiles.filter("n > 0").groupBy(*same).agg(F.min("id").alias("class"), F.max("shared").alias("shared"))
    open_classes = classes.filter(F.col("shared") >= needed("n")).select(F.col("class").alias("id"))
    sets = stored(_sets(texts.join(open_classes, "id", "left_semi"), words), "sets")

    postings = sets.select("id", "n", F.explode("shingles").alias("shingle"))
    frequent = postings.groupBy("shingle").agg(F.count(F.lit(1)).alias("lists")).filter("lists > 1")
    # Shingles that no other set has come first in a set's order, then the rarest of the others.
    common = postings.join(frequent, "shingle")
    place = Window.partitionBy("id").orderBy("lists", "shingle")
    rarest = (common.withColumn("_place", F.row_number().over(place))
              .withColumn("before", F.lag("shingle").over(place))
              .withColumn("_common", F.count(F.lit(1)).over(Window.partitionBy("id")))
              .withColumn("room", F.col("_common") - F.col("_place") + 1)
              .filter(F.col("room") >= needed("n")).select("shingle", "id", "n", "room", "before", "lists"))
    lists = stored(rarest, "lists")
    light = _light_limit(lists, sets.select("n"), percent)
    links = _heavy_links(lists, sets, percent, light, folder).union(
        _light_links(sets.filter(F.col("n") <= light), percent))
    found = connected_components(links)
    members = profiles.join(classes.select(*same, "class"), same, "left").join(
        found.withColumnRenamed("node", "class"), "class", "left")
    return members.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                          F.coalesce("component", "class", "id").alias("component_id"))
