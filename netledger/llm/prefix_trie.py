"""The trie of conversation prefixes, built by cutting conversations at half their depth again and again."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ordering import number_within_groups
from ..session import output_path
from .mixing import WORD

_NODE = ["depth", "name_a", "name_b"]


class _Recursion:
    """Running totals along sequences of any length, by recursion on halves of their depth.

    A tree of height ``2h`` is an upper tree of height ``h`` and the forests below it. What a forest
    needs to know of the rows above it is one total for each cut, so both parts go on in parallel and
    the totals are grafted on afterwards. A pass makes two of these cuts at once: four neighbours share a
    task's window, and their total stands for them one level higher. Each level is written to the
    shared folder and has a quarter of the rows, and no task ever holds a whole sequence.
    """

    def __init__(self, folder: str):
        self.folder, self.levels = folder, 0

    def stored(self, df: DataFrame, name: str = "level") -> DataFrame:
        path = f"{self.folder}/{self.levels}-{name}"
        self.levels += 1
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)

    def before(self, rows: DataFrame, values: list[str], longest: int, total=F.sum, join=lambda a, b: a + b) -> DataFrame:
        """Add ``before_<value>``: the total over the rows of the same ``seq`` with a smaller ``at`` (0 to ``longest``)."""
        rows = rows.withColumn("block", F.shiftright("at", 2))
        earlier = (Window.partitionBy("seq", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, -1))
        local = rows.select("*", *[F.coalesce(total(v).over(earlier), F.lit(0)).alias(f"before_{v}") for v in values])
        if longest < 4:
            return local.drop("block")
        upper = self.stored(rows.groupBy("seq", F.col("block").alias("at")).agg(*[total(v).alias(v) for v in values]))
        above = self.before(upper, values, longest >> 2, total, join).select(
            "seq", F.col("at").alias("block"), *[F.col(f"before_{v}").alias(f"above_{v}") for v in values])
        grafted = {f"before_{v}": join(F.col(f"before_{v}"), F.col(f"above_{v}")) for v in values}
        return local.join(above, ["seq", "block"]).withColumns(grafted).drop("block", *[f"above_{v}" for v in values])


def _listed_ids_digest(ends: DataFrame, keys: list[str], recursion: _Recursion) -> DataFrame:
    """``keys, digest``: SHA-256 of each group's ``seq`` values in ascending order, joined by commas.

    Ids are sorted and joined within range partitions first. Only a group that lies across partitions has
    more than one such part; its parts are then streamed through one hash, never held together.
    """
    tasks = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = recursion.stored(
        ends.repartitionByRange(tasks, *keys, "seq").withColumn("part", F.spark_partition_id())
        .groupBy(*keys, "part").agg(F.sort_array(F.collect_list("seq")).alias("ids"))
        .select(*keys, F.col("ids")[0].alias("first"), F.concat_ws(",", F.col("ids").cast("array<string>")).alias("ids")), "ends")
    across = parts.groupBy(*keys).count().filter("count > 1").drop("count")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, found = None, hashlib.sha256()

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(keys, key, strict=True)) | {"digest": found.hexdigest()}], schema)

        schema = pa.schema([*[(k, pa.int64()) for k in keys], ("digest", pa.string())])
        for batch in batches:
            for r in batch.to_pylist():
                here = tuple(r[k] for k in keys)
                if here != key:
                    if key is not None:
                        yield row()
                    key, found = here, hashlib.sha256(r["ids"].encode())
                else:
                    found.update(b"," + r["ids"].encode())
        if key is not None:
            yield row()

    long = (parts.join(across, keys, "left_semi").repartition(*keys).sortWithinPartitions(*keys, "first")
            .mapInArrow(digest, ", ".join(f"{k} long" for k in keys) + ", digest string"))
    return parts.join(across, keys, "left_anti").select(*keys, F.sha2("ids", 256).alias("digest")).union(long)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
                turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for every distinct sequence of first turns that conversations begin with, the empty one included.

    Shows what a cache of shared prefixes saves. Columns: ``conv_id`` (smallest id of the node's members, which
    are all conversations that begin with it), ``depth`` (turns), ``parent_conv_id`` (its parent's; NULL
    for the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in its subtree),
    ``saved_tokens`` (over its subtree: the words of a node's last turn times the members beyond the first) and
    ``ends_sha256`` (digest of the ids of members without further turns, ascending, joined by commas).

    A prefix is named by its length and 128 bits of hashes of its turns, each with its place; equal names
    are taken for equal prefixes. The names of all prefixes, and the totals of all subtrees, come from the
    same recursion on half depths. Every node's figures ride on its smallest member, whose path holds
    all ancestors of the node, so that subtrees are summed along conversations.

    Turns are ordered by ``turn_col``, NULL first, and ties by role and a hash of the text. NULL roles and texts are empty.
    ``conversations`` may list further ids, which may have no turns; they belong to the root. Ids
    must be integers and not NULL. No conversations give no rows.
    """
    recursion = _Recursion(output_path(turns.sparkSession, "prefix-trie"))

    def clean(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(""))

    content = turns.select(F.col(id_col).cast("long").alias("seq"), F.col(turn_col).alias("turn"), clean(role_col).alias("role"),
                           *[F.xxhash64(F.lit(i), clean(role_col), clean(text_col)).alias(f"turn_{i}") for i in (1, 2)],
                           F.regexp_count(clean(text_col), F.lit(WORD)).cast("long").alias("words"))
    numbered = number_within_groups(content, ["seq"], ["turn", "role", "turn_1", "turn_2"], "at", "length")
    placed = recursion.stored(numbered.select(
        "seq", "at", *[F.xxhash64("at", f"turn_{i}").alias(f"name_{c}") for i, c in ((1, "a"), (2, "b"))], "words", "length"))
    zero = [F.lit(0).cast("long").alias(c) for c in ("name_a", "name_b", "words")]
    roots = placed.filter("at = 1").select("seq", F.lit(0).cast("long").alias("at"), *zero, "length")
    if conversations is not None:
        silent = conversations.select(F.col(id_col).cast("long").alias("seq")).distinct().join(placed.filter("at = 1"), "seq", "left_anti")
        roots = roots.union(silent.select("seq", F.lit(0).cast("long"), *zero, F.lit(0).cast("long")))
    rows = placed.union(roots)
    longest = placed.agg(F.max("at")).first()[0] or 0

    named = recursion.before(rows, ["name_a", "name_b"], longest, F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    paths = recursion.stored(named.select(
        "seq", F.col("at").alias("depth"), *[F.col(f"before_name_{c}").bitwiseXOR(F.col(f"name_{c}")).alias(f"name_{c}") for c in "ab"],
        "before_name_a", "before_name_b", "words", (F.col("at") == F.col("length")).alias("ends")), "paths")
    nodes = recursion.stored(paths.groupBy(*_NODE).agg(
        F.min("seq").alias("seq"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"),
        F.max("before_name_a").alias("parent_a"), F.max("before_name_b").alias("parent_b")), "nodes")
    children = recursion.stored(nodes.filter("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("name_a"), F.col("parent_b").alias("name_b"))
        .agg(F.count(F.lit(1)).alias("n_children")), "children")

    own = nodes.join(children, _NODE, "left").select(
        "seq", "depth", F.col("n_children").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    values = ["leaves", "saved"]
    upward = (paths.select("seq", *_NODE).join(own, ["seq", "depth"], "left").fillna(0, values)
              .withColumn("at", F.lit(longest) - F.col("depth")))
    upward = recursion.before(recursion.stored(upward), values, longest)
    totals = upward.groupBy(*_NODE).agg(*[F.sum(F.col(v) + F.col(f"before_{v}")).alias(v) for v in values])
    ends = _listed_ids_digest(paths.filter("ends").select(*_NODE, "seq"), _NODE, recursion)
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("name_a").alias("parent_a"), F.col("name_b").alias("parent_b"),
                           F.col("seq").alias("parent_conv_id"))
    return (nodes.join(parents, ["depth", "parent_a", "parent_b"], "left").join(children, _NODE, "left")
            .join(recursion.stored(totals, "totals"), _NODE).join(ends, _NODE, "left")
            .select(F.col("seq").alias("conv_id"), F.col("depth").cast("long"), "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).alias("n_children"), F.col("leaves").alias("n_leaves"),
                    F.col("saved").alias("saved_tokens"), F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
