"""Sharding documents by descending a weighted hash tree of regions, racks and shards."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Node:
    """A region, rack or shard. ``name`` enters its hash draws; a shard has a number and a weight."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def even_tree(shards: int, per_rack: int = 4, racks_per_region: int = 3) -> Node:
    """Shards 0 to ``shards - 1`` of equal weight, in racks and regions filled in order."""
    leaves = [Node(f"shard{i}", shard=i) for i in range(shards)]
    racks = [Node(f"rack{i // per_rack}", tuple(leaves[i:i + per_rack])) for i in range(0, shards, per_rack)]
    regions = [Node(f"region{i // racks_per_region}", tuple(racks[i:i + racks_per_region]))
               for i in range(0, len(racks), racks_per_region)]
    return Node("root", tuple(regions))


def with_new_region(tree: Node, shard: int, weight: float = 1.0) -> Node:
    """The tree with one more shard in a region of its own.

    No other subtree changes its weight, so rows move into the new shard only. A shard added
    inside a region would also move rows between that region's racks.
    """
    leaf = Node(f"shard{shard}", shard=shard, own_weight=weight)
    return Node(tree.name, (*tree.children, Node(f"region-of-shard{shard}", (Node(f"rack-of-shard{shard}", (leaf,)),))))


def grown_tree(shards: int, first: int = 24) -> Node:
    """The tree of ``shards`` shards in a store laid out for ``first``: each later one is a region of its own.

    From ``first`` shards on, one shard more takes rows from the others and moves none between them.
    """
    tree = even_tree(min(shards, first))
    for shard in range(first, shards):
        tree = with_new_region(tree, shard)
    return tree


def _winner(key: Column, nodes: list[tuple[int, Node]]) -> Column:
    """Number of the node with the smallest draw ``-ln(u) / weight``, ``u`` hashed from key and name."""
    draws = []
    for number, node in nodes:
        hashed = F.xxhash64(key, F.lit(node.name)).bitwiseAND(F.lit((1 << 52) - 1))
        draw = -F.log((hashed.cast("double") + 0.5) / float(1 << 52)) / F.lit(float(node.weight))
        draws.append(F.struct(draw.alias("draw"), F.lit(number).alias("node")))
    return F.array_min(F.array(*draws))["node"]


def with_shard(df: DataFrame, tree: Node, id_col: str = "doc_id", out: str = "shard") -> DataFrame:
    """Add the shard of each id: descend from the root, at each level to the winning child.

    A child wins in proportion to its weight, and when a weight changes, keys move to or from
    that child's subtree only.
    """
    level = [tree]
    df = df.withColumn("_node", F.lit(0))
    while level[0].children:
        below, choice = [], None
        for number, node in enumerate(level):
            winner = _winner(F.col(id_col), list(enumerate(node.children, len(below))))
            here = F.col("_node") == number
            choice = F.when(here, winner) if choice is None else choice.when(here, winner)
            below.extend(node.children)
        df, level = df.withColumn("_node", choice), below
    numbers = F.array(*[F.lit(n.shard) for n in level])
    return df.withColumn(out, F.get(numbers, F.col("_node"))).drop("_node")


def shard_documents(docs: DataFrame, tree: Node, grown: Node | None = None, id_col: str = "doc_id",
                    text_col: str = "text", rows_per_run: int = 200_000) -> DataFrame:
    """``id_col, size, text_crc32, shard, slot`` (and ``grown_shard``) for every row.

    ``size`` is the text's UTF-8 bytes plus 8 for the id. ``slot`` numbers a shard's rows from 0
    without gaps: ids fall into hashed runs of about ``rows_per_run`` rows, runs are counted in one
    small aggregate, and each run is numbered in a task of its own, so no task holds a shard.

    Only the id and the tree decide the shard, so copies of a text spread over the shards. A
    NULL text is an empty one; a NULL id is a key like any other; repeated rows get slots each.
    """
    total = docs.select(id_col).count()
    runs = max(16, -(-total // rows_per_run))
    key = F.col(id_col)

    def placed(df: DataFrame) -> DataFrame:
        return with_shard(df, tree, id_col).withColumn(
            "_run", F.pmod(F.xxhash64(key, F.lit("run")), F.lit(runs)))

    counts = placed(docs.select(id_col)).groupBy("shard", "_run").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("shard", "_run", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = placed(docs.select(id_col, (F.octet_length(text) + 8).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32")))
    in_run = Window.partitionBy("shard", "_run").orderBy(id_col, "text_crc32")
    # firsts has at most shards * runs rows, a few bytes for every rows_per_run documents.
    numbered = (rows.withColumn("_place", F.row_number().over(in_run))
                .join(F.broadcast(firsts), ["shard", "_run"])
                .withColumn("slot", (F.col("_first") + F.col("_place") - 1).cast("long")))
    out = numbered.select(id_col, "size", "text_crc32", "shard", "slot")
    return with_shard(out, grown, id_col, "grown_shard") if grown else out
