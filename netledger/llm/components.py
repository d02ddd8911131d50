"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import output_path


def _star(edges: DataFrame, upward: bool) -> DataFrame:
    """Tie neighbours of every node to the smallest node among them and itself.

    ``upward`` moves each node's larger neighbours, otherwise its smaller ones and the node itself.
    The minimum is aggregated before the shuffle and joined back, so a hub's neighbours never
    meet in one task.
    """
    if upward:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = both.join(least, "a").filter(F.col("b") > F.col("a")).select("b", "m")
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        joined = edges.join(least, "a")
        moved = joined.filter(F.col("b") != F.col("m")).select("b", "m").union(least.select("a", "m"))
    return moved.toDF("a", "b").filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` (the smallest node reachable) for every node with an edge ``a, b``.

    Alternates the two star steps until the edges no longer change, a number of times that grows
    with the logarithm of the graph. Every pass is written to the shared output folder. Loops and
    repeated edges change nothing; no edges give no rows.
    """
    spark = edges.sparkSession
    folder, seen, step = output_path(spark, "components"), None, 0
    # Each edge runs from the larger node a to the smaller node b.
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        edges.write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        state = edges.select(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen, step = state, step + 1
        edges = _star(_star(edges, upward=True), upward=False)
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
