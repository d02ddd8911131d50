"""Equal-width contiguous shards of the IPv4 address space.

With ``span = 2^32 div n``, ``shard(a) = min(n - 1, (a - 1) div span)``: shard 0 is
``[0, span]``, shard k is ``[k*span + 1, (k+1)*span]`` and the last shard ends at 2^32 - 1.
Ranges are split into one fragment per shard they touch, clipped to the shard, so a sharded
range join finds each (point, range) pair in exactly one shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ipv4 import shard_first, shard_last, shard_of


def shard_by_address(df: DataFrame, address: str, shards: int, shard_col: str = "shard") -> DataFrame:
    """Add the shard number of ``address``."""
    return df.withColumn(shard_col, shard_of(address, shards))


def split_ranges(ranges: DataFrame, shards: int, begin: str = "range_begin", end: str = "range_end") -> DataFrame:
    """One row per shard a range touches: ``shard, frag_begin, frag_end`` plus the input columns.

    Fragments tile their range exactly and each lies inside its shard.
    """
    first = shard_of(begin, shards)
    last = shard_of(end, shards)
    exploded = (ranges.filter(F.col(begin) <= F.col(end))
                .withColumn("shard", F.explode(F.sequence(first, last))))
    return (exploded
            .withColumn("frag_begin", F.greatest(F.col(begin), shard_first(F.col("shard"), shards)))
            .withColumn("frag_end", F.least(F.col(end), shard_last(F.col("shard"), shards)))
            .select("shard", "frag_begin", "frag_end", *ranges.columns))


def shard_load(fragments: DataFrame, shards: int) -> DataFrame:
    """Fragments per shard for every shard 0..n-1 (0 where none)."""
    spark = fragments.sparkSession
    all_shards = spark.range(shards).select(F.col("id").cast("int").alias("shard"))
    counts = fragments.groupBy("shard").agg(F.count(F.lit(1)).alias("fragments"))
    return (all_shards.join(F.broadcast(counts), "shard", "left")
            .select("shard", F.coalesce("fragments", F.lit(0)).cast("long").alias("fragments")))
