"""Grouped reductions: bucket statistics, value merging, secondary-sort groups and group profiles.

All of them aggregate partially before the shuffle (Spark's map-side combine); only results
that are themselves lists (merged values, a bucket's items) collect per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import csv_quote


def bucket_stats(df: DataFrame, key: str = "key", value: str = "value", width: int = 10) -> DataFrame:
    """Statistics per bucket ``key div width`` (truncated toward zero, so -9..9 is one bucket).

    Returns ``first_key`` (smallest key present), ``avg`` (sum div count, summed exactly),
    ``count``, ``min``, ``max`` and ``spread = max - min``.
    """
    stats = (df.select(F.expr(f"`{key}` div {int(width)}").alias("_bucket"), key, value)
             .groupBy("_bucket")
             .agg(F.min(key).alias("first_key"),
                  F.sum(F.col(value).cast("decimal(38,0)")).alias("_sum"),
                  F.count(F.lit(1)).alias("count"),
                  F.min(value).alias("min"),
                  F.max(value).alias("max")))
    return stats.select(
        "first_key",
        F.expr("cast(_sum div `count` as bigint)").alias("avg"),
        "count", "min", "max",
        (F.col("max").cast("decimal(38,0)") - F.col("min").cast("decimal(38,0)")).cast("long").alias("spread"),
    )


def format_bucket_line(stats: DataFrame) -> DataFrame:
    """Text form ``%4d TAB %12d %3d %12d %12d %12d`` of bucket statistics, as column ``value``."""
    return stats.select(F.concat(
        F.format_string("%4d", "first_key"), F.lit("\t"),
        F.format_string("%12d %3d %12d %12d %12d", "avg", "count", "min", "max", "spread")).alias("value"))


def merge_values_csv(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """One row per key: ``values_csv`` (every value, byte order, quoted, comma-joined) and
    ``value_count``.

    Equal values are first counted per key, so the collected list holds each distinct value
    once with its multiplicity; repeats are restored when the line is built.
    """
    counted = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    merged = counted.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_n").alias("n")))).alias("_vals"),
        F.sum("_n").alias("value_count"))
    quoted = F.flatten(F.transform("_vals", lambda s: F.array_repeat(csv_quote(s["v"]), s["n"].cast("int"))))
    return merged.select(key, F.array_join(quoted, ",").alias("values_csv"), "value_count")


def secondary_sort_groups(df: DataFrame, primary: str = "primary", item: str = "item", value: str = "value",
                          width: int = 5) -> DataFrame:
    """Group by (primary, item div width) with values in item order (ties by value bytes).

    ``first_item`` is the smallest item and ``items`` all items ascending; ``summary`` lists the
    first integer that follows white space in each value (when any value has one), then
    ``': '``, then all values, each list joined by ``', '``.
    """
    rows = df.select(primary, item, value, F.expr(f"`{item}` div {int(width)}").alias("_bucket"),
                     F.regexp_extract(F.col(value), r"\s+(-?[0-9]+)", 1).alias("_num"))
    grouped = rows.groupBy(primary, "_bucket").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col(item).alias("i"), F.col(value).alias("v"), F.col("_num").alias("n")))).alias("_g"))
    nums = F.filter(F.transform("_g", lambda s: s["n"]), lambda n: n != "")
    values = F.array_join(F.transform("_g", lambda s: s["v"]), ", ")
    summary = F.when(F.size(nums) > 0, F.concat(F.array_join(nums, ", "), F.lit(": "), values)).otherwise(values)
    return grouped.select(primary, F.col("_g")[0]["i"].alias("first_item"),
                          F.transform("_g", lambda s: s["i"]).alias("items"), summary.alias("summary"))


def group_size_profile(df: DataFrame, key: str) -> DataFrame:
    """One row: distinct ``keys``, total ``values`` and ``max_values`` of the largest group (0s if empty)."""
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return sizes.agg(F.count(F.lit(1)).alias("keys"),
                     F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("values"),
                     F.coalesce(F.max("_n"), F.lit(0)).cast("long").alias("max_values"))
