"""Interval analytics over address ranges: coverage, nesting depth and overlapping pairs.

None pairs every range with every other: overlaps are a point-in-range join of range begins
against the binned ranges, and the rest are sweeps over range-partitioned, sorted bounds that carry
only one row per partition between partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .ordering import summarise_before
from .range_join import range_join


def coverage_intervals(ranges: DataFrame, begin: str = "range_begin", end: str = "range_end",
                       partitions: int | None = None) -> DataFrame:
    """Union of the ranges as maximal disjoint intervals (overlapping or touching ranges merge).

    Returns ``interval_begin, interval_end, addresses, ranges`` where ``ranges`` counts the
    distinct (begin, end) pairs inside the interval.

    The distinct pairs are range-partitioned and sorted by begin. Within a partition a running
    maximum of ``end`` marks where a new interval starts; the only cross-partition state is the
    maximum end and the last interval start of each earlier partition, a table with one row
    per partition.
    """
    spark = ranges.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = ranges.select(F.col(begin).alias("b"), F.col(end).alias("e")).filter("b <= e").distinct()
    tagged = (pairs.repartitionByRange(n, "b", "e")
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    in_part = Window.partitionBy("_pid").orderBy("b", "e")
    part_max = (tagged.groupBy("_pid").agg(F.max("e").alias("_pmax"))
                .withColumn("_carry_max", F.max("_pmax").over(before)).drop("_pmax"))
    starts = (tagged.join(F.broadcast(part_max), "_pid", "left")
              .withColumn("_prev", F.greatest(
                  F.max("e").over(in_part.rowsBetween(Window.unboundedPreceding, -1)), F.col("_carry_max")))
              .withColumn("_start", F.col("_prev").isNull() | (F.col("b") > F.col("_prev") + 1)))
    part_start = (starts.groupBy("_pid").agg(F.max(F.when(F.col("_start"), F.col("b"))).alias("_last"))
                  .withColumn("_carry_start", F.max("_last").over(before)).drop("_last"))
    keyed = (starts.join(F.broadcast(part_start), "_pid", "left")
             .withColumn("interval_begin", F.coalesce(
                 F.max(F.when(F.col("_start"), F.col("b"))).over(
                     in_part.rowsBetween(Window.unboundedPreceding, 0)),
                 F.col("_carry_start"))))
    return (keyed.groupBy("interval_begin")
            .agg(F.max("e").alias("interval_end"), F.count(F.lit(1)).alias("ranges"))
            .select("interval_begin", "interval_end",
                    (F.col("interval_end") - F.col("interval_begin") + 1).alias("addresses"),
                    "ranges"))


def range_depths(ranges: DataFrame, begin: str = "range_begin", end: str = "range_end",
                 partitions: int | None = None) -> DataFrame:
    """For each distinct range begin: ``_b``, ``begins`` (range rows starting there) and ``depth``
    (range rows whose bounds contain it, each such row counted).

    The depth is the number of ranges begun up to an address minus those ended before it.
    """
    edges = F.explode(F.array(F.struct(F.col(begin).alias("b"), F.lit(1).alias("begins"), F.lit(1).alias("change")),
                              F.struct((F.col(end) + 1).alias("b"), F.lit(0).alias("begins"), F.lit(-1).alias("change"))))
    changes = (ranges.select(edges.alias("_edge")).groupBy(F.col("_edge.b").alias("_b"))
               .agg(F.sum("_edge.begins").alias("begins"), F.sum("_edge.change").alias("_change")))
    swept = summarise_before(changes, [], ["_b"], sums={"_open": "_change"}, partitions=partitions)
    return swept.filter("begins > 0").select(
        "_b", "begins", (F.coalesce("_open", F.lit(0)) + F.col("_change")).alias("depth"))


def range_depth_histogram(ranges: DataFrame, begin: str = "range_begin", end: str = "range_end",
                          partitions: int | None = None) -> DataFrame:
    """``depth, ranges``: how many range rows have each nesting depth at their first address."""
    return (range_depths(ranges, begin, end, partitions)
            .groupBy("depth").agg(F.sum("begins").alias("ranges")))


def points_within(points: DataFrame, ranges: DataFrame, values: list[str], point: str = "ip", begin: str = "range_begin",
                  end: str = "range_end") -> DataFrame:
    """Sums of ``values`` over the points inside each distinct range, 0 where there are none.

    A range's sum is the running total up to its end less that before its begin. Points and bounds are
    swept once in address order, so no row is made for a point and a range.
    """
    bounds = ranges.select(begin, end).distinct()
    nothing = [F.lit(0).cast("long").alias(v) for v in values]
    # At one address a range's begin comes before the points, its end after them.
    marks = (points.select(F.col(point).alias("at"), F.lit(1).alias("order"), *[F.col(v).cast("long").alias(v) for v in values])
             .union(bounds.select(begin, F.lit(0), *nothing).distinct())
             .union(bounds.select(end, F.lit(2), *nothing).distinct()))
    swept = summarise_before(marks, [], ["at", "order"], sums={f"_{v}": v for v in values}).filter("order <> 1")
    totals = [F.coalesce(f"_{v}", F.lit(0)) for v in values]
    below = swept.filter("order = 0").select(F.col("at").alias(begin), *[t.alias(f"_below_{v}") for t, v in zip(totals, values, strict=True)])
    upto = swept.filter("order = 2").select(F.col("at").alias(end), *[t.alias(f"_upto_{v}") for t, v in zip(totals, values, strict=True)])
    return bounds.join(below, begin).join(upto, end).select(
        begin, end, *[(F.col(f"_upto_{v}") - F.col(f"_below_{v}")).alias(v) for v in values])


def merge_touching(spans: DataFrame, keys: list[str], begin: str, end: str) -> DataFrame:
    """``keys, begin, end``: the spans of each key with overlapping and touching ones merged."""
    seen = summarise_before(spans.select(*keys, begin, end).distinct(), keys, [begin, end], maxima={"_reach": end})
    opens = F.when(F.col("_reach").isNull() | (F.col(begin) > F.col("_reach") + 1), F.col(begin))
    placed = summarise_before(seen.withColumn("_opens", opens), keys, [begin, end], maxima={"_opened": "_opens"})
    return (placed.groupBy(*keys, F.coalesce("_opens", "_opened").alias("_first"))
            .agg(F.max(end).alias(end)).select(*keys, F.col("_first").alias(begin), end))


def narrowest_owners(ranges: DataFrame, columns: tuple[str, ...] = ("name",), **join_options) -> DataFrame:
    """Flat lookup table: maximal address segments with the narrowest range that contains them.

    ``ranges`` has distinct ``range_begin, range_end`` and ``columns``; ties go to the smaller begin.
    Returns ``segment_begin, segment_end`` and the owner's columns. Addresses between two neighbouring
    bounds have one owner, so only the first of each such stretch is looked up.
    """
    edges = ranges.select(F.explode(F.array("range_begin", F.col("range_end") + 1)).alias("at")).distinct()
    steps = summarise_before(edges.withColumn("_down", -F.col("at")), [], ["_down"], maxima={"_next": "_down"})
    stretches = steps.filter("_next is not null").select("at", (-F.col("_next") - 1).alias("to"))
    owner = F.min(F.struct((F.col("range_end") - F.col("range_begin")).alias("width"), "range_begin", "range_end", *columns))
    owned = (range_join(stretches, ranges, point="at", begin="range_begin", end="range_end", **join_options)
             .groupBy("at", "to").agg(owner.alias("o"))
             .select("at", "to", *[F.col(f"o.{c}").alias(c) for c in ("range_begin", "range_end", *columns)]))
    runs = merge_touching(owned, ["range_begin", "range_end", *columns], "at", "to")
    return runs.select(F.col("at").alias("segment_begin"), F.col("to").alias("segment_end"), "range_begin", "range_end",
                       *columns)


def overlap_pairs(ranges: DataFrame, begin: str = "range_begin", end: str = "range_end",
                  **join_options) -> DataFrame:
    """Unordered pairs of distinct intervals sharing an address, as ``a_* < b_*`` by (begin, end).

    Two intervals with ``a <= b`` by begin overlap exactly when ``b_begin`` lies inside ``a``,
    so the pairs are a point-in-range join of begins against the intervals; ``relation`` is
    ``nested`` when one contains the other, else ``partial``.
    """
    intervals = ranges.select(F.col(begin).alias("b"), F.col(end).alias("e")).filter("b <= e").distinct()
    a = intervals.select(F.col("b").alias("a_begin"), F.col("e").alias("a_end"))
    b = intervals.select(F.col("b").alias("b_begin"), F.col("e").alias("b_end"))
    ordered = (F.col("a_begin") < F.col("b_begin")) | (
        (F.col("a_begin") == F.col("b_begin")) & (F.col("a_end") < F.col("b_end")))
    pairs = range_join(b, a, point="b_begin", begin="a_begin", end="a_end",
                       extra_condition=ordered, **join_options)
    nested = (F.col("a_end") >= F.col("b_end")) | (F.col("a_begin") == F.col("b_begin"))
    return pairs.select("a_begin", "a_end", "b_begin", "b_end",
                        F.when(nested, "nested").otherwise("partial").alias("relation"))
