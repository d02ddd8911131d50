"""Point-in-interval join (``begin <= point <= end``) as a binned equi-join.

Spark plans a bare ``between`` join as a nested-loop or Cartesian product. Instead each range
is exploded into the fixed-width address bins it touches (``address >> bin_bits``), each point
computes its single bin, and the two sides are equi-joined on the bin with the ``between``
test as a residual filter. The large (point) side is never multiplied: each point probes
exactly one bin, and each (point, range) pair is found once because the point's bin is unique.

The exploded range side is broadcast only after its size has been measured and found below
``broadcast_bytes``. Beyond that the join is a shuffle join on the bin. Bins whose points exceed
``hot_bin_rows`` (found by a pre-aggregated count of points per bin, so the list is at most
rows / hot_bin_rows long) are salted: their points are spread by a hash of the row over as many
sub-keys as keep each near ``hot_bin_rows`` points, and only their range rows are replicated once per sub-key. Each (point, range)
pair is still found exactly once. Adaptive skew handling covers the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

DEFAULT_BIN_BITS = 16
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024
BROADCAST_CONF = "spark.netledger.rangeJoin.broadcastBytes"
HOT_BIN_CONF = "spark.netledger.rangeJoin.hotBinRows"
DEFAULT_HOT_BIN_ROWS = 10_000_000


def explode_bins(ranges: DataFrame, begin: str, end: str, bin_bits: int, bin_col: str = "_rbin") -> DataFrame:
    """One row per (range, bin) for every bin the range touches; reversed ranges are dropped."""
    return (ranges.filter(F.col(begin) <= F.col(end))
            .withColumn(bin_col, F.explode(F.sequence(F.shiftright(begin, bin_bits),
                                                      F.shiftright(end, bin_bits)))))


def estimated_bin_bytes(ranges: DataFrame, begin: str, end: str, bin_bits: int) -> int:
    """Measured size estimate of the exploded range side: bin rows times their row width."""
    str_cols = [f.name for f in ranges.schema.fields if isinstance(f.dataType, StringType)]
    width = F.lit(16 + 8 * len(ranges.columns))
    for c in str_cols:
        width = width + F.coalesce(F.octet_length(F.col(c)), F.lit(0))
    nbins = F.shiftright(end, bin_bits) - F.shiftright(begin, bin_bits) + 1
    row = (ranges.filter(F.col(begin) <= F.col(end))
           .agg(F.sum(nbins * width).alias("bytes")).collect()[0])
    return int(row["bytes"] or 0)


def choose_broadcast(ranges: DataFrame, begin: str, end: str, bin_bits: int,
                     strategy: str, broadcast_bytes: int | None) -> bool:
    if strategy == "broadcast":
        return True
    if strategy == "shuffle":
        return False
    if strategy != "auto":
        raise ValueError(f"unknown strategy {strategy!r}")
    limit = broadcast_bytes
    if limit is None:
        limit = int(ranges.sparkSession.conf.get(BROADCAST_CONF, str(DEFAULT_BROADCAST_BYTES)))
    return estimated_bin_bytes(ranges, begin, end, bin_bits) <= limit


def hot_bins(probes: DataFrame, hot_bin_rows: int) -> dict[int, int]:
    """Sub-keys needed by each bin that more than ``hot_bin_rows`` points probe (at most rows / hot_bin_rows bins)."""
    counts = probes.groupBy("_pbin").agg(F.count(F.lit(1)).alias("_n"))
    return {r["_pbin"]: -(-r["_n"] // hot_bin_rows) for r in counts.filter(F.col("_n") > hot_bin_rows).collect()}


def range_join(points: DataFrame, ranges: DataFrame, point: str = "ip", begin: str = "range_begin",
               end: str = "range_end", how: str = "inner", bin_bits: int = DEFAULT_BIN_BITS,
               strategy: str = "auto", broadcast_bytes: int | None = None,
               extra_condition: Column | None = None,
               hot_bin_rows: int | None = None) -> DataFrame:
    """Join every point row to every range row with ``begin <= point <= end``.

    ``how`` is ``inner`` (unmatched rows vanish; duplicates on either side multiply) or
    ``left`` (points without a containing range keep one row with NULL range columns).
    Column names of the two inputs must not overlap. ``strategy`` is ``auto`` (broadcast the
    binned ranges when measured small enough), ``broadcast`` or ``shuffle``. In a shuffle join,
    bins probed by more than ``hot_bin_rows`` points are spread over sub-keys of about that size (not for
    streaming points, where a count cannot be taken up front).
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    clash = set(points.columns) & set(ranges.columns)
    if clash:
        raise ValueError(f"point and range columns overlap: {sorted(clash)}")
    bins = explode_bins(ranges, begin, end, bin_bits)
    probes = points.withColumn("_pbin", F.shiftright(F.col(point), bin_bits))
    cond = (F.col("_pbin") == F.col("_rbin")) & F.col(point).between(F.col(begin), F.col(end))
    if choose_broadcast(ranges, begin, end, bin_bits, strategy, broadcast_bytes):
        bins = F.broadcast(bins)
    elif not points.isStreaming:
        if hot_bin_rows is None:
            hot_bin_rows = int(points.sparkSession.conf.get(HOT_BIN_CONF, str(DEFAULT_HOT_BIN_ROWS)))
        hot = hot_bins(probes, hot_bin_rows)
        if hot:
            salts = F.create_map(*[F.lit(v) for pair in hot.items() for v in pair])
            probes = probes.withColumn("_psalt", F.pmod(F.xxhash64(*points.columns), F.coalesce(salts[F.col("_pbin")], F.lit(1))))
            bins = bins.withColumn("_rsalt", F.explode(F.sequence(
                F.lit(0).cast("long"), F.coalesce(salts[F.col("_rbin")], F.lit(1)).cast("long") - 1)))
            cond = cond & (F.col("_psalt") == F.col("_rsalt"))
    if extra_condition is not None:
        cond = cond & extra_condition
    joined = probes.join(bins, cond, how)
    return joined.drop(*[c for c in ("_pbin", "_rbin", "_psalt", "_rsalt") if c in joined.columns])
