"""Building blocks shared by the jobs: parsed log lines, decoded ranges and attribution.

``parse_log`` and ``decode_ranges`` keep every row with a ``reject_reason``; the ``valid_*``
helpers filter on it. Each projects only the columns later steps need, so the Parquet scans
read only those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ipv4 import client_address, long_to_dotted, parse_client_address
from ..functions.logfields import request_time, response_bytes, status_code
from ..functions.rangekeys import decode_range_keys
from ..operators.range_join import range_join

LINE_KEY = ["file_name", "offset"]


def parse_log(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``file_name, offset, ip, payload, reject_reason`` (plus ``keep`` columns) for every row."""
    return parse_client_address(log.select("file_name", "offset", *keep, "line")).drop("line")


def valid_log(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Log rows with a valid client address (repeats kept): ``file_name, offset, ip, payload``.

    The payload of a valid row is simply the text after the first space; defining it without
    reference to the address keeps the address parse from being inlined into every expression
    derived from the payload.
    """
    ip, _ = client_address("line")
    ln = F.col("line")
    return (log.select("file_name", "offset", *keep, "line").withColumn("ip", ip)
            .filter(F.col("ip").isNotNull())
            .withColumn("payload", ln.substr(F.instr(ln, " ") + 1, F.length(ln) + 1))
            .drop("line"))


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per (file_name, offset).

    Rows sharing (file_name, offset) are identical copies and every other column is derived
    from them, so a distinct over the projected columns keeps exactly one row per line. Unlike
    keeping the first row per key, it plans as a hash aggregate with map-side combining.
    """
    return df.distinct()


def with_request_fields(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``request_time``, ``status`` and ``bytes`` parsed from the payload."""
    return (df.withColumn("request_time", request_time(payload))
            .withColumn("status", status_code(payload))
            .withColumn("bytes", response_bytes(payload)))


def decode_ranges(networks: DataFrame) -> DataFrame:
    """Every range record with ``kind, range_begin, range_end, swapped, reject_reason``."""
    return decode_range_keys(networks, "range_key")


def valid_ranges(networks: DataFrame, columns: tuple[str, ...] = ("name",)) -> DataFrame:
    """Valid ranges (repeats kept) as ``range_begin, range_end`` plus ``columns``."""
    return (decode_ranges(networks).filter(F.col("kind") == "range")
            .select("range_begin", "range_end", *columns))


def attribute(points: DataFrame, ranges: DataFrame, how: str = "inner", **join_options) -> DataFrame:
    """Point-in-range join of parsed log rows (column ``ip``) against valid ranges."""
    return range_join(points, ranges, point="ip", begin="range_begin", end="range_end", how=how, **join_options)


def render_matches(matches: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Readable match rows: addresses as dotted text."""
    return matches.select(*extra, "file_name", "offset", long_to_dotted("ip").alias("ip"),
                          long_to_dotted("range_begin").alias("range_begin"),
                          long_to_dotted("range_end").alias("range_end"), "name", "payload")


def report_line(matches: DataFrame) -> DataFrame:
    """TAB-separated report text ``ip, begin, end, name, payload`` (NULL name written empty)."""
    return matches.select(F.concat_ws("\t", "ip", "range_begin", "range_end",
                                      F.coalesce("name", F.lit("")), "payload").alias("value"))
