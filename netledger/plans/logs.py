"""Access-log jobs: parsing, loading, ordering, sharding and per-client profiles."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ipv4 import dotted_to_long, long_to_dotted
from ..functions.keyfields import KeyField, key_span
from ..functions.logfields import request_part, request_time
from ..operators.grouping import group_size_profile
from ..operators.ordering import (key_field_columns, number_rows, partition_by_key_fields, previous_in_order,
                                  summarise_before)
from ..operators.shards import shard_by_address
from ..operators.udf import map_records as map_each_record
from ..session import output_path, path_exists
from ..sources.lines import read_lines, write_lines
from ..sources.tables import read_table
from .common import distinct_lines, parse_log, valid_log, with_request_fields

# Span specifications of combined-format log lines split at single spaces.
CLIENT_SPAN = KeyField.of("1,1")
STATUS_SPAN = KeyField.of("9,9")
DAY_SPAN = KeyField.of("4.2,4.12")


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_log")


def parse_access_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed ``ip, payload`` per log row; rows without a valid address are quarantined with a reason.

    Stores every row once, under ``out_dir``: the typed table in ``outcome=valid`` and the quarantine in
    ``outcome=quarantine``. Returns both.
    """
    out_dir = out_dir or output_path(spark, "parsed-log")
    outcome = F.when(F.col("reject_reason").isNull(), "valid").otherwise("quarantine")
    (parse_log(_log(spark, tables_dir)).withColumn("outcome", outcome)
     .write.mode("errorifexists").partitionBy("outcome").parquet(out_dir))
    return spark.read.parquet(out_dir).select("file_name", "offset", "ip", "payload", "reject_reason")


def load_log_once(incoming: DataFrame, table_path: str) -> DataFrame:
    """Append lines of ``incoming`` whose (file_name, offset) the stored log table lacks.

    The table is partitioned by ingestion day. A re-delivered line keeps its ingestion time,
    so a batch is anti-joined only against the day partitions it touches (partition pruning),
    not the whole history. Copies inside the batch are dropped too, so reruns and
    re-deliveries add nothing twice.
    """
    spark = incoming.sparkSession
    batch = distinct_lines(incoming.select("file_name", "offset", "line", "ingested_at")).withColumn(
        "ingest_day", F.to_date("ingested_at"))
    if path_exists(spark, table_path):
        stored = spark.read.parquet(table_path)
        days = [r[0] for r in batch.select("ingest_day").distinct().collect()]
        seen = stored.filter(F.col("ingest_day").isin(days)).select("file_name", "offset")
        batch = batch.join(seen, ["file_name", "offset"], "left_anti")
    batch.write.mode("append").partitionBy("ingest_day").parquet(table_path)
    return spark.read.parquet(table_path)


def dedupe_access_log(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Load the access log into the stored log table once per (file_name, offset)."""
    table_path = table_path or output_path(spark, "log-table")
    return load_log_once(_log(spark, tables_dir), table_path).select("file_name", "offset", "line", "ingested_at")


def client_request_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each distinct valid line with a request time, the previous request of the same client.

    Uses :func:`previous_in_order`, so the crawler address that sends a large share of all
    lines is spread over several tasks instead of one window partition.
    """
    lines = distinct_lines(valid_log(_log(spark, tables_dir))
                           .select("file_name", "offset", "ip", request_time("payload").alias("request_time"))
                           .filter(F.col("request_time").isNotNull()))
    prev = previous_in_order(lines, "ip", ["request_time", "file_name", "offset"], "request_time",
                             out="prev_request_time")
    gap = F.unix_seconds("request_time") - F.unix_seconds("prev_request_time")
    return prev.select("file_name", "offset", "ip", "request_time", "prev_request_time", gap.alias("gap_seconds"))


def client_sessions(spark: SparkSession, tables_dir: str, idle_minutes: int = 30) -> DataFrame:
    """Visits per client address: requests that follow each other by at most ``idle_minutes``."""
    lines = distinct_lines(with_request_fields(valid_log(_log(spark, tables_dir)))
                           .select("file_name", "offset", "ip", "request_time", "bytes")
                           .filter(F.col("request_time").isNotNull()))
    moments = lines.groupBy("ip", "request_time").agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes"))
    seen = summarise_before(moments, ["ip"], ["request_time"], maxima={"_last": "request_time"})
    idle = F.unix_seconds("request_time") - F.unix_seconds("_last")
    opens = F.when(F.col("_last").isNull() | (idle > idle_minutes * 60), F.col("request_time"))
    placed = summarise_before(seen.withColumn("_opens", opens), ["ip"], ["request_time"], maxima={"_opened": "_opens"})
    return (placed.groupBy("ip", F.coalesce("_opens", "_opened").alias("started_at"))
            .agg(F.max("request_time").alias("ended_at"), F.sum("requests").alias("requests"),
                 F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")))


def url_path_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, distinct clients, client and server errors and bytes per URL path, query strings ignored."""
    lines = distinct_lines(with_request_fields(valid_log(_log(spark, tables_dir))).withColumn("_target", request_part("payload", 2))
                           .filter((F.col("_target") != "") & F.col("status").isNotNull())
                           .select("file_name", "offset", "ip", F.substring_index("_target", "?", 1).alias("path"),
                                   F.substring("status", 1, 1).alias("_class"), "bytes"))
    # Counting each client's lines first keeps one popular path from filling a single task.
    clients = lines.groupBy("path", "ip").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("_class") == "4").alias("client_errors"),
        F.count_if(F.col("_class") == "5").alias("server_errors"), F.sum("bytes").alias("bytes"))
    return (clients.groupBy("path").agg(
        F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("clients"),
        F.sum("client_errors").alias("client_errors"), F.sum("server_errors").alias("server_errors"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")))


def log_delivery_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: lines, length, and the bytes before its end that no stored line fills."""
    end = F.col("offset") + F.octet_length("line") + 1
    lines = distinct_lines(_log(spark, tables_dir).select("file_name", "offset", end.alias("end")))
    seen = summarise_before(lines, ["file_name"], ["offset"], maxima={"_filled": "end"})
    filled = F.coalesce("_filled", F.lit(0))
    hole = F.when(F.col("offset") > filled, F.col("offset") - filled)
    return seen.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.max("end").alias("file_bytes"),
        F.coalesce(F.sum(hole), F.lit(0)).alias("missing_bytes"), F.count(hole).alias("gaps"),
        F.min(F.when(hole.isNotNull(), filled)).alias("first_gap"))


def merge_server_logs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All servers' log files as one log in order of request time, written as text to ``out_dir``.

    A line without a readable time takes that of the line before it in its file, and lines before a file's
    first readable time take that one. A marker row in front of each file carries it, so a large file
    may fill many tasks.
    """
    out_dir = out_dir or output_path(spark, "merged-log")
    log = _log(spark, tables_dir).select("file_name", "offset", request_time("line").alias("_time"), "line")
    opening = (log.filter("_time is not null").groupBy("file_name").agg(F.min(F.struct("offset", "_time")).alias("_first"))
               .select("file_name", F.lit(-1).cast("long"), "_first._time", F.lit(None).cast("string")))
    read_at = F.when(F.col("_time").isNotNull(), F.struct("offset", "_time"))
    lines = summarise_before(distinct_lines(log).union(opening), ["file_name"], ["offset"], maxima={"_last": read_at})
    timed = lines.filter("line is not null").select("file_name", "offset", F.coalesce("_time", "_last._time").alias(
        "merge_time"), "line")
    merged = number_rows(timed, [F.col("merge_time").asc_nulls_last(), "file_name", "offset"]).select(
        "pos", "file_name", "offset", "merge_time", "line")
    # Numbered rows are stored in their order, and part files follow it.
    write_lines(merged, out_dir)
    return merged


def top_client_addresses(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` client addresses by distinct valid lines (ties by address)."""
    counts = (distinct_lines(valid_log(_log(spark, tables_dir)).select("file_name", "offset", "ip"))
              .groupBy("ip").agg(F.count(F.lit(1)).alias("lines")))
    best = counts.orderBy(F.col("lines").desc(), F.col("ip").asc()).limit(top)
    ranked = number_rows(best, [F.col("lines").desc(), F.col("ip").asc()], col="rank", partitions=1)
    return ranked.select(F.col("rank").cast("int"), "ip", long_to_dotted("ip").alias("ip_text"), "lines")


# Lateness buckets: (label, lower bound in seconds, inclusive).
LAG_BUCKETS = [("early", None), ("under 1m", 0), ("1m to 1h", 60), ("1h to 6h", 3600), ("6h or more", 21600)]


def late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late lines reach the store after their request time, per server and lag bucket."""
    lag = F.unix_micros("ingested_at") - F.unix_micros(request_time("line"))
    lines = distinct_lines(_log(spark, tables_dir).select("file_name", "offset", lag.alias("_lag")).filter(
        F.col("_lag").isNotNull()))
    lagged = lines.select(F.get(F.split("file_name", "/"), F.lit(1)).alias("server"), "_lag")
    bucket = F.lit("early")
    for label, low in LAG_BUCKETS[1:]:
        bucket = F.when(F.col("_lag") >= low * 1_000_000, F.lit(label)).otherwise(bucket)
    return (lagged.withColumn("lag_bucket", bucket).groupBy("server", "lag_bucket")
            .agg(F.count(F.lit(1)).alias("lines"), F.max("_lag").alias("_max"))
            .select("server", "lag_bucket", "lines", F.floor(F.col("_max") / 1_000_000).cast("long").alias(
                "max_lag_seconds")))


def project_log_key_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client, status and day spans of every log line (fields split at single spaces)."""
    log = _log(spark, tables_dir)
    line = F.col("line")
    return log.select("file_name", "offset", key_span(line, CLIENT_SPAN, " ").alias("client"),
                      key_span(line, STATUS_SPAN, " ").alias("status"), key_span(line, DAY_SPAN, " ").alias("day"))


def sort_log_by_key_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines sorted by status (numeric, descending) then client (bytes), then file and offset."""
    fields = [KeyField.of("9,9", numeric=True, reverse=True), KeyField.of("1,1")]
    log = _log(spark, tables_dir).select("file_name", "offset", "line")
    with_spans, orders = key_field_columns(log, "line", fields, " ")
    ranked = number_rows(with_spans, [*orders, F.col("file_name").asc(), F.col("offset").asc()])
    return ranked.select("pos", "file_name", "offset", "line")


def partition_log_by_key_fields(spark: SparkSession, tables_dir: str, parts: int = 16,
                                out_dir: str | None = None) -> DataFrame:
    """Co-locate lines sharing a client field in one of ``parts`` parts, each sorted by line.

    Every part is a folder ``part=<k>`` whose files follow each other in the order of their lines.
    """
    out_dir = out_dir or output_path(spark, "log-by-client")
    placed = partition_by_key_fields(_log(spark, tables_dir).select("file_name", "offset", "line"),
                                     "line", [CLIENT_SPAN], parts, " ", spread=("file_name", "offset"))
    placed.write.mode("errorifexists").partitionBy("part").parquet(out_dir)
    return spark.read.parquet(out_dir).select("file_name", "offset", F.col("part").cast("int"))


def sort_log_by_client_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines ordered by the numeric value of a dotted client address, invalid ones first."""
    log = _log(spark, tables_dir)
    client = F.substring_index("line", " ", 1)
    keyed = log.select("file_name", "offset", dotted_to_long(client).alias("ip"))
    ranked = number_rows(keyed, [F.col("ip").asc_nulls_first(), "file_name", "offset"])
    return ranked.select("pos", "file_name", "offset", "ip")


def shard_access_log_by_address(spark: SparkSession, tables_dir: str, shards: int = 10,
                                out_dir: str | None = None) -> DataFrame:
    """Valid lines assigned to contiguous address shards and stored one folder per shard."""
    out_dir = out_dir or output_path(spark, "log-shards")
    rows = shard_by_address(valid_log(_log(spark, tables_dir)).select("file_name", "offset", "ip"), "ip", shards)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # File and offset let several tasks share the lines of a busy address.
    (rows.repartitionByRange(parts, "shard", "ip", "file_name", "offset").write.mode("errorifexists")
     .partitionBy("shard").parquet(out_dir))
    return spark.read.parquet(out_dir).select("file_name", "offset", "ip", F.col("shard").cast("int"))


def client_group_size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct client addresses, valid rows and the largest address group (repeats counted)."""
    return group_size_profile(valid_log(_log(spark, tables_dir)).select("ip"), "ip")


def read_log_files(spark: SparkSession, root: str, lines_per_split: int | None = None,
                   in_parts: bool = False) -> DataFrame:
    """Read raw log files under ``root`` as ``file_name`` (relative to root), ``offset``, ``line``.

    With ``in_parts``, each log file is a folder ``file_name=<name>`` of successive part files.
    """
    if in_parts:
        return read_lines(spark, root, lines_per_split, "file_name").select(
            F.col("path").alias("file_name"), "offset", "line")
    lines = read_lines(spark, f"{root.rstrip('/')}/logs/*/*/access.log", lines_per_split)
    prefix = re.escape(root.rstrip("/").split("://", 1)[-1]) + "/"
    return lines.select(F.regexp_replace(F.regexp_replace("path", r"^file:", ""), "^" + prefix, "").alias("file_name"),
                        "offset", "line")


_QUERY_PARAM = re.compile(r"[?&]([^=&#\s]+)=([^&#\s]*)")


def query_parameters(record: dict, state: dict) -> list[dict]:
    """Per-record function: one row per query-string parameter of the request path."""
    payload = record["payload"]
    m = state["request"].search(payload)
    if not m:
        raise LookupError("no request line")
    path = m.group(1)
    return [{"file_name": record["file_name"], "offset": record["offset"], "param": k, "value": v}
            for k, v in _QUERY_PARAM.findall(path)]


def _request_setup() -> dict:
    return {"request": re.compile(r'"[A-Z]+ (\S+) HTTP/[0-9.]+"')}


def map_records(spark: SparkSession, tables_dir: str, on_error: str = "skip") -> DataFrame:
    """Query-string parameters of every valid request, via a per-record function with per-task setup.

    Lines without a request line raise ``LookupError``, which is recorded by class and skipped.
    """
    lines = valid_log(_log(spark, tables_dir)).select("file_name", "offset", "payload")
    return map_each_record(lines, query_parameters, "file_name string, offset long, param string, value string",
                           setup=_request_setup, on_error=on_error, skip=(LookupError,))
