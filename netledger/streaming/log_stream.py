"""Structured Streaming jobs over arriving access-log lines.

Lines arrive as Parquet files in a landing folder (``file_name, offset, line, ingested_at``).
Every job keeps its progress in a checkpoint folder, so a stopped job resumes where it left
off. Outputs are exactly-once:

* every batch writes its results into a folder of its own id with overwrite, so replaying a batch
  after a failure rewrites the same folder instead of adding rows;
* lines are recognised by ``(file_name, offset)``. Keys of loaded lines are stored by batch and
  ingestion day, and a new batch is compared with the days it touches. A re-delivered line keeps
  its ingestion time, so its copy is found there however late it comes, and a new line is
  loaded however late it comes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.ipv4 import parse_client_address
from ..functions.logfields import request_time
from ..operators.range_join import DEFAULT_BIN_BITS, choose_broadcast
from ..plans.common import attribute, render_matches, valid_ranges
from ..session import path_exists

LOG_SCHEMA = "file_name string, offset long, line string, ingested_at timestamp"


def read_log_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``landing_dir`` (oldest first), optionally a few files per batch."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def new_lines(batch: DataFrame, batch_id: int, keys_dir: str) -> DataFrame:
    """Lines of a batch that no other batch has loaded, once each.

    Keys stored under this batch's own id come from an attempt that failed; they are ignored here and
    replaced by :func:`store_keys`.
    """
    spark = batch.sparkSession
    lines = batch.dropDuplicates(["file_name", "offset"]).withColumn("ingest_day", F.to_date("ingested_at"))
    if not path_exists(spark, keys_dir):
        return lines
    days = [r[0] for r in lines.select("ingest_day").distinct().collect()]
    schema = "file_name string, offset long, batch long, ingest_day date"
    seen = (spark.read.schema(schema).parquet(keys_dir)
            .filter(F.col("ingest_day").isin(days) & (F.col("batch") != batch_id)).select("file_name", "offset"))
    return lines.join(seen, ["file_name", "offset"], "left_anti")


def store_keys(lines: DataFrame, batch_id: int, keys_dir: str) -> None:
    """Remember the lines that a batch has loaded."""
    (lines.select("file_name", "offset", "ingest_day").write.mode("overwrite").partitionBy("ingest_day")
     .parquet(f"{keys_dir}/batch={batch_id}"))


def _each_batch_once(stream: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None]):
    """A writer that hands ``write`` the new lines of every batch, computed once per batch."""
    keys_dir = f"{checkpoint.rstrip('/')}-keys"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = new_lines(batch, batch_id, keys_dir).persist()
        try:
            write(lines, batch_id)
            store_keys(lines, batch_id, keys_dir)
        finally:
            lines.unpersist()

    return stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)


def _measured_once(ranges: DataFrame, join_options: dict) -> dict:
    """Join options with the strategy fixed: the ranges are static, so no batch measures them again."""
    if "strategy" in join_options:
        return join_options
    fits = choose_broadcast(ranges, "range_begin", "range_end", join_options.get("bin_bits", DEFAULT_BIN_BITS),
                            "auto", join_options.get("broadcast_bytes"))
    return dict(join_options, strategy="broadcast" if fits else "shuffle")


def _run(writer, trigger_once: bool, processing_time: str) -> StreamingQuery:
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def stream_dedupe(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str,
                  trigger_once: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    """Load arriving lines into the stored log table exactly once per (file_name, offset)."""
    def write(lines: DataFrame, batch_id: int) -> None:
        (lines.select("file_name", "offset", "line", "ingested_at").write.mode("overwrite")
         .parquet(f"{table_path}/batch={batch_id}"))

    return _run(_each_batch_once(read_log_stream(spark, landing_dir), checkpoint, write), trigger_once, processing_time)


def stream_attribution(spark: SparkSession, landing_dir: str, networks: DataFrame, table_path: str,
                       checkpoint: str, trigger_once: bool = True, processing_time: str = "1 minute",
                       **join_options) -> StreamingQuery:
    """Attribute arriving lines to the static valid ranges and append matches to a stored table."""
    ranges = valid_ranges(networks)
    join_options = _measured_once(ranges, join_options)

    def write(lines: DataFrame, batch_id: int) -> None:
        points = (parse_client_address(lines.select("file_name", "offset", "line"))
                  .filter(F.col("reject_reason").isNull()).select("file_name", "offset", "ip", "payload"))
        (render_matches(attribute(points, ranges, **join_options)).write.mode("overwrite")
         .parquet(f"{table_path}/batch={batch_id}"))

    return _run(_each_batch_once(read_log_stream(spark, landing_dir), checkpoint, write), trigger_once, processing_time)


def stream_hourly_counts(spark: SparkSession, landing_dir: str, networks: DataFrame, out_dir: str,
                         checkpoint: str, lateness: str = "2 hours", trigger_once: bool = True,
                         processing_time: str = "1 minute", **join_options) -> StreamingQuery:
    """Per-batch partial counts of attributed requests per (name, hour), with late lines set aside.

    A line is late when ``ingested_at > request_time + lateness``; late lines go to
    ``{out_dir}/late`` and are not counted. Each batch writes its partial counts to
    ``{out_dir}/counts/batch=<id>``; :func:`hourly_counts` sums them.
    """
    ranges = valid_ranges(networks)
    join_options = _measured_once(ranges, join_options)

    def write(lines: DataFrame, batch_id: int) -> None:
        parsed = (parse_client_address(lines.select("file_name", "offset", "ingested_at", "line"))
                  .filter(F.col("reject_reason").isNull())
                  .withColumn("request_time", request_time("payload"))
                  .filter(F.col("request_time").isNotNull()))
        late = parsed.filter(F.col("ingested_at") > F.col("request_time") + F.expr(f"INTERVAL {lateness}"))
        on_time = parsed.filter(F.col("ingested_at") <= F.col("request_time") + F.expr(f"INTERVAL {lateness}"))
        (late.select("file_name", "offset", "ingested_at", "request_time").write.mode("overwrite")
         .parquet(f"{out_dir}/late/batch={batch_id}"))
        matched = (attribute(on_time.select("file_name", "offset", "ip", "request_time"), ranges, **join_options)
                   .select("name", "file_name", "offset", F.date_trunc("hour", "request_time").alias("hour"))
                   .distinct())
        (matched.groupBy("name", "hour").agg(F.count(F.lit(1)).alias("requests"))
         .write.mode("overwrite").parquet(f"{out_dir}/counts/batch={batch_id}"))

    return _run(_each_batch_once(read_log_stream(spark, landing_dir), checkpoint, write), trigger_once, processing_time)


def hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Running totals per (name, hour) from the partial counts written so far."""
    parts = spark.read.parquet(f"{out_dir}/counts")
    return parts.groupBy("name", "hour").agg(F.sum("requests").cast("long").alias("requests"))


OUTCOMES = ["no address", "bad address", "valid", "total"]


def stream_outcome_counts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                          trigger_once: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    """Running counts of arriving lines by parse outcome (repeats counted), kept in streaming state.

    Each batch rewrites ``{out_dir}/batch=<id>`` with the complete current counts; the latest
    batch folder holds the running totals.
    """
    parsed = parse_client_address(read_log_stream(spark, landing_dir).select("line"))
    counts = parsed.select(F.coalesce("reject_reason", F.lit("valid")).alias("name")).groupBy("name").count()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return _run(writer, trigger_once, processing_time)


def outcome_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest running outcome counts with all four outcomes present and ``total`` added."""
    stored = spark.read.parquet(out_dir)
    latest = stored.filter(F.col("batch") == stored.agg(F.max("batch")).collect()[0][0])
    names = spark.createDataFrame([(n,) for n in OUTCOMES[:3]], "name string")
    per = names.join(latest.select("name", "count"), "name", "left").select(
        "name", F.coalesce("count", F.lit(0)).cast("long").alias("value"))
    total = per.agg(F.sum("value").cast("long").alias("value")).select(F.lit("total").alias("name"), "value")
    return per.unionByName(total)
