"""Jobs over earlier batch jobs' key/value text output (datasets ``numbers``, ``samples``, ``runs``).

Only committed part files count (``jobs/<dataset>/part-<digits>``). Keys and values are split
at the first TAB.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import split_first, strict_long, strict_long_or_fail
from ..operators.grouping import (bucket_stats, format_bucket_line, group_size_profile, merge_values_csv,
                                  secondary_sort_groups)
from ..operators.ordering import number_rows, sampled_split_points as choose_split_points, total_order_sort
from ..operators.quality import error_budget
from ..operators.udf import reduce_sorted_groups as reduce_groups
from ..session import output_path
from ..sources.kvtext import JobFolder, job_output_records, read_kv_text, read_stored_folders, write_kv_text
from ..sources.seqfile import read_sequence_file, write_sequence_file
from ..sources.tables import read_table

def _records(spark: SparkSession, tables_dir: str, dataset: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "kv_lines")
    return job_output_records(lines).filter(F.col("dataset") == dataset)


def read_job_output_datasets(spark: SparkSession, tables_dir: str, datasets: list[str] | None = None) -> DataFrame:
    """Records of every committed part file, tagged with the dataset.

    All datasets are read unless ``datasets`` names some; named ones that are absent are warned about.
    """
    lines = read_table(spark, tables_dir, "kv_lines")
    return job_output_records(lines, datasets).select("dataset", "path", "offset", "key", "value")


def strict_pairs(records: DataFrame) -> DataFrame:
    """``key, value`` parsed as signed 64-bit integers; any bad number fails the job, naming it."""
    return records.select(strict_long_or_fail("key", "key").alias("key"),
                          strict_long_or_fail("value", "value").alias("value"))


def sample_bucket_stats(spark: SparkSession, tables_dir: str, width: int = 10, out_dir: str | None = None) -> DataFrame:
    """Statistics per bucket of ``width`` consecutive keys of the sample pairs, written as text."""
    stats = bucket_stats(strict_pairs(_records(spark, tables_dir, "samples")), width=width)
    out_dir = out_dir or output_path(spark, "bucket-stats")
    stats.write.mode("errorifexists").parquet(f"{out_dir}/stats")
    stored = spark.read.parquet(f"{out_dir}/stats")
    format_bucket_line(stored).write.mode("errorifexists").option("lineSep", "\n").text(f"{out_dir}/text")
    return stored


def sample_bucket_stats_total_order(spark: SparkSession, tables_dir: str, width: int = 10, parts: int = 3,
                                    out_dir: str | None = None) -> DataFrame:
    """Bucket statistics written as ``parts`` files in global first-key order (a bucket never splits).

    Buckets are aggregated first and only then range-partitioned, so one bucket is one row.
    """
    stats = bucket_stats(strict_pairs(_records(spark, tables_dir, "samples")), width=width)
    out_dir = out_dir or output_path(spark, "bucket-stats-ordered")
    ordered = total_order_sort(stats, ["first_key"], parts)
    format_bucket_line(ordered).write.mode("errorifexists").option("lineSep", "\n").text(f"{out_dir}/text")
    ordered.write.mode("errorifexists").parquet(f"{out_dir}/stats")
    stored = spark.read.parquet(f"{out_dir}/stats")
    return number_rows(stored, ["first_key"]).select("pos", "first_key", "avg", "count", "min", "max", "spread")


def total_order_sort_samples(spark: SparkSession, tables_dir: str, parts: int = 3,
                             out_dir: str | None = None) -> DataFrame:
    """Sample pairs sorted by key into ``parts`` files whose concatenation is in order."""
    pairs = strict_pairs(_records(spark, tables_dir, "samples"))
    ordered = total_order_sort(pairs, ["key"], parts, tie_break=["value"])
    out_dir = out_dir or output_path(spark, "samples-sorted")
    write_kv_text(ordered, f"{out_dir}/text")
    return number_rows(pairs, ["key", "value"]).select("pos", "key", "value")


def sampled_split_points(spark: SparkSession, tables_dir: str, parts: int = 3, probability: float = 0.1,
                         max_samples: int = 100) -> DataFrame:
    """Split points for a ``parts``-way total-order sort drawn from a random sample of the keys."""
    # The filter keeps the value column, and so its strict check, in the plan.
    pairs = strict_pairs(_records(spark, tables_dir, "samples")).filter("value IS NOT NULL")
    return choose_split_points(pairs, "key", parts, probability, max_samples)


def sort_number_keys_as_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The numbers output sorted by key as text (byte order), duplicates kept, written as text."""
    records = _records(spark, tables_dir, "numbers").select("key", "value", "path", "offset")
    ranked = number_rows(records, ["key", "value", "path", "offset"])
    out_dir = out_dir or output_path(spark, "numbers-text-order")
    write_kv_text(ranked.orderBy("pos"), out_dir)
    return ranked.select("pos", "key", "value", "path", "offset")


def parse_number_keys(records: DataFrame) -> DataFrame:
    """Add ``key_value``: the key as a signed 64-bit integer, NULL (a 'number format' reject) otherwise."""
    return records.withColumn("key_value", strict_long("key"))


def sort_number_keys_numeric(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Numbers output with keys parsed as longs, bad keys dropped and counted, sorted numerically.

    Writes the counter (``number format``) and the error budget under ``out_dir``.
    """
    parsed = parse_number_keys(_records(spark, tables_dir, "numbers"))
    out_dir = out_dir or output_path(spark, "numbers-numeric-order")
    budget = error_budget(parsed, F.col("key_value").isNotNull())
    (budget.select("total", "parsed", "rejected", F.col("rejected").alias("number_format"), "status")
     .write.mode("errorifexists").parquet(f"{out_dir}/budget"))
    kept = parsed.filter(F.col("key_value").isNotNull()).select(
        F.col("key_value").alias("key"), "value", "path", "offset")
    return number_rows(kept, ["key", "value", "path", "offset"]).select("pos", "key", "value", "path", "offset")


def merge_number_values_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per numeric key, all values quoted and comma-joined in byte order, written as text."""
    parsed = parse_number_keys(_records(spark, tables_dir, "numbers")).filter(F.col("key_value").isNotNull())
    merged = merge_values_csv(parsed.select(F.col("key_value").alias("key"), "value"))
    out_dir = out_dir or output_path(spark, "numbers-csv")
    write_kv_text(merged, out_dir, "key", "values_csv")
    return merged


def number_key_group_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct numeric keys, kept values and the largest group of the value-merging job."""
    parsed = parse_number_keys(_records(spark, tables_dir, "numbers")).filter(F.col("key_value").isNotNull())
    return group_size_profile(parsed, "key_value")


def runs_records(records: DataFrame) -> DataFrame:
    """``primary`` (key up to its last space) and ``item`` (the last field as an integer) of runs keys."""
    primary = F.regexp_extract("key", r"^(.*) [^ ]*\z", 1)
    item = strict_long(F.regexp_extract("key", r" ([^ ]*)\z", 1))
    return (records.filter(F.col("key").contains(" "))
            .select(primary.alias("primary"), item.alias("item"), "value")
            .filter(F.col("item").isNotNull()))


def secondary_sort_runs(spark: SparkSession, tables_dir: str, width: int = 5, out_dir: str | None = None) -> DataFrame:
    """Group runs output by primary key and item bucket, after a SequenceFile round trip."""
    out_dir = out_dir or output_path(spark, "runs-seq")
    write_sequence_file(_records(spark, tables_dir, "runs").select("key", "value"), out_dir)
    stored = read_sequence_file(spark, out_dir)
    return secondary_sort_groups(runs_records(stored), width=width)


def kv_text_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the numbers records as ``key TAB value`` part files and read them back."""
    out_dir = out_dir or output_path(spark, "kv-text")
    write_kv_text(_records(spark, tables_dir, "numbers"), out_dir)
    return read_kv_text(spark, out_dir)


def sequence_file_roundtrip(spark: SparkSession, tables_dir: str, codec: str | None = "gzip",
                            out_dir: str | None = None) -> DataFrame:
    """Write the runs records as SequenceFiles compressed with ``codec`` (None: plain) and read them back."""
    out_dir = out_dir or output_path(spark, "kv-seq")
    records = _records(spark, tables_dir, "runs").select("key", "value")
    write_sequence_file(records, out_dir, codec=codec)
    return read_sequence_file(spark, out_dir)


def consolidate_job_folders(spark: SparkSession, folders: dict[str, JobFolder], out_dir: str | None = None) -> DataFrame:
    """Migrate job folders of several formats into one stored table of text records and long pairs.

    Nothing is stored if any number of any folder is bad.
    """
    out_dir = out_dir or output_path(spark, "job-records")
    read_stored_folders(spark, folders).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def run_gaps(key: tuple, rows: Iterator[dict]) -> Iterator[dict]:
    """Reducer over one primary key's items in order: item count, span and the gaps in the run."""
    first = last = None
    count = gaps = 0
    for r in rows:
        item = r["item"]
        if first is None:
            first = item
        elif item > last + 1:
            gaps += 1
        last = item if last is None else max(last, item)
        count += 1
    yield {"primary": key[0], "items": count, "first_item": first, "last_item": last, "gaps": gaps}


def reduce_sorted_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand each primary key's runs records, sorted by item (a finer order), to a reducer."""
    records = runs_records(_records(spark, tables_dir, "runs"))
    return reduce_groups(records, ["primary"], ["item", "value"], run_gaps,
                         "primary string, items long, first_item long, last_item long, gaps long")


def job_output_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter report per job-output dataset: stored lines, lines in committed part files and
    in other files (logs, temporary attempts, checksums), and among committed lines those
    without a TAB and those whose key is or is not a strict integer. Every name is present for
    every dataset, 0 when nothing counts."""
    lines = read_table(spark, tables_dir, "kv_lines")
    dataset = F.regexp_extract("path", r"^jobs/([^/]+)/", 1)
    committed = F.col("path").rlike(r"^jobs/[^/]+/part-[0-9]+\z")
    key, _ = split_first(F.col("line"))
    numeric = strict_long(key).isNotNull()
    counters = {
        "lines": F.lit(True), "committed": committed, "other files": ~committed,
        "no tab": committed & (F.instr("line", "\t") == 0),
        "numeric key": committed & numeric, "text key": committed & ~numeric,
    }
    agg = lines.groupBy(dataset.alias("dataset")).agg(
        *[F.count_if(c).alias(f"_c{i}") for i, c in enumerate(counters.values())])
    entries = F.array(*[F.struct(F.lit(n).alias("name"), F.col(f"_c{i}").cast("long").alias("value"))
                        for i, n in enumerate(counters)])
    return agg.select("dataset", F.explode(entries).alias("_e")).select(
        "dataset", F.col("_e.name").alias("name"), F.col("_e.value").alias("value"))
