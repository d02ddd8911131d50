"""Key/value text: ``key SEP value`` lines split at the first separator.

Later separators and quotes are data, so the CSV reader is not used. Job output folders are
read by committed part files only: ``part-`` plus digits (optionally with the task suffix Spark
adds), never ``_logs``, ``_temporary``, ``.crc`` or ``.tmp`` files.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import split_first, strict_long_or_fail
from ..operators.multijoin import union_inputs
from ..session import path_exists
from .seqfile import COMMITTED_SEQUENCE_FILES, read_sequence_file

log = logging.getLogger(__name__)

# A committed part file name: part- and digits, optionally followed by the -<uuid>-cNNN (or
# .cNNN) suffix Spark writers add and a format or compression extension.
PART_FILE = (r"^part-[0-9]+(-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}[.-]c[0-9]+)?"
             r"(\.(txt|csv|json|parquet|orc|gz|bz2|snappy|zst|lz4|deflate))*\z")
# A path of job output: jobs/<dataset>/part-<digits>, nothing else.
JOB_PART_PATH = r"^jobs/([^/]+)/part-[0-9]+\z"


def split_kv(df: DataFrame, line_col: str = "line", sep: str = "\t") -> DataFrame:
    """Add ``key`` and ``value`` split at the first ``sep`` (value '' when there is none)."""
    key, value = split_first(F.col(line_col), sep)
    return df.withColumn("key", key).withColumn("value", value)


def _lines(spark: SparkSession, paths: str | list[str], committed: bool) -> DataFrame:
    lines = spark.read.option("lineSep", "\n").text(paths)
    return lines.filter(F.col("_metadata.file_name").rlike(PART_FILE)) if committed else lines


def read_kv_text(spark: SparkSession, paths: str | list[str], sep: str = "\t", committed: bool = False) -> DataFrame:
    """Read text files as ``key, value`` rows split at the first ``sep``; of job folders, ``committed``
    part files only."""
    key, value = split_first(F.col("value"), sep)
    return _lines(spark, paths, committed).select(key.alias("key"), value.alias("value"))


def read_long_pairs(spark: SparkSession, paths: str | list[str], sep: str = "\t", committed: bool = False) -> DataFrame:
    """Read ``key SEP value`` text as ``key:long, value:long``; one bad number fails the job."""
    pairs = read_kv_text(spark, paths, sep, committed)
    return pairs.select(strict_long_or_fail("key", "key").alias("key"),
                        strict_long_or_fail("value", "value").alias("value"))


def write_kv_text(df: DataFrame, path: str, key: str = "key", value: str = "value", sep: str = "\t",
                  overwrite: bool = False) -> None:
    """Write ``key SEP value`` part files; an existing folder is an error unless ``overwrite``."""
    line = F.concat(F.coalesce(F.col(key).cast("string"), F.lit("")), F.lit(sep),
                    F.coalesce(F.col(value).cast("string"), F.lit("")))
    (df.select(line.alias("value")).write.mode("overwrite" if overwrite else "errorifexists")
     .option("lineSep", "\n").text(path))


def read_job_folders(spark: SparkSession, folders: dict[str, str], sep: str = "\t") -> DataFrame:
    """Read job output folders as ``dataset, path, key, value`` from committed part files only.

    ``folders`` maps a dataset name to its folder. Missing folders are skipped with a warning.
    """
    parts = []
    for name, folder in folders.items():
        try:
            lines = (spark.read.option("lineSep", "\n").option("pathGlobFilter", "part-*")
                     .option("recursiveFileLookup", "false").text(folder))
        except AnalysisException as exc:
            log.warning("skipping missing dataset %s at %s: %s", name, folder, exc.getMessage())
            continue
        parts.append(lines.select(F.lit(name).alias("dataset"), F.col("_metadata.file_path").alias("path"),
                                  F.col("_metadata.file_name").alias("_file"), "value"))
    if not parts:
        return spark.createDataFrame([], "dataset string, path string, key string, value string")
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    key, value = split_first(F.col("value"), sep)
    return (union.filter(F.col("_file").rlike(PART_FILE))
            .select("dataset", "path", key.alias("key"), value.alias("value")))


@dataclass(frozen=True)
class JobFolder:
    """Where a job left its output, and how it is stored (a name in :data:`FORMATS`)."""

    path: str
    format: str = "text"


def _text_records(spark: SparkSession, path: str) -> DataFrame:
    return read_kv_text(spark, path, committed=True)


def _long_records(spark: SparkSession, path: str) -> DataFrame:
    return read_long_pairs(spark, path, committed=True).toDF("long_key", "long_value")


def _binary_records(spark: SparkSession, path: str) -> DataFrame:
    return read_sequence_file(spark, f"{path}/{COMMITTED_SEQUENCE_FILES}")


#: Readers of job folders by format: ``key SEP value`` text, text of two long integers, binary key/value files.
FORMATS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "text": _text_records, "long pairs": _long_records, "binary": _binary_records}


def read_stored_folders(spark: SparkSession, folders: dict[str, JobFolder]) -> DataFrame:
    """Records of job folders that are each stored in a format of their own, in one table.

    Returns ``dataset, key, value`` for records of text and ``dataset, long_key, long_value`` for long pairs;
    the columns of the other kind are NULL. Only committed part files count. A missing folder is
    skipped with a warning; a number that does not parse fails the job that reads the result.
    """
    unknown = sorted({f.format for f in folders.values()} - set(FORMATS))
    if unknown:
        raise ValueError(f"unknown formats {unknown}; known are {sorted(FORMATS)}")
    kinds = [spark.createDataFrame([], "key string, value string, long_key long, long_value long")]
    names = [""]
    for name, folder in folders.items():
        if path_exists(spark, folder.path):
            kinds.append(FORMATS[folder.format](spark, folder.path))
            names.append(name)
        else:
            log.warning("skipping missing dataset %s at %s", name, folder.path)
    return union_inputs(kinds, tag="dataset", names=names).select("dataset", "key", "value", "long_key", "long_value")


def job_output_records(lines: DataFrame, datasets: list[str] | None = None, path_col: str = "path",
                       line_col: str = "line", sep: str = "\t") -> DataFrame:
    """Records of stored job-output lines (a table of ``path, offset, line``).

    Keeps rows whose path is exactly ``jobs/<dataset>/part-<digits>`` and tags each with its
    dataset; when ``datasets`` is given, only those are kept and absent ones are reported with a
    warning (one small distinct query over the dataset names).
    """
    tagged = lines.withColumn("dataset", F.regexp_extract(F.col(path_col), JOB_PART_PATH, 1)).filter(
        F.col(path_col).rlike(JOB_PART_PATH))
    if datasets is not None:
        tagged = tagged.filter(F.col("dataset").isin(datasets))
        present = {r["dataset"] for r in tagged.select("dataset").distinct().collect()}
        for missing in sorted(set(datasets) - present):
            log.warning("dataset %s has no committed part files; skipped", missing)
    return split_kv(tagged, line_col, sep)
