"""Stored tables: one Parquet dataset per table name under a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{tables_dir}/{name}.parquet``.

    Timestamps in the tables and in log lines are UTC, and days and hours are UTC days and
    hours, so the session time zone is set to UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
