"""Co-partitioned storage: tables bucketed and sorted by a join key.

Two tables bucketed by the same key into the same number of buckets join without an
exchange: Spark reads bucket i of both sides in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_copartitioned(df: DataFrame, table: str, key: str, buckets: int, path: str,
                        overwrite: bool = False) -> DataFrame:
    """Store ``df`` as table ``table`` at ``path``, bucketed by ``key`` and sorted by it in each bucket.

    Rows are range-partitioned by bucket and key, so many tasks write, each file is sorted, and the files
    of a bucket, in order of their names, hold successive keys. The stored bag equals the input bag.
    Returns the stored table.
    """
    tasks = max(buckets, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    bucket = F.pmod(F.hash(key), F.lit(buckets))  # the number that bucketBy gives the row
    (df.repartitionByRange(tasks, bucket, F.col(key)).write.mode("overwrite" if overwrite else "errorifexists")
     .bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(table))
    return df.sparkSession.table(table)


def read_copartitioned(spark: SparkSession, table: str) -> DataFrame:
    """Read a bucketed table through the catalog, keeping its bucketing for joins."""
    return spark.table(table)
