"""Binary key/value files (Hadoop SequenceFiles of ``Text`` keys and values).

PySpark exposes SequenceFiles only through the RDD API, so this is the one place records
cross into Python rows; each task converts its own partition and nothing passes the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Glob of the part files that a finished job leaves, which have numbers of five digits or six.
COMMITTED_SEQUENCE_FILES = "{part-[0-9][0-9][0-9][0-9][0-9],part-[0-9][0-9][0-9][0-9][0-9][0-9]}"

CODECS = {
    None: None,
    "gzip": "org.apache.hadoop.io.compress.GzipCodec",
    "deflate": "org.apache.hadoop.io.compress.DefaultCodec",
    "bzip2": "org.apache.hadoop.io.compress.BZip2Codec",
}


def write_sequence_file(df: DataFrame, path: str, key: str = "key", value: str = "value",
                        codec: str | None = None) -> None:
    """Write (key, value) text pairs as SequenceFiles, optionally compressed with ``codec``."""
    codec_class = CODECS.get(codec, codec)
    pairs = df.select(key, value).rdd.map(lambda r: (r[0], r[1]))
    pairs.saveAsSequenceFile(path, compressionCodecClass=codec_class)


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Read SequenceFiles of text pairs back as ``key, value``."""
    rdd = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.Text")
    return spark.createDataFrame(rdd, "key string, value string")
