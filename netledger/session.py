"""Session helpers: a local session for tests and tools, and shared output folders.

Jobs that write files or cut lineage use a folder shared by the whole cluster. It comes from
``spark.checkpoint.dir`` (or ``spark.netledger.outputDir`` for job output); only a local
session without either setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.netledger.outputDir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app: str = "netledger", cores: int = 8, shuffle_partitions: int | None = None,
                  driver_memory: str = "16g") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.sources.bucketing.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting a temporary one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="netledger-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _hadoop(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in any file system that Spark reads."""
    files, place = _hadoop(spark, path)
    return files.exists(place)


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the folders ``version=<n>`` below ``path`` whose write was finished, in order."""
    files, place = _hadoop(spark, path)
    if not files.exists(place):
        return []
    names = [f.getPath().getName() for f in files.listStatus(place)]
    found = [int(n.partition("=")[2]) for n in names if n.startswith("version=")]
    return sorted(v for v in found if path_exists(spark, f"{path}/version={v}/_SUCCESS"))


def output_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one job's output under the shared output root."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = ensure_checkpoint_dir(spark).rstrip("/") + "/netledger-output"
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
