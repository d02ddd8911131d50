"""From raw documents to training sequences: drop poor texts, exact and near copies, then pack.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before it kept. Its
result is written as Parquet to the job's shared output folder and read again, so a lost executor
repeats one stage at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.llm.exact_dedup import drop_exact_copies
from netledger.llm.jaccard_join import near_duplicates
from netledger.llm.packing import Capacity, pack_documents
from netledger.llm.quality_classifier import keep_quality, train_quality_model
from netledger.session import output_path
from netledger.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts."""
    return keep_quality(docs, train_quality_model(docs, read_table(spark, tables_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    dropped = near_duplicates(docs).filter("doc_id != component_id").select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the remaining documents, with their token ids, in training sequences of at most 64 documents."""
    return pack_documents(docs, capacity=Capacity(documents=64), keep_ids=True)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_copies),
    ("near-duplicate join", drop_near_copies),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    folder = output_path(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
