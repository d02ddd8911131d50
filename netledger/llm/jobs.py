"""Jobs that apply the training-data operators to whole tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import output_path
from ..sources.tables import read_table
from .byte_bpe import encode_documents
from .exact_dedup import exact_groups, lower_ascii
from .jaccard_join import near_duplicates
from .license_scan import scan_licenses
from .mixing import mix_sources
from .packing import pack_documents
from .quality_classifier import held_out, score_quality, train_quality_model
from .sharding import grown_tree, shard_documents
from .token_counts import token_counts
from .topk_search import top_k_search
from .warc import archive_records, read_warc, write_warc


def count_document_tokens(spark: SparkSession, tables_dir: str, context: int = 2048) -> DataFrame:
    """Tokens of every document, and whether it exceeds a model's context."""
    return (token_counts(read_table(spark, tables_dir, "documents"))
            .withColumn("over_limit", F.col("n_tokens") > context))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of equal texts and whether it is the copy that stays."""
    docs = read_table(spark, tables_dir, "documents")
    digest = F.sha2(F.coalesce(lower_ascii(F.col("text")), F.lit("")), 256)
    return (exact_groups(docs).join(docs.select("doc_id", digest.alias("text_sha256")), "doc_id")
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def assign_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Shard and place of every document, and its shard if there were one shard more."""
    placed = shard_documents(read_table(spark, tables_dir, "documents"), grown_tree(shards), grown_tree(shards + 1))
    return placed.withColumn("law", F.lit("key"))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    coded = encode_documents(read_table(spark, tables_dir, "documents"), decode=True)
    return coded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def scan_document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and detected licences of every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return top_k_search(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def score_document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_quality_model(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def archive_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive all pages as WARC records and report what the archives hold, as read back.

    Responses are unpacked and their payloads digested anew; of revisits only headers are read.
    """
    path = out_dir or output_path(spark, "page-archive")
    write_warc(archive_records(read_table(spark, tables_dir, "pages")), path)
    full = read_warc(spark, path).filter(F.col("record_type") == "response").select(
        "record_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), "record_type", "refers_to")
    again = read_warc(spark, path, payload=False).filter(F.col("record_type") == "revisit").select(
        "record_id", "payload_length", F.substring_index("payload_digest", ":", -1), "record_type", "refers_to")

    def page(record: str):
        return F.substring_index(record, ":", -1).cast("long")

    return full.union(again).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                                    "record_type", page("refers_to").alias("refers_to"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates: 4-word shingles, similarity 0.85 or more."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=4, percent=85)


def mix_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all sources takes of every document: weights 3, 1 and 2 in turn, half as many words
    again as there are, no document more than twice."""
    return mix_sources(read_table(spark, tables_dir, "documents"), (3.0, 1.0, 2.0), share=1.5, repeats=2).select(
        "doc_id", "size", "source_size", "target", "taken")
