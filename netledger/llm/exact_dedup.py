"""Exact deduplication by a distributed most-significant-digit radix split of the texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import output_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. ``lower`` does just that where a text has no other letters."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 first_digit: int = 48, growth: int = 16) -> DataFrame:
    """``id_col, keep_id, group_size`` for every row: rows with equal text share ``keep_id``, their
    largest id. Texts are equal when identical after lower-casing A-Z.

    Every level splits the open groups by the next bytes of their texts, ``first_digit`` bytes at
    first and ``growth`` times more each level (the first level also splits by length, as texts
    that end at different places differ). A group is settled once it has one row or its texts have
    ended, so texts are compared byte by byte as far as they agree and no digest decides equality.
    Rows of a group are counted before they are shuffled. The totals are stored before rows join them,
    since adaptive execution splits a skewed join only if neither side is aggregated right before it;
    so no task gathers a group, however large.

    Levels are written to the job's shared output folder: a lost executor repeats one level at
    most. A NULL text is an empty text. Ids must be unique and not NULL; an empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    folder = output_path(spark, "exact-groups")
    level = docs.select(F.col(id_col).alias("id"), F.lit(None).cast(docs.schema[id_col].dataType).alias("group"),
                        F.coalesce(lower_ascii(F.col(text_col)), F.lit("")).cast("binary").alias("rest"))
    settled, width, number = [], first_digit, 0
    while number == 0 or not level.isEmpty():
        split = level.select("*", F.octet_length("rest").alias("size"),
                             F.substring("rest", 1, width).alias("digit"))
        keys = ["size", "digit"] + ["group"] * (number > 0)
        (split.groupBy(*keys).agg(F.max("id").alias("keep"), F.count(F.lit(1)).alias("rows"))
         .write.parquet(f"{folder}/totals={number}"))
        totals = spark.read.parquet(f"{folder}/totals={number}").drop("totals")
        ended = (F.col("rows") == 1) | (F.col("size") <= width)
        rest = F.when(~ended, F.expr(f"substring(rest, {width + 1})"))
        path = f"{folder}/level={number}"
        (split.drop(*["group"] * (number == 0)).join(totals, keys)
         .select("id", F.col("keep").alias("group"), "rows", rest.alias("rest")).write.parquet(path))
        done = spark.read.parquet(path)
        settled.append(done.filter(F.col("rest").isNull()).select("id", "group", "rows"))
        level = done.filter(F.col("rest").isNotNull()).select("id", "group", "rest")
        width, number = width * growth, number + 1
    out = settled[0]
    for more in settled[1:]:
        out = out.unionAll(more)
    return out.select(F.col("id").alias(id_col), F.col("group").alias("keep_id"), F.col("rows").alias("group_size"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with the largest id among equal texts, all columns kept."""
    copies = exact_groups(docs, id_col, text_col).filter(F.col(id_col) != F.col("keep_id"))
    return docs.join(copies.select(F.col(id_col).alias("_copy")), F.col(id_col) == F.col("_copy"), "left_anti")
