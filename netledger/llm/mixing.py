"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ordering import number_rows
from ..session import output_path

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def _finish_budget(sources: DataFrame, budget: float) -> float:
    """Virtual time at which sources served in proportion to their weights have used up ``budget``.

    A source stops at its limit, and what it leaves is shared by the others: each pass settles the
    sources that reach their limit at the time found so far, until no further one does.
    """
    time, settled = 0.0, -1
    while True:
        done = F.col("limit") <= F.col("weight") * F.lit(time)
        number, used, weight = sources.agg(F.count(F.when(done, 1)), F.sum(F.when(done, F.col("limit")).otherwise(0)),
                                           F.sum(F.when(done, 0.0).otherwise(F.col("weight")))).first()
        if not weight:
            return float("inf")
        if number == settled:
            return time
        time, settled = max(time, (budget - used) / weight), number


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1.0,), share: float = 1.0, repeats: int = 1,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 11,
                rows_per_run: int = 200_000) -> DataFrame:
    """What a mix of ``share`` times all words takes from every document.

    Sources are ordered by code point, NULL last, and take ``weights`` in turn. Every source sends its
    documents in a shuffled order, up to ``repeats`` times over. A document's virtual finish time is
    the number of words its source has sent by then, divided by the source's weight; the mix takes
    documents in the order of these times until its words are used up. Sources therefore advance
    together, and one that runs dry leaves its part to the others. The budget ends at one virtual time,
    at which each source has one document in service; it is taken if half of it or more was due.

    Columns: ``id_col``, ``size`` (words), ``source_size``, ``target`` (words due to its source),
    ``taken`` (words taken, repeats counted) and ``finish`` (virtual time of its first copy).
    :func:`in_mix_order` makes the mix itself from them.

    The order depends on ids and ``seed`` alone, so reruns agree. Words are summed in hashed runs of
    a source of about ``rows_per_run`` rows, so no task holds a source. NULL and empty texts have no
    words and are never taken; repeated rows are documents of their own; an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = output_path(spark, "mix")
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    draw = F.xxhash64(F.lit(seed), F.col(id_col))
    docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"),
                draw.alias("draw")).write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes")
    runs = max(64, -(-sized.count() // rows_per_run))
    sized = sized.withColumn("run", F.shiftrightunsigned("draw", 32) % runs)

    of_run = sized.groupBy("source", "run").agg(F.sum("size").alias("run_size"))
    numbered = number_rows(of_run.groupBy("source").agg(F.sum("run_size").alias("source_size")),
                           [F.col("source").asc_nulls_last()])
    turn = ((F.col("pos") - 1) % len(weights)).cast("int")
    sources = numbered.select("source", "source_size", (F.col("source_size") * repeats).alias("limit"),
                              F.get(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    end = _finish_budget(sources, share * total)
    sources = sources.withColumn("target", F.least(F.col("limit").cast("double"), F.col("weight") * F.lit(end)))

    before_run = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = of_run.select(F.col("source").alias("_source"), F.col("run").alias("_run"),
                           F.coalesce(F.sum("run_size").over(before_run), F.lit(0)).alias("start"))
    starts = starts.join(sources, F.col("_source").eqNullSafe(F.col("source"))).drop("source")
    in_run = (Window.partitionBy("source", "run").orderBy("draw", "id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sent = (sized.withColumn("sent", F.sum("size").over(in_run))
            .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("run") == F.col("_run")))
            .withColumn("sent", F.col("sent") + F.col("start")))
    # A copy is due once its source has sent it up to the middle.
    due = F.col("target") - F.col("sent") + F.col("size") / 2
    copies = F.when((due < 0) | (F.col("size") == 0), 0).otherwise(
        F.least(F.lit(repeats), 1 + F.floor(due / F.col("source_size"))))
    return sent.select(F.col("id").alias(id_col), "size", "source_size", "target",
                       (F.col("size") * copies).cast("long").alias("taken"), (F.col("sent") / F.col("weight")).alias("finish"),
                       (F.col("source_size") / F.col("weight")).alias("round"))


def in_mix_order(mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``id_col, copy`` (from 0) of every copy that the mix takes, sorted by virtual finish time."""
    copies = F.sequence(F.lit(0), (F.col("taken") / F.col("size")).cast("int") - 1)
    return (mixed.filter("taken > 0").withColumn("copy", F.explode(copies))
            .orderBy(F.col("finish") + F.col("copy") * F.col("round"), id_col, "copy").select(id_col, "copy"))
