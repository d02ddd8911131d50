"""Data-quality reports: named counters, error budgets and stage failure summaries.

Counters are plain aggregates (``count_if``) over the data, never accumulators, so a retried
task is never counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def counter_report(df: DataFrame, group: str, counters: dict[str, Column]) -> DataFrame:
    """One row per counter: ``group, name, value``, where value counts rows meeting the condition.

    All counters come from one aggregate, so every name is present (0 when nothing counts).
    """
    agg = df.agg(*[F.count_if(cond).alias(f"_c{i}") for i, cond in enumerate(counters.values())])
    entries = F.array(*[F.struct(F.lit(name).alias("name"), F.coalesce(F.col(f"_c{i}"), F.lit(0)).alias("value"))
                        for i, name in enumerate(counters)])
    return (agg.select(F.explode(entries).alias("_e"))
            .select(F.lit(group).alias("group"), F.col("_e.name").alias("name"),
                    F.col("_e.value").cast("long").alias("value")))


def budget_status(total: Column, parsed: Column, min_ok: float = 0.9) -> Column:
    """``ok`` when nothing was rejected (so also for no input), ``warn`` when
    ``total * min_ok <= parsed``, else ``fail``."""
    return (F.when(total == parsed, F.lit("ok"))
            .when(total * F.lit(min_ok) <= parsed, F.lit("warn"))
            .otherwise(F.lit("fail")))


def error_budget(df: DataFrame, ok: Column, min_ok: float = 0.9) -> DataFrame:
    """One row ``total, parsed, rejected, status`` judging how many rows meet ``ok``."""
    agg = df.agg(F.count(F.lit(1)).alias("total"), F.count_if(ok).alias("parsed"))
    return agg.select(
        F.col("total").cast("long"), F.col("parsed").cast("long"),
        (F.col("total") - F.col("parsed")).cast("long").alias("rejected"),
        budget_status(F.col("total"), F.col("parsed"), min_ok).alias("status"))


def failure_summary(df: DataFrame, stage_keys: list[str], failed: Column, error: str,
                    carry: list[str] | None = None) -> DataFrame:
    """Failures per stage and error class, judging each stage.

    One row per error class among a stage's failed rows (NULL class is its own value), or one
    row with NULL class and 0 failures for a stage without failures. ``total`` counts the
    stage's rows; ``status`` is ``complete success``, ``partial success`` or ``total failure``.
    """
    carry = carry or []
    base = df.withColumn("_failed", failed)
    stage = base.groupBy(*stage_keys).agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in carry],
        F.count(F.lit(1)).alias("total"), F.count_if("_failed").alias("_stage_failures"))
    by_class = (base.filter("_failed").groupBy(*stage_keys, error)
                .agg(F.count(F.lit(1)).alias("failures")))
    joined = stage.join(by_class, stage_keys, "left")
    status = (F.when(F.col("_stage_failures") == 0, F.lit("complete success"))
              .when(F.col("_stage_failures") == F.col("total"), F.lit("total failure"))
              .otherwise(F.lit("partial success")))
    return joined.select(*stage_keys, *carry, F.col(error),
                         F.coalesce("failures", F.lit(0)).cast("long").alias("failures"),
                         F.col("total").cast("long"), status.alias("status"))


def stage_funnel(counts: DataFrame, stages: list[tuple[str, str, str]]) -> DataFrame:
    """Rows ``stage_no, stage, rows_in, rows_out`` from a one-row frame of counts.

    ``stages`` lists (stage, rows_in column, rows_out column) in order.
    """
    entries = F.array(*[F.struct(F.lit(i + 1).alias("stage_no"), F.lit(s).alias("stage"),
                                 F.col(i_col).cast("long").alias("rows_in"),
                                 F.col(o_col).cast("long").alias("rows_out"))
                        for i, (s, i_col, o_col) in enumerate(stages)])
    return counts.select(F.explode(entries).alias("_s")).select(
        F.col("_s.stage_no").cast("int").alias("stage_no"), "_s.stage", "_s.rows_in", "_s.rows_out")

