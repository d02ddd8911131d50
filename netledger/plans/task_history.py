"""Task-attempt history jobs: retries, worker failure rates, counters and job outcomes.

Repeated reports of one attempt are collapsed first (``attempt_id`` identifies an attempt).
A task is a distinct ``(job_id, stage_no, task_no)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordering import summarise_before
from ..operators.quality import failure_summary
from ..sources.tables import read_table

TASK = ["job_id", "stage_no", "task_no"]


def attempts(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """``columns`` of all task attempts, one row per attempt id (repeated reports are identical rows)."""
    return read_table(spark, tables_dir, "task_attempts").select("attempt_id", *columns).distinct()


def task_retry_rate_by_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, failures, kills, tasks and retried tasks per stage name."""
    per_task = attempts(spark, tables_dir, "stage", *TASK, "state").groupBy("stage", *TASK).agg(
        F.count(F.lit(1)).alias("_attempts"), F.count_if(F.col("state") == "FAILED").alias("_failed"),
        F.count_if(F.col("state") == "KILLED").alias("_killed"))
    return per_task.groupBy("stage").agg(
        F.sum("_attempts").cast("long").alias("attempts"), F.sum("_failed").cast("long").alias("failed"),
        F.sum("_killed").cast("long").alias("killed"), F.count(F.lit(1)).alias("tasks"),
        F.count_if(F.col("_attempts") > 1).alias("retried_tasks"),
    ).withColumn("retry_rate", (F.col("retried_tasks") / F.col("tasks")).cast("double"))


def tracker_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, failures, failure rate and distinct jobs per worker host."""
    return (attempts(spark, tables_dir, "tracker", "state", "job_id").groupBy("tracker")
            .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("state") == "FAILED").alias("failed"),
                 F.countDistinct("job_id").alias("jobs"))
            .select("tracker", "attempts", "failed", (F.col("failed") / F.col("attempts")).alias("failure_rate"),
                    "jobs"))


def job_counter_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter totals per (job, group, name) from successful attempts only, summed exactly."""
    ok = attempts(spark, tables_dir, "job_id", "state", "counters").filter(F.col("state") == "SUCCEEDED")
    entries = ok.select("job_id", "attempt_id", F.explode("counters").alias("c")).filter(
        F.col("c.group").isNotNull() & F.col("c.name").isNotNull() & F.col("c.value").isNotNull())
    return (entries.groupBy("job_id", F.col("c.group").alias("group"), F.col("c.name").alias("name"))
            .agg(F.sum(F.col("c.value").cast("decimal(38,0)")).cast("long").alias("value"),
                 F.countDistinct("attempt_id").alias("attempts")))


def job_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job: stages, tasks, attempts, tasks that never succeeded, status and time span."""
    per_task = attempts(spark, tables_dir, *TASK, "state", "started_at", "finished_at").groupBy(*TASK).agg(
        F.count(F.lit(1)).alias("_attempts"), F.count_if(F.col("state") == "SUCCEEDED").alias("_ok"),
        F.min("started_at").alias("_start"), F.max("finished_at").alias("_end"))
    return (per_task.groupBy("job_id").agg(
        F.countDistinct("stage_no").alias("stages"), F.count(F.lit(1)).alias("tasks"),
        F.sum("_attempts").cast("long").alias("attempts"), F.count_if(F.col("_ok") == 0).alias("failed_tasks"),
        F.min("_start").alias("started_at"), F.max("_end").alias("finished_at"))
        .select("job_id", "stages", "tasks", "attempts", "failed_tasks",
                F.when(F.col("failed_tasks") == 0, "succeeded").otherwise("failed").alias("status"),
                "started_at", "finished_at"))


def task_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per job stage and error class, each stage judged a complete, partial or total failure."""
    summary = failure_summary(attempts(spark, tables_dir, "job_id", "stage_no", "stage", "state", "error_class"), ["job_id", "stage_no"], F.col("state") == "FAILED",
                              "error_class", carry=["stage"])
    return summary.select("job_id", "stage_no", "stage", "error_class", "failures", "total", "status")


def task_attempt_durations(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Attempt run time (seconds) per stage and worker: attempts timed, median, 90th and 99th
    percentile and the longest. Attempts without an end time are left out."""
    timed = attempts(spark, tables_dir, "stage", "tracker", "started_at", "finished_at").filter(F.col("finished_at").isNotNull()).withColumn(
        "_secs", (F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1_000_000)
    q = F.percentile_approx("_secs", [0.5, 0.9, 0.99], accuracy)
    return (timed.groupBy("stage", "tracker")
            .agg(F.count(F.lit(1)).alias("attempts"), q.alias("_q"), F.max("_secs").alias("max_seconds"))
            .select("stage", "tracker", "attempts", F.col("_q")[0].alias("p50_seconds"),
                    F.col("_q")[1].alias("p90_seconds"), F.col("_q")[2].alias("p99_seconds"), "max_seconds"))


def tracker_peak_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per worker: attempts, the most that ran at once and when first, and seconds with any running.

    An attempt runs up to, not including, its end; those without a later end are left out.
    """
    runs = attempts(spark, tables_dir, "tracker", "started_at", "finished_at").filter("finished_at > started_at")
    edges = F.explode(F.array(F.struct(F.col("started_at").alias("at"), F.lit(1).alias("starts"), F.lit(1).alias("change")),
                              F.struct(F.col("finished_at").alias("at"), F.lit(0).alias("starts"), F.lit(-1).alias("change"))))
    changes = (runs.select("tracker", edges.alias("e")).groupBy("tracker", F.col("e.at").alias("at"))
               .agg(F.sum("e.starts").alias("starts"), F.sum("e.change").alias("change")))
    seen = summarise_before(changes, ["tracker"], ["at"], sums={"before": "change"}, maxima={"since": "at"})
    running = F.coalesce("before", F.lit(0)) + F.col("change")
    busy = F.when(F.col("before") > 0, F.unix_micros("at") - F.unix_micros("since"))
    return (seen.groupBy("tracker").agg(F.sum("starts").alias("attempts"), F.sum(busy).alias("_busy"),
                                        F.min(F.struct((-running).alias("r"), "at")).alias("_peak"))
            .select("tracker", "attempts", (-F.col("_peak.r")).alias("peak_running"), F.col("_peak.at").alias("peak_at"),
                    F.expr("_busy div 1000000").alias("busy_seconds")))


def job_time_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each job's time went, in microseconds: with a successful attempt running, with only others
    running, or with none.

    An attempt runs up to, not including, its end; those without a later end are left out.
    """
    runs = attempts(spark, tables_dir, "job_id", "state", "started_at", "finished_at").filter("finished_at > started_at")
    ends = F.explode(F.array(F.struct(F.col("started_at").alias("at"), F.lit(1).alias("change")),
                             F.struct(F.col("finished_at").alias("at"), F.lit(-1).alias("change"))))
    useful = F.when(F.col("state") == "SUCCEEDED", F.col("e.change")).otherwise(0)
    changes = (runs.select("job_id", "state", ends.alias("e")).groupBy("job_id", F.col("e.at").alias("at"))
               .agg(F.sum("e.change").alias("change"), F.sum(useful).alias("useful_change")))
    seen = summarise_before(changes, ["job_id"], ["at"], sums={"running": "change", "useful": "useful_change"},
                            maxima={"since": "at"})
    span = F.unix_micros("at") - F.unix_micros("since")

    def total(when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, span)), F.lit(0))

    return seen.groupBy("job_id").agg(
        total(F.lit(True)).alias("total_us"), total(F.col("useful") > 0).alias("useful_us"),
        total((F.col("useful") == 0) & (F.col("running") > 0)).alias("lost_us"), total(F.col("running") == 0).alias("idle_us"))
