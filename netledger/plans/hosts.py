"""Host-record jobs: three-way joins of inventory, owners and alerts records on host name.

Hosts are compared byte for byte; ``host_key_variants`` finds the names that differ only by
case, padding or a trailing dot and so silently miss in these joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.multijoin import (flatten_join_slots as flatten_slots, join_arity_histogram as arity_histogram,
                                   multi_join, number_duplicates, override_join)
from ..operators.ordering import number_rows, summarise_before
from ..session import output_path
from ..sources.bucketed import write_copartitioned
from ..sources.tables import read_table

# Join inputs in order; the override join keeps the last input holding a host.
HOST_SOURCES = ["inventory", "owners", "alerts"]
JOIN_COLUMNS = ["host", "inventory_fact_id", "inventory_value", "owners_fact_id", "owners_value",
                "alerts_fact_id", "alerts_value", "dup_index", "dup_count", "dup_label"]


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "host_facts")


def host_inputs(facts: DataFrame, columns: tuple[str, ...] = ("fact_id", "value")) -> list[tuple[str, DataFrame]]:
    """The three join inputs, in order, each ``host`` plus ``columns``."""
    return [(s, facts.filter(F.col("source") == s).select("host", *columns)) for s in HOST_SOURCES]


def join_host_facts_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-way inner join on host with duplicate numbering by the inputs' fact ids."""
    joined = multi_join(host_inputs(_facts(spark, tables_dir)), "host", ["fact_id", "value"], how="inner",
                        order_by=["fact_id"])
    return joined.select(*JOIN_COLUMNS)


def join_host_facts_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-way full outer join on host; absent inputs are NULL, numbering orders NULLs first."""
    joined = multi_join(host_inputs(_facts(spark, tables_dir)), "host", ["fact_id", "value"], how="full",
                        order_by=["fact_id"])
    return joined.select(*JOIN_COLUMNS)


def join_host_facts_override(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, every record of the last input (inventory, owners, alerts) that holds the host."""
    inputs = host_inputs(_facts(spark, tables_dir), ("fact_id", "value", "recorded_at"))
    return override_join(inputs, "host").select("host", "source", "fact_id", "value", "recorded_at")


def flatten_join_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each inner-join tuple, numbered 1..N, unpivoted into one row per input slot."""
    joined = multi_join(host_inputs(_facts(spark, tables_dir)), "host", ["fact_id", "value"], how="inner",
                        number=False)
    numbered = number_rows(joined, col="tuple_no")
    return flatten_slots(numbered, "host", HOST_SOURCES, ["fact_id", "value"]).select(
        "tuple_no", "host", F.col("slot").cast("int"), "fact_id", "value")


def join_arity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: how many inputs hold it and how many rows the outer join makes for it."""
    return arity_histogram(host_inputs(_facts(spark, tables_dir), ()), "host")


def number_duplicate_host_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label records repeating a (source, host) key with ``[i of n]``, ordered by fact id."""
    facts = _facts(spark, tables_dir)
    return number_duplicates(facts, ["source", "host"], ["fact_id", "recorded_at", "value"]).select(
        "fact_id", "source", "host", "value", "dup_index", "dup_count", "dup_label")


def write_copartitioned_host_facts(spark: SparkSession, tables_dir: str, buckets: int = 16,
                                   table: str | None = None, path: str | None = None) -> DataFrame:
    """Store host records bucketed by host into ``buckets`` buckets, sorted by host, and read them back."""
    path = path or output_path(spark, "host-facts-bucketed")
    table = table or "host_facts_by_host_" + path.rsplit("-", 1)[-1]
    facts = _facts(spark, tables_dir).select("fact_id", "source", "host", "value", "recorded_at")
    return write_copartitioned(facts, table, "host", buckets, path)


def normalized_host() -> Column:
    """Host name without outer spaces and TABs, lower-cased, without one trailing dot."""
    return F.regexp_replace(F.lower(F.btrim(F.col("host"), F.lit(" \t"))), r"\.\z", "")


def host_key_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised host names written in at least two raw forms, with their rows and sources."""
    facts = _facts(spark, tables_dir)
    grouped = facts.withColumn("normalized_host", normalized_host()).groupBy("normalized_host").agg(
        F.array_sort(F.collect_set("host")).alias("variants"), F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("source")).alias("sources"))
    return grouped.filter(F.size("variants") >= 2)


def _value_field(name: str) -> Column:
    """Text after the first ``name=`` that begins a word of ``value``; NULL when absent or empty."""
    return F.nullif(F.regexp_extract("value", rf"(?:^|[ \t]){name}=([^ \t]*)", 1), F.lit(""))


def route_alerts_to_oncall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alert with the team and on-call contact of its host's latest owners record at that time.

    Owners and alerts are read in one time order per host, so each alert takes the last owner before it
    without being joined to all of them.
    """
    fields = {"severity": "sev", "check_name": "check", "team": "team", "oncall": "oncall"}
    facts = (_facts(spark, tables_dir).filter(F.col("source").isin("owners", "alerts"))
             .select("fact_id", normalized_host().alias("normalized_host"), "recorded_at",
                     (F.col("source") == "alerts").alias("alert"), *[_value_field(f).alias(c) for c, f in fields.items()])
             .distinct())
    owner = F.when(~F.col("alert") & F.col("team").isNotNull(), F.struct("recorded_at", "fact_id", "team", "oncall"))
    seen = summarise_before(facts, ["normalized_host"], ["recorded_at", "alert", "fact_id"], maxima={"owner": owner})
    return seen.filter("alert").select("fact_id", "normalized_host", "recorded_at", "severity", "check_name",
                                       F.col("owner.team").alias("team"), F.col("owner.oncall").alias("oncall"))


def build_host_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per normalised host name: hardware, owner and alert history.

    Each hardware field comes from the latest inventory record that has it, so a newer record without
    the field does not erase it; team and contact come together from the latest owners record with a team.
    """
    hardware = ["rack", "os", "cpu", "mem"]
    facts = _facts(spark, tables_dir).select(
        "fact_id", normalized_host().alias("normalized_host"), "source", "recorded_at",
        *[_value_field(f).alias(f) for f in (*hardware, "team", "oncall")]).distinct()

    def latest(source: str, field: str, *more: str) -> Column:
        return F.max(F.when((F.col("source") == source) & F.col(field).isNotNull(),
                            F.struct("recorded_at", "fact_id", field, *more)))

    alert = F.col("source") == "alerts"
    return (facts.groupBy("normalized_host")
            .agg(*[latest("inventory", f)[f].alias(f) for f in hardware], latest("owners", "team", "oncall").alias("_owner"),
                 F.count_if(alert).alias("alerts"), F.max(F.when(alert, F.col("recorded_at"))).alias("last_alert_at"))
            .select("normalized_host", *hardware, "_owner.team", "_owner.oncall", "alerts", "last_alert_at"))
