"""What reruns, interrupted writes and odd values do to jobs that store tables or run user functions."""

import pytest
from pyspark.sql import functions as F

from netledger.operators.udf import map_records, reduce_sorted_groups
from netledger.plans.attribution import daily_attribution_append
from netledger.plans.kv_jobs import read_job_output_datasets, sampled_split_points
from netledger.plans.networks import merge_registry, upsert_network_registry

LINE = '10.0.0.%d - - [05/Nov/2026:04:10:00 +0000] "GET / HTTP/1.1" 200 10 "-" "x"'


def tables(spark, folder, address):
    log = spark.createDataFrame([("a.log", 0, LINE % address, "2026-11-05 04:10:05"), ("a.log", 90, LINE % 1, "2026-11-06 00:00:00")],
                                "file_name string, offset long, line string, ts string")
    log.withColumn("ingested_at", F.to_timestamp("ts")).drop("ts").write.parquet(f"{folder}/access_log.parquet")
    nets = spark.createDataFrame([("0a000000:0a00000f", "NET", "manual")], "range_key string, name string, source string")
    nets.withColumn("listed_at", F.to_timestamp(F.lit("2026-11-01"))).write.parquet(f"{folder}/networks.parquet")
    return str(folder)


def test_a_day_is_replaced_even_when_its_rerun_matches_nothing(spark, tmp_path):
    table = str(tmp_path / "daily")
    first, second = tables(spark, tmp_path / "a", 1), tables(spark, tmp_path / "b", 99)
    for day in ("2026-11-05", "2026-11-06"):
        assert daily_attribution_append(spark, first, day, table).count() == 1
    assert daily_attribution_append(spark, second, "2026-11-05", table).count() == 0
    assert [str(r.ingest_day) for r in spark.read.parquet(table).collect()] == ["2026-11-06"]


def test_registry_reruns_and_survives_an_interrupted_merge(spark, tmp_path):
    folder, path = tables(spark, tmp_path / "t", 1), str(tmp_path / "registry")
    first = upsert_network_registry(spark, folder, path).collect()
    assert upsert_network_registry(spark, folder, path).collect() == first
    (tmp_path / "registry" / "version=2").mkdir()  # as a merge leaves it that stopped before its end
    later = spark.createDataFrame([(1, 2, "NEW", "manual", 1)], "range_begin long, range_end long, name string, source string, listings long")
    merged = merge_registry(spark, later.withColumn("listed_at", F.to_timestamp(F.lit("2026-11-02"))), path)
    assert sorted(r.name for r in merged.collect()) == ["NET", "NEW"]


def test_every_dataset_is_read(spark, tmp_path):
    lines = spark.createDataFrame([(f"jobs/{d}/part-00000", 0, "k\tv") for d in ("numbers", "other")],
                                  "path string, offset long, line string")
    lines.write.parquet(str(tmp_path / "kv_lines.parquet"))
    assert {r.dataset for r in read_job_output_datasets(spark, str(tmp_path)).collect()} == {"numbers", "other"}


def test_user_functions_get_exact_integers_and_none(spark):
    df = spark.createDataFrame([(9007199254740993, 1), (None, 2), (None, 3)], "k long, v long")
    same = map_records(df, lambda r, _: [r], "k long, v long")
    assert {(r.k, r.v) for r in same.collect()} == {(9007199254740993, 1), (None, 2), (None, 3)}
    sums = reduce_sorted_groups(df, ["k"], ["v"], lambda key, rows: [{"k": key[0], "v": sum(r["v"] for r in rows)}], "k long, v long")
    assert {(r.k, r.v) for r in sums.collect()} == {(9007199254740993, 1), (None, 5)}


def test_split_points_fail_on_a_value_that_is_no_number(spark, tmp_path):
    # Made up for the test: one pair in a hundred has a value that does not parse.
    lines = spark.range(100).select(
        F.lit("jobs/samples/part-00000").alias("path"), F.col("id").alias("offset"),
        F.concat("id", F.lit("\t"), F.when(F.col("id") == 50, "oops").otherwise("1")).alias("line"))
    lines.write.parquet(str(tmp_path / "kv_lines.parquet"))
    with pytest.raises(Exception, match="unparseable value: 'oops'"):
        sampled_split_points(spark, str(tmp_path)).collect()
