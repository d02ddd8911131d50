"""Sources, sinks and user-function surfaces: exact round trips, offsets, bucketing and error policies."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from netledger.operators import chain_stages, map_records, reduce_sorted_groups
from netledger.plans.kv_jobs import consolidate_job_folders, sequence_file_roundtrip
from netledger.session import path_exists
from netledger.sources import (read_job_folders, read_kv_text, read_sequence_file, write_copartitioned,
                               write_kv_text, write_sequence_file)
from netledger.sources.kvtext import JobFolder, read_stored_folders

# Made up for the test: keys and values with TABs, quotes, commas and non-ASCII text.
PAIRS = [("k1", "plain"), ("k 2", 'say "hi", ok'), ("k3", "tab\there"), ("ключ", "значение ü"), ("k5", ""),
         ("k1", "plain")]


def test_sequence_file_round_trip(spark, tmp_path):
    df = spark.createDataFrame(PAIRS, "key string, value string")
    for codec in (None, "gzip", "bzip2"):
        path = str(tmp_path / f"seq-{codec}")
        write_sequence_file(df, path, codec=codec)
        back = read_sequence_file(spark, path)
        assert sorted(map(tuple, back.collect())) == sorted(PAIRS)


def test_kv_text_round_trip_and_overwrite_rule(spark, tmp_path):
    pairs = [p for p in PAIRS if "\t" not in p[0]]
    df = spark.createDataFrame(pairs, "key string, value string")
    path = str(tmp_path / "kv")
    write_kv_text(df, path)
    assert sorted(map(tuple, read_kv_text(spark, path).collect())) == sorted(pairs)
    with pytest.raises(AnalysisException):
        write_kv_text(df, path)
    write_kv_text(df.limit(1), path, overwrite=True)
    assert read_kv_text(spark, path).count() == 1


def test_job_folders_take_only_part_files(spark, tmp_path):
    folder = tmp_path / "job"
    folder.mkdir()
    (folder / "part-00000").write_text("a\t1\nb\t2\n")
    (folder / "part-00001").write_text("c\n")
    (folder / "part-00000.tmp").write_text("x\t9\n")
    (folder / "_logs").mkdir()
    (folder / "_logs" / "part-00000").write_text("y\t9\n")
    got = read_job_folders(spark, {"job": str(folder), "gone": str(tmp_path / "missing")})
    assert sorted((r.dataset, r.key, r.value) for r in got.collect()) == [
        ("job", "a", "1"), ("job", "b", "2"), ("job", "c", "")]


def test_bucketed_tables_join_without_exchange(spark, tmp_path):
    df = spark.range(2000).select((F.col("id") % 97).cast("string").alias("host"), F.col("id").alias("v"))
    a = write_copartitioned(df, "bucket_a", "host", 16, str(tmp_path / "a"))
    b = write_copartitioned(df, "bucket_b", "host", 16, str(tmp_path / "b"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, df.collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = a.join(b.withColumnRenamed("v", "w"), "host")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert joined.count() == df.groupBy("host").count().select(F.sum(F.col("count") ** 2)).first()[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_files_of_a_bucket_hold_successive_keys(spark, tmp_path):
    df = spark.range(3000).select(F.concat(F.lit("h"), F.col("id") % 400).alias("host"), F.col("id").alias("v"))
    write_copartitioned(df, "bucket_c", "host", 3, str(tmp_path / "c"))
    buckets = {}
    for file in sorted((tmp_path / "c").glob("part-*.parquet")):
        hosts = [r.host for r in spark.read.parquet(str(file)).coalesce(1).collect()]
        buckets.setdefault(file.name.partition("_")[2], []).extend(hosts)
    assert len(buckets) == 3 and sum(map(len, buckets.values())) == 3000
    assert all(hosts == sorted(hosts) for hosts in buckets.values())


def explode_words(record, state):
    if record["text"] is None:
        raise ValueError("no text")
    return [{"word": w, "n": state["n"]} for w in record["text"].split()]


def test_map_records_policies(spark):
    df = spark.createDataFrame([("a b",), (None,), ("",), ("c",)], "text string")
    out = map_records(df, explode_words, "word string, n long", setup=lambda: {"n": 1}, on_error="skip",
                      skip=(ValueError,))
    rows = out.collect()
    assert sorted(r.word for r in rows if r.error_class is None) == ["a", "b", "c"]
    assert [r.error_class for r in rows if r.error_class] == ["ValueError"]
    with pytest.raises(Exception):
        map_records(df, explode_words, "word string, n long", setup=lambda: {"n": 1}).collect()


def test_reduce_sorted_groups_sees_rows_in_order(spark):
    rows = [(g, i, f"v{i}") for g in ("x", "y", "z") for i in (5, 3, 9, 1)]
    df = spark.createDataFrame(rows, "g string, i long, v string")

    def order(key, it):
        yield {"g": key[0], "items": ",".join(str(r["i"]) for r in it)}

    got = sorted(tuple(r) for r in reduce_sorted_groups(df, ["g"], ["i"], order, "g string, items string").collect())
    assert got == [(g, "1,3,5,9") for g in ("x", "y", "z")]


def test_chain_stages_funnel(spark):
    df = spark.range(100)
    result, funnel = chain_stages(df, [("even", lambda d: d.filter("id % 2 = 0")),
                                       ("double", lambda d: d.union(d)),
                                       ("small", lambda d: d.filter("id < 10"))])
    assert result.count() == 10
    assert funnel() == [("even", 100, 50), ("double", 50, 100), ("small", 100, 10)]


def test_read_long_pairs_is_strict(spark, tmp_path):
    from netledger.sources import read_long_pairs

    good = tmp_path / "good"
    good.mkdir()
    (good / "part-00000").write_text("17\t90210\n-3\t+4\n")
    assert sorted(map(tuple, read_long_pairs(spark, str(good)).collect())) == [(-3, 4), (17, 90210)]
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "part-00000").write_text("17\t90210\n1.5\t2\n")
    with pytest.raises(Exception, match="1.5"):
        read_long_pairs(spark, str(bad)).collect()


def test_log_table_load_is_idempotent(spark, tmp_path):
    from netledger.plans.logs import load_log_once

    # Made-up lines; the second load re-delivers one line and adds one new line.
    first = spark.createDataFrame([("a", 0, "x", "2026-11-02 01:00:00"), ("a", 0, "x", "2026-11-02 01:00:00"),
                                   ("b", 5, "y", "2026-11-03 02:00:00")], "file_name string, offset long, line string, t string")
    second = spark.createDataFrame([("b", 5, "y", "2026-11-03 02:00:00"), ("c", 9, "z", "2026-11-03 03:00:00")],
                                   "file_name string, offset long, line string, t string")
    path = str(tmp_path / "log")
    for df in (first, first, second, second):
        table = load_log_once(df.withColumn("ingested_at", F.to_timestamp("t")).drop("t"), path)
    assert sorted((r.file_name, r.offset) for r in table.collect()) == [("a", 0), ("b", 5), ("c", 9)]


def _job_folders(spark, root):
    """Three made-up job folders: text, binary and long pairs, the first also with an unfinished file."""
    rows = spark.createDataFrame([("a", "1\t2"), ("", ""), ("\u00e9 ", "x"), ("a", "1\t2")], "key string, value string")
    write_kv_text(rows, f"{root}/notes")
    (root / "notes" / "part-00000.tmp").write_text("unfinished\t1\n")
    write_sequence_file(rows, f"{root}/runs")
    write_kv_text(spark.createDataFrame([(-5, 7), (9, 2 ** 63 - 1)], "key long, value long"), f"{root}/pairs")
    return {"notes": JobFolder(f"{root}/notes"), "runs": JobFolder(f"{root}/runs", "binary"),
            "pairs": JobFolder(f"{root}/pairs", "long pairs")}


def test_folders_of_several_formats_make_one_table(spark, tmp_path, caplog):
    folders = _job_folders(spark, tmp_path)
    rows = [tuple(r) for r in read_stored_folders(spark, folders | {"gone": JobFolder(f"{tmp_path}/gone")}).collect()]
    assert "gone" in caplog.text
    of = {name: sorted(r[1:] for r in rows if r[0] == name) for name in ("notes", "runs")}
    assert of["notes"] == of["runs"] == sorted([("a", "1\t2", None, None)] * 2 + [("", "", None, None), ("\u00e9 ", "x", None, None)])
    assert sorted(r for r in rows if r[0] == "pairs") == [("pairs", None, None, -5, 7), ("pairs", None, None, 9, 2 ** 63 - 1)]
    fewer = read_stored_folders(spark, {k: folders[k] for k in ("runs", "pairs")}).collect()
    assert sorted(map(str, fewer)) == sorted(str(r) for r in read_stored_folders(spark, folders).filter("dataset <> 'notes'").collect())


def test_one_bad_number_stores_nothing(spark, tmp_path):
    folders = _job_folders(spark, tmp_path)
    (tmp_path / "pairs" / "part-00009").write_text("12\t1 2\n")
    with pytest.raises(Exception, match="unparseable value: '1 2'"):
        consolidate_job_folders(spark, folders, f"{tmp_path}/out")
    assert not path_exists(spark, f"{tmp_path}/out/_SUCCESS")


def test_unknown_format_is_named(spark):
    with pytest.raises(ValueError, match="parchment"):
        read_stored_folders(spark, {"a": JobFolder("/nowhere", "parchment")})


def test_sequence_files_hold_the_same_rows_with_and_without_compression(spark, data_root):
    copies = [sorted(map(tuple, sequence_file_roundtrip(spark, f"{data_root}/odd", codec).collect())) for codec in (None, "gzip", "bzip2")]
    assert copies[0] and copies[0] == copies[1] == copies[2]
