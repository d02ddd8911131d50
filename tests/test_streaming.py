"""Streaming jobs: exactly-once output across stops, restarts and re-delivered lines."""

from pyspark.sql import functions as F

from netledger.functions import request_time
from netledger.streaming.log_stream import new_lines, store_keys
from netledger.streaming import (hourly_counts, outcome_counts, stream_attribution, stream_dedupe,
                                 stream_hourly_counts, stream_outcome_counts)


# Made up for the test: three arrivals of log lines, the third re-delivering earlier lines.
ARRIVALS = [
    [("a.log", 0, '10.0.0.1 - - [05/Nov/2026:04:10:00 +0000] "GET / HTTP/1.1" 200 10 "-" "x"', "2026-11-05 04:10:05"),
     ("a.log", 70, '10.0.0.2 - - [05/Nov/2026:04:20:00 +0000] "GET / HTTP/1.1" 200 20 "-" "x"', "2026-11-05 04:20:01"),
     ("a.log", 140, "junk", "2026-11-05 04:30:00")],
    [("b.log", 0, '10.0.1.9 - - [05/Nov/2026:01:00:00 +0000] "GET / HTTP/1.1" 404 5 "-" "x"', "2026-11-05 05:30:00"),
     ("b.log", 70, '10.0.0.3 - - [05/Nov/2026:05:40:00 +0000] "GET / HTTP/1.1" 200 30 "-" "x"', "2026-11-05 05:41:00")],
    [("a.log", 0, '10.0.0.1 - - [05/Nov/2026:04:10:00 +0000] "GET / HTTP/1.1" 200 10 "-" "x"', "2026-11-05 04:10:05"),
     ("b.log", 70, '10.0.0.3 - - [05/Nov/2026:05:40:00 +0000] "GET / HTTP/1.1" 200 30 "-" "x"', "2026-11-05 05:41:00"),
     # New, but ingested on an earlier day than anything above.
     ("c.log", 0, '10.0.0.4 - - [03/Nov/2026:23:10:00 +0000] "GET / HTTP/1.1" 200 10 "-" "x"', "2026-11-03 23:11:00")],
]


def arrive(spark, landing, rows):
    df = spark.createDataFrame([(f, o, line, ts) for f, o, line, ts in rows],
                               "file_name string, offset long, line string, ts string")
    df.select("file_name", "offset", "line", F.to_timestamp("ts").alias("ingested_at")).write.mode(
        "append").parquet(landing)


def networks(spark):
    return spark.createDataFrame(
        [("0a000000:0a0000ff", "NET-A", "registry-east"), ("0a000001:0a000002", "NET-B", "manual")],
        "range_key string, name string, source string").withColumn("listed_at", F.current_timestamp())


def run_all(spark, tmp_path, start):
    landing = str(tmp_path / "landing")
    for rows in ARRIVALS:
        arrive(spark, landing, rows)
        start(landing).awaitTermination()
        start(landing).awaitTermination()  # a rerun with nothing new adds nothing


def test_dedupe_stream_is_exactly_once(spark, tmp_path):
    run_all(spark, tmp_path, lambda landing: stream_dedupe(spark, landing, str(tmp_path / "t"), str(tmp_path / "c")))
    rows = spark.read.parquet(str(tmp_path / "t")).select("file_name", "offset").collect()
    assert sorted(map(tuple, rows)) == [("a.log", 0), ("a.log", 70), ("a.log", 140), ("b.log", 0), ("b.log", 70),
                                      ("c.log", 0)]


def test_attribution_stream_is_exactly_once(spark, tmp_path):
    nets = networks(spark)
    run_all(spark, tmp_path, lambda landing: stream_attribution(spark, landing, nets, str(tmp_path / "m"),
                                                                str(tmp_path / "c")))
    got = sorted((r.file_name, r.offset, r.ip, r.name) for r in spark.read.parquet(str(tmp_path / "m")).collect())
    assert got == [("a.log", 0, "10.0.0.1", "NET-A"), ("a.log", 0, "10.0.0.1", "NET-B"),
                   ("a.log", 70, "10.0.0.2", "NET-A"), ("a.log", 70, "10.0.0.2", "NET-B"),
                   ("b.log", 70, "10.0.0.3", "NET-A"), ("c.log", 0, "10.0.0.4", "NET-A")]


def test_hourly_counts_set_late_lines_aside(spark, tmp_path):
    nets = networks(spark)
    out = str(tmp_path / "o")
    run_all(spark, tmp_path, lambda landing: stream_hourly_counts(spark, landing, nets, out, str(tmp_path / "c")))
    got = sorted((r.name, r.hour.hour, r.requests) for r in hourly_counts(spark, out).collect())
    assert got == [("NET-A", 4, 2), ("NET-A", 5, 1), ("NET-A", 23, 1), ("NET-B", 4, 2)]
    late = spark.read.parquet(f"{out}/late").select("file_name", "offset").collect()
    assert [tuple(r) for r in late] == [("b.log", 0)]


def test_outcome_counts_count_every_delivery(spark, tmp_path):
    out = str(tmp_path / "o")
    run_all(spark, tmp_path, lambda landing: stream_outcome_counts(spark, landing, out, str(tmp_path / "c")))
    got = {r.name: r.value for r in outcome_counts(spark, out).collect()}
    assert got == {"no address": 1, "bad address": 0, "valid": 7, "total": 8}


def test_a_replayed_batch_neither_loses_nor_repeats_lines(spark, tmp_path):
    keys = str(tmp_path / "keys")
    lines = spark.createDataFrame([("a.log", 0, "x", "2026-11-05 04:10:05"), ("a.log", 9, "y", "2026-11-04 01:00:00")],
                                  "file_name string, offset long, line string, ts string")
    batch = lines.withColumn("ingested_at", F.to_timestamp("ts")).drop("ts")
    store_keys(new_lines(batch, 0, keys), 0, keys)
    assert new_lines(batch, 0, keys).count() == 2
    assert new_lines(batch, 1, keys).count() == 0


def test_request_time_does_not_depend_on_the_session_time_zone(spark):
    row = spark.createDataFrame([("- - [05/Nov/2026:04:10:00 +0000] x",)], "p string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert row.select(F.unix_seconds(request_time("p"))).first()[0] == 1793851800
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
