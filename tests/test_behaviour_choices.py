"""Small regression cases for behaviours the library fixes on purpose (exact, whole results)."""

from pyspark.sql import functions as F

from netledger.functions import decode_range_keys, parse_client_address
from netledger.operators import group_size_profile, range_depth_histogram, secondary_sort_groups, total_order_sort
from netledger.operators.grouping import bucket_stats
from netledger.plans.attribution import merge_report_parts


def test_one_reason_per_line_and_payload_unchanged(spark):
    lines = ["10.0.0.1 - - [x] \"GET /\ta\" 200 1", "10.0.0.1", "10.0.0.300 y", "0.0.0.0 z"]
    rows = parse_client_address(spark.createDataFrame([(s,) for s in lines], "line string")).collect()
    assert [(r.ip, r.payload, r.reject_reason) for r in rows] == [
        (167772161, '- - [x] "GET /\ta" 200 1', None), (None, None, "no address"),
        (None, None, "bad address"), (0, "z", None)]


def test_bounds_stay_inside_the_address_space(spark):
    keys = ["ffffffff:ffffffff", "255.255.255.255:255.255.255.255", "100000000:00000001", "0.0.0.0:256.0.0.0"]
    got = [r.kind for r in decode_range_keys(spark.createDataFrame([(k,) for k in keys], "range_key string")).collect()]
    assert got == ["range", "range", "invalid", "invalid"]


def test_a_bucket_is_never_split_across_ordered_files(spark):
    pairs = [(k, 1) for k in range(0, 3000)] + [(k, 2) for k in range(0, 3000, 7)]
    stats = bucket_stats(spark.createDataFrame(pairs, "key long, value long"))
    parts = total_order_sort(stats, ["first_key"], 3).withColumn("p", F.spark_partition_id())
    assert parts.count() == 300 and parts.select("first_key").distinct().count() == 300


def test_items_sort_numerically_and_groups_keep_their_primary(spark):
    rows = [("B 1", 10, "v10"), ("B 1", 9, "v9"), ("B 2", 9, "w9"), ("B 1", 11, "v11")]
    got = sorted(tuple(r)[:3] for r in secondary_sort_groups(
        spark.createDataFrame(rows, "primary string, item long, value string")).collect())
    assert got == [("B 1", 9, [9]), ("B 1", 10, [10, 11]), ("B 2", 9, [9])]


def test_group_maximum_is_the_true_maximum(spark):
    df = spark.createDataFrame([("a",)] * 5 + [("b",)] * 3, "k string").repartition(4)
    assert tuple(group_size_profile(df, "k").first()) == (2, 8, 5)


def test_depth_counts_every_open_range(spark):
    df = spark.createDataFrame([(0, 100), (10, 20), (15, 16), (50, 60)], "range_begin long, range_end long")
    got = {r.depth: r.ranges for r in range_depth_histogram(df, partitions=3).collect()}
    assert got == {1: 1, 2: 2, 3: 1}


def test_merge_is_a_row_preserving_union(spark, tmp_path):
    a, b = tmp_path / "s0", tmp_path / "s1"
    a.mkdir()
    b.mkdir()
    # Made-up report lines; the same address appears in both folders and one bound is not an address.
    (a / "part-00000").write_text("10.0.0.2\t10.0.0.0\t10.0.0.255\tN\tp1\n10.0.0.2\t10.0.0.0\t10.0.0.255\tN\tp1\n")
    (b / "part-00000").write_text("10.0.0.2\t10.0.0.0\t10.0.0.255\tM\tp2\n9.0.0.1\tx\t9.0.0.9\tN\tp3\n")
    rows = merge_report_parts(spark, [str(a), str(b), str(tmp_path / "missing")]).orderBy("pos").collect()
    assert [(r.pos, r.ip, r.name) for r in rows] == [(1, "9.0.0.1", "N"), (2, "10.0.0.2", "M"), (3, "10.0.0.2", "N"),
                                                     (4, "10.0.0.2", "N")]


def test_merged_report_is_written_in_successive_parts(spark, tmp_path):
    lines = [f"10.0.{i % 7}.{i}\t10.0.0.0\t10.0.255.255\tnet\tline {i}" for i in range(200)]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(str(tmp_path / "report"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = merge_report_parts(spark, [str(tmp_path / "report")], str(tmp_path / "merged")).orderBy("pos").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = [p.read_text().splitlines() for p in sorted((tmp_path / "merged").glob("part-*"))]
    assert sum(map(bool, parts)) > 1
    assert [x for part in parts for x in part] == ["\t".join(r[1:]) for r in ranked]
    assert sorted(x for part in parts for x in part) == sorted(lines)


def test_merging_a_report_sorts_it_once_by_ready_made_columns(spark, tmp_path, monkeypatch):
    lines = [(f"10.0.0.{i % 9}\t10.0.0.0\t10.0.0.255\tnet\tline {i}",) for i in range(50)]
    spark.createDataFrame(lines, "value string").write.text(str(tmp_path / "report"))
    sorts, frame = [], type(spark.range(0))
    sort = frame.orderBy
    monkeypatch.setattr(frame, "orderBy", lambda self, *columns: sorts.append(columns) or sort(self, *columns))
    assert merge_report_parts(spark, [str(tmp_path / "report")], str(tmp_path / "merged")).count() == 50
    assert sorts == [("_ip", "_range_begin", "_range_end", "name", "payload")]
