"""Operators checked against brute-force versions, hand-worked cases and plan properties."""

import random

import pytest
from pyspark.sql import functions as F

from netledger.functions import KeyField
from netledger.operators import (bucket_stats, coverage_intervals, error_budget, merge_values_csv, multi_join,
                                 number_rows, overlap_pairs, override_join, partition_by_key_fields,
                                 range_depth_histogram, range_join, sampled_split_points, secondary_sort_groups,
                                 split_ranges, total_order_sort)
from netledger.operators.intervals import points_within
from netledger.operators.ordering import previous_in_order
from netledger.operators.range_join import hot_bins
from netledger.operators.shards import shard_load


def brute_pairs(points, ranges):
    return sorted((p, b, e) for p in points for (b, e) in ranges if b <= p <= e)


def test_nested_ranges_match_exactly(spark):
    ranges = spark.createDataFrame([(0, 100), (10, 20)], "range_begin long, range_end long")
    points = spark.createDataFrame([(10,), (20,), (50,), (101,)], "ip long")
    got = range_join(points, ranges, bin_bits=4).groupBy("ip").count().collect()
    assert {r.ip: r["count"] for r in got} == {10: 2, 20: 2, 50: 1}


@pytest.mark.parametrize("bin_bits,strategy", [(2, "shuffle"), (6, "broadcast"), (16, "auto"), (30, "shuffle")])
def test_range_join_equals_brute_force(spark, bin_bits, strategy):
    rnd = random.Random(bin_bits)
    ranges = []
    for _ in range(60):
        b = rnd.randrange(0, 5000)
        ranges.append((b, b + rnd.choice([0, 1, 3, 50, 700, 4000])))
    ranges += [ranges[0], ranges[1]]  # repeated range rows multiply matches
    points = [rnd.randrange(0, 9000) for _ in range(400)] + [ranges[3][0], ranges[3][1], 0, 4294967295]
    rdf = spark.createDataFrame(ranges, "range_begin long, range_end long")
    pdf = spark.createDataFrame([(p,) for p in points], "ip long")
    got = sorted(tuple(r) for r in range_join(pdf, rdf, bin_bits=bin_bits, strategy=strategy)
                 .select("ip", "range_begin", "range_end").collect())
    assert got == brute_pairs(points, ranges)


def test_left_range_join_keeps_unmatched(spark):
    ranges = spark.createDataFrame([(0, 10)], "range_begin long, range_end long")
    points = spark.createDataFrame([(5,), (50,), (50,)], "ip long")
    got = sorted((r.ip, r.range_begin) for r in range_join(points, ranges, how="left").collect())
    assert got == [(5, 0), (50, None), (50, None)]


def test_range_join_plan_is_an_equi_join(spark):
    ranges = spark.createDataFrame([(0, 100)], "range_begin long, range_end long")
    points = spark.range(10).select(F.col("id").alias("ip"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for strategy in ("broadcast", "shuffle"):
            plan = range_join(points, ranges, strategy=strategy)._jdf.queryExecution().executedPlan().toString()
            assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
            assert ("BroadcastHashJoin" in plan) == (strategy == "broadcast")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_split_ranges_tile_and_stay_in_shard(spark):
    full = spark.createDataFrame([(0, 4294967295)], "range_begin long, range_end long")
    frags = sorted((r.shard, r.frag_begin, r.frag_end) for r in split_ranges(full, 4).collect())
    assert frags == [(0, 0, 0x40000000), (1, 0x40000001, 0x80000000), (2, 0x80000001, 0xC0000000),
                     (3, 0xC0000001, 0xFFFFFFFF)]
    rnd = random.Random(5)
    rows = []
    for _ in range(200):
        b = rnd.randrange(0, 2 ** 32)
        rows.append((b, min(2 ** 32 - 1, b + rnd.choice([0, 1, 2 ** 20, 2 ** 30, 2 ** 31]))))
    df = spark.createDataFrame(rows, "range_begin long, range_end long")
    span = 2 ** 32 // 10
    by_range = {}
    for r in split_ranges(df, 10).collect():
        first = 0 if r.shard == 0 else r.shard * span + 1
        last = 2 ** 32 - 1 if r.shard == 9 else (r.shard + 1) * span
        assert first <= r.frag_begin <= r.frag_end <= last
        by_range.setdefault((r.range_begin, r.range_end), []).append((r.frag_begin, r.frag_end))
    for (b, e), parts in by_range.items():
        parts.sort()
        assert parts[0][0] == b and parts[-1][1] == e
        assert all(parts[i][1] + 1 == parts[i + 1][0] for i in range(len(parts) - 1))
    load = {r.shard: r.fragments for r in shard_load(split_ranges(df, 10), 10).collect()}
    assert sorted(load) == list(range(10)) and sum(load.values()) == sum(len(p) for p in by_range.values())


def brute_cover(intervals):
    merged = []
    for b, e in sorted(set(intervals)):
        if merged and b <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], e)
            merged[-1][2] += 1
        else:
            merged.append([b, e, 1])
    return [(b, e, e - b + 1, n) for b, e, n in merged]


def test_coverage_intervals_equal_brute_force(spark):
    rnd = random.Random(11)
    rows = [(b, b + rnd.randrange(0, 30)) for b in (rnd.randrange(0, 2000) for _ in range(300))]
    rows += [(2031, 2040), (2041, 2050), (5000, 5000)]  # touching ranges merge, a lone point stays
    df = spark.createDataFrame(rows, "range_begin long, range_end long")
    got = sorted(tuple(r) for r in coverage_intervals(df, partitions=5).collect())
    assert got == brute_cover(rows)


def test_overlap_pairs_and_depth_equal_brute_force(spark):
    rnd = random.Random(3)
    rows = [(b, b + rnd.randrange(0, 40)) for b in (rnd.randrange(0, 600) for _ in range(80))]
    rows += [rows[0]]
    df = spark.createDataFrame(rows, "range_begin long, range_end long")
    iv = sorted(set(rows))
    want = []
    for i, a in enumerate(iv):
        for c in iv[i + 1:]:
            if c[0] <= a[1]:
                nested = (a[0] <= c[0] and c[1] <= a[1]) or (c[0] <= a[0] and a[1] <= c[1])
                want.append((*a, *c, "nested" if nested else "partial"))
    assert sorted(tuple(r) for r in overlap_pairs(df, bin_bits=4).collect()) == sorted(want)
    depth = {}
    for b, _ in rows:
        d = sum(1 for rb, re in rows if rb <= b <= re)
        depth[d] = depth.get(d, 0) + 1
    got = {r.depth: r.ranges for r in range_depth_histogram(df, partitions=5).collect()}
    assert got == depth and sum(got.values()) == len(rows)


def join_inputs(spark):
    """Keys a{i}:b{j}:c{k} held i, j and k times by inputs a, b and c (all-zero key left out)."""
    data = {"a": [], "b": [], "c": []}
    for i in range(3):
        for j in range(3):
            for k in range(3):
                if i == j == k == 0:
                    continue
                key = f"a{i}:b{j}:c{k}"
                for name, n in (("a", i), ("b", j), ("c", k)):
                    data[name] += [(key, f"{name}{x}") for x in range(n)]
    return [(n, spark.createDataFrame(rows, "key string, v string")) for n, rows in data.items()]


def test_join_goldens(spark):
    inputs = join_inputs(spark)
    inner = multi_join(inputs, "key", ["v"], how="inner", order_by=["v"])
    outer = multi_join(inputs, "key", ["v"], how="full", order_by=["v"])
    assert inner.count() == 27 and outer.count() == 63
    assert override_join(inputs, "key").count() == 39
    for df in (inner, outer):
        for key, group in df.groupBy("key").agg(F.collect_list(F.struct("a_v", "b_v", "c_v", "dup_index"))
                                                .alias("g")).collect():
            ordered = sorted(group, key=lambda s: s.dup_index)
            assert [s.dup_index for s in ordered] == list(range(1, len(group) + 1))
            tuples = [tuple("" if x is None else x for x in s[:3]) for s in ordered]
            assert tuples == sorted(tuples)


@pytest.mark.parametrize("hot_rows", ["1", "1000000"])
def test_join_numbering_with_repeated_rows(spark, hot_rows):
    spark.conf.set("spark.netledger.hotGroupRows", hot_rows)
    try:
        check_join_numbering_with_repeated_rows(spark)
    finally:
        spark.conf.unset("spark.netledger.hotGroupRows")


def check_join_numbering_with_repeated_rows(spark):
    a = spark.createDataFrame([("h", 1), ("h", 1), ("h", 2)], "host string, fact_id long")
    b = spark.createDataFrame([("h", 5), ("h", 4)], "host string, fact_id long")
    rows = multi_join([("x", a), ("y", b)], "host", ["fact_id"]).orderBy("dup_index").collect()
    assert [(r.x_fact_id, r.y_fact_id) for r in rows] == [(1, 4), (1, 4), (1, 5), (1, 5), (2, 4), (2, 5)]
    assert [r.dup_label for r in rows][0] == "[1 of 6]"


def test_bucket_stats_cases(spark):
    df = spark.createDataFrame([(-9, -4), (9, -1)], "key long, value long")
    assert [tuple(r) for r in bucket_stats(df).collect()] == [(-9, -2, 2, -4, -1, 3)]
    big = spark.createDataFrame([(1, 9223372036854775807), (2, 9223372036854775807)], "key long, value long")
    assert bucket_stats(big).first()["avg"] == 9223372036854775807


def test_merge_values_csv_quoting(spark):
    df = spark.createDataFrame([(1, 'a"b'), (1, "c"), (1, "c"), (2, "")], "key long, value string")
    got = {r.key: (r.values_csv, r.value_count) for r in merge_values_csv(df).collect()}
    assert got == {1: ('"a""b","c","c"', 3), 2: ('""', 1)}


def test_secondary_sort_summary(spark):
    rows = [("B 1", 7, "Item 7 from piece 4 line 17"), ("B 1", 5, "Item 5 from piece 4 line 2"),
            ("B 1", 9, "nothing here"), ("B 1", 10, "no number"), ("B 2", -1, "x -3 y")]
    df = spark.createDataFrame(rows, "primary string, item long, value string")
    got = sorted(tuple(r) for r in secondary_sort_groups(df).collect())
    assert got == [("B 1", 5, [5, 7, 9], "5, 7: Item 5 from piece 4 line 2, Item 7 from piece 4 line 17, nothing here"),
                   ("B 1", 10, [10], "no number"), ("B 2", -1, [-1], "-3: x -3 y")]


@pytest.mark.parametrize("total,parsed,status", [(10, 10, "ok"), (10, 9, "warn"), (10, 8, "fail"), (0, 0, "ok")])
def test_error_budget(spark, total, parsed, status):
    df = spark.createDataFrame([(i < parsed,) for i in range(total)], "ok boolean")
    assert error_budget(df, F.col("ok")).first()["status"] == status


def test_number_rows_follows_order_for_any_partitioning(spark):
    rnd = random.Random(2)
    vals = [rnd.randrange(0, 50) for _ in range(500)]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(vals)], "v long, i long").repartition(7)
    for parts in (1, 3, 8):
        rows = number_rows(df, ["v", "i"], partitions=parts).collect()
        assert sorted(r.pos for r in rows) == list(range(1, 501))
        assert [(r.v, r.i) for r in sorted(rows, key=lambda r: r.pos)] == sorted((v, i) for i, v in enumerate(vals))


def test_previous_in_order_equals_lag_with_a_hot_key(spark):
    rnd = random.Random(9)
    rows = [(0 if rnd.random() < 0.4 else rnd.randrange(1, 20), rnd.randrange(0, 10 ** 6), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, t long, i long")
    got = {r.i: r.prev for r in previous_in_order(df, "k", ["t", "i"], "t", partitions=6).collect()}
    last = {}
    want = {}
    for k, t, i in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        want[i] = last.get(k)
        last[k] = t
    assert got == want


def test_total_order_parts_are_contiguous(spark):
    rnd = random.Random(4)
    df = spark.createDataFrame([(rnd.randrange(-500, 500), i) for i in range(3000)], "key long, value long")
    parts = total_order_sort(df, ["key"], 3, tie_break=["value"]).withColumn("p", F.spark_partition_id())
    spans = parts.groupBy("p").agg(F.min("key").alias("lo"), F.max("key").alias("hi")).orderBy("p").collect()
    assert len(spans) == 3
    assert all(spans[i].hi < spans[i + 1].lo for i in range(2))


def test_partition_by_key_fields_colocates(spark):
    lines = [f"10.0.0.{i % 7} - - x{i}" for i in range(300)] + ["nospace", ""]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    placed = partition_by_key_fields(df, "line", [KeyField.of("1,1")], 16, " ")
    parts = placed.groupBy(F.substring_index("line", " ", 1).alias("c")).agg(F.countDistinct("part").alias("n"))
    assert parts.filter("n > 1").count() == 0
    sorted_inside = placed.groupBy("part").agg(F.collect_list("line").alias("ls")).collect()
    assert all(r.ls == sorted(r.ls) for r in sorted_inside)


def test_sampled_split_points_balance(spark):
    df = spark.createDataFrame([(k, 0) for k in range(3000)], "key long, value long")
    splits = [r.split_key for r in sampled_split_points(df, "key", 3).orderBy("split_no").collect()]
    assert len(splits) == 2 and splits[0] <= splits[1]
    sizes = [splits[0], splits[1] - splits[0], 3000 - splits[1]]
    assert all(0.2 * 3000 <= s <= 0.5 * 3000 for s in sizes)


def test_split_points_keep_parts_balanced_on_small_samples(spark):
    df = spark.range(90).select("id").cache()
    for seed in range(50):
        first, second = (r.split_key for r in sampled_split_points(df, "id", 3, seed=100 * seed).collect())
        assert all(18 <= size <= 45 for size in (first, second - first, 90 - second)), (seed, first, second)


def test_split_points_of_one_common_key_and_of_no_keys(spark):
    same = spark.range(50).select(F.lit(7).alias("k"))
    assert [tuple(r) for r in sampled_split_points(same, "k", 3, draws=2).collect()] == [(1, 7), (2, 7)]
    assert sampled_split_points(same.filter("k < 0"), "k", 3).count() == 0


def test_hot_bins_get_sub_keys_by_their_load(spark):
    points = spark.range(1000).select(F.when(F.col("id") < 900, 1).otherwise(2).alias("_pbin"))
    assert hot_bins(points, 60) == {1: 15, 2: 2}


def test_points_within_equal_brute_force(spark):
    rnd = random.Random(5)
    points = [(ip, rnd.randrange(1, 9)) for ip in rnd.sample(range(200), 90)]
    ranges = [(b, b + rnd.choice([0, 3, 50])) for b in (rnd.randrange(0, 200) for _ in range(60))]
    found = points_within(spark.createDataFrame(points, "ip long, n long"),
                          spark.createDataFrame(ranges, "range_begin long, range_end long"), ["n"])
    assert sorted(map(tuple, found.collect())) == sorted((b, e, sum(n for ip, n in points if b <= ip <= e)) for b, e in set(ranges))


def test_outer_join_keeps_rows_without_a_key_apart(spark):
    a = spark.createDataFrame([("x", 1), ("x", 2), (None, 3)], "k string, v int")
    b = spark.createDataFrame([("x", 4), ("y", 5), (None, 6)], "k string, v int")
    joined = multi_join([("a", a), ("b", b)], "k", ["v"], how="full", number=False)
    assert sorted(map(tuple, joined.collect()), key=str) == sorted(
        [("x", 1, 4), ("x", 2, 4), ("y", None, 5), (None, 3, None), (None, None, 6)], key=str)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_hot_bins_equal_brute_force(spark, how):
    rnd = random.Random(21)
    ranges = [(b, b + rnd.choice([0, 5, 300, 3000])) for b in (rnd.randrange(0, 4000) for _ in range(50))]
    ranges += [(1000, 1200), (1100, 1100)]
    points = [1100] * 400 + [rnd.randrange(0, 6000) for _ in range(300)]  # one hot address
    rdf = spark.createDataFrame(ranges, "range_begin long, range_end long")
    pdf = spark.createDataFrame([(p, i) for i, p in enumerate(points)], "ip long, row long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = range_join(pdf, rdf, bin_bits=6, strategy="shuffle", hot_bin_rows=50, how=how)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        got = sorted((r.row, r.range_begin, r.range_end) for r in joined.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "_psalt" in plan
    want = []
    for i, p in enumerate(points):
        hits = [(b, e) for b, e in ranges if b <= p <= e]
        want += [(i, b, e) for b, e in hits] or ([(i, None, None)] if how == "left" else [])
    assert got == sorted(want, key=lambda r: (r[0], r[1] is None, r[1] or 0, r[2] or 0))


def test_number_within_groups_with_a_hot_key(spark):
    from netledger.operators.multijoin import number_duplicates

    rnd = random.Random(8)
    rows = [("hot" if rnd.random() < 0.4 else f"k{rnd.randrange(30)}", rnd.choice([None, *range(50)]), i % 3)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, a long, b long")
    spark.conf.set("spark.netledger.hotGroupRows", "100")
    try:
        got = number_duplicates(df, ["k"], ["a", "b"]).collect()
        plain = number_duplicates(df, ["k"], ["a", "b"]).count()
    finally:
        spark.conf.unset("spark.netledger.hotGroupRows")
    assert plain == len(got) == 3000
    groups = {}
    for r in got:
        groups.setdefault(r.k, []).append(r)
    for k, rs in groups.items():
        rs.sort(key=lambda r: r.dup_index)
        assert [r.dup_index for r in rs] == list(range(1, len(rs) + 1))
        assert all(r.dup_count == len(rs) for r in rs)
        keyed = [((r.a is not None, r.a or 0), r.b) for r in rs]
        assert keyed == sorted(keyed)
        assert all((r.dup_label is None) == (len(rs) == 1) for r in rs)


def test_union_inputs_keeps_every_row_and_tags_sources(spark):
    from netledger.operators import union_inputs

    a = spark.createDataFrame([(1, "x"), (1, "x")], "k long, v string")
    b = spark.createDataFrame([(2, 3.5)], "k long, w double")
    got = sorted(tuple(r) for r in union_inputs([a, b], tag="src", names=["a", "b"]).select("k", "v", "w", "src")
                 .collect())
    assert got == [(1, "x", None, "a"), (1, "x", None, "a"), (2, None, 3.5, "b")]


def test_bucket_line_format(spark):
    from netledger.operators.grouping import format_bucket_line

    df = spark.createDataFrame([(-9, -4), (9, -1), (123, 7)], "key long, value long")
    lines = sorted(r.value for r in format_bucket_line(bucket_stats(df)).collect())
    assert lines == ["  -9\t          -2   2           -4           -1            3",
                     " 123\t           7   1            7            7            0"]
