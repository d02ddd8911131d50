"""Sweeps that carry values between tasks, and the jobs built on them."""

import datetime as dt
import ipaddress
import random

import pytest
from pyspark.sql import functions as F

from netledger.operators import partition_by_key_fields, summarise_before
from netledger.functions.keyfields import KeyField
from netledger.plans import networks
from netledger.plans.common import valid_ranges
from netledger.plans.networks import current_listings, merge_history
from netledger.sources.tables import read_table


@pytest.mark.parametrize("partitions", [1, 7])
def test_summarise_before_equals_a_loop(spark, partitions):
    rnd = random.Random(3)
    rows = [(rnd.choice(["hot", "hot", "hot", "a", None, ""]), i, rnd.choice([None, rnd.randrange(-9, 9)])) for i in range(400)]
    df = spark.createDataFrame(rnd.sample(rows, len(rows)), "k string, at long, v long")
    got = {r["at"]: (r.total, r.top) for r in summarise_before(
        df, ["k"], ["at"], sums={"total": "v"}, maxima={"top": "v"}, partitions=partitions).collect()}
    for key, at, _ in rows:
        past = [v for k, i, v in rows if k == key and i < at and v is not None]
        assert got[at] == ((sum(past), max(past)) if past else (None, None))


def test_a_shared_span_is_spread_over_tasks(spark):
    df = spark.range(4000).select(F.concat(F.lit("10.0.0.1 "), "id").alias("line"))
    placed = partition_by_key_fields(df, "line", [KeyField.of("1,1")], 4, " ").withColumn("task", F.spark_partition_id())
    assert placed.select("part").distinct().count() == 1
    assert placed.select("task").distinct().count() > 3


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_cidr_blocks_are_the_shortest_list(spark, data_root, tables):
    tables_dir = f"{data_root}/{tables}"
    got, want, names = {}, {}, {}
    for r in networks.network_cidr_blocks(spark, tables_dir).collect():
        block = ipaddress.ip_network(r.block)
        assert block.num_addresses == r.addresses
        got.setdefault(r.name, []).append(block)
    for r in current_listings(valid_ranges(read_table(spark, tables_dir, "networks"), ("name", "source", "listed_at"))).collect():
        names.setdefault(r.name, []).extend(ipaddress.summarize_address_range(
            ipaddress.ip_address(r.range_begin), ipaddress.ip_address(r.range_end)))
    for name, blocks in names.items():
        want[name] = sorted(ipaddress.collapse_addresses(blocks))
    assert {n: sorted(b) for n, b in got.items()} == want


def test_late_listing_corrects_the_change_after_it(spark, tmp_path):
    def listed(*rows):
        return spark.createDataFrame([(1, 9, dt.datetime(2024, 1, day), name, "manual") for day, name in rows],
                                     "range_begin long, range_end long, listed_at timestamp, name string, source string")

    def changes(history):
        return [(r.listed_at.day, r.change, r.name, r.previous_name) for r in history.orderBy("listed_at").collect()]

    path = str(tmp_path / "history")
    first = listed((1, "a"), (5, "a"))
    assert changes(merge_history(spark, first, path)) == [(1, "inserted", "a", None), (5, "re-listed", "a", "a")]
    late = [(1, "inserted", "a", None), (3, "renamed", None, "a"), (5, "renamed", "a", None)]
    assert changes(merge_history(spark, listed((3, None)), path)) == late
    assert changes(merge_history(spark, first, path)) == late
