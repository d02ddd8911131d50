"""Jobs whose result SQL cannot state, checked against brute-force Python versions or their laws."""

import ipaddress
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from netledger.plans import attribution, clients, hosts, kv_jobs, logs, task_history
from netledger.plans.common import valid_log

TABLE_SETS = ["sf0.001", "odd"]


def py_span(key, f1, c1, f2, c2):
    """Reference span rule on Python strings (fields split at single spaces)."""
    fields = key.split(" ")
    starts, pos = [], 0
    for f in fields:
        starts.append(pos)
        pos += len(f) + 1
    if f1 > len(fields):
        return None
    start = starts[f1 - 1] + c1 - 1
    if start >= len(key):
        return None
    if f2 == 0 or f2 > len(fields):
        end = len(key) - 1
    elif c2 == 0:
        end = starts[f2 - 1] + len(fields[f2 - 1]) - 1
    else:
        end = min(starts[f2 - 1] + c2 - 1, len(key) - 1)
    return key[start:end + 1] if end >= start else ""


def py_numeric(span):
    if span is None:
        return None
    m = re.match(r"-?[0-9]*(\.[0-9]+)?", span)
    try:
        return float(m.group(0))
    except ValueError:
        return 0.0


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_project_log_key_fields(spark, data_root, tables):
    tables_dir = f"{data_root}/{tables}"
    got = {(r.file_name, r.offset, r.client, r.status, r.day)
           for r in logs.project_log_key_fields(spark, tables_dir).collect()}
    log = spark.read.parquet(f"{tables_dir}/access_log.parquet").collect()
    want = {(r.file_name, r.offset, py_span(r.line, 1, 1, 1, 0), py_span(r.line, 9, 1, 9, 0),
             py_span(r.line, 4, 2, 4, 12)) for r in log}
    assert got == want


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_sort_log_by_key_fields(spark, data_root, tables):
    tables_dir = f"{data_root}/{tables}"
    rows = sorted(logs.sort_log_by_key_fields(spark, tables_dir).collect(), key=lambda r: r.pos)
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))

    def key(r):
        status = py_numeric(py_span(r.line, 9, 1, 9, 0))
        client = py_span(r.line, 1, 1, 1, 0)
        s_key = (1, 0.0) if status is None else (0, -status)
        c_key = (0, b"") if client is None else (1, client.encode("utf-8"))
        return (s_key, c_key, r.file_name.encode("utf-8"), r.offset)

    assert [key(r) for r in rows] == sorted(key(r) for r in rows)


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_partition_log_by_key_fields(spark, data_root, tables):
    tables_dir = f"{data_root}/{tables}"
    parts = logs.partition_log_by_key_fields(spark, tables_dir)
    log = spark.read.parquet(f"{tables_dir}/access_log.parquet")
    assert parts.count() == log.count()
    span = {(r.file_name, r.offset): py_span(r.line, 1, 1, 1, 0) for r in log.collect()}
    placed = {}
    for r in parts.collect():
        assert 0 <= r.part <= 15
        placed.setdefault(span[(r.file_name, r.offset)], set()).add(r.part)
    assert all(len(p) == 1 for p in placed.values())


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_sampled_split_points_balance(spark, data_root, tables):
    tables_dir = f"{data_root}/{tables}"
    splits = [r.split_key for r in kv_jobs.sampled_split_points(spark, tables_dir).orderBy("split_no").collect()]
    keys = [r.key for r in kv_jobs.strict_pairs(kv_jobs._records(spark, tables_dir, "samples")).collect()]
    assert len(splits) == 2 and splits[0] <= splits[1] and set(splits) <= set(keys)
    n = len(keys)
    if n >= 30:
        sizes = [sum(k < splits[0] for k in keys), sum(splits[0] <= k < splits[1] for k in keys),
                 sum(k >= splits[1] for k in keys)]
        assert all(0.2 * n <= s <= 0.5 * n for s in sizes), sizes


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_flatten_join_slots(spark, data_root, tables):
    tables_dir = f"{data_root}/{tables}"
    flat = hosts.flatten_join_slots(spark, tables_dir).collect()
    inner = hosts.join_host_facts_inner(spark, tables_dir).collect()
    assert len(flat) == 3 * len(inner)
    tuples = {}
    for r in flat:
        tuples.setdefault(r.tuple_no, {})[r.slot] = (r.host, r.fact_id, r.value)
    assert sorted(tuples) == list(range(1, len(inner) + 1))
    got = sorted((t[1][0], t[1][1], t[1][2], t[2][1], t[2][2], t[3][1], t[3][2]) for t in tuples.values())
    want = sorted((r.host, r.inventory_fact_id, r.inventory_value, r.owners_fact_id, r.owners_value,
                   r.alerts_fact_id, r.alerts_value) for r in inner)
    assert got == want


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_approximate_reports_within_error(spark, data_root, tables):
    tables_dir = f"{data_root}/{tables}"
    exact = {r.name: r.clients for r in attribution.network_traffic_summary(spark, tables_dir).collect()}
    approx = {r.name: r.clients_estimate
              for r in attribution.approx_distinct_clients_by_network(spark, tables_dir).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[n] - exact[n]) <= 0.05 * exact[n] for n in exact)
    matches = attribution._per_name_lines(attribution._distinct_attributed(spark, tables_dir), ("bytes",))
    values = {}
    for r in matches.filter(F.col("bytes").isNotNull()).select("name", "bytes").collect():
        values.setdefault(r.name, []).append(r.bytes)
    for r in attribution.approx_response_size_quantiles(spark, tables_dir).collect():
        v = sorted(values[r.name])
        assert r.n == len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * len(v), 1)


def test_map_records_matches_python(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    got = logs.map_records(spark, tables_dir).collect()
    request = re.compile(r'"[A-Z]+ (\S+) HTTP/[0-9.]+"')
    params = re.compile(r"[?&]([^=&#\s]+)=([^&#\s]*)")
    want, errors = [], 0
    for r in spark.read.parquet(f"{tables_dir}/access_log.parquet").collect():
        sp = r.line.find(" ")
        if not 7 <= sp <= 15:
            continue
        prefix = r.line[:sp]
        dotted = re.fullmatch(r"(25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})(\.(25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})){3}",
                              prefix)
        if not (dotted or re.fullmatch(r"[0-9A-Fa-f]{7,8}", prefix)):
            continue
        m = request.search(r.line[sp + 1:])
        if not m:
            errors += 1
            continue
        want += [(r.file_name, r.offset, k, v) for k, v in params.findall(m.group(1))]
    assert sorted((r.file_name, r.offset, r.param, r.value) for r in got if r.error_class is None) == sorted(want)
    assert sum(1 for r in got if r.error_class == "LookupError") == errors


def test_reduce_sorted_groups_matches_python(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    got = {r.primary: (r.items, r.first_item, r.last_item, r.gaps)
           for r in kv_jobs.reduce_sorted_groups(spark, tables_dir).collect()}
    runs = kv_jobs.runs_records(kv_jobs._records(spark, tables_dir, "runs")).collect()
    want = {}
    for p in {r.primary for r in runs}:
        items = sorted(r.item for r in runs if r.primary == p)
        gaps = sum(1 for a, b in zip(items, items[1:]) if b > a + 1)
        want[p] = (len(items), items[0], items[-1], gaps)
    assert got == want


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_attempt_durations(spark, data_root, tables):
    path = f"{data_root}/{tables}"
    rows = spark.read.parquet(f"{path}/task_attempts.parquet").dropDuplicates(["attempt_id"]).collect()
    groups = {}
    for r in rows:
        if r.finished_at is not None:
            groups.setdefault((r.stage, r.tracker), []).append((r.finished_at - r.started_at).total_seconds())
    found = {(r.stage, r.tracker): tuple(r)[2:] for r in task_history.task_attempt_durations(spark, path).collect()}
    assert found.keys() == groups.keys()
    for key, seconds in groups.items():
        seconds.sort()
        ranks = [seconds[math.ceil(q * len(seconds)) - 1] for q in (0.5, 0.9, 0.99)]
        assert found[key] == pytest.approx((len(seconds), *ranks, seconds[-1]))


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_heavy_client_blocks(spark, data_root, tables):
    path = f"{data_root}/{tables}"
    rows = valid_log(spark.read.parquet(f"{path}/access_log.parquet")).select("file_name", "offset", "ip").distinct()
    every = [r.ip for r in rows.collect()]
    left, want = every, {}
    for length in range(32, -1, -1):
        shift = 32 - length
        heavy = {b: n for b, n in Counter(ip >> shift for ip in left).items() if n * 100 >= len(every)}
        for block, own in heavy.items():
            inside = [ip for ip in every if ip >> shift == block]
            want[f"{ipaddress.ip_address(block << shift)}/{length}"] = (len(inside), len(set(inside)), own)
        left = [ip for ip in left if ip >> shift not in heavy]
    found = {r.block: (r.lines, r.clients, r.own_lines) for r in clients.heavy_client_blocks(spark, path).collect()}
    assert found == want


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_pseudonymized_log_keeps_traffic_and_hides_clients(spark, data_root, tables):
    path, secret = f"{data_root}/{tables}", b"made up for this test"
    shared = clients.pseudonymize_access_log(spark, path, secret)
    assert secret.hex() not in shared._jdf.queryExecution().toString().lower()
    counted = shared.groupBy("path").agg(
        F.count("*").alias("requests"), F.countDistinct("client").alias("clients"),
        F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"))
    assert sorted(map(tuple, counted.collect())) == sorted(map(tuple, logs.url_path_traffic(spark, path).collect()))
    raw = valid_log(spark.read.parquet(f"{path}/access_log.parquet")).select("file_name", "offset", "ip").distinct()
    pairs = shared.join(raw, ["file_name", "offset"]).select("ip", "client").distinct().collect()
    assert len(pairs) == len({r.ip for r in pairs}) == len({r.client for r in pairs})
    again = {r.client for r in clients.pseudonymize_access_log(spark, path, secret).collect()}
    other = {r.client for r in clients.pseudonymize_access_log(spark, path).collect()}
    assert again == {r.client for r in pairs} and not again & other


def test_short_secrets_are_refused(spark, data_root):
    with pytest.raises(ValueError):
        clients.pseudonymize_access_log(spark, f"{data_root}/sf0.001", b"short")


def test_merged_log_is_written_in_order(spark, data_root, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        merged = logs.merge_server_logs(spark, f"{data_root}/sf0.001", str(tmp_path / "merged")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = sorted((tmp_path / "merged").glob("part-*"))
    assert len(parts) > 1
    assert b"".join(p.read_bytes() for p in parts).decode() == "".join(
        r.line + "\n" for r in sorted(merged, key=lambda r: r.pos))
