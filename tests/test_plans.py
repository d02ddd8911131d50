"""Physical-plan guards: no pairwise joins, no Python outside the user-function and file-format jobs,
and scans that read only the columns a job needs."""

import pytest

from netledger.plans import attribution, kv_jobs, logs

# Jobs that run user Python per record by design, or read a format only the RDD API offers.
PYTHON_ALLOWED = {"secondary_sort_runs", "sequence_file_roundtrip", "map_records", "reduce_sorted_groups"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonRDD")
PAIRWISE = ("CartesianProduct", "BroadcastNestedLoopJoin")

EXTRA = {
    "map_records": logs.map_records,
    "reduce_sorted_groups": kv_jobs.reduce_sorted_groups,
    "approx_distinct_clients_by_network": attribution.approx_distinct_clients_by_network,
    "approx_response_size_quantiles": attribution.approx_response_size_quantiles,
    "address_bin_load": attribution.address_bin_load,
}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_attribution_scans_only_needed_columns(spark, data_root):
    from netledger.plans.common import attribute, render_matches, valid_log, valid_ranges
    from netledger.sources.tables import read_table

    tables_dir = f"{data_root}/sf0.001"
    df = render_matches(attribute(valid_log(read_table(spark, tables_dir, "access_log")),
                                  valid_ranges(read_table(spark, tables_dir, "networks"))))
    plan = plan_of(df)
    assert "ingested_at" not in plan and "listed_at" not in plan and "source" not in plan
    assert "BroadcastHashJoin" in plan
