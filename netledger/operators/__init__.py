"""DataFrame operators: range join, shards, intervals, multi-way joins, grouping, ordering,
quality reports and user-function surfaces."""

from .grouping import bucket_stats, group_size_profile, merge_values_csv, secondary_sort_groups
from .intervals import coverage_intervals, merge_touching, narrowest_owners, overlap_pairs, range_depth_histogram
from .multijoin import (flatten_join_slots, join_arity_histogram, multi_join, number_duplicates,
                        override_join, union_inputs)
from .ordering import (number_rows, number_within_groups, partition_by_key_fields, previous_in_order,
                       sampled_split_points, sort_by_key_fields, summarise_before, total_order_sort)
from .quality import counter_report, error_budget, failure_summary, stage_funnel
from .range_join import range_join
from .shards import shard_by_address, shard_load, split_ranges
from .udf import chain_stages, map_records, reduce_sorted_groups

__all__ = [
    "bucket_stats", "group_size_profile", "merge_values_csv", "secondary_sort_groups",
    "coverage_intervals", "merge_touching", "narrowest_owners", "summarise_before", "overlap_pairs", "range_depth_histogram", "flatten_join_slots",
    "join_arity_histogram", "multi_join", "number_duplicates", "override_join", "union_inputs",
    "number_rows", "number_within_groups", "previous_in_order", "partition_by_key_fields", "sampled_split_points", "sort_by_key_fields",
    "total_order_sort", "counter_report", "error_budget", "failure_summary", "stage_funnel",
    "range_join", "shard_by_address", "shard_load", "split_ranges", "chain_stages", "map_records",
    "reduce_sorted_groups",
]
