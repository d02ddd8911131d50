"""netledger: batch and streaming analytics for web-operations data on Spark.

The library attributes access-log lines to IPv4 network ranges with a binned range join,
runs N-way inner, outer and override joins over keyed host records, computes bucketed and
grouped statistics over key/value job output, sorts and shards by key fields or address,
reads and writes key/value text and binary files, and reports reject counts, error budgets
and task-attempt health.

Every operator is a plain function over DataFrames built from ``pyspark.sql.functions``;
``netledger.plans`` binds them to the stored tables as runnable jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
