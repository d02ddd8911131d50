"""User-function surfaces: per-record mapping, ordered group reduction and staged pipelines.

These are the only operators that run user Python per record. They use Arrow-batched
``mapInArrow``, keep state per task, and stream groups instead of materialising them. Values reach
user code as plain Python objects: whole numbers stay exact and NULL is ``None``.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType


def _schema(schema: StructType | str, spark) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return spark.createDataFrame([], schema).schema


def map_records(df: DataFrame, fn: Callable[[dict, Any], Iterable[dict]], schema: StructType | str,
                setup: Callable[[], Any] | None = None, on_error: str = "raise",
                skip: tuple[type[BaseException], ...] = (Exception,), batch_rows: int = 4096) -> DataFrame:
    """Apply ``fn(record, state)`` to every row, emitting zero or more output rows per record.

    ``setup()`` runs once per task and its result is passed as ``state``. With
    ``on_error='raise'`` any error fails the task (and the job); with ``'skip'`` errors of the
    classes in ``skip`` are recorded as one row whose ``error_class`` names the exception, with
    all other columns NULL, and the record is skipped. Output rows carry ``error_class`` NULL.
    """
    if on_error not in ("raise", "skip"):
        raise ValueError("on_error must be 'raise' or 'skip'")
    out_schema = _schema(schema, df.sparkSession)
    full = StructType(list(out_schema.fields) + [StructField("error_class", StringType(), True)])
    names = [f.name for f in out_schema.fields]
    arrow = to_arrow_schema(full)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = setup() if setup else None
        buf: list[dict] = []
        for batch in batches:
            for rec in batch.to_pylist():
                try:
                    produced = [dict(r, error_class=None) for r in fn(rec, state)]
                except skip as exc:
                    if on_error == "raise":
                        raise
                    produced = [dict.fromkeys(names) | {"error_class": type(exc).__name__}]
                buf.extend(produced)
                if len(buf) >= batch_rows:
                    yield pa.RecordBatch.from_pylist(buf, arrow)
                    buf = []
        if buf:
            yield pa.RecordBatch.from_pylist(buf, arrow)

    return df.mapInArrow(run, full)


def reduce_sorted_groups(df: DataFrame, group_by: list[str], order_by: list[str],
                         fn: Callable[[tuple, Iterator[dict]], Iterable[dict]], schema: StructType | str,
                         batch_rows: int = 4096) -> DataFrame:
    """Call ``fn(key, rows)`` once per group, with ``rows`` an iterator in ``order_by`` order.

    Grouping may be coarser than the order. Groups are hash-partitioned and sorted by Spark;
    each task then streams its rows, so a group is never held in memory unless ``fn`` does.
    """
    out_schema = _schema(schema, df.sparkSession)
    arrow = to_arrow_schema(out_schema)
    prepared = df.repartition(*group_by).sortWithinPartitions(*group_by, *order_by)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buf: list[dict] = []
        for key, group in itertools.groupby(rows(batches), key=lambda r: tuple(r[g] for g in group_by)):
            for out in fn(key, group):
                buf.append(out)
                if len(buf) >= batch_rows:
                    yield pa.RecordBatch.from_pylist(buf, arrow)
                    buf = []
        if buf:
            yield pa.RecordBatch.from_pylist(buf, arrow)

    return prepared.mapInArrow(run, out_schema)


def chain_stages(df: DataFrame, stages: list[tuple[str, Callable[[DataFrame], DataFrame]]]
                 ) -> tuple[DataFrame, Callable[[], list[tuple[str, int, int]]]]:
    """Run named steps in one plan; return the result and a function giving the row funnel.

    Each stage's output is observed with a row count; after one action on the result, the
    returned function yields ``(stage, rows_in, rows_out)`` per stage.
    """
    observations: list[tuple[str, Observation]] = []
    current = df
    obs_in = Observation("input")
    current = current.observe(obs_in, F.count(F.lit(1)).alias("rows"))
    for name, step in stages:
        obs = Observation(name)
        current = step(current).observe(obs, F.count(F.lit(1)).alias("rows"))
        observations.append((name, obs))

    def funnel() -> list[tuple[str, int, int]]:
        out = []
        prev = int(obs_in.get["rows"])
        for name, obs in observations:
            rows_out = int(obs.get["rows"])
            out.append((name, prev, rows_out))
            prev = rows_out
        return out

    return current, funnel

