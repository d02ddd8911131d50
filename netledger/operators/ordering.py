"""Sorting, total ordering, positions and co-location by key fields.

Global sorts use Spark's sampled range partitioning, so every task sorts only its own key
range. Positions (1-based row numbers in a total order) are computed without a single-partition
window: the sorted rows are materialised once in the checkpoint folder, per-partition row
counts (one row per partition) are turned into offsets, and each row adds its partition's
offset to its index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keyfields import KeyField, key_span, leading_number, numeric_order
from ..session import ensure_checkpoint_dir


def number_rows(df: DataFrame, order_by: list[Column | str] | None = None, col: str = "pos",
                partitions: int | None = None) -> DataFrame:
    """Add a 1-based position ``col`` following ``order_by`` (or the current row order).

    Rows that tie on every ordering column may take either position.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df
    if order_by and partitions:
        ordered = df.repartitionByRange(partitions, *order_by).sortWithinPartitions(*order_by)
    elif order_by:
        # A global sort is range-partitioned too, and adaptive execution may merge adjacent
        # small partitions, which keeps them in order.
        ordered = df.orderBy(*order_by)
    tagged = (ordered.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    per_part = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(col, (F.col("_mid") - F.col("_first") + F.col("_offset") + 1).cast("long"))
            .drop("_pid", "_mid", "_first", "_offset"))


def total_order_sort(df: DataFrame, keys: list[str], parts: int, tie_break: list[str] | None = None) -> DataFrame:
    """``parts`` range partitions whose concatenation is sorted by ``keys``.

    Partitioning uses ``keys`` only, so equal keys never straddle two partitions; rows are then
    sorted by ``keys`` and ``tie_break`` inside each partition.
    """
    return df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys, *(tie_break or []))


def _balanced_splits(before: list[int], total: int, parts: int) -> tuple[float, list[int]]:
    """Indexes of the keys, of which ``before`` rows are smaller, nearest to even splits, and the largest
    deviation of a part from its even share, in shares."""
    chosen = [min(range(len(before)), key=lambda i: abs(before[i] * parts - total * k)) for k in range(1, parts)]
    cuts = [0, *(before[i] for i in chosen), total]
    return max(abs((b - a) * parts / total - 1) for a, b in zip(cuts, cuts[1:], strict=False)), chosen


def sampled_split_points(df: DataFrame, key: str, parts: int, probability: float = 0.1, max_samples: int = 100,
                         seed: int = 17, tolerance: float = 0.4, draws: int = 50) -> DataFrame:
    """``parts - 1`` split points from a random sample of ``key``: ``split_no`` (from 1), ``split_key``.

    Each row is drawn with ``probability``; at most ``max_samples`` drawn keys are kept. One aggregate then
    counts the rows below every drawn key, so splits are chosen by their exact ranks. If a part would
    still be off its even share by more than ``tolerance`` of it, a new sample is drawn, ``draws`` times at
    most; the best splits seen are returned, as a key that very many rows share may allow no better.
    NULL keys are ignored; without keys there are no splits.
    """
    spark, keys = df.sparkSession, df.select(F.col(key).alias("split_key")).filter("split_key IS NOT NULL")
    best: tuple[float, list] = (float("inf"), [])
    for draw in range(draws):
        sample = keys.sample(fraction=probability, seed=seed + draw).orderBy(F.rand(seed + draw)).limit(max_samples)
        drawn = sorted({r.split_key for r in sample.collect()})
        if not drawn:
            if keys.isEmpty():
                break
            drawn = sorted({r.split_key for r in keys.orderBy(F.rand(seed + draw)).limit(max_samples).collect()})
        points = F.array(*[F.lit(k) for k in drawn])
        place = F.size(F.filter(points, lambda k: k <= F.col("split_key")))
        counts = {r.place: r["count"] for r in keys.groupBy(place.alias("place")).count().collect()}
        before = [sum(n for p, n in counts.items() if p <= i) for i in range(len(drawn))]
        off, chosen = _balanced_splits(before, sum(counts.values()), parts)
        best = min(best, (off, [drawn[i] for i in chosen]), key=lambda b: b[0])
        if off <= tolerance:
            break
    kind = keys.schema["split_key"].dataType.simpleString()
    return spark.createDataFrame(list(enumerate(best[1], 1)), f"split_no int, split_key {kind}")


def key_field_columns(df: DataFrame, col: str, fields: list[KeyField], sep: str = "\t",
                      prefix: str = "_kf") -> tuple[DataFrame, list[Column]]:
    """Add one span column per key field and return the sort expressions for them.

    Numeric fields sort by :func:`numeric_order`; missing spans sort first ascending and
    last descending.
    """
    orders = []
    for i, kf in enumerate(fields):
        name = f"{prefix}{i}"
        df = df.withColumn(name, key_span(F.col(col), kf, sep))
        if kf.numeric:
            # Steps of their own, so that neither the span nor its number is worked out more than once.
            df = df.withColumn(name, leading_number(F.col(name))).withColumn(name, numeric_order(F.col(name)))
        orders.append(F.col(name).desc_nulls_last() if kf.reverse else F.col(name).asc_nulls_first())
    return df, orders


def sort_by_key_fields(df: DataFrame, col: str, fields: list[KeyField], sep: str = "\t",
                       tie_break: list[str] | None = None) -> DataFrame:
    """Globally sort by several key-field spans (``sort -k`` style), then ``tie_break`` columns.

    Returns the sorted rows with the helper span columns dropped.
    """
    with_spans, orders = key_field_columns(df, col, fields, sep)
    helper = [c for c in with_spans.columns if c.startswith("_kf")]
    return with_spans.orderBy(*orders, *(tie_break or [])).drop(*helper)


def partition_by_key_fields(df: DataFrame, col: str, fields: list[KeyField], parts: int,
                            sep: str = "\t", part_col: str = "part", spread: tuple[str, ...] = ()) -> DataFrame:
    """Give rows whose spans agree the same ``part`` (0 to ``parts - 1``), and order each part by ``col``.

    Missing spans count as one value. A part may cover several tasks, which follow each other in
    the order of ``col`` and the ``spread`` columns, so a span that many rows share does not fill one task.
    """
    spans = [key_span(F.col(col), kf, sep) for kf in fields]
    tasks = max(parts, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (df.withColumn(part_col, F.pmod(F.xxhash64(*spans), F.lit(parts)).cast("int"))
            .repartitionByRange(tasks, part_col, col, *spread).sortWithinPartitions(part_col, col, *spread))


def summarise_before(df: DataFrame, keys: list[str], order_by: list[str], sums: dict[str, str | Column] | None = None,
                     maxima: dict[str, str | Column] | None = None, partitions: int | None = None) -> DataFrame:
    """Add sums and maxima over the rows before each row with the same ``keys`` in ``order_by`` order.

    ``sums`` and ``maxima`` map new columns to what they summarise; both are NULL where no earlier
    row has a value. Rows that agree in ``keys`` and ``order_by`` take any order. Equal to a window per
    key but safe for hot keys: rows are range-partitioned on ``(*keys, *order_by)``, so one key may
    span several tasks. Only a partition's first key can have rows in earlier ones, so what
    they hold is a table with at most one row per partition.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = [(F.sum, out, value) for out, value in (sums or {}).items()]
    wanted += [(F.max, out, value) for out, value in (maxima or {}).items()]
    tagged = (df.repartitionByRange(n, *keys, *order_by)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    before = (Window.unboundedPreceding, -1)
    slices = tagged.groupBy("_pid", *keys).agg(*[f(value).alias(out) for f, out, value in wanted])
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(*before)
    carried = (slices.select(F.col("_pid").alias("_c_pid"), *[F.col(k).alias(f"_c_{k}") for k in keys],
                             *[f(out).over(earlier).alias(f"_c_{out}") for f, out, _ in wanted],
                             F.count(F.lit(1)).over(earlier).alias("_c_slices"))
               .filter("_c_slices > 0").drop("_c_slices"))
    same = F.col("_pid") == F.col("_c_pid")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_c_{k}"))
    here = Window.partitionBy("_pid", *keys).orderBy(*order_by).rowsBetween(*before)
    local = tagged.select("*", *[f(value).over(here).alias(out) for f, out, value in wanted])
    joined = local.join(F.broadcast(carried), same, "left")
    for f, out, _ in wanted:
        own, past = F.col(out), F.col(f"_c_{out}")
        joined = joined.withColumn(out, F.coalesce(own + past, own, past) if f is F.sum else F.greatest(own, past))
    return joined.select(*df.columns, *[out for _, out, _ in wanted])


def previous_in_order(df: DataFrame, key: str, order_by: list[str], value: str, out: str = "prev",
                      partitions: int | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the previous row with the same ``key`` in ``order_by`` order.

    Equivalent to ``lag(value) over (partition by key order by ...)`` but safe for hot keys:
    rows are range-partitioned on ``(key, *order_by)``, so one key may span several tasks.
    Each task computes the lag inside its own slice, and the first row of a key in a task
    takes the last row of the nearest earlier non-empty partition when that row has the same
    key, from a table with one row per partition. ``order_by`` columns must be non-null and
    ascending.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, key, *order_by)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    last = tagged.groupBy("_pid").agg(
        F.max(F.struct(F.col(key).alias("k"), *[F.col(c).alias(f"o{i}") for i, c in enumerate(order_by)],
                       F.col(value).alias("v"))).alias("_last"))
    carry = last.select("_pid", F.lag("_last").over(Window.orderBy("_pid")).alias("_carry"))
    w = Window.partitionBy("_pid", key).orderBy(*order_by)
    local = (tagged.withColumn("_lag", F.lag(value).over(w))
             .withColumn("_first", F.row_number().over(w) == 1))
    joined = local.join(F.broadcast(carry), "_pid", "left")
    from_carry = F.when(F.col("_carry.k") == F.col(key), F.col("_carry.v"))
    return (joined.withColumn(out, F.when(F.col("_first"), from_carry).otherwise(F.col("_lag")))
            .drop("_pid", "_lag", "_first", "_carry"))


def largest_groups(dfs: list[DataFrame], keys: list[str]) -> list[int]:
    """Rows of the largest ``keys`` group of each input, measured in one job."""
    parts = [d.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n").alias("_m"))
             .withColumn("_i", F.lit(i)) for i, d in enumerate(dfs)]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    found = {r["_i"]: r["_m"] or 0 for r in union.collect()}
    return [int(found.get(i, 0)) for i in range(len(dfs))]


HOT_GROUP_CONF = "spark.netledger.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 5_000_000


def _plain_numbering(df: DataFrame, keys: list[str], order: list[Column], col: str, count_col: str,
                     rank_col: str | None, ties_col: str | None) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn(col, F.row_number().over(w).cast("long")).withColumn(
        count_col, F.count(F.lit(1)).over(Window.partitionBy(*keys)).cast("long"))
    if rank_col:
        out = out.withColumn(rank_col, F.rank().over(w).cast("long"))
    if ties_col:
        out = out.withColumn(ties_col, F.count(F.lit(1)).over(w.rangeBetween(Window.currentRow, Window.currentRow)))
    return out


def number_within_groups(df: DataFrame, keys: list[str], order_by: list[str], col: str = "row_no",
                         count_col: str = "group_rows", partitions: int | None = None,
                         rank_col: str | None = None, ties_col: str | None = None,
                         hot_group_rows: int | None = None, largest: int | None = None) -> DataFrame:
    """Add ``col`` (1-based position of a row in its ``keys`` group by ``order_by``, NULLs first)
    and ``count_col`` (rows of the group), safe for hot groups.

    Equivalent to ``row_number()`` and ``count(*)`` over ``partition by keys``, but rows are
    range-partitioned on ``(*keys, *order_by)``, so one group may span several tasks. Each task
    numbers its own slice; the rows of the same group in earlier partitions come from a table
    with one row per (group, partition). Rows tied on every column may swap positions.

    Equal (keys, order) values always land in one partition, so ties never straddle a slice:
    ``rank_col`` (SQL ``rank()``) and ``ties_col`` (rows tied with this one) are exact too.

    The largest group is measured first (one pre-aggregated count, skipped when the caller
    passes ``largest``); when no group exceeds ``hot_group_rows`` a plain window per group is
    used, since every group then fits one task.
    """
    spark = df.sparkSession
    order = [F.col(c).asc_nulls_first() for c in order_by]
    if hot_group_rows is None:
        hot_group_rows = int(spark.conf.get(HOT_GROUP_CONF, str(DEFAULT_HOT_GROUP_ROWS)))
    if largest is None:
        largest = largest_groups([df], keys)[0]
    if largest <= hot_group_rows:
        return _plain_numbering(df, keys, order, col, count_col, rank_col, ties_col)
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys], *order)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    w = Window.partitionBy("_pid", *keys).orderBy(*order)
    local = tagged.withColumn("_local", F.row_number().over(w))
    if rank_col:
        local = local.withColumn("_lrank", F.rank().over(w))
    if ties_col:
        local = local.withColumn(ties_col, F.count(F.lit(1)).over(w.rangeBetween(Window.currentRow,
                                                                                  Window.currentRow)))
    slices = tagged.groupBy(*keys, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    by_key = Window.partitionBy(*keys)
    prior = (slices.withColumn("_before", F.coalesce(
                 F.sum("_n").over(by_key.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .withColumn("_total", F.sum("_n").over(by_key))
             .select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_pid").alias("_k_pid"), "_before", "_total"))
    cond = F.col("_pid") == F.col("_k_pid")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    joined = local.join(prior, cond)
    if rank_col:
        joined = joined.withColumn(rank_col, (F.col("_before") + F.col("_lrank")).cast("long")).drop("_lrank")
    return (joined.withColumn(col, (F.col("_before") + F.col("_local")).cast("long"))
            .withColumn(count_col, F.col("_total").cast("long"))
            .drop("_pid", "_local", "_k_pid", "_before", "_total", *[f"_k_{k}" for k in keys]))
