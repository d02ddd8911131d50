"""N-way equi-joins over keyed inputs: inner, full outer and override, plus tuple helpers.

Inputs are given in order as ``(name, DataFrame)`` pairs sharing a key column. Payload
columns of input ``name`` come out as ``{name}_{column}``. Duplicates multiply: a key with
i, j, k rows gives i*j*k inner rows and max(i,1)*max(j,1)*max(k,1) outer rows.

Duplicate numbering (``dup_index`` of ``dup_count``) is computed without sorting the joined
product: each input counts, per key, the rows ordered before each row and the rows tied with
it, and the index of a joined row follows arithmetically from those counts as its position
in lexicographic order of the inputs' order columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ordering import largest_groups, number_within_groups


def dup_label(index: Column, count: Column) -> Column:
    """``[i of n]`` for keys that repeat, NULL for unique ones."""
    return F.when(count > 1, F.format_string("[%d of %d]", index, count))


def _ranked(df: DataFrame, key: str, name: str, payload: list[str], order_by: list[str],
            largest: int | None = None) -> DataFrame:
    """Payload plus, per row: rows of its key ordered strictly before it (``_c``), rows tied with
    it (``_m``), its index among those ties (``_i``) and the rows of its key (``_n``).

    Numbered with :func:`number_within_groups`, so a key with a large share of the rows is
    spread over several tasks.
    """
    numbered = number_within_groups(df.select(key, *payload), [key], order_by, col="_row", count_col="_rows",
                                    rank_col="_rank", ties_col="_ties", largest=largest)
    return numbered.select(
        key,
        *[F.col(c).alias(f"{name}_{c}") for c in payload],
        (F.col("_rank") - 1).alias(f"_{name}_c"),
        F.col("_ties").cast("long").alias(f"_{name}_m"),
        (F.col("_row") - F.col("_rank")).alias(f"_{name}_i"),
        F.col("_rows").alias(f"_{name}_n"),
    )


def _outer_join(inputs: list[DataFrame], key: str) -> DataFrame:
    """Full outer join by inner joins, which adaptive execution can split where a key is hot (it never
    splits a full outer one). Every input first gets an empty row for each key that only others hold.
    Rows with a NULL key match nothing.
    """
    keys = reduce(lambda a, b: a.union(b), [df.select(key).distinct() for df in inputs]).distinct()
    whole = [df.unionByName(keys.join(df.select(key), key, "left_anti"), allowMissingColumns=True) for df in inputs]
    alone = [df.filter(F.col(key).isNull()) for df in inputs]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [reduce(lambda a, b: a.join(b, on=key), whole), *alone])


def multi_join(inputs: list[tuple[str, DataFrame]], key: str, payload: list[str], how: str = "inner",
               order_by: list[str] | None = None, number: bool = True) -> DataFrame:
    """Fold an N-way ``inner`` or ``full`` join on ``key``; optionally add duplicate numbering.

    ``dup_index`` orders a key's rows by each input's ``order_by`` columns in input order,
    NULLs (absent inputs) first. Rows tied on every order column take adjacent indexes: the
    block of a combination starts at sum_k (prod_{j<k} m_j) * c_k * (prod_{j>k} n_j), where
    c_k counts rows of input k ordered before the row's value, m_k the rows tied with it and
    n_k all rows of the key; inside the block the tied copies are numbered in mixed radix.
    """
    if how not in ("inner", "full"):
        raise ValueError("how must be 'inner' or 'full'")
    order_by = order_by or payload[:1]
    if number:
        sizes = largest_groups([df for _, df in inputs], [key])
        ranked = [_ranked(df, key, name, payload, order_by, size) for (name, df), size in zip(inputs, sizes)]
    else:
        ranked = [df.select(key, *[F.col(c).alias(f"{name}_{c}") for c in payload]) for name, df in inputs]
    joined = _outer_join(ranked, key) if how == "full" else reduce(lambda a, b: a.join(b, on=key), ranked)
    cols = [key] + [f"{name}_{c}" for name, _ in inputs for c in payload]
    if not number:
        return joined.select(*cols)

    def part(name: str, what: str, absent: int) -> Column:
        return F.coalesce(F.col(f"_{name}_{what}"), F.lit(absent)).cast("long")

    names = [name for name, _ in inputs]
    start = F.lit(0).cast("long")
    for k, name in enumerate(names):
        term = part(name, "c", 0)
        for j in names[:k]:
            term = term * part(j, "m", 1)
        for j in names[k + 1:]:
            term = term * part(j, "n", 1)
        start = start + term
    within = F.lit(0).cast("long")
    for name in names:
        within = within * part(name, "m", 1) + part(name, "i", 0)
    count = reduce(lambda a, b: a * b, [part(name, "n", 1) for name in names])
    return (joined.select(*cols, (start + within + 1).alias("dup_index"), count.alias("dup_count"))
            .withColumn("dup_label", dup_label(F.col("dup_index"), F.col("dup_count"))))


def override_join(inputs: list[tuple[str, DataFrame]], key: str) -> DataFrame:
    """Per key, every row of the rightmost input holding the key, tagged with ``source``.

    Expressed as anti-joins against the distinct keys of later inputs, so no key's rows are
    gathered in one place and no cross product is formed.
    """
    out = []
    later_keys: DataFrame | None = None
    for name, df in reversed(inputs):
        tagged = df.withColumn("source", F.lit(name))
        out.append(tagged if later_keys is None else tagged.join(later_keys, on=key, how="left_anti"))
        keys = df.select(key).distinct()
        later_keys = keys if later_keys is None else later_keys.union(keys).distinct()
    return reduce(lambda a, b: a.unionByName(b), reversed(out))


def flatten_join_slots(joined: DataFrame, key: str, slots: list[str], fields: list[str],
                       id_col: str = "tuple_no") -> DataFrame:
    """One row per present slot of each join tuple: ``id_col, key, slot`` (1-based) and ``fields``."""
    structs = [F.struct(F.lit(i + 1).alias("slot"), *[F.col(f"{s}_{f}").alias(f) for f in fields])
               for i, s in enumerate(slots)]
    present = [F.col(f"{s}_{fields[0]}").isNotNull() for s in slots]
    arr = F.filter(F.array(*[F.when(p, st) for p, st in zip(present, structs)]), lambda x: x.isNotNull())
    return (joined.select(id_col, key, F.explode(arr).alias("_s"))
            .select(id_col, key, F.col("_s.slot").alias("slot"), *[F.col(f"_s.{f}").alias(f) for f in fields]))


def join_arity_histogram(inputs: list[tuple[str, DataFrame]], key: str) -> DataFrame:
    """Per key: ``arity`` (inputs holding it) and ``rows`` the full outer join would make.

    Computed from per-input key counts, max(i,1)*max(j,1)*..., without forming the product.
    """
    counted = [df.groupBy(key).agg(F.count(F.lit(1)).alias(f"_n{i}")) for i, (_, df) in enumerate(inputs)]
    joined = reduce(lambda a, b: a.join(b, on=key, how="full"), counted)
    ns = [F.coalesce(F.col(f"_n{i}"), F.lit(0)) for i in range(len(inputs))]
    arity = reduce(lambda a, b: a + b, [(n > 0).cast("int") for n in ns])
    rows = reduce(lambda a, b: a * b, [F.greatest(n, F.lit(1)).cast("long") for n in ns])
    return joined.select(key, arity.cast("int").alias("arity"), rows.alias("rows"))


def number_duplicates(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Add ``dup_index`` (1..n by ``order_by``, NULLs first), ``dup_count`` and ``dup_label`` per
    key group. A hot key is numbered across several tasks (see ``number_within_groups``)."""
    numbered = number_within_groups(df, keys, order_by, col="dup_index", count_col="dup_count")
    return numbered.withColumn("dup_label", dup_label(F.col("dup_index"), F.col("dup_count")))


def union_inputs(dfs: list[DataFrame], tag: str | None = None, names: list[str] | None = None) -> DataFrame:
    """Bag union by column name; inputs may hold different columns (missing ones are NULL)."""
    if tag:
        names = names or [str(i) for i in range(len(dfs))]
        dfs = [d.withColumn(tag, F.lit(n)) for d, n in zip(dfs, names)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
