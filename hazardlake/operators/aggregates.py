"""Aggregations: newest row per key, first row per key, rows at a minimum,
conditional and cumulative counts, support filters.

"Newest per key" is a grouped ``max`` over a struct whose leading fields are
the ordering, so Spark combines map-side before the shuffle and a hot key
never has to be sorted whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column | str],
                   smallest: bool = False) -> DataFrame:
    """One row per key: the row greatest (or least) by ``order``.

    ``order`` entries are columns or names; NULL sorts lowest. Remaining
    columns break exact ties deterministically. The output keeps the input's
    column order.
    """
    cols = df.columns
    fields, named = [], []
    for i, o in enumerate(order):
        if isinstance(o, str) and o in cols and o not in keys and o not in named:
            fields.append(F.col(o))
            named.append(o)
        else:
            fields.append((F.col(o) if isinstance(o, str) else o).alias(f"__o{i}"))
    rest = [c for c in cols if c not in keys and c not in named]
    packed = F.struct(*fields, *[F.col(c) for c in rest])
    agg = F.min if smallest else F.max
    best = df.groupBy(*keys).agg(agg(packed).alias("__best"))
    return best.select(*[F.col(k) if k in keys else F.col(f"__best.{k}").alias(k) for k in cols])


def first_per_key(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """One row per key: the row least by ``order`` (the first occurrence)."""
    return latest_per_key(df, keys, order, smallest=True)


def rows_at_min(df: DataFrame, column: str) -> DataFrame:
    """All rows whose ``column`` equals its global minimum, ties included.

    The minimum is one row, so the join to it is a broadcast.
    """
    m = df.agg(F.min(column).alias("__min"))
    return df.join(F.broadcast(m), F.col(column) == F.col("__min"), "inner").drop("__min")


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true, as BIGINT (NULL counts as false)."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def newest_row(df: DataFrame, order: list[Column | str]) -> DataFrame:
    """The single greatest row by ``order`` (a top-1 over the whole input)."""
    return latest_per_key(df.withColumn("__all", F.lit(1)), ["__all"], order).drop("__all")


def previous_in_series(value: Column, keys: list[str], order: list[Column]) -> Column:
    """The previous row's value in each series (NULL for the first row)."""
    return F.lag(value).over(Window.partitionBy(*keys).orderBy(*order))


def _descending(col: Column, data_type) -> Column:
    """A value that sorts ascending where ``col`` sorts descending."""
    name = data_type.typeName()
    if name in ("timestamp_ntz", "timestamp"):
        return -F.unix_micros(col.cast("timestamp"))
    if name == "date":
        return -F.unix_date(col)
    if name == "boolean":
        return -col.cast("int")
    if name in ("string", "binary"):
        raise TypeError("descending order on text is not supported here")
    return -col


def pick_first(df: DataFrame, keys: list[str], order: list[tuple[str, str]]) -> DataFrame:
    """One row per key: the first by ``order``, a list of (column, 'asc'|'desc').

    NULLs sort last in either direction. Implemented as a grouped ``min``
    over a struct so it combines map-side like any aggregate.
    """
    cols = df.columns
    fields = []
    for i, (c, direction) in enumerate(order):
        col = F.col(c)
        fields.append(col.isNull().alias(f"__n{i}"))
        v = _descending(col, df.schema[c].dataType) if direction == "desc" else col
        fields.append(v.alias(f"__o{i}"))
    rest = [c for c in cols if c not in keys]
    packed = F.struct(*fields, *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(F.min(packed).alias("__best"))
    return best.select(*[F.col(k) if k in keys else F.col(f"__best.{k}").alias(k) for k in cols])


def count_by(df: DataFrame, keys: list[Column | str], name: str = "n") -> DataFrame:
    """Rows per group (or in total when ``keys`` is empty), as BIGINT."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
