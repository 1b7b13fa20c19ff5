"""Joins used by the marts.

Spark chooses how to join from the sizes in bytes, before and during the run:
a small dimension (gauges, regions, code lookups) is broadcast, a large one is
shuffled, and a skewed key is split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_condition(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def join_dimension(facts: DataFrame, dim: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join facts to a dimension."""
    return facts.join(dim, on, how)


def restrict_to(df: DataFrame, valid: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose keys occur in ``valid``; never multiplies rows."""
    return df.join(valid.select(*keys).distinct(), keys, "left_semi")


def anti_join_null_safe(df: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose keys are not in ``other``, NULL matching NULL."""
    o = other.select(*[F.col(k).alias(f"__o_{k}") for k in keys]).distinct()
    cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(o[f"__o_{k}"]) for k in keys])
    return df.join(o, cond, "left_anti")


def lookup_value(df: DataFrame, lookup: DataFrame, left_key: str, right_key: str,
                 value: str, out: str, pick: str = "max") -> DataFrame:
    """Add one value per row from a lookup without adding or removing rows.

    When the lookup lists several values for a key, ``pick`` chooses the
    greatest (``max``) or least (``min``) non-null one; unmatched rows get NULL.
    """
    agg = F.max if pick == "max" else F.min
    one = (lookup.where(F.col(right_key).isNotNull())
           .groupBy(F.col(right_key).alias("__lk"))
           .agg(agg(value).alias(out)))
    joined = df.join(one, df[left_key] == F.col("__lk"), "left")
    return joined.drop("__lk")
