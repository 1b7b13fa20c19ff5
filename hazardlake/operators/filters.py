"""Row filters and value rules of the feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_sentinels(df: DataFrame, columns: list[str], sentinel=-99) -> DataFrame:
    """Keep rows where every listed column is set and not the sentinel."""
    cond = reduce(lambda a, b: a & b, [F.col(c) != F.lit(sentinel) for c in columns])
    return df.where(F.coalesce(cond, F.lit(False)))


# Daily-observation columns whose -9 means "none" (zero) and those whose -9
# means "not measured" (NULL).
ZERO_WHEN_NONE = ["ws_max", "rn_day", "sd_max"]
NULL_WHEN_NONE = ["hm_min"]


def replace_sentinels(df: DataFrame, to_zero=ZERO_WHEN_NONE, to_null=NULL_WHEN_NONE,
                      sentinel=-9) -> DataFrame:
    """-9 becomes 0 in ``to_zero`` columns and NULL in ``to_null`` columns."""
    updates = {}
    for c in to_zero:
        updates[c] = F.when(F.col(c) == sentinel, F.lit(0).cast(df.schema[c].dataType)).otherwise(F.col(c))
    for c in to_null:
        updates[c] = F.when(F.col(c) == sentinel, F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c))
    return df.withColumns(updates)


# Validity end that marks a region row as still valid.
OPEN_END_YEAR = 2100


def current_rows(df: DataFrame, valid_to: str = "tm_ed", rule: str = "year") -> DataFrame:
    """Open-ended dimension rows.

    ``rule='year'`` keeps rows whose end falls in year 2100; ``rule='exact'``
    keeps rows ending exactly at 2100-12-31 00:00.
    """
    if rule == "year":
        return df.where(F.year(valid_to) == OPEN_END_YEAR)
    if rule == "exact":
        return df.where(F.col(valid_to) == F.lit("2100-12-31 00:00:00").cast("timestamp_ntz"))
    raise ValueError(f"unknown validity rule {rule!r}")


def require_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows in which none of the columns is NULL or NaN."""
    return df.na.drop(subset=list(columns))


def outside_band(value: Column | str, low: float = -2.0, high: float = 2.0) -> Column:
    """Strictly below ``low`` or above ``high``; NaN and NULL are excluded."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(~F.isnan(v) & ((v < low) | (v > high)), F.lit(False))


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def conform(df: DataFrame, schema: str | dict, rename: dict[str, str] | None = None) -> DataFrame:
    """Select, rename and lower-case columns, then cast to ``schema``.

    ``schema`` is a DDL string or a name-to-type mapping of the output;
    source columns are matched case-insensitively after ``rename``.
    Unparsable values become NULL (``try_cast``); missing columns are NULL.
    """
    fields = schema if isinstance(schema, dict) else {
        f.split()[0]: " ".join(f.split()[1:]) for f in (x.strip() for x in schema.split(",")) if f}
    renamed = {**{c: c for c in df.columns}, **(rename or {})}
    by_lower = {renamed[c].lower(): c for c in df.columns}
    out = []
    for name, dtype in fields.items():
        src = by_lower.get(name.lower())
        col = F.col(f"`{src}`").try_cast(dtype) if src is not None else F.lit(None).cast(dtype)
        out.append(col.alias(name))
    return df.select(*out)


def stamp_audit(df: DataFrame, data_key, created=None, updated=None) -> DataFrame:
    """Add the three audit columns, each from a column name, a column or a
    run time (a Python datetime)."""
    def as_col(v):
        if isinstance(v, Column):
            return v
        if isinstance(v, str):
            return F.col(v)
        return F.lit(v).cast("timestamp_ntz")
    key = as_col(data_key)
    return df.withColumns({
        "data_key": key,
        "created_at": as_col(created) if created is not None else key,
        "updated_at": as_col(updated) if updated is not None else key,
    })


def clean_strings(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Trim text; empty text and ``NULL`` become NULL (all string columns by default)."""
    from hazardlake.functions.text import clean_text

    cols = columns or [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns({c: clean_text(c) for c in cols})


def select_issue(df: DataFrame, issue_col: str, issue, target_col: str | None = None,
                 horizon: tuple[int, int] | None = None) -> DataFrame:
    """Keep one forecast issue; optionally only targets ``horizon`` days after
    the issue date (inclusive)."""
    out = df.where(F.col(issue_col) == F.lit(str(issue)).cast(df.schema[issue_col].dataType))
    if horizon and target_col:
        day = F.to_date(F.lit(issue))
        out = out.where(F.to_date(target_col).between(F.date_add(day, horizon[0]), F.date_add(day, horizon[1])))
    return out


def same_calendar_day(df: DataFrame, date_text: str, as_of) -> DataFrame:
    """Rows of every year sharing the run's month and day (``yyyyMMdd`` text)."""
    return df.where(F.substring(date_text, 5, 4) == as_of.strftime("%m%d"))


def sort_rows(df: DataFrame, keys: list[tuple[str, str]]) -> DataFrame:
    """Sort in mixed directions with the warehouse's NULL placement:
    descending puts NULLs first, ascending puts them last."""
    order = [F.col(c).desc_nulls_first() if d == "desc" else F.col(c).asc_nulls_last() for c, d in keys]
    return df.orderBy(*order)


def union_sources(frames: list[DataFrame], label: str | None = None, labels: list[str] | None = None) -> DataFrame:
    """``UNION ALL`` of aligned frames, optionally tagged with a source label;
    duplicates stay."""
    tagged = [f.withColumn(label, F.lit(lab)) for f, lab in zip(frames, labels)] if label else list(frames)
    out = tagged[0]
    for f in tagged[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
