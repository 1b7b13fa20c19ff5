"""Header-named text: column names come from a ``#`` header line and data
fields are bound to them by name, per payload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def header_names(lines: Column, prefix: str, splitter: str = r"\s+", strip_dashes: bool = False) -> Column:
    """Names from the first line starting with ``prefix`` (without the ``#``),
    taken from a body's line array."""
    line = F.try_element_at(F.filter(lines, lambda x: x.startswith(prefix)), F.lit(1))
    text = F.regexp_replace(F.regexp_replace(line, r"^#\s*", ""), r"\s+$", "")
    names = F.split(text, splitter)
    names = F.transform(names, lambda x: F.trim(x))
    if strip_dashes:
        names = F.transform(names, lambda x: F.regexp_replace(x, "-+$", ""))
    return names


def bind(fields: Column, names: Column, name: str) -> Column:
    """The field at the position of ``name`` in ``names``; NULL if absent."""
    idx = F.array_position(names, name)
    return F.when(idx > 0, F.try_element_at(fields, idx.cast("int")))


def header_reason() -> Column:
    """Why a line with fields ``f`` is refused: its payload has no header ``names``, or it has fewer fields. NULL if it isn't."""
    return F.when(F.col("names").isNull(), "no header line").when(~F.coalesce(F.size("f") >= F.size("names"), F.lit(False)), "short line")


def refused_lines(lines: DataFrame, source: str, reason: Column) -> DataFrame:
    """The lines that have a reason to be refused."""
    return lines.select("payload_id", F.lit(source).alias("source"), "line_no", reason.alias("reason")).where("reason IS NOT NULL")
