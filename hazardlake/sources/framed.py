"""Framed text payloads: bodies between ``#START7777`` and ``#7777END``.

A payload is one row; its lines are located with array functions on that
row and exploded in place, so scanning needs no shuffle, and a payload's
lines stay in the task that read it.

The line array and the marker positions are added as separate projected
columns, one step each: Catalyst keeps an expensive expression that is used
several times in its own projection instead of inlining it, so each body is
split once and each position is computed once, in linear time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START_MARK = "#START7777"
END_MARK = "#7777END"

# Feeds that arrive framed.
FRAMED_SOURCES = ["fct_medm_reg", "fct_afs_wc", "fct_afs_wl", "kma_sfcdd3", "stn_inf"]

LINES = "__lines"


def is_framed(body: Column) -> Column:
    """Body holds both frame markers (NULL bodies do not)."""
    return F.coalesce(F.contains(body, F.lit(START_MARK)) & F.contains(body, F.lit(END_MARK)), F.lit(False))


def body_lines(body: Column) -> Column:
    """Lines split on LF, each with a trailing CR removed."""
    return F.transform(F.split(body, "\n"), lambda x: F.regexp_replace(x, "\r$", ""))


def with_lines(df: DataFrame, body: str = "body") -> DataFrame:
    """Add the body's line array as column ``__lines``."""
    return df.withColumn(LINES, body_lines(F.col(body)))


def _first_from(lines: Column, prefix: str, after: Column) -> Column:
    """1-based position of the first line after position ``after`` that starts
    with ``prefix``; 0 when there is none."""
    tail = F.slice(lines, after + 1, F.greatest(F.size(lines) - after, F.lit(0)))
    rel = F.array_position(F.transform(tail, lambda x: x.startswith(prefix)), True)
    return F.when(rel > 0, after + rel).otherwise(F.lit(0))


def with_data_lines(df: DataFrame, out: str = "data", offset: int = 1, anchor: str | None = None) -> DataFrame:
    """Add the data lines of a framed body (from ``__lines``) as array ``out``.

    Lines start ``offset`` lines after the anchor line (the first line that
    starts with ``anchor`` if given and present, else the start marker) and
    stop before the first end marker after it. Blank lines and lines
    starting with ``#`` are skipped.
    """
    lines = F.col(LINES)
    d = df.withColumn("__start", _first_from(lines, START_MARK, F.lit(0)))
    if anchor is not None:
        d = d.withColumn("__a", _first_from(lines, anchor, F.col("__start")))
        d = d.withColumn("__start", F.when(F.col("__a") > 0, F.col("__a")).otherwise(F.col("__start"))).drop("__a")
    d = d.withColumn("__end", _first_from(lines, END_MARK, F.col("__start")))
    first = F.col("__start") + F.lit(offset)
    stop = F.when(F.col("__end") > 0, F.col("__end")).otherwise(F.size(lines) + 1)
    d = d.withColumn("__w", F.slice(lines, first, F.greatest(stop - first, F.lit(0))))
    d = d.withColumn(out, F.filter("__w", lambda x: x.rlike(r"\S") & ~x.startswith("#")))
    return d.drop("__start", "__end", "__w")


def explode_numbered(df: DataFrame, keep: list[str], array: Column, value: str, number: str) -> DataFrame:
    """One row per element of ``array``, numbered from 1 as ``number``.

    Uses the outer generator and drops the empty rows itself: a plain
    ``posexplode`` makes the optimizer infer a ``size(array) > 0`` filter
    and push it below earlier projections, which would compute the array
    (a parse of the whole body) a second time.
    """
    rows = df.select(*keep, F.posexplode_outer(array).alias("__pos", value))
    return rows.where(F.col("__pos").isNotNull()).select(
        *keep, (F.col("__pos") + 1).cast("int").alias(number), value)


def explode_lines(df: DataFrame, keep: list[str], data: str = "data") -> DataFrame:
    """One row per element of ``data``, numbered from 1 as ``line_no``."""
    return explode_numbered(df, keep, F.col(data), "line", "line_no")


def scan_framed_text(payloads: DataFrame, offset: int = 1, anchor: str | None = None,
                     keep: list[str] = ("payload_id", "source", "fetched_at")) -> DataFrame:
    """One row per data line of accepted payloads, numbered from 1 per payload."""
    acc = with_lines(payloads.where(is_framed(F.col("body"))).select(*keep, "body"))
    return explode_lines(with_data_lines(acc, offset=offset, anchor=anchor), list(keep))


def framed_rejects(payloads: DataFrame, keep: list[str] = ("payload_id", "source")) -> DataFrame:
    """Payloads refused for a missing frame, with the reason."""
    reason = (F.when(F.col("body").isNull(), "empty body")
              .when(~F.contains("body", F.lit(START_MARK)), "missing start marker")
              .otherwise("missing end marker"))
    return payloads.where(~is_framed(F.col("body"))).select(*keep, reason.alias("reason"))


def scan_framed_with_rejects(payloads: DataFrame) -> DataFrame:
    """Lines of accepted payloads plus one flagged row per refused payload."""
    lines = scan_framed_text(payloads, keep=["payload_id", "source"]).withColumn("rejected", F.lit(False))
    rej = payloads.where(~is_framed(F.col("body"))).select(
        "payload_id", "source",
        F.lit(None).cast("int").alias("line_no"), F.lit(None).cast("string").alias("line"),
        F.lit(True).alias("rejected"),
    )
    return lines.unionByName(rej)
