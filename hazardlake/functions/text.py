"""Text expressions: cleaning, tokenising and rendering messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim spaces; empty text and the word ``NULL`` become NULL."""
    t = F.trim(_col(c))
    return F.when((t == "") | (t == "NULL"), F.lit(None).cast("string")).otherwise(t)


def one_line(c: Column | str) -> Column:
    """CR LF, lone CR and lone LF each become one space; then trim."""
    return F.trim(F.regexp_replace(_col(c), r"\r\n|\r|\n", " "))


def split_fields(line: Column | str, sep: str = ",", drop_empty: bool = False,
                 drop_trailing_eq: bool = True, trim: bool = False) -> Column:
    """Tokenise a line into an array of fields.

    ``drop_empty`` removes empty fields so later ones shift left, as one
    feed does; a trailing ``=`` field (end-of-row mark) is removed.
    """
    parts = F.split(_col(line), sep)
    if trim:
        parts = F.transform(parts, lambda x: F.trim(x))
    if drop_empty:
        parts = F.filter(parts, lambda x: x != "")
    if drop_trailing_eq:
        n = F.size(parts)
        parts = F.when(
            (n > 0) & (F.trim(F.element_at(parts, -1)) == "="),
            F.slice(parts, 1, n - 1),
        ).otherwise(parts)
    return parts


def split_words(line: Column | str) -> Column:
    """Split on runs of white space, ignoring leading and trailing space."""
    return F.split(F.regexp_replace(_col(line), r"^\s+|\s+$", ""), r"\s+")


def field(arr: Column, i: int) -> Column:
    """1-based field of an array; NULL past the end."""
    return F.try_element_at(arr, F.lit(i))


def join_rest(arr: Column, start: int, stop_from_end: int = 0, sep: str = " ") -> Column:
    """Join fields ``start`` (1-based) up to ``stop_from_end`` before the end."""
    n = F.size(arr) - F.lit(start - 1 + stop_from_end)
    return F.array_join(F.slice(arr, start, F.greatest(n, F.lit(0))), sep)


def contains_word(cols: list[Column | str], word: str) -> Column:
    """True when any column contains ``word``; NULL counts as not containing."""
    cond = None
    for c in cols:
        x = F.coalesce(F.instr(_col(c), word) > 0, F.lit(False))
        cond = x if cond is None else cond | x
    return cond


def concat_text(*parts: Column) -> Column:
    """Concatenate columns; NULL parts count as empty text."""
    return F.concat(*[F.coalesce(p, F.lit("")) for p in parts])
