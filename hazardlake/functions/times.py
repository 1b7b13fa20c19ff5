"""Time expressions: compact feed times, zone shifts, issue slots, weeks, seasons.

Times are held as ``TIMESTAMP_NTZ`` wall-clock values of Seoul. Parsing goes
through ``try_to_timestamp`` (NULL on bad text, never an error under ANSI
mode); each format is tried only on text of its own shape, so a short text
never half-matches a longer pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compact and ISO forms found in the feeds: (shape of the text, parse pattern).
COMPACT_FORMATS = [
    (r"^\d{8}$", "yyyyMMdd"),
    (r"^\d{10}$", "yyyyMMddHH"),
    (r"^\d{12}$", "yyyyMMddHHmm"),
    (r"^\d{14}$", "yyyyMMddHHmmss"),
    (r"^\d{10}:\d{2}:\d{2}$", "yyyyMMddHH:mm:ss"),
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$", "yyyy-MM-dd HH:mm"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs included)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_time(c: Column | str, pattern: str) -> Column:
    """Parse text in one pattern to a wall-clock timestamp; NULL if it fails."""
    return F.try_to_timestamp(_col(c), F.lit(pattern)).cast("timestamp_ntz")


def parse_compact_time(c: Column | str, formats=COMPACT_FORMATS) -> Column:
    """Parse any accepted compact or ISO time text; missing parts are zero.

    Surrounding white space is ignored. Anything else, hour 24 included,
    gives NULL.
    """
    text = strip_space(c)
    return F.coalesce(
        *[
            F.when(text.rlike(shape), parse_time(text, pattern))
            for shape, pattern in formats
        ]
    )


def to_local_time(
    c: Column | str, source_tz: str = "UTC", target_tz: str = "Asia/Seoul"
) -> Column:
    """Shift a wall-clock time read in ``source_tz`` to ``target_tz``."""
    return F.convert_timezone(F.lit(source_tz), F.lit(target_tz), _col(c))


def truncate_hour(c: Column | str) -> Column:
    return F.date_trunc("hour", _col(c)).cast("timestamp_ntz")


def issue_slot(run_time: Column | str, hours_back: int = 1) -> Column:
    """Issue time of a run: the run's hour minus ``hours_back`` hours."""
    return truncate_hour(run_time) - F.expr(f"INTERVAL {int(hours_back)} HOURS")


def is_short_term_slot(issue: Column | str, hours=(5, 11, 17)) -> Column:
    """Short-term forecasts are issued at 05, 11 and 17 only."""
    return F.hour(_col(issue)).isin(list(hours))


def week_monday(c: Column | str) -> Column:
    """Monday of the week holding a date (weeks run Monday to Sunday)."""
    d = _col(c).cast("date")
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def previous_week(c: Column | str) -> tuple[Column, Column]:
    """Monday and Sunday of the week before the one holding ``c``."""
    start = F.date_sub(week_monday(c), 7)
    return start, F.date_add(start, 6)


SEASONS = [((12, 1, 2), "Winter"), ((3, 4, 5), "Spring"), ((6, 7, 8), "Summer")]
OTHER_SEASON = "Fall"


def season(month: Column | str) -> Column:
    """Season of a month number; any other value, NULL included, is Fall."""
    m = _col(month)
    expr = None
    for months, name in SEASONS:
        cond = m.isin(list(months))
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(OTHER_SEASON)


def calendar_parts(c: Column | str) -> dict[str, Column]:
    """Year, month and season of a time; December stays in its own year."""
    ts = _col(c)
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "season": season(F.month(ts)),
    }


# Output forms of dates and amounts in marts and landing paths.
VALUE_FORMATS = {"date": "yyyyMMdd", "path": "yyyy/MM/dd", "hour_path": "yyyy/MM/dd/HH"}


def format_values(c: Column | str, kind: str) -> Column:
    """Dates as ``yyyyMMdd`` or path parts; precipitation (``kind='precip'``)
    as unpadded two-decimal text."""
    if kind == "precip":
        return F.format_string("%.2f", _col(c))
    return F.date_format(_col(c), VALUE_FORMATS[kind])
