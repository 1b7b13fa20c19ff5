"""Coordinate text conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dms_to_degrees(c: Column | str) -> Column:
    """``D-M-S`` text to decimal degrees ``D + M/60 + S/3600``.

    NULL unless the text splits on ``-`` into exactly three unsigned
    integers, so two parts, decimals, a leading minus or empty text give NULL.
    """
    text = F.col(c) if isinstance(c, str) else c
    parts = F.split(text, "-")
    ok = (F.size(parts) == 3) & text.rlike(r"^[0-9]+-[0-9]+-[0-9]+$")
    d = F.try_element_at(parts, F.lit(1)).try_cast("double")
    m = F.try_element_at(parts, F.lit(2)).try_cast("double")
    s = F.try_element_at(parts, F.lit(3)).try_cast("double")
    return F.when(ok, d + m / 60.0 + s / 3600.0)
