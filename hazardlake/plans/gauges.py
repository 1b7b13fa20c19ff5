"""River gauge marts: threshold counts, flood-risk detail and bands, current
readings, station validation, freshness stamps and backfill planning.

Readings are the large, growing side. Gauges are a dimension joined by
``obs_id``; Spark broadcasts it while its bytes are few, so the readings are
scanned once and shuffled only by the final aggregate, and splits the skewed
key of the hot telemetry gauge (a tenth of all readings) where it must shuffle
both sides. Aggregates combine map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.gauges import fresh_stamp, level_ratio, risk_band
from hazardlake.operators.aggregates import count_if, latest_per_key
from hazardlake.operators.filters import require_columns
from hazardlake.operators.joins import join_dimension, restrict_to
from hazardlake.operators.tables import publish_view
from hazardlake.sources.tables import read_table

THRESHOLDS = ["attn_level", "warn_level", "danger_level"]


# ------------------------------------------------------------ threshold counts

def water_level_summary(readings: DataFrame, gauges: DataFrame) -> DataFrame:
    """Per day and river, readings at or above each gauge threshold.

    A danger reading also counts as warning and attention, even where a
    gauge's thresholds are out of order; a NULL threshold is never reached.
    Only groups with at least one attention-level reading are kept. Every
    landed reading row counts, repeats included.
    """
    g = gauges.select("obs_id", "rel_river", *THRESHOLDS)
    r = readings.select("obs_id", "obs_date", "water_level").where(F.col("water_level").isNotNull())
    j = join_dimension(r, g, "obs_id")
    wl = F.col("water_level")
    danger = wl >= F.col("danger_level")
    warning = danger | (wl >= F.col("warn_level"))
    out = j.groupBy("obs_date", "rel_river").agg(
        count_if(warning | (wl >= F.col("attn_level"))).alias("attn_count"),
        count_if(warning).alias("warn_count"),
        count_if(danger).alias("danger_count"),
    )
    return out.where(F.col("attn_count") > 0)


WATER_LEVEL_SUMMARY_SQL = """
SELECT * FROM (
  SELECT r.obs_date, g.rel_river,
         count(*) FILTER (WHERE water_level >= attn_level OR water_level >= warn_level OR water_level >= danger_level)
           AS attn_count,
         count(*) FILTER (WHERE water_level >= warn_level OR water_level >= danger_level) AS warn_count,
         count(*) FILTER (WHERE water_level >= danger_level) AS danger_count
  FROM level_readings r JOIN level_gauges g ON r.obs_id = g.obs_id
  WHERE r.water_level IS NOT NULL GROUP BY r.obs_date, g.rel_river)
WHERE attn_count > 0
"""


def water_level_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The threshold summary, also published as the view ``water_level_summary``."""
    out = water_level_summary(
        read_table(spark, tables_dir, "level_readings"),
        read_table(spark, tables_dir, "level_gauges"),
    )
    return publish_view(out, "water_level_summary")


# ------------------------------------------------------------ risk detail

def water_level_detail(readings: DataFrame, gauges: DataFrame) -> DataFrame:
    """Each reading with its gauge, coordinates and piecewise flood-risk ratio."""
    g = gauges.select("obs_id", "obs_name", "rel_river", "lat", "lon", *THRESHOLDS).where(
        F.col("attn_level").isNotNull() & F.col("warn_level").isNotNull() & F.col("danger_level").isNotNull()
    )
    r = readings.select("obs_id", "obs_date", "water_level").where(F.col("water_level").isNotNull())
    j = join_dimension(r, g, "obs_id")
    return j.select(
        "obs_date", "obs_id", "obs_name", "rel_river", "lat", "lon", "water_level",
        level_ratio("water_level", "attn_level", "warn_level", "danger_level").alias("level_ratio"),
    )


WATER_LEVEL_DETAIL_SQL = """
SELECT r.obs_date, g.obs_id, g.obs_name, g.rel_river, g.lat, g.lon, r.water_level,
  CASE
    WHEN r.water_level <= g.attn_level THEN 0.2 * (r.water_level / NULLIF(g.attn_level, 0))
    WHEN r.water_level <= g.warn_level THEN 0.2 + 0.3 * ((r.water_level - g.attn_level) / NULLIF(g.warn_level - g.attn_level, 0))
    WHEN r.water_level <= g.danger_level THEN 0.5 + 0.3 * ((r.water_level - g.warn_level) / NULLIF(g.danger_level - g.warn_level, 0))
    ELSE 0.8 + 0.2 * ((r.water_level - g.danger_level) / NULLIF(g.danger_level, 0))
  END AS level_ratio
FROM level_readings r JOIN level_gauges g ON r.obs_id = g.obs_id
WHERE r.water_level IS NOT NULL AND g.attn_level IS NOT NULL
  AND g.warn_level IS NOT NULL AND g.danger_level IS NOT NULL
"""


def water_level_detail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return water_level_detail(
        read_table(spark, tables_dir, "level_readings"),
        read_table(spark, tables_dir, "level_gauges"),
    )


def level_ratio_bands(detail: DataFrame) -> DataFrame:
    """Gauges and readings per day, river and flood-risk band."""
    d = detail.where(F.col("level_ratio").isNotNull()).select(
        F.to_date("obs_date").alias("day"), "rel_river",
        risk_band("level_ratio").alias("band"), "obs_id",
    )
    return d.groupBy("day", "rel_river", "band").agg(
        F.countDistinct("obs_id").alias("gauges"),
        F.count(F.lit(1)).alias("readings"),
    )


LEVEL_RATIO_BANDS_SQL = f"""
WITH d AS ({WATER_LEVEL_DETAIL_SQL})
SELECT CAST(obs_date AS DATE) AS day, rel_river,
       CASE WHEN level_ratio >= 0.8 THEN 'danger' WHEN level_ratio >= 0.5 THEN 'warning'
            WHEN level_ratio >= 0.2 THEN 'attention' ELSE 'normal' END AS band,
       COUNT(DISTINCT obs_id)::BIGINT AS gauges, COUNT(*)::BIGINT AS readings
FROM d WHERE level_ratio IS NOT NULL
GROUP BY 1, 2, 3
"""


def level_ratio_bands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return level_ratio_bands(water_level_detail_job(spark, tables_dir))


# ------------------------------------------------------------ current readings

def readings_current(readings: DataFrame, value_columns: list[str]) -> DataFrame:
    """Collapse a reading log to one current row per gauge and reading time.

    The newest landing (greatest ``data_key``) wins; among rows of one
    landing the greatest values win, NULL lowest. The result is a fixed point:
    applying it to its own output, or adding older copies, changes nothing.
    """
    order = ["data_key", *value_columns, "created_at", "updated_at"]
    return latest_per_key(readings, ["obs_id", "obs_date"], order)


LEVEL_READINGS_CURRENT_SQL = """
SELECT obs_id, obs_date, water_level, flow, data_key, created_at, updated_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY obs_id, obs_date
     ORDER BY data_key DESC, water_level DESC NULLS LAST, flow DESC NULLS LAST,
              created_at DESC, updated_at DESC) AS rn
  FROM level_readings) WHERE rn = 1
"""

REVISED_READINGS_SQL = f"""
SELECT obs_id, obs_date, water_level, flow, data_key FROM ({LEVEL_READINGS_CURRENT_SQL})
"""

RAIN_READINGS_CURRENT_SQL = """
SELECT obs_id, obs_date, rainfall, data_key, created_at, updated_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY obs_id, obs_date
     ORDER BY data_key DESC, rainfall DESC NULLS LAST, created_at DESC, updated_at DESC) AS rn
  FROM rain_readings) WHERE rn = 1
"""


def level_readings_current_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings_current(read_table(spark, tables_dir, "level_readings"), ["water_level", "flow"])


def rain_readings_current_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings_current(read_table(spark, tables_dir, "rain_readings"), ["rainfall"])


def month_of(c: str = "obs_date"):
    """Partition column for current-reading tables: the month of the reading."""
    return F.date_format(c, "yyyyMM")


# ------------------------------------------------------------ validation

def valid_level_gauges(gauges: DataFrame) -> DataFrame:
    """Gauges that pass catalogue validation: thresholds, river and first report."""
    return require_columns(gauges, [*THRESHOLDS, "rel_river", "first_at"])


def restrict_to_valid_stations(readings: DataFrame, gauges: DataFrame) -> DataFrame:
    """Readings of validated gauges only; no gauge columns, no multiplication."""
    r = readings.select("obs_id", "obs_date", "water_level", "flow", "data_key")
    return restrict_to(r, valid_level_gauges(gauges), ["obs_id"])


RESTRICT_TO_VALID_STATIONS_SQL = """
SELECT obs_id, obs_date, water_level, flow, data_key FROM level_readings r
WHERE obs_id IN (SELECT obs_id FROM level_gauges WHERE attn_level IS NOT NULL
  AND warn_level IS NOT NULL AND danger_level IS NOT NULL AND rel_river IS NOT NULL
  AND first_at IS NOT NULL)
"""


def restrict_to_valid_stations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restrict_to_valid_stations(
        read_table(spark, tables_dir, "level_readings"),
        read_table(spark, tables_dir, "level_gauges"),
    )


# ------------------------------------------------------------ freshness

DEFAULT_LEVEL_RUN = dt.datetime(2024, 12, 31, 10, 0)


def stamp_freshness(level_gauges: DataFrame, rain_gauges: DataFrame,
                    as_of: dt.datetime = DEFAULT_LEVEL_RUN) -> DataFrame:
    """``updated_at`` per gauge: the run time when the last report is fresh.

    Level gauges compare with the run time, under one hour. Rain gauges
    compare with the run's date at 00:00, one hour inclusive.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    today = F.lit(dt.datetime.combine(as_of.date(), dt.time())).cast("timestamp_ntz")
    lvl = level_gauges.select(
        F.lit("level").alias("kind"), "obs_id", "last_at",
        fresh_stamp("last_at", now, inclusive=False).alias("updated_at"),
    )
    rain = rain_gauges.select(
        F.lit("rain").alias("kind"), "obs_id", "last_at",
        fresh_stamp("last_at", today, inclusive=True).alias("updated_at"),
    )
    return lvl.unionByName(rain)


STAMP_FRESHNESS_SQL = """
SELECT 'level' AS kind, obs_id, last_at,
  CASE WHEN last_at IS NULL THEN NULL
       WHEN date_diff('second', last_at, TIMESTAMP '2024-12-31 10:00:00') >= 0
        AND date_diff('second', last_at, TIMESTAMP '2024-12-31 10:00:00') < 3600
       THEN TIMESTAMP '2024-12-31 10:00:00' ELSE last_at END AS updated_at
FROM level_gauges
UNION ALL
SELECT 'rain', obs_id, last_at,
  CASE WHEN last_at IS NULL THEN NULL
       WHEN date_diff('second', last_at, TIMESTAMP '2024-12-31 00:00:00') >= 0
        AND date_diff('second', last_at, TIMESTAMP '2024-12-31 00:00:00') <= 3600
       THEN TIMESTAMP '2024-12-31 00:00:00' ELSE last_at END
FROM rain_gauges
"""


def stamp_freshness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stamp_freshness(
        read_table(spark, tables_dir, "level_gauges"),
        read_table(spark, tables_dir, "rain_gauges"),
    )


# ------------------------------------------------------------ backfill plan

DEFAULT_BACKFILL_DAY = dt.date(2024, 7, 17)


def backfill_ranges(as_of: dt.date, years=None) -> list[tuple[dt.date, dt.date, str]]:
    """Date ranges a reading fetch needs, as plain parameters.

    Without years: month start to ``as_of``, tagged ``yyyyMM``. With years:
    Jan 1 to Dec 31 per year, except that the year of ``as_of`` ends
    with the last day of the previous month. Ranges that end
    before they start, and years that are not numbers, are skipped.
    """
    if not years:
        start = as_of.replace(day=1)
        return [(start, as_of, start.strftime("%Y%m"))]
    out = []
    for y in years:
        try:
            year = int(str(y).strip())
        except ValueError:
            continue
        start, end = dt.date(year, 1, 1), dt.date(year, 12, 31)
        if year >= as_of.year:
            end = as_of.replace(day=1) - dt.timedelta(days=1)
        if end >= start:
            out.append((start, end, str(y).strip()))
    return out


def plan_backfill(level_gauges: DataFrame, rain_gauges: DataFrame,
                  as_of: dt.date = DEFAULT_BACKFILL_DAY, years=None) -> DataFrame:
    """One row per station and date range of a reading backfill.

    The ranges are a handful of parameters, attached to every station as a
    literal array and exploded, so no join is needed.
    """
    ranges = F.array(*[
        F.struct(F.lit(s).alias("start_date"), F.lit(e).alias("end_date"), F.lit(t).alias("tag"))
        for s, e, t in backfill_ranges(as_of, years)
    ]) if backfill_ranges(as_of, years) else F.array().cast(
        "array<struct<start_date:date,end_date:date,tag:string>>")
    stations = (level_gauges.select(F.lit("level").alias("kind"), "obs_id")
                .unionByName(rain_gauges.select(F.lit("rain").alias("kind"), "obs_id")))
    return stations.select("kind", "obs_id", F.explode(ranges).alias("r")).select(
        "kind", "obs_id", "r.start_date", "r.end_date", "r.tag")


PLAN_BACKFILL_SQL = """
SELECT 'level' AS kind, obs_id, DATE '2024-07-01' AS start_date, DATE '2024-07-17' AS end_date, '202407' AS tag FROM level_gauges
UNION ALL
SELECT 'rain', obs_id, DATE '2024-07-01', DATE '2024-07-17', '202407' FROM rain_gauges
"""


def plan_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_backfill(
        read_table(spark, tables_dir, "level_gauges"),
        read_table(spark, tables_dir, "rain_gauges"),
    )
