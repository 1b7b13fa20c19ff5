"""What the stored gauge readings tell over time: flood episodes, and the days
that have to be fetched again.

A gauge may hold a large share of all readings, so no window spans more than
one gauge's month of readings, or one row per month or day of a gauge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlake.operators.joins import join_dimension
from hazardlake.plans.gauges import (
    LEVEL_READINGS_CURRENT_SQL, RAIN_READINGS_CURRENT_SQL, THRESHOLDS, month_of, readings_current,
)
from hazardlake.sources.tables import read_table


# ------------------------------------------------------------ flood episodes

def flood_episodes(readings: DataFrame, gauges: DataFrame) -> DataFrame:
    """One row per unbroken run of readings at or above a gauge's attention level.

    Only a lower reading ends an episode; days without a reading or a level
    don't. All readings of an episode have the same number of lower readings
    before them, which is counted within each month and then over months.
    """
    level = F.col("water_level")
    current = readings_current(readings, ["water_level", "flow"]).where(level.isNotNull() & ~F.isnan(level))
    known = gauges.where(F.col("attn_level").isNotNull()).select("obs_id", *THRESHOLDS)
    r = join_dimension(current.select("obs_id", "obs_date", "water_level"), known, "obs_id")
    r = r.withColumns({"month": month_of(), "low": (level < F.col("attn_level")).cast("bigint")})

    earlier_months = Window.partitionBy("obs_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = (r.groupBy("obs_id", "month").agg(F.sum("low").alias("lows"))
              .select("obs_id", "month", F.coalesce(F.sum("lows").over(earlier_months), F.lit(0)).alias("lows_before")))
    in_month = F.sum("low").over(Window.partitionBy("obs_id", "month").orderBy("obs_date"))
    high = r.withColumn("lows_in_month", in_month).where("low = 0").join(months, ["obs_id", "month"])

    episodes = high.groupBy("obs_id", (F.col("lows_before") + F.col("lows_in_month")).alias("episode")).agg(
        F.min("obs_date").alias("started_at"),
        F.max("obs_date").alias("ended_at"),
        F.count(F.lit(1)).alias("readings"),
        F.max("water_level").alias("peak_level"),
        F.min(F.struct((-level).alias("level"), "obs_date")).getField("obs_date").alias("peak_at"),
        *[F.first(c).alias(c) for c in THRESHOLDS],
    )
    stage = (F.when(F.col("peak_level") >= F.col("danger_level"), "danger")
             .when(F.col("peak_level") >= F.col("warn_level"), "warning").otherwise("attention"))
    return episodes.select("obs_id", "started_at", "ended_at", "readings", "peak_level", "peak_at", stage.alias("stage"))


FLOOD_EPISODES_SQL = f"""
WITH r AS (
  SELECT c.obs_id, c.obs_date, c.water_level, g.attn_level, g.warn_level, g.danger_level
  FROM ({LEVEL_READINGS_CURRENT_SQL}) c JOIN level_gauges g ON c.obs_id = g.obs_id
  WHERE c.water_level IS NOT NULL AND NOT isnan(c.water_level) AND g.attn_level IS NOT NULL),
n AS (SELECT *, count(*) FILTER (WHERE water_level < attn_level) OVER (PARTITION BY obs_id ORDER BY obs_date) AS episode
      FROM r),
e AS (SELECT obs_id, min(obs_date) AS started_at, max(obs_date) AS ended_at, count(*) AS readings,
             max(water_level) AS peak_level, arg_min(obs_date, (-water_level, obs_date)) AS peak_at,
             any_value(warn_level) AS warn_level, any_value(danger_level) AS danger_level
      FROM n WHERE water_level >= attn_level GROUP BY obs_id, episode)
SELECT obs_id, started_at, ended_at, readings, peak_level, peak_at,
       CASE WHEN peak_level >= danger_level THEN 'danger' WHEN peak_level >= warn_level THEN 'warning'
            ELSE 'attention' END AS stage
FROM e
"""


def flood_episodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flood_episodes(read_table(spark, tables_dir, "level_readings"), read_table(spark, tables_dir, "level_gauges"))


# ------------------------------------------------------------ missing days

FIRST_DAY = dt.date(2023, 1, 1)
LAST_DAY = dt.date(2024, 12, 31)


def missing_days(covered: DataFrame, gauges: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Longest runs of days, from the first to the last, that a gauge has no row for in ``covered`` (obs_id, day).

    Days before a gauge opened don't count. The day before the first one and
    the day after the last one stand in as covered, so every hole lies
    between two neighbouring covered days.
    """
    opened = F.greatest(F.coalesce("opened_at", F.lit(first_day)), F.lit(first_day))
    spans = gauges.groupBy("obs_id").agg(F.min(opened).alias("start")).where(F.col("start") <= F.lit(last_day))
    ends = spans.select("obs_id", F.explode(F.array(F.date_sub("start", 1), F.date_add(F.lit(last_day), 1))).alias("day"))
    inside = join_dimension(covered, spans, "obs_id").where(F.col("day").between(F.col("start"), F.lit(last_day)))
    days = inside.select("obs_id", "day").distinct().unionByName(ends)
    following = F.lead("day").over(Window.partitionBy("obs_id").orderBy("day"))
    holes = days.withColumn("next", following).where(F.datediff("next", "day") > 1)
    return holes.select("obs_id", F.date_add("day", 1).alias("start_date"), F.date_sub("next", 1).alias("end_date"),
                        (F.datediff("next", "day") - 1).cast("bigint").alias("days"))


def missing_reading_ranges(level_readings: DataFrame, rain_readings: DataFrame, level_gauges: DataFrame,
                           rain_gauges: DataFrame, first_day: dt.date = FIRST_DAY,
                           last_day: dt.date = LAST_DAY) -> DataFrame:
    """Station and date ranges without a current reading that has a value, to fetch again."""
    def of(kind, readings, values, gauges):
        current = readings_current(readings, values).where(F.col(values[0]).isNotNull())
        covered = current.select("obs_id", F.to_date("obs_date").alias("day"))
        holes = missing_days(covered, gauges, first_day, last_day)
        return holes.select(F.lit(kind).alias("kind"), *holes.columns)

    return of("level", level_readings, ["water_level", "flow"], level_gauges).unionByName(
        of("rain", rain_readings, ["rainfall"], rain_gauges))


def _missing_sql(kind: str, current: str, value: str, gauges: str) -> str:
    return f"""
SELECT '{kind}' AS kind, obs_id, min(day) AS start_date, max(day) AS end_date, count(*) AS days FROM (
  SELECT obs_id, day, day - CAST(row_number() OVER (PARTITION BY obs_id ORDER BY day) AS INTEGER) AS run FROM (
    SELECT g.obs_id, CAST(d.day AS DATE) AS day FROM {gauges} g, calendar d
    WHERE g.opened_at IS NULL OR d.day >= g.opened_at
    EXCEPT SELECT obs_id, CAST(obs_date AS DATE) FROM ({current}) WHERE {value} IS NOT NULL))
GROUP BY obs_id, run"""


MISSING_READING_RANGES_SQL = f"""
WITH calendar AS (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS day)
{_missing_sql("level", LEVEL_READINGS_CURRENT_SQL, "water_level", "level_gauges")}
UNION ALL
{_missing_sql("rain", RAIN_READINGS_CURRENT_SQL, "rainfall", "rain_gauges")}
"""


def missing_reading_ranges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_reading_ranges(*[read_table(spark, tables_dir, t) for t in
                                    ("level_readings", "rain_readings", "level_gauges", "rain_gauges")])
