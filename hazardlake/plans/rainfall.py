"""Regional rainfall marts: supported river-province pairs, mean daily
rainfall per river and standardised province, and the day-over-day change.

All lookups (gauges, spelling aliases, ISO codes) fold into one per-gauge
dimension first, so the growing readings table is scanned once, joined by
broadcast when the dimension is proven small, and shuffled once by the
aggregate key after map-side partial averaging.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlake.operators.aggregates import previous_in_series
from hazardlake.operators.joins import join_dimension
from hazardlake.operators.tables import publish_view
from hazardlake.sources.tables import read_table

# Gauge counts deciding whether a river-province pair is reported: a river
# with fewer gauges than SMALL_RIVER keeps every pair, otherwise a pair needs
# at least MIN_PAIR gauges.
SMALL_RIVER = 20
MIN_PAIR = 3


# Exact type used to average rainfall (mm, to the micrometre).
RAINFALL_DECIMAL = "decimal(20,6)"


def raw_sido(addr):
    """Province as written: the address text before its first space."""
    return F.substring_index(addr, " ", 1)


def supported_river_provinces(gauges: DataFrame, small_river: int = SMALL_RIVER,
                              min_pair: int = MIN_PAIR) -> DataFrame:
    """River and raw-spelled province pairs with enough gauges to report."""
    pairs = (gauges.where(F.col("addr").isNotNull() & F.col("rel_river").isNotNull())
             .select("rel_river", raw_sido(F.col("addr")).alias("sido"))
             .groupBy("rel_river", "sido").agg(F.count(F.lit(1)).alias("sido_count")))
    # The pair table is small (rivers x provinces); the river total is a
    # window over it, not over the gauges.
    total = F.sum("sido_count").over(Window.partitionBy("rel_river")).cast("bigint")
    return (pairs.withColumn("total_count", total)
            .where((F.col("total_count") < small_river) | (F.col("sido_count") >= min_pair)))


SUPPORTED_RIVER_PROVINCES_SQL = """
WITH p AS (
  SELECT rel_river, split_part(addr, ' ', 1) AS sido, COUNT(*)::BIGINT AS sido_count
  FROM rain_gauges WHERE addr IS NOT NULL AND rel_river IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, (SUM(sido_count) OVER (PARTITION BY rel_river))::BIGINT AS total_count FROM p)
SELECT rel_river, sido, sido_count, total_count FROM t
WHERE total_count < 20 OR sido_count >= 3
"""


def supported_river_provinces_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return supported_river_provinces(read_table(spark, tables_dir, "rain_gauges"))


def rain_gauge_regions(gauges: DataFrame, aliases: DataFrame, codes: DataFrame) -> DataFrame:
    """Per-gauge dimension: standardised province and its ISO codes, for
    gauges of supported pairs only.

    Support is counted on raw spellings but matched on the standard one, so
    an aliased gauge survives only when the standard spelling also qualifies.
    One name mapped to several aliases or codes yields one row per value.
    """
    supported = supported_river_provinces(gauges).select("rel_river", F.col("sido").alias("__sup"))
    alias = aliases.select("raw_sido", "standard_sido").distinct()
    iso = codes.select(F.col("region_name").alias("__rn"), F.col("iso_3166_code").alias("iso_code")).distinct()
    g = gauges.where(F.col("addr").isNotNull() & F.col("rel_river").isNotNull()).select(
        "obs_id", "rel_river", raw_sido(F.col("addr")).alias("__raw"))
    g = g.join(alias, g["__raw"] == alias["raw_sido"], "left").select(
        "obs_id", "rel_river", F.coalesce("standard_sido", "__raw").alias("sido"))
    g = g.join(supported, (g["rel_river"] == supported["rel_river"]) & (g["sido"] == supported["__sup"]),
               "left_semi")
    g = g.join(iso, g["sido"] == iso["__rn"], "left").drop("__rn")
    return g


def regional_rainfall(readings: DataFrame, gauges: DataFrame, aliases: DataFrame,
                      codes: DataFrame) -> DataFrame:
    """Mean daily rainfall per river and standardised province with ISO code."""
    dim = rain_gauge_regions(gauges, aliases, codes)
    r = readings.select("obs_id", "obs_date", "rainfall")
    j = join_dimension(r, dim, "obs_id")
    # The mean is taken over exact decimals and then turned into a double, so
    # it does not depend on the order in which partitions are summed; the
    # day-over-day rounding of it is therefore the same on any cluster.
    exact = F.col("rainfall").cast(RAINFALL_DECIMAL)
    return (j.groupBy("obs_date", "rel_river", "sido", "iso_code")
            .agg(F.avg(exact).cast("double").alias("avg_rainfall"))
            .select("obs_date", "rel_river", "sido", "avg_rainfall", "iso_code"))


REGIONAL_RAINFALL_SQL = f"""
WITH sup AS ({SUPPORTED_RIVER_PROVINCES_SQL}),
al AS (SELECT DISTINCT raw_sido, standard_sido FROM sido_aliases),
iso AS (SELECT DISTINCT region_name, iso_3166_code FROM region_codes),
g AS (
  SELECT g.obs_id, g.rel_river, COALESCE(al.standard_sido, split_part(g.addr, ' ', 1)) AS sido
  FROM rain_gauges g LEFT JOIN al ON split_part(g.addr, ' ', 1) = al.raw_sido
  WHERE g.addr IS NOT NULL AND g.rel_river IS NOT NULL),
gs AS (SELECT g.* FROM g WHERE EXISTS (SELECT 1 FROM sup WHERE sup.rel_river = g.rel_river AND sup.sido = g.sido))
SELECT r.obs_date, gs.rel_river, gs.sido, AVG(CAST(r.rainfall AS DECIMAL(20, 6)))::DOUBLE AS avg_rainfall,
       iso.iso_3166_code AS iso_code
FROM rain_readings r JOIN gs ON r.obs_id = gs.obs_id
LEFT JOIN iso ON gs.sido = iso.region_name
GROUP BY r.obs_date, gs.rel_river, gs.sido, iso.iso_3166_code
"""


def regional_rainfall_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional rainfall, also published as the view ``rainfall_data_local_summary``."""
    return publish_view(regional_rainfall(
        read_table(spark, tables_dir, "rain_readings"),
        read_table(spark, tables_dir, "rain_gauges"),
        read_table(spark, tables_dir, "sido_aliases"),
        read_table(spark, tables_dir, "region_codes"),
    ), "rainfall_data_local_summary")


def rainfall_day_over_day(summary: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Today's rounded mean, the previous reported row's and the difference.

    "Previous" is the previous row of the series even across a gap of days.
    The optional day filter applies after the previous-row lookup. The
    window runs over the aggregated summary (days x series), not readings.
    """
    before = previous_in_series(F.col("avg_rainfall"), ["rel_river", "sido"],
                                [F.col("obs_date"), F.col("iso_code").asc_nulls_first()])
    today, yesterday = F.round("avg_rainfall", 2), F.round(before, 2)
    out = summary.select("obs_date", "rel_river", "sido", today.alias("today"), yesterday.alias("yesterday"))
    out = out.withColumn("diff", F.col("today") - F.col("yesterday"))
    if as_of is not None:
        out = out.where(F.to_date("obs_date") == F.lit(as_of))
    return out


def rainfall_day_over_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day rainfall, also published as ``rainfall_data_local_summary_final``."""
    return publish_view(rainfall_day_over_day(regional_rainfall_job(spark, tables_dir)),
                        "rainfall_data_local_summary_final")


RAINFALL_DAY_OVER_DAY_SQL = f"""
WITH s AS ({REGIONAL_RAINFALL_SQL}),
w AS (SELECT obs_date, rel_river, sido,
             round(CAST(CAST(avg_rainfall AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS today,
             round(CAST(CAST(lag(avg_rainfall) OVER (PARTITION BY rel_river, sido ORDER BY obs_date, iso_code NULLS FIRST)
                             AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS yesterday
      FROM s)
SELECT obs_date, rel_river, sido, today, yesterday, today - yesterday AS diff FROM w
"""
