import datetime as dt

import pytest
from pyspark.sql import Row
from hazardlake.plans import gauges as G
from hazardlake.plans import rainfall as R
from conftest import assert_same_rows, duck

ORACLE_PAIRS = [
    (G.water_level_summary_job, G.WATER_LEVEL_SUMMARY_SQL),
    (G.water_level_detail_job, G.WATER_LEVEL_DETAIL_SQL),
    (G.level_ratio_bands_job, G.LEVEL_RATIO_BANDS_SQL),
    (G.level_readings_current_job, G.LEVEL_READINGS_CURRENT_SQL),
    (G.rain_readings_current_job, G.RAIN_READINGS_CURRENT_SQL),
    (G.restrict_to_valid_stations_job, G.RESTRICT_TO_VALID_STATIONS_SQL),
    (G.stamp_freshness_job, G.STAMP_FRESHNESS_SQL),
    (G.plan_backfill_job, G.PLAN_BACKFILL_SQL),
    (R.supported_river_provinces_job, R.SUPPORTED_RIVER_PROVINCES_SQL),
    (R.regional_rainfall_job, R.REGIONAL_RAINFALL_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_PAIRS, ids=[j.__name__ for j, _ in ORACLE_PAIRS])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    d = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, d), duck(d), sql)


def test_summary_counts_are_cumulative(spark):
    gauges = spark.createDataFrame(
        [Row(obs_id=1, rel_river="A", attn_level=2.0, warn_level=4.0, danger_level=8.0)])
    ts = dt.datetime(2024, 1, 1)
    readings = spark.createDataFrame(
        [Row(obs_id=1, obs_date=ts, water_level=v) for v in [1.0, 2.0, 4.0, 8.0, None]],
        "obs_id long, obs_date timestamp_ntz, water_level double")
    row = G.water_level_summary(readings, gauges).collect()[0]
    assert (row.attn_count, row.warn_count, row.danger_count) == (3, 2, 1)


def test_summary_counts_a_stage_whatever_the_lower_thresholds(spark):
    gauges = spark.createDataFrame([(1, None, 9.0, None, 4.0)],
                                   "obs_id long, rel_river string, attn_level double, warn_level double, danger_level double")
    readings = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), v) for v in (3.0, 5.0)],
                                     "obs_id long, obs_date timestamp_ntz, water_level double")
    row = G.water_level_summary(readings, gauges).first()
    assert (row.rel_river, row.attn_count, row.warn_count, row.danger_count) == (None, 1, 1, 1)


def test_readings_current_is_idempotent(spark, small_dir):
    cur = G.level_readings_current_job(spark, small_dir)
    again = G.readings_current(cur, ["water_level", "flow"])
    assert sorted(cur.collect()) == sorted(again.collect())


def test_backfill_years(spark):
    ranges = G.backfill_ranges(dt.date(2024, 7, 17), ["2023", "2024", "x", "2025"])
    assert ranges == [
        (dt.date(2023, 1, 1), dt.date(2023, 12, 31), "2023"),
        (dt.date(2024, 1, 1), dt.date(2024, 6, 30), "2024"),
    ]
    assert G.backfill_ranges(dt.date(2024, 1, 10), ["2024"]) == []
    assert G.backfill_ranges(dt.date(2024, 12, 31), ["2024"])[0][1] == dt.date(2024, 11, 30)


def test_supported_pairs_worked_case(spark):
    rows = ([Row(rel_river="A", addr="P x") for _ in range(17)] + [Row(rel_river="A", addr="Q y")] * 2
            + [Row(rel_river="B", addr="P x") for _ in range(18)] + [Row(rel_river="B", addr="Q y")] * 2)
    out = R.supported_river_provinces(spark.createDataFrame(rows)).collect()
    assert sorted((r.rel_river, r.sido) for r in out) == [("A", "P"), ("A", "Q"), ("B", "P")]


def test_day_over_day_worked_case(spark):
    rows = [Row(obs_date=dt.datetime(2024, 1, 1), rel_river="r", sido="s", avg_rainfall=1.234, iso_code="X"),
            Row(obs_date=dt.datetime(2024, 1, 3), rel_river="r", sido="s", avg_rainfall=2.346, iso_code="X")]
    out = R.rainfall_day_over_day(spark.createDataFrame(rows)).orderBy("obs_date").collect()
    assert (out[0].today, out[0].yesterday, out[0].diff) == (1.23, None, None)
    assert (out[1].today, out[1].yesterday, round(out[1].diff, 9)) == (2.35, 1.23, 1.12)
