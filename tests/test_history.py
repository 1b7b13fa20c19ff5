"""Jobs that look over time, against their SQL and against small built cases."""

import datetime as dt

import pytest

from conftest import assert_same_rows, duck
from hazardlake.plans import dashboard as D
from hazardlake.plans import gauge_history as GH
from hazardlake.plans import verification as V
from hazardlake.plans import warnings as W
from hazardlake.sources.tables import read_payloads

JOBS = [
    (GH.flood_episodes_job, GH.FLOOD_EPISODES_SQL),
    (GH.missing_reading_ranges_job, GH.MISSING_READING_RANGES_SQL),
    (V.forecast_verification_job, V.FORECAST_VERIFICATION_SQL),
    (D.province_daily_hazards_job, D.PROVINCE_DAILY_HAZARDS_SQL),
    (W.warning_spells_job, W.WARNING_SPELLS_SQL),
    (W.active_warning_mart_job, W.ACTIVE_WARNING_MART_SQL),
    (W.warning_snapshot_diff_job, W.WARNING_SNAPSHOT_DIFF_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_job_returns_what_its_sql_states(spark, small_dir, odd_dir, job, sql):
    for folder in (small_dir, odd_dir):
        assert_same_rows(job(spark, folder), duck(folder), sql)


def _levels(spark, levels):
    day = dt.datetime(2024, 1, 30)
    rows = [(1, day + dt.timedelta(days=i), v, None, day, day, day) for i, v in enumerate(levels)]
    return spark.createDataFrame(rows, "obs_id bigint, obs_date timestamp_ntz, water_level double, flow double, "
                                       "data_key timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz")


def test_only_a_lower_reading_ends_an_episode(spark):
    gauge = spark.createDataFrame([(1, 2.0, 3.0, None)],
                                  "obs_id bigint, attn_level double, warn_level double, danger_level double")
    levels = [2.0, None, float("nan"), 3.5, 1.0, 2.5, 3.5, 3.5]
    got = sorted(tuple(r) for r in GH.flood_episodes(_levels(spark, levels), gauge).collect())
    at = [dt.datetime(2024, 1, 30) + dt.timedelta(days=i) for i in range(len(levels))]
    assert got == [(1, at[0], at[3], 2, 3.5, at[3], "warning"), (1, at[5], at[7], 3, 3.5, at[6], "warning")]


def test_missing_days_start_when_the_gauge_opens(spark):
    gauges = spark.createDataFrame([(1, dt.date(2024, 1, 3)), (2, None), (3, dt.date(2025, 1, 1))],
                                   "obs_id bigint, opened_at date")
    covered = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (1, dt.date(2024, 1, 5)), (1, dt.date(2024, 1, 5)),
                                     (9, dt.date(2024, 1, 5))], "obs_id bigint, day date")
    got = GH.missing_days(covered, gauges, dt.date(2024, 1, 1), dt.date(2024, 1, 8)).collect()
    assert sorted((r.obs_id, r.start_date.day, r.end_date.day, r.days) for r in got) == [
        (1, 3, 4, 2), (1, 6, 8, 3), (2, 1, 8, 8)]


def test_spells_match_raised_and_lifted_warnings(spark, small_dir):
    polls = read_payloads(spark, small_dir, "wrn_now")
    spells = W.warning_spells(polls).cache()
    changes = {r["change"]: r["count"] for r in W.warning_changes(polls).groupBy("change").count().collect()}
    assert spells.count() == changes["raised"]
    assert spells.where("lifted_at IS NOT NULL").count() == changes["lifted"]
    spells.unpersist()
