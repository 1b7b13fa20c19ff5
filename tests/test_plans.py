"""Plan discipline: every query builds a plan with no Python UDF or pandas
operator, no cartesian product or nested-loop join, and the flagship mart
reads pruned columns with pushed filters and broadcasts its dimension."""

import contextlib
import inspect
import io

import pytest

from hazardlake.plans import (
    forecasts, gauge_feeds, gauges, hazards, observations, payloads, provider, rainfall, warnings,
)

# Jobs that write files when called are left out; they are exercised elsewhere.
WRITING = {"land_by_time_slot_job", "land_bulletins_by_announcer_job"}
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF",
             "CartesianProduct", "BroadcastNestedLoopJoin"]


def _jobs():
    out = []
    for mod in (gauges, rainfall, forecasts, observations, gauge_feeds, hazards, warnings, payloads, provider):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == mod.__name__ and name not in WRITING:
                out.append(fn)
    return out


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", _jobs(), ids=lambda f: f.__name__)
def test_no_python_or_cartesian_operators(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert not [op for op in FORBIDDEN if op in text]


def test_flagship_plan_prunes_pushes_and_broadcasts(spark, small_dir):
    text = plan_text(gauges.water_level_summary_job(spark, small_dir))
    assert "BroadcastHashJoin" in text
    assert "PushedFilters: [IsNotNull(water_level)" in text
    assert "ReadSchema: struct<obs_id:bigint,obs_date:timestamp_ntz,water_level:double>" in text
    assert "partial_sum" in text
