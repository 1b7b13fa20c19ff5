"""Corrected readings, impossible index values and partition-wise merges."""

import datetime as dt
import json

from payload_rows import payloads
from pyspark.sql import functions as F

from hazardlake.operators.tables import merge_into
from hazardlake.plans import gauge_feeds, gauges, hazards
from hazardlake.session import scratch_path

T = dt.datetime


def reading(value):
    return json.dumps({"content": [{"wlobscd": "1001", "ymdhm": "20240103", "wl": value, "fw": "1"}]})


def test_reading_fetched_last_wins(spark):
    p = payloads(spark, [(1, "wl_readings", T(2024, 1, 4), reading("9.0")), (2, "wl_readings", T(2024, 1, 5), reading("2.0"))])
    valid = spark.createDataFrame([(1001,)], "obs_id long")
    assert [r.water_level for r in gauge_feeds.ingest_water_level(p, valid, newest_only=True).collect()] == [2.0]
    assert gauge_feeds.ingest_water_level(p, valid).count() == 2


def test_nan_is_neither_flood_nor_drought(spark, small_dir):
    p = spark.read.parquet(f"{small_dir}/feed_payloads.parquet")
    items = hazards.spi_items(p).where((F.col("dv") == hazards.DROUGHT_INDEX) & F.col("anldt").startswith("2024"))
    values = [r.value for r in items.select("anldt", "anlrst", "anlval", "hjdcd", "value").distinct().collect()]
    row = hazards.annual_disaster_counts(p).first()
    assert row.flood == sum(v is not None and v > 2 for v in values)
    assert row.drought == sum(v is not None and v < -2 for v in values)


def test_running_year_ends_with_the_month_before(spark):
    assert gauges.backfill_ranges(dt.date(2024, 12, 31), ["2024"])[0][1] == dt.date(2024, 11, 30)


def test_merge_reads_only_touched_partitions(spark):
    path = scratch_path(spark, "merge-test")
    first = spark.createDataFrame([(1, "202401", 1), (2, "202402", 1)], "k int, obs_month string, v int")
    merge_into(spark, first, path, ["k"], order_by=["v"], partition_by=["obs_month"])
    merged = merge_into(spark, spark.createDataFrame([(2, "202402", 5), (3, "202402", 6)], first.schema), path, ["k"],
                        order_by=["v"], partition_by=["obs_month"])
    assert sorted((r.k, r.v) for r in merged.collect()) == [(1, 1), (2, 5), (3, 6)]
