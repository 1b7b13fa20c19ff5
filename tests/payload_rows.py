"""Builds a payload DataFrame from (payload_id, source, fetched_at, body) tuples.
All bodies used by the tests are made up for the tests."""

from pyspark.sql import Row


def payloads(spark, rows, object_key=None):
    return spark.createDataFrame(
        [Row(payload_id=i, source=s, object_key=(object_key(i) if object_key else f"feed/{s}/{i}"),
             fetched_at=t, body=b) for i, s, t, b in rows],
        "payload_id long, source string, object_key string, fetched_at timestamp_ntz, body string")
