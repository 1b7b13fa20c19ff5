import datetime as dt

import hypothesis.strategies as st
from hypothesis import HealthCheck, given, settings
from pyspark.sql import Row
from pyspark.sql import functions as F

from hazardlake.operators import aggregates as A
from hazardlake.operators import filters as FL
from hazardlake.operators import tables as TB
from hazardlake.operators.archives import load_audit
from hazardlake.sources.records import scan_html_cells
from payload_rows import payloads

T = dt.datetime


def test_conform_and_clean(spark):
    df = spark.createDataFrame([Row(REG_ID=" a ", TA="5", Extra="x"), Row(REG_ID="NULL", TA="x", Extra="y")])
    out = FL.conform(FL.clean_strings(df), "reg_id string, ta int, missing double", rename={"TA": "ta"}).collect()
    assert [tuple(r) for r in out] == [("a", 5, None), (None, None, None)]


def test_stamp_audit_and_select_issue(spark):
    df = spark.createDataFrame([Row(tm_fc=T(2024, 7, 1, 6), tm_ef=T(2024, 7, d)) for d in (2, 3, 11, 12)])
    stamped = FL.stamp_audit(df, "tm_fc", updated=T(2024, 7, 1, 7)).first()
    assert (stamped.data_key, stamped.created_at, stamped.updated_at) == (T(2024, 7, 1, 6), T(2024, 7, 1, 6),
                                                                          T(2024, 7, 1, 7))
    kept = FL.select_issue(df, "tm_fc", T(2024, 7, 1, 6), "tm_ef", (2, 10)).collect()
    assert sorted(r.tm_ef.day for r in kept) == [3, 11]


def test_sort_rows_and_union(spark):
    df = spark.createDataFrame([Row(d=1, r="b"), Row(d=None, r="a"), Row(d=2, r=None)], "d int, r string")
    assert [r.d for r in FL.sort_rows(df, [("d", "desc")]).collect()] == [None, 2, 1]
    assert [r.r for r in FL.sort_rows(df, [("r", "asc")]).collect()] == ["a", "b", None]
    u = FL.union_sources([df, df], "src", ["x", "y"])
    assert u.count() == 6 and {r.src for r in u.collect()} == {"x", "y"}


def test_keyed_mutations(spark):
    target = spark.createDataFrame([Row(k=1, v="a", created_at=T(2024, 1, 1)), Row(k=None, v="n", created_at=T(2024, 1, 1)),
                                    Row(k=3, v="c", created_at=T(2024, 1, 1))])
    source = spark.createDataFrame([Row(k=1, v=None, created_at=T(2024, 2, 1)), Row(k=None, v="m", created_at=T(2024, 2, 1)),
                                    Row(k=2, v="b", created_at=T(2024, 2, 1))])
    up = {r.k: (r.v, r.created_at) for r in TB.upsert(target, source, ["k"]).collect()}
    assert up == {1: (None, T(2024, 2, 1)), None: ("m", T(2024, 2, 1)), 2: ("b", T(2024, 2, 1)), 3: ("c", T(2024, 1, 1))}
    kept = {r.k: (r.v, r.created_at) for r in TB.upsert_preserving(target, source, ["k"]).collect()}
    assert kept[1] == (None, T(2024, 1, 1)) and kept[2] == ("b", T(2024, 2, 1)) and kept[None] == ("m", T(2024, 1, 1))
    upd = TB.update_where(target, F.col("k") == 3, {"v": F.lit("z")})
    assert {r.k: r.v for r in upd.collect()} == {1: "a", None: "n", 3: "z"}
    gone = FL.delete_where(target, F.col("k") > 2)
    assert sorted((r.k is None, r.k) for r in gone.collect()) == [(False, 1), (True, None)]
    counters = spark.createDataFrame([Row(year=2024, n=None), Row(year=2023, n=5)], "year int, n bigint")
    deltas = spark.createDataFrame([Row(year=2024, n=2), Row(year=2024, n=1)], "year int, n bigint")
    inc = {r.year: r.n for r in TB.increment_counters(counters, deltas, ["year"], ["n"]).collect()}
    assert inc == {2024: 3, 2023: 5}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 3), st.one_of(st.none(), st.integers(0, 9))),
                min_size=1, max_size=25))
def test_latest_per_key_is_idempotent_and_order_free(spark, rows):
    df = spark.createDataFrame([Row(k=k, ts=ts, v=v) for k, ts, v in rows], "k int, ts int, v int")
    once = A.latest_per_key(df, ["k"], ["ts", "v"])
    twice = A.latest_per_key(once.unionByName(df), ["k"], ["ts", "v"])
    assert sorted(once.collect()) == sorted(twice.collect())
    brute = {}
    for k, ts, v in rows:
        cur = brute.get(k)
        key = (ts, -1 if v is None else v)
        if cur is None or key > cur[0]:
            brute[k] = (key, (k, ts, v))
    assert sorted(tuple(r) for r in once.collect()) == sorted(x[1] for x in brute.values())


def test_pick_first_directions(spark):
    df = spark.createDataFrame([Row(k=1, c=T(2024, 1, 1), iso="B"), Row(k=1, c=T(2024, 1, 2), iso=None),
                                Row(k=1, c=T(2024, 1, 2), iso="C"), Row(k=1, c=T(2024, 1, 2), iso="A")],
                               "k int, c timestamp_ntz, iso string")
    r = A.pick_first(df, ["k"], [("c", "desc"), ("iso", "asc")]).first()
    assert (r.c, r.iso) == (T(2024, 1, 2), "A")


def test_html_cells(spark):
    html = '<table id="t"><tfoot><tr><td> a </td><td>b</td></tr><tr><th>c</th></tr></tfoot></table>'
    cells = scan_html_cells(payloads(spark, [(1, "h", T(2024, 1, 1), html)]), "t", "tfoot").collect()
    assert [(r.row, r.col, r.text) for r in cells] == [(1, 1, "a"), (1, 2, "b"), (2, 1, "c")]


def test_write_by_group_and_publish_latest(spark, scratch_dir):
    df = spark.createDataFrame([Row(a="2024010112", who="x y/z", v=1), Row(a="2024010213", who=None, v=2)])
    out = TB.write_by_group(df, f"{scratch_dir}/groups", F.substring("a", 1, 8), F.col("who"))
    assert sorted((r.day, r.group) for r in out.collect()) == [("20240101", "x_y_z"), ("20240102", "unknown")]
    latest, archive = f"{scratch_dir}/latest", f"{scratch_dir}/archive"
    TB.publish_latest(df, latest, None, archive, ["a"])
    assert spark.read.parquet(latest).count() == 2 and TB.read_or_none(spark, archive) is None
    TB.publish_latest(df.limit(1), latest, df, archive, ["a"])
    assert spark.read.parquet(latest).count() == 1 and spark.read.parquet(archive).count() == 2


def test_load_audit_counts_what_is_written(spark):
    df = spark.createDataFrame([Row(v=1), Row(v=2), Row(v=None)])
    stored, audit = load_audit(df, "audited", F.when(F.col("v").isNull(), "no value"))
    assert audit == {"read": 3, "rejected": 1, "loaded": 2}
    assert sorted((r.v or 0, r.reason) for r in stored.collect()) == [(0, "no value"), (1, None), (2, None)]
