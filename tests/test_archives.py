"""Archives, resumed runs and replaced tables over several batches, late payloads and failures."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from hazardlake.operators import archives as A
from hazardlake.operators import tables as T
from hazardlake.plans import forecasts as FC
from hazardlake.plans import hazards as H
from hazardlake.plans import loads as L
from hazardlake.sources.tables import read_payloads
from payload_rows import payloads

AT = dt.datetime(2024, 1, 1, 6)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def failing(df):
    """``df`` with a row on which every write fails."""
    return df.withColumn("k", F.when(F.col("k") == 3, F.raise_error(F.lit("made to fail")).cast("long")).otherwise(F.col("k")))


def test_a_failed_replacement_keeps_the_stored_table(spark, scratch_dir):
    path = os.path.join(scratch_dir, "replaced/numbers")
    numbers = spark.range(5).withColumnRenamed("id", "k")
    with pytest.raises(Exception, match="made to fail"):
        T.replace_table(failing(numbers), path)
    assert T.read_or_none(spark, path) is None
    for stored in (numbers, numbers.where("k < 2"), numbers.where("k > 2")):
        T.replace_table(stored, path)
        with pytest.raises(Exception, match="made to fail"):
            T.replace_table(failing(numbers), path)
        assert rows(spark.read.parquet(path)) == rows(stored)
    # A table can be computed from itself.
    T.replace_table(spark.read.parquet(path).withColumn("k", F.col("k") * 2), path, sort_by=["k"])
    assert rows(spark.read.parquet(path)) == [(6,), (8,)]


def test_a_switch_that_was_cut_short_is_settled(spark, scratch_dir):
    path = os.path.join(scratch_dir, "settled", "numbers")
    hidden = os.path.join(scratch_dir, "settled", "_numbers")
    for k in (1, 2):
        T.replace_table(spark.range(k), path)
    os.rename(path, f"{hidden}.moved")
    assert T.read_or_none(spark, path).count() == 2
    os.rename(f"{hidden}.spare", f"{hidden}.moved")
    T.replace_table(spark.range(3), path)
    assert T.read_or_none(spark, path).count() == 3 and not os.path.exists(f"{hidden}.moved")


def short_forecast(region, issue="202401010500"):
    return f"#START7777\n# REG_ID TM_FC TM_EF TA\n{region},{issue},202401010600,3,=\n{region},{issue},=\n#7777END\n"


def test_batches_of_one_issue_add_up(spark, scratch_dir):
    wh = os.path.join(scratch_dir, "warehouse-batches")
    polls = [payloads(spark, [(n, "fct_afs_dl", AT, short_forecast(region))]) for n, region in enumerate(["A", "B", "B"])]
    for loaded in (polls[1], polls[0].unionByName(polls[1]), polls[1], polls[0].unionByName(polls[2])):
        stored = L.load_short_forecast(loaded, wh)
    assert [r.reg_id for r in stored.orderBy("reg_id").collect()] == ["A", "B", "B"]
    assert rows(L.read_landed_short_forecast(spark, wh).select("reg_id")) == [("A",), ("B",), ("B",)]
    assert spark.read.parquet(L.table(wh, "rejects/fct_afs_dl")).count() == 3
    assert rows(spark.read.parquet(L.table(wh, "audits/fct_afs_dl_info"))) == [(2, 1, 1, k) for k in (1, 2, 3)]


def test_a_failed_load_is_made_up_for(spark, scratch_dir, monkeypatch):
    wh = os.path.join(scratch_dir, "warehouse-failed")
    polls = payloads(spark, [(n, "fct_afs_dl", AT, short_forecast(region)) for n, region in enumerate("AB")])
    L.load_short_forecast(polls.where("payload_id = 0"), wh)

    def cut_off(*args):
        raise OSError("made to fail")

    with monkeypatch.context() as patched:
        patched.setattr(L, "land_csv", cut_off)
        with pytest.raises(OSError):
            L.load_short_forecast(polls, wh)
    # The rows of the second load are there, but it never finished.
    archive = L.table(wh, "fct_afs_dl_info")
    shape = FC.ingest_short_forecast(polls)
    assert spark.read.parquet(archive).count() == 2 and A.read_loads(archive, L.table(wh, "loads/fct_afs_dl_info"), shape).count() == 1
    assert L.load_short_forecast(polls, wh).count() == 2


def test_catching_up_equals_one_run(spark, odd_dir, scratch_dir):
    p = read_payloads(spark, odd_dir)
    wh, once = (os.path.join(scratch_dir, f"warehouse-{name}") for name in ("catch-up", "once"))
    got = rows(L.catch_up_archives(p, wh))
    assert {r[0] for r in got} == set(L.ARCHIVES) and any(r[2] < r[3] for r in got) and any(r[2] for r in got)
    for name in L.ARCHIVES:
        whole = L.load_archive(p, once, name)
        assert rows(L.load_archive(p, wh, name)) == rows(whole)
        days = whole.groupBy(F.to_date("fetched_at")).agg(F.count_if(F.col("fetched_at") <= F.lit(L.STORED_UNTIL)), F.count("*"))
        assert rows(days) == [r[1:] for r in got if r[0] == name]


def bulletins(*items):
    return json.dumps({"content": [dict(zip(["no", "sttnm", "ancdt", "ancnm"], i, strict=True)) for i in items]})


def test_resumed_runs_equal_one_run(spark, scratch_dir):
    # Made-up bulletins; both days announce for the same day and announcer.
    first, second = ("1", "a", "202401020000", "x y"), ("2", "a", "202401020000", "x y")
    polls = payloads(spark, [
        (1, "flood", dt.datetime(2024, 1, 2, 1), bulletins(first)), (2, "flood", dt.datetime(2024, 1, 2, 9), bulletins(first, second)),
        (3, "flood", dt.datetime(2024, 1, 3, 1), bulletins(second, ("3", "b", None, None))), (4, "flood", dt.datetime(2024, 1, 1), '{"code":"990"}')])
    wh = os.path.join(scratch_dir, "warehouse-resumed")
    L.land_resumed_bulletins(polls.where("payload_id = 1"), wh, dt.date(2024, 1, 2))
    L.land_resumed_bulletins(polls.where("payload_id <= 2"), wh, dt.date(2024, 1, 2))
    for _ in range(2):
        assert rows(L.land_resumed_bulletins(polls, wh, dt.date(2024, 1, 3))) == rows(H.resume_flood_ingest(polls))
    assert spark.read.parquet(L.table(wh, "flood_bulletins_until")).first()["day"] == dt.date(2024, 1, 3)


def test_bulletins_of_one_announcer_add_up(spark, scratch_dir):
    polls = payloads(spark, [(n, "flood", AT, bulletins((str(n), "a", "202401020000", "x/y"))) for n in range(3)])
    out = os.path.join(scratch_dir, "announcers")
    for batch in ("payload_id < 2", "payload_id > 0", "payload_id = 1"):
        stored = H.land_bulletins_by_announcer(polls.where(batch), out)
    assert rows(stored.select("announcer", "no")) == [("x_y", str(n)) for n in range(3)]
