import datetime as dt
import json
import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.plans import gauges as G
from hazardlake.plans import hazards as H
from hazardlake.plans import warnings as W
from hazardlake.sources.tables import read_payloads, read_table
from hazardlake.streaming import alerts, readings
from hazardlake.streaming import warnings as SW
from hazardlake.streaming.common import land_payloads
from payload_rows import payloads

T = dt.datetime


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def _flood(items):
    return json.dumps({"content": [dict(zip(["no", "sttnm", "ancdt", "ancnm", "kind"], i)) for i in items]},
                      ensure_ascii=False)


def test_flood_stream_survives_restart(spark, scratch_dir):
    base = os.path.join(scratch_dir, "flood-restart")
    landing, outbox, ck = f"{base}/landing", f"{base}/outbox", f"{base}/ck"
    part1 = payloads(spark, [(1, "flood", T(2024, 1, 1), _flood([("1", "a", "202401010000", "x", "k")])),
                             (2, "flood", T(2024, 1, 1, 1), '{"code":"990"}')])
    part2 = payloads(spark, [(3, "flood", T(2024, 1, 2), _flood([("1", "a", "202401010000", "x", "again"),
                                                                 ("2", "b", "202401020000", "x", "k"),
                                                                 ("3", "c", "", "x", "k")]))])
    land_payloads(part1, landing)
    alerts.flood_alert_stream(spark, landing, outbox, ck)
    land_payloads(part2, landing)
    alerts.flood_alert_stream(spark, landing, outbox, ck)
    alerts.flood_alert_stream(spark, landing, outbox, ck)
    got = spark.read.parquet(outbox)
    assert got.select("batch_id").distinct().count() == 2
    twin = H.first_flood_alerts(part1.unionByName(part2)).select(*alerts.FLOOD_COLUMNS)
    assert rows(got.select(*alerts.FLOOD_COLUMNS)) == rows(twin)
    assert [r.kind for r in got.where("no = '1'").collect()] == ["k"]


def test_late_copies_correct_alerts_in_any_order(spark, scratch_dir):
    # Made-up bulletins and messages that several polls repeat with another text.
    flood = [payloads(spark, [(k, "flood", T(2024, 1, k), _flood([("1", "a", "202401010000", "x", f"k{k}"), (str(k % 3), None, "2024", "y", f"m{k}")]))])
             for k in range(1, 6)]
    told = [payloads(spark, [(k, "emr", T(2024, 1, k), json.dumps({"body": [
        {"SN": 7, "CRT_DT": "2024/01/01 00:00:00", "MSG_CN": f"text {k}"}, {"SN": 10 + k // 2, "CRT_DT": "2024/01/02", "MSG_CN": f"지진 {k}"}]}))])
        for k in range(1, 6)]
    for n, order in enumerate(([4, 2, 0, 3, 1], [0, 1, 2, 3, 4])):
        base = os.path.join(scratch_dir, f"late-copies-{n}")
        out = alerts.EmergencyOutputs(spark, f"{base}/emr")
        for k in order:
            land_payloads(flood[k].unionByName(told[k]), f"{base}/landing")
            alerts.flood_alert_stream(spark, f"{base}/landing", f"{base}/outbox", f"{base}/ck")
            alerts.emergency_message_stream(spark, f"{base}/landing", out, f"{base}/ck-emr")
        everything = reduce(DataFrame.unionByName, flood)
        assert rows(alerts.sent_flood_alerts(spark, f"{base}/outbox").fillna("")) == rows(H.first_flood_alerts(everything).select(*alerts.FLOOD_COLUMNS).fillna(""))
        corrections = spark.read.parquet(f"{base}/outbox").where("corrects").count()
        assert (corrections > 0) == (n == 0)
        messages = H.first_emergency_messages(reduce(DataFrame.unionByName, told))
        assert rows(alerts.sent_emergency_messages(spark, out).fillna("")) == rows(messages.fillna(""))


def test_an_unchanged_poll_leaves_the_mart(spark, scratch_dir):
    base = os.path.join(scratch_dir, "wrn-unchanged")
    head = "# REG_UP  REG_UP_KO  REG_ID  REG_KO  TM_FC  TM_EF  WRN  LVL  CMD  ED_TM\n"
    # Made-up polls: the second repeats the first with another end time, the third shows no warning.
    bodies = [head + "L1,P,A,Q,202401010000,202401010100,W,1,1,x\n", head + "L1,P,A,Q,202401010000,202401010100,W,1,1,y\n", ""]
    out, codes = SW.WarningOutputs(spark, f"{base}/out"), spark.createDataFrame([("P", "1")], "region_name string, map_code string")
    files = []
    for k, body in enumerate(bodies):
        land_payloads(payloads(spark, [(k, "wrn_now", T(2024, 1, 1, k), body)]), f"{base}/landing")
        SW.warning_change_stream(spark, f"{base}/landing", out, codes, f"{base}/ck")
        files.append(sorted(os.listdir(out.mart)))
    assert files[0] == files[1] != files[2]
    assert spark.read.parquet(out.mart).count() == 0


def test_warning_stream_matches_batch(spark, small_dir, scratch_dir):
    base = os.path.join(scratch_dir, "wrn-restart")
    p = read_payloads(spark, small_dir, "wrn_now")
    cut = p.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    out = SW.WarningOutputs(spark, f"{base}/out")
    codes = read_table(spark, small_dir, "region_codes")
    land_payloads(p.where(F.col("fetched_at") <= cut), f"{base}/landing")
    SW.warning_change_stream(spark, f"{base}/landing", out, codes, f"{base}/ck")
    land_payloads(p.where(F.col("fetched_at") > cut), f"{base}/landing")
    SW.warning_change_stream(spark, f"{base}/landing", out, codes, f"{base}/ck")
    got = SW.read_changes(spark, out)
    assert rows(got) == rows(W.warning_changes(p))
    digests = SW.read_digests(spark, out)
    assert digests.count() == got.select("payload_id", "change").distinct().count()


def test_late_polls_correct_the_changes_after_them(spark, scratch_dir):
    base = os.path.join(scratch_dir, "wrn-late")
    head = "# REG_UP  REG_UP_KO  REG_ID  REG_KO  TM_FC  TM_EF  WRN  LVL  CMD  ED_TM\n"
    # Made-up warnings of three regions.
    line = "L1,P,{},Q,202401010000,202401010100,W,1,1,x\n"
    shown = {1: "A", 2: "AB", 3: "A", 4: "C", 5: ""}
    at = {1: T(2024, 1, 1, 3), 2: T(2024, 1, 1, 9), 3: T(2024, 1, 3, 1), 4: T(2024, 1, 3, 2), 5: T(2024, 1, 7)}
    polls = {k: payloads(spark, [(k, "wrn_now", at[k], head + "".join(line.format(r) for r in shown[k]))]) for k in shown}
    out = SW.WarningOutputs(spark, f"{base}/out")
    codes = spark.createDataFrame([("P", "1")], "region_name string, map_code string")
    everything = polls[1]
    for k in (3, 1, 5, 2, 4):
        land_payloads(polls[k], f"{base}/landing")
        SW.warning_change_stream(spark, f"{base}/landing", out, codes, f"{base}/ck")
        everything = everything if k == 1 else everything.unionByName(polls[k])
    changes = rows(SW.read_changes(spark, out).select("payload_id", "change", "reg_id"))
    assert changes == [(1, "raised", "A"), (2, "raised", "B"), (3, "lifted", "B"), (4, "lifted", "A"),
                       (4, "raised", "C"), (5, "lifted", "C")]
    assert rows(SW.read_changes(spark, out)) == rows(W.warning_changes(everything))
    assert SW.read_digests(spark, out).count() == 6


def test_emergency_stream_matches_batch(spark, small_dir, scratch_dir):
    base = os.path.join(scratch_dir, "emr-restart")
    p = read_payloads(spark, small_dir, "emr")
    cut = p.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    out = alerts.EmergencyOutputs(spark, f"{base}/out")
    quakes = read_payloads(spark, small_dir, "eqk")
    land_payloads(p.where(F.col("fetched_at") <= cut), f"{base}/landing")
    alerts.emergency_message_stream(spark, f"{base}/landing", out, f"{base}/ck", quakes)
    land_payloads(p.where(F.col("fetched_at") > cut), f"{base}/landing")
    alerts.emergency_message_stream(spark, f"{base}/landing", out, f"{base}/ck", quakes)
    got = alerts.sent_emergency_messages(spark, out)
    assert rows(got) == rows(H.first_emergency_messages(p))
    log = spark.read.parquet(out.refreshes).collect()
    assert all(r.refreshed == r.new_quake_messages for r in log)


def test_revise_stream_equals_current_rows(spark, small_dir, scratch_dir):
    base = os.path.join(scratch_dir, "rev-restart")
    r = read_table(spark, small_dir, "level_readings")
    cut = r.agg(F.percentile_approx("data_key", 0.5)).first()[0]
    readings.land_readings(r.where(F.col("data_key") > cut), f"{base}/landing")
    readings.revise_readings_stream(spark, f"{base}/landing", f"{base}/current", f"{base}/ck")
    # The older half lands afterwards: late rows must never replace newer ones.
    readings.land_readings(r.where(F.col("data_key") <= cut), f"{base}/landing")
    readings.revise_readings_stream(spark, f"{base}/landing", f"{base}/current", f"{base}/ck")
    got = spark.read.parquet(f"{base}/current").select(*readings.READING_COLUMNS)
    assert rows(got) == rows(G.level_readings_current_job(spark, small_dir))


def test_triggered_refresh_log(spark, small_dir):
    log = alerts.earthquake_triggered_refresh_job(spark, small_dir).collect()
    assert log, "the stream ran at least one batch"
    for r in log:
        assert r.refreshed == r.new_quake_messages
        assert (r.equake is not None) == r.refreshed
