import datetime as dt
import json

from pyspark.sql import functions as F

from hazardlake.plans import gauge_feeds as GF
from hazardlake.plans import payloads as P
from payload_rows import payloads

T = dt.datetime


def test_dms_examples(spark):
    body = json.dumps({"content": [{"lat": "37-30-36", "lon": "37-30"}, {"lat": "37-30-1.5", "lon": "-37-30-36"},
                                   {"lat": "", "lon": None}]})
    got = {(r.item_no, r.axis): r.degrees for r in GF.coordinate_texts(payloads(spark, [(1, "wl_catalog", T(2024, 1, 1), body)])).collect()}
    assert round(got[(1, "lat")], 9) == 37.51
    assert got[(1, "lon")] is None and got[(2, "lat")] is None and got[(2, "lon")] is None and got[(3, "lat")] is None


def test_compact_times(spark):
    texts = {"20240102": T(2024, 1, 2), "2024010203": T(2024, 1, 2, 3), "202401020304": T(2024, 1, 2, 3, 4),
             "20240102030405": T(2024, 1, 2, 3, 4, 5), "2024010203:04:05": T(2024, 1, 2, 3, 4, 5),
             " 2024-01-02 ": T(2024, 1, 2), "2024-01-02 03:04": T(2024, 1, 2, 3, 4),
             "2024-01-02 03:04:05": T(2024, 1, 2, 3, 4, 5), "2024010224": None, "NULL": None, "2024-1-2": None}
    body = json.dumps({"content": [{"ymdhm": t} for t in texts]})
    rows = GF.compact_time_texts(payloads(spark, [(1, "wl_readings", T(2024, 1, 1), body)])).collect()
    assert {r.text: r.parsed for r in rows} == texts


def _gauge_payloads(spark):
    cat = {"content": [
        {"wlobscd": " 1 ", "obsnm": "a", "lat": "37-30-36", "lon": "127-0-0", "agcnm": "g", "attwl": "1", "wrnwl": "2", "almwl": "3"},
        {"wlobscd": "2", "obsnm": "b", "lat": "1-2", "lon": "1-2-3", "agcnm": "g", "attwl": "NULL", "wrnwl": "2", "almwl": "3"},
        {"wlobscd": "3", "obsnm": "c", "lat": "1-2-3", "lon": "1-2-3", "agcnm": "g", "attwl": "1", "wrnwl": "2", "almwl": "3"}]}
    old_cat = {"content": [{"wlobscd": "9", "obsnm": "z", "attwl": "1", "wrnwl": "2", "almwl": "3"}]}
    det = {"list": [
        {"wlobscd": "1", "rivnm": "r", "bbsncd": "10", "obsopndt": "20190101", "sistartobsdh": "2019010100", "siendobsdh": "2024123109"},
        {"wlobscd": "2", "rivnm": "r", "bbsncd": "10", "obsopndt": "20190101", "sistartobsdh": "2019010100", "siendobsdh": "2024123109"},
        {"wlobscd": "3", "rivnm": "r", "bbsncd": "", "obsopndt": "20190101", "sistartobsdh": "2019010100", "siendobsdh": "2024123109"},
        {"wlobscd": "9", "rivnm": "r", "bbsncd": "1", "obsopndt": "20190101", "sistartobsdh": "2019010100", "siendobsdh": "2024123109"}]}
    newer = {"list": [{"wlobscd": "1", "rivnm": "r2", "bbsncd": "11", "obsopndt": "20190101",
                       "sistartobsdh": "2019010100", "siendobsdh": "2024123108"}]}
    readings = {"content": [{"wlobscd": "1", "ymdhm": "20241231", "wl": "  1.5", "fw": "   "},
                            {"wlobscd": "1", "ymdhm": "20241230", "wl": "2", "fw": "3"},
                            {"wlobscd": "3", "ymdhm": "20241230", "wl": "2", "fw": "3"}]}
    return payloads(spark, [
        (1, "wl_catalog", T(2024, 12, 1), json.dumps(old_cat)), (2, "wl_catalog", T(2024, 12, 30), json.dumps(cat)),
        (3, "wl_details", T(2024, 12, 1), json.dumps(det)), (4, "wl_details", T(2024, 12, 2), json.dumps(newer)),
        (5, "wl_readings", T(2024, 12, 31), json.dumps(readings)), (6, "wl_readings", T(2024, 12, 31), '{"code":"990"}'),
    ])


def test_level_gauges_and_readings(spark):
    p = _gauge_payloads(spark)
    g = GF.ingest_level_gauges(p).collect()
    assert [(r.obs_id, r.river, r.rel_river) for r in g] == [(1, "r2", "11")]
    r = g[0]
    assert round(r.lat, 9) == 37.51 and r.last_at == T(2024, 12, 31, 8) and r.updated_at == r.last_at
    fresh = GF.ingest_level_gauges(p, T(2024, 12, 31, 8, 59)).collect()[0]
    assert fresh.updated_at == T(2024, 12, 31, 8, 59)
    w = sorted(GF.ingest_water_level(p, GF.ingest_level_gauges(p)).collect(), key=lambda x: x.obs_date)
    assert [(x.obs_id, x.water_level, x.flow) for x in w] == [(1, 2.0, 3.0), (1, 1.5, None)]
    assert w[1].updated_at == T(2024, 12, 31, 10) and w[0].updated_at == T(2024, 12, 30)


def test_run_log_digest(spark):
    body = ("[t] {a} INFO - 12 rows 데이터를 읽었습니다.\r\n[t] {a} INFO - running\n"
            "[t] {a} ERROR - copy failed: x\n[t] {a} INFO - 성공적으로 적재된 행 수: 7\n")
    key = "logs/dag_id=d1/run_id=scheduled__2024-01-01T00:00:00/task_id=t1/attempt=2.log"
    p = payloads(spark, [(1, "task_log", T(2024, 1, 1), body), (2, "task_log", T(2024, 1, 1), "nothing")],
                 object_key=lambda i: key if i == 1 else key.replace("t1", "t2"))
    rows = {r.task_id: r for r in P.run_log_digest(p).collect()}
    r = rows["t1"]
    assert (r.dag_id, r.run_id, r.attempt, r.error_count) == ("d1", "scheduled__2024-01-01T00:00:00", 2, 1)
    assert r.digest.split("\n") == ["[t] {a} INFO - 12 rows 데이터를 읽었습니다.", "[t] {a} ERROR - copy failed: x",
                                     "[t] {a} INFO - 성공적으로 적재된 행 수: 7"]
    assert rows["t2"].digest == "" and rows["t2"].error_count == 0


def test_small_slots_are_written_by_many_tasks(spark, tmp_path):
    rows = spark.range(300).selectExpr("id AS payload_id", "'x' AS body", "'a' AS source", "timestamp_ntz'2024-01-01' + make_dt_interval(0, int(id)) AS fetched_at")
    landed = P.land_by_time_slot(rows, str(tmp_path / "landed"))
    tasks = landed.select(F.regexp_extract(F.input_file_name(), r"/part-(\d+)-", 1).alias("task"), "payload_id").collect()
    assert len(tasks) == 300 and len({r.task for r in tasks}) >= 4


def test_land_by_time_slot_reruns(spark, scratch_dir):
    out = f"{scratch_dir}/landed"
    p = payloads(spark, [(1, "a", T(2024, 1, 1, 5), "x"), (2, "a", T(2024, 1, 1, 6), "y"),
                         (3, "b", T(2024, 1, 1, 5), "z"), (4, "b", T(2024, 1, 1, 5), None)])
    first = sorted(P.land_by_time_slot(p, out).collect())
    again = sorted(P.land_by_time_slot(p, out).collect())
    assert first == again and len(first) == 3
    changed = payloads(spark, [(5, "a", T(2024, 1, 1, 5, 30), "x2")])
    after = sorted((r.payload_id, r.hh) for r in P.land_by_time_slot(changed, out).collect())
    assert after == [(2, "06"), (3, "05"), (5, "05")]


def test_scan_framed_text(spark):
    from hazardlake.sources.framed import scan_framed_with_rejects
    body = "pre\r\n#START7777\r\n# head\r\n a \r\n\r\n  \r\nb\r\n#7777END\r\nafter\r\n#7777END\n"
    p = payloads(spark, [(1, "stn_inf", T(2024, 1, 1), body), (2, "stn_inf", T(2024, 1, 1), None),
                         (3, "stn_inf", T(2024, 1, 1), "#START7777 only")])
    rows = sorted(scan_framed_with_rejects(p).collect(), key=lambda r: (r.payload_id, r.line_no or 0))
    assert [(r.payload_id, r.line_no, r.line, r.rejected) for r in rows] == [
        (1, 1, " a ", False), (1, 2, "b", False), (2, None, None, True), (3, None, None, True)]


def test_load_audit_report_counts_and_reasons(spark):
    good = ("#START7777\n# REG_ID TM_FC TM_EF MOD STN C MIN MAX MIN_L MIN_H MAX_L MAX_H\n"
            "11A,202304171800,202304200000,A01,109,2,17,27,15,18,26,29,=\n"
            "11A,202304171800,202304210000,A01\n#7777END\n")
    p = payloads(spark, [(1, "fct_afs_wc", T(2024, 1, 1), good), (2, "fct_afs_wc", T(2024, 1, 1), "no frame"),
                         (3, "fct_afs_wc", T(2024, 1, 1), None), (4, "stn_inf", T(2024, 1, 1), None)])
    rows = {r.source: r for r in P.load_audit_report(p).collect()}
    wc = rows["fct_afs_wc"]
    assert (wc.payloads_read, wc.payloads_rejected, wc.lines_read, wc.lines_rejected, wc.lines_loaded) == (3, 2, 2, 1, 1)
    assert wc.reasons == "empty body: 1; missing start marker: 1; short line: 1"
    assert rows["stn_inf"].payloads_rejected == 1 and rows["stn_inf"].lines_loaded == 0
