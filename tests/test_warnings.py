import datetime as dt

from hazardlake.plans import warnings as W
from payload_rows import payloads

T = dt.datetime
HEAD = "#START7777\n# REG_UP  REG_UP_KO---  REG_ID  REG_KO---  TM_FC  TM_EF  WRN  LVL  CMD  ED_TM\n"


def poll(*rows):
    return HEAD + "".join(r + "\n" for r in rows) + "#7777END\n"


A = "L1, 강원도, R1, 가군, 202401010000, 202401010100, W, 2, 1, 202401020000"
A_ED = "L1, 강원도, R1, 가군, 202401010000, 202401010100, W, 2, 1, 202401030000"
A_LVL3 = "L1, 강원도, R1, 가군, 202401010000, 202401010100, W, 3, 1, 202401020000"
B = "L2, NULL, R2, , 2024, 202401010100, S, 1, 1, , extra"
SHORT = "L3, 제주도, R3"


def test_active_warning_rows(spark):
    p = payloads(spark, [(1, "wrn_now", T(2024, 1, 1, 1), poll(A, B, SHORT))])
    rows = sorted(W.ingest_active_warnings(p).collect(), key=lambda r: r.reg_up)
    assert [r.reg_up for r in rows] == ["L1", "L2"]
    a, b = rows
    assert a.reg_up_ko == "강원특별자치도" and a.tm_fc == T(2024, 1, 1) and a.ed_tm == "202401020000"
    assert b.reg_up_ko is None and b.reg_ko is None and b.tm_fc is None and b.ed_tm is None


def test_snapshot_diff(spark):
    only_end = payloads(spark, [(1, "wrn_now", T(2024, 1, 1, 1), poll(A)), (2, "wrn_now", T(2024, 1, 1, 2), poll(A_ED))])
    assert W.warning_snapshot_diff(only_end).collect() == []
    level = payloads(spark, [(1, "wrn_now", T(2024, 1, 1, 1), poll(A)), (2, "wrn_now", T(2024, 1, 1, 2), poll(A_LVL3, A_LVL3)),
                             (3, "wrn_now", T(2024, 1, 1, 3), None)])
    got = sorted((r.change, r.wrn_lvl) for r in W.warning_snapshot_diff(level).collect())
    assert got == [("lifted", "2"), ("raised", "3")]


def test_changes_across_polls_and_days(spark):
    p = payloads(spark, [
        (1, "wrn_now", T(2024, 1, 1, 23), poll(A)),
        (2, "wrn_now", T(2024, 1, 2, 1), poll(A, B)),
        (3, "wrn_now", T(2024, 1, 2, 2), ""),
        (4, "wrn_now", T(2024, 1, 4, 2), poll(B)),
    ])
    got = sorted((r.payload_id, r.change, r.reg_up) for r in W.warning_changes(p).collect())
    assert got == [(1, "raised", "L1"), (2, "raised", "L2"), (3, "lifted", "L1"), (3, "lifted", "L2"),
                   (4, "raised", "L2")]
    digest = W.render_digest(W.warning_changes(p).where("payload_id = 3"), ["payload_id"]).collect()
    assert len(digest) == 1 and digest[0].warnings == 2
    assert digest[0].text.startswith("2024-01-02 02:00:00 기상특보 2건 해제\n")
    assert digest[0].text.count("구역 ") == 2


def test_warning_history(spark):
    body = ("# 특보 이력\n# TM_FC, TM_EF, TM_IN, STN, REG_ID, WRN, LVL, CMD, GRD, CNT, RPT, END\n"
            "202312311600, 202312311600, 202312311603, 91.0, L1, N, 3, 7, 1, 1, 1, =\n"
            "202301200446, 202301200646, 202301200449, 185, L2, Q, 2.0, 9, 2, 4, 1, =\n"
            "\n#7777END\n")
    p = payloads(spark, [(1, "wrn_met", T(2024, 1, 1), body)])
    rows = sorted(W.ingest_warning_history(p).collect(), key=lambda r: r.stn_id)
    assert len(rows) == 2
    a, b = rows
    assert (a.stn_id, a.wrn_id, a.wrn_lvl, a.wrn_cmd) == (91, "지진해일", "경보", "변경해제")
    assert a.tm_ef == T(2024, 1, 1, 1) and a.created_at == T(2024, 1, 1, 1) and a.updated_at == T(2024, 1, 1, 1, 3)
    assert (b.wrn_id, b.wrn_lvl, b.wrn_cmd) == ("Q", "주의보", "9")
    parts = {r.tm_ef: (r.year, r.month, r.season) for r in W.warning_calendar_parts(W.ingest_warning_history(p)).collect()}
    assert parts[T(2024, 1, 1, 1)] == (2024, 1, "Winter")
    summary = W.seasonal_warning_summary(W.ingest_warning_history(p)).collect()
    assert sum(r.total_warnings for r in summary) == 2


def test_digest_job_has_one_text_per_change(spark, small_dir):
    rows = W.render_warning_digest_job(spark, small_dir).collect()
    kinds = [r.change for r in rows]
    assert len(kinds) == len(set(kinds)) and set(kinds) <= {"raised", "lifted"}
    for r in rows:
        assert r.text.count("구역 ") == r.warnings
