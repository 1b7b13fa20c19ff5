import datetime as dt
import json

from pyspark.sql import Row

from hazardlake.plans import hazards as H
from hazardlake.plans import payloads as P
from conftest import assert_same_rows, duck
from payload_rows import payloads

T = dt.datetime


def test_oracles(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert_same_rows(H.previous_week_range_job(spark, d), duck(d), H.PREVIOUS_WEEK_RANGE_SQL)
        assert_same_rows(P.latest_payload_by_source_job(spark, d), duck(d), P.LATEST_PAYLOAD_BY_SOURCE_SQL)


def _spi(items, truncated=False):
    xml = "<response><body><items>" + "".join(
        f"<item><dv>{dv}</dv><anldt>{d}</anldt><anlrst>r{i}</anlrst><anlval>{v}</anlval><hjdcd>{i}</hjdcd></item>"
        for i, (dv, d, v) in enumerate(items)) + "</items></body></response>"
    return xml[:-20] if truncated else xml


def test_spi_outside_band_worked_case(spark):
    vals = ["-2.1", "-2", "2", "2.1", "x", "NaN", ""]
    p = payloads(spark, [(1, "spi", T(2024, 8, 8), _spi([("SPI3", "20240801", v) for v in vals]))])
    got = sorted((r.anlval, r.kind) for r in H.spi_outside_band(p).collect())
    assert got == [(-2.1, "drought"), (2.1, "flood")]


def test_previous_week(spark):
    p = payloads(spark, [(1, "spi", T(2024, 8, 8, 9), None), (2, "spi", T(2024, 8, 5, 1), None)])
    got = {r.payload_id: (r.week_start, r.week_end) for r in H.previous_week_range(p).collect()}
    assert got[1] == (dt.date(2024, 7, 29), dt.date(2024, 8, 4))
    assert got[2] == (dt.date(2024, 7, 29), dt.date(2024, 8, 4))


def test_drought_extremes_week_and_distinct(spark):
    items = [("SPI3", "20240729", "-2.5"), ("SPI3", "20240804", "3.1"), ("SPI3", "20240805", "4"),
             ("SPI6", "20240801", "5"), ("SPI3", "20240730", "1.0")]
    p = payloads(spark, [(1, "spi", T(2024, 8, 8), _spi(items)), (2, "spi", T(2024, 8, 8, 1), _spi(items)),
                         (3, "spi", T(2024, 8, 8, 2), _spi([("SPI3", "20240731", "9")], truncated=True))])
    rows = H.drought_index_extremes(p).collect()
    assert sorted((r.anldt.date(), r.anlval) for r in rows) == [(dt.date(2024, 7, 29), -2.5), (dt.date(2024, 8, 4), 3.1)]
    assert all(r.data_key == T(2024, 8, 8) for r in rows)


def _eqk(infos, wrap="<alert><info_list>{}</info_list></alert>"):
    return "<?xml version='1.0' encoding='UTF-8'?>" + wrap.format("".join(
        "<info>" + "".join(f"<{k}>{v}</{k}>" for k, v in i.items()) + "</info>" for i in infos))


def test_earthquake_mart(spark):
    a = {"eqPt": "A", "eqLt": "34.4", "eqLn": "130.4", "magMl": "3.0", "jdLoc": "III",
         "eqDate": "20240405123600", "tmIssue": "20240405124100"}
    b = {"eqPt": "B", "eqLt": "x", "eqDate": "20240505123600", "tmIssue": "20240505124100"}
    old = dict(a, eqDate="20231231235900")
    p = payloads(spark, [
        (1, "eqk", T(2024, 4, 6), _eqk([a, b, old])),
        (2, "eqk", T(2024, 4, 7), _eqk([a], wrap="<r><deep><list>{}</list></deep></r>")),
        (3, "eqk", T(2024, 4, 8), _eqk([dict(a, eqPt="C")])[:-12]),
        (4, "eqk", T(2024, 4, 9), None),
    ])
    rows = sorted(H.earthquake_mart(p).collect(), key=lambda r: r.eqPt)
    assert [r.eqPt for r in rows] == ["A", "B"]
    assert rows[1].eqLt is None and rows[1].eqLn is None and rows[1].magMl is None
    assert rows[0].created_at == T(2024, 4, 5, 12, 41) and rows[0].data_key == T(2024, 12, 31)


def test_annual_counts(spark):
    dust = ('<html><table id="pm10-stat"><tbody><tr><td>2024</td>' +
            "".join(f"<td> {c} </td>" for c in ["1", ".", "2", ".", ".", ".", ".", ".", ".", ".", "3", "4"]) +
            "</tr></tbody></table></html>")
    fire = '<table id="Tab02"><tfoot><tr><td>합계</td><td> 359 </td><td>1</td></tr></tfoot></table>'
    typhoon = "2024,01,a,1,9\n2024,02,b,2,9\n2024,03,c, 1,9\n2024,04,d,3,9\n"
    spi = _spi([("SPI3", "20240101", "2.5"), ("SPI3", "20240102", "-3"), ("SPI3", "20230101", "5")])
    quake = _eqk([{"eqPt": "A", "eqDate": "20240405123600"}, {"eqPt": "B", "eqDate": "20230405123600"}])
    p = payloads(spark, [
        (1, "dust", T(2024, 5, 1), dust), (2, "dust", T(2024, 1, 1), "<html></html>"),
        (3, "frfire", T(2024, 5, 1), fire), (4, "typhoon", T(2024, 9, 1), typhoon),
        (5, "spi", T(2024, 1, 5), spi), (6, "spi", T(2024, 1, 6), spi), (7, "eqk", T(2024, 4, 6), quake),
    ])
    r = H.annual_disaster_counts(p).collect()
    assert [(x.year, x.dust, x.frfire, x.typhoon, x.equake, x.flood, x.drought) for x in r] == [
        (2024, 6, 359, 2, 1, 1, 1)]
    empty = H.annual_disaster_counts(payloads(spark, [(1, "dust", T(2023, 1, 1), dust)])).collect()
    assert [(x.dust, x.frfire, x.typhoon) for x in empty] == [(0, 0, 0)]


def test_fire_risk_aliases_and_codes(spark):
    xml = ("<response><body><items><item><analdate>2024051807</analdate><doname>전북특별자치도</doname>"
           "<upplocalcd>45</upplocalcd><sigun>s</sigun><sigucode>1</sigucode><maxi>1.5</maxi><meanavg>1</meanavg>"
           "<mini>0.5</mini></item></items></body></response>")
    p = payloads(spark, [(1, "sanbul", T(2024, 5, 18, 8), xml), (2, "sanbul", T(2024, 5, 18, 9), xml)])
    codes = spark.createDataFrame([Row(region_name="전라북도", iso_3166_code="KR-45", reg_name=None, map_code="1"),
                                   Row(region_name="전라북도", iso_3166_code=None, reg_name=None, map_code="1"),
                                   Row(region_name="전라북도", iso_3166_code="KR-44", reg_name="x", map_code="2")])
    rows = H.fire_risk_mart(p, codes).collect()
    assert len(rows) == 2 and {r.iso_3166_code for r in rows} == {"KR-45"}
    assert rows[0].doname == "전라북도" and rows[0].analdate == T(2024, 5, 18, 7)


def _emr(msgs):
    return json.dumps({"body": [dict(zip(["SN", "CRT_DT", "DST_SE_NM", "MSG_CN"], m)) for m in msgs]},
                      ensure_ascii=False)


def test_emergency_new_by_count(spark):
    day = "2024/07/02 10:00:00"
    stored = _emr([(1, day, "호우", "a"), (2, day, "호우", "b")])
    polled = _emr([(1, day, "호우", "a"), (2, day, "호우", "changed"), (3, day, "지진", "c")])
    same = _emr([(5, "2024/07/03 10:00:00", "x", "y")])
    p = payloads(spark, [(1, "emr", T(2024, 6, 30), stored), (2, "emr", T(2024, 7, 2), polled),
                         (3, "emr", T(2024, 6, 30, 1), _emr([(9, "2024/07/03 09:00:00", "x", "y")])),
                         (4, "emr", T(2024, 7, 3), same)])
    got = sorted((r.SN, r.day) for r in H.emergency_new_by_count(p).collect())
    assert got == [(3, "2024/07/02")]
    flags = {r.SN: r.is_quake for r in H.earthquake_keyword_flag(p).collect()}
    assert flags[3] is True and flags[1] is False


def _flood(items):
    return json.dumps({"content": [dict(zip(["no", "sttnm", "ancdt", "ancnm", "kind"], i)) for i in items]},
                      ensure_ascii=False)


def test_unseen_bulletins(spark):
    p = payloads(spark, [
        (1, "flood", T(2024, 1, 1), _flood([("1", "a", "202401010000", "x", "k")])),
        (2, "flood", T(2024, 1, 2), '{"code":"990"}'),
        (3, "flood", T(2024, 1, 3), _flood([("1", "a", "202401010000", "x", "k"), ("2", "b", "202401030000", "x", "k"),
                                            ("2", "b", "202401030000", "x", "k"), ("3", None, "202401030000", "x", "k"),
                                            ("4", "d", None, "x", "k")])),
    ])
    got = sorted((r.no, r.sttnm) for r in H.unseen_bulletins(p).collect())
    assert got == [("2", "b"), ("3", None)]


def test_resume_and_landing_by_announcer(spark, scratch_dir):
    p = payloads(spark, [
        (1, "flood", T(2023, 12, 31), _flood([("1", "a", "202312310000", "x y/z", "k")])),
        (2, "flood", T(2024, 1, 2), _flood([("1", "a", "202401020000", "x y/z", "k2"), ("2", "b", "", None, "k")])),
        (3, "flood", T(2024, 1, 3), _flood([("1", "a", "202401030000", "x", "k3")])),
    ])
    first = {(r.no, r.sttnm): (r.kind, r.day) for r in H.resume_flood_ingest(p).collect()}
    assert first == {("1", "a"): ("k2", dt.date(2024, 1, 2)), ("2", "b"): ("k", dt.date(2024, 1, 2))}
    out = f"{scratch_dir}/bulletins"
    rows = H.land_bulletins_by_announcer(p, out).collect()
    assert sorted((r.day, r.announcer) for r in rows) == [
        ("20231231", "x_y_z"), ("20240102", "x_y_z"), ("20240103", "x")]
