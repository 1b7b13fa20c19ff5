import csv
import datetime as dt
import io

import pytest

from hazardlake.plans import gauge_feeds as GF
from hazardlake.plans import hazards as H
from hazardlake.plans import runs
from hazardlake.sources.csv_files import scan_encoded_csv
from hazardlake.sources.tables import read_gauge_pages, read_payloads, read_table

T = dt.datetime
CODE, NAME = "행정구역코드", "행정구역명"


def test_newest_name_of_every_district(spark):
    files = [
        (1, T(2024, 1, 1), f"{CODE},{NAME}\r\n11,가시\r\n12,\"나시 \"\"섬\"\", 다동\"\r\n 13 ,라시\r\n,마시\r\n14,\r\n"),
        (2, T(2024, 2, 1), f"{NAME},{CODE}\n바시,11\n,13\n"),
        (3, T(2024, 3, 1), ""),
        (4, T(2024, 3, 1), None),
    ]
    df = spark.createDataFrame([(n, t, None if x is None else x.encode("euc-kr")) for n, t, x in files],
                               "file_id long, fetched_at timestamp_ntz, content binary")
    got = {r.area_code: r.area_name for r in H.read_drought_areas(df).collect()}
    assert got == {"11": "바시", "12": '나시 "섬", 다동', "13": "라시", "14": None}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_shipped_lists_match_csv_module(spark, request, folder):
    path = request.getfixturevalue(folder)
    files = read_table(spark, path, "area_files").where("content IS NOT NULL")
    newest = {}
    for f in sorted(files.collect(), key=lambda r: (r.fetched_at or T.min, r.file_id or 0)):
        for row in csv.DictReader(io.StringIO(bytes(f.content).decode("euc-kr"), newline="")):
            code, name = row[CODE].strip(), row[NAME].strip()
            if code:
                newest[code] = name or newest.get(code)
    assert newest
    assert {r.area_code: r.area_name for r in H.read_drought_areas_job(spark, path).collect()} == newest


def test_files_from_a_folder(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("이름,x\n가,1\n".encode("euc-kr"))
    files = spark.read.format("binaryFile").load(str(tmp_path)).select("content")
    assert [tuple(r) for r in scan_encoded_csv(files, {"x": "x", "이름": "name", "y": "y"}).collect()] == [(1, "1", "가", None)]


def test_gauges_of_all_pages(spark, small_dir, scratch_dir):
    pages = read_gauge_pages(spark, small_dir)
    gauges = GF.ingest_rain_gauges(pages, paged=True)
    known = read_table(spark, small_dir, "rain_gauges").where("first_at IS NOT NULL")
    found = {r.obs_id for r in gauges.collect()}
    assert found and found <= {r.obs_id for r in known.collect()}
    assert gauges.count() == len(found)
    out = runs.rainfall_gauge_run(
        pages, read_payloads(spark, small_dir, "rf_readings"), read_table(spark, small_dir, "rain_readings"),
        read_table(spark, small_dir, "sido_aliases"), read_table(spark, small_dir, "region_codes"), f"{scratch_dir}/rain-run")
    assert out.columns == ["obs_date", "rel_river", "sido", "today", "yesterday", "diff"]
    assert out.groupBy("obs_date", "rel_river", "sido").count().where("count > 1").count() == 0
