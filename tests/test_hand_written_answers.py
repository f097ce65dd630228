"""Hand-written payload bodies and tables with the answer that each must give. All of them are made up for the test."""

from __future__ import annotations

import json
import math
from datetime import date, datetime

import pytest

from gaugekit.operators import profile
from gaugekit.plans import cleaning, ingest
from gaugekit.schemas import PAYLOADS, SITELOCATIONS, WATERDATA
from gaugekit.sources import payloads as PL

DAY = date(2020, 5, 1)


def series(*values, site="01"):
    readings = [{"value": v, "qualifiers": [], "dateTime": "2020-05-01T00:00:00.000"} for v in values]
    return {
        "sourceInfo": {"siteName": "A", "siteCode": [{"value": site}], "geoLocation": {"geogLocation": {"latitude": 1.0, "longitude": 2.0}}},
        "variable": {"variableCode": [{"value": "00060"}], "variableDescription": "Flow"},
        "values": [{"value": readings}],
    }


def body(*values, site="01"):
    return json.dumps({"value": {"timeSeries": [series(*values, site=site)]}})


def request(number, text, site="01", state=None, service="dv"):
    day = date(2020, 5, 1)
    return (number, service, state, site, day, day, None, datetime(2020, 6, number), 200, text)


def test_only_whole_numbers_and_whole_json_are_read(spark):
    good = body("12d", "1f", " 7.5 ", "-3", "1e2", "Ice", "", ".5", "0x1p3", "NaN")
    rows = [request(1, good), request(2, body("1") + " and more"), request(3, body("2") + body("3")), request(4, body("4") + "\n"),
            request(5, body("5") + "] and more")]
    landed = spark.createDataFrame(rows, PAYLOADS)
    values = [r.value for r in PL.parse_daily_values(landed).orderBy("request_id", "value_pos").collect()]
    assert values == [7.5, -3.0, 100.0, 0.5, 4.0]
    assert {r.request_id: r.reason for r in PL.failed_requests(landed).collect()} == {2: "invalid_json", 3: "invalid_json", 5: "invalid_json"}


def test_bad_clean_table_is_refused(spark):
    day = date(2020, 5, 1)
    row = (1, "01", day, 5.0, 1.0, None, 3.0, None)
    cleaning.verify_clean(spark.createDataFrame([row], WATERDATA))
    for bad in ([row, (2, *row[1:])], [(1, "01", day, -999.0, 1.0, None, 3.0, None)], [(1, "01", day, 5.0, 1.0, None, 75.0, None)]):
        with pytest.raises(ValueError, match="clean table"):
            cleaning.verify_clean(spark.createDataFrame(bad, WATERDATA))


def test_stored_rows_are_read_as_they_stand(spark, tmp_path):
    rows = [(1, "00000003", DAY, -999.0, None, 2.0, math.nan, 1.5), (2, "00000003", DAY, -999.0, None, 2.0, 7.0, 1.5)]
    spark.createDataFrame(rows, WATERDATA).write.parquet(str(tmp_path / "waterdata.parquet"))
    found = cleaning.table_scan(spark, str(tmp_path))
    assert found.schema.simpleString() == WATERDATA.simpleString()
    assert [str(tuple(r)) for r in found.orderBy("id").collect()] == [str(r) for r in rows]


def test_clean_table_is_written_by_year_with_what_it_lacks(spark, tmp_path):
    rows = [(2, "01", DAY, 5.0, -999.0, None, 3.0, None), (1, "01", DAY, -4.0, 2.0, None, 50.0, 51.0),
            (3, "01", date(2021, 5, 1), 2e6, math.nan, -999.0, -50.5, 50.0)]
    spark.createDataFrame(rows, WATERDATA).write.parquet(str(tmp_path / "waterdata.parquet"))
    found = cleaning.clean_dataset(spark, str(tmp_path))
    assert [tuple(r) for r in found.orderBy("id").collect()] == [
        (1, "01", DAY, None, 2.0, None, 50.0, None), (3, "01", date(2021, 5, 1), 2e6, None, None, None, 50.0)]
    folder = found.inputFiles()[0].split("/waterdata_clean/")[0]
    assert {f.split("/")[-2] for f in found.inputFiles()} == {"year=2020", "year=2021"}
    lacks = spark.read.parquet(f"{folder}/missing_summary")
    assert lacks.collect() == profile.missing_summary(found).collect() and lacks.first().pct_missing_discharge == 50.0


def test_sample_load_takes_the_first_listed_sites(spark, tmp_path):
    listing = json.dumps({"value": {"timeSeries": [series(site=site) for site in ("09", "02", "05")]}})
    rows = [request(1, listing, site=None, state="TX", service="iv")]
    rows += [request(n, body(str(n), site=site), site=site, service="iv") for n, site in ((2, "02"), (3, "05"), (4, "09"))]
    for name, held, schema in (("payloads", rows, PAYLOADS), ("waterdata", [], WATERDATA), ("sitelocations", [], SITELOCATIONS)):
        spark.createDataFrame(held, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    added = ingest.sample_ingest(spark, str(tmp_path), sites=2)
    assert sorted((r.site_code, r.date, r.discharge) for r in added.collect()) == [("02", DAY, 2.0), ("09", DAY, 4.0)]
    assert ingest.sample_ingest(spark, str(tmp_path), sites=2, first="2021-01-01").count() == 0


@pytest.mark.parametrize("job", [PL.parse_instant_values, PL.parse_sites, PL.parameter_catalog, PL.failed_requests])
def test_each_body_is_parsed_once(spark, job):
    plan = job(spark.createDataFrame([request(1, body("1"), state="TX")] * 2, PAYLOADS))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_bodies_that_are_no_requested_answer_have_their_reason(spark):
    texts = {1: "[]", 2: "5", 3: "null", 4: "", 5: "{}", 6: '{"value": {"timeSeries": []}}', 7: body("1") + "," + body("2"),
             8: '{"value": {"timeSeries": [', 9: '{"value": {"timeSeries": 7}}', 10: '"text"', 11: body("1")}
    landed = spark.createDataFrame([request(n, text) for n, text in texts.items()], PAYLOADS)
    invalid, without = dict.fromkeys((4, 7, 8), "invalid_json"), dict.fromkeys((1, 2, 3, 5, 9, 10), "no_time_series")
    assert {r.request_id: r.reason for r in PL.failed_requests(landed).collect()} == invalid | without | {6: "empty"}
    assert [r.request_id for r in PL.parse_daily_values(landed).collect()] == [11]
