"""Payload parsing and loading against a brute-force reading of the same rows with ``json``."""

from __future__ import annotations

import json
import math
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gaugekit.plans import ingest as J
from gaugekit.sources import payloads as PL
from tests.conftest import assert_rows_match, rows_of

CODES = {"00060": "discharge", "00065": "gage_height", "63160": "stream_elevation", "00010": "temperature",
         "00300": "dissolved_oxygen"}
DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


@pytest.fixture(scope="module")
def landed(sf_dir):
    df = pd.read_parquet(os.path.join(sf_dir, "payloads.parquet"))
    return df.drop_duplicates(subset=["request_id"]).to_dict("records")


def _json(body):
    if body is None:
        return None
    try:
        return json.loads(body)
    except ValueError:
        return None


def _series(p):
    if p["status"] != 200:
        return None
    doc = _json(p["body"])
    if not isinstance(doc, dict) or not isinstance(doc.get("value"), dict):
        return None
    ts = doc["value"].get("timeSeries")
    return ts if isinstance(ts, list) else None


def _number(text):
    try:
        v = float(text)
    except (TypeError, ValueError):
        return None
    if math.isnan(v) or math.isinf(v) or v == -999999.0:
        return None
    return v


def _valid_date(text):
    if not isinstance(text, str) or not DATE.match(text[:10]):
        return None
    try:
        return pd.Timestamp(text[:10]).date()
    except ValueError:
        return None


def brute_readings(landed, service):
    out = []
    for p in landed:
        if p["service"] != service or p["site_code"] is None:
            continue
        for si, s in enumerate(_series(p) or []):
            code = ((s.get("variable") or {}).get("variableCode") or [{}])[0].get("value")
            name = (s.get("variable") or {}).get("variableDescription")
            blocks = s.get("values") or []
            for vi, v in enumerate((blocks[0].get("value") or []) if blocks else []):
                val, d = _number(v.get("value")), _valid_date(v.get("dateTime"))
                if val is None or d is None:
                    continue
                out.append(dict(request_id=p["request_id"], series_pos=si, value_pos=vi, site_code=p["site_code"],
                                date=d, datetime=v.get("dateTime"), parameter_code=code, parameter_name=name,
                                value=val, fetched_at=p["fetched_at"]))
    return out


def brute_pivot(readings):
    days = {}
    for r in sorted(readings, key=lambda r: (r["series_pos"], r["value_pos"])):
        if r["parameter_code"] not in CODES:
            continue
        key = (r["request_id"], r["date"])
        row = days.setdefault(key, dict(request_id=r["request_id"], site_code=r["site_code"], date=r["date"],
                                        fetched_at=r["fetched_at"], **{m: -999.0 for m in CODES.values()}))
        row[CODES[r["parameter_code"]]] = r["value"]
    return list(days.values())


def test_parse_instant_values(spark, sf_dir, landed):
    got = J.parse_instant_values(spark, sf_dir)
    cols = got.columns
    expected = rows_of(brute_readings(landed, "iv"), cols)
    assert_rows_match(rows_of([r.asDict() for r in got.collect()], cols), expected)


def test_parse_daily_values(spark, sf_dir, landed):
    got = J.parse_daily_values(spark, sf_dir)
    cols = got.columns
    expected = rows_of(brute_readings(landed, "dv"), cols)
    assert_rows_match(rows_of([r.asDict() for r in got.collect()], cols), expected)


def test_daily_pivot(spark, sf_dir, landed):
    got = J.daily_pivot(spark, sf_dir)
    cols = got.columns
    expected = rows_of(brute_pivot(brute_readings(landed, "iv")), cols)
    assert_rows_match(rows_of([r.asDict() for r in got.collect()], cols), expected)


def test_failed_requests(spark, sf_dir, landed):
    expected = []
    for p in landed:
        doc = _json(p["body"]) if p["body"] is not None else None
        if p["status"] != 200:
            reason = "http_error"
        elif p["body"] is None:
            reason = "no_body"
        elif doc is None:
            reason = "invalid_json"
        elif _series(p) is None:
            reason = "no_time_series"
        elif len(_series(p)) == 0:
            reason = "empty"
        else:
            continue
        expected.append((p["request_id"], reason))
    got = [(r["request_id"], r["reason"]) for r in J.failed_requests(spark, sf_dir).collect()]
    assert sorted(got) == sorted(expected)


def test_parse_sites_first_occurrence(spark, sf_dir, landed):
    first = {}
    order = sorted((p for p in landed if p["state"] is not None), key=lambda p: (p["fetched_at"], p["request_id"]))
    for p in order:
        for s in _series(p) or []:
            info = s.get("sourceInfo") or {}
            code = (info.get("siteCode") or [{}])[0].get("value")
            if code is None or code in first:
                continue
            geo = (info.get("geoLocation") or {}).get("geogLocation") or {}
            first[code] = (code, info.get("siteName"), _number(geo.get("latitude")), _number(geo.get("longitude")),
                           p["state"])
    got = [tuple(r) for r in J.parse_sites(spark, sf_dir).collect()]
    assert_rows_match(got, list(first.values()))


def test_ingest_adds_only_new_days_in_arrival_order(spark, sf_dir, landed):
    stored = pd.read_parquet(os.path.join(sf_dir, "waterdata.parquet"))
    keys = set(zip(stored["site_code"], stored["date"].map(lambda d: pd.Timestamp(d).date())))
    top = int(stored["id"].max())
    days = brute_pivot(brute_readings(landed, "iv"))
    winners = {}
    for d in sorted(days, key=lambda d: (d["fetched_at"], d["request_id"])):
        winners.setdefault((d["site_code"], d["date"]), d)
    new = [w for k, w in winners.items() if k not in keys]
    got = J.ingest_payloads(spark, sf_dir).collect()
    assert len(got) == len(new)
    assert {(r["site_code"], r["date"]) for r in got} == {(w["site_code"], w["date"]) for w in new}
    assert min(r["id"] for r in got) == top + 1 and len({r["id"] for r in got}) == len(got)
    by_key = {(r["site_code"], r["date"]): r for r in got}
    ordered = sorted(new, key=lambda w: (w["fetched_at"], w["request_id"], w["site_code"], w["date"]))
    assert [by_key[(w["site_code"], w["date"])]["id"] for w in ordered] == list(range(top + 1, top + 1 + len(new)))
    for w in new:
        r = by_key[(w["site_code"], w["date"])]
        assert all(r[m] == w[m] for m in CODES.values())


def test_parameter_catalog(spark, sf_dir, landed):
    first = {}
    for p in sorted(landed, key=lambda p: (p["fetched_at"], p["request_id"])):
        if p["site_code"] is None:
            continue
        for s in _series(p) or []:
            variable = s.get("variable") or {}
            code = (variable.get("variableCode") or [{}])[0].get("value")
            first.setdefault((p["site_code"], code), (p["site_code"], code, variable.get("variableDescription")))
    got = [tuple(r) for r in J.parameter_catalog(spark, sf_dir).collect()]
    assert_rows_match(got, list(first.values()))


def test_complete_readings(spark, sf_dir, landed):
    keep = {"iv": {"00060", "00065", "63160"}, "dv": {"80154", "80155"}}
    want = []
    for service, codes in keep.items():
        for r in brute_readings(landed, service):
            if r["parameter_code"] in codes:
                want.append((r["request_id"], r["series_pos"], r["value_pos"], r["site_code"], r["date"],
                             r["datetime"] if service == "iv" else None, r["parameter_code"], r["parameter_name"],
                             r["value"]))
    got = J.complete_readings(spark, sf_dir)
    assert got.columns == ["request_id", "series_pos", "value_pos", "site_code", "date", "datetime",
                           "parameter_code", "parameter_name", "value"]
    assert_rows_match(rows_of([r.asDict() for r in got.collect()], got.columns), want)


def test_validate_records(spark, sf_dir, landed):
    days = brute_pivot(brute_readings(landed, "iv"))
    fields = ["site_code", "date", *CODES.values()]
    want = [(f, sum(1 for d in days if d[f] is None), len(days)) for f in fields]
    got = [tuple(r) for r in J.validate_records(spark, sf_dir).collect()]
    assert got == want


def test_ingest_summary(spark, sf_dir, landed):
    stored = pd.read_parquet(os.path.join(sf_dir, "waterdata.parquet"))
    keys = set(zip(stored["site_code"], stored["date"].map(lambda d: pd.Timestamp(d).date())))
    offered = {(d["site_code"], d["date"]) for d in brute_pivot(brute_readings(landed, "iv"))}
    added = {k for k in offered if k not in keys}
    sites = pd.read_parquet(os.path.join(sf_dir, "sitelocations.parquet"))
    state = dict(zip(sites["site_code"], sites["state"]))
    for r in J.parse_sites(spark, sf_dir).collect():
        state.setdefault(r["site_code"], r["state"])
    groups: dict[tuple, list] = {}
    for site, day in offered:
        st = state.get(site)
        for key in (("site_year", st, site, day.year), ("site", st, site, None), ("state", st, None, None),
                    ("all", None, None, None)):
            groups.setdefault(key, []).append((site, (site, day) in added))
    want = [(*k, len(v), sum(a for _, a in v), len({s for s, a in v if a})) for k, v in groups.items()]
    got = [tuple(r) for r in J.ingest_summary(spark, sf_dir).collect()]
    assert_rows_match(got, want)


def test_more_rows_are_parsed_in_more_tasks(spark, tmp_path):
    # Made-up requests without a body, in one file and in many.
    rows = spark.range(20 * PL.TASK_ROWS).select(F.col("id").alias("request_id"), F.lit(None).cast("string").alias("body"))
    for files in (1, 10):
        rows.repartition(files).write.parquet(str(tmp_path / str(files)))
        spread = PL.spread_for_parsing(spark.read.parquet(str(tmp_path / str(files))))
        held = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(held) == 20 * PL.TASK_ROWS and max(held) <= 1.1 * PL.TASK_ROWS
