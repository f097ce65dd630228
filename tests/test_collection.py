"""Collecting from a service kept in memory, loading after a stop, and what is still missing. All responses are made up for the test."""

from __future__ import annotations

import json
from datetime import date, timedelta

import pytest

from gaugekit.operators import gaps
from gaugekit.plans.ingest import collect_states, load_payloads
from gaugekit.schemas import SITELOCATIONS

SITES = {"IL": ["01", "02"], "TN": ["03"]}


def series(site, readings):
    return {
        "sourceInfo": {"siteName": f"SITE {site}", "siteCode": [{"value": site}], "geoLocation": {"geogLocation": {"latitude": 1.0, "longitude": 2.0}}},
        "variable": {"variableCode": [{"value": "00060"}], "variableDescription": "Flow"},
        "values": [{"value": [{"value": v, "dateTime": f"{day}T12:00:00.000-05:00"} for day, v in readings]}],
    }


class Service:
    """Lists sites by state and gives two readings a year; the requests in ``failing`` fail."""

    def __init__(self, failing=()):
        self.failing = set(failing)

    def __call__(self, request):
        if (request["site_code"], request["start_date"].year) in self.failing:
            return 503, None
        if request["state"]:
            found = [series(site, []) for site in SITES[request["state"]]]
        else:
            year = request["start_date"].year
            found = [series(request["site_code"], [(f"{year}-01-01", "1.5"), (f"{year}-12-31", "2.5")])]
        return 200, json.dumps({"value": {"timeSeries": found}})


def days(result):
    return sorted((r.site_code, str(r.date), r.discharge) for r in result.collect())


def test_gaps_and_their_failed_requests_equal_a_count_by_day(spark):
    start = date(2020, 1, 1)
    known = {"a": [3, 4, 8, 9, 20], "b": [1, 2, 3], "hot": list(range(0, 25, 2)), "c": [25]}
    failed = [(1, "a", 5, 7), (2, "a", 7, 12), (3, "a", 1, 2), (4, "none", 0, 25), (5, "b", 3, 3), (6, "b", 4, 30), (7, "hot", 0, 25), (8, "hot", 5, 5),
              (9, "hot", 5, 5), (10, "elsewhere", 1, 9)]

    def day(n):
        return start + timedelta(days=n)

    rows = spark.createDataFrame([(s, day(n)) for s, held in known.items() for n in [*held, held[0]]], "site_code string, date date")
    sites = spark.createDataFrame([("none", None, None, None, None), ("a", None, None, None, None)], SITELOCATIONS)
    requests = spark.createDataFrame([(i, s, day(a), day(b)) for i, s, a, b in failed], "request_id long, site_code string, start_date date, end_date date")
    expected = set()
    for site in [*known, "none"]:
        held = known.get(site, [])
        run = []
        for n in [*range(min(held, default=0), 26), None]:
            if n is not None and n not in held:
                run.append(n)
            elif run:
                meets = sum(s == site and a <= run[-1] and b >= run[0] for _, s, a, b in failed)
                expected.add((site, day(run[0]), day(run[-1]), len(run), meets))
                run = []
    found = gaps.with_failed_requests(gaps.missing_ranges(rows, sites), requests).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert gaps.missing_ranges(rows.limit(0), sites).count() == 0
