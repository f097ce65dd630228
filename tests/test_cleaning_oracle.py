"""Cleaning, audit and frame jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from gaugekit.operators import clean as C
from gaugekit.operators import frame as FR
from gaugekit.operators import profile as P
from gaugekit.operators import split as S
from gaugekit.plans import cleaning as J
from tests.conftest import compare_with_sql

CASES = [
    (J.sentinel_to_null, C.SENTINEL_TO_NULL_SQL, False),
    (J.null_impossible, C.NULL_IMPOSSIBLE_SQL, False),
    (J.dedupe_readings, C.DEDUPE_READINGS_SQL, False),
    (J.clean_dataset, C.CLEAN_DATASET_SQL, False),
    (J.quality_check, P.QUALITY_CHECK_SQL, False),
    (J.quality_check_without_markers, P.QUALITY_CHECK_WITHOUT_MARKERS_SQL, False),
    (J.duplicate_count, P.DUPLICATE_COUNT_SQL, False),
    (J.missing_patterns, P.MISSING_PATTERNS_SQL, True),
    (J.sentinel_audit, P.SENTINEL_AUDIT_SQL, False),
    (J.duplicate_keys, P.DUPLICATE_KEYS_SQL, True),
    (J.range_audit, P.RANGE_AUDIT_SQL, False),
    (J.missing_summary, P.MISSING_SUMMARY_SQL, False),
    (J.extreme_events, P.EXTREME_EVENTS_SQL, False),
    (J.dataset_overview, P.DATASET_OVERVIEW_SQL, False),
    (J.state_summary, P.STATE_SUMMARY_SQL, True),
    (J.clean_state_summary, P.CLEAN_STATE_SUMMARY_SQL, True),
    (J.parameter_availability, P.PARAMETER_AVAILABILITY_SQL, False),
    (J.detect_outliers, P.DETECT_OUTLIERS_SQL, False),
    (J.modelling_frame, FR.MODELLING_FRAME_SQL, True),
    (J.location_coverage, P.LOCATION_COVERAGE_SQL, False),
    (J.site_range, FR.SITE_RANGE_SQL, True),
    (J.readings_for_sites, FR.READINGS_FOR_SITES_SQL, True),
    (J.split_by_year, S.SPLIT_BY_YEAR_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, job, sql, ordered):
    compare_with_sql(job(spark, sf_dir), duck, sql, ordered=ordered)
