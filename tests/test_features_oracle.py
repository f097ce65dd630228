"""Feature jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from gaugekit.functions import calendar as CA
from gaugekit.operators import fitted as FT
from gaugekit.operators import windows as WN
from gaugekit.plans import features as J
from tests.conftest import compare_with_sql

CASES = [
    (J.calendar_features, CA.CALENDAR_FEATURES_SQL),
    (J.cyclical_features, CA.CYCLICAL_FEATURES_SQL),
    (J.date_from_ordinal, CA.DATE_FROM_ORDINAL_SQL),
    (J.lag_features, WN.LAG_FEATURES_SQL),
    (J.rolling_features, WN.ROLLING_FEATURES_SQL),
    (J.delta_features, WN.DELTA_FEATURES_SQL),
    (J.trend_slope, WN.TREND_SLOPE_SQL),
    (J.temperature_features, WN.TEMPERATURE_FEATURES_SQL),
    (J.fit_climatology, FT.FIT_CLIMATOLOGY_SQL),
    (J.fit_site_stats, FT.FIT_SITE_STATS_SQL),
    (J.fit_seasonality, FT.FIT_SEASONALITY_SQL),
    (J.geo_features, FT.GEO_FEATURES_SQL),
    (J.climatology_features, FT.CLIMATOLOGY_FEATURES_SQL),
    (J.centroid_distance, FT.CENTROID_DISTANCE_SQL),
    (J.site_features, FT.SITE_FEATURES_SQL),
    (J.encode_site, FT.ENCODE_SITE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feature_job_matches_sql(spark, sf_dir, duck, job, sql):
    compare_with_sql(job(spark, sf_dir), duck, sql, rel=1e-7, abs_tol=1e-7)
