"""Stage-discharge rating curves: a power law fitted for each site, and how well it predicts later readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugekit.functions.numeric import error_metrics
from gaugekit.operators.fitted import training_rows
from gaugekit.operators.frame import MODELLING_FRAME_SQL

TEST_YEAR = 2024


def fit_rating_curves(train: DataFrame) -> DataFrame:
    """``intercept`` and ``slope`` of ln(discharge) on ln(gage height) for each site with two gage heights or more.

    Only rows with positive discharge and gage height count, ``n_train`` of them.
    """
    usable = train.filter((F.col("discharge") > 0) & (F.col("gage_height") > 0))
    flow, stage = F.log("discharge"), F.log("gage_height")
    curves = usable.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("n_train"),
        F.regr_intercept(flow, stage).alias("intercept"),
        F.regr_slope(flow, stage).alias("slope"),
        (F.min("gage_height") < F.max("gage_height")).alias("_varies"),
    )
    return curves.filter("_varies").drop("_varies")


def rating_curves(frame: DataFrame, test_year: int = TEST_YEAR) -> DataFrame:
    """Each site's curve from the training years, with its errors on the readings of ``test_year``."""
    curves = fit_rating_curves(training_rows(frame))
    test = frame.filter((F.year("date") == test_year) & (F.col("gage_height") > 0)).select("site_code", "discharge", "gage_height")
    predicted = F.exp(F.col("intercept") + F.col("slope") * F.log("gage_height"))
    scored = test.join(curves, "site_code").select(
        "site_code", F.col("discharge").alias("actual_discharge"), predicted.alias("predicted_discharge")
    )
    errors = scored.groupBy("site_code").agg(*error_metrics()).select("site_code", F.col("n").alias("n_test"), "mae", "r2")
    return curves.join(errors, "site_code", "left").select(
        "site_code", "n_train", "intercept", "slope", F.coalesce("n_test", F.lit(0)).alias("n_test"), "mae", "r2"
    )


RATING_CURVES_SQL = f"""
WITH frame AS ({MODELLING_FRAME_SQL}),
curves AS (
  SELECT site_code, count(*) AS n_train, regr_intercept(ln(discharge), ln(gage_height)) AS intercept,
    regr_slope(ln(discharge), ln(gage_height)) AS slope
  FROM frame WHERE year(date) <= 2022 AND discharge > 0 AND gage_height > 0
  GROUP BY site_code HAVING count(DISTINCT gage_height) > 1),
test AS (
  SELECT site_code, discharge, exp(intercept + slope * ln(gage_height)) AS predicted
  FROM frame JOIN curves USING (site_code) WHERE year(date) = 2024 AND gage_height > 0),
errors AS (
  SELECT site_code, count(*) AS n_test, avg(abs(predicted - discharge)) AS mae,
    CASE WHEN count(*) < 2 THEN NULL
         WHEN var_pop(discharge) = 0 THEN CASE WHEN sum((predicted - discharge) ** 2) = 0 THEN 1 ELSE 0 END
         ELSE 1 - avg((predicted - discharge) ** 2) / var_pop(discharge) END AS r2
  FROM test GROUP BY site_code)
SELECT site_code, n_train, intercept, slope, coalesce(n_test, 0) AS n_test, mae, r2
FROM curves LEFT JOIN errors USING (site_code)
"""
