"""Jobs over the stored tables: scans, cleaning, audits, the modelling frame
and its splits.

Each job takes a session and the directory holding the stored tables and
returns the result as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gaugekit.operators import clean as C
from gaugekit.operators import frame as FR
from gaugekit.operators import profile as P
from gaugekit.operators import rating as R
from gaugekit.operators import split as S
from gaugekit.schemas import WATERDATA
from gaugekit.session import materialize, new_run_dir
from gaugekit.sources import tables


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.waterdata(spark, data_dir)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_dataset(_raw(spark, data_dir))


def _frame(spark: SparkSession, data_dir: str, ordered: bool = False) -> DataFrame:
    return FR.modelling_frame(_clean(spark, data_dir), tables.sitelocations(spark, data_dir), ordered=ordered)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.table_scan(_raw(spark, data_dir))


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.sentinel_to_null(_raw(spark, data_dir))


def null_impossible(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.null_impossible(_raw(spark, data_dir))


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.dedupe_readings(_raw(spark, data_dir))


def clean_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table, partitioned by year, as a new table, audit it and read it back.

    What each measure lacks is written beside it, as ``missing_summary``.
    """
    folder = new_run_dir(spark, "clean_dataset")
    out = os.path.join(folder, "waterdata_clean")
    C.write_clean_table(_clean(spark, data_dir), out)
    back = spark.read.parquet(out)
    clean = back.select(*[back[f.name].cast(f.dataType).alias(f.name) for f in WATERDATA.fields])
    P.missing_shares(verify_clean(clean)).write.parquet(os.path.join(folder, "missing_summary"))
    return clean


def verify_clean(clean: DataFrame) -> DataFrame:
    """Raise an error if a clean table still holds markers, values out of range, or a site's day twice.

    Returns the audit's row of counts. The measures are scanned once, and the keys once.
    """
    audit = materialize(P.clean_audit(clean))
    if found := P.bad_values(audit.first()):
        raise ValueError(f"the clean table still holds bad values: {found}")
    if repeated := P.duplicate_keys(clean, 1).first():
        raise ValueError(f"the clean table holds a site's day twice: {repeated.site_code}, {repeated.date}")
    return audit


def quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.quality_check(_raw(spark, data_dir))


def quality_check_without_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality check with the -999 marker read as missing rather than as a value."""
    return P.quality_check(_raw(spark, data_dir), ignore_sentinel=True)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_count(_raw(spark, data_dir))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.missing_patterns(_raw(spark, data_dir))


def sentinel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.sentinel_audit(_clean(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_keys(_clean(spark, data_dir))


def range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.range_audit(_clean(spark, data_dir))


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.missing_summary(_clean(spark, data_dir))


def extreme_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.extreme_events(_clean(spark, data_dir))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.dataset_overview(_raw(spark, data_dir))


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.state_summary(_raw(spark, data_dir), tables.sitelocations(spark, data_dir))


def clean_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.state_summary(_clean(spark, data_dir), tables.sitelocations(spark, data_dir))


def parameter_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.parameter_availability(_raw(spark, data_dir))


def detect_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.detect_outliers(_raw(spark, data_dir))


def modelling_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return _frame(spark, data_dir, ordered=True)


def location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.location_coverage(_frame(spark, data_dir))


def site_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return FR.site_range(_raw(spark, data_dir))


def readings_for_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return FR.readings_for_sites(_raw(spark, data_dir), tables.sitelocations(spark, data_dir))


def split_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.split_by_year(_frame(spark, data_dir))


def split_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.split_balanced(_frame(spark, data_dir))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = _frame(spark, data_dir)
    return S.split_summary(S.split_balanced(frame), frame)


def rating_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's stage-discharge curve, fitted up to 2022 and scored on 2024."""
    return R.rating_curves(_frame(spark, data_dir))
