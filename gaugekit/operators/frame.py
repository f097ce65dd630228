"""The modelling frame and the site and date lookups over stored readings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugekit.operators.clean import CLEAN_DATASET_SQL
from gaugekit.schemas import MEASURES, MODELLING_COLUMNS

_WATERDATA_COLUMNS = ["id", "site_code", "date", *MEASURES]


def modelling_frame(clean: DataFrame, sites: DataFrame, ordered: bool = False) -> DataFrame:
    """Clean rows with known discharge and gage height, with site position and state.

    A left join: sites without a location keep their rows with NULLs. The
    site table is joined without a hint; adaptive execution broadcasts it
    when its measured size is under the broadcast threshold and falls back to
    a sort-merge join when the site list is large. ``ordered`` sorts by
    (site_code, date) for output; pipelines leave it off since every window
    downstream orders within its site anyway.
    """
    kept = clean.filter(F.col("discharge").isNotNull() & F.col("gage_height").isNotNull())
    frame = kept.join(
        sites.select("site_code", "latitude", "longitude", "state"), "site_code", "left"
    ).select(*MODELLING_COLUMNS)
    return frame.orderBy("site_code", "date") if ordered else frame


def estimation_frame(clean: DataFrame, sites: DataFrame) -> DataFrame:
    """Clean rows with a known gage height, as a modelling frame; their discharge may be NULL."""
    known = clean.filter(F.col("gage_height").isNotNull())
    return known.join(sites.select("site_code", "latitude", "longitude", "state"), "site_code", "left").select(
        *MODELLING_COLUMNS
    )


def site_range(readings: DataFrame, site: str = "12555555", first: date | str = "2020-01-01",
               last: date | str = "2020-12-31") -> DataFrame:
    """One site's stored rows from ``first`` to ``last`` inclusive, by date then id.

    Both predicates are plain column comparisons, so they reach the Parquet
    scan as pushed filters.
    """
    rows = readings.filter(
        (F.col("site_code") == F.lit(site))
        & (F.col("date") >= F.lit(first).cast("date"))
        & (F.col("date") <= F.lit(last).cast("date"))
    )
    return rows.select(*_WATERDATA_COLUMNS).orderBy("date", "id")


def readings_for_sites(
    readings: DataFrame,
    sites: DataFrame,
    site_codes: Sequence[str] = ("12555555", "13555555"),
    first: date | str = "2024-01-01",
    last: date | str = "2024-12-31",
) -> DataFrame:
    """Stored readings of some sites within a date range, with each site's name.

    An inner join: sites without a site row give no rows. The site filter is
    applied to both sides before the join, so only the chosen sites' rows
    are read and joined.
    """
    codes = list(site_codes)
    rows = readings.filter(
        F.col("site_code").isin(codes)
        & (F.col("date") >= F.lit(first).cast("date"))
        & (F.col("date") <= F.lit(last).cast("date"))
    )
    names = sites.filter(F.col("site_code").isin(codes)).select("site_code", "site_name")
    joined = rows.join(names, "site_code", "inner")
    return joined.select(
        "id", "site_code", "site_name", "date", *MEASURES
    ).orderBy("site_code", "date", "id")


MODELLING_FRAME_SQL = f"""
WITH clean AS ({CLEAN_DATASET_SQL})
SELECT c.site_code, c.date, c.discharge, c.gage_height, c.stream_elevation, c.temperature, c.dissolved_oxygen,
       s.latitude, s.longitude, s.state
FROM clean c LEFT JOIN sitelocations s ON c.site_code = s.site_code
WHERE c.discharge IS NOT NULL AND c.gage_height IS NOT NULL
ORDER BY c.site_code, c.date
"""

SITE_RANGE_SQL = """
SELECT * FROM waterdata
WHERE site_code = '12555555' AND date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
ORDER BY date, id
"""

READINGS_FOR_SITES_SQL = """
SELECT w.id, w.site_code, s.site_name, w.date, w.discharge, w.gage_height, w.stream_elevation,
       w.temperature, w.dissolved_oxygen
FROM waterdata w JOIN sitelocations s ON w.site_code = s.site_code
WHERE w.site_code IN ('12555555', '13555555') AND w.date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
ORDER BY w.site_code, w.date, w.id
"""
