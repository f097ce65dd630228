"""Loading parsed readings into the stored daily tables.

Stored rows always win: a batch only adds (site_code, date) keys that are
not stored yet, and only sites not listed yet. New ids continue above the
stored maximum in the order of the winning payload's (fetched_at,
request_id), so the first arrival keeps the smallest id and cleaning's
"first stored row wins" still holds.

The stored table can be far larger than a batch. Only the batch's years of it
are read, and adaptive execution sends the batch's keys to the stored rows when
their measured size allows, or else shuffles both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugekit.operators.ranking import global_positions
from gaugekit.schemas import MEASURES, PARAMETER_CODES, SENTINEL

_WATERDATA_COLUMNS = ["id", "site_code", "date", *MEASURES]
_POSITION_BITS = 32


def _payload_position() -> Column:
    """Position of a reading within its payload as one sortable long."""
    return F.shiftleft(F.col("series_pos").cast("long"), _POSITION_BITS) + F.col("value_pos").cast("long")


def daily_pivot(readings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One wide row per (request_id, date); each measure is the day's last reading in payload order.

    Readings of other parameter codes are ignored and create no row. A measure
    with no reading that day is -999. ``max_by`` on a long position keeps the
    aggregate buffer fixed-width, so it runs as a hash aggregate with a
    map-side partial step.
    """
    codes = list(PARAMETER_CODES.values())
    counted = readings.filter(F.col("parameter_code").isin(codes)).withColumn("_pos", _payload_position())
    aggs = []
    for measure, code in PARAMETER_CODES.items():
        hit = F.col("parameter_code") == code
        aggs.append(F.max_by(F.when(hit, F.col("value")), F.when(hit, F.col("_pos"))).alias(measure))
    extra = [F.first(c).alias(c) for c in keep]
    wide = counted.groupBy("request_id", "site_code", "date").agg(*aggs, *extra)
    return wide.select(
        "request_id", "site_code", "date", *[F.coalesce(F.col(m), F.lit(SENTINEL)).alias(m) for m in MEASURES],
        *keep,
    )


def validate_records(records: DataFrame) -> DataFrame:
    """For each of the seven stored fields, the records lacking it (NULL) and the records checked."""
    fields = ["site_code", "date", *MEASURES]
    counts = records.agg(
        F.count(F.lit(1)).alias("records"), *[F.count_if(F.col(f).isNull()).alias(f) for f in fields]
    )
    order = {f: i for i, f in enumerate(fields)}
    long = counts.unpivot(["records"], fields, "field", "missing")
    names = records.sparkSession.createDataFrame(list(order.items()), "field string, _o int")
    return long.join(F.broadcast(names), "field").orderBy("_o").select("field", "missing", "records")


def offered_readings(pivoted: DataFrame) -> DataFrame:
    """Per (site_code, date), the row of the payload with the earliest (fetched_at, request_id).

    Needs ``fetched_at`` on the pivoted rows.
    """
    order = F.struct("fetched_at", "request_id")
    firsts = pivoted.groupBy("site_code", "date").agg(
        F.min_by(F.struct(*MEASURES), order).alias("_m"), F.min(order).alias("_o")
    )
    return firsts.select(
        "site_code", "date", *[F.col(f"_m.{m}").alias(m) for m in MEASURES],
        F.col("_o.fetched_at").alias("fetched_at"), F.col("_o.request_id").alias("request_id"),
    )


def rows_with_keys(stored: DataFrame, batch_keys: DataFrame) -> DataFrame:
    """Rows of ``stored`` whose (site_code, date) occurs among ``batch_keys``.

    The batch's first and last day are looked up first, so files and partitions
    of other days are skipped.
    """
    keys = batch_keys.select("site_code", "date").distinct()
    span = keys.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    within = stored.filter(F.col("date").between(F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date")))
    return within.join(keys, ["site_code", "date"], "left_semi")


def stored_keys_among(batch_keys: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch (site_code, date) keys that are already stored."""
    return rows_with_keys(stored.select("site_code", "date"), batch_keys).distinct()


def next_ids(rows: DataFrame, stored: DataFrame, order: list[str]) -> DataFrame:
    """Assigns ids above the stored maximum, increasing along ``order`` (a total order)."""
    top = stored.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("_top"))
    numbered = global_positions(rows, order, "_p")
    return numbered.crossJoin(F.broadcast(top)).withColumn("id", F.col("_top") + F.col("_p") + 1).drop("_top", "_p")


def insert_readings(offered: DataFrame, stored: DataFrame) -> DataFrame:
    """Offered rows whose (site_code, date) is not stored, with new ids in arrival order."""
    existing = stored_keys_among(offered, stored)
    new = offered.join(existing, ["site_code", "date"], "left_anti")
    with_ids = next_ids(new, stored, ["fetched_at", "request_id", "site_code", "date"])
    return with_ids.select(*_WATERDATA_COLUMNS)


def insert_sites(listed: DataFrame, stored_sites: DataFrame) -> DataFrame:
    """Listed sites whose code is not stored yet, exactly as listed; stored rows win."""
    return listed.join(stored_sites.select("site_code"), "site_code", "left_anti").select(
        "site_code", "site_name", "latitude", "longitude", "state"
    )


def ingest_summary(offered: DataFrame, added: DataFrame, sites: DataFrame) -> DataFrame:
    """Rows offered and added per site-year, per site, per state and overall.

    ``sites`` is the site table after the new sites were added. One rollup
    over the offered rows gives all four levels.
    """
    flagged = offered.select("site_code", "date").join(
        added.select("site_code", "date", F.lit(True).alias("_added")), ["site_code", "date"], "left"
    )
    with_state = flagged.join(sites.select("site_code", "state"), "site_code", "left").withColumn(
        "year", F.year("date")
    )
    added_site = F.when(F.col("_added"), F.col("site_code"))
    rolled = with_state.rollup("state", "site_code", "year").agg(
        F.count(F.lit(1)).alias("offered"),
        F.count_if(F.coalesce(F.col("_added"), F.lit(False))).alias("added"),
        F.count_distinct(added_site).alias("sites_added"),
        F.grouping_id().alias("_g"),
    )
    level = (
        F.when(F.col("_g") == 0, F.lit("site_year"))
        .when(F.col("_g") == 1, F.lit("site"))
        .when(F.col("_g") == 3, F.lit("state"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(
        level.alias("level"),
        F.when(F.col("_g") < 7, F.col("state")).alias("state"),
        F.when(F.col("_g") < 3, F.col("site_code")).alias("site_code"),
        F.when(F.col("_g") == 0, F.col("year")).cast("int").alias("year"),
        "offered",
        "added",
        "sites_added",
    )
