"""Parsing landed water-service payloads.

A payload row holds one request and its JSON response text. Bodies are parsed
once with a declared schema (``from_json``); series and readings are
flattened with ``posexplode_outer``, which keeps each element's position, because
several results depend on payload order. Everything runs as built-in
expressions; no Python touches a body.

Spark repeats an expression below a filter that uses it. Filters here therefore only
use generated columns, which stand above the parse, so that no body is parsed twice.

Rows that landed twice are identical copies, so what is parsed from them is too:
``distinct`` removes it by hashing, and neither bodies are shuffled nor readings sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugekit.schemas import BODY, NO_DATA

# A body is parsed as the only element of a list in an object that goes on after it.
_WRAPPED = T.StructType([T.StructField("bodies", T.ArrayType(BODY)), T.StructField("end", T.IntegerType())])

# Landed rows that one task parses, or so.
TASK_ROWS = 1000


def spread_for_parsing(payloads: DataFrame) -> DataFrame:
    """Landed rows spread so that bodies parse in as many tasks as the cluster runs at once.

    Parsing is the costly step of every payload job, and a task holds the
    readings of all its rows. A table of fewer files than task slots, or of
    files with more than ``TASK_ROWS`` rows each, is therefore first spread
    round-robin, over more tasks the more rows there are. Any other table
    already scans in parallel and is left as it is, since moving bodies through
    a shuffle would cost more than it saves.
    """
    slots = payloads.sparkSession.sparkContext.defaultParallelism
    tasks = max(slots, -(-payloads.count() // TASK_ROWS))
    return payloads if len(payloads.inputFiles()) >= tasks else payloads.repartition(tasks)


def parse_body(payloads: DataFrame) -> DataFrame:
    """Adds ``_json``, the parsed body (NULL when there is no body)."""
    wrapped = F.concat(F.lit('{"bodies":['), "body", F.lit('],"end":1}'))
    return spread_for_parsing(payloads).withColumn("_json", F.from_json(wrapped, _WRAPPED, {"mode": "PERMISSIVE"}))


def _time_series() -> Column:
    return F.get("_json.bodies", F.lit(0))["value"]["timeSeries"]


def _is_json() -> Column:
    """True where the whole body is one JSON value.

    Spark's parser stops at the end of the first value and would accept any text
    after it. Here such text breaks the list or the object around the body. A value
    that is no object leaves no list.
    """
    one = F.coalesce(F.size("_json.bodies") == 1, F.lit(True))
    return F.coalesce(F.col("_json.end") == 1, F.lit(False)) & one


def failure_reason() -> Column:
    """The first reason a landed request cannot be loaded; NULL when it can."""
    return (
        F.when(F.col("status") != 200, F.lit("http_error"))
        .when(F.col("body").isNull(), F.lit("no_body"))
        .when(~_is_json(), F.lit("invalid_json"))
        .when(_time_series().isNull(), F.lit("no_time_series"))
        .when(F.size(_time_series()) == 0, F.lit("empty"))
    )


REASON = "_reason"
TIME_SERIES = "_time_series"


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Every landed row parsed once: its columns but the body, its failure reason and its series.

    A load that needs failures, readings and site listings keeps this frame
    (see ``session.materialize``) and hands it to each of them, so each body
    is parsed once rather than once per result. Every function here accepts
    either landed rows or this frame.
    """
    parsed = parse_body(payloads)
    return parsed.select(
        *[c for c in payloads.columns if c != "body"], failure_reason().alias(REASON),
        _time_series().alias(TIME_SERIES),
    )


def _is_parsed(payloads: DataFrame) -> bool:
    return TIME_SERIES in payloads.columns


def failed_requests(payloads: DataFrame) -> DataFrame:
    """One row per unusable request with the first reason that applies."""
    if _is_parsed(payloads):
        reasons = payloads.select("request_id", "service", "state", "site_code", "status",
                                  F.col(REASON).alias("reason"))
    else:
        reasons = parse_body(payloads).select(
            "request_id", "service", "state", "site_code", "status",
            F.explode_outer(F.array(failure_reason())).alias("reason"),
        )
    return reasons.filter(F.col("reason").isNotNull()).distinct()


def failed_windows(parsed: DataFrame, service: str = "iv") -> DataFrame:
    """``request_id``, site and requested days of each unusable request of ``parse_payloads`` for a site."""
    failed = parsed.filter(F.col(REASON).isNotNull() & (F.col("service") == service) & F.col("site_code").isNotNull())
    return failed.groupBy("request_id").agg(*[F.first(c).alias(c) for c in ("site_code", "start_date", "end_date")])


def series(payloads: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per series of every usable payload: ``keep``, its position in the body, and the series ``_s``.

    Usable requests succeeded, and their body parses with a ``value.timeSeries`` array.
    """
    if _is_parsed(payloads):
        rows, held = payloads, F.when(F.col(REASON).isNull(), F.col(TIME_SERIES))
    else:
        rows = parse_body(payloads.filter((F.col("status") == 200) & F.col("body").isNotNull()))
        held = F.when(_is_json(), _time_series())
    found = rows.select(*keep, F.posexplode_outer(held).alias("series_pos", "_s"))
    return found.filter(F.col("series_pos").isNotNull())


# Java also reads "12d" and "1f" as numbers; a reading's text must be one as it stands.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _reading_value(text: Column) -> Column:
    """The reading as a number, NULL unless it is finite and not the no-data marker."""
    value = F.when(text.rlike(NUMBER), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))) & (value != F.lit(NO_DATA)), value)


def readings(payloads: DataFrame, service: str) -> DataFrame:
    """Long readings of one service's site requests, in payload positions.

    Only the first values block of a series is read. A reading is kept when
    its value is a number other than -999999 and its timestamp begins with a
    valid yyyy-mm-dd date; the site is the requested one.
    """
    sites = payloads.filter((F.col("service") == service) & F.col("site_code").isNotNull())
    request = ["request_id", "site_code", "fetched_at"]
    exploded = series(sites, request).select(
        *request,
        "series_pos",
        F.col("_s.variable.variableCode")[0]["value"].alias("parameter_code"),
        F.col("_s.variable.variableDescription").alias("parameter_name"),
        F.posexplode(F.col("_s.values")[0]["value"]).alias("value_pos", "_v"),
    )
    stamped = exploded.select(
        *request,
        "series_pos",
        "value_pos",
        F.col("_v.dateTime").alias("datetime"),
        F.try_to_date(F.substring(F.col("_v.dateTime"), 1, 10), "yyyy-MM-dd").alias("date"),
        "parameter_code",
        "parameter_name",
        _reading_value(F.col("_v.value")).alias("value"),
    )
    kept = stamped.filter(F.col("value").isNotNull() & F.col("date").isNotNull())
    return kept.distinct()


_LONG = ["request_id", "series_pos", "value_pos", "site_code", "date"]
_TAIL = ["parameter_code", "parameter_name", "value"]


def parse_daily_values(payloads: DataFrame) -> DataFrame:
    return readings(payloads, "dv").select(*_LONG, *_TAIL)


def parse_instant_values(payloads: DataFrame) -> DataFrame:
    return readings(payloads, "iv").select(*_LONG, "datetime", *_TAIL)


def arrival_order() -> Column:
    """Payload order: fetch time, then request id, then position in the body."""
    return F.struct("fetched_at", "request_id", "series_pos")


def parse_sites(payloads: DataFrame, with_arrival: bool = False) -> DataFrame:
    """One row per listed site: name, position and listing state; first occurrence wins.

    ``with_arrival`` adds ``first_seen``, the place of that occurrence in arrival order.
    """
    listed = series(payloads.filter(F.col("state").isNotNull()), ["fetched_at", "request_id", "state"]).select(
        "fetched_at",
        "request_id",
        "series_pos",
        F.col("_s.sourceInfo.siteCode")[0]["value"].alias("site_code"),
        F.col("_s.sourceInfo.siteName").alias("site_name"),
        F.col("_s.sourceInfo.geoLocation.geogLocation.latitude").try_cast("double").alias("latitude"),
        F.col("_s.sourceInfo.geoLocation.geogLocation.longitude").try_cast("double").alias("longitude"),
        "state",
    )
    first = listed.filter(F.col("site_code").isNotNull()).groupBy("site_code").agg(
        F.min_by(F.struct("site_name", "latitude", "longitude", "state"), arrival_order()).alias("_f"),
        F.min(arrival_order()).alias("first_seen"),
    )
    arrival = ["first_seen"] if with_arrival else []
    return first.select("site_code", "_f.site_name", "_f.latitude", "_f.longitude", "_f.state", *arrival)


def listing_order(payloads: DataFrame) -> DataFrame:
    """Listed sites with the order they first appear in: (fetched_at, request_id, series_pos)."""
    listed = series(payloads.filter(F.col("state").isNotNull()), ["fetched_at", "request_id", "state"]).select(
        "state",
        F.col("_s.sourceInfo.siteCode")[0]["value"].alias("site_code"),
        arrival_order().alias("_order"),
    )
    return listed.filter(F.col("site_code").isNotNull()).groupBy("state", "site_code").agg(
        F.min("_order").alias("first_seen")
    )


def parameter_catalog(payloads: DataFrame) -> DataFrame:
    """Per requested site, each parameter code with the first description seen."""
    all_series = series(payloads.filter(F.col("site_code").isNotNull()), ["site_code", "fetched_at", "request_id"]).select(
        "site_code",
        "fetched_at",
        "request_id",
        "series_pos",
        F.col("_s.variable.variableCode")[0]["value"].alias("parameter_code"),
        F.col("_s.variable.variableDescription").alias("parameter_name"),
    )
    return all_series.groupBy("site_code", "parameter_code").agg(
        F.min_by("parameter_name", arrival_order()).alias("parameter_name")
    )


def complete_readings(payloads: DataFrame, instant_codes=("00060", "00065", "63160"),
                      daily_codes=("80154", "80155")) -> DataFrame:
    """Instantaneous discharge, stage and elevation with daily sediment readings, duplicates kept."""
    instant = parse_instant_values(payloads).filter(F.col("parameter_code").isin(list(instant_codes)))
    daily = parse_daily_values(payloads).filter(F.col("parameter_code").isin(list(daily_codes)))
    daily = daily.withColumn("datetime", F.lit(None).cast("string"))
    return instant.unionByName(daily).select(*_LONG, "datetime", *_TAIL)
