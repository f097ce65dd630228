"""Payload loading jobs: parse, pivot, insert, summarise, and the collection flows.

``load_payloads`` is the whole load of landed instantaneous payloads into a
store: failed requests are quarantined with their reasons, readings are
pivoted to days, the earliest fetch of each new site-day is appended with
new ids, newly listed sites are appended, and a summary is returned. Every
step is an anti-join against what is stored, so a rerun, or a restart after
a crash, adds nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugekit.operators import gaps as GA
from gaugekit.operators import ingest as IN
from gaugekit.operators import revisions as RV
from gaugekit.schemas import PARAMETER_CODES
from gaugekit.session import materialize, new_run_dir
from gaugekit.sources import fetch as FE
from gaugekit.sources import payloads as PL
from gaugekit.sources import tables
from gaugekit.sources.store import GaugeStore


@dataclass
class LoadResult:
    added: DataFrame
    new_sites: DataFrame
    failed: DataFrame
    failed_windows: DataFrame
    offered: DataFrame
    summary: DataFrame


def pivoted_days(payloads: DataFrame) -> DataFrame:
    """Daily wide rows of the instantaneous payloads, with each payload's fetch time."""
    return IN.daily_pivot(PL.readings(payloads, "iv"), keep=("fetched_at",))


def load_payloads(payloads: DataFrame, store: GaugeStore, only_sites: DataFrame | None = None,
                  first: date | str | None = None, last: date | str | None = None,
                  owner: str | None = None) -> LoadResult:
    """Loads landed payloads into ``store`` and reports what was offered and added.

    The report is kept in the store's ``reports``. ``owner`` names the job, so that
    a run takes over from one that was killed. ``only_sites`` (a ``site_code`` column) and the inclusive days ``first`` to
    ``last`` restrict what is loaded.
    """
    parsed = materialize(PL.parse_payloads(payloads))
    days = pivoted_days(parsed)
    listed = PL.parse_sites(parsed)
    if first is not None:
        days = days.filter(F.col("date") >= F.lit(first).cast("date"))
    if last is not None:
        days = days.filter(F.col("date") <= F.lit(last).cast("date"))
    if only_sites is not None:
        keys = only_sites.select("site_code").distinct()
        days = days.join(keys, "site_code", "left_semi")
        listed = listed.join(keys, "site_code", "left_semi")
    with store.writer(owner):
        failed = store.stage(PL.failed_requests(parsed), "failed_requests")
        offered = store.stage(IN.offered_readings(days), "offered")
        added = store.stage(IN.insert_readings(offered, store.waterdata()), "added")
        new_sites = store.stage(IN.insert_sites(listed, store.sitelocations()), "new_sites")
        store.append_readings(added)
        store.append_sites(new_sites)
        summary = store.report(IN.ingest_summary(offered, added, store.sitelocations()))
    return LoadResult(added, new_sites, failed, PL.failed_windows(parsed), offered, summary)


def new_store(spark: SparkSession, data_dir: str, name: str) -> GaugeStore:
    """A new store on top of the tables of a data folder."""
    return GaugeStore(spark, new_run_dir(spark, name), bases=[data_dir])


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.payloads(spark, data_dir)


def failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.failed_requests(_payloads(spark, data_dir))


def parse_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.parse_sites(_payloads(spark, data_dir))


def parse_daily_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.parse_daily_values(_payloads(spark, data_dir))


def parse_instant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.parse_instant_values(_payloads(spark, data_dir))


def parameter_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.parameter_catalog(_payloads(spark, data_dir))


def complete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.complete_readings(_payloads(spark, data_dir))


def daily_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return IN.daily_pivot(PL.readings(_payloads(spark, data_dir), "iv"))


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return IN.validate_records(daily_pivot(spark, data_dir))


def insert_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends newly listed sites to a store over the stored tables and returns them."""
    store = new_store(spark, data_dir, "insert_sites")
    with store.writer():
        new = store.stage(IN.insert_sites(parse_sites(spark, data_dir), store.sitelocations()), "new_sites")
        store.append_sites(new)
    return new


def insert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends the new site-days of the pivoted payloads and returns them with their ids."""
    store = new_store(spark, data_dir, "insert_readings")
    with store.writer():
        offered = store.stage(IN.offered_readings(pivoted_days(_payloads(spark, data_dir))), "offered")
        added = store.stage(IN.insert_readings(offered, store.waterdata()), "added")
        store.append_readings(added)
        store.report(IN.ingest_summary(offered, added, store.sitelocations()))
    return added


def ingest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_payloads(_payloads(spark, data_dir), new_store(spark, data_dir, "ingest_payloads")).added


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_payloads(_payloads(spark, data_dir), new_store(spark, data_dir, "ingest_summary")).summary


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """After loading the landed payloads, the days each site still lacks and the failed requests for them."""
    store = new_store(spark, data_dir, "collection_gaps")
    loaded = load_payloads(_payloads(spark, data_dir), store)
    ranges = materialize(GA.missing_ranges(store.waterdata(), store.sitelocations()))
    return GA.with_failed_requests(ranges, loaded.failed_windows)


def revised_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures that a later load or fetch changed or supplied, against the stored value that is kept."""
    return RV.revised_readings(RV.day_versions(tables.waterdata(spark, data_dir), pivoted_days(_payloads(spark, data_dir))))


def collect_states(states: list[str], first_year: int, last_year: int, transport: FE.Transport, landing: str,
                   store: GaugeStore, prepare: FE.Prepare | None = None) -> LoadResult:
    """Requests every site of some states, year by year, and loads what arrives.

    The sites are those that the service lists. Responses land in ``landing``, which
    is also the journal: a run that was stopped goes on with the requests that have
    no good answer yet. A failed year is reported and doesn't hold up the others.
    """
    spark = store.spark
    listings = FE.collect(FE.listing_requests(spark, states, first_year, last_year), transport, landing, prepare)
    sites = PL.parse_sites(listings.filter(F.col("state").isin(states)))
    codes = list(PARAMETER_CODES.values())
    landed = FE.collect(FE.site_year_requests(sites, first_year, last_year, codes), transport, landing, prepare)
    return load_payloads(landed, store, owner="collect_states")


def sample_ingest(spark: SparkSession, data_dir: str, state: str = "TX", sites: int = 3,
                  first: date | str = "2016-01-01", last: date | str = "2025-03-31") -> DataFrame:
    """Loads only the first ``sites`` sites a state listing returns, for a date range."""
    landed = _payloads(spark, data_dir)
    order = PL.listing_order(landed).filter(F.col("state") == state)
    chosen = order.orderBy("first_seen", "site_code").limit(sites).select("site_code")
    window = landed.filter(
        (F.col("service") == "iv")
        & (F.col("start_date") <= F.lit(last).cast("date"))
        & (F.col("end_date") >= F.lit(first).cast("date"))
    ).join(F.broadcast(chosen), "site_code", "left_semi")
    listing = landed.filter(F.col("state") == state)
    store = new_store(spark, data_dir, "sample_ingest")
    result = load_payloads(window.unionByName(listing), store, only_sites=chosen, first=first, last=last)
    return result.added

