"""Loading payloads continuously as they land, with Structured Streaming.

Landed payload files are read as a stream with the declared payload schema.
Each micro-batch (``foreachBatch``) does the same work as the batch load:
failed requests are quarantined with their reasons, instantaneous readings
are pivoted to days, the batch's earliest fetch of each site-day is kept,
site-days already in the base tables are dropped, and newly listed sites are
added with stored rows winning.

Upsert by (site_code, date) is merge-on-read over an append-only offer log:
every batch writes its candidate rows to its own ``batch=<id>`` folder
(overwritten if the batch is replayed, so a replay adds nothing twice) and
then a commit marker. The current table takes, per site-day, the measures of
the offer with the earliest (fetched_at, request_id) across committed
batches, so an earlier fetch that lands late replaces the row it precedes
instead of adding a second one. A site-day's id is given once, when the key
is first offered, above every id stored before, and is kept when its values
are replaced. Only committed batches are ever read, and the stream's
checkpoint makes a restart resume at the first uncommitted batch.

``StreamStore.waterdata`` and ``sitelocations`` give the stored tables and what
the stream added as one, so cleaning and modelling see streamed days at once.
``compact`` folds the log's batches into one, after which reading it opens few
folders again; the stream may go on meanwhile.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugekit.operators import ingest as IN
from gaugekit.operators.clean import clean_dataset
from gaugekit.operators.ranking import global_positions
from gaugekit.schemas import MEASURES, PAYLOADS, SITELOCATIONS, WATERDATA
from gaugekit.session import materialize
from gaugekit.sources import payloads as PL
from gaugekit.sources import tables
from gaugekit.sources.files import exists, file_system

# The logs, one folder of batches each.
OFFERS, SITES, FAILED = "offers", "sitelocations", "failed_requests"

_OFFER_COLUMNS = ["site_code", "date", *MEASURES, "fetched_at", "request_id", "id"]


@dataclass
class StreamStore:
    """Where a payload stream keeps its log; ``bases`` hold the tables stored before it started."""

    spark: SparkSession
    root: str
    bases: tuple[str, ...]

    @property
    def commits_dir(self) -> str:
        return os.path.join(self.root, "_commits")

    @property
    def compactions_dir(self) -> str:
        return os.path.join(self.root, "_compactions")

    def batch_dir(self, folder: str, batch_id: int) -> str:
        return os.path.join(self.root, folder, f"batch={batch_id}")

    def _numbers(self, folder: str) -> list[int]:
        """The batch numbers that markers in a folder name, in order."""
        if not exists(self.spark, folder):
            return []
        fs, path = file_system(self.spark, folder)
        return sorted(int(s.getPath().getName()) for s in fs.listStatus(path) if s.getPath().getName().isdigit())

    def committed(self, before: int | None = None) -> list[int]:
        """Ids of the committed batches, optionally only those below ``before``."""
        return [i for i in self._numbers(self.commits_dir) if before is None or i < before]

    def commit(self, batch_id: int) -> None:
        fs, path = file_system(self.spark, os.path.join(self.commits_dir, str(batch_id)))
        fs.create(path, True).close()

    def base_readings(self) -> DataFrame:
        return _union([tables.waterdata(self.spark, b) for b in self.bases], WATERDATA, self.spark)

    def base_sites(self) -> DataFrame:
        return _union([tables.sitelocations(self.spark, b) for b in self.bases], SITELOCATIONS, self.spark)

    def _log(self, folder: str, schema, before: int | None) -> DataFrame:
        """The rows of a log folder from the newest compaction and the batches committed since."""
        compacted = [b for b in self._numbers(self.compactions_dir) if before is None or b < before]
        done = compacted[-1] if compacted else -1
        paths = [os.path.join(self.root, "compacted", str(done), folder)] if compacted else []
        paths += [os.path.join(self.root, folder, f"batch={b}") for b in self.committed(before) if b > done]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def offers(self, before: int | None = None) -> DataFrame:
        return self._log(OFFERS, _offer_schema(), before)

    def listed_sites(self, before: int | None = None) -> DataFrame:
        return self._log(SITES, _site_schema(), before)

    def failed(self, before: int | None = None) -> DataFrame:
        return self._log(FAILED, PL.failed_requests(self.spark.createDataFrame([], PAYLOADS)).schema, before)

    def waterdata(self) -> DataFrame:
        """The stored readings and the ones that the stream added."""
        return self.base_readings().unionByName(current_readings(self.offers()))

    def sitelocations(self) -> DataFrame:
        """The stored sites and the ones that the stream added."""
        return self.base_sites().unionByName(first_listed(self.listed_sites()))

    def compact(self) -> None:
        """Fold all committed batches into one folder for each log; later reads start from it."""
        committed = self.committed()
        if not committed or committed[-1] in self._numbers(self.compactions_dir):
            return
        folder = os.path.join(self.root, "compacted", str(committed[-1]))
        upto = committed[-1] + 1
        earliest_offers(self.offers(upto)).write.mode("overwrite").parquet(os.path.join(folder, OFFERS))
        first_listed(self.listed_sites(upto), with_arrival=True).write.mode("overwrite").parquet(os.path.join(folder, SITES))
        self.failed(upto).dropDuplicates(["request_id"]).write.mode("overwrite").parquet(os.path.join(folder, FAILED))
        fs, path = file_system(self.spark, os.path.join(self.compactions_dir, str(committed[-1])))
        fs.create(path, True).close()


def _union(parts: list[DataFrame], schema, spark: SparkSession) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _offer_schema():
    from pyspark.sql import types as T

    fields = {f.name: f for f in WATERDATA.fields}
    return T.StructType(
        [fields["site_code"], fields["date"], *[fields[m] for m in MEASURES],
         T.StructField("fetched_at", PAYLOADS["fetched_at"].dataType),
         T.StructField("request_id", PAYLOADS["request_id"].dataType), fields["id"]]
    )


def _site_schema():
    from pyspark.sql import types as T

    arrival = T.StructType([PAYLOADS["fetched_at"], PAYLOADS["request_id"], T.StructField("series_pos", T.IntegerType())])
    return T.StructType([*SITELOCATIONS.fields, T.StructField("first_seen", arrival)])


def earliest_offers(offers: DataFrame) -> DataFrame:
    """Per site-day the offer of the earliest fetch, with the id that its key was given."""
    order = F.struct("fetched_at", "request_id")
    merged = offers.groupBy("site_code", "date").agg(
        F.min_by(F.struct(*MEASURES), order).alias("_m"), F.min(order).alias("_o"), F.max("id").alias("id")
    )
    return merged.select("site_code", "date", *[F.col(f"_m.{m}").alias(m) for m in MEASURES], "_o.fetched_at", "_o.request_id", "id")


def current_readings(offers: DataFrame) -> DataFrame:
    """The upserted table: per site-day the earliest fetch's measures and the key's id."""
    return earliest_offers(offers).select("id", "site_code", "date", *MEASURES)


def first_listed(listed: DataFrame, with_arrival: bool = False) -> DataFrame:
    """Per site the listing that was fetched first, whichever batch it landed in."""
    columns = [f.name for f in SITELOCATIONS.fields if f.name != "site_code"]
    first = listed.groupBy("site_code").agg(F.min_by(F.struct(*columns), "first_seen").alias("_f"), F.min("first_seen").alias("first_seen"))
    named = first.select("site_code", *[F.col(f"_f.{c}").alias(c) for c in columns], "first_seen")
    return named if with_arrival else named.drop("first_seen")


def load_batch(store: StreamStore, batch: DataFrame, batch_id: int) -> None:
    """Writes one micro-batch's failures, offers and new sites, then commits the batch.

    Everything read from the log is limited to batches below ``batch_id``, so
    a replay of a batch that was cut off writes the same folders again. A batch
    that was committed is done.
    """
    if batch_id in store.committed():
        return
    batch = PL.parse_payloads(batch).persist()
    earlier = store.offers(before=batch_id)
    PL.failed_requests(batch).write.mode("overwrite").parquet(store.batch_dir(FAILED, batch_id))

    days = IN.daily_pivot(PL.readings(batch, "iv"), keep=("fetched_at",))
    # Several steps read these rows: keeping them spares each of them the explosion and pivot of every reading.
    offered = materialize(IN.offered_readings(days))
    base = store.base_readings()
    fresh = offered.join(IN.stored_keys_among(offered, base), ["site_code", "date"], "left_anti")

    # Per key of this batch already offered by an earlier batch, the earliest fetch so far.
    best = IN.rows_with_keys(earlier, fresh).groupBy("site_code", "date").agg(F.min(F.struct("fetched_at", "request_id")).alias("_best"))
    flagged = materialize(fresh.join(best, ["site_code", "date"], "left"))
    replacing = flagged.filter(
        F.col("_best").isNotNull() & (F.struct("fetched_at", "request_id") < F.col("_best"))
    ).withColumn("id", F.lit(None).cast("long"))
    new_keys = flagged.filter(F.col("_best").isNull())

    top = base.select("id").unionByName(earlier.select("id")).agg(
        F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("_top")
    )
    numbered = global_positions(new_keys, ["fetched_at", "request_id", "site_code", "date"], "_p")
    with_ids = numbered.crossJoin(F.broadcast(top)).withColumn("id", F.col("_top") + F.col("_p") + 1)
    rows = with_ids.select(*_OFFER_COLUMNS).unionByName(replacing.select(*_OFFER_COLUMNS))
    rows.write.mode("overwrite").parquet(store.batch_dir(OFFERS, batch_id))

    listed = PL.parse_sites(batch, with_arrival=True).join(store.base_sites(), "site_code", "left_anti")
    listed.select(*[f.name for f in _site_schema().fields]).write.mode("overwrite").parquet(store.batch_dir(SITES, batch_id))
    store.commit(batch_id)
    batch.unpersist()


def start_payload_stream(spark: SparkSession, landing_dir: str, store: StreamStore, checkpoint: str,
                         files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Starts the stream over payload files landing in ``landing_dir``.

    With ``available_now`` the stream processes what has landed and stops;
    otherwise it keeps running and picks up new files as they land.
    """
    source = (
        spark.readStream.schema(PAYLOADS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    writer = source.writeStream.foreachBatch(lambda df, bid: load_batch(store, df, bid)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_added_readings(store: StreamStore) -> DataFrame:
    """The rows the stream has added so far, one per site-day."""
    return current_readings(store.offers())


def stream_failed_requests(store: StreamStore) -> DataFrame:
    """The requests the stream has quarantined so far, with their reasons.

    A copy of a request may land in a later batch than the first; copies are
    equal rows, so one is kept per request.
    """
    return store.failed().dropDuplicates(["request_id"])


def stream_added_sites(store: StreamStore) -> DataFrame:
    """The sites the stream has added so far; sites stored before it started always win."""
    return first_listed(store.listed_sites())


def stream_clean_readings(store: StreamStore) -> DataFrame:
    """Stored and streamed days as one clean table, with the name, position and state of each site."""
    details = ["site_name", "latitude", "longitude", "state"]
    # A site that is stored twice gives its days once.
    sites = store.sitelocations().groupBy("site_code").agg(F.min(F.struct(*details)).alias("_s"))
    located = clean_dataset(store.waterdata()).join(sites, "site_code", "left")
    return located.select("site_code", "date", *MEASURES, *[F.col(f"_s.{c}").alias(c) for c in details])
