"""Days that no load has brought yet, as date ranges for the next collection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def missing_ranges(known: DataFrame, sites: DataFrame) -> DataFrame:
    """Each site's runs of days without a row in ``known``: first and last day, and their number.

    A site is examined from its first known day to the last known day of all sites;
    a site of ``sites`` without known days, over the whole time known. A site has
    at most one row a day here, so its sort is bounded by the calendar.
    """
    days = known.select("site_code", "date").distinct()
    span = days.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    following = F.lead("date").over(Window.partitionBy("site_code").orderBy("date"))
    after = days.withColumn("following", following).crossJoin(F.broadcast(span)).select(
        "site_code", F.date_add("date", 1).alias("start_date"),
        F.coalesce(F.date_sub("following", 1), F.col("last")).alias("end_date"),
    )
    unseen = sites.select("site_code").distinct().join(days, "site_code", "left_anti").crossJoin(F.broadcast(span)).select(
        "site_code", F.col("first").alias("start_date"), F.col("last").alias("end_date")
    )
    runs = after.unionByName(unseen).filter("start_date <= end_date")
    return runs.withColumn("days", (F.datediff("end_date", "start_date") + 1).cast("long"))


def with_failed_requests(ranges: DataFrame, failed: DataFrame) -> DataFrame:
    """``ranges`` with ``failed``, the number of failed requests whose window meets the range.

    ``failed`` has one row for each request, with ``site_code``, ``start_date`` and
    ``end_date``. A window meets a range unless it starts after the range or ends
    before it, so two running totals by day give the number, and requests are never
    paired with ranges.
    """
    def event(day: Column, starts: int, ends: int) -> Column:
        return F.struct(day.alias("day"), F.lit(starts).alias("starts"), F.lit(ends).alias("ends"))

    opened, closed = event(F.col("start_date"), 1, 0), event(F.date_add("end_date", 1), 0, 1)
    windows = failed.filter("start_date <= end_date").select("site_code", F.inline(F.array(opened, closed)))
    borders = ranges.select("site_code", F.inline(F.array(event(F.col("start_date"), 0, 0), event(F.col("end_date"), 0, 0))))
    days = windows.unionByName(borders).groupBy("site_code", "day").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    so_far = Window.partitionBy("site_code").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = days.select("site_code", "day", F.sum("starts").over(so_far).alias("started"), F.sum("ends").over(so_far).alias("ended"))
    started = totals.select("site_code", F.col("day").alias("end_date"), "started")
    ended = totals.select("site_code", F.col("day").alias("start_date"), "ended")
    counted = ranges.join(started, ["site_code", "end_date"]).join(ended, ["site_code", "start_date"])
    return counted.select("site_code", "start_date", "end_date", "days", (F.col("started") - F.col("ended")).cast("long").alias("failed"))
