"""gaugekit: river-gauge analytics on Spark.

Turns landed water-service payloads into daily per-site readings, profiles
and cleans them, derives calendar, lag, rolling, trend, climatology and site
features with statistics fitted on training rows only, trains a discharge
regression network data-parallel across Spark partitions, and reports its
errors by site, day and flow size.

Every operator is a function from DataFrames to a DataFrame; the jobs in
``gaugekit.plans`` wire them to tables stored under a data directory.
"""

__all__ = ["schemas", "session"]
