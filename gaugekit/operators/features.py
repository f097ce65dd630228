"""The 56 derived model inputs, their imputation, profile and assembly.

``FeatureBuilder`` is a ``pyspark.ml`` Estimator: ``fit`` computes the
climatology, site statistics and seasonality from training rows once, as
one per-site profile, and the fitted ``FeatureBuilderModel`` adds the derived
inputs to any frame (train, validation or test) with those statistics. The
frame is shuffled once, by site: the row windows and the profile join share
that partitioning. Row windows always run
over the frame being transformed, per site in date order; passing
``partition_cols=("split", "site_code")`` runs them per split and site in
one pass, with the centroid taken per split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugekit.functions.calendar import calendar_columns, cyclical_columns
from gaugekit.operators import fitted as FT
from gaugekit.operators import windows as WN
from gaugekit.schemas import DERIVED_FEATURES, FEATURE_NAMES, MODELLING_COLUMNS, SITE_STATS
from gaugekit.session import materialize

LAG_1 = DERIVED_FEATURES.index("gage_height_lag_1")
LAG_7 = DERIVED_FEATURES.index("gage_height_lag_7")

# Metadata of an assembled ``features`` column: the names of its values, in order.
FEATURE_NAMES_KEY = "feature_names"


class FeatureBuilder(Estimator):
    """Fits the per-site and per-day-of-year statistics on training rows.

    Two options change what a row's inputs look at. ``windows_by_group``
    (default on) runs the row windows per group and site, so after a split a
    validation row's lag looks back to the previous validation reading; off,
    the windows run per site over all groups, as if computed before the
    split. ``fitted_centroid`` (default off) measures the distance from the
    training rows' centroid instead of the centroid of each transformed
    group, so a site's distance is the same in every split.
    """

    def __init__(self, partition_cols: Sequence[str] = ("site_code",), windows_by_group: bool = True,
                 fitted_centroid: bool = False):
        super().__init__()
        self.partition_cols = list(partition_cols)
        self.windows_by_group = windows_by_group
        self.fitted_centroid = fitted_centroid

    def _fit(self, train: DataFrame) -> "FeatureBuilderModel":
        rows = train.select(*MODELLING_COLUMNS)
        site_stats = FT.fit_site_stats(rows).join(FT.fit_seasonality(rows), "site_code", "left")
        profile = materialize(FT.site_profile(site_stats, FT.fit_climatology(rows)))
        center = None
        if self.fitted_centroid:
            # one row of two numbers: the row-weighted mean training position
            center = FT.centroid(rows, profile).first()
            center = (center["centroid_latitude"], center["centroid_longitude"])
        return FeatureBuilderModel(profile, self.partition_cols, self.windows_by_group, center)


class FeatureBuilderModel(Model):
    """Adds the derived inputs to a frame using fitted statistics."""

    def __init__(self, profile: DataFrame, partition_cols: Sequence[str], windows_by_group: bool = True,
                 fitted_center: tuple[float | None, float | None] | None = None):
        super().__init__()
        self.profile = profile
        self.partition_cols = list(partition_cols)
        self.windows_by_group = windows_by_group
        self.fitted_center = fitted_center

    def centered_on(self, frame: DataFrame) -> "FeatureBuilderModel":
        """The same statistics, with every distance measured from the centroid of ``frame``."""
        center = FT.centroid(frame, self.profile).first()
        return FeatureBuilderModel(self.profile, self.partition_cols, self.windows_by_group, (center[0], center[1]))

    def _centered(self, joined: DataFrame, base: DataFrame, groups: list[str]) -> DataFrame:
        if self.fitted_center is not None:
            lat, lon = self.fitted_center
            return joined.withColumns(
                {
                    "centroid_latitude": F.lit(lat).cast("double"),
                    "centroid_longitude": F.lit(lon).cast("double"),
                }
            )
        center = FT.centroid(base, self.profile, groups)
        if groups:
            return joined.join(F.broadcast(center), groups, "left")
        return joined.crossJoin(F.broadcast(center))

    def _transform(self, df: DataFrame) -> DataFrame:
        groups = [c for c in self.partition_cols if c != "site_code"]
        by = self.partition_cols if self.windows_by_group else ["site_code"]
        keep = [*MODELLING_COLUMNS, *groups]
        base = df.select(*keep)

        # Windows per (group, site) are satisfied by a partitioning on site
        # alone, which the profile join by site then reuses.
        positioned = WN.with_position(base.repartition("site_code") if groups else base, by)
        windowed = positioned.withColumns(
            {
                **WN.lag_columns(by),
                **WN.rolling_columns(by),
                **WN.delta_columns(by),
                **WN.trend_columns(by),
                **WN.temperature_columns(by),
            }
        ).drop(WN.POSITION)
        # The date gives these, so they are added once the rows have moved.
        windowed = windowed.withColumns(calendar_columns())
        windowed = windowed.withColumns(cyclical_columns(F.col("day_of_year"), F.col("month")))

        profile = self.profile.select("site_code", *SITE_STATS, "site_gage_height_seasonality", FT.CLIMATOLOGY_MAP)
        joined = FT.climatology_from_profile(windowed.join(profile, "site_code", "left")).withColumns(
            FT.geo_columns()
        )
        located = self._centered(joined, base, groups).withColumn(
            "distance_from_centroid",
            F.sqrt(
                F.pow(F.col("site_latitude") - F.col("centroid_latitude"), 2)
                + F.pow(F.col("site_longitude") - F.col("centroid_longitude"), 2)
            ),
        ).withColumn("encoded_site_code", F.col("site_gage_height_mean"))
        derived = F.array(*[F.col(n).cast("double") for n in DERIVED_FEATURES]).alias("derived")
        return located.select(*keep, derived)


def create_features(df: DataFrame, train: DataFrame | None = None,
                    partition_cols: Sequence[str] = ("site_code",)) -> DataFrame:
    """The 10 modelling columns plus ``derived``, the 56 inputs in model order.

    Statistics come from ``train``, or from ``df`` itself when none is given.
    No row is dropped and no NULL is filled.
    """
    model = FeatureBuilder(partition_cols).fit(df if train is None else train)
    return model.transform(df)


def _model_input(i: int) -> F.Column:
    """Model input ``i`` of a featured row: the two raw columns, then ``derived``."""
    if i < 2:
        return F.col(FEATURE_NAMES[i])
    return F.col("derived")[i - 2]


def impute_features(featured: DataFrame) -> DataFrame:
    """Drop rows lacking lag 1 or lag 7, then fill every missing model input with 0.

    Non-input columns keep their NULLs; ``derived`` keeps its length and order.
    """
    kept = featured.filter(F.col("derived")[LAG_1].isNotNull() & F.col("derived")[LAG_7].isNotNull())
    return kept.withColumns(
        {
            "gage_height": F.coalesce(F.col("gage_height"), F.lit(0.0)),
            "stream_elevation": F.coalesce(F.col("stream_elevation"), F.lit(0.0)),
            "derived": F.transform("derived", lambda x: F.coalesce(x, F.lit(0.0))),
        }
    )


def feature_null_profile(featured: DataFrame, top: int = 15) -> DataFrame:
    """The ``top`` inputs most often NULL before imputation, and the rows imputation drops.

    One aggregate over the frame counts every input's NULLs; the 58 counts are
    then unpivoted into rows.
    """
    dropped = F.col("derived")[LAG_1].isNull() | F.col("derived")[LAG_7].isNull()
    counts = featured.agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(dropped).alias("rows_dropped"),
        *[F.count_if(_model_input(i).isNull()).alias(name) for i, name in enumerate(FEATURE_NAMES)],
    )
    long = counts.unpivot(["rows_total", "rows_dropped"], FEATURE_NAMES, "feature", "null_count")
    return (
        long.filter(F.col("null_count") > 0)
        .select(
            "feature",
            "null_count",
            (F.col("null_count") * F.lit(100.0) / F.col("rows_total")).alias("null_pct"),
            "rows_total",
            "rows_dropped",
            (F.col("rows_dropped") * F.lit(100.0) / F.col("rows_total")).alias("pct_dropped"),
        )
        .orderBy(F.desc("null_count"), F.asc("feature"))
        .limit(top)
    )


def assemble_features(imputed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``features``: the 58 inputs in model order, with their names as metadata; ``label``: discharge."""
    features = F.concat(F.array(F.col("gage_height"), F.col("stream_elevation")), F.col("derived"))
    named = features.alias("features", metadata={FEATURE_NAMES_KEY: FEATURE_NAMES})
    return imputed.select("site_code", "date", *keep, named, F.col("discharge").alias("label"))
