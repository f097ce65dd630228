"""Jobs of the model: model-ready tables, scaling, training, scoring and the saved bundle.

``training_dataset`` is the feature pipeline of record: modelling rows are
split (exact 15% of each earlier year for validation, 2024 for test), the
fitted statistics come from the train split only and are computed once, the
row windows run per split and site in one pass, and the imputed rows are
written per split with the ordered input names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugekit.functions.calendar import date_from_ordinal
from gaugekit.functions.numeric import error_metrics
from gaugekit.operators import audit as AU
from gaugekit.operators import bundle as BU
from gaugekit.operators import evaluate as EV
from gaugekit.operators import features as FE
from gaugekit.operators import fitted as FT
from gaugekit.operators import importance as IM
from gaugekit.operators import mlp as ML
from gaugekit.operators import scaling as SC
from gaugekit.operators import split as SP
from gaugekit.plans.cleaning import _frame
from gaugekit.plans.features import assemble_features as _assembled
from gaugekit.schemas import DERIVED_FEATURES, FEATURE_NAMES
from gaugekit.session import materialize, new_run_dir
from gaugekit.sources import writers

WIDTH = len(FEATURE_NAMES)
TRAIN_THROUGH, VALIDATION_YEAR, TEST_YEAR = 2022, 2023, 2024


def year_split(df: DataFrame) -> DataFrame:
    """The split by calendar year, from each row's date."""
    return SP.split_by_year(df, TRAIN_THROUGH, VALIDATION_YEAR, TEST_YEAR)


def fitted_scaler(assembled: DataFrame) -> SC.Scaler:
    return SC.fit_scaler(FT.training_rows(assembled, TRAIN_THROUGH), WIDTH)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    assembled = materialize(_assembled(spark, data_dir), {"features": WIDTH})
    return SC.standardize(assembled, fitted_scaler(assembled))


def clip_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.clip_scaled(standardize(spark, data_dir))


def scaled_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled = materialize(FT.training_rows(standardize(spark, data_dir)))
    return SC.scaled_profile(scaled, SC.clip_scaled(scaled))


def _train_network(spark: SparkSession, data_dir: str, config: ML.MLPConfig, clip: bool):
    assembled = materialize(_assembled(spark, data_dir), {"features": WIDTH})
    scaler = fitted_scaler(assembled)
    scaled = SC.standardize(assembled, scaler, keep=("label",))
    col = "features_scaled"
    if clip:
        scaled = scaled.withColumn("features_clipped", SC.clip_column("features_scaled"))
        col = "features_clipped"
    rows = year_split(scaled).select("site_code", "date", "split", F.col(col).alias("x"),
                                     F.col("label_scaled").alias("y"), "label")
    result = ML.train(rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "validation"), WIDTH,
                      config, features="x", label="y")
    return result, scaler, rows


def _test_predictions(result, scaler: SC.Scaler, rows: DataFrame, floor: bool) -> DataFrame:
    bundle = BU.ModelBundle(result.network, SC.Scaler([0.0] * WIDTH, [1.0] * WIDTH, scaler.target_mean,
                                                      scaler.target_std), FEATURE_NAMES, clip=None, floor=floor)
    test = rows.filter(F.col("split") == "test").select("site_code", "date", F.col("x").alias("features"), "label")
    return BU.score(bundle, test, FEATURE_NAMES)


def train_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base network on scaled inputs; test rows scored, not floored."""
    result, scaler, rows = _train_network(spark, data_dir, ML.BASE_CONFIG, clip=False)
    _write_history(spark, result, new_run_dir(spark, "train_mlp"))
    return _test_predictions(result, scaler, rows, floor=False)


def train_mlp_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final network on clipped scaled inputs; test rows scored and floored at zero."""
    result, scaler, rows = _train_network(spark, data_dir, ML.FINAL_CONFIG, clip=True)
    _write_history(spark, result, new_run_dir(spark, "train_mlp_regularized"))
    return _test_predictions(result, scaler, rows, floor=True)


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    result, _, _ = _train_network(spark, data_dir, ML.FINAL_CONFIG, clip=True)
    return _write_history(spark, result, new_run_dir(spark, "training_history"))


def fit_training_dataset(frame: DataFrame, windows_by_split: bool = True,
                         fitted_centroid: bool = False) -> tuple[DataFrame, FE.FeatureBuilderModel]:
    """Split, features with train-split statistics, imputation; one frame with a split column, and the statistics.

    By default the row windows run per split and site, and each split's
    distances are measured from its own centroid. ``windows_by_split=False``
    computes the windows per site over all splits, before the draw, so a
    validation row's lag looks back one reading; ``fitted_centroid=True``
    measures every split from the train split's centroid.
    """
    splits = SP.split_balanced(frame, test_year=TEST_YEAR)
    builder = FE.FeatureBuilder(partition_cols=("split", "site_code"), windows_by_group=windows_by_split,
                                fitted_centroid=fitted_centroid)
    model = builder.fit(splits.filter(F.col("split") == "train"))
    return FE.impute_features(model.transform(splits)), model


def build_training_dataset(frame: DataFrame, windows_by_split: bool = True,
                           fitted_centroid: bool = False) -> DataFrame:
    """The model-ready rows of ``fit_training_dataset``."""
    return fit_training_dataset(frame, windows_by_split, fitted_centroid)[0]


def windows_before_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-ready rows with row windows computed per site before the split is drawn."""
    return build_training_dataset(_frame(spark, data_dir), windows_by_split=False)


def fitted_centroid_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every split row's distance from the train split's row-weighted centroid.

    The default features measure each split from its own centroid, so one
    site's distance differs between splits; here all splits share the
    fitted one.
    """
    splits = SP.split_balanced(_frame(spark, data_dir), test_year=TEST_YEAR)
    train = splits.filter(F.col("split") == "train")
    stats = FT.fit_site_stats(train)
    positions = splits.select("site_code", "date", "split").join(
        stats.select("site_code", "site_latitude", "site_longitude"), "site_code", "left"
    )
    out = FT.with_centroid_distance(positions, FT.centroid(train, stats))
    return out.select("site_code", "date", "split", "centroid_latitude", "centroid_longitude",
                      "distance_from_centroid")


def _write_training_dataset(spark: SparkSession, data_dir: str) -> str:
    path = os.path.join(new_run_dir(spark, "training_dataset"), "features")
    rows, statistics = fit_training_dataset(_frame(spark, data_dir))
    writers.write_features(rows, path, statistics.profile)
    return path


def training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the model-ready tables per split and returns the rows as written."""
    return writers.read_features(spark, _write_training_dataset(spark, data_dir))


def write_features(spark: SparkSession, data_dir: str) -> DataFrame:
    path = os.path.join(new_run_dir(spark, "write_features"), "features")
    return writers.write_features(build_training_dataset(_frame(spark, data_dir)), path)


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return writers.read_features(spark, _write_training_dataset(spark, data_dir))


def _split_metrics(scored: DataFrame) -> DataFrame:
    return scored.groupBy("split").agg(*error_metrics("actual_discharge", "predicted_discharge"))


def _write_history(spark: SparkSession, result: ML.TrainingResult, out_dir: str) -> DataFrame:
    """Write what each epoch of a training run gave as a new version, and return it."""
    history = spark.createDataFrame([tuple(h[k] for k in ("epoch", "loss", "val_loss", "mae", "val_mae", "lr"))
                                     for h in result.history], ML.HISTORY_SCHEMA)
    history.coalesce(1).write.parquet(os.path.join(out_dir, "history", writers.new_version()))
    return history


def fit_discharge_model(features: DataFrame, out_dir: str, site_profile: DataFrame | None = None,
                        notes: dict | None = None) -> tuple[DataFrame, str]:
    """Trains the final model on read feature tables, saves bundle, predictions and history.

    The bundle keeps ``site_profile``, the statistics fitted for the features, so
    that it can estimate new days, and ``notes`` in its record. Returns per-split
    metrics and the bundle location.
    """
    spark = features.sparkSession
    assembled = FE.assemble_features(features, keep=("split",))
    scaler = SC.fit_scaler(assembled.filter(F.col("split") == "train"), WIDTH)
    scaled = SC.clip_scaled(SC.standardize(assembled, scaler, keep=("split", "label")), keep=("split", "label"))
    rows = scaled.select("site_code", "date", "split", F.col("features_clipped").alias("x"),
                         F.col("label_scaled").alias("y"), "label")
    result = ML.train(rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "validation"), WIDTH,
                      ML.FINAL_CONFIG, features="x", label="y")
    statistics = None if site_profile is None else FE.FeatureBuilderModel(site_profile, ["site_code"])
    bundle = BU.ModelBundle(result.network, scaler, FEATURE_NAMES, clip=SC.CLIP, floor=True, statistics=statistics)
    scored_parts = []
    for split in ("train", "validation", "test"):
        part = assembled.filter(F.col("split") == split)
        scored_parts.append(BU.score(bundle, part, FEATURE_NAMES).withColumn("split", F.lit(split)))
    scored = scored_parts[0].unionByName(scored_parts[1]).unionByName(scored_parts[2])
    scored = materialize(scored)
    metrics = _split_metrics(scored).collect()
    sizes = {r["split"]: r["n"] for r in metrics}
    bundle.record = {
        **(notes or {}),
        "split_sizes": sizes,
        "metrics": {r["split"]: {k: r[k] for k in ("mse", "rmse", "mae", "r2")} for r in metrics},
        "best_epoch": result.best_epoch,
        "epochs_run": len(result.history),
    }
    bundle_path = os.path.join(out_dir, "bundle")
    BU.save_bundle(spark, bundle, bundle_path)
    writers.write_predictions(EV.prediction_errors(scored.filter(F.col("split") == "test")),
                              os.path.join(out_dir, "predictions"))
    _write_history(spark, result, out_dir)
    return _split_metrics(scored).select("split", "n", "mse", "rmse", "mae", "r2"), bundle_path


def train_and_save(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str, str]:
    """Write the feature tables, audit them and train on them: metrics, feature and bundle locations."""
    path = _write_training_dataset(spark, data_dir)
    audit = _audit_written_features(spark, data_dir, path)
    notes = {"leakage_audit": [row.asDict() for row in audit.collect()]}
    features = writers.read_features(spark, path)
    metrics, bundle = fit_discharge_model(features, os.path.dirname(path), writers.read_site_profile(spark, path), notes)
    return metrics, path, bundle


def train_discharge_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-split metrics of the final model trained from the written feature tables."""
    return train_and_save(spark, data_dir)[0]


def _audit_written_features(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    train = SP.split_balanced(_frame(spark, data_dir), test_year=TEST_YEAR).filter(F.col("split") == "train")
    names = spark.createDataFrame([(name,) for name in writers.read_feature_names(spark, path)], "name string")
    return AU.leakage_audit(writers.read_features(spark, path), names, train)


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the written feature tables leak between splits; the result is kept beside them."""
    path = _write_training_dataset(spark, data_dir)
    kept = os.path.join(os.path.dirname(path), "leakage_audit")
    _audit_written_features(spark, data_dir, path).write.parquet(kept)
    return spark.read.parquet(kept)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the trained model's test error grows when each input is shuffled."""
    _, path, saved = train_and_save(spark, data_dir)
    test = writers.read_features(spark, path).filter(F.col("split") == "test")
    return IM.feature_importance(BU.load_bundle(spark, saved), FE.assemble_features(test))


def score_first_july_days(spark: SparkSession, features_path: str, bundle_path: str,
                          year: int = 2024, month: int = 7, days: int = 3) -> DataFrame:
    """Scores the test rows of the first ``days`` dates of a month with the saved bundle; best site."""
    bundle = BU.load_bundle(spark, bundle_path)
    names = writers.read_feature_names(spark, features_path)
    test = writers.read_features(spark, features_path, expected=names).filter(F.col("split") == "test")
    doy = F.col("derived")[DERIVED_FEATURES.index("day_of_year")].cast("int")
    yr = F.col("derived")[DERIVED_FEATURES.index("year")].cast("int")
    rebuilt = test.withColumn("date", date_from_ordinal(yr, doy))
    assembled = FE.assemble_features(rebuilt)
    in_month = assembled.filter((F.year("date") == year) & (F.month("date") == month))
    chosen = in_month.select("date").distinct().orderBy("date").limit(days)
    scored = BU.score(bundle, in_month.join(F.broadcast(chosen), "date"), names)
    selected = EV.first_days_of_month(scored, year, month, days)
    return EV.best_site(selected, days)


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains and saves the final model, then reloads the bundle and reports the best July site."""
    _, path, bundle_path = train_and_save(spark, data_dir)
    return score_first_july_days(spark, path, bundle_path)
