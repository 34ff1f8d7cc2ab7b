"""Keeping a trained classifier, and classifying newly delivered series with it."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.functions.columns import has_id, in_period, plausible_pulse, series_id
from pulseframe.functions.stats import describe
from pulseframe.operators import model
from pulseframe.operators.features import complete_feature_rows


def save_classifier(features: DataFrame, folder: str) -> None:
    """Fit the classifier on all feature rows and store it, with its class names, in a new folder.

    `features` is read several times, so it should be a stored table.
    """
    index = model.label_index(features)
    fitted = model.fit_logistic(model.feature_vectors(complete_feature_rows(features), index, skip_invalid=True))
    index.select("category", "class_index").write.parquet(f"{folder}/labels")
    fitted.write().save(f"{folder}/model")


def load_classifier(spark: SparkSession, folder: str) -> tuple[LogisticRegressionModel, list[str]]:
    """A stored classifier and its class names in index order."""
    labels = spark.read.parquet(f"{folder}/labels").orderBy("class_index").collect()  # one row per class
    return LogisticRegressionModel.load(f"{folder}/model"), [r["category"] for r in labels]


def landed_series_features(records: DataFrame) -> DataFrame:
    """The seven statistics and the number of readings (two or more) of each series in good landed records.

    Only records with an id, a day in the period and a plausible pulse count, and
    repeats within a file count once.  The recorded class is not read.  `records`
    should be stored, as Spark otherwise repeats the parsing of a field in every
    check of it.
    """
    valid = records.where(has_id() & in_period() & plausible_pulse())
    distinct = valid.select("file_name", series_id().alias("ts_number"), "datetime", "pulse").distinct()
    return describe(distinct, "ts_number", count_name="n").where("n >= 2")


def score_series(spark: SparkSession, features: DataFrame, folder: str) -> DataFrame:
    """Most probable class of every series under the classifier stored in a folder."""
    fitted, labels = load_classifier(spark, folder)
    scored = model.with_prediction(fitted, features.withColumn("features", model.feature_array()), labels)
    return scored.select("ts_number", "n", "mean", "prediction", "probability")
