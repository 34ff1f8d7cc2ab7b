"""The classification job: features, label index, keyed split, fit, predict, evaluate.

Steps, each a Spark job over the whole table:

1. Clean feature rows (one per trimmed series and canonical class), written
   to storage so every later step starts from stored data.
2. The label index is learnt on all feature rows, before the split.
3. Feature rows with all seven statistics present are the classifier's rows.
4. A seeded hash of the series id sends about 70% of series to training.
5. MLlib fits an unregularised multinomial logistic regression on the
   training rows (persisted by MLlib, since the optimiser passes over them
   many times).
6. Test rows get the most probable class and its probability.
7. The confusion matrix (predictions in rows) and the four reported
   metrics are derived from one table of pair counts.

The model and its label list are saved together next to the outputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.functions.columns import SPLIT_SEED, in_train_split
from pulseframe.operators import evaluation, model
from pulseframe.operators.features import clean_series_features, complete_feature_rows
from pulseframe.storage import new_run_dir, write_and_reload


@dataclass
class ClassificationRun:
    """Everything one classification run produced."""

    features: DataFrame
    labels: list[str]
    model: LogisticRegressionModel
    predictions: DataFrame
    confusion: DataFrame
    named_confusion: DataFrame
    metrics: DataFrame
    output_dir: str


def classify_observations(spark: SparkSession, observations: DataFrame, output_dir: str | None = None,
                          seed: int = SPLIT_SEED, max_iter: int = 100, tol: float = 1e-6,
                          features: DataFrame | None = None) -> ClassificationRun:
    """Run the whole classification job over an observation table.

    `observations` has datetime, pulse, category, ts_number, block and
    loaded_at; already computed clean feature rows may be passed instead.
    """
    out = output_dir or new_run_dir(spark, "classify_series")
    if features is None:
        features = clean_series_features(observations)
    features = write_and_reload(features, f"{out}/features")
    usable = complete_feature_rows(features)
    # The class dictionary counts every feature row, before the split.
    index = model.label_index(features)
    # One row per class: the label list is collected with the model.
    index_rows = index.orderBy("class_index").collect()
    labels = [r["category"] for r in index_rows]
    spark.createDataFrame([(r["category"], float(r["class_index"])) for r in index_rows],
                          "category string, class_index double").write.parquet(f"{out}/labels")

    vectors = model.feature_vectors(usable, index, skip_invalid=True)
    train_side = F.coalesce(in_train_split("ts_number", seed), F.lit(False))
    fitted = model.fit_logistic(vectors.filter(train_side), max_iter=max_iter, tol=tol)
    fitted.write().save(f"{out}/model")

    test = vectors.filter(~train_side)
    predictions = write_and_reload(model.predict_classes(fitted, test, labels), f"{out}/predictions")
    scored = predictions.withColumn("run_id", F.lit("test"))
    pairs = write_and_reload(evaluation.pair_counts(scored, dedupe=False), f"{out}/pair-counts")
    confusion = evaluation.confusion_matrix(scored)
    # The run's report is stored beside the model.
    named = write_and_reload(evaluation.named_confusion_table(scored, classes=tuple(labels)), f"{out}/confusion")
    metrics = write_and_reload(evaluation.summary_metrics(pairs, first_class=labels[0]), f"{out}/metrics")
    return ClassificationRun(features, labels, fitted, predictions, confusion, named, metrics, out)


def fitted_coefficients(spark: SparkSession, observations: DataFrame, seed: int = SPLIT_SEED,
                        max_iter: int = 100, model_id: str = "fitted") -> DataFrame:
    """Fit the classifier on the training series and return its coefficient table."""
    out = new_run_dir(spark, "fit_logistic_model")
    features = write_and_reload(clean_series_features(observations), f"{out}/features")
    usable = complete_feature_rows(features)
    index = model.label_index(features)
    labels = [r["category"] for r in index.orderBy("class_index").collect()]
    vectors = model.feature_vectors(usable, index, skip_invalid=True)
    train = vectors.filter(F.coalesce(in_train_split("ts_number", seed), F.lit(False)))
    fitted = model.fit_logistic(train, max_iter=max_iter)
    return write_and_reload(model.coefficient_table(spark, fitted, labels, model_id), f"{out}/coefficients")
