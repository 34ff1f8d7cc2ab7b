"""Cross-validation of the classifier against given models and a majority guess.

All candidates are judged on the same held-out series.  The fold of a series
depends on its id alone, so repeated runs and later additions keep it.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.functions.columns import SPLIT_SEED, text_hash32
from pulseframe.operators import evaluation, model
from pulseframe.operators.features import complete_feature_rows
from pulseframe.storage import new_run_dir, write_and_reload

FOLDS = 5
LOGISTIC, MAJORITY = "logistic", "majority"


def series_fold(ts_number: str = "ts_number", folds: int = FOLDS, seed: int = SPLIT_SEED) -> Column:
    """The fold of a series: a seeded hash of its id."""
    return (text_hash32(F.concat(F.lit(f"{seed}:"), F.col(ts_number))) % folds).cast("int")


def _refitted(features: DataFrame, fold: int, labels: list[str]) -> DataFrame:
    """Predictions for one fold by the model fitted on all others."""
    index = features.sparkSession.createDataFrame([(c, float(i)) for i, c in enumerate(labels)], "category string, class_index double")
    fitted = model.fit_logistic(model.feature_vectors(features.where(F.col("fold") != fold), index))
    held_out = features.where(F.col("fold") == fold).withColumn("features", model.feature_array())
    return model.with_prediction(fitted, held_out, labels)


def benchmark_models(spark: SparkSession, features: DataFrame, coefficients: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Accuracy and weighted F1 of every candidate in every fold that has series.

    Candidates are the given models by their ids; `logistic`, refitted on the other
    folds each time; and `majority`, the most frequent class of the other folds,
    ties to the alphabetically first.  If only one fold has series, there is nothing
    to learn from, and only the given models are judged.
    """
    base = new_run_dir(spark, "benchmark_models")
    rows = write_and_reload(complete_feature_rows(features).withColumn("fold", series_fold(folds=folds)), f"{base}/features")
    # One row per fold and class.
    sizes = {(r["fold"], r["category"]): r["n"] for r in rows.groupBy("fold", "category").agg(F.count("*").alias("n")).collect()}
    run = F.struct(F.lit("").alias("candidate"), F.col("fold"))
    scored = model.predict_with_coefficients(rows, coefficients).withColumn("fold", series_fold(folds=folds))
    judged = [scored.select(run.withField("candidate", F.col("model_id")).alias("run"), "category", "prediction")]
    for fold in sorted({f for f, _ in sizes}):
        others = Counter()
        for (f, category), n in sizes.items():
            others[category] += n * (f != fold)
        labels = sorted((c for c in others if others[c]), key=lambda c: (-others[c], c))
        if not labels:
            continue
        guess = rows.where(F.col("fold") == fold).withColumn("prediction", F.lit(labels[0]))
        # With a single class to learn from, the fitted model is that guess.
        refitted = _refitted(rows, fold, labels) if len(labels) > 1 else guess
        judged += [part.select(run.withField("candidate", F.lit(name)).alias("run"), "category", "prediction")
                   for name, part in ((LOGISTIC, refitted), (MAJORITY, guess))]
    pairs = evaluation.pair_counts(reduce(DataFrame.union, judged), run="run", dedupe=False)
    return (evaluation.summary_metrics(pairs, run="run")
            .select("run.candidate", "run.fold", "evaluated", "accuracy", "weighted_f1"))
