"""Evaluation metrics: a worked confusion matrix and Spark's own evaluator."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from pulseframe.operators import evaluation

# Confusion matrix of a full-size three-class run, by class index:
# (true class, predicted class) -> count.
FULL_RUN = {
    (0, 0): 135481, (1, 0): 10054, (2, 0): 3546,
    (0, 1): 10317, (1, 1): 140633, (2, 1): 0,
    (0, 2): 5488, (1, 2): 0, (2, 2): 145935,
}
# The four metrics that matrix gives: accuracy, class-0 precision and recall, weighted F1.
EXPECTED_ACCURACY = 0.9348660107120548
EXPECTED_PRECISION_0 = 0.9087744246416377
EXPECTED_RECALL_0 = 0.8955289980566609
EXPECTED_WEIGHTED_F1 = 0.9347111814071491


def pairs_frame(spark, counts):
    rows = [("r", f"c{t}", f"c{p}", n) for (t, p), n in counts.items() if n]
    return spark.createDataFrame(rows, "run_id string, category string, prediction string, n bigint")


def test_full_run_matrix_gives_its_metrics(spark):
    m = evaluation.summary_metrics(pairs_frame(spark, FULL_RUN)).collect()[0]
    assert m["first_class"] == "c0"
    assert m["evaluated"] == sum(FULL_RUN.values())
    assert m["accuracy"] == pytest.approx(EXPECTED_ACCURACY, abs=1e-12)
    assert m["precision_first"] == pytest.approx(EXPECTED_PRECISION_0, abs=1e-12)
    assert m["recall_first"] == pytest.approx(EXPECTED_RECALL_0, abs=1e-12)
    assert m["weighted_f1"] == pytest.approx(EXPECTED_WEIGHTED_F1, abs=1e-12)


def test_class_never_predicted_or_never_true_scores_zero(spark):
    rows = [("r", "a", "a", 0.9), ("r", "a", "b", 0.6), ("r", "b", "a", 0.7)]
    df = spark.createDataFrame(rows + [("r", "c", None, None), ("r", None, "d", 0.5)],
                               "run_id string, category string, prediction string, probability double")
    rows_by_class = {r["category"]: r for r in evaluation.precision_recall_by_class(df).collect()}
    assert set(rows_by_class) == {"a", "b"}
    df2 = spark.createDataFrame([("r", "a", "a", 0.9), ("r", "b", "c", 0.6)],
                                "run_id string, category string, prediction string, probability double")
    got = {r["category"]: r for r in evaluation.precision_recall_by_class(df2).collect()}
    assert got["b"]["precision"] == 0.0 and got["b"]["recall"] == 0.0 and got["b"]["f1"] == 0.0
    assert got["c"]["recall"] == 0.0 and got["c"]["support"] == 0


def test_confusion_matrix_has_every_cell_and_sums_to_rows(spark):
    df = spark.createDataFrame([("r", "a", "a", 0.9), ("r", "a", "a", 0.9), ("r", "b", "a", 0.7),
                                ("s", "x", "y", 0.5)],
                               "run_id string, category string, prediction string, probability double")
    cm = evaluation.confusion_matrix(df).collect()
    r = {(x["category"], x["prediction"]): x["n"] for x in cm if x["run_id"] == "r"}
    assert r == {("a", "a"): 1, ("a", "b"): 0, ("b", "a"): 1, ("b", "b"): 0}
    assert len([x for x in cm if x["run_id"] == "s"]) == 4


def test_metrics_agree_with_spark_evaluator(spark):
    import random
    rnd = random.Random(7)
    rows = [("r", f"k{i}", f"c{rnd.randrange(3)}", f"c{rnd.randrange(3)}", rnd.random()) for i in range(500)]
    df = spark.createDataFrame(rows, "run_id string, ts_number string, category string, prediction string, "
                                     "probability double")
    ours = evaluation.evaluate_predictions(df).collect()[0]
    idx = {r["category"]: float(i) for i, r in enumerate(
        evaluation.per_class_metrics(evaluation.pair_counts(df)).orderBy("support", ascending=False).collect())}
    first = ours["first_class"]
    order = sorted(idx, key=lambda c: (c != first, c))
    index = {c: float(i) for i, c in enumerate(order)}
    to_idx = spark.createDataFrame([(r[2], r[3]) for r in rows], "category string, prediction string")
    import pyspark.sql.functions as F
    mapping = F.create_map(*[x for c, i in index.items() for x in (F.lit(c), F.lit(i))])
    scored = to_idx.select(mapping[F.col("category")].alias("label"), mapping[F.col("prediction")].alias("prediction"))
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    assert ours["accuracy"] == pytest.approx(ev.evaluate(scored, {ev.metricName: "accuracy"}), abs=1e-12)
    assert ours["weighted_f1"] == pytest.approx(ev.evaluate(scored, {ev.metricName: "f1"}), abs=1e-12)
    assert ours["precision_first"] == pytest.approx(
        ev.evaluate(scored, {ev.metricName: "precisionByLabel", ev.metricLabel: 0.0}), abs=1e-12)
    assert ours["recall_first"] == pytest.approx(
        ev.evaluate(scored, {ev.metricName: "recallByLabel", ev.metricLabel: 0.0}), abs=1e-12)


def test_run_agreement_counts_series_with_one_row_per_run(spark):
    rows = [("baseline", "1", "a", "a", 0.9), ("retrained", "1", "a", "b", 0.8),
            ("baseline", "2", "a", "a", 0.9), ("baseline", "2", "a", "b", 0.9), ("retrained", "2", "a", "a", 0.8),
            ("baseline", "3", "a", None, None), ("retrained", "3", "a", "a", 0.8),
            ("baseline", "4", "a", "a", 0.9), ("baseline", "4", "a", "a", 0.9), ("retrained", "4", "a", "a", 0.7)]
    df = spark.createDataFrame(rows, "run_id string, ts_number string, category string, prediction string, "
                                     "probability double")
    got = {(r["prediction_a"], r["prediction_b"]): r["series"] for r in evaluation.run_agreement(df).collect()}
    assert got == {("a", "b"): 1, ("a", "a"): 1}
