"""Evaluation of class predictions.

Input is a prediction table with a run column, the true class and the
predicted class.  Every metric is derived from one table of pair counts
per run (the confusion matrix), so the predictions are scanned and
shuffled once however many metrics are asked for.  Classes are compared
exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.functions.columns import CLASSES, series_id
from pulseframe.operators.features import clean_series_features


def usable_predictions(predictions: DataFrame, label: str = "category",
                       prediction: str = "prediction") -> DataFrame:
    """Rows with both classes present, identical rows once."""
    return (predictions.filter(F.col(label).isNotNull() & F.col(prediction).isNotNull())
            .distinct())


def pair_counts(predictions: DataFrame, run: str = "run_id", label: str = "category",
                prediction: str = "prediction", dedupe: bool = True) -> DataFrame:
    """Rows per (run, true class, predicted class) that occur, over usable predictions.

    With ``dedupe`` identical rows count once; scores made by this library
    are unique per row already and can skip that shuffle.
    """
    rows = (usable_predictions(predictions, label, prediction) if dedupe
            else predictions.filter(F.col(label).isNotNull() & F.col(prediction).isNotNull()))
    return rows.groupBy(run, label, prediction).agg(F.count(F.lit(1)).alias("n"))


def _run_classes(pairs: DataFrame, run: str, label: str, prediction: str) -> DataFrame:
    """The classes of each run: every value seen as true or predicted class."""
    seen = (pairs.select(run, F.col(label).alias("cls"))
            .unionByName(pairs.select(run, F.col(prediction).alias("cls"))))
    return seen.distinct()


def confusion_matrix(predictions: DataFrame, run: str = "run_id", label: str = "category",
                     prediction: str = "prediction") -> DataFrame:
    """Count of every (true, predicted) combination of each run's classes, zeros included.

    The grid per run has k x k cells for k classes; it is built from the
    per-run class list, which is as long as the number of classes, not
    the number of rows.
    """
    pairs = pair_counts(predictions, run, label, prediction)
    classes = (_run_classes(pairs, run, label, prediction)
               .groupBy(run).agg(F.array_sort(F.collect_list("cls")).alias("classes")))
    grid = (classes.select(run, F.explode("classes").alias(label), "classes")
            .select(run, label, F.explode("classes").alias(prediction)))
    return (grid.join(pairs, [run, label, prediction], "left")
            .select(run, label, prediction, F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def named_confusion_table(predictions: DataFrame, classes: tuple[str, ...] = CLASSES,
                          run: str = "run_id", label: str = "category",
                          prediction: str = "prediction") -> DataFrame:
    """Confusion matrix laid out for reports: predicted classes in rows, true classes as columns.

    One row per run and predicted class of `classes`, including classes
    never predicted; pairs outside `classes` are not counted.
    """
    pairs = pair_counts(predictions, run, label, prediction).filter(
        F.col(label).isin(*classes) & F.col(prediction).isin(*classes))
    wide = pairs.groupBy(run, prediction).pivot(label, list(classes)).agg(F.sum("n"))
    runs = (usable_predictions(predictions, label, prediction).select(run).distinct()
            .select(run, F.explode(F.array(*[F.lit(c) for c in classes])).alias(prediction)))
    out = runs.join(wide, [run, prediction], "left")
    return out.select(run, prediction,
                      *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("bigint").alias(c) for c in classes])


def per_class_metrics(pairs: DataFrame, run: str = "run_id", label: str = "category",
                      prediction: str = "prediction") -> DataFrame:
    """Support, predicted, correct, precision, recall and F1 per run and class from pair counts.

    Each pair count contributes to its true class (support, correct) and to
    its predicted class (predicted); one aggregation adds them up, so every
    class seen on either side gets a row.
    """
    n = F.col("n").cast("bigint")
    zero = F.lit(0).cast("bigint")
    as_true = F.struct(F.col(label).alias("cls"), n.alias("support"), zero.alias("predicted"),
                       F.when(F.col(label) == F.col(prediction), n).otherwise(zero).alias("correct"))
    as_pred = F.struct(F.col(prediction).alias("cls"), zero.alias("support"), n.alias("predicted"),
                       zero.alias("correct"))
    parts = pairs.select(run, F.explode(F.array(as_true, as_pred)).alias("e")).select(run, "e.*")
    m = parts.groupBy(run, F.col("cls").alias(label)).agg(
        F.sum("support").cast("bigint").alias("support"),
        F.sum("predicted").cast("bigint").alias("predicted"),
        F.sum("correct").cast("bigint").alias("correct"))
    precision = F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).otherwise(F.lit(0.0))
    recall = F.when(F.col("support") > 0, F.col("correct") / F.col("support")).otherwise(F.lit(0.0))
    m = m.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
                ).otherwise(F.lit(0.0))
    return m.withColumn("f1", f1)


def precision_recall_by_class(predictions: DataFrame, run: str = "run_id", label: str = "category",
                              prediction: str = "prediction") -> DataFrame:
    """Per run and class: support, predicted, correct, precision, recall and F1."""
    return per_class_metrics(pair_counts(predictions, run, label, prediction), run, label, prediction)


def summary_metrics(pairs: DataFrame, run: str = "run_id", label: str = "category",
                    prediction: str = "prediction", first_class: str | None = None) -> DataFrame:
    """Per run: evaluated rows, class 0, accuracy, class-0 precision and recall, weighted F1.

    Class 0 is `first_class` when given (the class a label index numbered
    0), else the class with the most true rows, ties to the alphabetically
    first, as a frequency-ordered label index numbers classes.  Weighted F1
    averages per-class F1 with the true-class share as weight.  One
    aggregation per run over the per-class rows.
    """
    m = per_class_metrics(pairs, run, label, prediction)
    picked = F.struct(label, "precision", "recall")
    if first_class is None:
        first = F.min_by(F.when(F.col("support") > 0, picked),
                         F.struct(F.col("support") <= 0, -F.col("support"), F.col(label)))
    else:
        first = F.max(F.when(F.col(label) == first_class, picked))
    out = m.groupBy(run).agg(
        F.sum("support").alias("evaluated"),
        F.sum("correct").alias("_correct"),
        F.sum(F.col("support") * F.col("f1")).alias("_wf1"),
        first.alias("first"))
    zero = F.lit(0.0)
    return out.select(
        run, F.col("evaluated").cast("bigint").alias("evaluated"),
        (F.col("first").getField(label) if first_class is None else F.lit(first_class)).alias("first_class"),
        (F.col("_correct") / F.col("evaluated")).alias("accuracy"),
        F.coalesce(F.col("first").getField("precision"), zero).alias("precision_first"),
        F.coalesce(F.col("first").getField("recall"), zero).alias("recall_first"),
        (F.col("_wf1") / F.col("evaluated")).alias("weighted_f1"))


def evaluate_predictions(predictions: DataFrame, run: str = "run_id", label: str = "category",
                         prediction: str = "prediction") -> DataFrame:
    """The four reported metrics per run: accuracy, class-0 precision and recall, weighted F1."""
    return summary_metrics(pair_counts(predictions, run, label, prediction), run, label, prediction)


def run_agreement(predictions: DataFrame, run_a: str = "baseline", run_b: str = "retrained",
                  run: str = "run_id", key: str = "ts_number", prediction: str = "prediction") -> DataFrame:
    """How two runs' predicted classes cross, over series with exactly one usable row in each."""
    rows = predictions.filter(F.col(run).isin(run_a, run_b)).distinct()
    single = (rows.groupBy(run, key).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first(prediction, ignorenulls=True).alias(prediction))
        .filter((F.col("_rows") == 1) & F.col(prediction).isNotNull()))
    a = single.filter(F.col(run) == run_a).select(key, F.col(prediction).alias("prediction_a"))
    b = single.filter(F.col(run) == run_b).select(key, F.col(prediction).alias("prediction_b"))
    return (a.join(b, key).groupBy("prediction_a", "prediction_b")
            .agg(F.count(F.lit(1)).alias("series")))


def misclassified_series(predictions: DataFrame, readings: DataFrame) -> DataFrame:
    """Wrong predictions with the clean statistics of the series and its true class.

    Readings of other series leave before cleaning, which works series by series.
    """
    wrong = (usable_predictions(predictions)
             .filter(F.col("category") != F.col("prediction"))
             .withColumn("ts_number", F.trim("ts_number")))
    asked = readings.join(wrong.select(F.col("ts_number").alias("_asked")),
                          series_id("ts_number") == F.col("_asked"), "left_semi")
    feats = clean_series_features(asked).select("ts_number", "category", "n", "mean", "median")
    return (wrong.join(feats, ["ts_number", "category"])
            .select("run_id", "ts_number", "category", "prediction", "probability", "n", "mean", "median"))


# SQL of the same operators over a view named `predictions` (and
# `readings` for misclassified_series), for cross-checking them on
# another engine.

_USABLE = """
WITH u AS (SELECT DISTINCT * FROM predictions WHERE category IS NOT NULL AND prediction IS NOT NULL)
, cls AS (SELECT run_id, category AS cls FROM u UNION SELECT run_id, prediction FROM u)
"""

_PER_CLASS = _USABLE + """
, sup AS (SELECT run_id, category AS cls, count(*) AS support,
                 count(*) FILTER (WHERE prediction = category) AS correct
          FROM u GROUP BY run_id, category)
, pred AS (SELECT run_id, prediction AS cls, count(*) AS predicted FROM u GROUP BY run_id, prediction)
, m AS (
  SELECT cls.run_id, cls.cls, coalesce(support, 0) AS support, coalesce(predicted, 0) AS predicted,
         coalesce(correct, 0) AS correct
  FROM cls LEFT JOIN sup ON sup.run_id = cls.run_id AND sup.cls = cls.cls
           LEFT JOIN pred ON pred.run_id = cls.run_id AND pred.cls = cls.cls
)
, pr AS (
  SELECT *, CASE WHEN predicted > 0 THEN correct / predicted ELSE 0 END AS precision,
            CASE WHEN support > 0 THEN correct / support ELSE 0 END AS recall
  FROM m
)
, f AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
  FROM pr
)
"""

PRECISION_RECALL_BY_CLASS_SQL = _PER_CLASS + """
SELECT run_id, cls AS category, CAST(support AS BIGINT) AS support, CAST(predicted AS BIGINT) AS predicted,
       CAST(correct AS BIGINT) AS correct, precision, recall, f1
FROM f
"""

EVALUATE_PREDICTIONS_SQL = _PER_CLASS + """
, first AS (
  SELECT run_id, cls, precision, recall,
         row_number() OVER (PARTITION BY run_id ORDER BY support DESC, cls) AS rk
  FROM f WHERE support > 0
)
SELECT f.run_id, CAST(sum(support) AS BIGINT) AS evaluated, any_value(first.cls) AS first_class,
       sum(correct) / sum(support) AS accuracy,
       any_value(first.precision) AS precision_first, any_value(first.recall) AS recall_first,
       sum(support * f1) / sum(support) AS weighted_f1
FROM f LEFT JOIN first ON first.run_id = f.run_id AND first.rk = 1
GROUP BY f.run_id
"""

CONFUSION_MATRIX_SQL = _USABLE + """
, n AS (SELECT run_id, category, prediction, count(*) AS n FROM u GROUP BY run_id, category, prediction)
SELECT a.run_id, a.cls AS category, b.cls AS prediction, CAST(coalesce(n.n, 0) AS BIGINT) AS n
FROM cls a JOIN cls b ON a.run_id = b.run_id
LEFT JOIN n ON n.run_id = a.run_id AND n.category = a.cls AND n.prediction = b.cls
"""

NAMED_CONFUSION_TABLE_SQL = """
WITH u AS (SELECT DISTINCT * FROM predictions WHERE category IS NOT NULL AND prediction IS NOT NULL)
, runs AS (SELECT DISTINCT run_id FROM u)
, p AS (SELECT unnest(['pro_athlete', 'athlete', 'non_athlete']) AS prediction)
, n AS (
  SELECT run_id, prediction,
         count(*) FILTER (WHERE category = 'pro_athlete') AS pro_athlete,
         count(*) FILTER (WHERE category = 'athlete') AS athlete,
         count(*) FILTER (WHERE category = 'non_athlete') AS non_athlete
  FROM u GROUP BY run_id, prediction
)
SELECT runs.run_id, p.prediction, CAST(coalesce(n.pro_athlete, 0) AS BIGINT) AS pro_athlete,
       CAST(coalesce(n.athlete, 0) AS BIGINT) AS athlete, CAST(coalesce(n.non_athlete, 0) AS BIGINT) AS non_athlete
FROM runs CROSS JOIN p LEFT JOIN n ON n.run_id = runs.run_id AND n.prediction = p.prediction
"""

RUN_AGREEMENT_SQL = """
WITH d AS (SELECT DISTINCT * FROM predictions WHERE run_id IN ('baseline', 'retrained'))
, s AS (
  SELECT run_id, ts_number, max(prediction) AS prediction FROM d
  GROUP BY run_id, ts_number HAVING count(*) = 1 AND max(prediction) IS NOT NULL
)
SELECT a.prediction AS prediction_a, b.prediction AS prediction_b, count(*) AS series
FROM s a JOIN s b ON a.ts_number = b.ts_number AND a.run_id = 'baseline' AND b.run_id = 'retrained'
GROUP BY a.prediction, b.prediction
"""

MISCLASSIFIED_SERIES_SQL = """
WITH clean AS (
  SELECT DISTINCT datetime, pulse, lower(trim(category)) AS category, trim(ts_number) AS ts_number,
         block, loaded_at
  FROM readings
  WHERE trim(ts_number) <> ''
    AND datetime BETWEEN DATE '2021-01-01' AND DATE '2021-03-31'
    AND pulse BETWEEN 20 AND 250 AND NOT isnan(pulse)
    AND lower(trim(category)) IN ('pro_athlete', 'athlete', 'non_athlete')
), f AS (
  SELECT ts_number, category, count(*) AS n, avg(pulse) AS mean, quantile_cont(pulse, 0.5) AS median
  FROM clean GROUP BY ts_number, category
), w AS (
  SELECT DISTINCT * FROM predictions
  WHERE category IS NOT NULL AND prediction IS NOT NULL AND category <> prediction
)
SELECT w.run_id, trim(w.ts_number) AS ts_number, w.category, w.prediction, w.probability, f.n, f.mean, f.median
FROM w JOIN f ON trim(w.ts_number) = f.ts_number AND w.category = f.category
"""


def accuracy_by_block(predictions: DataFrame, run: str = "run_id") -> DataFrame:
    """Per run and block (the first number of the series id): evaluated rows and accuracy.

    A delivery whose series are predicted much worse than others points at
    a bad block: shifted units, swapped labels or a broken sensor batch.
    Rows whose id has no block number are grouped under a null block.
    """
    from pulseframe.sources.csv_files import file_block

    rows = usable_predictions(predictions).withColumn("block", file_block("ts_number"))
    return (rows.groupBy(run, "block").agg(
        F.count(F.lit(1)).alias("evaluated"),
        F.sum(F.when(F.col("category") == F.col("prediction"), 1).otherwise(0)).cast("bigint").alias("correct"))
        .withColumn("accuracy", F.col("correct") / F.col("evaluated")))


ACCURACY_BY_BLOCK_SQL = """
WITH u AS (SELECT DISTINCT * FROM predictions WHERE category IS NOT NULL AND prediction IS NOT NULL)
, b AS (
  SELECT *, CASE WHEN regexp_full_match(trim(ts_number), '[0-9]+_[0-9]+')
                 THEN TRY_CAST(split_part(trim(ts_number), '_', 1) AS BIGINT) END AS block
  FROM u
)
SELECT run_id, block, count(*) AS evaluated, count(*) FILTER (WHERE category = prediction) AS correct,
       count(*) FILTER (WHERE category = prediction) / count(*) AS accuracy
FROM b GROUP BY run_id, block
"""
