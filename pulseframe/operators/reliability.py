"""How far predictions can be trusted: who is predicted wrongly, and what a stated probability is worth."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.operators.evaluation import usable_predictions


def explain_errors_by_subject(predictions: DataFrame, subjects: DataFrame) -> DataFrame:
    """Errors by birth decade, sex and device of the subjects, next to those their classes would lead to.

    `expected_errors` gives every prediction the error share of its true class in the
    run.  Errors well above it mean that the attribute itself matters.  Unknown
    attributes and unregistered subjects are counted under a null value.

    Predictions are joined with the registry once and counted by combination of class
    and attributes; all else is derived from that small table.
    """
    decade = (F.floor(F.col("birth_year") / 10) * 10).cast("string")
    people = subjects.select("ts_number", decade.alias("birth_decade"), "sex", "device")
    wrong = (F.col("category") != F.col("prediction")).cast("long")
    cells = (usable_predictions(predictions).join(people, "ts_number", "left")
             .groupBy("run_id", "category", "birth_decade", "sex", "device")
             .agg(F.count("*").alias("evaluated"), F.sum(wrong).alias("errors")))
    same_class = Window.partitionBy("run_id", "category")
    share = F.sum("errors").over(same_class) / F.sum("evaluated").over(same_class)
    attributes = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ("birth_decade", "sex", "device")])
    return (cells.withColumn("expected", F.col("evaluated") * share)
            .select("run_id", "evaluated", "errors", "expected", F.explode(attributes).alias("a"))
            .groupBy("run_id", "a.attribute", "a.value")
            .agg(F.sum("evaluated").alias("evaluated"), F.sum("errors").alias("errors"), F.sum("expected").alias("expected_errors")))


def outcomes_by_probability(predictions: DataFrame) -> DataFrame:
    """How many predictions of a run have each stated probability, and how many of them are right."""
    usable = usable_predictions(predictions.where(F.col("probability").isNotNull() & ~F.isnan("probability")))
    return usable.groupBy("run_id", "probability").agg(
        F.count("*").alias("evaluated"), F.sum((F.col("category") == F.col("prediction")).cast("long")).alias("correct"))


def fit_calibration(outcomes: DataFrame) -> IsotonicRegressionModel:
    """The rising function of the probability that is closest to one run's outcomes in least squares."""
    share = F.col("correct") / F.col("evaluated")
    return (IsotonicRegression(featuresCol="probability", labelCol="_right", weightCol="_weight", predictionCol="calibrated")
            .fit(outcomes.select("probability", share.alias("_right"), F.col("evaluated").cast("double").alias("_weight"))))


def calibrate_probabilities(outcomes: DataFrame, folder: str) -> DataFrame:
    """Outcomes with `calibrated`, the share of right predictions that a probability stands for in its run.

    Each run's calibration is kept in `folder` for `apply_calibration`.  `outcomes`
    is read several times, so it should be a stored table.
    """
    runs = [r["run_id"] for r in outcomes.select("run_id").distinct().orderBy("run_id").collect()]  # one row per run
    for place, run in enumerate(runs):
        fit_calibration(outcomes.where(F.col("run_id") == run)).write().save(f"{folder}/models/{place}")
    listed = outcomes.sparkSession.createDataFrame(list(enumerate(runs)), "place int, run_id string")
    listed.write.parquet(f"{folder}/runs")
    return apply_calibration(outcomes, folder).select("run_id", "probability", "evaluated", "correct", "calibrated")


def apply_calibration(rows: DataFrame, folder: str) -> DataFrame:
    """Rows of known runs with `calibrated`, by the calibrations kept in a folder.

    Between two probabilities that occurred, the calibration is interpolated.
    """
    result = rows.where(F.lit(False)).withColumn("calibrated", F.lit(0.0))
    for r in rows.sparkSession.read.parquet(f"{folder}/runs").orderBy("place").collect():
        fitted = IsotonicRegressionModel.load(f"{folder}/models/{r['place']}")
        result = result.union(fitted.transform(rows.where(F.col("run_id") == r["run_id"])))
    return result


# SQL of explain_errors_by_subject over views named `predictions` and `subjects`.
ERRORS_BY_SUBJECT_SQL = """
WITH usable AS (
  SELECT DISTINCT * FROM predictions WHERE category IS NOT NULL AND prediction IS NOT NULL
), judged AS (
  SELECT run_id, ts_number, CAST(category <> prediction AS INTEGER) AS wrong,
         avg(CAST(category <> prediction AS INTEGER)) OVER (PARTITION BY run_id, category) AS expected
  FROM usable
), known AS (
  SELECT judged.*, CAST(birth_year // 10 * 10 AS VARCHAR) AS birth_decade, sex, device
  FROM judged LEFT JOIN subjects USING (ts_number)
), long AS (
  SELECT run_id, 'birth_decade' AS attribute, birth_decade AS value, wrong, expected FROM known
  UNION ALL SELECT run_id, 'sex', sex, wrong, expected FROM known
  UNION ALL SELECT run_id, 'device', device, wrong, expected FROM known
)
SELECT run_id, attribute, value, count(*) AS evaluated, CAST(sum(wrong) AS BIGINT) AS errors, sum(expected) AS expected_errors
FROM long GROUP BY ALL
"""
