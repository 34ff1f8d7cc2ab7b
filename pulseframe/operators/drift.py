"""Drift between two load windows, and what it does to the scores of given models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.functions.stats import describe
from pulseframe.operators.cleaning import clean_readings
from pulseframe.operators.features import FEATURE_COLUMNS

# A window of load times: start (included) and end (excluded); None leaves it open.
LoadWindow = tuple[dt.datetime | None, dt.datetime | None]
SPLIT_AT = dt.datetime(2021, 2, 15)
BEFORE: LoadWindow = (None, SPLIT_AT)
SINCE: LoadWindow = (SPLIT_AT, None)


def _within(window: LoadWindow) -> Column:
    start, end = window
    loaded = F.col("loaded_at")
    return ((loaded >= F.lit(start) if start else F.lit(True)) & (loaded < F.lit(end) if end else F.lit(True)))


def feature_distributions(readings: DataFrame, windows: dict[str, LoadWindow]) -> DataFrame:
    """Series, mean and standard deviation of every statistic per window, class and feature.

    Each window's series are described by its own readings only.  All windows are
    cleaned and aggregated in one pass; where they overlap, a reading counts in each.
    """
    names = F.array(*[F.when(_within(w), F.lit(name)) for name, w in windows.items()])
    rows = clean_readings(readings, by_series=True).withColumn("window", F.explode(F.array_compact(names)))
    features = describe(rows, ["window", "ts_number", "category"]).where("std is not null")
    long = features.unpivot(["window", "category"], list(FEATURE_COLUMNS), "feature", "value")
    return long.groupBy("window", "category", "feature").agg(
        F.count("value").alias("series"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))


def model_drift_report(readings: DataFrame, coefficients: DataFrame, baseline: LoadWindow = BEFORE,
                       current: LoadWindow = SINCE) -> DataFrame:
    """How far each class's statistics moved between two load windows, per model, class and feature.

    margin_shift is the movement of the mean times the model's coefficient, less
    the average coefficient of the model's classes, as only differences between
    classes change a prediction.  Classes without series in a window have nulls.
    """
    found = feature_distributions(readings, {"baseline": baseline, "current": current})
    # One row per class and feature with the columns of both windows, so that the readings are described once.
    sides = found.groupBy("category", "feature").pivot("window", ["baseline", "current"]).agg(
        *[F.first(c).alias(c) for c in ("series", "mean", "sd")])
    named = coefficients.dropDuplicates(["model_id", "class_index"]).select(
        "model_id", "category", *[F.col(f"coef_{c}").alias(c) for c in FEATURE_COLUMNS])
    long = named.unpivot(["model_id", "category"], list(FEATURE_COLUMNS), "feature", "coefficient")
    average = long.groupBy("model_id", "feature").agg(F.avg("coefficient").alias("average"))
    rows = long.join(average, ["model_id", "feature"]).join(sides, ["category", "feature"], "left")
    shift = (F.col("current_mean") - F.col("baseline_mean")) * (F.col("coefficient") - F.col("average"))
    count = [F.coalesce(f"{name}_series", F.lit(0)).cast("bigint").alias(f"{name}_series") for name in ("baseline", "current")]
    return rows.select("model_id", "category", "feature", *count, "baseline_mean", "current_mean", "baseline_sd", "current_sd",
                       "coefficient", shift.alias("margin_shift"))


# SQL of model_drift_report with its default windows, over views named `readings` and `model_coefficients`.
MODEL_DRIFT_REPORT_SQL = """
WITH clean AS (
  SELECT DISTINCT datetime, pulse, lower(trim(category)) AS category, trim(ts_number) AS ts_number, block, loaded_at
  FROM readings
  WHERE trim(ts_number) <> '' AND datetime BETWEEN DATE '2021-01-01' AND DATE '2021-03-31'
    AND pulse BETWEEN 20 AND 250 AND NOT isnan(pulse)
    AND lower(trim(category)) IN ('pro_athlete', 'athlete', 'non_athlete')
), f AS (
  SELECT loaded_at >= TIMESTAMP '2021-02-15' AS is_current, ts_number, category, avg(pulse) AS mean, stddev_samp(pulse) AS std,
         min(pulse) AS min, quantile_cont(pulse, 0.25) AS low_quart, quantile_cont(pulse, 0.5) AS median,
         quantile_cont(pulse, 0.75) AS up_quart, max(pulse) AS max
  FROM clean GROUP BY ALL HAVING count(*) > 1
), v AS (
  UNPIVOT f ON mean, std, min, low_quart, median, up_quart, max INTO NAME feature VALUE x
), c AS (
  SELECT model_id, category, replace(feature, 'coef_', '') AS feature, coefficient FROM (
    UNPIVOT (SELECT DISTINCT * EXCLUDE (class_index, intercept) FROM model_coefficients)
    ON COLUMNS('coef_.*') INTO NAME feature VALUE coefficient)
), s AS (
  SELECT c.model_id, c.category, c.feature,
         count(x) FILTER (WHERE NOT is_current) AS baseline_series, count(x) FILTER (WHERE is_current) AS current_series,
         avg(x) FILTER (WHERE NOT is_current) AS baseline_mean, avg(x) FILTER (WHERE is_current) AS current_mean,
         stddev_samp(x) FILTER (WHERE NOT is_current) AS baseline_sd, stddev_samp(x) FILTER (WHERE is_current) AS current_sd,
         any_value(coefficient) AS coefficient
  FROM c LEFT JOIN v ON v.category = c.category AND v.feature = c.feature
  GROUP BY ALL
)
SELECT *, (current_mean - baseline_mean) * (coefficient - avg(coefficient) OVER (PARTITION BY model_id, feature)) AS margin_shift
FROM s
"""
