"""Per-series and per-class feature tables.

The classifier describes each series by seven statistics of its values.
``series_features`` computes them over rows exactly as loaded, keyed by
id and recorded class as stored; ``clean_series_features`` computes them
over clean, de-duplicated readings keyed by trimmed id and canonical
class.  Both are one aggregation with a single shuffle after a map-side
partial aggregate, so a series that owns a large share of the rows is
pre-combined on every executor before it reaches its reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.functions.stats import STAT_NAMES, describe
from pulseframe.operators.cleaning import CLEAN_READINGS_SQL, clean_readings

FEATURE_COLUMNS = STAT_NAMES

# SQL of series_features over a view named `readings`.
SERIES_FEATURES_SQL = """
SELECT ts_number, category,
       avg(pulse) AS mean, stddev_samp(pulse) AS std, min(pulse) AS min,
       quantile_cont(pulse, 0.25) AS low_quart, quantile_cont(pulse, 0.5) AS median,
       quantile_cont(pulse, 0.75) AS up_quart, max(pulse) AS max
FROM readings
GROUP BY ts_number, category
"""

_CLEAN_CTE = "WITH clean AS (" + CLEAN_READINGS_SQL + ")\n"

# SQL of clean_series_features over a view named `readings`.
CLEAN_SERIES_FEATURES_SQL = _CLEAN_CTE + """
SELECT ts_number, category, count(*) AS n,
       avg(pulse) AS mean, stddev_samp(pulse) AS std, min(pulse) AS min,
       quantile_cont(pulse, 0.25) AS low_quart, quantile_cont(pulse, 0.5) AS median,
       quantile_cont(pulse, 0.75) AS up_quart, max(pulse) AS max
FROM clean
GROUP BY ts_number, category
"""

# SQL of category_pulse_summary over a view named `readings`.
CATEGORY_PULSE_SUMMARY_SQL = _CLEAN_CTE + """
SELECT category, count(*) AS n,
       avg(pulse) AS mean, stddev_samp(pulse) AS std, min(pulse) AS min,
       quantile_cont(pulse, 0.25) AS low_quart, quantile_cont(pulse, 0.5) AS median,
       quantile_cont(pulse, 0.75) AS up_quart, max(pulse) AS max
FROM clean
GROUP BY category
"""


def series_features(readings: DataFrame) -> DataFrame:
    """Seven statistics of pulse per (ts_number, category) as stored, repeats included.

    A null category is its own group and a series carrying two classes
    yields two rows, because the class is part of the key.
    """
    return describe(readings, ["ts_number", "category"], "pulse")


def clean_series_features(readings: DataFrame) -> DataFrame:
    """Row count and seven statistics per trimmed id and canonical class over clean readings."""
    return clean_features_from_clean(clean_readings(readings))


def clean_features_from_clean(clean: DataFrame) -> DataFrame:
    """Feature rows of an already cleaned observation table."""
    return describe(clean, ["ts_number", "category"], "pulse", count_name="n")


def category_pulse_summary(readings: DataFrame) -> DataFrame:
    """Row count and seven statistics of pulse per class over all clean readings."""
    return describe(clean_readings(readings), ["category"], "pulse", count_name="n")


def complete_feature_rows(features: DataFrame) -> DataFrame:
    """Feature rows usable by the classifier: every statistic present (std needs two values)."""
    cond = F.lit(True)
    for name in FEATURE_COLUMNS:
        cond = cond & F.col(name).isNotNull() & ~F.isnan(F.col(name))
    return features.filter(cond)


# A series is an outlier of its class when its mean lies more than this many
# standard deviations from the mean of its class's series means.
OUTLIER_Z = 3.0


def class_outlier_series(features: DataFrame, z: float = OUTLIER_Z) -> DataFrame:
    """Feature rows whose mean is far from the other series of their class.

    For each class, the mean and standard deviation of its series' means
    are computed (one small aggregate per class) and joined back; rows more
    than `z` standard deviations away are returned with their z-score.
    Such series are likely mislabelled subjects or faulty sensors, and they
    pull the classifier's class boundaries.
    """
    per_class = features.groupBy("category").agg(
        F.avg("mean").alias("class_mean"), F.stddev_samp("mean").alias("class_sd"))
    # One row per class: the class table is broadcast.
    scored = features.join(F.broadcast(per_class), "category").withColumn(
        "z", (F.col("mean") - F.col("class_mean")) / F.col("class_sd"))
    return (scored.filter(F.abs("z") > z)
            .select("ts_number", "category", "n", "mean", "class_mean", "class_sd", "z"))


CLASS_OUTLIER_SERIES_SQL = "WITH features AS (" + CLEAN_SERIES_FEATURES_SQL + """)
, c AS (SELECT category, avg(mean) AS class_mean, stddev_samp(mean) AS class_sd FROM features GROUP BY category)
, s AS (
  SELECT f.ts_number, f.category, f.n, f.mean, c.class_mean, c.class_sd, (f.mean - c.class_mean) / c.class_sd AS z
  FROM features f JOIN c ON f.category = c.category
)
SELECT * FROM s WHERE abs(z) > 3
"""
