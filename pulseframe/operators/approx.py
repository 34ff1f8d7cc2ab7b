"""Approximate summaries with bounded memory per group.

Exact percentiles keep a value-count map per group; these use mergeable
sketches instead, whose size is fixed by the requested accuracy, not by
the data: Greenwald-Khanna summaries for percentiles and HyperLogLog
sketches for distinct counts.  Both merge map-side, so a hot group is
pre-combined on every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.functions.columns import canonical_class, series_id
from pulseframe.functions.stats import QUARTILES
from pulseframe.operators.cleaning import clean_readings

# percentile_approx accuracy: rank error at most n / accuracy.
QUARTILE_ACCURACY = 1000
DECILE_ACCURACY = 10000
# HyperLogLog sketch size, log2 of the number of buckets (about 1.6% standard error).
HLL_LG_K = 12

DECILES = tuple(round(0.1 * k, 1) for k in range(1, 10))


def approx_series_quartiles(readings: DataFrame, accuracy: int = QUARTILE_ACCURACY) -> DataFrame:
    """Quartiles and median of pulse per (ts_number, category) as stored, within n/accuracy ranks."""
    q = F.percentile_approx("pulse", list(QUARTILES), accuracy)
    out = readings.groupBy("ts_number", "category").agg(q.alias("q"))
    return out.select("ts_number", "category", F.col("q")[0].alias("low_quart"),
                      F.col("q")[1].alias("median"), F.col("q")[2].alias("up_quart"))


def approx_distinct_series(readings: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct trimmed series per block and class (unknown classes grouped as null).

    The sketch counts exactly while it holds few values and switches to a
    HyperLogLog estimate as the group grows.
    """
    rows = readings.select("block", canonical_class("category").alias("category"),
                           series_id("ts_number").alias("ts_number"))
    return (rows.groupBy("block", "category")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("ts_number", lg_k)).alias("series")))


def approx_category_percentiles(readings: DataFrame, accuracy: int = DECILE_ACCURACY) -> DataFrame:
    """Approximate pulse deciles per class over clean readings, one row per class and decile."""
    q = F.percentile_approx("pulse", list(DECILES), accuracy)
    per_class = clean_readings(readings).groupBy("category").agg(q.alias("q"))
    probs = F.array(*[F.lit(p) for p in DECILES])
    return per_class.select("category", F.explode(F.arrays_zip(probs.alias("p"), F.col("q").alias("value")))
                            .alias("z")).select("category", F.col("z.p").alias("p"), F.col("z.value").alias("value"))
