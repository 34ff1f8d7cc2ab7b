"""Incremental refresh of the clean feature table.

The feature table (one row per trimmed series id and canonical class) is a
``KeyedTable`` in hash buckets of the series id, as many as its size asks for.
After new loads, only series that received rows are recomputed, over all their
readings, and only the buckets holding them are rewritten.  A recomputed series
replaces all its old rows, so a series whose rows all became invalid disappears.
The result always equals a full recomputation, and a refresh that dies leaves the
table as it was.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.functions.columns import series_id
from pulseframe.keyed_table import KeyedTable
from pulseframe.operators.features import clean_series_features
from pulseframe.storage import new_run_dir, write_and_reload

# Feature rows that a bucket is meant to hold, about 100 MB.
ROWS_PER_BUCKET = 1_000_000

FEATURE_TABLE_COLUMNS = ("ts_number", "category", "n", "mean", "std", "min",
                         "low_quart", "median", "up_quart", "max")
# Every row also tells how many buckets the table was written with.
FEATURE_TABLE_SCHEMA = ("ts_number string, category string, n bigint, mean double, std double, min double, "
                        "low_quart double, median double, up_quart double, max double, buckets int, bucket int")


def _table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, spark.createDataFrame([], FEATURE_TABLE_SCHEMA).schema, "bucket")


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("ts_number"), F.lit(buckets)).cast("int").alias("bucket")


def write_feature_table(features: DataFrame, path: str, buckets: int | None = None) -> None:
    """Store a feature table, replacing what is there.

    `features` is read twice, so it should be a stored table.  By default its size
    decides on the number of buckets.
    """
    table = _table(features.sparkSession, path)
    buckets = buckets or max(1, math.ceil(features.count() / ROWS_PER_BUCKET))
    old = [r["bucket"] for r in table.read().select("bucket").distinct().collect()]
    table.replace(features.select(*FEATURE_TABLE_COLUMNS, F.lit(buckets).alias("buckets"), _bucket(buckets)),
                  sorted({*old, *range(buckets)}), order=["ts_number"])


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored feature table."""
    return _table(spark, path).read().select(*FEATURE_TABLE_COLUMNS)


def refresh_features(spark: SparkSession, readings: DataFrame, path: str, loaded_after) -> DataFrame:
    """Recompute the feature rows of series with rows loaded after `loaded_after`; return the table.

    `loaded_after` is a timestamp or a scalar column, and `readings` the whole
    observation table.  Buckets without changed series are neither read nor written.
    """
    table = _table(spark, path)
    written = table.read().select("buckets").first()
    buckets = written["buckets"] if written else 1
    changed = write_and_reload(readings.filter(F.col("loaded_at") > loaded_after)
                               .select(series_id("ts_number").alias("ts_number")).distinct(), new_run_dir(spark, "changed-series"))
    fresh = clean_series_features(readings.join(changed, series_id(readings["ts_number"]) == changed["ts_number"], "left_semi"))
    touched = [r["bucket"] for r in changed.where("ts_number is not null").select(_bucket(buckets)).distinct().collect()]
    kept = table.read(touched).join(changed, "ts_number", "left_anti").select(*FEATURE_TABLE_COLUMNS)
    merged = kept.unionByName(fresh.select(*FEATURE_TABLE_COLUMNS))
    table.replace(merged.select("*", F.lit(buckets).alias("buckets"), _bucket(buckets)), touched, order=["ts_number"])
    return read_feature_table(spark, path)


def latest_load_cutoff(readings: DataFrame, days: int = 7) -> Column:
    """Scalar column: `days` before the last load, a default boundary between old and new loads."""
    return (readings.agg(F.max("loaded_at").alias("m"))
            .select((F.col("m") - F.expr(f"INTERVAL {int(days)} DAYS")).alias("cutoff")).scalar())
