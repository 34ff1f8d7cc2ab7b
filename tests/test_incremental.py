"""Streams, upserts and refreshes: restarts, replays and batch orders give the batch result."""

from __future__ import annotations

import datetime as dt
import tempfile

import pyspark.sql.functions as F

from pulseframe.operators import features
from pulseframe.plans import refresh
from pulseframe.storage import new_run_dir
from pulseframe.tables import read_table
from tests.conftest import tables


def _same(a, b) -> bool:
    def rounded(df):
        return df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])
    a, b = rounded(a), rounded(b.select(*a.columns))
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _split_into_files(spark, df, folder: str, parts: int) -> None:
    """Write a table as `parts` Parquet files in a folder, in a shuffled order of rows."""
    df.withColumn("_p", F.pmod(F.xxhash64(*df.columns), F.lit(parts))).repartition(parts, "_p") \
        .drop("_p").write.parquet(folder)


def test_refresh_equals_full_recomputation(spark):
    readings = read_table(spark, tables("sf0.001"), "readings")
    loads = sorted(r["loaded_at"] for r in readings.select("loaded_at").collect())
    cutoff = loads[int(len(loads) * 0.7)]
    path = new_run_dir(spark, "test-refresh")
    before = readings.filter(F.col("loaded_at") <= cutoff)
    refresh.write_feature_table(features.clean_series_features(before), path, buckets=4)
    out = refresh.refresh_features(spark, readings, path, cutoff)
    assert _same(out, features.clean_series_features(readings))
    again = refresh.refresh_features(spark, readings, path, cutoff)
    assert _same(again, features.clean_series_features(readings))


def test_refresh_drops_series_whose_rows_became_invalid(spark):
    at = dt.datetime(2021, 4, 1)
    schema = "datetime date, pulse double, category string, ts_number string, block bigint, loaded_at timestamp_ntz"
    old = [(dt.date(2021, 1, d), 60.0 + d, "athlete", "1_1", 1, at) for d in range(1, 4)]
    old += [(dt.date(2021, 1, d), 70.0, "athlete", "1_2", 1, at) for d in range(1, 4)]
    later = at + dt.timedelta(days=2)
    # Corrections that replace every reading of 1_1 by implausible values.
    new = [(dt.date(2021, 1, d), 0.0, "athlete", "1_1", 1, later) for d in range(1, 4)]
    path = new_run_dir(spark, "test-refresh-drop")
    refresh.write_feature_table(features.clean_series_features(spark.createDataFrame(old, schema)), path, buckets=1)
    rows_now = spark.createDataFrame(new + old[3:], schema)
    out = refresh.refresh_features(spark, rows_now, path, at)
    assert sorted(r["ts_number"] for r in out.collect()) == ["1_2"]
