"""Every version of each series' daily reading, with the time it was current.

Corrections replace readings after a model was trained on them.  The history
keeps both, so the training data of any past day can be rebuilt.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.functions.columns import has_id, series_id


def reading_history(readings: DataFrame) -> DataFrame:
    """One row per series, day and unbroken time with the same value: ..., valid_from, valid_to.

    A value becomes current when it is loaded.  Of rows loaded at the same time the
    largest pulse counts (NaN above all numbers, null below), then the category
    first by code point, null last.  Loading the current value again starts no
    version.  `valid_to` is null for the value that is still current.

    Rows are shuffled and sorted once, by series and day, so a monitored series is
    spread over as many tasks as it has days; each of these sorts can spill.
    """
    key = Window.partitionBy("ts_number", "datetime")
    by_load = key.orderBy("loaded_at", F.col("pulse").desc_nulls_last(), F.col("category").asc_nulls_last())
    value = F.struct("pulse", "category")
    loads = (readings.where(F.col("datetime").isNotNull() & has_id())
             .select(series_id().alias("ts_number"), "datetime", "pulse", "category", "loaded_at")
             .withColumn("_before", F.lag("loaded_at").over(by_load))
             .where(~F.col("_before").eqNullSafe(F.col("loaded_at"))))
    versions = (loads.withColumn("_before", F.lag(value).over(by_load))
                .where(~F.col("_before").eqNullSafe(value)))
    return versions.select("ts_number", "datetime", "pulse", "category", F.col("loaded_at").alias("valid_from"),
                           F.lead("loaded_at").over(by_load).alias("valid_to"))


def readings_as_of(history: DataFrame, when: dt.datetime) -> DataFrame:
    """The daily readings that were current at a load time: ts_number, datetime, pulse, category."""
    at = F.lit(when).cast("timestamp_ntz")
    return (history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
            .select("ts_number", "datetime", "pulse", "category"))


# SQL of reading_history over a view named `readings`.
READING_HISTORY_SQL = """
WITH loads AS (
  SELECT trim(ts_number) AS ts_number, datetime, pulse, category, loaded_at FROM readings
  WHERE datetime IS NOT NULL AND trim(ts_number) <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(ts_number), datetime, loaded_at
                             ORDER BY pulse DESC NULLS LAST, category ASC NULLS LAST) = 1
), compared AS (
  SELECT *, row_number() OVER w AS place, lag(pulse) OVER w AS old_pulse, lag(category) OVER w AS old_category
  FROM loads WINDOW w AS (PARTITION BY ts_number, datetime ORDER BY loaded_at)
)
SELECT ts_number, datetime, pulse, category, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY ts_number, datetime ORDER BY loaded_at) AS valid_to
FROM compared
WHERE place = 1 OR pulse IS DISTINCT FROM old_pulse OR category IS DISTINCT FROM old_category
"""
