"""Reconciling the block manifest with loaded and landed data.

All inputs here are reduced to one row per block before they meet, so the
joins are between tables as long as the number of blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.functions.columns import series_id
from pulseframe.sources.landing import validate_landing_headers


def loaded_block_counts(readings: DataFrame) -> DataFrame:
    """Rows and distinct trimmed series per block of the observation table."""
    per_series = (readings.groupBy("block", series_id("ts_number").alias("sid"))
                  .agg(F.count(F.lit(1)).alias("n")))
    return per_series.groupBy("block").agg(
        F.sum("n").alias("loaded_rows"),
        F.count("sid").alias("loaded_series"))


def block_reconciliation(blocks: DataFrame, readings: DataFrame, landing: DataFrame) -> DataFrame:
    """Per block: declared counts against rows and series found, and whether data is missing.

    Blocks found in the data but not listed appear with a null status.
    """
    loaded = loaded_block_counts(readings)
    landed = (validate_landing_headers(landing)
              .groupBy("block").agg(F.sum("records").alias("landed_rows")))
    listed = blocks.select("block", "status", "series_declared", "rows_declared")
    out = (listed.join(loaded, "block", "full_outer").join(landed, "block", "full_outer"))
    has_data = F.col("loaded_rows").isNotNull() | F.col("landed_rows").isNotNull()
    return out.select(
        "block", "status", "series_declared", "rows_declared",
        (F.coalesce("loaded_rows", F.lit(0)) + F.coalesce("landed_rows", F.lit(0))).cast("bigint")
        .alias("actual_rows"),
        F.coalesce("loaded_series", F.lit(0)).cast("bigint").alias("actual_series"),
        has_data.alias("has_data"),
        (F.col("status").isNotNull() & ~has_data).alias("missing"))


def pending_blocks(blocks: DataFrame, landing: DataFrame, readings: DataFrame) -> DataFrame:
    """Blocks listed or landed that have no rows in the observation table."""
    loaded = readings.select("block").distinct()
    files = landing.select("block", F.col("file_name").alias("landed_file"), "received_at")
    listed = blocks.select("block", F.col("file_name").alias("listed_file"))
    known = listed.join(files, "block", "full_outer")
    return (known.join(loaded, "block", "left_anti")
            .select("block", F.coalesce("landed_file", "listed_file").alias("file_name"),
                    F.col("landed_file").isNotNull().alias("has_file"), "received_at"))


# SQL of pending_blocks over views named `blocks`, `landing_files` and
# `readings`, for cross-checking the operator on another engine.
PENDING_BLOCKS_SQL = """
WITH k AS (SELECT block FROM blocks UNION SELECT block FROM landing_files)
SELECT k.block, coalesce(l.file_name, b.file_name) AS file_name, l.block IS NOT NULL AS has_file, l.received_at
FROM k LEFT JOIN landing_files l ON l.block = k.block LEFT JOIN blocks b ON b.block = k.block
WHERE k.block NOT IN (SELECT DISTINCT block FROM readings WHERE block IS NOT NULL)
"""
