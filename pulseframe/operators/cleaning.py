"""Validation, normalisation and de-duplication of observation tables.

An observation table has the columns datetime, pulse, category,
ts_number, block and loaded_at.  Raw deliveries repeat rows, carry
padded ids and differently spelled classes, and hold implausible values;
these operators make a clean table from them and account for every row
they reject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.functions.columns import (
    canonical_class, is_valid_reading, rejection_reason, round_half_even, series_id,
)

READING_COLUMNS = ("datetime", "pulse", "category", "ts_number", "block", "loaded_at")

# SQL of clean_readings over a view named `readings`, for cross-checking the
# operator on another engine.
CLEAN_READINGS_SQL = """
SELECT DISTINCT datetime, pulse, lower(trim(category)) AS category, trim(ts_number) AS ts_number,
       block, loaded_at
FROM readings
WHERE trim(ts_number) <> ''
  AND datetime BETWEEN DATE '2021-01-01' AND DATE '2021-03-31'
  AND pulse BETWEEN 20 AND 250 AND NOT isnan(pulse)
  AND lower(trim(category)) IN ('pro_athlete', 'athlete', 'non_athlete')
"""


def normalized(readings: DataFrame) -> DataFrame:
    """Readings with trimmed ids and canonical classes (null when not a known class)."""
    return readings.select(
        "datetime", "pulse", canonical_class("category").alias("category"),
        series_id("ts_number").alias("ts_number"), "block", "loaded_at")


def valid_readings(readings: DataFrame) -> DataFrame:
    """Valid readings with trimmed ids and canonical classes, repeats included."""
    return normalized(readings.filter(is_valid_reading()))


def clean_readings(readings: DataFrame, by_series: bool = False) -> DataFrame:
    """Valid readings with trimmed ids and canonical classes, each distinct row once.

    A reading is valid with a non-empty id, a day in the observation period,
    a finite pulse in 20..250 and a known class.  De-duplication runs after
    normalisation, so spellings that differ only in case or padding count
    once.  Rows differing only in loaded_at are different rows.

    The rows are hash-partitioned on all their columns and de-duplicated
    within each partition: one exchange and no map-side pass, which gains
    nothing when repeats are rare.  Partitioning on every column spreads a
    series with a large share of the rows over all tasks.  Valid pulses are
    finite and at least 20, so hashing the raw values keeps equal rows
    together.

    With `by_series`, tasks get ranges of series instead, ordered by load time.
    An aggregate per series then exchanges about one row for each, not one for
    each task that holds some of its readings.  The ranges are balanced by a
    sample, so a series with a large share of the rows still spans several tasks.
    """
    rows = valid_readings(readings)
    if by_series:
        return rows.repartitionByRange("ts_number", "loaded_at", "datetime", "pulse").distinct()
    return rows.repartition(*rows.columns).distinct()


def rejected_readings(readings: DataFrame) -> DataFrame:
    """Rows that fail validation, unchanged, with the first failing rule as `reason`."""
    return (readings.withColumn("reason", rejection_reason())
            .filter(F.col("reason").isNotNull()))


def quarantine_counts(readings: DataFrame) -> DataFrame:
    """Rejected rows per block and reason, repeats included."""
    return (rejected_readings(readings)
            .groupBy("block", "reason").agg(F.count(F.lit(1)).alias("rows")))


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct row over all columns with `copies`, its number of occurrences.

    Grouping treats nulls as equal and NaN as equal to NaN.  The partial
    aggregate collapses repeats before the shuffle.
    """
    cols = list(readings.columns)
    return readings.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def round_readings_half_even(readings: DataFrame, scale: int = 0) -> DataFrame:
    """Every row with pulse rounded half to even; null and NaN stay."""
    return readings.withColumn("pulse", round_half_even("pulse", scale))


def canonical_labels(readings: DataFrame) -> DataFrame:
    """One class per series: the known class most of its distinct rows carry.

    Ties go to the alphabetically first class.  ``agreeing`` counts rows of
    that class, ``disagreeing`` rows of another known class.  Series without
    a row of a known class get no row.
    """
    rows = (normalized(readings).filter(F.col("category").isNotNull()).distinct())
    per_class = rows.groupBy("ts_number", "category").agg(F.count(F.lit(1)).alias("n"))
    return (per_class.groupBy("ts_number").agg(
        F.min_by("category", F.struct(-F.col("n"), F.col("category"))).alias("category"),
        F.max("n").alias("agreeing"),
        F.sum("n").alias("_total"))
        .select("ts_number", "category", "agreeing",
                (F.col("_total") - F.col("agreeing")).alias("disagreeing")))


def label_conflicts(readings: DataFrame) -> DataFrame:
    """Series carrying two or more known classes, one row per series and class.

    ``rows`` counts the series' rows of that class, repeats included;
    ``classes`` is the number of distinct known classes of the series.
    """
    per_class = (readings
                 .select(series_id("ts_number").alias("ts_number"),
                         canonical_class("category").alias("category"))
                 .filter(F.col("category").isNotNull())
                 .groupBy("ts_number", "category").agg(F.count(F.lit(1)).alias("rows")))
    classes = (per_class.groupBy("ts_number")
               .agg(F.count(F.lit(1)).cast("int").alias("classes"))
               .filter(F.col("classes") >= 2))
    # Both sides hold at most one row per series and class, so the join is
    # balanced even when one series owns a large share of the readings.
    return per_class.join(classes, "ts_number").select("ts_number", "category", "rows", "classes")


# SQL of the same operators over a view named `readings`, for cross-checking
# them on another engine.

QUARANTINE_COUNTS_SQL = """
WITH r AS (
  SELECT block,
         CASE
           WHEN ts_number IS NULL OR trim(ts_number) = '' THEN 'bad_id'
           WHEN datetime IS NULL OR datetime < DATE '2021-01-01' OR datetime > DATE '2021-03-31' THEN 'bad_date'
           WHEN pulse IS NULL OR isnan(pulse) OR pulse < 20 OR pulse > 250 THEN 'bad_pulse'
           WHEN category IS NULL
                OR lower(trim(category)) NOT IN ('pro_athlete', 'athlete', 'non_athlete') THEN 'bad_category'
         END AS reason
  FROM readings
)
SELECT block, reason, count(*) AS rows FROM r WHERE reason IS NOT NULL GROUP BY block, reason
"""

DEDUPE_READINGS_SQL = """
SELECT datetime, pulse, category, ts_number, block, loaded_at, count(*) AS copies
FROM readings
GROUP BY datetime, pulse, category, ts_number, block, loaded_at
"""

ROUND_READINGS_HALF_EVEN_SQL = """
SELECT datetime, round_even(pulse, 0) AS pulse, category, ts_number, block, loaded_at FROM readings
"""

CANONICAL_LABELS_SQL = """
WITH r AS (
  SELECT DISTINCT datetime, pulse, lower(trim(category)) AS category, trim(ts_number) AS ts_number,
         block, loaded_at
  FROM readings
  WHERE lower(trim(category)) IN ('pro_athlete', 'athlete', 'non_athlete')
), per AS (
  SELECT ts_number, category, count(*) AS n FROM r GROUP BY ts_number, category
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ts_number ORDER BY n DESC, category) AS rk,
         sum(n) OVER (PARTITION BY ts_number) AS total
  FROM per
)
SELECT ts_number, category, n AS agreeing, CAST(total - n AS BIGINT) AS disagreeing FROM ranked WHERE rk = 1
"""

LABEL_CONFLICTS_SQL = """
WITH per AS (
  SELECT trim(ts_number) AS ts_number, lower(trim(category)) AS category, count(*) AS rows
  FROM readings
  WHERE lower(trim(category)) IN ('pro_athlete', 'athlete', 'non_athlete')
  GROUP BY trim(ts_number), lower(trim(category))
), c AS (
  SELECT ts_number, count(*) AS classes FROM per GROUP BY ts_number HAVING count(*) >= 2
)
SELECT per.ts_number, per.category, per.rows, CAST(c.classes AS INTEGER) AS classes
FROM per JOIN c ON per.ts_number = c.ts_number
"""
