"""The complete daily panel: one reading per series and day of the period, none missing.

The classifier describes series that are observed every day.  Real series have
gaps, repeats and corrections; the panel settles each observed day on one value and
fills the others from the nearest observed day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.functions.columns import PERIOD_END, PERIOD_START, is_valid_reading
from pulseframe.operators.cleaning import canonical_labels
from pulseframe.operators.upsert import latest_per_day


def complete_daily_panel(readings: DataFrame) -> DataFrame:
    """Every series with a valid reading, on every day of the period: datetime, pulse, category, ts_number, filled.

    A day has the value loaded last, the larger on ties.  A day without a valid
    reading takes that of the nearest day with one, the earlier of two equally
    near, and is marked as filled.  The class is the series' canonical one.

    Readings are reduced to one a day before their shuffle, so a series with many
    readings a day weighs no more than others.  Each observed day then reaches
    halfway to its neighbours, and its row is repeated for the days it covers;
    nothing is joined with a calendar.
    """
    # The class would only choose between equal pulses, so it is not exchanged with them.
    valid = readings.where(is_valid_reading()).withColumn("category", F.lit(None).cast("string"))
    daily = latest_per_day(valid, values=("pulse",))
    in_order = Window.partitionBy("ts_number").orderBy("datetime")
    gap_before = F.datediff("datetime", F.lag("datetime").over(in_order))
    gap_after = F.datediff(F.lead("datetime").over(in_order), "datetime")
    # A day halfway between two observed ones belongs to the earlier.
    first = F.coalesce(F.date_sub("datetime", F.floor((gap_before - 1) / 2).cast("int")), F.lit(PERIOD_START))
    last = F.coalesce(F.date_add("datetime", F.floor(gap_after / 2).cast("int")), F.lit(PERIOD_END))
    spans = daily.withColumns({"first": first, "last": last}).join(canonical_labels(readings).select("ts_number", "category"), "ts_number")
    return (spans.select("ts_number", "category", "pulse", F.col("datetime").alias("observed"),
                         F.explode(F.sequence("first", "last")).alias("datetime"))
            .select("datetime", "pulse", "category", "ts_number", (F.col("datetime") != F.col("observed")).alias("filled")))


# SQL of complete_daily_panel over a view named `readings`.
COMPLETE_DAILY_PANEL_SQL = """
WITH valid AS (
  SELECT trim(ts_number) AS ts_number, datetime, pulse, loaded_at FROM readings
  WHERE trim(ts_number) <> '' AND datetime BETWEEN DATE '2021-01-01' AND DATE '2021-03-31'
    AND pulse BETWEEN 20 AND 250 AND NOT isnan(pulse)
    AND lower(trim(category)) IN ('pro_athlete', 'athlete', 'non_athlete')
), daily AS (
  SELECT ts_number, datetime, pulse FROM valid
  QUALIFY row_number() OVER (PARTITION BY ts_number, datetime ORDER BY loaded_at DESC, pulse DESC) = 1
), votes AS (
  SELECT ts_number, category, count(*) AS n FROM (
    SELECT DISTINCT trim(ts_number) AS ts_number, lower(trim(category)) AS category, datetime, pulse, block, loaded_at
    FROM readings WHERE lower(trim(category)) IN ('pro_athlete', 'athlete', 'non_athlete'))
  GROUP BY ALL
), labels AS (
  SELECT ts_number, category FROM votes QUALIFY row_number() OVER (PARTITION BY ts_number ORDER BY n DESC, category) = 1
), days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2021-01-01', DATE '2021-03-31', INTERVAL 1 DAY) AS t(d)
)
SELECT day AS datetime, pulse, category, ts_number, day <> datetime AS filled
FROM daily JOIN labels USING (ts_number) CROSS JOIN days
QUALIFY row_number() OVER (PARTITION BY ts_number, day ORDER BY abs(day - datetime), datetime) = 1
"""
