"""Changes within a series: unusual days and lasting shifts of its level.

Both work on one value per series and day, reduced before the shuffle, so a series
with many readings a day weighs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.functions.columns import PERIOD_START, is_valid_reading
from pulseframe.operators.cleaning import CLEAN_READINGS_SQL
from pulseframe.operators.upsert import latest_per_day

# Days before a day that make its baseline, and how many of them must be observed.
BASELINE_DAYS = 28
BASELINE_MIN_DAYS = 14
# Deviations from the baseline beyond which a day is unusual, and the least deviation: readings are whole beats.
UNUSUAL_SCORE = 3.0
LEAST_SD = 1.0
# Observed days that each side of a level shift must have.
SHIFT_MIN_DAYS = 7
# Allowance for rounding when scores or gains are compared.
SCORE_TOLERANCE = 1e-9
GAIN_TOLERANCE = 1e-6


def daily_values(readings: DataFrame) -> DataFrame:
    """The valid pulse loaded last for each series and day, the larger on ties: ts_number, datetime, pulse."""
    return latest_per_day(readings.where(is_valid_reading())).select("ts_number", "datetime", "pulse")


def flag_unusual_days(readings: DataFrame) -> DataFrame:
    """Days whose pulse departs from the series' own level on the 28 days before.

    Days with fewer than 14 observed days before them in that time are not judged.
    Flagged days stay in later baselines, so a lasting change is reported at its
    start only.
    """
    day = F.datediff("datetime", F.lit(PERIOD_START))
    before = Window.partitionBy("ts_number").orderBy(day).rangeBetween(-BASELINE_DAYS, -1)
    judged = (daily_values(readings)
              .select("*", F.count("pulse").over(before).alias("_days"), F.avg("pulse").over(before).alias("baseline_mean"),
                      F.stddev_samp("pulse").over(before).alias("baseline_sd"))
              .where(F.col("_days") >= BASELINE_MIN_DAYS))
    score = (F.col("pulse") - F.col("baseline_mean")) / F.greatest("baseline_sd", F.lit(LEAST_SD))
    return judged.drop("_days").withColumn("score", score).where(F.abs("score") > UNUSUAL_SCORE + SCORE_TOLERANCE)


def detect_level_shifts(readings: DataFrame, min_days: int = SHIFT_MIN_DAYS) -> DataFrame:
    """The day that best splits each series into two levels, and how much of its variation the split explains.

    The best split lowers the sum of squared deviations most when each part has its
    own mean; the earliest of equally good ones counts.  Series with fewer than
    2 * `min_days` observed days are left out.  `explained` is null for a series
    that never varies.
    """
    if min_days < 1:
        raise ValueError("each side of a split needs at least one day")
    whole = Window.partitionBy("ts_number")
    so_far = whole.orderBy("datetime").rowsBetween(Window.unboundedPreceding, -1)
    values = (daily_values(readings)
              .select("*", F.count("*").over(whole).alias("days"), F.sum("pulse").over(whole).alias("_sum"),
                      (F.var_pop("pulse").over(whole) * F.count("*").over(whole)).alias("_squares"),
                      (F.min("pulse").over(whole) < F.max("pulse").over(whole)).alias("_varies"),
                      F.count("*").over(so_far).alias("_n"), F.sum("pulse").over(so_far).alias("_before")))
    rest = F.col("days") - F.col("_n")
    means = {"mean_before": F.col("_before") / F.col("_n"), "mean_after": (F.col("_sum") - F.col("_before")) / rest}
    splits = (values.where((F.col("_n") >= min_days) & (rest >= min_days)).withColumns(means)
              .withColumn("_gain", F.col("_n") * rest / F.col("days") * F.pow(F.col("mean_before") - F.col("mean_after"), 2))
              .withColumn("_best", F.max("_gain").over(whole))
              .where(F.col("_gain") >= F.col("_best") - GAIN_TOLERANCE))
    chosen = splits.groupBy("ts_number").agg(F.min_by(
        F.struct("days", F.col("datetime").alias("change_day"), "mean_before", "mean_after",
                 F.when(F.col("_varies"), F.col("_gain") / F.col("_squares")).alias("explained")), "datetime").alias("s"))
    return chosen.select("ts_number", F.col("s.days").cast("int").alias("days"), "s.change_day", "s.mean_before",
                         "s.mean_after", "s.explained")


_DAILY = "WITH clean AS (" + CLEAN_READINGS_SQL + """), daily AS (
  SELECT ts_number, datetime, pulse FROM clean
  QUALIFY row_number() OVER (PARTITION BY ts_number, datetime ORDER BY loaded_at DESC, pulse DESC) = 1
)"""

# SQL of flag_unusual_days over a view named `readings`.
UNUSUAL_DAYS_SQL = _DAILY + """
, baselines AS (
  SELECT d.ts_number, d.datetime, d.pulse, avg(b.pulse) AS baseline_mean, stddev_samp(b.pulse) AS baseline_sd
  FROM daily d JOIN daily b ON b.ts_number = d.ts_number AND d.datetime - b.datetime BETWEEN 1 AND 28
  GROUP BY ALL HAVING count(*) >= 14
)
SELECT *, (pulse - baseline_mean) / greatest(baseline_sd, 1) AS score FROM baselines
WHERE abs((pulse - baseline_mean) / greatest(baseline_sd, 1)) > 3 + 1e-9
"""

# SQL of detect_level_shifts over a view named `readings`; each split's parts are compared as they stand.
LEVEL_SHIFTS_SQL = _DAILY + """
, splits AS (
  SELECT s.ts_number, s.datetime AS change_day, count(*) AS days,
         avg(v.pulse) FILTER (WHERE v.datetime < s.datetime) AS mean_before,
         avg(v.pulse) FILTER (WHERE v.datetime >= s.datetime) AS mean_after,
         var_pop(v.pulse) * count(*) AS squares,
         squares - var_pop(v.pulse) FILTER (WHERE v.datetime < s.datetime) * count(*) FILTER (WHERE v.datetime < s.datetime)
                 - var_pop(v.pulse) FILTER (WHERE v.datetime >= s.datetime) * count(*) FILTER (WHERE v.datetime >= s.datetime) AS gain
  FROM daily s JOIN daily v ON v.ts_number = s.ts_number
  GROUP BY s.ts_number, s.datetime
  HAVING count(*) FILTER (WHERE v.datetime < s.datetime) >= 7 AND count(*) FILTER (WHERE v.datetime >= s.datetime) >= 7
), best AS (SELECT *, max(gain) OVER (PARTITION BY ts_number) AS top FROM splits)
SELECT ts_number, CAST(days AS INTEGER) AS days, change_day, mean_before, mean_after,
       CASE WHEN squares > 1e-9 THEN gain / squares END AS explained
FROM best WHERE gain >= top - 1e-6
QUALIFY row_number() OVER (PARTITION BY ts_number ORDER BY change_day) = 1
"""
