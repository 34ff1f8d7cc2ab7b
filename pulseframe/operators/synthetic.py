"""Seeded synthetic panels of labelled daily pulse series.

A panel has ``blocks x series_per_block`` series named ``<block>_<subject>``
(both from 1), one reading per day.  Each series draws a class with
probability ``weight``, a level from Normal(level_mean, level_sd) and a
spread |Normal(spread_mean, spread_sd)| of its class; each day's reading is
Normal(level, spread) rounded half to even.

Every random draw is a hash of (seed, purpose, series id, day), turned into
uniforms and Box-Muller normals by column expressions.  Rows therefore do
not depend on partitioning, and the panel is generated on the executors
from ``spark.range`` with no shuffle.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseframe.functions.columns import PERIOD_DAYS, PERIOD_START, calendar_days, round_half_even, series_key
from pulseframe.storage import parallelism

PANEL_SERIES_PER_BLOCK = 500
# Target rows per generated partition.
ROWS_PER_PARTITION = 4_000_000

_TWO_POW_53 = float(2 ** 53)


def hashed_uniform(seed: int, purpose: str, *parts: Column) -> Column:
    """A uniform draw in (0, 1) from a 64-bit hash of the seed, a purpose tag and key columns."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *parts)
    return (F.shiftrightunsigned(h, 11).cast("double") + 0.5) / _TWO_POW_53


def hashed_normal(seed: int, purpose: str, *parts: Column) -> Column:
    """A standard normal draw (Box-Muller) from two hashed uniforms."""
    u1 = hashed_uniform(seed, purpose + ":u1", *parts)
    u2 = hashed_uniform(seed, purpose + ":u2", *parts)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def _class_slots(class_params: DataFrame, slots: int) -> DataFrame:
    """Each class with the range of draws [low, high) that picks it, in every slot that the range touches.

    The unit interval has `slots` equal slots, so a draw finds its class by an
    equality join on the slot, however many classes there are.
    """
    in_order = Window.orderBy("category")  # one row per class
    share = F.col("weight") / F.sum("weight").over(Window.partitionBy())
    ranges = (class_params.withColumn("share", share)
              .withColumn("high", F.sum("share").over(in_order))
              .withColumn("low", F.coalesce(F.lag("high").over(in_order), F.lit(0.0)))
              .withColumn("high", F.when(F.lead("high").over(in_order).isNull(), 2.0).otherwise(F.col("high"))))
    last = F.least(F.floor(F.col("high") * slots), F.lit(slots - 1))
    return ranges.where("low < high").withColumn("slot", F.explode(F.sequence(F.least(F.floor(F.col("low") * slots), F.lit(slots - 1)), last)))


def synthetic_series(spark: SparkSession, class_params: DataFrame, blocks: int,
                     series_per_block: int = PANEL_SERIES_PER_BLOCK, seed: int = 0,
                     days: int = PERIOD_DAYS) -> DataFrame:
    """One row per series: id, block, class, level and spread."""
    n_series = int(blocks) * int(series_per_block)
    parts = max(parallelism(spark),
                math.ceil(n_series * max(days, 1) / ROWS_PER_PARTITION))
    base = spark.range(0, n_series, numPartitions=parts)
    block = (F.col("id") / series_per_block).cast("bigint") + 1
    subject = F.col("id") % series_per_block + 1
    slots = max(class_params.count(), 1)
    s = (base.select(series_key(block, subject).alias("ts_number"), block.alias("block"))
         .withColumn("draw", hashed_uniform(seed, "class", F.col("ts_number")))
         .withColumn("slot", F.floor(F.col("draw") * slots)))
    s = s.join(_class_slots(class_params, slots), "slot").where("draw >= low and draw < high")
    level = F.col("level_mean") + F.col("level_sd") * hashed_normal(seed, "level", F.col("ts_number"))
    spread = F.abs(F.col("spread_mean") + F.col("spread_sd") * hashed_normal(seed, "spread", F.col("ts_number")))
    return s.select("ts_number", "block", "category", level.alias("level"), spread.alias("spread"))


def synthetic_panel(spark: SparkSession, class_params: DataFrame, blocks: int,
                    series_per_block: int = PANEL_SERIES_PER_BLOCK, days: int = PERIOD_DAYS,
                    seed: int = 0, start: _dt.date = PERIOD_START) -> DataFrame:
    """The observation panel: datetime, pulse, category, ts_number; one row per series and day."""
    series = synthetic_series(spark, class_params, blocks, series_per_block, seed, days)
    daily = series.select("*", F.posexplode(calendar_days(start, days)).alias("day", "datetime"))
    z = hashed_normal(seed, "pulse", F.col("ts_number"), F.col("day"))
    return daily.select(
        "datetime",
        round_half_even(F.col("level") + F.col("spread") * z).alias("pulse"),
        "category", "ts_number")
