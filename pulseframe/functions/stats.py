"""Aggregate expressions for describing series.

The seven statistics are the ones the classifier uses as features:
mean, sample standard deviation, minimum, the three quartiles with linear
interpolation, and maximum.  The quartiles come from one exact
``percentile`` aggregate over an array of probabilities, so each group
keeps a single value-count buffer instead of three.  That buffer is a map
from distinct value to count and merges map-side, so a series with
billions of whole-number readings still holds only a few hundred entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Output names of the seven statistics, in feature order.
STAT_NAMES = ("mean", "std", "min", "low_quart", "median", "up_quart", "max")
QUARTILES = (0.25, 0.5, 0.75)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def describe(df: DataFrame, keys: list[str] | str, value: Column | str = "pulse",
             count_name: str | None = None) -> DataFrame:
    """Group by `keys` and return the keys, an optional row count, then the seven statistics.

    Nulls are skipped; a group without values gets nulls.  NaN sorts above
    every number, so it surfaces in max, the upper percentiles, mean and std.
    ``std`` is the sample standard deviation, null below two values.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    v = _col(value)
    aggs = []
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    aggs += [
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.percentile(v, list(QUARTILES)).alias("_quartiles"),
        F.max(v).alias("max"),
    ]
    out = df.groupBy(*keys).agg(*aggs)
    q = F.col("_quartiles")
    head = keys + ([count_name] if count_name else [])
    return out.select(*head, "mean", "std", "min",
                      q[0].alias("low_quart"), q[1].alias("median"), q[2].alias("up_quart"),
                      "max")
