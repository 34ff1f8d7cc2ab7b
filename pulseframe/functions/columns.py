"""Column expressions for observation tables.

All of these are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and run on the executors.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three fitness classes, as the observation tables spell them.
CLASSES = ("pro_athlete", "athlete", "non_athlete")

# The observation period: 90 daily readings from 2021-01-01 to 2021-03-31.
PERIOD_START = _dt.date(2021, 1, 1)
PERIOD_DAYS = 90
PERIOD_END = PERIOD_START + _dt.timedelta(days=PERIOD_DAYS - 1)

# Plausible resting pulse, beats per minute, inclusive.
PULSE_MIN = 20.0
PULSE_MAX = 250.0

# Seed and train share of the keyed 70/30 split.
SPLIT_SEED = 12345
SPLIT_TRAIN_PER_10000 = 7000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def series_id(ts_number: Column | str = "ts_number") -> Column:
    """Series id with surrounding spaces removed."""
    return F.trim(_col(ts_number))


def canonical_class(category: Column | str = "category") -> Column:
    """Category trimmed and lower-cased when it is one of CLASSES, else null."""
    c = F.lower(F.trim(_col(category)))
    return F.when(c.isin(*CLASSES), c)


def in_period(day: Column | str = "datetime",
              start: _dt.date = PERIOD_START, end: _dt.date = PERIOD_END) -> Column:
    """True when the day lies in the observation period (null days are not)."""
    d = _col(day)
    return d.isNotNull() & (d >= F.lit(start)) & (d <= F.lit(end))


def plausible_pulse(pulse: Column | str = "pulse") -> Column:
    """True for a finite pulse within PULSE_MIN..PULSE_MAX; null and NaN fail."""
    p = _col(pulse)
    return p.isNotNull() & ~F.isnan(p) & (p >= PULSE_MIN) & (p <= PULSE_MAX)


def has_id(ts_number: Column | str = "ts_number") -> Column:
    """True when the trimmed id is neither null nor empty."""
    s = series_id(ts_number)
    return s.isNotNull() & (s != "")


def rejection_reason(ts_number: Column | str = "ts_number", day: Column | str = "datetime",
                     pulse: Column | str = "pulse", category: Column | str = "category") -> Column:
    """First failing validation rule of a reading, or null for a valid one.

    Rules are checked in order: bad_id, bad_date, bad_pulse, bad_category.
    """
    return (F.when(~has_id(ts_number), F.lit("bad_id"))
            .when(~in_period(day), F.lit("bad_date"))
            .when(~plausible_pulse(pulse), F.lit("bad_pulse"))
            .when(canonical_class(category).isNull(), F.lit("bad_category")))


def is_valid_reading(ts_number: Column | str = "ts_number", day: Column | str = "datetime",
                     pulse: Column | str = "pulse", category: Column | str = "category") -> Column:
    """True when a reading passes every validation rule."""
    return (has_id(ts_number) & in_period(day) & plausible_pulse(pulse)
            & canonical_class(category).isNotNull())


def text_hash32(text: Column | str) -> Column:
    """First eight hex digits of the MD5 of the text, as an unsigned 32-bit integer."""
    return F.conv(F.substring(F.md5(_col(text)), 1, 8), 16, 10).cast("bigint")


def in_train_split(ts_number: Column | str = "ts_number", seed: int = SPLIT_SEED,
                   train_per_10000: int = SPLIT_TRAIN_PER_10000) -> Column:
    """Keyed split: True for training when H('<seed>:' || id) mod 10000 < train_per_10000.

    The side depends only on the id text, never on partitioning or row order.
    """
    h = text_hash32(F.concat(F.lit(f"{seed}:"), _col(ts_number)))
    return F.pmod(h, F.lit(10000)) < train_per_10000


def round_half_even(value: Column | str, scale: int = 0) -> Column:
    """Round to `scale` decimals with exact halves going to the even neighbour."""
    return F.bround(_col(value), scale)


def observation_date(ts: Column | str) -> Column:
    """The calendar day of a timestamp."""
    return F.to_date(_col(ts))


def series_key(*parts: Column | str) -> Column:
    """Series id made of its parts cast to text and joined with '_'."""
    return F.concat_ws("_", *[_col(p).cast("string") for p in parts])


def calendar_days(start: _dt.date = PERIOD_START, periods: int = PERIOD_DAYS) -> Column:
    """array<date> of `periods` consecutive days from `start`; explode it to get one row per day."""
    return F.sequence(F.lit(start), F.date_add(F.lit(start), periods - 1))


def day_delay_hours(loaded_at: Column | str = "loaded_at", day: Column | str = "datetime") -> Column:
    """Hours from the start of the day after `day` to `loaded_at` (fractional, may be negative)."""
    start_next = F.date_add(_col(day), 1).cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", start_next, _col(loaded_at).cast("timestamp_ntz")) / 3.6e9
