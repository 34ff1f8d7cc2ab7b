"""Per-series statistics: worked edge cases and invariance properties."""

from __future__ import annotations

import math

import pytest

from pulseframe.functions.stats import describe
from pulseframe.operators import cleaning, features
from pulseframe.tables import read_table
from tests.conftest import tables

NAN = float("nan")

# (values, expected mean, std, min, low_quart, median, up_quart, max)
CASES = [
    ([60.0, 62.0, 64.0, 70.0], (64.0, 4.320494, 60.0, 61.5, 63.0, 65.5, 70.0)),
    ([50.0], (50.0, None, 50.0, 50.0, 50.0, 50.0, 50.0)),
    ([80.0, None, 82.0], (81.0, 1.414214, 80.0, 80.5, 81.0, 81.5, 82.0)),
    ([None], (None, None, None, None, None, None, None)),
    ([1.0, NAN], (NAN, NAN, 1.0, NAN, NAN, NAN, NAN)),
]


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(b):
        return math.isnan(a)
    return abs(a - b) < 1e-6


def test_describe_edge_cases(spark):
    rows = [(str(i), v) for i, (values, _) in enumerate(CASES) for v in values]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r for r in describe(df, "k", "v").collect()}
    for i, (_values, expected) in enumerate(CASES):
        r = got[str(i)]
        actual = tuple(r[c] for c in features.FEATURE_COLUMNS)
        assert all(_same(a, e) for a, e in zip(actual, expected)), (i, actual, expected)


def test_series_with_two_labels_gives_two_rows(spark):
    df = spark.createDataFrame([("1_1", "athlete", 60.0), ("1_1", "pro_athlete", 50.0),
                                ("1_1", None, 55.0)], "ts_number string, category string, pulse double")
    assert features.series_features(df).count() == 3


def test_features_ignore_row_order_and_partitioning(spark):
    readings = read_table(spark, tables("sf0.01"), "readings")
    import pyspark.sql.functions as F

    def rounded(df):
        # Sums in another order differ in the last bits only.
        return df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])

    a = rounded(features.clean_series_features(readings))
    b = rounded(features.clean_series_features(readings.repartition(13).orderBy("pulse")))
    diff = a.exceptAll(b).count() + b.exceptAll(a).count()
    assert diff == 0


def test_quartiles_are_ordered(spark):
    readings = read_table(spark, tables("sf0.01"), "readings")
    f = features.clean_series_features(readings)
    bad = f.filter("NOT (min <= low_quart AND low_quart <= median AND median <= up_quart AND up_quart <= max)")
    assert bad.count() == 0


def test_describe_plan_has_one_percentile_buffer_and_no_python(spark):
    readings = read_table(spark, tables("sf0.01"), "readings")
    plan = features.series_features(readings)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("partial_percentile") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("value,expected", [(62.5, 62.0), (63.5, 64.0), (64.0, 64.0), (64.45, 64.0)])
def test_round_half_even(spark, value, expected):
    df = spark.createDataFrame([("1_1", value)], "ts_number string, pulse double")
    assert cleaning.round_readings_half_even(df).collect()[0]["pulse"] == expected


def test_clean_readings_counts_spellings_once(spark):
    import datetime as dt
    day, at = dt.date(2021, 1, 5), dt.datetime(2021, 1, 6, 8, 0)
    rows = [(day, 60.0, "athlete", "1_1", 1, at), (day, 60.0, " ATHLETE", "1_1 ", 1, at),
            (day, 60.0, "athlete", "1_1", 1, at + dt.timedelta(days=3)),
            (day, 19.0, "athlete", "1_1", 1, at), (day, 60.0, "coach", "1_1", 1, at),
            (dt.date(2022, 1, 5), 60.0, "athlete", "1_1", 1, at), (day, 60.0, "athlete", "  ", 1, at)]
    df = spark.createDataFrame(rows, "datetime date, pulse double, category string, ts_number string, "
                                     "block bigint, loaded_at timestamp_ntz")
    clean = cleaning.clean_readings(df).collect()
    assert len(clean) == 2
    assert {r["category"] for r in clean} == {"athlete"}
    reasons = sorted(r["reason"] for r in cleaning.rejected_readings(df).collect())
    assert reasons == ["bad_category", "bad_date", "bad_id", "bad_pulse"]
