"""Work is spread so that a task's share does not grow with the table."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from pulseframe.operators import cleaning, drift
from pulseframe.plans import jobs

SCHEMA = "datetime date, pulse double, category string, ts_number string, block long, loaded_at timestamp_ntz"
DAY = dt.date(2021, 1, 1)


def reading(series, day=0, pulse=60.0, load_day=1):
    date = None if day is None else DAY + dt.timedelta(day)
    return (date, pulse, "athlete", series, 1, dt.datetime(2021, 4, load_day))


def exchanges(df, capsys):
    capsys.readouterr()
    df.explain()
    return re.findall(r"Exchange (\w+)\(([^)]*)\)", capsys.readouterr().out)


def test_feature_vectors_read_stored_features(spark, tmp_path):
    rows = [reading("1_1", d, 50.0 + d) for d in range(4)] + [reading("1_2", d, 60.0 + d) for d in range(3)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/readings.parquet")
    vectors = jobs.feature_vectors(spark, str(tmp_path))
    assert {r.ts_number: r.features[0] for r in vectors.collect()} == {"1_1": 51.5, "1_2": 61.0}
    assert not [f for f in vectors.inputFiles() if "readings.parquet" in f]


def test_readings_cleaned_by_series_stay_together_but_for_a_large_series(spark):
    rows = [reading(f"1_{s}", d, load_day=1 + d) for s in range(40) for d in range(7)]
    rows += [reading("0_1", d % 7, 50.0 + d, load_day=1 + d % 7) for d in range(140)]
    odd = [reading(" 1_1"), reading(""), reading(None), reading("1_2", None), (DAY, 60.0, "Athlete ", "1_3", None, None)]
    readings = spark.createDataFrame(rows + rows[:50] + odd * 2, SCHEMA)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        clean = cleaning.clean_readings(readings, by_series=True)
        places = clean.select("ts_number", F.spark_partition_id().alias("task")).distinct().collect()
        assert sorted(map(str, clean.collect())) == sorted(map(str, cleaning.clean_readings(readings).collect()))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len([r for r in places if r.ts_number == "0_1"]) > 1
    assert len(places) <= 41 + len({r.task for r in places})


def test_drift_describes_the_readings_of_both_windows_once(spark, capsys):
    # The windows meet at load day 4; 1_2 is loaded in both, and one reading has no load time.
    rows = [reading("1_1", d, 50.0 + d) for d in range(3)] + [reading("1_2", d, 60.0 + d, load_day=2 + d) for d in range(4)]
    rows += [reading("1_2", 1, 61.0, load_day=3), (DAY, 99.0, "athlete", "1_1", 1, None)]
    names = [f"coef_{c}" for c in drift.FEATURE_COLUMNS]
    models = spark.createDataFrame([("m", 0, "athlete", *[1.0] * 7), ("m", 1, "non_athlete", *[3.0] * 7)],
                                   ["model_id", "class_index", "category", *names])
    split = dt.datetime(2021, 4, 4)
    report = drift.model_drift_report(spark.createDataFrame(rows, SCHEMA), models, (None, split), (split, None))
    capsys.readouterr()
    report.explain()
    plan = capsys.readouterr().out
    assert plan.count("Generate explode") == 1 and plan.count("rangepartitioning(ts_number") == 1
    found = {(r.category, r.feature): r for r in report.collect()}
    assert len(found) == 14
    mean, none = found["athlete", "mean"], found["non_athlete", "mean"]
    assert (mean.baseline_series, mean.current_series, mean.baseline_mean, mean.current_mean, mean.margin_shift) == (2, 1, 55.75, 62.5, -6.75)
    assert (mean.current_sd, none.baseline_series, none.current_series, none.baseline_mean, none.margin_shift) == (None, 0, 0, None, None)
