"""Reading history, level shifts, calibration and the value of statistics and days."""

from __future__ import annotations

import datetime as dt
import random
from itertools import accumulate

import pytest

from pulseframe.operators import history, monitoring, reliability
from pulseframe.plans import jobs
from pulseframe.tables import read_table
from tests.conftest import tables

READINGS = "datetime date, pulse double, category string, ts_number string, block long, loaded_at timestamp_ntz"


def test_history_of_repeated_odd_and_restored_values(spark):
    day, loads = dt.date(2021, 1, 5), [dt.datetime(2021, 1, 6 + i) for i in range(6)]
    nan = float("nan")
    values = [(60.0, 0), (60.0, 1), (nan, 2), (nan, 3), (None, 4), (60.0, 5), (50.0, 5)]
    rows = [(day, p, "athlete", " 1_1", 1, loads[i]) for p, i in values] + [(None, 1.0, "athlete", "1_1", 1, loads[0])]
    random.Random(1).shuffle(rows)
    found = history.reading_history(spark.createDataFrame(rows + rows[:3], READINGS)).orderBy("valid_from").collect()
    assert [(str(r["pulse"]), r["valid_from"], r["valid_to"]) for r in found] == [
        ("60.0", loads[0], loads[2]), ("nan", loads[2], loads[4]), ("None", loads[4], loads[5]), ("60.0", loads[5], None)]
    assert history.reading_history(spark.createDataFrame([], READINGS)).count() == 0


def test_shift_is_found_where_it_was_made(spark):
    start = dt.date(2021, 1, 1)
    rows = [(start + dt.timedelta(i), 60.0 + (i % 2) + 10 * (i >= 20), "athlete", "1_1", 1, dt.datetime(2021, 4, 1)) for i in range(40)]
    rows += [(start + dt.timedelta(i), 55.0, "athlete", "1_2", 1, dt.datetime(2021, 4, 1)) for i in range(14)]
    rows += [(start + dt.timedelta(i), 55.0, "athlete", "1_3", 1, dt.datetime(2021, 4, 1)) for i in range(13)]
    readings = spark.createDataFrame(rows, READINGS)
    moved, steady = monitoring.detect_level_shifts(readings).orderBy("ts_number").collect()
    assert (moved["days"], moved["change_day"], moved["mean_before"], moved["mean_after"]) == (40, dt.date(2021, 1, 21), 60.5, 70.5)
    assert moved["explained"] == pytest.approx(1 - 10 / 1010)
    assert steady["change_day"] == dt.date(2021, 1, 8) and steady["explained"] is None
    flagged = monitoring.flag_unusual_days(readings).orderBy("datetime").collect()
    assert flagged[0]["datetime"] == dt.date(2021, 1, 21) and flagged[0]["score"] == pytest.approx(9.5)


def rising_fit(points: list[tuple[float, int, int]]) -> dict[float, float]:
    """Least-squares rising function by its max-min formula: points are (probability, evaluated, correct), in order."""
    best = [0.0] * len(points)
    for a in range(len(points)):
        evaluated = list(accumulate(p[1] for p in points[a:]))
        correct = list(accumulate(p[2] for p in points[a:]))
        least = 1.0
        for i in reversed(range(a, len(points))):
            least = min(least, correct[i - a] / evaluated[i - a])
            best[i] = max(best[i], least)
    return {p[0]: share for p, share in zip(points, best)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_calibration_is_the_closest_rising_function(spark, tmp_path, scale):
    found = jobs.calibrate_probabilities(spark, tables(scale), root=str(tmp_path / "run")).collect()
    assert found
    for run in {r["run_id"] for r in found}:
        rows = sorted((r["probability"], r["evaluated"], r["correct"], r["calibrated"]) for r in found if r["run_id"] == run)
        expected = rising_fit([r[:3] for r in rows])
        assert all(r[3] == pytest.approx(expected[r[0]], abs=1e-9) for r in rows)
    later = spark.createDataFrame([(found[0]["run_id"], found[0]["probability"]), ("unknown", 0.5)], "run_id string, probability double")
    kept = reliability.apply_calibration(later, str(tmp_path / "run")).collect()
    assert [r["calibrated"] for r in kept] == [pytest.approx(found[0]["calibrated"])]


def test_all_days_give_the_accuracy_of_all_readings(spark):
    rows = jobs.accuracy_by_days_observed(spark, tables("sf0.01")).orderBy("model_id", "days").collect()
    whole = {r["model_id"]: r for r in jobs.evaluate_coefficient_models(spark, tables("sf0.01")).collect()}
    assert len(rows) == 5 * len(whole)
    for r in rows:
        if r["days"] == 90:
            assert r["settled"] == 1 and r["evaluated"] == whole[r["model_id"]]["evaluated"]
            assert r["accuracy"] == pytest.approx(whole[r["model_id"]]["accuracy"])
    for a, b in zip(rows, rows[1:]):
        assert a["model_id"] != b["model_id"] or a["evaluated"] <= b["evaluated"]


def test_fewer_statistics_never_fit_better(spark):
    found = {r["left_out"]: r for r in jobs.feature_ablation(spark, tables("sf0.01")).collect()}
    assert set(found) == {"none", "mean", "std", "min", "low_quart", "median", "up_quart", "max"}
    assert len({r["evaluated"] for r in found.values()}) == 1
    assert all(found["none"]["train_log_loss"] <= r["train_log_loss"] + 0.0005 for r in found.values())
