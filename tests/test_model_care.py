"""Comparing, keeping and watching classifiers: random split, cross-validation, stored models and drift."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict

import pyspark.sql.functions as F
import pytest
from pulseframe.operators import drift
from pulseframe.plans import benchmark, jobs
from pulseframe.storage import new_run_dir, write_and_reload
from pulseframe.tables import read_table
from tests.conftest import tables


@pytest.fixture(scope="module")
def features(spark):
    return write_and_reload(jobs.clean_series_features(spark, tables("sf0.1")), new_run_dir(spark, "test-features"))


def weighted_f1(pairs):
    """Weighted F1 and accuracy of (true, predicted) pairs, from their definition."""
    total = 0.0
    for cls in {t for t, _ in pairs}:
        hits = sum(t == p == cls for t, p in pairs)
        support, predicted = sum(t == cls for t, _ in pairs), sum(p == cls for _, p in pairs)
        total += support * (2 * hits / (support + predicted))
    return total / len(pairs), sum(t == p for t, p in pairs) / len(pairs)


def test_benchmark_judges_every_candidate_on_the_same_series(spark, features):
    coefficients = read_table(spark, tables("sf0.1"), "model_coefficients")
    found = {(r["candidate"], r["fold"]): r for r in benchmark.benchmark_models(spark, features, coefficients).collect()}
    usable = features.where("std is not null").collect()
    folds = defaultdict(list)
    for r in usable:
        folds[int(hashlib.md5(f"12345:{r['ts_number']}".encode()).hexdigest()[:8], 16) % 5].append(r)
    models = defaultdict(dict)
    for c in coefficients.collect():
        models[c["model_id"]][c["class_index"]] = c
    assert set(found) == {(c, f) for f in folds for c in [*models, "logistic", "majority"]}
    names = ("mean", "std", "min", "low_quart", "median", "up_quart", "max")
    for fold, rows in folds.items():
        others = Counter(r["category"] for f, rs in folds.items() if f != fold for r in rs)
        best = min(others, key=lambda c: (-others[c], c))
        wanted = {"majority": [(r["category"], best) for r in rows]}
        for name, classes in models.items():
            def margin(k, r):
                return classes[k]["intercept"] + sum(classes[k]["coef_" + n] * r[n] for n in names)
            wanted[name] = [(r["category"], classes[max(classes, key=lambda k: (margin(k, r), -k))]["category"]) for r in rows]
        for name, pairs in wanted.items():
            f1, accuracy = weighted_f1(pairs)
            row = found[name, fold]
            assert row["evaluated"] == len(rows)
            assert row["accuracy"] == pytest.approx(accuracy, abs=1e-12) and row["weighted_f1"] == pytest.approx(f1, abs=1e-12)
        assert found["logistic", fold]["evaluated"] == len(rows) and found["logistic", fold]["accuracy"] > 0.9


def test_benchmark_of_a_single_fold_and_class(spark):
    coefficients = read_table(spark, tables("sf0.001"), "model_coefficients")
    schema = "ts_number string, category string, n long, mean double, std double, min double, low_quart double, median double, up_quart double, max double"
    one = [("1_1", "athlete", 3, 60.0, 1.0, 59.0, 59.5, 60.0, 60.5, 61.0)]
    alone = benchmark.benchmark_models(spark, spark.createDataFrame(one, schema), coefficients).collect()
    assert {r["candidate"] for r in alone} == {r["model_id"] for r in coefficients.collect()}
    many = spark.createDataFrame([(f"1_{i}", *one[0][1:]) for i in range(20)], schema)
    rows = benchmark.benchmark_models(spark, many, coefficients).where("candidate in ('logistic', 'majority')").collect()
    assert rows and all(r["accuracy"] == 1 for r in rows)
    assert benchmark.benchmark_models(spark, spark.createDataFrame([], schema), coefficients).count() == 0


def test_drift_changes_its_sign_with_the_windows(spark):
    readings, coefficients = (read_table(spark, tables("sf0.01"), t) for t in ("readings", "model_coefficients"))
    key = ("model_id", "category", "feature")
    there = {tuple(r[c] for c in key): r for r in drift.model_drift_report(readings, coefficients).collect()}
    back = {tuple(r[c] for c in key): r for r in drift.model_drift_report(readings, coefficients, drift.SINCE, drift.BEFORE).collect()}
    assert len(there) == 2 * 3 * 7 and there.keys() == back.keys()
    for k, r in there.items():
        assert r["margin_shift"] == -back[k]["margin_shift"] and r["baseline_series"] == back[k]["current_series"]
    assert any(abs(r["margin_shift"]) > 1e-6 for r in there.values())


def test_complete_panel_has_every_day_of_every_series(spark):
    panel = jobs.complete_daily_panel(spark, tables("sf0.01"))
    per = panel.groupBy("ts_number").agg(F.count("*").alias("n"), F.count_distinct("datetime").alias("days"),
                                         F.count_distinct("category").alias("classes"), F.count("pulse").alias("pulses"))
    assert per.where("n <> 90 or days <> 90 or classes <> 1 or pulses <> 90").count() == 0
    assert per.where("ts_number = '0_1'").count() == 1
