"""Generated panels, approximate summaries and CSV block round trips."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pyspark.sql.functions as F
import pytest

from pulseframe.operators import approx, cleaning, synthetic
from pulseframe.tables import read_table
from tests.conftest import tables


@pytest.fixture(scope="module")
def params(spark):
    return read_table(spark, tables("sf0.001"), "class_params")


def test_panel_shape_and_determinism(spark, params, monkeypatch):
    a = synthetic.synthetic_panel(spark, params, blocks=3, series_per_block=40, seed=11)
    assert a.count() == 3 * 40 * 90
    assert a.filter(" OR ".join(f"{c} IS NULL" for c in a.columns)).count() == 0
    assert a.select("ts_number", "datetime").distinct().count() == a.count()
    monkeypatch.setattr(synthetic, "ROWS_PER_PARTITION", 997)
    b = synthetic.synthetic_panel(spark, params, blocks=3, series_per_block=40, seed=11)
    assert b.rdd.getNumPartitions() != a.rdd.getNumPartitions()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = synthetic.synthetic_panel(spark, params, blocks=3, series_per_block=40, seed=12)
    assert a.exceptAll(c).count() > 0
    days = a.agg(F.min("datetime"), F.max("datetime")).collect()[0]
    assert (days[0], days[1]) == (dt.date(2021, 1, 1), dt.date(2021, 3, 31))


def test_panel_distribution_laws(spark, params):
    series = synthetic.synthetic_series(spark, params, blocks=20, series_per_block=500, seed=5)
    n = series.count()
    shares = {r["category"]: r["count"] for r in series.groupBy("category").count().collect()}
    for p in params.collect():
        w = p["weight"]
        se = math.sqrt(w * (1 - w) / n)
        assert abs(shares[p["category"]] / n - w) <= 3 * se
    panel = synthetic.synthetic_panel(spark, params, blocks=4, series_per_block=500, seed=5)
    means = panel.groupBy("ts_number", "category").agg(F.avg("pulse").alias("m"))
    for p in params.collect():
        stats = means.filter(F.col("category") == p["category"]).agg(F.avg("m"), F.count("m")).collect()[0]
        se = math.sqrt(p["level_sd"] ** 2 + (p["spread_mean"] ** 2 + p["spread_sd"] ** 2) / 90) / math.sqrt(stats[1])
        assert abs(stats[0] - p["level_mean"]) <= 3 * se
    whole = panel.filter(F.col("pulse") != F.round("pulse")).count()
    assert whole == 0


def _ranks_ok(values: list[float], q: float, p: float, tol: float) -> bool:
    n = len(values)
    lo = sum(1 for v in values if v < q)
    hi = sum(1 for v in values if v <= q)
    slack = max(tol * n, 1.0)
    return q in values and lo - slack <= p * n <= hi + slack


def test_approx_quartiles_within_rank_error(spark):
    readings = read_table(spark, tables("sf0.01"), "readings")
    got = {(r["ts_number"], r["category"]): r for r in approx.approx_series_quartiles(readings).collect()}
    values: dict = {}
    for r in readings.select("ts_number", "category", "pulse").collect():
        if r["pulse"] is not None:
            values.setdefault((r["ts_number"], r["category"]), []).append(r["pulse"])
    checked = 0
    for key, vals in values.items():
        if any(math.isnan(v) for v in vals):
            continue
        for col, p in (("low_quart", 0.25), ("median", 0.5), ("up_quart", 0.75)):
            assert _ranks_ok(vals, got[key][col], p, 0.01), (key, col)
        checked += 1
    assert checked > 1000


def test_approx_deciles_within_rank_error(spark):
    readings = read_table(spark, tables("sf0.01"), "readings")
    clean = cleaning.clean_readings(readings)
    values: dict = {}
    for r in clean.select("category", "pulse").collect():
        values.setdefault(r["category"], []).append(r["pulse"])
    rows = approx.approx_category_percentiles(readings).collect()
    assert len(rows) == 9 * len(values)
    for r in rows:
        assert _ranks_ok(values[r["category"]], r["value"], r["p"], 0.001), r


def test_approx_distinct_close_and_exact_when_small(spark):
    readings = read_table(spark, tables("sf0.1"), "readings")
    exact = {(r["block"], r["category"]): r["n"] for r in readings.select(
        "block", cleaning.canonical_class("category").alias("category"), F.trim("ts_number").alias("t"))
        .groupBy("block", "category").agg(F.countDistinct("t").alias("n")).collect()}
    est = {(r["block"], r["category"]): r["series"] for r in approx.approx_distinct_series(readings).collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        if n < 100:
            assert est[key] == n, key
        else:
            assert abs(est[key] - n) <= 0.05 * n, key


# Made-up rows whose text needs quoting: commas, quotes, line breaks, padding.
TRICKY = [
    (dt.date(2021, 1, 1), 60.0, 'ath, "quoted"\nline', " 1_1 ", 1, None),
    (dt.date(2021, 1, 2), float("nan"), "", "1_1", 1, None),
    (None, None, None, "1_1", 1, None),
    (dt.date(2021, 1, 3), 61.5, "athlete\r\nx", "12_3", 12, None),
    (dt.date(2021, 1, 3), 61.5, "athlete\r\nx", "12_3", 12, None),
    (dt.date(2021, 1, 4), 62.0, "athlete", "junk id", 5, None),
]
SCHEMA = "datetime date, pulse double, category string, ts_number string, block bigint, loaded_at timestamp_ntz"
