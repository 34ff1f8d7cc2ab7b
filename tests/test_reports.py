"""Stored classification reports, number texts and released caches."""

from __future__ import annotations
from pulseframe.plans import jobs
from pulseframe.plans.classify import classify_observations
from pulseframe.tables import read_table
from tests.conftest import tables


def test_classification_stores_its_report(spark):
    run = classify_observations(spark, read_table(spark, tables("sf0.01"), "readings"))
    rows = spark.read.parquet(f"{run.output_dir}/predictions").collect()
    stored = spark.read.parquet(f"{run.output_dir}/metrics").first()
    assert abs(stored["accuracy"] - sum(r["category"] == r["prediction"] for r in rows) / len(rows)) < 1e-9
    table = spark.read.parquet(f"{run.output_dir}/confusion").collect()
    assert sum(v for r in table for v in r if isinstance(v, int)) == len(rows)


def test_streams_release_their_cache(spark):
    spark.catalog.clearCache()
    jobs.stream_ingest_readings(spark, tables("sf0.001")).count()
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_panels_of_thirty_days(spark):
    options = {"blocks": 2, "series_per_block": 3, "days": 30}
    assert jobs.synthetic_panel(spark, tables("sf0.001"), **options).count() == 2 * 3 * 30
    assert jobs.synthetic_load_test_blocks(spark, tables("sf0.001"), **options).count() == 2 * 3 * 30
