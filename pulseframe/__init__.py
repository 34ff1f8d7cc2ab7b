"""pulseframe: classify labelled daily time series with Spark.

The package turns long-format observation tables (series id, day, value,
label) into per-series statistics, trains and applies a multinomial
logistic classifier, and evaluates predictions.  Around that core it
offers the data work a team needs to run it every day: loading numbered
CSV blocks, validation and quarantine, de-duplication, keyed upserts,
completeness and delivery reports, streaming ingestion, approximate
summaries and a seeded generator of synthetic panels.

Every operator is a function from DataFrames to DataFrames built on
Spark SQL and MLlib, so the work runs on the executors and scales with
the cluster.
"""

__version__ = "0.1.0"
