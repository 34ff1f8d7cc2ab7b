"""Runnable jobs over a folder of tables.

Each job takes a SparkSession and the folder holding the tables
(``readings``, ``landing_files``, ``blocks``, ``predictions``,
``class_params``, ``model_coefficients`` as ``<name>.parquet``), runs one
piece of the data work on Spark and returns the result as a DataFrame.
Jobs that produce a curated table write it below the session's shared
checkpoint folder and return the written table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe import tables as T
from pulseframe.functions.columns import in_train_split
from pulseframe.operators import (
    approx, cleaning, drift, evaluation, features, history, manifest, model, monitoring, panel, quality, reliability, synthetic, upsert,
)
from pulseframe.plans import benchmark, feature_value, refresh, scoring
from pulseframe.plans.classify import classify_observations, fitted_coefficients
from pulseframe.sources import csv_files, landing
from pulseframe.storage import new_run_dir, parallelism, write_and_reload
from pulseframe.streaming import landing_ingest as li
from pulseframe.streaming import readings_stream as rs


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, T.OBSERVATIONS)


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, T.LANDING)


def _predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, T.PREDICTIONS)


# --- observation table: features -------------------------------------------------

def series_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven statistics per series and recorded class over rows as loaded; writes the feature table."""
    out = new_run_dir(spark, "series_features")
    return write_and_reload(features.series_features(_readings(spark, tables_dir)), out)


def clean_series_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven statistics and row count per series and canonical class over clean readings; writes them."""
    out = new_run_dir(spark, "clean_series_features")
    return write_and_reload(features.clean_series_features(_readings(spark, tables_dir)), out)


def category_pulse_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven statistics of pulse per class over all clean readings."""
    return features.category_pulse_summary(_readings(spark, tables_dir))


# --- observation table: cleaning ---------------------------------------------------

def clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean observation table; writes it and the rejected rows (with reasons) as quarantine."""
    readings = _readings(spark, tables_dir)
    out = new_run_dir(spark, "clean_readings")
    cleaning.rejected_readings(readings).write.parquet(f"{out}/quarantine")
    return write_and_reload(cleaning.clean_readings(readings), f"{out}/clean")


def quarantine_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected readings per block and reason."""
    return cleaning.quarantine_counts(_readings(spark, tables_dir))


def dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows with their number of copies."""
    return cleaning.dedupe_readings(_readings(spark, tables_dir))


def round_readings_half_even(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with pulse rounded to a whole number, halves to even."""
    return cleaning.round_readings_half_even(_readings(spark, tables_dir))


def canonical_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One class per series by majority of its rows."""
    return cleaning.canonical_labels(_readings(spark, tables_dir))


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series whose rows carry more than one class."""
    return cleaning.label_conflicts(_readings(spark, tables_dir))


def upsert_daily_readings(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge readings into a keyed one-value-per-series-and-day table and return it."""
    path = target or new_run_dir(spark, "daily_readings")
    return upsert.merge_into(spark, _readings(spark, tables_dir), path)


def complete_daily_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reading per series and day of the period, gaps filled from the nearest day."""
    return panel.complete_daily_panel(_readings(spark, tables_dir))


# --- observation table: reports ----------------------------------------------------

def series_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage of the 90-day period per series."""
    return quality.series_completeness(_readings(spark, tables_dir))


def missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days without a reading, per series."""
    return quality.missing_days(_readings(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time and late rows per reading day."""
    return quality.late_arrivals(_readings(spark, tables_dir))


def block_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows, series, load window and out-of-period rows per loaded block."""
    return quality.block_summary(_readings(spark, tables_dir))


def series_id_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block and subject numbers of each stored id, with a status."""
    return quality.series_id_check(_readings(spark, tables_dir))


def hot_series_report(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k series with most rows."""
    return quality.hot_series_report(_readings(spark, tables_dir), k)


def hot_series_daily_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily readings and pulse spread of the heaviest series."""
    return quality.hot_series_daily_profile(_readings(spark, tables_dir))


def category_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series and readings per class."""
    return quality.category_balance(_readings(spark, tables_dir))


def daily_category_pulse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, series and mean pulse per day and class."""
    return quality.daily_category_pulse(_readings(spark, tables_dir))


def preview_readings(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first n rows in a repeatable order."""
    return quality.preview_readings(_readings(spark, tables_dir), n)


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations, series, feature rows and their train/test split, in one row."""
    readings = _readings(spark, tables_dir)
    pairs = readings.groupBy("ts_number", "category").agg(F.count(F.lit(1)).alias("n"))
    train = F.coalesce(in_train_split("ts_number"), F.lit(False))
    return pairs.agg(
        F.sum("n").cast("bigint").alias("observations"),
        F.count_distinct("ts_number").alias("series"),
        F.count(F.lit(1)).alias("feature_rows"),
        F.sum(F.when(train, 1).otherwise(0)).cast("bigint").alias("train_rows"),
        F.sum(F.when(train, 0).otherwise(1)).cast("bigint").alias("test_rows"))


# --- classifier ----------------------------------------------------------------------

def _clean_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.clean_series_features(_readings(spark, tables_dir))


def label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class dictionary learnt on all clean feature rows."""
    return model.label_index(_clean_features(spark, tables_dir))


def feature_vectors(spark: SparkSession, tables_dir: str, skip_invalid: bool = False) -> DataFrame:
    """Class index and fixed-order feature list per clean feature row.

    The feature rows are stored first: the class index is broadcast, and Spark
    gives up on a broadcast that has to compute all features itself.
    """
    feats = write_and_reload(_clean_features(spark, tables_dir), new_run_dir(spark, "feature_vectors"))
    return model.feature_vectors(feats, model.label_index(feats), skip_invalid=skip_invalid)


def split_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed 70/30 split of clean feature rows."""
    return model.split_series(_clean_features(spark, tables_dir))


def split_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test rows per class."""
    return model.split_class_counts(model.split_series(_clean_features(spark, tables_dir)))


def fit_logistic_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficient table of the classifier fitted on the training series."""
    return fitted_coefficients(spark, _readings(spark, tables_dir))


def classify_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole classification job; returns the test predictions."""
    return classify_observations(spark, _readings(spark, tables_dir)).predictions


def split_series_random(spark: SparkSession, tables_dir: str, seed: int = model.SPLIT_SEED) -> DataFrame:
    """Random 70/30 split of the stored clean feature rows, next to the side of the keyed split."""
    stored = write_and_reload(_clean_features(spark, tables_dir), new_run_dir(spark, "split_series_random"))
    keyed = F.when(F.coalesce(in_train_split("ts_number"), F.lit(False)), "train").otherwise("test")
    return model.split_at_random(stored, seed=seed).select("ts_number", "category", "split", keyed.alias("keyed_split"))


def benchmark_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refitted classifier, the given models and a majority guess on the same held-out series."""
    return benchmark.benchmark_models(spark, _clean_features(spark, tables_dir), T.read_table(spark, tables_dir, T.COEFFICIENTS))


def model_drift_report(spark: SparkSession, tables_dir: str, baseline: drift.LoadWindow = drift.BEFORE,
                       current: drift.LoadWindow = drift.SINCE) -> DataFrame:
    """Shift of each class's statistics between two load windows, and of the given models' margins."""
    return drift.model_drift_report(_readings(spark, tables_dir), T.read_table(spark, tables_dir, T.COEFFICIENTS), baseline, current)


def score_landed_series(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Classes of the series in landed files, by a model trained on the loaded readings and saved below `root`."""
    base = root or new_run_dir(spark, "score_landed_series")
    scoring.save_classifier(write_and_reload(_clean_features(spark, tables_dir), f"{base}/features"), base)
    landed = write_and_reload(landing.good_landed_records(_landing(spark, tables_dir)), f"{base}/landed")
    return scoring.score_series(spark, scoring.landed_series_features(landed), base)


def _scorable_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean_features(spark, tables_dir).filter(F.col("std").isNotNull())


def predict_with_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class probabilities and prediction of every given model for every clean feature row."""
    coefficients = T.read_table(spark, tables_dir, T.COEFFICIENTS)
    return model.predict_with_coefficients(_scorable_features(spark, tables_dir), coefficients)


def evaluate_coefficient_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of every given model over all clean series."""
    coefficients = T.read_table(spark, tables_dir, T.COEFFICIENTS)
    scored = model.predict_with_coefficients(_scorable_features(spark, tables_dir), coefficients)
    pairs = evaluation.pair_counts(scored, run="model_id", dedupe=False)
    return (evaluation.summary_metrics(pairs, run="model_id")
            .select("model_id", "evaluated", "accuracy", "weighted_f1"))


# --- predictions ---------------------------------------------------------------------

def evaluate_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, class-0 precision and recall and weighted F1 per run."""
    return evaluation.evaluate_predictions(_predictions(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every true/predicted pair per run, zeros included."""
    return evaluation.confusion_matrix(_predictions(spark, tables_dir))


def named_confusion_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted classes in rows, true classes in columns, per run."""
    return evaluation.named_confusion_table(_predictions(spark, tables_dir))


def precision_recall_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support, predicted, precision, recall and F1 per run and class."""
    return evaluation.precision_recall_by_class(_predictions(spark, tables_dir))


def run_agreement(spark: SparkSession, tables_dir: str, run_a: str = "baseline",
                  run_b: str = "retrained") -> DataFrame:
    """How two runs' predictions cross, series by series."""
    return evaluation.run_agreement(_predictions(spark, tables_dir), run_a, run_b)


def misclassified_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wrong predictions with the series' clean statistics."""
    return evaluation.misclassified_series(_predictions(spark, tables_dir), _readings(spark, tables_dir))


# --- landed files and manifest -------------------------------------------------------

def parse_landing_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed record as text, columns by header name."""
    return landing.parse_landing_raw(_landing(spark, tables_dir))


def infer_block_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred type of each column of each landed file."""
    return landing.infer_block_schema(_landing(spark, tables_dir))


def landing_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free-text notes of landed records."""
    return landing.landing_notes(_landing(spark, tables_dir))


def validate_landing_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header status, record count and completeness per landed file."""
    return landing.validate_landing_headers(_landing(spark, tables_dir))


def quarantine_landing_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records that loading rejects, with the reason."""
    return landing.quarantine_landing_records(_landing(spark, tables_dir))


def load_reading_blocks(spark: SparkSession, tables_dir: str, blocks: list[int] | None = None,
                        skip_other_headers: bool = False, root: str | None = None) -> DataFrame:
    """Typed rows of the listed blocks' landed files, by default of all.

    A file whose header is not the declared one fails the job.  With
    `skip_other_headers` such files are left out instead, and listed with their
    header status as table ``skipped_files`` below `root`; they need matching by
    header name and go through ``ingest_landing_files``.
    """
    files = _landing(spark, tables_dir)
    if skip_other_headers:
        files, others = landing.files_by_header(files)
        others.write.parquet(f"{root or new_run_dir(spark, 'load_reading_blocks')}/skipped_files")
    return landing.load_reading_blocks(files, blocks)


def load_declared_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every landed file that has the declared header."""
    return load_reading_blocks(spark, tables_dir, skip_other_headers=True)


def block_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest against loaded and landed data, per block."""
    return manifest.block_reconciliation(T.read_table(spark, tables_dir, T.MANIFEST),
                                         _readings(spark, tables_dir), _landing(spark, tables_dir))


def pending_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks listed or landed but not loaded."""
    return manifest.pending_blocks(T.read_table(spark, tables_dir, T.MANIFEST),
                                   _landing(spark, tables_dir), _readings(spark, tables_dir))


def write_csv_blocks(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the observation table as CSV block folders and return what reading them back gives."""
    path = root or new_run_dir(spark, "csv_blocks")
    csv_files.write_csv_blocks(_readings(spark, tables_dir), path, block_col="block")
    return csv_files.read_csv_blocks(spark, path)


# --- approximate summaries -----------------------------------------------------------

def approx_series_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles per series and recorded class."""
    return approx.approx_series_quartiles(_readings(spark, tables_dir))


def approx_distinct_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct series per block and class."""
    return approx.approx_distinct_series(_readings(spark, tables_dir))


def approx_category_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate pulse deciles per class."""
    return approx.approx_category_percentiles(_readings(spark, tables_dir))


# --- synthetic panels ------------------------------------------------------------------

def listed_block_count(spark: SparkSession, tables_dir: str) -> int:
    """Number of blocks the manifest lists: the default size of generated panels."""
    return max(1, T.read_table(spark, tables_dir, T.MANIFEST).count())


def synthetic_panel(spark: SparkSession, tables_dir: str, blocks: int | None = None,
                    series_per_block: int = synthetic.PANEL_SERIES_PER_BLOCK, seed: int = 0,
                    days: int = synthetic.PERIOD_DAYS) -> DataFrame:
    """A seeded panel generated from the class parameters table.

    By default it has as many blocks as the manifest lists, so a load test
    matches the size of the deliveries it stands in for.
    """
    params = T.read_table(spark, tables_dir, T.CLASS_PARAMS)
    n = blocks if blocks is not None else listed_block_count(spark, tables_dir)
    return synthetic.synthetic_panel(spark, params, n, series_per_block, days, seed)


# --- streaming ----------------------------------------------------------------------

def _readings_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int = rs.FILES_PER_BATCH):
    schema = _readings(spark, tables_dir).schema
    return rs.readings_source(spark, T.table_files(tables_dir, T.OBSERVATIONS), schema, max_files_per_trigger)


def stream_ingest_readings(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream readings into a curated table of distinct clean rows; invalid rows go to quarantine."""
    paths = rs.curate_readings(spark, _readings_stream(spark, tables_dir),
                               root or new_run_dir(spark, "stream_ingest_readings"), keep_partials=False)
    return rs.curated_table(spark, paths)


def stream_upsert_daily_readings(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream readings into the one-value-per-series-and-day table."""
    base = root or new_run_dir(spark, "stream_upsert_daily_readings")
    return rs.upsert_stream(spark, _readings_stream(spark, tables_dir), f"{base}/table", f"{base}/_checkpoint")


def stream_daily_category_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """On-time and late daily counts per class, kept current from the stream."""
    paths = rs.curate_readings(spark, _readings_stream(spark, tables_dir),
                               root or new_run_dir(spark, "stream_daily_category_counts"))
    return rs.daily_category_counts(spark, paths)


def stream_series_running_stats(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Running count, mean, std, min, max and last load per series, kept current from the stream."""
    paths = rs.curate_readings(spark, _readings_stream(spark, tables_dir),
                               root or new_run_dir(spark, "stream_series_running_stats"))
    return rs.series_running_stats(spark, paths)


def stream_late_reading_monitor(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rows and lateness per hour of loading, from the stream."""
    return rs.late_monitor_stream(spark, _readings_stream(spark, tables_dir),
                                  root or new_run_dir(spark, "stream_late_reading_monitor"))


# --- incremental jobs ------------------------------------------------------------------

def ingest_landing_files(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Ingest every landed file once: good records appended, bad ones quarantined, files logged.

    The block manifest, with the ingested blocks marked as loaded, is written as
    table ``manifest`` below `root`.
    """
    schema = _landing(spark, tables_dir).schema
    source = li.landing_source(spark, T.table_files(tables_dir, T.LANDING), schema, rs.FILES_PER_BATCH)
    paths = li.ingest_landing(spark, source, root or new_run_dir(spark, "ingest_landing_files"))
    li.write_manifest(spark, T.read_table(spark, tables_dir, T.MANIFEST), paths)
    return li.ingested_observations(spark, paths)


def refresh_series_features(spark: SparkSession, tables_dir: str, loaded_after=None,
                            root: str | None = None) -> DataFrame:
    """Build the feature table from loads up to a cutoff, then refresh it with the later loads.

    The default cutoff is seven days before the last load.
    """
    readings = _readings(spark, tables_dir)
    cutoff = loaded_after if loaded_after is not None else refresh.latest_load_cutoff(readings)
    path = root or new_run_dir(spark, "refresh_series_features")
    before = readings.filter(F.col("loaded_at") <= F.lit(cutoff))
    refresh.write_feature_table(write_and_reload(features.clean_series_features(before), f"{path}/before"), path)
    return refresh.refresh_features(spark, readings, path, cutoff)


# --- synthetic load tests ------------------------------------------------------------------

def synthetic_load_test_blocks(spark: SparkSession, tables_dir: str, blocks: int | None = None,
                               series_per_block: int = synthetic.PANEL_SERIES_PER_BLOCK, seed: int = 0,
                               root: str | None = None, days: int = synthetic.PERIOD_DAYS) -> DataFrame:
    """Write a generated panel as one CSV file per block and load blocks 1..n back."""
    params = T.read_table(spark, tables_dir, T.CLASS_PARAMS)
    n = blocks if blocks is not None else listed_block_count(spark, tables_dir)
    panel = synthetic.synthetic_panel(spark, params, n, series_per_block, days, seed)
    path = root or new_run_dir(spark, "synthetic_load_test_blocks")
    tasks = max(parallelism(spark), math.ceil(n * series_per_block * days / csv_files.ROWS_PER_TASK))
    csv_files.write_csv_blocks(panel, path, one_file_per_block=True, tasks=tasks)
    return csv_files.read_csv_blocks(spark, path)


def classify_generated_panel(spark: SparkSession, tables_dir: str, blocks: int = 3000,
                             seed: int = 0) -> DataFrame:
    """Generate a panel of `blocks` x 500 series, classify it, and report the test metrics.

    Generated readings are valid and there is exactly one per series and
    day, so cleaning them changes nothing; the feature rows are computed
    straight from the panel, which saves a shuffle of every generated row.
    """
    params = T.read_table(spark, tables_dir, T.CLASS_PARAMS)
    panel = synthetic.synthetic_panel(spark, params, blocks, seed=seed)
    run = classify_observations(spark, panel, features=features.clean_features_from_clean(panel))
    series = run.features.agg(F.count(F.lit(1))).scalar()
    return run.metrics.select(series.alias("series"), F.col("evaluated").alias("test_series"), "accuracy",
                              "precision_first", "recall_first", "weighted_f1")


# --- further reports -------------------------------------------------------------------

def accuracy_by_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluated rows and accuracy per prediction run and delivery block."""
    return evaluation.accuracy_by_block(_predictions(spark, tables_dir))


def class_outlier_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean feature rows whose mean is more than three class deviations from their class."""
    return features.class_outlier_series(_clean_features(spark, tables_dir))


# --- history, monitoring and reliability ------------------------------------------------

def reading_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every version of each series' daily reading; `history.readings_as_of` reads the table at a load time."""
    out = root or new_run_dir(spark, "reading_history")
    return write_and_reload(history.reading_history(_readings(spark, tables_dir)), out)


def flag_unusual_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a subject's pulse departs from the subject's own recent level."""
    return monitoring.flag_unusual_days(_readings(spark, tables_dir))


def detect_level_shifts(spark: SparkSession, tables_dir: str, min_days: int = monitoring.SHIFT_MIN_DAYS) -> DataFrame:
    """The day that best splits each series into two levels."""
    return monitoring.detect_level_shifts(_readings(spark, tables_dir), min_days)


def explain_errors_by_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wrong predictions by age, sex and device, against what the classes lead one to expect."""
    return reliability.explain_errors_by_subject(_predictions(spark, tables_dir), T.read_table(spark, tables_dir, T.SUBJECTS))


def calibrate_probabilities(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The share of right predictions behind each stated probability; the calibrations are kept below `root`."""
    out = root or new_run_dir(spark, "calibrate_probabilities")
    outcomes = write_and_reload(reliability.outcomes_by_probability(_predictions(spark, tables_dir)), f"{out}/outcomes")
    return reliability.calibrate_probabilities(outcomes, out)


def accuracy_by_days_observed(spark: SparkSession, tables_dir: str,
                              days: tuple[int, ...] = feature_value.HORIZONS) -> DataFrame:
    """Accuracy of the given models when only each series' first days are known."""
    clean = cleaning.clean_readings(_readings(spark, tables_dir))
    return feature_value.accuracy_by_days_observed(clean, T.read_table(spark, tables_dir, T.COEFFICIENTS), days)


def feature_ablation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of the classifier without each of the seven statistics."""
    return feature_value.feature_ablation(spark, _clean_features(spark, tables_dir))
