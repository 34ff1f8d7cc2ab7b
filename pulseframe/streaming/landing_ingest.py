"""Incremental ingestion of landed CSV files.

The landing table (one row per raw file) is read as a stream.  Each
micro-batch parses its files on the executors, appends good records to the
observation table, sends bad records with a reason to quarantine, records
the ingested files in a log, and marks their blocks as loaded in a
manifest update table.

Exactly-once: every output of a batch is written to a folder named after
the batch id and replaces it, so a replayed batch overwrites its own
partial output; files already in the log from other batches are skipped,
so a file landed twice is still ingested once.  Stopping and resuming any
number of times gives the same tables as one run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.sources.landing import classified_records, good_records, rejected_records, validate_landing_headers
from pulseframe.streaming.readings_stream import read_or_empty, run_until_caught_up, stored_table, write_batch

INGESTED_COLUMNS = ("datetime", "pulse", "category", "ts_number", "block", "file_name", "record_no")


@dataclass
class IngestPaths:
    """Folders of an ingestion run."""

    root: str

    @property
    def observations(self) -> str:
        return f"{self.root}/observations"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def file_log(self) -> str:
        return f"{self.root}/ingested_files"

    @property
    def manifest_updates(self) -> str:
        return f"{self.root}/manifest_updates"

    @property
    def manifest(self) -> str:
        return f"{self.root}/manifest"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def landing_source(spark: SparkSession, path: str, schema=None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files of a landing table (folder or glob)."""
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def ingest_handler(spark: SparkSession, paths: IngestPaths):
    """The foreachBatch function of the ingestion stream."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = batch.dropDuplicates(["file_name"])
        log = stored_table(spark, paths.file_log)
        if log is not None:
            done = log.filter(F.col("batch_id") != int(batch_id)).select("file_name")
            files = files.join(done, "file_name", "left_anti")
        # Parse the batch's new files once; both record outputs read the result.
        files = files.persist()
        classified = classified_records(files).persist()
        write_batch(good_records(classified).select(*INGESTED_COLUMNS), paths.observations, batch_id)
        write_batch(rejected_records(classified), paths.quarantine, batch_id)
        classified.unpersist()
        checked = validate_landing_headers(files)
        write_batch(checked.select("file_name", "block", "status", "records",
                                   F.lit(int(batch_id)).cast("bigint").alias("ingest_batch")),
                    paths.file_log, batch_id)
        write_batch(files.select("block", "file_name", F.lit("loaded").alias("status"), "received_at"),
                    paths.manifest_updates, batch_id)
        files.unpersist()

    return handle


def ingest_landing(spark: SparkSession, source: DataFrame, root: str) -> IngestPaths:
    """Run (or resume) ingestion of the landing stream into the folders below `root`."""
    paths = IngestPaths(root)
    run_until_caught_up(source, ingest_handler(spark, paths), paths.checkpoint)
    return paths


def ingested_observations(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Good records of every ingested file."""
    schema = ("datetime date, pulse double, category string, ts_number string, block bigint, "
              "file_name string, record_no bigint, batch_id int")
    return read_or_empty(spark, paths.observations, schema).select(*INGESTED_COLUMNS)


def current_manifest(spark: SparkSession, blocks: DataFrame, paths: IngestPaths) -> DataFrame:
    """The block manifest with blocks of ingested files marked loaded (unlisted ones added)."""
    updates = stored_table(spark, paths.manifest_updates)
    if updates is None:
        return blocks
    marked = updates.select("block", F.col("file_name").alias("_file"), F.col("status").alias("_status"))
    merged = blocks.join(marked, "block", "full_outer")
    return merged.select(
        "block", F.coalesce("file_name", "_file").alias("file_name"),
        F.coalesce("_status", "status").alias("status"),
        *[c for c in blocks.columns if c not in ("block", "file_name", "status")])


def write_manifest(spark: SparkSession, blocks: DataFrame, paths: IngestPaths) -> None:
    """Store the block manifest as it stands after ingestion, in place of an earlier one."""
    current_manifest(spark, blocks, paths).write.mode("overwrite").parquet(paths.manifest)
