"""Reading the named tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables the jobs read.
OBSERVATIONS = "readings"
LANDING = "landing_files"
MANIFEST = "blocks"
PREDICTIONS = "predictions"
SUBJECTS = "subjects"
CLASS_PARAMS = "class_params"
COEFFICIENTS = "model_coefficients"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table `name` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table `name` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_files(tables_dir: str, name: str) -> str:
    """A glob that matches exactly the files of table `name`, for file stream sources.

    A stream source needs a folder or a pattern; the pattern also works when
    the table is a single file.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"
