"""Where jobs keep the tables they write.

Jobs write their results, stream checkpoints and merge targets below the
session's shared checkpoint folder (``spark.checkpoint.dir``), which every
executor can reach.  Only a local-mode session without that setting gets a
fresh temporary folder; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.checkpoint.dir`` of the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = None
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach; "
                "jobs write their tables below it")
        root = tempfile.mkdtemp(prefix="pulseframe-")
        spark.conf.set("spark.checkpoint.dir", root)
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path below the work root for one run of a job."""
    return f"{work_root(spark)}/pulseframe/{name}-{uuid.uuid4().hex}"


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None,
                     mode: str = "errorifexists") -> DataFrame:
    """Write a DataFrame as Parquet and return the written table.

    Reading the written files back cuts the lineage, so later stages and
    retries after a lost executor start from stored data, not from a
    recomputation of the whole plan.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def parallelism(spark: SparkSession) -> int:
    """Task slots to plan for: the context's default parallelism, else the shuffle partition count."""
    try:
        return int(spark.sparkContext.defaultParallelism)
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
