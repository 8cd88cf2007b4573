"""Session settings and storage locations shared by every job."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs rely on. Timestamps are wall-clock values with no
# zone, so the session zone is pinned to UTC (no daylight-saving gaps when a
# parsed local time is read back). AQE re-plans joins and shuffle partition
# counts at run time, and converts a join to a broadcast join only when the
# measured size of a side is under the broadcast threshold.
# Intake text shrinks to a tenth or less in Parquet, so small splits keep what a
# task holds within its memory.
SESSION_SETTINGS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "16m",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for job output: ``spark.checkpoint.dir``.

    Jobs write their tables, models and stream checkpoints below it, never to
    a machine-local folder. Raises when the session names no such folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; edlake writes its tables below "
            "that shared folder"
        )
    return root.rstrip("/")


def dataset_tag(data_dir: str) -> str:
    """A short stable name for an input folder, used to keep the outputs of
    different inputs apart below the shared root."""
    name = os.path.basename(data_dir.rstrip("/")) or "data"
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in name)
    return f"{safe}-{digest}"


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for the durable outputs derived from ``data_dir``."""
    return f"{shared_root(spark)}/edlake/{dataset_tag(data_dir)}"


def run_folder(spark: SparkSession, data_dir: str, purpose: str) -> str:
    """A fresh folder for one run of a job (never reused, never cleared)."""
    return f"{dataset_root(spark, data_dir)}/runs/{purpose}-{uuid.uuid4().hex[:12]}"


def table_input(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and continue from the stored copy.

    The copy is a new Parquet folder below the shared root, so later branches
    of a plan read the columns they need instead of recomputing the rows, and
    a lost executor never forces recomputation from the raw tables.
    """
    path = f"{shared_root(df.sparkSession)}/edlake/kept/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
