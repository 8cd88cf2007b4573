"""Reading inputs and storing intermediate tables of the corpus jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from edlake.config import shared_root


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder below ``spark.checkpoint.dir`` that no other run uses."""
    return f"{shared_root(spark)}/corpus/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and continue from the stored copy, so
    that a lost executor costs no more than a read."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
