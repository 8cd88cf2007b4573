"""Runs of a job of which readers see only the last complete one."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from edlake import config
from edlake.plans.context import EncounterData
from edlake.sources.sinks import overwrite_parquet, read_parquet


def snapshot_key(data: EncounterData, settings: object = "") -> str:
    """A short key of the input's state and of a job's settings. Deliveries
    are whole files that never change, so the manifest and the number of rows
    tell one state of the input from another."""
    files = data.intake_files
    state = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    text = f"{tuple(state)} {data.encounter_intake.count()} {settings}"
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


class PublishedRuns:
    """Every run writes to a folder of its own, so what an earlier run
    returned stays readable. A run is published by one small file at its end;
    a run that stops half-way leaves the one before it in use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def new_run(self) -> str:
        return f"{self.root}/runs/{uuid.uuid4().hex}"

    def publish(self, run: str) -> None:
        row = self.spark.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("published_at"))
        row.write.mode("append").parquet(f"{self.root}/published")

    def current(self) -> str | None:
        try:
            rows = self.spark.read.schema("run string, published_at timestamp").parquet(f"{self.root}/published")
            last = rows.orderBy(F.desc("published_at"), "run").first()
        except AnalysisException:
            return None
        return last["run"] if last else None


def table_runs(spark: SparkSession, data_dir: str, name: str) -> PublishedRuns:
    """The runs that stored the table ``name`` for this input folder."""
    return PublishedRuns(spark, f"{config.dataset_root(spark, data_dir)}/tables/{name}")


def store_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Store ``df`` as the table ``name`` and return it as stored."""
    runs = table_runs(df.sparkSession, data_dir, name)
    run = runs.new_run()
    overwrite_parquet(df, run)
    runs.publish(run)
    return read_parquet(df.sparkSession, run)


def stored_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """The table ``name`` as last stored, or None."""
    run = table_runs(spark, data_dir, name).current()
    return None if run is None else read_parquet(spark, run)
