"""Scoring requests sent to the admission model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edlake import schemas


def read_admission_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.ADMISSION_REQUESTS).parquet(path)
