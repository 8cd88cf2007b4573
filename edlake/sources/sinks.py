"""Parquet sinks. Every write replaces its target folder whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def overwrite_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def parquet_view(spark: SparkSession, path: str, name: str, schema=None) -> DataFrame:
    """Scan a Parquet table and expose it to Spark SQL as view ``name``."""
    df = read_parquet(spark, path, schema)
    df.createOrReplaceTempView(name)
    return df
