"""Places of rows in an order that no single task sees whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from edlake.llm.tables import stored


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` (from 0) among the rows of their ``group``,
    a column without nulls, and ``total``, the number of those rows.

    Rows are sorted in ranges and stored with their range and their place in
    it, so that a large group spreads over many tasks; only the numbers of rows
    in each range are summed up in order."""
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ranged = stored(ranged.select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_row")), "order")
    parts = ranged.groupBy(group, "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(group, "_range", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
                         F.sum("_rows").over(whole).alias("total"))
    place = F.col("_row") - F.col("_first") + F.col("_before")
    return ranged.join(parts, [group, "_range"]).withColumn("place", place).drop("_range", "_row", "_first", "_before")
