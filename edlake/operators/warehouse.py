"""Silver to gold: date and department dimensions, the encounter fact and
the two KPI tables.

The KPIs of a group are ``total_encounters`` (all rows), and the means of
wait, satisfaction and the admission label over non-NULL values, so the
admission rate is over labelled rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edlake.functions.text import is_missing_category


def kpi_columns(satisfaction: bool = True) -> list[Column]:
    cols = [
        F.count(F.lit(1)).alias("total_encounters"),
        F.avg("wait_time_minutes").alias("avg_wait_time_minutes"),
    ]
    if satisfaction:
        cols.append(F.avg("satisfaction_score").alias("avg_satisfaction_score"))
    cols.append(F.avg("admitted").alias("admission_rate"))
    return cols


def dim_date(silver: DataFrame) -> DataFrame:
    """Distinct non-NULL event dates with calendar parts; weekday counts
    from Sunday = 0."""
    dates = silver.where(F.col("event_date").isNotNull()).select(F.col("event_date").alias("date_id")).distinct()
    return dates.select(
        "date_id",
        F.year("date_id").cast("bigint").alias("year"),
        F.month("date_id").cast("bigint").alias("month"),
        F.dayofmonth("date_id").cast("bigint").alias("day"),
        (F.dayofweek("date_id") - 1).cast("bigint").alias("day_of_week"),
    )


def dim_department(silver: DataFrame) -> DataFrame:
    """Distinct known department names numbered 1..n in binary name order.

    Only distinct names reach the numbering window, so its single
    partition holds one row per name.
    """
    names = silver.where(~is_missing_category("department")).select("department").distinct()
    w = Window.orderBy("department")
    return names.select(F.row_number().over(w).cast("bigint").alias("department_id"), "department")


def fact_encounter(silver: DataFrame, departments: DataFrame) -> DataFrame:
    """Every silver row with its department id; a name with no id (the
    missing department) gets NULL. A left join keeps every row.

    The dimension side holds one row per department name and is broadcast.
    """
    joined = silver.join(F.broadcast(departments), "department", "left")
    return joined.select(
        "patient_id",
        F.col("event_date").alias("date_id"),
        F.col("department_id").cast("bigint").alias("department_id"),
        "department", "gender", "race",
        F.col("age").cast("double").alias("age"),
        F.col("wait_time_minutes").cast("double").alias("wait_time_minutes"),
        F.col("satisfaction_score").cast("double").alias("satisfaction_score"),
        F.col("event_hour").cast("int").alias("event_hour"),
        F.col("event_dayofweek").cast("int").alias("event_dayofweek"),
        F.col("event_month").cast("int").alias("event_month"),
        F.col("admitted").cast("int").alias("admitted"),
    )


def gold_daily_volume(fact: DataFrame) -> DataFrame:
    """KPIs per date; undated rows form one NULL-date group."""
    return fact.groupBy(F.col("date_id").alias("event_date")).agg(*kpi_columns())


def gold_department_waits(fact: DataFrame) -> DataFrame:
    """KPIs per (department_id, department); the missing department is the
    (NULL, 'nan') group."""
    return fact.groupBy("department_id", "department").agg(*kpi_columns())


def department_waits(silver: DataFrame) -> DataFrame:
    """:func:`gold_department_waits` straight from silver: rows are summed up
    by name first, so one scan is enough and only names get numbered."""
    known = ~is_missing_category("department")
    number = F.row_number().over(Window.partitionBy(known).orderBy("department"))
    grouped = silver.groupBy("department").agg(*kpi_columns())
    return grouped.select(F.when(known, number).cast("bigint").alias("department_id"), *grouped.columns)


def department_daily_kpis(fact: DataFrame) -> DataFrame:
    return fact.groupBy(
        F.col("date_id").alias("event_date"), "department", "department_id"
    ).agg(*kpi_columns()).select(
        "event_date", "department_id", "department", "total_encounters",
        "avg_wait_time_minutes", "avg_satisfaction_score", "admission_rate",
    )


def monthly_department_kpis(fact: DataFrame) -> DataFrame:
    dated = fact.where(F.col("date_id").isNotNull())
    return dated.groupBy(
        F.trunc("date_id", "month").alias("month_start"), "department", "department_id"
    ).agg(*kpi_columns()).select(
        "month_start", "department_id", "department", "total_encounters",
        "avg_wait_time_minutes", "avg_satisfaction_score", "admission_rate",
    )


def hourly_arrival_pattern(fact: DataFrame) -> DataFrame:
    timed = fact.where(F.col("event_hour").isNotNull())
    return timed.groupBy("event_dayofweek", "event_hour").agg(*kpi_columns(satisfaction=False))
