"""Published reports over the warehouse and simple table summaries.

Reports sort only at the end; nothing is sorted before a write. Ties are
broken by the group key so that the order is total.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edlake.functions.text import is_missing_category

REPORT_COLUMNS = ("total_encounters", "avg_wait_time_minutes", "admission_rate")


def department_metrics(department_waits: DataFrame) -> DataFrame:
    """Department report: busiest first, ties by name (binary order)."""
    return department_waits.select("department", *REPORT_COLUMNS).orderBy(
        F.desc("total_encounters"), F.asc("department")
    )


def daily_volume(daily: DataFrame) -> DataFrame:
    """Daily report in date order, the NULL-date row last."""
    return daily.select("event_date", *REPORT_COLUMNS).orderBy(F.asc_nulls_last("event_date"))


def top_departments_by_volume(department_waits: DataFrame, k: int = 15) -> DataFrame:
    return department_metrics(department_waits).limit(k)


def department_admission_rate(silver: DataFrame) -> DataFrame:
    """Mean admission label per known department, highest first (NULL last),
    ties by name."""
    known = silver.where(~is_missing_category("department"))
    return known.groupBy("department").agg(F.avg("admitted").alias("admission_rate")).orderBy(
        F.desc_nulls_last("admission_rate"), F.asc("department")
    )


def top_departments_by_rate(silver: DataFrame, k: int = 10) -> DataFrame:
    return department_admission_rate(silver).limit(k)


PREVIEW_COLUMNS = ("patient_id", "event_datetime", "department", "age", "wait_time_minutes", "admitted")
PREVIEW_ORDER = ("event_datetime", "patient_id", "department", "age", "wait_time_minutes", "admitted")


def preview_rows(silver: DataFrame, columns=PREVIEW_COLUMNS, order=PREVIEW_ORDER, n: int = 5) -> DataFrame:
    """First ``n`` rows of the chosen columns in a fixed sort order (each
    key ascending, NULLs last); planned as a top-k, not a full sort."""
    return silver.select(*columns).orderBy(*[F.asc_nulls_last(c) for c in order]).limit(n)


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column count of each named table, one row per table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def label_counts(silver: DataFrame, label: str = "admitted") -> DataFrame:
    """Rows per label, NULL included, most frequent first."""
    return silver.groupBy(label).agg(F.count(F.lit(1)).alias("rows")).orderBy(
        F.desc("rows"), F.asc_nulls_last(label)
    )


def label_distribution(silver: DataFrame, label: str = "admitted") -> DataFrame:
    """Rows per known label, in label order."""
    return silver.where(F.col(label).isNotNull()).groupBy(label).agg(
        F.count(F.lit(1)).alias("rows")
    ).orderBy(label)


def render_dates(df: DataFrame) -> DataFrame:
    """Every column whose name contains 'date' (any case) as yyyy-MM-dd
    text; NULL stays NULL."""
    return df.select(*[
        F.date_format(F.col(c), "yyyy-MM-dd").alias(c) if "date" in c.lower() else F.col(c)
        for c in df.columns
    ])


class UnknownReport(KeyError):
    pass


# Names under which report SQL sees the gold tables.
GOLD_VIEWS = {"daily": "gold_daily_volume", "department_waits": "gold_department_waits"}


def register_views(tables: Mapping[str, DataFrame], names: Mapping[str, str] = GOLD_VIEWS) -> None:
    """Expose each table as a temporary view under its view name."""
    for key, df in tables.items():
        df.createOrReplaceTempView(names.get(key, key))


class ReportRegistry:
    """Name -> report. A report is either a function of the gold tables
    (``daily``, ``department_waits``) or Spark SQL text over their views
    (``gold_daily_volume``, ``gold_department_waits``); adding a report is
    one entry."""

    def __init__(self) -> None:
        self._reports: dict[str, Callable[[Mapping[str, DataFrame]], DataFrame]] = {}

    def register(self, name: str, report: Callable[[Mapping[str, DataFrame]], DataFrame]) -> None:
        self._reports[name] = report

    def register_sql(self, name: str, sql: str) -> None:
        def run(gold: Mapping[str, DataFrame]) -> DataFrame:
            register_views(gold)
            return next(iter(gold.values())).sparkSession.sql(sql)
        self._reports[name] = run

    def names(self) -> list[str]:
        return sorted(self._reports)

    def run(self, name: str, gold: Mapping[str, DataFrame]) -> DataFrame:
        if name not in self._reports:
            raise UnknownReport(
                f"unknown report {name!r}; known reports: {', '.join(self.names())}"
            )
        return render_dates(self._reports[name](gold))


REPORTS = ReportRegistry()
REPORTS.register("daily_volume", lambda gold: daily_volume(gold["daily"]))
REPORTS.register("department_metrics", lambda gold: department_metrics(gold["department_waits"]))


def named_report(gold: Mapping[str, DataFrame], name: str = "daily_volume",
                 registry: ReportRegistry = REPORTS) -> DataFrame:
    return registry.run(name, gold)
