"""Lazily built layers of one input folder.

``EncounterData(spark, data_dir)`` exposes the raw tables and every derived
layer (intake scan, deduplicated rows, silver, dimensions, fact, KPI tables)
as lazy DataFrames. Nothing runs until an action; Catalyst prunes columns,
pushes filters into the Parquet scans and reuses identical shuffles.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edlake import config
from edlake.operators import cleaning, warehouse
from edlake.sources import intake, requests


class EncounterData:
    def __init__(self, spark: SparkSession, data_dir: str, missing_label: str | None = "nan"):
        self.spark = config.prepare_session(spark)
        self.data_dir = data_dir.rstrip("/")
        self.missing_label = missing_label

    def path(self, table: str) -> str:
        return config.table_input(self.data_dir, table)

    @cached_property
    def intake_files(self) -> DataFrame:
        return intake.read_intake_files(self.spark, self.path("intake_files"))

    @cached_property
    def encounter_intake(self) -> DataFrame:
        return intake.read_encounter_intake(self.spark, self.path("encounter_intake"))

    @cached_property
    def admission_requests(self) -> DataFrame:
        return requests.read_admission_requests(self.spark, self.path("admission_requests"))

    @cached_property
    def header_check(self) -> DataFrame:
        return intake.validate_intake_headers(self.intake_files, self.encounter_intake)

    @cached_property
    def scan(self) -> DataFrame:
        return intake.intake_scan(self.intake_files, self.encounter_intake)

    @cached_property
    def deduplicated(self) -> DataFrame:
        return cleaning.deduplicated_rows(self.scan, self.intake_files)

    @cached_property
    def silver(self) -> DataFrame:
        return cleaning.silver_from_deduplicated(self.deduplicated, self.missing_label)

    @cached_property
    def silver_values(self) -> DataFrame:
        """Silver-shaped rows before deduplication: the same distinct values
        as silver, without the deduplication shuffle."""
        return cleaning.silver_values(self.scan, self.missing_label)

    def silver_columns(self, *columns: str) -> DataFrame:
        """A few columns of silver and each row's id, for less shuffled data."""
        return cleaning.silver_columns(self.scan, columns, self.missing_label)

    def fact_columns(self, *columns: str) -> DataFrame:
        """A few columns of the fact, for less shuffled data."""
        names = {"date_id": "event_date", "department_id": "department"}
        rows = self.silver_columns("department", *{names.get(c, c) for c in columns} - {"department"})
        rows = rows.withColumnRenamed("event_date", "date_id")
        return rows.join(F.broadcast(self.dim_department), "department", "left").select(*columns)

    @cached_property
    def dim_date(self) -> DataFrame:
        return warehouse.dim_date(self.silver_values)

    @cached_property
    def dim_department(self) -> DataFrame:
        return warehouse.dim_department(self.silver_values)

    @cached_property
    def fact(self) -> DataFrame:
        return warehouse.fact_encounter(self.silver, self.dim_department)

    @cached_property
    def daily(self) -> DataFrame:
        return warehouse.gold_daily_volume(self.fact)

    @cached_property
    def department_waits(self) -> DataFrame:
        return warehouse.department_waits(self.silver)

    def gold(self) -> dict[str, DataFrame]:
        return {"daily": self.daily, "department_waits": self.department_waits}
