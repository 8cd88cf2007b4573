"""Batch jobs that write tables: the cleaning job and the warehouse rebuild.

Each job writes below a folder the caller names (by default the dataset's
folder under the cluster's shared ``spark.checkpoint.dir``), replaces what
an earlier run wrote there, and reads its own output back so that later
steps start from stored tables, not from a long lineage.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edlake import schemas
from edlake.operators import cleaning, warehouse
from edlake.operators.reports import label_counts
from edlake.plans.context import EncounterData
from edlake.sources import intake
from edlake.sources.sinks import overwrite_parquet, read_parquet

LOG = logging.getLogger(__name__)

SILVER_TABLE = "silver_encounters"
GOLD_TABLES = ("dim_date", "dim_department", "fact_encounter", "gold_daily_volume", "gold_department_waits")


@dataclass
class SilverResult:
    silver_path: str
    rejected_files_path: str
    range_rejects_path: str
    row_count: int
    label_counts: list[tuple[int | None, int]]


def run_silver_job(data: EncounterData, out_root: str) -> SilverResult:
    """Validate headers, quarantine invalid files, clean and deduplicate the
    rows of valid files, quarantine range-rejected rows and overwrite the
    silver Parquet table.

    Rejected rows are few and found before the deduplication, so both tables
    are written without storing all deduplicated rows in between.
    """
    spark = data.spark
    rejected = intake.rejected_files(data.intake_files, data.encounter_intake)
    rejected_path = overwrite_parquet(rejected, f"{out_root}/quarantine/rejected_files")
    rejects_path = overwrite_parquet(cleaning.range_rejects(data.scan, data.intake_files), f"{out_root}/quarantine/range_rejects")
    silver_path = overwrite_parquet(data.silver, f"{out_root}/{SILVER_TABLE}")
    silver = read_parquet(spark, silver_path, schemas.SILVER)
    counts = [(r["admitted"], r["rows"]) for r in label_counts(silver).collect()]
    total = sum(n for _, n in counts)
    LOG.info("silver_encounters: %d rows; label counts %s", total, counts)
    return SilverResult(silver_path, rejected_path, rejects_path, total, counts)


def rebuild_gold(spark: SparkSession, silver: DataFrame, out_root: str) -> DataFrame:
    """Rebuild the five warehouse tables from silver, in dependency order:
    dimensions, then the fact (joined to the stored department dimension),
    then both KPI tables from the stored fact. Re-running replaces them.

    Returns one row per table with its stored row count.
    """
    paths = {name: f"{out_root}/{name}" for name in GOLD_TABLES}
    overwrite_parquet(warehouse.dim_date(silver), paths["dim_date"])
    overwrite_parquet(warehouse.dim_department(silver), paths["dim_department"])
    departments = read_parquet(spark, paths["dim_department"])
    overwrite_parquet(warehouse.fact_encounter(silver, departments), paths["fact_encounter"])
    fact = read_parquet(spark, paths["fact_encounter"])
    overwrite_parquet(warehouse.gold_daily_volume(fact), paths["gold_daily_volume"])
    overwrite_parquet(warehouse.gold_department_waits(fact), paths["gold_department_waits"])
    counts = [
        read_parquet(spark, paths[name]).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in GOLD_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
