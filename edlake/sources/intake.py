"""Intake sources: the manifest of delivered files and their rows.

``intake_files`` has one row per delivered CSV export (its header line and
when it landed); ``encounter_intake`` has one row per data line, every CSV
column as raw text, tagged with the file it came from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edlake import schemas
from edlake.functions.text import NA_TOKENS, na_to_null


def read_intake_files(spark: SparkSession, path: str) -> DataFrame:
    """The delivered-file manifest, with its declared schema."""
    return spark.read.schema(schemas.INTAKE_FILES).parquet(path)


def read_encounter_intake(spark: SparkSession, path: str) -> DataFrame:
    """Bronze intake rows, all text, with the declared schema.

    Columns are bound by name: Parquet resolves a declared schema by column
    name, never by position.
    """
    return spark.read.schema(schemas.ENCOUNTER_INTAKE).parquet(path)


def header_names(header_line: str | Column) -> Column:
    """Split a header line on commas and drop one pair of surrounding
    double quotes from each name; nothing else is changed."""
    parts = F.split(F.col(header_line) if isinstance(header_line, str) else header_line, ",", -1)
    return F.transform(parts, lambda x: F.when(
        x.startswith('"') & x.endswith('"') & (F.length(x) >= 2),
        x.substr(F.lit(2), F.length(x) - 2),
    ).otherwise(x))


def missing_required(names: Column, required: Sequence[str] = schemas.REQUIRED_HEADERS) -> Column:
    """Required header names absent from ``names``, in the required order."""
    wanted = F.array(*[F.lit(h) for h in required])
    return F.filter(wanted, lambda r: ~F.array_contains(names, r))


def validate_intake_headers(intake_files: DataFrame, encounter_intake: DataFrame,
                            required: Sequence[str] = schemas.REQUIRED_HEADERS) -> DataFrame:
    """One row per delivered file: which required header names it lacks,
    whether it is valid, and how many data rows it delivered.

    Each file is judged on its own header. The row count is a map-side
    combined count per file joined back to the manifest.
    """
    counts = encounter_intake.groupBy("source_file").agg(F.count(F.lit(1)).alias("data_rows"))
    checked = intake_files.select(
        "source_file",
        "received_at",
        missing_required(header_names("header_line"), required).alias("missing_columns"),
    ).withColumn("valid", F.size("missing_columns") == 0)
    return (
        checked.join(counts, "source_file", "left")
        .select(
            "source_file", "received_at", "missing_columns", "valid",
            F.coalesce(F.col("data_rows"), F.lit(0)).cast("bigint").alias("data_rows"),
        )
    )


def valid_files(intake_files: DataFrame,
                required: Sequence[str] = schemas.REQUIRED_HEADERS) -> DataFrame:
    """Manifest rows of files whose header has every required name."""
    return intake_files.where(F.size(missing_required(header_names("header_line"), required)) == 0)


def rejected_files(intake_files: DataFrame, encounter_intake: DataFrame,
                   required: Sequence[str] = schemas.REQUIRED_HEADERS) -> DataFrame:
    """The quarantine list: invalid files with every missing column named."""
    return validate_intake_headers(intake_files, encounter_intake, required).where(~F.col("valid"))


def standardise(rows: DataFrame, tokens: Sequence[str] = NA_TOKENS) -> DataFrame:
    """Apply the NA tokens to every text column but ``source_file`` and
    rename the CSV columns to their standard names; other columns keep
    their names."""
    out = []
    for name in rows.columns:
        if name == "source_file":
            out.append(F.col(name))
        else:
            out.append(na_to_null(name, tokens).alias(schemas.STANDARD_NAMES.get(name, name)))
    return rows.select(*out)


def intake_scan(intake_files: DataFrame, encounter_intake: DataFrame,
                tokens: Sequence[str] = NA_TOKENS) -> DataFrame:
    """Raw intake rows of valid files, NA tokens as NULL, standard names.

    Rows of invalid files are dropped whole by a semi-join against the
    broadcast names of the others, so rows are not shuffled for it.
    """
    ok = valid_files(intake_files).select("source_file")
    rows = encounter_intake.join(F.broadcast(ok), "source_file", "left_semi")
    return standardise(rows.select(*schemas.ENCOUNTER_INTAKE.fieldNames()), tokens)
