"""Small intake tables built by the tests. All rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from edlake import schemas

HEADER = ",".join(schemas.REQUIRED_HEADERS)

# A dirty export: duplicates, junk times, NA tokens, padding, out-of-range
# values (made up for the test).
F2_ROWS = [
    ("p01", "1/6/2024", "09:15:00", "2024-01-06 10:15:00", "Female", "30", "A", "Cardiology", "Admission", "8", "20"),
    ("p01", "1/6/2024", "09:15:00", "2024-01-06 10:15:00", "Female", "30", "A", "Cardiology", "Admission", "8", "20"),
    ("p02", "1/6/2024", "23:30:00", None, "Male", "120", "B", " Cardiology ", "Not Admission", None, "40"),
    ("p03", "1/7/2024", "00:05:00", "junk", "Male", "0", "A", "None", " YES ", "10", "0"),
    ("p03", "1/7/2024", "00:05:00", "other junk", "Male", "0", "A", "None", " YES ", "10", "0"),
    ("p04", "1/7/2024", "08:00:00", None, None, "abc", "B", "Renal", "maybe", "0", "abc"),
    ("p05", "unknown", "08:00:00", None, "Female", "55", "A", "Renal", "no", "5", "10"),
    ("p05", "unknown", "08:00:00", None, "Female", "55", "A", "Renal", "0", "5", "10"),
    ("p06", "1/7/2024", "12:00:00", None, "Male", "121", "A", "Renal", "Admission", "5", "10"),
    ("p07", "1/7/2024", "12:00:00", None, "Male", "40", "A", "Renal", "Admission", "5", "-1"),
    ("p08", "1/7/2024", "12:00:00", None, "Male", "40", "A", "Renal", "Admission", "11", "10"),
    ("p09", "1/8/2024", "12:00:00", None, "Female", "45", "B", "Neurology", "true", "6", "90"),
    ("p10", "1/8/2024", "13:00:00", None, "Male", "-1", "B", "Oncology", "false", "6", "15"),
]


def intake_tables(spark: SparkSession, files: list[tuple[str, dt.datetime, str, list[tuple]]]
                  ) -> tuple[DataFrame, DataFrame]:
    """(intake_files, encounter_intake) from (file, received_at, header,
    rows of the eleven CSV values [+ note])."""
    manifest = spark.createDataFrame(
        [(name, name.split("/")[0], received, header) for name, received, header, _ in files],
        schemas.INTAKE_FILES,
    )
    lines = []
    for name, _, _, rows in files:
        for r in rows:
            values = list(r) + [None] * (12 - len(r))
            lines.append(tuple(values) + (name,))
    encounter = spark.createDataFrame(lines, schemas.ENCOUNTER_INTAKE)
    return manifest, encounter


def f2_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    return intake_tables(spark, [("ed01/export_a.csv", dt.datetime(2024, 1, 9, 6, 0), HEADER, F2_ROWS)])


def write_tables(manifest: DataFrame, encounter: DataFrame, folder: str,
                 requests: DataFrame | None = None) -> str:
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{folder}/intake_files.parquet")
    encounter.coalesce(1).write.mode("overwrite").parquet(f"{folder}/encounter_intake.parquet")
    if requests is not None:
        requests.coalesce(1).write.mode("overwrite").parquet(f"{folder}/admission_requests.parquet")
    return folder


def counted_reads(df):
    """``df`` and a counter of how often its rows are read, all runs together."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def read(row):
        counter.add(1)
        return row

    return df.sparkSession.createDataFrame(df.rdd.map(read), df.schema), counter
