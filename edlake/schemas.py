"""Declared schemas of each layer. Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# CSV header names required in every intake export, in their usual order.
REQUIRED_HEADERS: tuple[str, ...] = (
    "Patient Id",
    "Patient Admission Date",
    "Patient Admission Time",
    "Merged",
    "Patient Gender",
    "Patient Age",
    "Patient Race",
    "Department Referral",
    "Patient Admission Flag",
    "Patient Satisfaction Score",
    "Patient Waittime",
)


def raw_column_name(header: str) -> str:
    """Column name of a CSV header in the bronze table: lower-case words
    joined by ``_`` (``Patient Id`` -> ``patient_id``)."""
    return "_".join(header.strip().lower().split())


# Bronze column -> standard (silver) name. Columns not listed keep their name.
STANDARD_NAMES: dict[str, str] = {
    "patient_id": "patient_id",
    "patient_admission_date": "admission_date",
    "patient_admission_time": "admission_time",
    "merged": "merged_datetime",
    "patient_gender": "gender",
    "patient_age": "age",
    "patient_race": "race",
    "department_referral": "department",
    "patient_admission_flag": "admitted_raw",
    "patient_satisfaction_score": "satisfaction_score",
    "patient_waittime": "wait_time_minutes",
}

RAW_CSV_COLUMNS: tuple[str, ...] = tuple(STANDARD_NAMES)
STANDARD_CSV_COLUMNS: tuple[str, ...] = tuple(STANDARD_NAMES.values())

INTAKE_FILES = T.StructType([
    T.StructField("source_file", T.StringType(), False),
    T.StructField("site_code", T.StringType(), False),
    T.StructField("received_at", T.TimestampNTZType(), False),
    T.StructField("header_line", T.StringType(), False),
])

ENCOUNTER_INTAKE = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_CSV_COLUMNS]
    + [
        T.StructField("intake_note", T.StringType(), True),
        T.StructField("source_file", T.StringType(), False),
    ]
)

INTAKE_SCAN = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in STANDARD_CSV_COLUMNS]
    + [
        T.StructField("intake_note", T.StringType(), True),
        T.StructField("source_file", T.StringType(), False),
    ]
)

SILVER_COLUMNS: tuple[str, ...] = (
    "patient_id", "admission_date", "admission_time", "merged_datetime",
    "gender", "age", "race", "department", "satisfaction_score",
    "wait_time_minutes", "intake_note", "source_file", "arrival_datetime",
    "event_datetime", "event_date", "event_hour", "event_dayofweek",
    "event_month", "admitted",
)

SILVER = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("admission_date", T.StringType()),
    T.StructField("admission_time", T.StringType()),
    T.StructField("merged_datetime", T.TimestampNTZType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("race", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("satisfaction_score", T.DoubleType()),
    T.StructField("wait_time_minutes", T.DoubleType()),
    T.StructField("intake_note", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("arrival_datetime", T.TimestampNTZType()),
    T.StructField("event_datetime", T.TimestampNTZType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("event_hour", T.IntegerType()),
    T.StructField("event_dayofweek", T.IntegerType()),
    T.StructField("event_month", T.IntegerType()),
    T.StructField("admitted", T.IntegerType()),
])

FACT_COLUMNS: tuple[str, ...] = (
    "patient_id", "date_id", "department_id", "department", "gender", "race",
    "age", "wait_time_minutes", "satisfaction_score", "event_hour",
    "event_dayofweek", "event_month", "admitted",
)

ADMISSION_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("received_at", T.TimestampNTZType(), False),
    T.StructField("client", T.StringType(), False),
    T.StructField("body", T.StringType(), False),
])

# The seven fields of a scoring request, in the order errors are reported.
SCORING_FIELDS: tuple[str, ...] = (
    "age", "gender", "race", "department_id", "event_hour",
    "event_dayofweek", "wait_time_minutes",
)
