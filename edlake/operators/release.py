"""An encounter table for research that doesn't tell who the patients are."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edlake.functions.text import unicode_trim

#: Patients that a combination of gender, race and age band needs at least.
LEAST_PATIENTS = 5
DEMOGRAPHICS = ("gender", "race", "age_band")


def keyed_token(key: bytes) -> Callable[[Column], Column]:
    """HMAC-SHA-256 of text under ``key``. The key travels inside the function:
    as a literal of a built-in one it would show in plans and event logs."""
    @F.arrow_udf("string")
    def token(ids: pa.Array) -> pa.Array:
        made = {i: hmac.new(key, i.encode(), hashlib.sha256).hexdigest() for i in ids.unique().to_pylist() if i is not None}
        return pa.array([made.get(i) for i in ids.to_pylist()], pa.string())

    return token


def deidentified(silver: DataFrame, key: bytes, least: int = LEAST_PATIENTS, seen: DataFrame | None = None) -> DataFrame:
    """Silver rows with a token for the patient, and without gender, race and age
    band where fewer than ``least`` patients share them. Notes, file names, ids
    and times finer than the hour are left out. Patients are counted in ``seen``,
    if given: rows with the same distinct values as silver that cost less to make."""
    if not key:
        raise ValueError("tokens need a secret key")
    person = [unicode_trim("patient_id").alias("patient"), "gender", "race", (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band")]
    rows = silver.select(
        *person, "department", "event_date", "event_hour", "wait_time_minutes", "satisfaction_score", "admitted")
    patients = (rows if seen is None else seen.select(*person)).where("patient is not null").select(*DEMOGRAPHICS, "patient").distinct()
    common = patients.groupBy(*DEMOGRAPHICS).agg(F.count("*").alias("patients")).where(F.col("patients") >= least)
    common = common.select(*[F.col(c).alias(f"common_{c}") for c in DEMOGRAPHICS], F.lit(True).alias("common"))
    same = F.lit(True)
    for c in DEMOGRAPHICS:
        same = same & F.col(c).eqNullSafe(F.col(f"common_{c}"))
    suppressed = F.col("common").isNull()
    return rows.join(F.broadcast(common), same, "left").select(
        keyed_token(key)(F.col("patient")).alias("patient_token"), *[F.when(~suppressed, F.col(c)).alias(c) for c in DEMOGRAPHICS],
        suppressed.alias("suppressed"), "department", "event_date", "event_hour", "wait_time_minutes", "satisfaction_score", "admitted")
