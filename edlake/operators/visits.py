"""Questions about encounters in time: returning patients, earlier visits,
waiting-time drift and how many wait at once.

Instants are compared as microseconds. Every window covers one patient, one
department's weeks, or one hour of one site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edlake.functions.text import unicode_trim

#: The id that unregistered walk-ins share.
PLACEHOLDER_PATIENT = "MRN000000000"
FOLLOW_UP_DAYS = 30
BASELINE_WEEKS = 8
#: Longer waits are entry errors.
LONGEST_WAIT_MINUTES = 7 * 24 * 60
_SECOND = 1_000_000
_HOUR = 3600 * _SECOND
_DAY = 24 * _HOUR


def micros(c: str | Column) -> Column:
    """A wall-clock time as microseconds."""
    return F.unix_micros(F.to_utc_timestamp(F.col(c) if isinstance(c, str) else c, "UTC"))


def registered_patient() -> Column:
    """The trimmed patient id; NULL for none and for the placeholder."""
    patient = unicode_trim("patient_id")
    return F.when((patient != "") & (patient != PLACEHOLDER_PATIENT), patient)


def readmissions(silver: DataFrame, days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Per month and department: encounters of registered patients, and those
    that the same patient follows with another within ``days``."""
    visits = silver.select(registered_patient().alias("patient"), "event_datetime", "department").where(
        "patient IS NOT NULL AND event_datetime IS NOT NULL").distinct().withColumn("at", micros("event_datetime"))
    later = Window.partitionBy("patient").orderBy("at").rangeBetween(1, days * _DAY)
    visits = visits.withColumn("followed", F.count(F.lit(1)).over(later) > 0)
    counts = visits.groupBy(F.trunc(F.to_date("event_datetime"), "month").alias("month_start"), "department").agg(
        F.count(F.lit(1)).alias("encounters"), F.count(F.when(F.col("followed"), 1)).alias("followed_encounters"))
    return counts.withColumn("readmission_rate", F.col("followed_encounters") / F.col("encounters"))


def prior_utilisation(silver: DataFrame) -> DataFrame:
    """Every encounter with its patient's visits and admissions before it.

    A visit is an instant at which the patient has encounters. Rows of nobody
    in particular get NULLs; each is spread to one of many keys, so that they
    don't meet in one task."""
    patient = registered_patient()
    known = patient.isNotNull() & F.col("event_datetime").isNotNull()
    apart = F.concat(F.lit(" "), F.pmod(F.xxhash64(*silver.columns), F.lit(1 << 16)).cast("string"))
    rows = silver.select("patient_id", "event_datetime", "department", "admitted", known.alias("known"),
                         F.when(known, patient).otherwise(apart).alias("key"), micros("event_datetime").alias("at"))
    # Both windows find a patient's rows together, so these are shuffled once.
    rows = rows.repartition("key")
    instant = Window.partitionBy("key", "at")
    rows = rows.withColumn("admissions", F.max(F.coalesce("admitted", F.lit(0))).over(instant)).withColumn(
        "first", F.row_number().over(instant.orderBy(F.lit(1))) == 1)
    before = Window.partitionBy("key").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    visits = F.coalesce(F.sum(F.col("first").cast("bigint")).over(before), F.lit(0))
    admissions = F.coalesce(F.sum(F.when(F.col("first"), F.col("admissions"))).over(before), F.lit(0)).cast("bigint")
    since = (F.col("at") - F.max("at").over(before)) / _DAY
    return rows.select(
        "patient_id", "event_datetime", "department", "admitted",
        *[F.when(F.col("known"), c).alias(name) for name, c in (
            ("prior_visits", visits), ("prior_admissions", admissions), ("days_since_last_visit", since))])


def wait_time_drift(silver: DataFrame, band: float = 3.0) -> DataFrame:
    """Weekly mean and 90th percentile of wait per department, against the
    eight weeks before; ``drifted`` when either is more than ``band`` standard
    deviations of those weeks away. NULL without all eight weeks."""
    week = F.trunc(F.col("event_date"), "week")
    weeks = silver.where("event_date IS NOT NULL AND wait_time_minutes IS NOT NULL").groupBy(
        week.alias("week_start"), "department").agg(
        F.count(F.lit(1)).alias("waits"), F.avg("wait_time_minutes").alias("mean_wait"),
        F.percentile("wait_time_minutes", F.lit(0.9)).alias("p90_wait"))
    before = Window.partitionBy("department").orderBy("day").rangeBetween(-7 * BASELINE_WEEKS, -7)
    whole = F.count(F.lit(1)).over(before) == BASELINE_WEEKS
    weeks = weeks.withColumn("day", F.unix_date("week_start").cast("bigint"))
    away = F.lit(False)
    for name in ("mean_wait", "p90_wait"):
        away = away | (F.abs(F.col(name) - F.avg(name).over(before)) > band * F.stddev_samp(name).over(before))
    return weeks.select(
        "week_start", "department", "waits", "mean_wait", "p90_wait",
        F.when(whole, F.avg("mean_wait").over(before)).alias("baseline_mean"),
        F.when(whole, F.avg("p90_wait").over(before)).alias("baseline_p90"), F.when(whole, away).alias("drifted"))


def waiting_room_census(silver: DataFrame, intake_files: DataFrame) -> DataFrame:
    """Per site and hour: most patients waiting at one instant, and the minutes
    that all of them waited. A patient leaves before another arrives at the
    same instant."""
    start = micros(F.coalesce("arrival_datetime", "event_datetime"))
    waits = silver.where(F.col("wait_time_minutes") <= LONGEST_WAIT_MINUTES).select(
        "source_file", start.alias("start"), F.round(F.col("wait_time_minutes") * 60 * _SECOND).cast("bigint").alias("length"))
    waits = waits.where("start IS NOT NULL AND length > 0").join(
        F.broadcast(intake_files.select("source_file", "site_code")), "source_file")
    end = F.col("start") + F.col("length")
    hours = F.sequence(F.floor(F.col("start") / _HOUR), F.floor((end - 1) / _HOUR))
    parts = waits.withColumn("end", end).withColumn("hour", F.explode(hours)).select(
        "site_code", "hour", F.greatest("start", F.col("hour") * _HOUR).alias("from"),
        F.least("end", (F.col("hour") + 1) * _HOUR).alias("to"))
    changes = parts.select("site_code", "hour", F.inline(F.array(
        F.struct(F.col("from").alias("at"), F.lit(1).alias("change"), (F.col("to") - F.col("from")).alias("waited")),
        F.struct(F.col("to").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("bigint").alias("waited")))))
    instants = changes.groupBy("site_code", "hour", "at").agg(F.sum("change").alias("change"), F.sum("waited").alias("waited"))
    so_far = Window.partitionBy("site_code", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    hourly = instants.withColumn("waiting", F.sum("change").over(so_far)).groupBy("site_code", "hour").agg(
        F.max("waiting").alias("peak_waiting"), (F.sum("waited") / (60 * _SECOND)).alias("waiting_minutes"))
    return hourly.select("site_code", F.timestamp_micros(F.col("hour") * _HOUR).cast("timestamp_ntz").alias("hour_start"),
                         "peak_waiting", "waiting_minutes")
