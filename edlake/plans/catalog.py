"""The named queries. Each takes ``(spark, data_dir)``, where ``data_dir``
holds the input tables as ``<name>.parquet``, and returns a DataFrame.

Queries that must store a table write below the dataset's folder under the
cluster's shared ``spark.checkpoint.dir`` and return the stored table.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edlake import config, schemas
from edlake.operators import cleaning, forecasting, profiling, release, reports, visits, warehouse
from edlake.plans import jobs
from edlake.plans.context import EncounterData
from edlake.plans.published import PublishedRuns, snapshot_key, store_table, table_runs
from edlake.sources.sinks import read_parquet


def _data(spark: SparkSession, data_dir: str, missing_label: str | None = "nan") -> EncounterData:
    return EncounterData(spark, data_dir, missing_label)


# Intake and cleaning -----------------------------------------------------

def validate_intake_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every delivered file's header; invalid files are recorded,
    with every missing column named, in the quarantine list."""
    data = _data(spark, data_dir)
    store_table(data.header_check.where(~F.col("valid")), data_dir, "quarantine_intake_files")
    return data.header_check


def intake_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).scan


def silver_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job, publish what it wrote (silver and the quarantine
    tables) in place of the run before, and return the stored silver table."""
    runs = table_runs(spark, data_dir, "silver")
    run = runs.new_run()
    result = jobs.run_silver_job(_data(spark, data_dir), run)
    runs.publish(run)
    return read_parquet(spark, result.silver_path, schemas.SILVER)


def published_silver(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """The silver table of the last complete cleaning job, or None."""
    run = table_runs(spark, data_dir, "silver").current()
    return None if run is None else read_parquet(spark, f"{run}/{jobs.SILVER_TABLE}", schemas.SILVER)


def range_filter_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated rows the range checks drop, written to the quarantine
    table and returned from it."""
    data = _data(spark, data_dir)
    return store_table(cleaning.range_rejects(data.scan, data.intake_files), data_dir, "quarantine_range_rejects")


def intake_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: rows read, duplicates removed, range rejects and
    rows kept; one pass over the deduplicated rows plus a count per file."""
    data = _data(spark, data_dir)
    per_file = data.deduplicated.groupBy("source_file").agg(
        F.count(F.when(~cleaning.in_range(), 1)).alias("range_rejected"),
        F.count(F.when(cleaning.in_range(), 1)).alias("rows_kept"),
    )
    return _file_audit(data, per_file)


def _file_audit(data: EncounterData, per_file: DataFrame) -> DataFrame:
    """The audit from each file's ``range_rejected`` and ``rows_kept``."""
    checked = data.header_check.select("source_file", "valid", F.col("data_rows").alias("rows_read"))
    joined = checked.join(per_file, "source_file", "left")
    rejected = F.when(F.col("valid"), F.coalesce("range_rejected", F.lit(0))).otherwise(0)
    kept = F.when(F.col("valid"), F.coalesce("rows_kept", F.lit(0))).otherwise(0)
    return joined.select(
        "source_file", "valid", "rows_read",
        F.when(F.col("valid"), F.col("rows_read") - rejected - kept).otherwise(0).cast("bigint").alias("duplicates_removed"),
        rejected.cast("bigint").alias("range_rejected"),
        kept.cast("bigint").alias("rows_kept"),
        *[c for c in per_file.columns if c == "late_rows"],
    )


def admission_flag_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.admission_flag_spellings(_data(spark, data_dir).scan)


def department_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.department_name_variants(_data(spark, data_dir).silver)


def redelivered_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _data(spark, data_dir)
    return profiling.redelivered_encounters(data.encounter_intake, data.intake_files)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _data(spark, data_dir)
    return profiling.late_arrival_profile(data.silver, data.intake_files)


# Warehouse ---------------------------------------------------------------

def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).dim_date


def dim_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).dim_department


def fact_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).fact


def gold_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).daily


def gold_department_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).department_waits


def gold_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, then rebuild the five warehouse tables from the stored silver
    table; returns the stored row count of each."""
    silver = silver_encounters(spark, data_dir)
    runs = _gold_runs(_data(spark, data_dir))
    run = runs.new_run()
    counts = jobs.rebuild_gold(spark, silver, run)
    runs.publish(run)
    return counts


def _gold_runs(data: EncounterData) -> PublishedRuns:
    """The warehouse as built from the input's present state."""
    return PublishedRuns(data.spark, f"{config.dataset_root(data.spark, data.data_dir)}/gold/{snapshot_key(data)}")


def department_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.department_daily_kpis(_data(spark, data_dir).fact)


def monthly_department_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.monthly_department_kpis(_data(spark, data_dir).fact)


def hourly_arrival_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.hourly_arrival_pattern(_data(spark, data_dir).fact)


# Reports -----------------------------------------------------------------

def department_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.department_metrics(_data(spark, data_dir).department_waits)


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_volume(_data(spark, data_dir).daily)


def named_report(spark: SparkSession, data_dir: str, name: str = "daily_volume") -> DataFrame:
    """A report by its name, from the stored warehouse; that is rebuilt first
    when there is none for the input's present state."""
    runs = _gold_runs(_data(spark, data_dir))
    if runs.current() is None:
        gold_rebuild(spark, data_dir)
    run = runs.current()
    gold = {key: read_parquet(spark, f"{run}/{table}") for key, table in reports.GOLD_VIEWS.items()}
    return reports.named_report(gold, name)


def top_departments_by_volume(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    return reports.top_departments_by_volume(_data(spark, data_dir).department_waits, k)


def department_admission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.department_admission_rate(_data(spark, data_dir).silver)


def top_departments_by_rate(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return reports.top_departments_by_rate(_data(spark, data_dir).silver, k)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.preview_rows(_data(spark, data_dir).silver)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _data(spark, data_dir)
    return reports.table_shape({
        "encounter_intake": data.encounter_intake,
        "silver_encounters": data.silver,
        "fact_encounter": data.fact,
    })


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.label_counts(_data(spark, data_dir).silver)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.label_distribution(_data(spark, data_dir).silver)


# Profiles ----------------------------------------------------------------

def wait_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.box_stats(_data(spark, data_dir).silver)


def wait_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = _data(spark, data_dir).silver
    return profiling.outlier_rows(silver, profiling.box_stats(silver))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_profile(_data(spark, data_dir).silver)


def wait_time_percentiles_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.exact_percentiles(_data(spark, data_dir).fact, "department", "wait_time_minutes")


def approx_wait_quantiles_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_percentiles(_data(spark, data_dir).fact, "department", "wait_time_minutes")


def approx_distinct_patients_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_distinct_patients_per_day(_data(spark, data_dir).fact)


def distinct_patients_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_patients_per_department(_data(spark, data_dir).fact)


def patient_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.patient_visit_counts(
        _data(spark, data_dir).silver_columns("patient_id", "event_datetime", "department", "admitted"))


def rolling_7day_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.rolling_volume(_data(spark, data_dir).fact, 7)


def satisfaction_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.satisfaction_histogram(_data(spark, data_dir).fact)


# Metrics on the model-free stand-in score -----------------------------

def _stand_in_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    from edlake.operators import evaluation as ev
    from edlake.operators import features as feat
    rows = feat.training_set(_data(spark, data_dir).fact)
    scored = rows.select(ev.stand_in_score().alias("score"), "admitted")
    return ev.threshold_prediction(scored, "score", 0.5, "prediction")


def threshold_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stand_in_scores(spark, data_dir)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    from edlake.operators import evaluation as ev
    return ev.confusion_matrix(_stand_in_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from edlake.operators import evaluation as ev
    return ev.classification_report(_stand_in_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    from edlake.operators import evaluation as ev
    return ev.roc_curve(_stand_in_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    from edlake.operators import evaluation as ev
    return ev.roc_auc(_stand_in_scores(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    from edlake.operators import evaluation as ev
    return ev.average_precision(_stand_in_scores(spark, data_dir))


def site_intake_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and delivery month: files, invalid files, rows read,
    duplicates removed, range rejects, rows kept in silver, and how many of
    the kept rows landed more than seven days after their event time.

    One pass over the rows gives one row per file before the final grouping.
    """
    data = _data(spark, data_dir)
    received = data.intake_files.groupBy("source_file").agg(F.collect_list("received_at").alias("received"))
    delivered = cleaning.delivery_order(data.intake_files).select("source_file", "delivery")
    rows = cleaning.identified_rows(data.scan).join(F.broadcast(delivered), "source_file")
    # Copies count for the file that came first.
    rows = rows.groupBy("row_id", cleaning.in_range().alias("kept"), "event_datetime").agg(F.min("delivery").alias("delivery"))
    late = F.size(F.filter("received", lambda at: profiling.lag_seconds(at, "event_datetime") > profiling.LATE_AFTER_SECONDS))
    per_file = rows.join(F.broadcast(delivered.join(received, "source_file")), "delivery").groupBy("source_file").agg(
        F.count(F.when(~F.col("kept"), 1)).alias("range_rejected"),
        F.count(F.when(F.col("kept"), 1)).alias("rows_kept"),
        F.sum(F.when(F.col("kept"), late)).alias("late_rows"),
    )
    files = data.intake_files.select(
        "source_file", "site_code", F.trunc(F.to_date("received_at"), "month").alias("month_start")
    )
    audit = _file_audit(data, per_file)
    return files.join(audit, "source_file").groupBy("site_code", "month_start").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(~F.col("valid"), 1)).alias("invalid_files"),
        F.sum("rows_read").alias("rows_read"),
        F.sum("duplicates_removed").alias("duplicates_removed"),
        F.sum("range_rejected").alias("range_rejected"),
        F.sum("rows_kept").alias("rows_kept"),
        F.coalesce(F.sum("late_rows"), F.lit(0)).cast("bigint").alias("late_rows"),
    ).withColumn("late_share", F.try_divide(F.col("late_rows").cast("double"), F.col("rows_kept")))


# Encounters in time --------------------------------------------------------

def readmissions_within_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.readmissions(_data(spark, data_dir).silver)


def prior_utilisation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.prior_utilisation(
        _data(spark, data_dir).silver_columns("patient_id", "event_datetime", "department", "admitted"))


def wait_time_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.wait_time_drift(_data(spark, data_dir).silver)


def waiting_room_census(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _data(spark, data_dir)
    return visits.waiting_room_census(data.silver, data.intake_files)


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every site's daily volume, write the forecast table and return
    it."""
    data = _data(spark, data_dir)
    return store_table(forecasting.volume_forecast(data.silver, data.intake_files), data_dir, "daily_volume_forecast")


def deidentified_encounters(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Write and return the encounter table for research. Tables made with one
    secret ``key`` have the same tokens; without one, a new key is drawn and
    forgotten, so that the tokens fit no other table."""
    data = _data(spark, data_dir)
    released = release.deidentified(data.silver, key or secrets.token_bytes(32), seen=data.silver_values)
    return store_table(released, data_dir, "deidentified_encounters")
