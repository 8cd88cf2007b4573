"""Named queries of the model side: feature sets, fits, scoring and the
request jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The served model is the one the training job saved for this input; when
none is stored yet, the training job runs first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edlake import config
from edlake.operators import drift, models
from edlake.operators import features as feat
from edlake.operators import requests as req
from edlake.plans import training, validation
from edlake.plans.context import EncounterData
from edlake.plans.incremental import IncrementalSilver
from edlake.plans.published import store_table
from edlake.sources.sinks import read_parquet

# Files that a batch of the incremental loaders takes at most; smaller inputs
# are still loaded in several batches.
FILES_PER_BATCH = 2000
LEAST_BATCHES = 4


def _data(spark: SparkSession, data_dir: str) -> EncounterData:
    return EncounterData(spark, data_dir)


def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.training_rows(_data(spark, data_dir))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return _training_rows(spark, data_dir)


def exploration_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.exploration_rows(_data(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.stratified_split(_training_rows(spark, data_dir))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.median_fills(_training_rows(spark, data_dir))


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.mode_fills(_training_rows(spark, data_dir))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.one_hot_dictionary(_training_rows(spark, data_dir))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.class_weights(_training_rows(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = config.cut_lineage(_training_rows(spark, data_dir))
    prep = models.fit_preprocessing(rows)
    return models.assemble(prep, rows, keep=["admitted"])


def logistic_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the L2 (C = 1) logistic regression fitted on every
    assembled training row."""
    rows = config.cut_lineage(_training_rows(spark, data_dir))
    return models.coefficients(models.fit_logistic_regression(rows))


def train_admission_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, training.train_admission_model(_data(spark, data_dir)).metrics)


def _model(spark: SparkSession, data_dir: str):
    return training.admission_model(_data(spark, data_dir))


def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the balanced forest and return its test-split probabilities."""
    return read_parquet(spark, training.train_admission_model(_data(spark, data_dir)).scores)


def _served(spark: SparkSession, data_dir: str):
    """The served model, and the input with that model's department numbers."""
    layout = training.served_layout(_data(spark, data_dir))
    return models.load_model(layout.model), training.use_saved_departments(_data(spark, data_dir), layout)


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    model, data = _served(spark, data_dir)
    rows = feat.training_set(data.fact_columns(*feat.TRAINING_COLUMNS))
    return models.predict(model, rows, keep=list(feat.TRAINING_COLUMNS)).drop(models.PREDICTION)


def score_fact_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every fact row with the served model and store the result."""
    model, data = _served(spark, data_dir)
    rows = data.fact_columns("patient_id", "date_id", *feat.TRAINING_COLUMNS)
    scored = models.predict(model, rows, keep=["patient_id", "date_id", "department_id", "admitted"])
    return store_table(scored, data_dir, "scored_fact_encounters")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the served model to a new folder, reload it and compare its
    scores with the original on every training row, in one pass."""
    model = _model(spark, data_dir)
    path = f"{config.run_folder(spark, data_dir, 'model-copy')}/model"
    models.save_model(model, path)
    reloaded = models.load_model(path)
    rows = _training_rows(spark, data_dir)
    first = models.predict(model, rows).withColumnsRenamed(
        {models.PROBABILITY: "_p_a", models.PREDICTION: "_y_a"}
    )
    both = models.predict(reloaded, first)
    return both.agg(
        F.count(F.lit(1)).alias("rows_compared"),
        F.coalesce(F.max(F.abs(F.col("_p_a") - F.col(models.PROBABILITY))), F.lit(0.0)).alias("max_abs_difference"),
        F.count(F.when(F.col("_y_a") != F.col(models.PREDICTION), 1)).alias("prediction_mismatches"),
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, training.compare_models(_data(spark, data_dir)).metrics)


def best_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.best_model_evaluation(_data(spark, data_dir))


def calibrate_admission_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the served model's probabilities, save the correction with it and
    return both for the test split."""
    return validation.calibrated_test_scores(_data(spark, data_dir))


def time_split_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.time_split_evaluation(_data(spark, data_dir))


def scoring_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each month's valid requests from the training data."""
    data = _data(spark, data_dir)
    checked = req.validate_scoring_rows(req.parse_admission_requests(data.admission_requests))
    known = data.silver_columns("department", *[c for c in feat.TRAINING_COLUMNS if c != "department_id"])
    known = known.join(F.broadcast(data.dim_department), "department", "left")
    return drift.feature_drift(checked.where("valid"), feat.training_set(known))


# Scoring requests -------------------------------------------------------

def parse_admission_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return req.parse_admission_requests(_data(spark, data_dir).admission_requests)


def validate_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = req.parse_admission_requests(_data(spark, data_dir).admission_requests)
    return req.validate_scoring_rows(parsed).select("request_id", "errors", "valid")


def score_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every request, store the rejected ones with their errors,
    and score the valid ones with the served model."""
    model = _model(spark, data_dir)
    # Kept, so that bodies are parsed once for both tables.
    checked = config.cut_lineage(req.validate_scoring_rows(req.parse_admission_requests(_data(spark, data_dir).admission_requests)))
    rejected = checked.where(~F.col("valid")).select("request_id", "received_at", "client", "errors")
    store_table(rejected, data_dir, "rejected_requests")
    valid = checked.where(F.col("valid")).select("request_id", *feat.TRAINING_COLUMNS[:-1])
    return models.predict(model, valid)


def request_rejections_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return req.request_rejections_summary(_data(spark, data_dir).admission_requests)


def request_volume_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    return req.request_volume_by_client(_data(spark, data_dir).admission_requests)


# Incremental loads ------------------------------------------------------

def _incremental(spark: SparkSession, data_dir: str, keep_daily: bool) -> IncrementalSilver:
    data = _data(spark, data_dir)
    # The same folder each time, so that a call goes on where the last stopped.
    # Stores of older versions lack row ids, so they are left alone.
    root = f"{config.dataset_root(spark, data_dir)}/incremental-v2/{'daily' if keep_daily else 'silver'}"
    loader = IncrementalSilver(spark, root, keep_daily=keep_daily)
    files = data.intake_files.count()
    loader.run(data.intake_files, data.encounter_intake, min(FILES_PER_BATCH, max(1, -(-files // LEAST_BATCHES))))
    return loader


def silver_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the intake files that the input's incremental store lacks, in
    delivery-ordered batches, and return the loaded silver table."""
    return _incremental(spark, data_dir, keep_daily=False).silver()


def daily_volume_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the daily KPI table by upserting each batch's dates."""
    return _incremental(spark, data_dir, keep_daily=True).daily()
