"""Training jobs: the served admission model and the model comparison.

Both jobs store their inputs (the labelled rows and the split) before
fitting, so that the fit, the evaluation and any retry after a lost
executor read the same stored rows. The trained model is saved with its
preprocessing as one pipeline, next to the department numbering its
``department_id`` feature refers to. Models are kept by the state of the input
and the settings they were fitted with, and a run is published at its end, so
changed data or settings lead to a new fit and a stopped run is never used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edlake import config
from edlake.operators import evaluation as ev
from edlake.operators import features as feat
from edlake.operators import models, warehouse
from edlake.plans.context import EncounterData
from edlake.plans.published import PublishedRuns, snapshot_key
from edlake.sources.sinks import overwrite_parquet, read_parquet

CANDIDATES = ("random_forest", "logistic_regression")


@dataclass(frozen=True)
class ModelLayout:
    root: str

    @property
    def model(self) -> str:
        return f"{self.root}/model"

    @property
    def departments(self) -> str:
        return f"{self.root}/department_numbering"

    @property
    def rows(self) -> str:
        return f"{self.root}/labelled_rows"

    @property
    def split(self) -> str:
        return f"{self.root}/split"

    @property
    def metrics(self) -> str:
        return f"{self.root}/metrics"

    @property
    def scores(self) -> str:
        return f"{self.root}/test_scores"


# Version of the stored model layout; a change of pipeline stages bumps it so
# that a model stored by older code is never loaded.
MODEL_FORMAT = "v2"


def model_runs(data: EncounterData, kind: str, params: models.ForestParams) -> PublishedRuns:
    key = snapshot_key(data, params)
    return PublishedRuns(data.spark, f"{config.dataset_root(data.spark, data.data_dir)}/models/{kind}-{MODEL_FORMAT}/{key}")


def training_rows(data: EncounterData) -> DataFrame:
    """The training set. What it reads of silver is computed once and kept, as
    the departments are numbered from the same rows."""
    columns = [c for c in feat.TRAINING_COLUMNS if c != "department_id"]
    known = config.cut_lineage(data.silver_columns("department", *columns).drop("row_id"))
    data.dim_department = warehouse.dim_department(known)
    return feat.training_set(known.join(F.broadcast(data.dim_department), "department", "left"))


def exploration_rows(data: EncounterData) -> DataFrame:
    return feat.exploration_set(data.silver_columns(*feat.EXPLORATION_COLUMNS))


def store_split(spark: SparkSession, rows: DataFrame, layout: ModelLayout) -> DataFrame:
    """Store the labelled rows, then their stratified split; returns the
    stored split."""
    overwrite_parquet(rows, layout.rows)
    stored = read_parquet(spark, layout.rows)
    overwrite_parquet(feat.stratified_split(stored), layout.split)
    return read_parquet(spark, layout.split)


def split_part(split: DataFrame, part: str) -> DataFrame:
    return split.where(F.col("split") == part).drop("split")


def _metric_rows(one: DataFrame, names: list[tuple[str, str]]) -> DataFrame:
    """(metric, value) rows from named columns of a one-row frame."""
    entries = F.array(*[
        F.struct(F.lit(metric).alias("metric"), F.col(col).cast("double").alias("value")) for metric, col in names
    ])
    return one.select(F.inline(entries))


REPORT_METRICS = [
    ("tp", "tp"), ("fp", "fp"), ("fn", "fn"), ("tn", "tn"),
    ("precision_0", "precision_0"), ("recall_0", "recall_0"), ("f1_0", "f1_0"),
    ("precision_1", "precision_1"), ("recall_1", "recall_1"), ("f1_1", "f1_1"),
    ("accuracy", "accuracy"), ("macro_f1", "macro_f1"), ("weighted_f1", "weighted_f1"),
]


def binary_metrics(scored: DataFrame, score: str, label: str = feat.LABEL) -> DataFrame:
    """(metric, value) rows: confusion counts and per-class report at
    prediction = score >= 0.5, then 'roc_auc' and 'average_precision'."""
    predicted = ev.threshold_prediction(scored, score, 0.5, "prediction")
    report = ev.report_metrics(ev.confusion_counts(predicted, label, "prediction"))
    auc = ev.roc_auc(scored, score, label)
    ap = ev.average_precision(scored, score, label)
    return (
        _metric_rows(report, REPORT_METRICS)
        .unionByName(_metric_rows(auc, [("roc_auc", "auc")]))
        .unionByName(_metric_rows(ap, [("average_precision", "average_precision")]))
    )


def train_admission_model(data: EncounterData, params: models.ForestParams = models.ForestParams()) -> ModelLayout:
    """Fit the served model on the training split, evaluate it on the test
    split and publish it. Its metrics are stored as (metric, value) rows."""
    spark = data.spark
    runs = model_runs(data, "admission", params)
    layout = ModelLayout(runs.new_run())
    split = store_split(spark, training_rows(data), layout)
    train, test = split_part(split, "train"), split_part(split, "test")
    model = models.fit_random_forest(train, models.SERVED_FEATURES, params)
    models.save_model(model, layout.model)
    overwrite_parquet(data.dim_department, layout.departments)
    saved = models.load_model(layout.model)
    # Stored first: the metrics read the scores several times.
    scored = models.predict(saved, test, keep=[feat.LABEL]).select(feat.LABEL, F.col(models.PROBABILITY).alias("probability"))
    scored = read_parquet(spark, overwrite_parquet(scored, layout.scores))
    sizes = _metric_rows(split.agg(
        F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"),
        F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
    ), [("test_rows", "test_rows"), ("train_rows", "train_rows")])
    wanted = ["roc_auc", "accuracy", "precision_1", "recall_1", "f1_1"]
    quality = binary_metrics(scored, "probability").where(F.col("metric").isin(wanted))
    overwrite_parquet(sizes.unionByName(quality), layout.metrics)
    runs.publish(layout.root)
    return layout


def served_layout(data: EncounterData, params: models.ForestParams = models.ForestParams()) -> ModelLayout:
    """The published model for this input and these settings; trains it when
    there is none."""
    run = model_runs(data, "admission", params).current()
    return ModelLayout(run) if run else train_admission_model(data, params)


def admission_model(data: EncounterData, params: models.ForestParams = models.ForestParams()) -> PipelineModel:
    return models.load_model(served_layout(data, params).model)


def use_saved_departments(data: EncounterData, layout: ModelLayout) -> EncounterData:
    """``data`` with the department numbering the model was trained on. A
    department that came later has no number there and counts as missing."""
    data.dim_department = read_parquet(data.spark, layout.departments)
    return data


def compare_models(data: EncounterData, params: models.ForestParams = models.ForestParams()) -> ModelLayout:
    """Fit the forest and the logistic regression on one stratified split
    of the exploration set, rank them by test ROC-AUC (a tie goes to the
    first listed) and publish the models, their test scores and the ranking."""
    spark = data.spark
    runs = model_runs(data, "comparison", params)
    layout = ModelLayout(runs.new_run())
    split = store_split(spark, exploration_rows(data), layout)
    train, test = split_part(split, "train"), split_part(split, "test")
    spec = models.EXPLORATION_FEATURES
    fitted = {
        "random_forest": models.fit_random_forest(train, spec, params),
        "logistic_regression": models.fit_logistic_regression(train, spec),
    }
    results = []
    for order, name in enumerate(CANDIDATES):
        path = f"{layout.root}/{name}"
        models.save_model(fitted[name], path)
        scored = models.predict(models.load_model(path), test, keep=[feat.LABEL])
        overwrite_parquet(scored.select(feat.LABEL, F.col(models.PROBABILITY).alias("score")), f"{layout.root}/{name}_scores")
        stored = read_parquet(spark, f"{layout.root}/{name}_scores")
        results.append(ev.roc_auc(stored, "score").select(
            F.lit(name).alias("model"), F.lit(order).alias("_order"), F.col("auc").alias("roc_auc"),
            (F.col("positives") + F.col("negatives")).cast("bigint").alias("test_rows"),
        ))
    table = results[0]
    for r in results[1:]:
        table = table.unionByName(r)
    rank = Window.orderBy(F.desc_nulls_last("roc_auc"), F.asc("_order"))
    table = table.withColumn("best", F.row_number().over(rank) == 1).orderBy("_order").drop("_order")
    overwrite_parquet(table, layout.metrics)
    runs.publish(layout.root)
    return layout


def best_model_evaluation(data: EncounterData, params: models.ForestParams = models.ForestParams()) -> DataFrame:
    """Full test-split evaluation of the model compare_models chose."""
    spark = data.spark
    run = model_runs(data, "comparison", params).current()
    layout = ModelLayout(run) if run else compare_models(data, params)
    best = read_parquet(spark, layout.metrics).where("best").select("model").first()["model"]
    return binary_metrics(read_parquet(spark, f"{layout.root}/{best}_scores"), "score")
