"""Streaming admission scoring of requests as they land.

Requests are read from a landing folder, parsed and validated with the
same column expressions as the batch job (no Python per row), and each
micro-batch writes its scores and its quarantined requests to folders
named by the batch id. A replayed batch replaces its own folders, so the
union of the folders holds every request exactly once. The model is loaded
once and stays fixed for the whole run.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from edlake import schemas
from edlake.operators import models
from edlake.operators.requests import parse_admission_requests, validate_scoring_rows
from edlake.sources.sinks import overwrite_parquet

SCORE_COLUMNS = ("request_id", *schemas.SCORING_FIELDS)


class ScoringStream:
    def __init__(self, spark: SparkSession, model: PipelineModel, out_root: str, checkpoint_dir: str):
        self.spark = spark
        self.model = model
        self.out_root = out_root.rstrip("/")
        self.checkpoint_dir = checkpoint_dir

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        checked = validate_scoring_rows(parse_admission_requests(batch))
        valid = checked.where(F.col("valid")).select(*SCORE_COLUMNS)
        overwrite_parquet(models.predict(self.model, valid, keep=list(SCORE_COLUMNS)),
                          f"{self.out_root}/scores/batch={batch_id}")
        overwrite_parquet(checked.where(~F.col("valid")).select("request_id", "received_at", "client", "errors"),
                          f"{self.out_root}/quarantine/batch={batch_id}")

    def start(self, landing_dir: str, max_files_per_trigger: int = 1) -> StreamingQuery:
        requests = (
            self.spark.readStream.schema(schemas.ADMISSION_REQUESTS)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing_dir)
        )
        return (
            requests.writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", self.checkpoint_dir)
            .start()
        )

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.parquet(f"{self.out_root}/{name}").drop("batch")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def scores(self) -> DataFrame:
        return self._read(
            "scores",
            "request_id bigint, age double, gender string, race string, department_id bigint, "
            "event_hour int, event_dayofweek int, wait_time_minutes double, "
            "admitted_probability double, admitted_prediction int",
        )

    def quarantine(self) -> DataFrame:
        return self._read("quarantine", "request_id bigint, received_at timestamp_ntz, client string, errors array<string>")
