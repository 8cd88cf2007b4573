"""Text quality from pooled random-indexing word vectors.

Every word and every word shape has a fixed random index vector. A word's
context vector is the sum of the index vectors around it, gathered over
all texts, labelled or not. A document is the mean of its words' context vectors and of
their shapes' index vectors; the length of a mean of index vectors tells how
much the text repeats itself. A network with one hidden layer turns that into
a probability, and a temperature fitted on rows it hasn't seen calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edlake.llm.samples import bounded_sample
from edlake.llm.sums import PARTS, array_sum, in_few_tasks, parts_of
from edlake.llm.tables import stored, unused_name
from edlake.llm.words import SHAPE, Words, sum_rows, word_slices

#: Labelled rows that a model is fitted on at most, about.
MAX_ROWS = 12_000
BUCKETS, SIZE, HIDDEN, STEPS = 1 << 13, 32, 48, 600
_INDEX = np.random.default_rng(11).choice(np.array([-1, 0, 0, 1], np.float32), (2, BUCKETS, SIZE))


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(BUCKETS)).astype(np.int64)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the index vectors beside each word of a task's texts."""
    sums = np.zeros((BUCKETS, SIZE), np.float64)
    for batch in batches:
        for _, _, words in word_slices(batch.column(0)):
            at, texts = _buckets(words.hashes), words.texts
            vectors = _INDEX[0][at] + _INDEX[1][_buckets(words.hashed(SHAPE))]
            beside = np.zeros_like(vectors)
            same = (texts[1:] == texts[:-1])[:, None]
            beside[1:] += vectors[:-1] * same
            beside[:-1] += vectors[1:] * same
            order = np.argsort(at, kind="stable")
            bounds = np.searchsorted(at[order], np.arange(BUCKETS + 1))
            sums += sum_rows(beside[order], bounds)
    yield from parts_of(sums)


def _pooled(words: Words, contexts: np.ndarray) -> np.ndarray:
    at, shapes = _buckets(words.hashes), _buckets(words.hashed(SHAPE))
    n = np.maximum(words.counts, 1)[:, None].astype(np.float32)
    own, shape, context = (sum_rows(v, words.bounds) / n for v in (_INDEX[0][at], _INDEX[1][shapes], contexts[at]))
    length = [np.log((x**2).sum(1, keepdims=True) + 1e-3) for x in (own, shape, context)]
    return np.hstack([shape, context, *length, np.log1p(words.counts)[:, None]]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Scores texts; ``prior`` is the score of texts without words."""

    contexts: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float
    prior: float

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((pooled - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2

    def probability(self, words: Words) -> np.ndarray:
        found = _sigmoid(self.logits(_pooled(words, self.contexts)) / self.temperature)
        return np.where(words.counts > 0, found, self.prior).astype(np.float64)


def _trained(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Full-batch Adam on the cross-entropy of a two-layer network."""
    rng = np.random.default_rng(7)
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, HIDDEN**-0.5, HIDDEN), np.array(np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3)))]
    layers = [v.astype(np.float32) for v in layers]
    first, second = [np.zeros_like(v) for v in layers], [np.zeros_like(v) for v in layers]
    for step in range(1, STEPS + 1):
        hidden = np.maximum(x @ layers[0] + layers[1], 0)
        error = (_sigmoid(hidden @ layers[2] + layers[3]) - y) / len(y)
        back = error[:, None] * layers[2] * (hidden > 0)
        slopes = [x.T @ back + 1e-3 * layers[0], back.sum(0), hidden.T @ error + 1e-3 * layers[2], error.sum()]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.99 * second[i] + 0.01 * slope**2
            layers[i] = (layers[i] - 0.01 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return layers


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", max_rows: int = MAX_ROWS) -> QualityModel:
    """Gather word vectors from all ``docs``, then fit on the texts of about
    ``max_rows`` rows of ``labels`` (``id_col`` and a 0/1 ``label_col``; null
    labels don't count). Only vectors reach the
    driver, never texts. Without labelled texts every score is 0.5."""
    labels = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    chosen = bounded_sample(labels, "id", max_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # The sample has a bounded number of rows, so it can go to every task.
    rows = stored(texts.join(F.broadcast(chosen), "id").repartition(12, "id"), "quality-sample")

    contexts = array_sum(in_few_tasks(texts.select("text")).mapInArrow(_contexts, PARTS), (BUCKETS, SIZE))
    contexts = (contexts / (np.linalg.norm(contexts, axis=1, keepdims=True) + 1e-6)).astype(np.float32)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, words in word_slices(batch.column(2)):
                yield pa.record_batch([batch.column(0)[at:to], batch.column(1)[at:to],
                                       pa.array([v.tobytes() for v in _pooled(words, contexts)], pa.binary())], ["id", "label", "pooled"])

    found = rows.select(F.xxhash64("id").alias("id"), "label", "text").mapInArrow(pool, "id long, label double, pooled binary").toPandas()
    if found.empty:
        return QualityModel(contexts, np.zeros(1, np.float32), np.ones(1, np.float32),
                            [np.zeros((2 * SIZE + 4, 1), np.float32), np.zeros(1), np.zeros(1), np.array(0.0)], 1.0, 0.5)
    found = found.sort_values("id", kind="stable")
    x = np.frombuffer(b"".join(found["pooled"]), np.float32).reshape(len(found), -1)
    y = found["label"].to_numpy(np.float32)
    centre, scale = x.mean(0), x.std(0) + 1e-3
    unseen = found["id"].to_numpy() % 5 == 0
    if unseen.all() or not unseen.any():
        unseen = np.zeros(len(y), bool)
    layers = _trained((x[~unseen] - centre) / scale, y[~unseen])
    model = QualityModel(contexts, centre, scale, layers, 1.0, float(y.mean()))
    if unseen.any():
        logits = model.logits(x[unseen])
        heats = np.geomspace(0.5, 8, 60)
        losses = [-np.mean(np.log(np.where(y[unseen] > 0.5, p, 1 - p) + 1e-9)) for p in (_sigmoid(logits / t) for t in heats)]
        model.temperature = float(heats[int(np.argmin(losses))])
    return model


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality, a double from 0 to 1.
    Null and wordless texts get the training rows' mean label; all other
    columns pass through unread."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)
    schema = docs.select("*", F.lit(0.0).alias(score_col)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.probability(words) for _, _, words in word_slices(batch.column(place))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *scores]))],
                                             names=[*batch.schema.names, score_col])

    if unused_name(docs, score_col) != score_col:
        raise ValueError(f"the documents already have a column {score_col}")
    return docs.mapInArrow(score, schema)
