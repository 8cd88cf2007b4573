"""Languages of texts and of the spans within them.

A word's script rules out the languages that hardly ever use it. Byte
trigrams score the word for the languages left. Viterbi then finds the best
sequence of languages over the words, where each change costs a penalty, so
that a lone odd word stays in its surroundings while a passage in another
language becomes a span of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edlake.llm.samples import bounded_sample
from edlake.llm.tables import stored, unused_name
from edlake.llm.words import Words, sum_rows, word_slices

#: Labelled rows that a model is fitted on at most, about, for each language.
MAX_ROWS = 1_500
#: Cost of a change of language, in nats.
SWITCH = 12.0
#: A language stays a candidate for a script that holds this share of its words.
LEAST_SHARE = 0.001
BUCKETS = 1 << 14
UNKNOWN = "und"

#: First code point of the ranges of the main scripts, with the script's number:
#: 0 Latin and signs, 1 Greek, 2 Cyrillic, 3 Hebrew, 4 Arabic, 5 Indic, 6 Thai,
#: 7 Hangul, 8 Kana, 9 Han.
_RANGES = [(0x0000, 0), (0x0370, 1), (0x0400, 2), (0x0530, 0), (0x0590, 3), (0x0600, 4), (0x0780, 0), (0x0900, 5),
           (0x0E00, 6), (0x0E80, 0), (0x1100, 7), (0x1200, 0), (0x3040, 8), (0x3100, 0), (0x3400, 9), (0xA000, 0),
           (0xAC00, 7), (0xD7B0, 0), (0x20000, 9), (0x32000, 0)]
_FIRST, _SCRIPT = (np.array(x) for x in zip(*_RANGES, strict=True))
SCRIPTS = int(_SCRIPT.max()) + 1

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[:65] = _FOLD[91:97] = _FOLD[123:128] = 32  # signs and digits tell nothing


def _scripts(words: Words) -> np.ndarray:
    """Script of every word: the highest number among its characters."""
    data = words.data
    lead = np.flatnonzero(data >= 0xC0)
    out = np.zeros(len(words.starts), np.int64)
    if len(lead):
        size = 2 + (data[lead] >= 0xE0).astype(np.int64) + (data[lead] >= 0xF0)
        points = data[lead].astype(np.int64) & (0x7F >> size)
        for k in (1, 2, 3):
            more = k < size
            points[more] = points[more] << 6 | data[np.minimum(lead[more] + k, len(data) - 1)] & 0x3F
        script = _SCRIPT[np.searchsorted(_FIRST, points, "right") - 1]
        np.maximum.at(out, np.searchsorted(words.starts, lead[script > 0], "right") - 1, script[script > 0])
    return out


def _trigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """A bucket for every byte but a word's signs, of it and the two before it
    (a blank before the word), and the bounds of the words' buckets."""
    data = _FOLD[words.data]
    place = np.arange(len(data))
    inside = np.repeat(words.starts, words.ends - words.starts)
    at = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    place = inside + np.arange(at[-1]) - np.repeat(at[:-1], words.ends - words.starts)
    one = np.where(place - 1 >= inside, data[place - 1], 32)
    two = np.where(place - 2 >= inside, data[place - 2], 32)
    now = data[place]
    keys = ((two * np.uint32(0x9E3779B1) + one) * np.uint32(0x85EBCA77) + now) * np.uint32(0xC2B2AE3D)
    keys = (keys >> np.uint32(18)).astype(np.int64)
    keys[(now == 32) & (one == 32)] = BUCKETS  # scores nothing
    return keys, at


def _counts(languages: list[str]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = np.zeros((len(languages), BUCKETS + 1), np.int64)
        scripts = np.zeros((len(languages), SCRIPTS), np.int64)
        for batch in batches:
            number = np.array([languages.index(x) for x in batch.column(1).to_pylist()], np.int64)
            for at, to, words in word_slices(batch.column(0)):
                keys, bounds = _trigrams(words)
                spoken = number[at:to][words.texts]
                keys += np.repeat(spoken, np.diff(bounds)) * (BUCKETS + 1)
                grams += np.bincount(keys, minlength=grams.size).reshape(grams.shape)
                scripts += np.bincount(spoken * SCRIPTS + _scripts(words), minlength=scripts.size).reshape(scripts.shape)
        yield pa.record_batch([pa.array([grams.tobytes()], pa.binary()), pa.array([scripts.tobytes()], pa.binary())], ["grams", "scripts"])

    return count


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # (BUCKETS + 1, languages): log probability of a trigram
    allowed: np.ndarray  # (SCRIPTS, languages)

    def words(self, words: Words) -> np.ndarray:
        keys, bounds = _trigrams(words)
        found = sum_rows(self.scores[keys], bounds)
        found -= found.max(1, keepdims=True, initial=-np.inf)
        return np.where(self.allowed[_scripts(words)], found, found - 50).astype(np.float32)

    def paths(self, words: Words) -> np.ndarray:
        """The language of every word on each text's best path. All texts of a
        slice take a step together, the longest ones first in the arrays."""
        if not self.languages:
            return np.zeros(len(words.starts), np.int16)
        scores, counts = self.words(words), words.counts
        order = np.argsort(-counts, kind="stable")
        starts, counts = words.bounds[:-1][order], counts[order]
        longest = int(counts[0]) if len(counts) else 0
        active = np.searchsorted(-counts, -np.arange(longest), "left")
        best = np.zeros((len(counts), len(self.languages)), np.float32)
        changed = np.zeros(scores.shape, bool)
        leader = np.zeros(len(scores), np.int16)
        for step, n in enumerate(active):
            at, now = starts[:n] + step, best[:n]
            top = now.argmax(1)
            limit = now[np.arange(n), top][:, None] - SWITCH
            leader[at] = top
            changed[at] = now < limit
            best[:n] = np.maximum(now, limit) + scores[at]
        path = np.zeros(len(scores), np.int16)
        state = best.argmax(1)
        for step in range(longest - 1, -1, -1):
            n = active[step]
            at = starts[:n] + step
            path[at] = state[:n]
            state[:n] = np.where(changed[at, state[:n]], leader[at], state[:n])
        return path


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  max_rows: int = MAX_ROWS) -> LanguageModel:
    """Fit on about ``max_rows`` whole texts of every non-null language."""
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    rows = stored(bounded_sample(known.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")),
                                 "id", max_rows, by="lang").select("text", "lang").coalesce(24), "language-sample")
    languages = sorted(r[0] for r in rows.select("lang").distinct().collect())
    grams = np.zeros((len(languages), BUCKETS + 1), np.int64)
    scripts = np.zeros((len(languages), SCRIPTS), np.int64)
    if languages:
        for row in rows.mapInArrow(_counts(languages), "grams binary, scripts binary").toLocalIterator():
            grams += np.frombuffer(row[0], np.int64).reshape(grams.shape)
            scripts += np.frombuffer(row[1], np.int64).reshape(scripts.shape)
    scores = np.log((grams + 0.1) / (grams.sum(1, keepdims=True) + 0.1 * BUCKETS))
    scores[:, BUCKETS] = 0
    allowed = scripts >= LEAST_SHARE * scripts.sum(1, keepdims=True)
    allowed |= ~allowed.any(0)  # a script that no language uses tells nothing
    return LanguageModel(languages, np.ascontiguousarray(scores.T, np.float32), np.ascontiguousarray(allowed.T))


def label_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred``, ``score`` and ``spans`` of every row.

    ``lang_pred`` is the language of most words and ``score`` their share.
    ``spans`` lists runs of words in one language: lang, first_word, n_words.
    A text that is null or has no letter is ``und`` with score 0 and no span,
    as is every text if the model knows no language. Ties go to the language
    that sorts first."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = pa.array([*model.languages, UNKNOWN])
    spans = "array<struct<lang string, first_word int, n_words int>>"

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, words in word_slices(batch.column(1)):
                known, n = shared.value, to - at
                path, texts = known.paths(words), words.texts
                size = max(1, len(known.languages))
                votes = np.bincount(texts * size + path, minlength=n * size).reshape(n, size)
                lettered = batch.column(2)[at:to].to_numpy(zero_copy_only=False) & (words.counts > 0)
                first = np.ones(len(path), bool)
                first[1:] = (path[1:] != path[:-1]) | (texts[1:] != texts[:-1])
                first &= lettered[texts]
                begin = np.flatnonzero(first)
                run = np.diff(np.append(begin, len(path)))
                run = np.minimum(run, words.bounds[1:][texts[begin]] - begin)
                ends = np.searchsorted(begin, words.bounds).astype(np.int32)
                found = pa.StructArray.from_arrays(
                    [names.take(pa.array(path[begin])), pa.array((begin - words.bounds[texts[begin]]).astype(np.int32)), pa.array(run.astype(np.int32))],
                    ["lang", "first_word", "n_words"])
                yield pa.record_batch([
                    batch.column(0)[at:to], names.take(pa.array(np.where(lettered, votes.argmax(1), len(known.languages)))),
                    pa.array(np.where(lettered, votes.max(1) / np.maximum(words.counts, 1), 0.0)),
                    pa.ListArray.from_arrays(pa.array(ends), found)], [id_col, "lang_pred", "score", "spans"])

    rows = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    lettered = F.col("text").rlike(r"\p{L}") if model.languages else F.lit(False)
    schema = docs.select(id_col, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.expr(f"cast(null as {spans})").alias("spans")).schema
    return rows.withColumn(unused_name(rows, "lettered"), lettered).mapInArrow(label, schema)
