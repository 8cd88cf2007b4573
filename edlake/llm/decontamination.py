"""Benchmark items that documents hold, verbatim or paraphrased.

Retrieval is latent semantic: passages of two neighbouring chunks of words are
TF-IDF vectors over hashed words, and a randomised singular value decomposition
finds the directions that carry most of the corpus and of the benchmark. Each
task adds its passages up with random signs in a matrix of a few rows; the sum
of these, of a fixed size, is what gets decomposed. A passage that holds a whole item has a cosine
of item length to passage length with it. A fifth of that makes a candidate, as
a passage may cover only two thirds of a long item, and a paraphrase keeps only
some of its words, often the common ones.

A candidate counts if the longest common subsequence of words covers most of
the item; where too few of its words are near at all, that isn't worked out. For a looser match, as a paraphrase gives, the end of the item, where
a question has its answer, must be there as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edlake.llm.sums import PARTS, array_sum, in_few_tasks, parts_of
from edlake.llm.words import Words, sum_rows, text_buffer, word_slices

CHUNK = 24
BUCKETS = 1 << 15
RANK, CORPUS_ROWS = 128, 64
#: Share of the cosine of a passage that holds the whole item.
CANDIDATE = 0.2
#: Shares of an item's words in order: enough alone, or enough with the answer.
VERBATIM, PARAPHRASE, ANSWER = 0.8, 0.55, 0.6
#: Items are compared in pieces of this many words at most, and must match word
#: for word, side by side, if they have fewer than SHORT.
PIECE, SHORT = 64, 8
#: Bits that words are marked in, to tell early that too many are missing.
MARKS = 1024
#: Items that one pass over the documents looks for.
ITEMS = 4096


def _buckets(words: Words) -> np.ndarray:
    return (words.hashes % np.uint64(BUCKETS)).astype(np.int64)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = np.zeros(BUCKETS + 1, np.float64)
    for batch in batches:
        for at, to, words in word_slices(batch.column(0)):
            held = np.zeros((to - at, BUCKETS), bool)
            held[words.texts, _buckets(words)] = True
            found[:-1] += held.sum(0)
            found[-1] += to - at
    yield from parts_of(found)


def _chunks(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word bounds of chunks of CHUNK words, and the text of each."""
    counts = -(-words.counts // CHUNK)
    texts = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(texts)) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.append(words.bounds[texts] + within * CHUNK, len(words.hashes)), texts


def _passages(words: Words, rows: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every chunk with the next of its text: the sum of ``rows`` by bucket,
    the squared length, and the chunks' bounds. The last row is all zeros."""
    bounds, texts = _chunks(words)
    at = np.append(_buckets(words), BUCKETS)
    sums = np.zeros((len(texts), rows.shape[1]), np.float32)
    for k in range(CHUNK):
        place = bounds[:-1] + k
        sums += rows[at[np.where(place < bounds[1:], place, len(at) - 1)]]
    lengths = sum_rows(squares[at[:-1]], bounds)
    follows = np.flatnonzero(texts[1:] == texts[:-1])
    later, more = sums[follows + 1], lengths[follows + 1]
    sums[follows] += later
    lengths[follows] += more
    return sums, lengths, bounds


def _sketch(weights: np.ndarray, rows: int):
    """Random signed sums of all chunks' vectors, each scaled to length 1: a
    matrix of ``rows`` rows that spans much the same directions."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(rows * BUCKETS, np.float32)
        for batch in batches:
            for _, _, words in word_slices(batch.column(0)):
                bounds, _ = _chunks(words)
                at = _buckets(words)
                length = np.sqrt(sum_rows(weights[at] ** 2, bounds)) + 1e-6
                chance = words.hashes[bounds[:-1]] >> np.uint64(20)
                row = (chance >> np.uint64(1)) % np.uint64(rows)
                sign = np.where(chance & np.uint64(1), 1, -1) / length
                size = np.diff(bounds)
                np.add.at(total, np.repeat(row.astype(np.int64) * BUCKETS, size) + at, (np.repeat(sign, size) * weights[at]).astype(np.float32))
        yield from parts_of(total)

    return sketch


def _marks(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bits of the words in each range. A bit of one range that another lacks
    is a word that the other lacks."""
    held = np.zeros((len(bounds) - 1, MARKS), bool)
    held[np.repeat(np.arange(len(held)), np.diff(bounds)), (hashes % np.uint64(MARKS)).astype(np.int64)] = True
    return np.packbits(held, axis=1).view(np.uint64)


def _marks_near(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bits of every passage with at least PIECE words before and after it."""
    own, reach = _marks(hashes, bounds), -(-PIECE // CHUNK)
    near = own.copy()
    for k in range(1, reach + 2):
        near[:-k] |= own[k:]
        if k <= reach:
            near[k:] |= own[:-k]
    return near


def common_words(x: list[int], y: list[int]) -> int:
    """Length of the longest common subsequence, by bit-parallel steps."""
    places: dict[int, int] = {}
    for i, word in enumerate(x):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(x)) - 1
    state = full
    for found in filter(None, map(places.get, y)):
        here = state & found
        state = (state + here | state - here) & full
    return len(x) - state.bit_count()


def matched_share(item: list[int], text: list[int]) -> float:
    """Share of the item's words that the text has in order; 0 unless the
    match is close enough to count."""
    if len(item) < SHORT:
        n = len(item)
        return float(n > 0 and any(text[i:i + n] == item for i in range(len(text) - n + 1)))
    share = common_words(item, text) / len(item)
    if share >= VERBATIM:
        return share
    answer = item[-max(3, len(item) // 4):]
    return share if share >= PARAPHRASE and common_words(answer, text) >= ANSWER * len(answer) else 0.0


@dataclass
class Items:
    """Pieces of benchmark items as word hashes and as latent vectors."""

    ids: list
    pieces: list[list[int]]
    vectors: np.ndarray  # of length 1
    lengths: np.ndarray
    basis: np.ndarray
    weights: np.ndarray


def _pieces(texts: pa.Array, ids: list) -> tuple[Words, list, np.ndarray]:
    """The texts' words cut into pieces of nearly equal length."""
    words = Words(*text_buffer(texts))
    out, bounds = [], [0]
    for i, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True)):
        n = -(-(b - a) // PIECE)
        out += [ids[i]] * n
        bounds += [a + (b - a) * k // n for k in range(1, n + 1)]
    return words, out, np.array(bounds)


def _search(shared):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: Items = shared.value
        rows = np.vstack([items.basis * items.weights[:, None], np.zeros((1, RANK), np.float32)])
        squares = items.weights**2
        sizes = np.array([len(p) for p in items.pieces])
        marks = _marks(np.array([h for p in items.pieces for h in p], np.uint64), np.append(0, np.cumsum(sizes)))
        most_absent = (1 - PARAPHRASE) * sizes + 1e-6
        for batch in batches:
            found: dict[tuple, float] = {}
            for at, _, words in word_slices(batch.column(1), most=1 << 16):
                if not len(words.hashes):
                    continue
                sums, length, bounds = _passages(words, rows, squares)
                length = np.sqrt(length)
                # cosine >= CANDIDATE * min(1, item length / passage length)
                least = CANDIDATE * np.minimum(length[:, None], items.lengths[None, :])
                chunks, which = np.nonzero(sums @ items.vectors.T >= np.maximum(least, 1e-6))
                absent = np.bitwise_count(marks[which] & ~_marks_near(words.hashes, bounds)[chunks]).sum(1)
                close = absent <= most_absent[which]
                for chunk, k in zip(chunks[close].tolist(), which[close].tolist(), strict=True):
                    text = int(np.searchsorted(words.bounds, bounds[chunk], "right")) - 1
                    piece = items.pieces[k]
                    a = max(words.bounds[text], bounds[chunk] - len(piece))
                    b = min(words.bounds[text + 1], bounds[chunk] + 2 * CHUNK + len(piece))
                    share = matched_share(piece, words.hashes[a:b].tolist())
                    if share:
                        key = (at + text, items.ids[k])
                        found[key] = max(found.get(key, 0.0), share)
            yield pa.record_batch([
                batch.column(0).take(pa.array([x[0] for x in found], pa.int64())),
                pa.array([x[1] for x in found], pa.int64()), pa.array(list(found.values()), pa.float64()),
            ], ["doc_id", "item_id", "share"])

    return search


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``doc_id``, ``item_id`` and ``share`` (of the item's words found in
    order) for every benchmark item that a document holds.

    Ids are longs. Null and wordless texts, of documents or items, match
    nothing; repeated documents match each on their own and a repeated item
    gives a row for each distinct id. A long item counts once any of its pieces
    matches. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.lower(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    items = benchmark.where(F.col(item_col).isNotNull() & F.col(item_text_col).isNotNull()).select(
        F.col(item_col).cast("long").alias("item_id"), F.lower(item_text_col).alias("text"))
    rounds = -(-items.count() // ITEMS)
    if not rounds:
        return rows.select("doc_id", F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("share")).where(F.lit(False))

    texts = in_few_tasks(rows.select("text"))
    counts = array_sum(texts.mapInArrow(_frequencies, PARTS), (BUCKETS + 1,))
    weights = np.log((counts[-1] + 1) / (counts[:-1] + 1)).astype(np.float32) + np.float32(0.01)
    corpus = array_sum(texts.mapInArrow(_sketch(weights, CORPUS_ROWS), PARTS), (CORPUS_ROWS, BUCKETS))
    asked = array_sum(items.select("text").mapInArrow(_sketch(weights, RANK), PARTS), (RANK, BUCKETS))
    # Benchmark and corpus weigh the same, however few the items are.
    both = np.vstack([x / max(float(np.linalg.norm(x)), 1e-6) for x in (corpus, asked)])
    basis = np.ascontiguousarray(np.linalg.svd(both, full_matrices=False)[2][:RANK].T, np.float32)

    out = None
    for k in range(rounds):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(rounds)) == k).toArrow().combine_chunks()
        words, ids, bounds = _pieces(part["text"].combine_chunks(), part["item_id"].to_pylist())
        at = _buckets(words)
        vectors = sum_rows((basis * weights[:, None])[at], bounds)
        lengths = np.linalg.norm(vectors, axis=1)
        known = Items(ids, [words.hashes[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)],
                      vectors / np.maximum(lengths, 1e-6)[:, None], lengths, basis, weights)
        found = rows.mapInArrow(_search(spark.sparkContext.broadcast(known)), "doc_id long, item_id long, share double")
        out = found if out is None else out.union(found)
    return out
