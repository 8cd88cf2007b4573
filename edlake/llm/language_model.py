"""A hashed maximum-entropy language model over word tokens.

Words are the leaves of a tree of classes, each parted in two, so that frequent
words lie near its top (a Huffman tree). A word's probability is that of its
turns from the root. Every turn is a softmax over the two classes below, with
hashed features of the context: the word before, the two words before, and the
second word before alone. Untrained, the tree gives each word its share of all
tokens. The number of weights grows with the training text.

Training is by gradient updates. Every task passes over its documents and sums
how often the model expects each turn for each feature; the turns observed
against those expected move the weights. Sums are added up in tasks, so the
model doesn't depend on how documents lie in partitions.

Word counts cover the whole corpus. Only words above a fixed share of all
tokens, of which there can't be many, have leaves of their own and go to every
task. All others share one leaf by frequency; they meet their counts in a join.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edlake.llm.sums import PARTS, array_sum, parts_of
from edlake.llm.tables import stored
from edlake.llm.words import Words, mix, sum_rows, word_slices

#: Share of all tokens that makes a word frequent; at most one in it can be so.
FREQUENT = 2e-6
#: Tokens of the training text for each weight, and the least and most weights
#: as powers of two. The most bound what a task holds: 32 MB of weights.
TOKENS_A_WEIGHT, FEWEST_BITS, MOST_BITS = 32, 20, 23
#: Weights for each word that is a context of its own.
WEIGHTS_A_CONTEXT = 128
UPDATES = 2
#: Part of the way to the observed counts that an update goes, and the counts
#: that hold a feature back.
RATE, DRAG = 0.4, 2.0
END = np.uint64(0x656E64)
_SLICE = 1 << 15
_SPREAD = np.uint32(0x9E3779B1)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after every text, and the texts' bounds."""
    n = len(words.bounds) - 1
    bounds = words.bounds + np.arange(n + 1)
    out = np.full(bounds[-1], END, np.uint64)
    out[np.arange(len(words.hashes)) + words.texts] = words.hashes
    return out, bounds


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words, summed over as many texts as stay small."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def summed() -> tuple[np.ndarray, np.ndarray]:
        hashes, which = np.unique(np.concatenate([h for h, _ in held]), return_inverse=True)
        return hashes, np.bincount(which, np.concatenate([n for _, n in held])).astype(np.int64)

    def rows() -> Iterator[pa.RecordBatch]:
        hashes, counts = summed()
        for k in range(0, len(hashes), 1 << 16):
            yield pa.record_batch([pa.array(hashes[k:k + (1 << 16)].view(np.int64)), pa.array(counts[k:k + (1 << 16)])], ["word", "n"])

    for batch in batches:
        for _, _, words in word_slices(batch.column(0), most=1 << 21):
            held.append(np.unique(_tokens(words)[0], return_counts=True))
            if len(held) >= 16:
                held = [summed()]
                if len(held[0][0]) > 2_000_000:
                    yield from rows()
                    held = []
    if held:
        yield from rows()


class Places:
    """Finds 64-bit hashes in a list of them: their place, or -1."""

    BITS = 20

    def __init__(self, hashes: np.ndarray):
        self.order = np.argsort(hashes, kind="stable").astype(np.int32)
        self.sorted = hashes[self.order]
        self.starts = np.searchsorted(self.sorted >> np.uint64(64 - self.BITS), np.arange((1 << self.BITS) + 1, dtype=np.uint64)).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        out = np.full(len(hashes), -1, np.int32)
        prefix = (hashes >> np.uint64(64 - self.BITS)).astype(np.int64)
        at, end = self.starts[prefix], self.starts[prefix + 1]
        left = np.flatnonzero(at < end)
        while len(left):
            here = at[left]
            hit = self.sorted[here] == hashes[left]
            out[left[hit]] = self.order[here[hit]]
            at[left] += 1
            left = left[~hit]
            left = left[at[left] < end[left]]
        return out


class WordTree:
    """The turns from the root to every leaf of a Huffman tree of ``masses``:
    leaf i has those from ``starts[i]`` to ``starts[i + 1]``. ``turns`` has the
    hash of each one's node, ``way`` 1 if it goes to the node's second class and
    -1 if to the first, and ``prior`` the log odds of the second."""

    def __init__(self, masses: np.ndarray):
        n = len(masses)
        heap = [(m, i) for i, m in enumerate(masses.tolist())]
        heapq.heapify(heap)
        above, second, mass = np.full(2 * n - 1, -1), np.zeros(2 * n - 1, bool), np.concatenate([masses, np.zeros(n - 1)])
        for node in range(n, 2 * n - 1):
            one = heapq.heappop(heap)
            two = heapq.heappop(heap)
            above[one[1]] = above[two[1]] = node
            second[two[1]] = True
            mass[node] = one[0] + two[0]
            heapq.heappush(heap, (mass[node], node))
        # All leaves climb to the root together.
        leaves, at, steps = np.arange(n), np.arange(n), [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        while True:
            below = above[at] >= 0
            leaves, at = leaves[below], at[below]
            if not len(at):
                break
            steps.append((leaves, at))
            at = above[at]
        leaf, node = (np.concatenate(x) for x in zip(*steps, strict=True))
        order = np.argsort(leaf, kind="stable")
        node = node[order]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(leaf, minlength=n))])
        self.turns = (mix(above[node].astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)
        self.way = np.where(second[node], 1, -1).astype(np.float32)
        self.prior = self.way * np.log(mass[node] / (mass[above[node]] - mass[node])).astype(np.float32)


@dataclass
class LanguageModel:
    """``counts`` of the frequent words, most frequent first; ``tokens`` and
    ``words``: of the training texts, in all and without the frequent ones."""

    places: Places
    counts: np.ndarray
    tokens: int
    words: int
    rare_tokens: int
    rare_words: int
    tree: WordTree = field(init=False)
    weights: np.ndarray = field(init=False)

    def __post_init__(self):
        self.tree = WordTree(np.append(self.counts + 0.5, self.rare_mass))
        bits = int(np.ceil(np.log2(max(1, self.tokens / TOKENS_A_WEIGHT))))
        self.weights = np.zeros(1 << min(max(bits, FEWEST_BITS), MOST_BITS), np.float32)

    @property
    def mass(self) -> float:
        return self.tokens + 0.5 * (self.words + 1)

    @property
    def rare_mass(self) -> float:
        return self.rare_tokens + 0.5 * (self.rare_words + 1)


class Slice:
    """The turns of all tokens of some texts, one after the other, with the
    weights that each turn's features have."""

    def __init__(self, model: LanguageModel, words: Words):
        self.hashes, self.bounds = _tokens(words)
        place = model.places.find(self.hashes)
        self.rare = place < 0
        self.place = np.where(self.rare, len(model.counts), place)
        tree = model.tree
        begin = tree.starts[self.place]
        size = tree.starts[self.place + 1] - begin
        self.ends = np.concatenate([[0], np.cumsum(size)])
        token = np.repeat(np.arange(len(size)), size)
        turn = np.arange(self.ends[-1])
        turn += (begin - self.ends[:-1]).take(token)
        self.way, self.prior = tree.way.take(turn), tree.prior.take(turn)

        # Only as many words as the weights have room for are contexts of their
        # own; the rest are one, so that they don't crowd the others out.
        known = np.where(self.place < len(model.weights) // WEIGHTS_A_CONTEXT, self.hashes, np.uint64(0))
        one, two = np.full(len(known), END), np.full(len(known), END)
        one[1:], two[2:] = known[:-1], known[:-2]
        first = self.bounds[:-1]
        one[first] = two[first] = END
        two[first[np.diff(self.bounds) > 1] + 1] = END
        turns, shift = tree.turns.take(turn), np.uint32(33 - len(model.weights).bit_length())
        self.features = []
        for context in (one * np.uint64(5), one * np.uint64(3) + two, two):
            mixed = (mix(context) >> np.uint64(32)).astype(np.uint32).take(token)
            mixed ^= turns
            mixed *= _SPREAD
            mixed >>= shift
            self.features.append(mixed.astype(np.int64))

    def log_odds(self, weights: np.ndarray) -> np.ndarray:
        """Of the second class at every turn."""
        total = self.prior.copy()
        for places in self.features:
            total += weights.take(places)
        return total


def _turns(shared, observed: bool):
    """Sums for every weight: turns to the second class as the model expects
    them and, if ``observed``, all turns and those to the second class."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: LanguageModel = shared.value
        expected = np.zeros(len(model.weights), np.float32)
        seen = np.zeros((2, len(expected)), np.float32) if observed else None
        for batch in batches:
            for _, _, words in word_slices(batch.column(0), most=_SLICE):
                part = Slice(model, words)
                odds = part.prior if observed else part.log_odds(model.weights)
                chance = 1 / (1 + np.exp(-odds))
                second = (part.way > 0).astype(np.float32)
                for places in part.features:
                    np.add.at(expected, places, chance)
                    if observed:
                        np.add.at(seen[0], places, np.float32(1))
                        np.add.at(seen[1], places, second)
        yield from parts_of(np.concatenate([expected, *seen]) if observed else expected)

    return count


def _score(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: LanguageModel = shared.value
        counts = np.append(model.counts, 0)
        share = np.where(np.arange(len(counts)) < len(model.counts), np.log10((counts + 0.5) / model.mass), 0)
        for batch in batches:
            for at, to, words in word_slices(batch.column(1), most=_SLICE):
                part = Slice(model, words)
                found = np.log1p(np.exp(-part.way * part.log_odds(model.weights))).astype(np.float64) / -np.log(10)
                bounds = np.concatenate([[0], np.cumsum(part.rare)])[part.bounds].astype(np.int32)
                yield pa.record_batch([
                    batch.column(0)[at:to], pa.array(np.diff(part.bounds)), pa.array(np.diff(part.bounds) - np.diff(bounds)),
                    pa.array(sum_rows(share[part.place], part.bounds)), pa.array(sum_rows(found, part.ends[part.bounds])),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(part.hashes[part.rare].view(np.int64)))],
                    ["id", "n_tokens", "n_frequent", "base", "found", "rare"])

    return score


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the documents where ``training`` holds, then score all.

    One row per document: ``id_col``, ``n_tokens`` (words and one end),
    ``n_known`` (those that the training texts have), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word frequency) and ``score``
    (by the model). A null text is empty, so it has its end only. Repeated ids
    keep a row each. Without training texts both scores give every token the
    probability of an unknown word.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), training.alias("training"))
    texts = rows.where("training").select("text")
    counts = stored(texts.mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # At most 1 / FREQUENT words can have that share of all tokens.
    frequent = counts.where(F.col("n") >= max(1, FREQUENT * tokens)).toPandas().sort_values(["n", "word"], ascending=[False, True])
    known = frequent["n"].to_numpy(np.int64)
    model = LanguageModel(Places(frequent["word"].to_numpy(np.int64).view(np.uint64)), known, tokens, words,
                          tokens - int(known.sum()), words - len(known))

    shared = spark.sparkContext.broadcast(model)
    # Every task ends in arrays as long as the weights, so there are few.
    texts = texts.coalesce(2 * spark.sparkContext.defaultParallelism)
    for update in range(UPDATES):
        sums = array_sum(texts.mapInArrow(_turns(shared, observed=not update), PARTS), (1 if update else 3, len(model.weights)))
        shared.unpersist()
        expected = sums[0]
        if not update:
            turns, second = sums[1:]
        # On a log scale, so that a feature far from its counts doesn't overshoot.
        model.weights = model.weights + np.float32(RATE) * (
            np.log((second + DRAG) / (expected + DRAG)) - np.log((turns - second + DRAG) / (np.maximum(turns - expected, 0) + DRAG))).astype(np.float32)
        shared = spark.sparkContext.broadcast(model)

    scored = rows.select("id", "text").mapInArrow(_score(shared), rows.select(
        "id", *[F.lit(0).cast("long").alias(c) for c in ("n_tokens", "n_frequent")], *[F.lit(0.0).alias(c) for c in ("base", "found")],
        F.array().cast("array<long>").alias("rare")).schema)
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("n_rare"), F.count("*").alias("n_all"),
                                   F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("logs"))
    out = scored.drop("rare").join(rare, "row", "left").fillna(0, ["n_rare", "n_all", "logs"])

    def total(part: str, mass: float) -> Column:
        return F.col(part) + F.col("logs") - F.col("n_all") * F.lit(float(np.log10(mass)))

    return out.select(F.col("id").alias(id_col), "n_tokens", (F.col("n_frequent") + F.col("n_rare")).alias("n_known"),
                      F.lit(int(tokens)).cast("long").alias("train_tokens"),
                      total("base", model.mass).alias("base_score"), total("found", model.rare_mass).alias("score"))
