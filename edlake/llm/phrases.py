"""Phrases that stick together: collocations of two to four words by language.

1. Words are counted. Those that occur often enough to be part of a phrase get
   numbers within their language.
2. Texts become sequences of word numbers. A block of texts first has numbers of
   its own and lists its words; these are joined with the numbered words, so no
   task ever holds the whole vocabulary.
3. n-grams are counted in quotient filters, which keep them without loss in few
   bytes (``quotient_filter``). Every block gives one filter for each range of
   quotients; the filters of a range are merged in one task, whatever the
   language's size, as their number follows the number of words.
4. A longer n-gram is only counted where both parts one word shorter are
   frequent. A bitmap of fixed size tells which may be; what it lets through by
   mistake is counted and found to be rare.
5. A phrase scores by how often it occurs among the occurrences of its parts, at
   the cut that speaks least for it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from edlake.llm import quotient_filter as qf
from edlake.llm.places import numbered
from edlake.llm.tables import stored
from edlake.llm.words import Words, slices, text_buffer

#: Occurrences from which a phrase counts.
LEAST = 30
#: Per cent of a phrase's occurrences inside a longer one that make it a part of that.
PART_PERCENT = 80
#: Phrases reported for each language.
TOP = 2000
SCALE = 2_000_000
#: Text of a block, in bytes.
BLOCK_BYTES = 1 << 21
#: Occurrences that one merged filter is made for.
FILTER_SIZE = 1 << 21
#: Bits of the bitmaps that tell frequent words and n-grams.
MARK_BITS = 24

_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_AS_SPACE = np.arange(256, dtype=np.uint8)
_AS_SPACE[list(_PIECE_ENDS)] = 10
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BLOCKS = "block long, lang string, word string, number int, codes binary"


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[str, Words, np.ndarray]]:
    """(language, words, whether each starts a piece) of blocks of texts."""
    langs = pc.fill_null(batch.column(0), "und")
    for lang in pc.unique(langs).to_pylist():
        data, offsets = text_buffer(batch.column(1).filter(pc.equal(langs, lang)))
        data = _AS_SPACE[data]
        for at, to in slices(offsets, BLOCK_BYTES):
            words = Words(data, offsets[at:to + 1])
            ends = np.searchsorted(np.flatnonzero(words.data == 10), words.starts)
            first = np.ones(len(ends), bool)
            first[1:] = (ends[1:] != ends[:-1]) | (words.texts[1:] != words.texts[:-1])
            yield lang, words, first


def _written(words: Words, chosen: np.ndarray) -> pa.Array:
    """The chosen words in lower case, cut from the text in one go."""
    starts, lengths = words.starts[chosen], (words.ends - words.starts)[chosen]
    ends = np.cumsum(lengths)
    places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.StringArray.from_buffers(len(chosen), pa.py_buffer(offsets), pa.py_buffer(_LOWER[words.data[places]]))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, words, _ in _blocks(batch):
            hashes, at, counts = np.unique(words.hashes, return_index=True, return_counts=True)
            yield pa.record_batch([pa.array([lang] * len(at), pa.string()), _written(words, at), pa.array(_mark(hashes)), pa.array(counts)],
                                  ["lang", "word", "mark", "count"])


def _mark(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - MARK_BITS)).astype(np.int64)


def _marks(rows: DataFrame) -> np.ndarray:
    """A bitmap of the column ``mark``, of 2**MARK_BITS bits."""
    words = rows.groupBy(F.floor(F.col("mark") / 64).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(mark % 64 as int))")).alias("bits")).toArrow()
    out = np.zeros(1 << (MARK_BITS - 6), np.uint64)
    out[words["at"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def _marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = _mark(hashes)
    return (marks[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def _encode(marks: np.ndarray) -> Callable:
    """Blocks as sequences of their own word numbers, from 1; a 0 stands between
    pieces and for rare words."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 40
        for batch in batches:
            for lang, words, first in _blocks(batch):
                known = np.flatnonzero(_marked(marks, words.hashes))
                joined = np.zeros(len(known), bool)
                joined[1:] = (known[1:] == known[:-1] + 1) & ~first[known[1:]]
                alone = ~joined & ~np.append(joined[1:], False)
                known, joined = known[~alone], joined[~alone]
                _, at, numbers = np.unique(words.hashes[known], return_index=True, return_inverse=True)
                codes = np.insert(numbers.astype(np.uint32) + 1, np.flatnonzero(~joined), 0)
                n, block = len(at), block + 1
                yield pa.record_batch([
                    pa.array([block] * (n + 1), pa.int64()), pa.array([lang] * (n + 1), pa.string()),
                    pa.concat_arrays([_written(words, known[at]), pa.nulls(1, pa.string())]),
                    pa.array(range(1, n + 2), pa.int32()), pa.array([None] * n + [codes.tobytes()], pa.binary()),
                ], ["block", "lang", "word", "number", "codes"])

    return encode


def _renumber(block: pa.Table, words: pa.Table) -> pa.Table:
    """A block's sequence in the numbers of its language."""
    codes = np.frombuffer(block["codes"][0].as_py(), np.uint32)
    numbers = np.zeros(int(codes.max(initial=0)) + 1, np.uint32)
    numbers[words["number"].to_numpy()] = words["id"].to_numpy()
    return pa.table({"lang": block["lang"], "ids": pa.array([numbers[codes].tobytes()], pa.binary())})


def _grams(ids: np.ndarray, size: int) -> np.ndarray:
    """n-grams of a sequence from every place, packed and permuted."""
    rows = np.zeros((max(0, len(ids) - size + 1), qf.LONGEST), np.uint32)
    for k in range(size):
        rows[:, k] = ids[k:k + len(rows)]
    return qf.permute(qf.pack(rows))


def _fill_filters(size: int, bits: int, marks: np.ndarray | None) -> Callable:
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.frombuffer(data.as_buffer(), np.uint32)
                whole = np.ones(max(0, len(ids) - size + 1), bool)
                for k in range(size):
                    whole &= ids[k:k + len(whole)] > 0
                if marks is not None:
                    parts = _marked(marks, _grams(ids, size - 1)[:, 0])
                    whole &= parts[:len(whole)] & parts[1:1 + len(whole)]
                entries, counts = qf.counted(_grams(ids, size)[whole])
                shards = qf.shard_of(entries, bits)
                cuts = np.flatnonzero(np.diff(shards, prepend=-1, append=-1)) if len(shards) else np.zeros(1, int)
                yield pa.record_batch([
                    pa.array([lang] * (len(cuts) - 1), pa.string()), pa.array(shards[cuts[:-1]]),
                    pa.array([qf.write_filter(entries[x:y], counts[x:y], bits) for x, y in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
                ], ["lang", "shard", "filter"])

    return fill


def _merge_filters(size: int, bits: int, least: int) -> Callable:
    def merge(table: pa.Table) -> pa.Table:
        """The frequent n-grams of one range of quotients."""
        shard = table["shard"][0].as_py()
        filters = [qf.read_filter(f.as_py(), shard, bits) for f in table["filter"]]
        entries, counts = qf.counted(np.concatenate([e for e, _ in filters]), np.concatenate([c for _, c in filters]))
        entries, counts = entries[counts >= least], counts[counts >= least]
        ids = qf.unpack(qf.restore(entries))[:, :size].astype(np.int64)
        return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(ids), pa.string()), "ids": pa.array(list(ids), pa.list_(pa.int64())),
                         "f": pa.array(counts), "mark": pa.array(_mark(entries[:, 0]))})

    return merge


def _frequent_grams(sequences: DataFrame, total: int, least: int) -> list[DataFrame]:
    """(lang, ids, f) of the n-grams of each size that occur ``least`` times."""
    bits = max(0, total // FILTER_SIZE).bit_length()
    found, marks = [], None
    for size in range(2, qf.LONGEST + 1):
        filters = sequences.mapInArrow(_fill_filters(size, bits, marks), "lang string, shard long, filter binary")
        merged = filters.groupBy("lang", "shard").applyInArrow(
            _merge_filters(size, bits, least), "lang string, ids array<long>, f long, mark long")
        found.append(stored(merged, f"{size}-grams"))
        marks = _marks(found[-1])
    return [grams.drop("mark") for grams in found]


def _score_cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` (lang, ids, a) with ``l``, ``r`` and ``score`` of the cut that
    scores lowest, the first such."""
    def part(name: str, ids: Column) -> tuple[DataFrame, Column]:
        other = counts.select(F.col("lang").alias(f"{name}_lang"), F.col("ids").alias(f"{name}_ids"), F.col("f").alias(name))
        return other, (F.col("lang") == F.col(f"{name}_lang")) & (ids == F.col(f"{name}_ids"))

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)))
    cuts = cuts.join(*part("l", F.slice("ids", F.lit(1), F.col("k"))))
    cuts = cuts.join(*part("r", F.slice("ids", F.col("k") + 1, F.size("ids") - F.col("k"))))
    score = F.expr(f"cast(a as decimal(19, 0)) * {SCALE} div (l + r)")
    lowest = cuts.groupBy("lang", "ids", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "ids", "a", "cut.l", "cut.r", "cut.score")


def _without_parts(phrases: DataFrame) -> DataFrame:
    """``phrases`` but for those found mostly inside a longer one."""
    parts = F.expr("""flatten(transform(sequence(2, size(ids) - 1), n ->
                      transform(sequence(1, size(ids) - n + 1), at -> slice(ids, at, n))))""")
    longer = phrases.where(F.size("ids") > 2).select("lang", F.explode(parts).alias("ids"), F.col("a").alias("longer"))
    longer = longer.groupBy("lang", "ids").agg(F.max("longer").alias("longer"))
    inside = F.coalesce(100 * F.col("longer") >= PART_PERCENT * F.col("a"), F.lit(False))
    return phrases.join(longer, ["lang", "ids"], "left").where(~inside).drop("longer")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank`` (from 1),
    ``phrase``, its occurrences ``a``, those of its parts ``l`` and ``r``, the
    language's words ``n``, and ``score``.

    A-Z count as a-z. Pieces end at ``.,;:!?`` and line ends, words at blanks
    and tabs; phrases lie within a piece. Ranks go by score, occurrences and the
    phrase. A null language counts as ``und``, a null text as empty. A language
    may have 2**32 - 1 frequent words. Other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    counted = texts.mapInArrow(_count_words, "lang string, word string, mark long, count long")
    counted = stored(counted.groupBy("lang", "word").agg(F.min("mark").alias("mark"), F.sum("count").alias("f")), "words")
    totals = counted.groupBy("lang").agg(F.sum("f").alias("n"))
    words = numbered(counted.where(F.col("f") >= least), "lang", ["word"])
    words = stored(words.select("lang", "word", "mark", "f", (F.col("place") + 1).alias("id")), "vocabulary")

    blocks = stored(texts.mapInArrow(_encode(_marks(words)), _BLOCKS), "blocks")
    numbers = blocks.where("codes is null").join(words, ["lang", "word"]).select(F.col("block").alias("of"), "number", "id")
    sequences = blocks.where("codes is not null").select("block", "lang", "codes").groupBy("block").cogroup(numbers.groupBy("of"))
    sequences = stored(sequences.applyInArrow(_renumber, "lang string, ids binary"), "sequences")

    grams = _frequent_grams(sequences, totals.agg(F.sum("n")).first()[0] or 0, least)
    phrases = grams[0].union(grams[1]).union(grams[2])
    counts = phrases.union(words.select("lang", F.array("id").alias("ids"), "f"))
    scored = _score_cuts(_without_parts(phrases.withColumnRenamed("f", "a")), counts)

    spelled = scored.select("*", F.posexplode("ids").alias("at", "id")).join(words.select("lang", "id", "word"), ["lang", "id"])
    spelled = spelled.groupBy("lang", "ids", "a", "l", "r", "score").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    spelled = spelled.withColumn("phrase", F.array_join("words.word", " "))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
