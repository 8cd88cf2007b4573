"""Token ids of documents in ORC files, and reading them back.

Rows lie in ascending order of document id, within and across files. ORC
stores the ids as run-length encoded integers, an index entry for every
``ROWS_PER_ENTRY`` rows and a Bloom filter on the document id. Spark reads
stripes in parallel, and a filter on ``doc_id`` skips files, stripes and row
groups by their statistics and filters.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from edlake.llm.words import EXACT, Words, word_slices

END_ID = 1
ROWS_PER_ENTRY = 1000
#: Distinct words whose ids a Python worker remembers between batches.
KNOWN_WORDS = 1_200_000
#: Bytes of text that are encoded together, unless one text is longer.
ENCODED_BYTES = 1 << 19

#: Bytes of ASCII letters and digits, and of signs that end a word without
#: being part of a special token's name.
_PLAIN, _SIGN = np.zeros(256, bool), np.zeros(256, bool)
_PLAIN[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_SIGN[33:127] = ~_PLAIN[33:127]
_SIGN[ord(">")] = False
#: Text that tells whether a vocabulary has tokens over white space, or over a
#: word and the signs behind it, or minds case.
_PROBE = "The river, the River; (it) runs on.\n\nIt isn't 42 miles! THE END"

_COLUMNS = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"


def _units(words: Words) -> None:
    """Part words from the signs behind them, so that a word before a comma is
    the same one. The tokenizer always parts a letter or digit from a sign."""
    data, n = words.data, len(words.starts)
    if not n:
        return
    other = np.maximum.accumulate(np.where(_SIGN[data], 0, np.arange(len(data))))
    cut = other[words.ends - 1] + 1
    parted = (cut < words.ends) & (cut > words.starts) & _PLAIN[data[cut - 1]]
    before = np.concatenate([[0], np.cumsum(parted)])
    first = np.arange(n) + before[:-1]
    starts, ends = np.empty(n + before[-1], np.int64), np.empty(n + before[-1], np.int64)
    starts[first], ends[first] = words.starts, np.where(parted, cut, words.ends)
    starts[first[parted] + 1], ends[first[parted] + 1] = cut[parted], words.ends[parted]
    words.starts, words.ends, words.bounds = starts, ends, words.bounds + before[words.bounds]


class WordEncoder:
    """Encodes texts word by word. No token of the vocabulary may reach over
    white space, which the tokenizer drops, so a text's ids are those of its
    words, and each distinct word is tokenized once. Other vocabularies raise
    a ValueError."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        # Tokens that end a word have the vocabulary's suffix, if it has one.
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if suffix:
            self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.forget(0)
        _, _, ids, _ = next(self.encode(pa.array([_PROBE]), 0))
        if ids[:-1].tolist() != self.tokenizer.encode(_PROBE, add_special_tokens=False).ids:
            raise ValueError("the vocabulary has tokens that reach over white space or mind case")

    def forget(self, end_id: int) -> None:
        """Start again with the end of a text as the only word."""
        # Hashes of the known words, ascending, and their numbers; the last is no word.
        self.end_id, self.known, self.numbers = end_id, np.array([2**64 - 1], np.uint64), np.zeros(1, np.int32)
        self.ids, self.ends = np.array([end_id], np.int32), np.array([0, 1], np.int64)

    def word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and how many each has."""
        # The tokenizer keeps letters together, so such words can share a text.
        plain = np.array([w.isalpha() for w in words], bool)
        joined = self.tokenizer.encode_batch_fast([" ".join(w for w, p in zip(words, plain, strict=True) if p)], add_special_tokens=False)
        ids = np.array(joined[0].ids, np.int32)
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) != plain.sum():  # words can't be told apart in a row of them
            plain[:], ids, ends = False, ids[:0], ends[:0]
        apart = [w for w, p in zip(words, plain, strict=True) if not p]
        found = [x.ids for x in self.tokenizer.encode_batch_fast(apart, add_special_tokens=False)]
        sizes = np.zeros(len(words), np.int64)
        sizes[plain], sizes[~plain] = np.diff(ends, prepend=0), [len(x) for x in found]
        out = np.empty(sizes.sum(), np.int32)
        joined = np.repeat(plain, sizes)
        out[joined], out[~joined] = ids, [i for x in found for i in x]
        return out, sizes

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(first text, end, ids, bounds of the texts' ids), ``end_id`` last in each."""
        for at, to, words in word_slices(texts, most=ENCODED_BYTES):
            if len(self.known) > KNOWN_WORDS or end_id != self.end_id:
                self.forget(end_id)
            _units(words)
            hashes = words.hashes
            if (words.data == ord("<")).any():  # special tokens mind case
                special = np.concatenate([[0], np.cumsum(words.data == ord("<"))])
                hashes = np.where(special[words.ends] > special[words.starts], words.hashed(EXACT), hashes)
            order = np.argsort(hashes)
            new = np.ones(len(hashes), bool)
            new[1:] = hashes[order[1:]] != hashes[order[:-1]]
            distinct = hashes[order[new]]
            spot = np.searchsorted(self.known, distinct)
            numbers = np.where(self.known[spot] == distinct, self.numbers[spot], 0)
            unknown = np.flatnonzero(numbers == 0)
            if len(unknown):
                data, spots = words.data.tobytes(), order[new][unknown]
                made = [data[a:b].decode() for a, b in zip(words.starts[spots].tolist(), words.ends[spots].tolist(), strict=True)]
                ids, sizes = self.word_ids([w if "<" in w else w.lower() if w.isascii() else w for w in made])
                numbers[unknown] = np.arange(len(unknown)) + len(self.ends) - 1
                self.known = np.insert(self.known, spot[unknown], distinct[unknown])
                self.numbers = np.insert(self.numbers, spot[unknown], numbers[unknown])
                self.ids = np.concatenate([self.ids, ids])
                self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
            # Word 0, the end of a text, follows the words of each.
            number = np.zeros(len(hashes) + to - at, np.int64)
            place = np.arange(len(hashes)) + words.texts
            number[place[order]] = numbers[np.cumsum(new) - 1]
            found = pa.LargeListArray.from_arrays(pa.array(self.ends), pa.array(self.ids)).take(pa.array(number))
            bounds = found.offsets.to_numpy()[np.concatenate([[0], words.bounds[1:] + np.arange(1, to - at + 1)])]
            yield at, to, found.values.to_numpy(), bounds


_encoders: dict[int, WordEncoder] = {}


def _encoded(definition, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers live on between tasks, and so do the words they know.
        encoder = _encoders.get(zlib.crc32(definition.value.encode()))
        if encoder is None:
            encoder = _encoders[zlib.crc32(definition.value.encode())] = WordEncoder(definition.value)
        start = 0
        for batch in batches:
            for at, to, ids, bounds in encoder.encode(batch.column(1), end_id):
                yield pa.record_batch([
                    batch.column(0)[at:to], batch.column(2)[at:to], pa.array(start + bounds[:-1]), pa.array(np.diff(bounds)),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)),
                ], ["doc_id", "part", "part_start", "n_tokens", "ids"])
                start += int(bounds[-1])

    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of every whole text, each followed by ``end_id``, to the
    new folder ``path``. A null or empty text is its end id alone. Equal
    document ids keep all their rows, side by side. Other columns are dropped."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows = rows.withColumn("part", F.spark_partition_id()).mapInArrow(_encoded(definition, end_id), _COLUMNS)
    (rows.write.option("orc.bloom.filter.columns", "doc_id").option("orc.row.index.stride", ROWS_PER_ENTRY)
     .option("compression", "zstd").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all rows before it), ``n_tokens`` and
    ``ids`` of every row."""
    rows = spark.read.schema(_COLUMNS).orc(path)
    # One row for each part that a writing task made, so it can go everywhere.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(parts), "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def with_checksum(tokens: DataFrame) -> DataFrame:
    """``ids_crc32`` in place of ``ids``: the unsigned crc32 of the ids as
    little-endian unsigned 32-bit integers."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            values = ids.values.to_numpy().astype("<u4", copy=False)
            bounds = ids.offsets.to_numpy()
            found = [zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.record_batch([*batch.columns[:3], pa.array(found, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        sums, "doc_id long, start long, n_tokens long, ids_crc32 long")
