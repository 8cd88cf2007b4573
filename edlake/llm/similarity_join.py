"""Documents whose word n-grams overlap, by a grouped prefix join.

1. Every text becomes its set of distinct word shingles, ordered from rare to
   common. Two sets of the wanted similarity share a shingle among the first
   few of each, the prefix. The order comes from counts in a fixed number of
   hash buckets: it decides how much work the join has, never its result.
2. Documents with equal sets are one class. Classes with the same prefix and
   size are one group, which enters the join once.
3. Groups that share a prefix shingle meet if their sizes allow a link: a key is
   a shingle with a range of sizes, and each group falls in two ranges, so that
   sizes close enough share one. The smallest group of a key is its pivot, so a
   key that very many groups have gives as many rows and not as many pairs.
4. Groups expand to their classes, whose full sets are verified inside the
   clusters of the pivots (``clusters``). A bitmap that keeps the parity of the
   set's shingles differs in no more bits than the sets differ in shingles,
   which excludes most pairs without losing a link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edlake.llm.clusters import components_of, with_components
from edlake.llm.shingles import checksums, set_slices, shingle_sets
from edlake.llm.sums import PARTS, array_sum, in_few_tasks, parts_of
from edlake.llm.tables import stored
from edlake.llm.words import word_slices

PERCENT = 90
WIDTH = 3
#: Buckets that shingles are counted in to order them.
BUCKETS = 1 << 20
#: Bits of a set's bitmap at least.
BITS = 512

_SETS = "id long, size long, low long, high long, group_low long, group_high long, sketch binary, keys array<long>"


def _bucket(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(44)).astype(np.int64)


def _count_shingles(width: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, words in word_slices(batch.column(0)):
                np.add.at(counts, _bucket(shingle_sets(words, width)[0]), 1)
        yield from parts_of(counts)

    return count


def shingle_ranks(texts: DataFrame, width: int = WIDTH) -> np.ndarray:
    """How common the shingles of each bucket are in all texts, in steps of
    about a tenth."""
    parts = in_few_tasks(texts.select("text")).mapInArrow(_count_shingles(width), PARTS)
    return np.minimum(7 * np.log2(array_sum(parts, (BUCKETS,)) + 1), 255).astype(np.uint8)


def prefix_lengths(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Shingles of each set of which a set that is similar enough has one
    among its own."""
    return np.where(sizes > 0, sizes - -(-sizes * percent // 100) + 1, 0)


def parity_bitmap(values: np.ndarray) -> np.ndarray:
    """A bitmap in which each shingle flips one bit. It has a power of two of
    bits, BITS at least and about one for each shingle."""
    bits = max(BITS, 1 << (len(values).bit_length() - 1)) if len(values) else BITS
    flips = np.bincount((values % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(np.uint8))


def _prefixes(width: int, percent: int, ranks: np.ndarray) -> Callable:
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for at, to, words in word_slices(batch.column(1)):
                values, bounds = shingle_sets(words, width)
                sizes = np.diff(bounds)
                sums = checksums(values, bounds)
                sketches = [parity_bitmap(values[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                texts = np.repeat(np.arange(to - at), sizes)
                values = values[np.lexsort((ranks[_bucket(values)], texts))]
                lengths = prefix_lengths(sizes, percent)
                keys = values[np.arange(len(values)) - bounds[:-1][texts] < lengths[texts]]
                ends = np.zeros(to - at + 1, np.int32)
                ends[1:] = np.cumsum(lengths)
                yield pa.record_batch([
                    pa.array(ids[at:to]), pa.array(sizes.astype(np.int64)),
                    *[pa.array(x.view(np.int64)) for x in (*sums, *checksums(keys, ends))], pa.array(sketches, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.view(np.int64))),
                ], ["id", "size", "low", "high", "group_low", "group_high", "sketch", "keys"])

    return prefixes


def _group_pairs(groups: DataFrame, percent: int) -> DataFrame:
    """(pivot, group): distinct pairs of groups that share a prefix shingle and
    a range of sizes with the pivot."""
    # Both uses of these rows share one shuffle.
    rows = groups.select("group", "size", F.explode("keys").alias("key")).repartition("key")
    common = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    # Sizes of linked sets lie in the same range or in adjacent ones.
    range_ = F.floor(F.log(F.col("size")) / log(100 / percent) + 1e-9).cast("int")
    rows = rows.join(common, "key", "left_semi").select("group", "key", F.explode(F.array(range_, range_ + 1)).alias("sizes"))
    pivots = rows.groupBy("key", "sizes").agg(F.min("group").alias("pivot"), F.count("*").alias("n")).where("n > 1").drop("n")
    return rows.join(pivots, ["key", "sizes"]).where("group != pivot").select("pivot", "group").distinct()


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT,
                      width: int = WIDTH) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles`` (distinct shingles of
    ``width`` words) and ``component_id``, the smallest id reachable over links
    of at least ``percent`` per cent Jaccard similarity.

    Ids are unique longs. A text of fewer than ``width`` words is one shingle;
    null and wordless texts have none and link with nothing. Other columns of
    ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ranks = shingle_ranks(texts, width)
    sets = stored(texts.mapInArrow(_prefixes(width, percent, ranks), _SETS), "shingle-sets")

    classes = sets.where("size > 0").groupBy("low", "high", "size").agg(F.min("id").alias("id"))
    heads = sets.where("size > 0").join(classes, "id", "left_semi")
    same = ["group_low", "group_high", "size"]
    groups = heads.groupBy(*same).agg(F.min("id").alias("group"), F.count("*").alias("classes"))
    members = stored(heads.select("id", *same).join(groups, same).select("id", "group", "classes"), "groups")
    pairs = _group_pairs(heads.join(members.where("id = group"), "id", "left_semi").withColumn("group", F.col("id")), percent)

    within = members.where("classes > 1").select(F.col("group").alias("pivot"), "group").distinct()
    expanded = stored(pairs.union(within).join(members, "group").where("id != pivot").select("pivot", "id").distinct(), "members")
    # Sets linked at this similarity differ in no more shingles than this.
    joined = components_of(texts, sets, expanded, partial(set_slices, width=width), percent, lambda sizes: sizes * (100 - percent) // (100 + percent))
    return with_components(sets, classes, joined).select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id")
