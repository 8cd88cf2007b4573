"""Links inside clusters of similar sets, around the pivot of each.

Members of a cluster are compared with each other in pieces of bounded size.
Sketches, bitmaps of the sets, come first: the population count of their XOR
rules out most pairs. Only texts that may have a link are then read again for
their full sets.

A cluster beyond one block is cut into blocks by the exact distance of its
members from the pivot, each block pair being its own piece of work. Distances
obey the triangle inequality, so members that are near the pivot need no
comparison with each other, nor with members much farther from it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edlake.llm.components import connected_components
from edlake.llm.tables import stored

#: Shingles of a block of cluster members; it bounds the memory of a comparison.
BLOCK_SHINGLES = 200_000
#: Hash values that tell which texts to look at again. They bound what goes to
#: every task; with more texts than values the filter only lets more through.
MARKS = 1 << 21
#: Width of a distance zone in a cluster that has several blocks.
ZONES = 20

_LINKS = "a long, b long"

#: Most differing sketch bits of two linked sets, from the sum of their sizes.
MostFlips = Callable[[np.ndarray], np.ndarray | int]
#: Makes (first text, end, their sorted sets of shingle hashes) until all texts are covered.
ShingleSets = Callable[[pa.Array], Iterator[tuple[int, int, list[np.ndarray]]]]


def _similar(x: np.ndarray, y: np.ndarray) -> float:
    """Jaccard similarity of two sorted sets of distinct values."""
    if len(x) > len(y):
        x, y = y, x
    at = np.searchsorted(y, x)
    at[at == len(y)] = 0
    common = int(np.count_nonzero(y[at] == x))
    return common / (len(x) + len(y) - common)


def _linked(common, union, percent: int):
    return 100 * common >= percent * union


def _sets_of(texts: pa.Array, shingle_sets: ShingleSets) -> list[np.ndarray]:
    return [made for _, _, sets in shingle_sets(texts) for made in sets]


def _distances(shingle_sets: ShingleSets):
    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Exact distance of a member's set from its pivot's."""
        for batch in batches:
            pivots = batch.column(0).to_numpy()
            first = np.ones(len(pivots), bool)
            first[1:] = pivots[1:] != pivots[:-1]
            theirs = _sets_of(batch.column(3).filter(pa.array(first)), shingle_sets)
            mine = _sets_of(batch.column(2), shingle_sets)
            distance = [1 - _similar(x, theirs[k]) for x, k in zip(mine, np.cumsum(first) - 1, strict=True)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array([len(x) for x in mine], pa.int64()), pa.array(distance, pa.float64())],
                                  ["pivot", "id", "size", "distance"])

    return distances


class Sketches:
    """Parity bitmaps of the sets of a piece, whose lengths are powers of two.
    A longer one is folded to the length of a shorter one to be compared."""

    def __init__(self, sketches: Sequence[bytes]):
        self.sketches = [np.frombuffer(s, np.uint64) for s in sketches]
        lengths = np.array([len(s) for s in self.sketches])
        self.rows = [(np.flatnonzero(lengths == n), np.stack([s for s in self.sketches if len(s) == n])) for n in np.unique(lengths)]

    def flips(self, i: int) -> np.ndarray:
        """In how many bits each bitmap differs from that of member ``i``."""
        mine, out = self.sketches[i], np.zeros(len(self.sketches), np.int64)
        for at, theirs in self.rows:
            n = min(len(mine), theirs.shape[1])
            both = np.bitwise_xor.reduce(theirs.reshape(len(at), -1, n), axis=1) ^ np.bitwise_xor.reduce(mine.reshape(-1, n), axis=0)
            out[at] = np.bitwise_count(both).sum(1)
        return out


def _fits(i: int, sizes: np.ndarray, sketches: Sketches, percent: int, most_flips: MostFlips) -> np.ndarray:
    """Which members of a piece may be linked with member ``i``."""
    fit = (sketches.flips(i) <= most_flips(sizes + sizes[i])) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
    fit[i] = False
    return fit


def _links_within(ids: np.ndarray, sets: list[np.ndarray], sketches: Sketches, near: np.ndarray,
                  percent: int, most_flips: MostFlips) -> list[tuple[int, int]]:
    """Links that join the members of a piece, one for each join. ``near``:
    members known to be linked with the pivot, hence joined."""
    n = len(ids)
    group = np.arange(n)
    if near.any():
        group[near] = np.flatnonzero(near)[0]
    out = []
    sizes = np.array([len(s) for s in sets])
    for i in np.flatnonzero(~near):
        fit = _fits(i, sizes, sketches, percent, most_flips) & (group != group[i])
        fit[:i] &= near[:i]
        for j in np.flatnonzero(fit):
            if group[i] == group[j]:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if _linked(common, sizes[i] + sizes[j] - common, percent):
                group[group == group[i]] = group[j]
                out.append((int(ids[i]), int(ids[j])))
    return out


def _by_piece(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[tuple]]]:
    """Pieces and the columns of their rows. Rows come sorted by piece; a piece
    may span batches."""
    now, rows = None, []
    for batch in batches:
        for piece, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if piece != now:
                if len(rows) > 1:
                    yield now, list(zip(*rows, strict=True))
                now, rows = piece, []
            rows.append(row)
    if len(rows) > 1:
        yield now, list(zip(*rows, strict=True))


def _possible(percent: int, most_flips: MostFlips):
    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The members of every piece that may have a link in it."""
        for piece, (ids, near, sizes, masks) in _by_piece(batches):
            near, sizes, sketches = np.array(near), np.array(sizes), Sketches(masks)
            found = np.zeros(len(ids), bool)
            for i in np.flatnonzero(~near):
                fit = _fits(i, sizes, sketches, percent, most_flips)
                found |= fit
                found[i] |= fit.any()
            kept = [s for s, f in zip(masks, found, strict=True) if f]
            yield pa.record_batch([pa.array([piece] * len(kept), pa.string()), pa.array(np.array(ids)[found]), pa.array(near[found]), pa.array(kept, pa.binary())],
                                  ["piece", "id", "near", "sketch"])

    return possible


def _compare(shingle_sets: ShingleSets, percent: int, most_flips: MostFlips):
    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, sets in shingle_sets(batch.column(4)):
                made = pa.array([s.tobytes() for s in sets], pa.large_binary())
                yield pa.record_batch([*[c[at:to] for c in batch.columns[:4]], made], ["piece", "id", "near", "sketch", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, (ids, near, sketches, sets) in _by_piece(with_sets(batches)):
            found = _links_within(np.array(ids), [np.frombuffer(s, np.uint64) for s in sets], Sketches(sketches), np.array(near), percent, most_flips)
            yield pa.record_batch([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return compare


def _blocks(members: DataFrame, percent: int) -> DataFrame:
    """(piece, id, near): which members of clusters beyond one block are compared.

    Members fall in zones by their distance from the pivot and in blocks within
    a zone; blocks meet unless all their members are near the pivot or their
    zones lie too far apart for a link.
    """
    limit = 1 - percent / 100
    near = F.col("distance") <= limit
    reach = int(np.ceil(ZONES * limit))
    open_ = members.groupBy("pivot").agg(F.count(F.when(~near, 1)).alias("far")).where("far > 0")
    rows = members.join(open_, "pivot", "left_semi").withColumn("near", near).withColumn(
        "zone", F.when(near, F.least(F.floor(F.col("distance") * ZONES), F.lit(reach - 1)))
        .otherwise(F.greatest(F.floor(F.col("distance") * ZONES), F.lit(reach))).cast("int"))
    zones = rows.groupBy("pivot", "zone").agg(F.ceil(F.sum("size") * 2 / BLOCK_SHINGLES).cast("int").alias("blocks"))
    zones = zones.groupBy("pivot").agg(F.map_from_entries(F.collect_list(F.struct("zone", "blocks"))).alias("zones"))
    rows = rows.join(zones, "pivot").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.element_at("zones", F.col("zone"))).cast("int"))
    rows = rows.withColumn("other", F.explode(F.expr(f"""
        flatten(transform(filter(map_keys(zones), z -> abs(z - zone) <= {reach + 1} and greatest(z, zone) >= {reach}),
                          z -> transform(sequence(0, zones[z] - 1), b -> struct(z, b))))""")))
    mine = F.struct(F.col("zone").alias("z"), F.col("block").alias("b"))
    theirs = F.struct(F.col("other.z").alias("z"), F.col("other.b").alias("b"))
    return rows.select(
        F.concat_ws("/", "pivot", F.to_json(F.least(mine, theirs)), F.to_json(F.greatest(mine, theirs))).alias("piece"),
        "id", "near")


def components_of(texts: DataFrame, sketched: DataFrame, members: DataFrame, shingle_sets: ShingleSets,
                  percent: int, most_flips: MostFlips) -> DataFrame:
    """``node`` and ``component`` of the texts that have links.

    ``texts`` has id and text, ``sketched`` their id, size and sketch, and
    ``members`` the distinct (pivot, id) pairs of clusters, without the pivots
    themselves. Texts are moved and not their sets, which are larger."""
    sketched = sketched.select("id", "size", "sketch")
    pivots = members.select("pivot", F.col("pivot").alias("id")).distinct()
    everyone = stored(members.union(pivots), "clusters")
    clusters = everyone.join(sketched.select("id", "size"), "id").groupBy("pivot").agg(F.sum("size").alias("total"))
    clusters = stored(clusters.select("pivot", (F.col("total") > BLOCK_SHINGLES).alias("large")), "sizes")

    large = stored(members.join(clusters.where("large"), "pivot", "left_semi"), "large-clusters")
    theirs = _with_texts(large.select(F.col("pivot").alias("id")).distinct(), texts)
    pairs = _with_texts(large, texts).join(theirs.select(F.col("id").alias("pivot"), F.col("text").alias("pivot_text")), "pivot")
    measured = stored(pairs.select("pivot", "id", "text", "pivot_text").mapInArrow(
        _distances(shingle_sets), "pivot long, id long, size long, distance double"), "distances")
    # A hair above the limit, so that rounding never breaks a link.
    near = measured.where(F.col("distance") <= 1 - percent / 100 + 1e-12).select(F.col("pivot").alias("a"), F.col("id").alias("b"))

    small = everyone.join(clusters.where("not large"), "pivot", "left_semi")
    pieces = small.select(F.col("pivot").cast("string").alias("piece"), "id", F.lit(False).alias("near")).union(_blocks(measured, percent))
    pieces = pieces.join(sketched, "id").select("piece", "id", "near", "size", "sketch").repartition("piece").sortWithinPartitions("piece")
    possible = stored(pieces.mapInArrow(_possible(percent, most_flips), "piece string, id long, near boolean, sketch binary"), "possible")
    work = _with_texts(possible, texts).select("piece", "id", "near", "sketch", "text").repartition("piece").sortWithinPartitions("piece")
    return connected_components(near.union(work.mapInArrow(_compare(shingle_sets, percent, most_flips), _LINKS)))


def _with_texts(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """``rows`` with the text of their id. A bounded filter keeps most other
    texts from being shuffled."""
    mark = F.pmod(F.xxhash64("id"), F.lit(MARKS)).alias("mark")
    marked = texts.select("*", mark).join(F.broadcast(rows.select(mark).distinct()), "mark", "left_semi").drop("mark")
    return rows.join(marked, "id")


def with_components(sketched: DataFrame, classes: DataFrame, joined: DataFrame) -> DataFrame:
    """Hands the component of every class of equal sets to all its texts. Texts
    without a set are components of their own."""
    key = ["low", "high", "size"]
    classes = classes.join(joined, classes["id"] == joined["node"], "left").select(*key, F.coalesce("component", "id").alias("component_id"))
    found = sketched.select("id", *key).join(classes, key, "left")
    return found.select("id", "size", F.coalesce("component_id", "id").alias("component_id"))
