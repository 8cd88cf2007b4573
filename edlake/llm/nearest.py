"""Exact nearest vectors by inner product, with columnar branch and bound.

Vectors lie in blocks, dimension by dimension. For a block of queries against a
block of vectors, inner products grow a few dimensions at a time. What the
remaining dimensions can still add is at most the product of the two vectors'
remaining lengths; a pair that can't reach the query's k-th best score any more
is dropped, and once few pairs survive only those are carried on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from edlake.llm.tables import stored

QUERY_BLOCK = 2048
VECTOR_BLOCK = 2048
#: Query blocks whose best vectors a task remembers.
KNOWN_BLOCKS = 16
#: Dimensions that a step adds, and vectors that are taken at a time.
STEP, STRIDE = 16, 512
#: Share of surviving pairs below which they are carried on one by one.
SPARSE = 0.1

_PACKED = "ids binary, parts binary"


def _pack(most: int):
    """Rows of (id, array<long>) to blocks of at most ``most`` vectors, with
    all first components, then all second ones, and so on. Shorter vectors end
    in zeros, which add nothing to a product."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, most):
                ids, lists = (batch.column(k)[at:at + most] for k in (0, 1))
                sizes = np.diff(lists.offsets.to_numpy())
                out = np.zeros((int(sizes.max(initial=0)), len(ids)), np.int64)
                place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                out[place, np.repeat(np.arange(len(ids)), sizes)] = lists.flatten().to_numpy()
                yield pa.record_batch([pa.array([ids.to_numpy().tobytes()], pa.binary()), pa.array([out.tobytes()], pa.binary())], ["ids", "parts"])

    return pack


def _rest(parts: np.ndarray) -> np.ndarray:
    """Row i: the length of what is left of every vector from step i on."""
    squares = np.add.reduceat(parts.astype(np.float64) ** 2, np.arange(0, len(parts), STEP), axis=0) if len(parts) else np.zeros((0, parts.shape[1]))
    return np.sqrt(np.vstack([np.cumsum(squares[::-1], axis=0)[::-1], np.zeros((1, parts.shape[1]))]))


class Best:
    """The ``k`` best vectors of every query so far, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, parts: np.ndarray, k: int):
        self.ids, self.k = ids, k
        self.parts, self.rest = parts, _rest(parts)
        self.limit = np.full(len(ids), -np.inf)
        self.found = np.zeros((3, 0), np.int64)  # query's place, vector's id, score

    def add(self, ids: np.ndarray, parts: np.ndarray) -> None:
        dims = max(len(parts), len(self.parts))
        # Products are exact in doubles as long as sums stay below 2**53.
        top = float(np.abs(parts).max(initial=0)) * float(np.abs(self.parts).max(initial=0)) * dims
        kind = np.float64 if top < 2**53 else np.int64
        mine, theirs = self.parts.astype(kind), parts.astype(kind)
        shared, rest = min(len(parts), len(self.parts)), _rest(parts)
        for at in range(0, len(ids), STRIDE):
            here = slice(at, at + STRIDE)
            sums = np.zeros((len(self.ids), len(ids[here])), kind)
            pairs = None
            for step, d in enumerate(range(0, shared, STEP)):
                to = min(d + STEP, shared)
                more = [r[step + 1] if step + 1 < len(r) else np.zeros(r.shape[1]) for r in (self.rest, rest[:, here])]
                if pairs is None:
                    sums += mine[d:to].T @ theirs[d:to, here]
                    alive = sums + np.outer(*more) * (1 + 1e-9) + 1e-6 >= self.limit[:, None]
                    if alive.mean() < SPARSE:
                        pairs = np.nonzero(alive)
                        sums = sums[pairs]
                else:
                    q, v = pairs
                    sums = sums + np.einsum("dn,dn->n", mine[d:to, q], theirs[d:to, here][:, v])
                    alive = sums + more[0][q] * more[1][v] * (1 + 1e-9) + 1e-6 >= self.limit[q]
                    pairs, sums = (q[alive], v[alive]), sums[alive]
            if pairs is None:
                pairs = np.nonzero(sums >= self.limit[:, None])
                sums = sums[pairs]
            self._keep(pairs[0], ids[here][pairs[1]], sums.astype(np.int64))

    def _keep(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        other = ids != self.ids[queries]
        found = np.hstack([self.found, np.stack([queries, ids, scores])[:, other]])
        found = found[:, np.lexsort((found[1], -found[2], found[0]))]
        first = np.searchsorted(found[0], np.arange(len(self.ids)))
        rank = np.arange(found.shape[1]) - first[found[0]]
        self.found = found[:, rank < self.k]
        last = self.found[:, rank[rank < self.k] == self.k - 1]
        self.limit[last[0]] = last[2]


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, Best] = {}

        def rows(best: Best) -> pa.RecordBatch:
            q, ids, scores = best.found
            return pa.record_batch([pa.array(best.ids[q]), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"])

        def unpacked(ids: bytes, parts: bytes) -> tuple[np.ndarray, np.ndarray]:
            ids = np.frombuffer(ids, np.int64)
            return ids, np.frombuffer(parts, np.int64).reshape(-1, len(ids))

        for batch in batches:
            for i in range(batch.num_rows):
                asked, asked_parts, *vectors = (c[i].as_py() for c in batch.columns)
                if asked not in known:
                    if len(known) == KNOWN_BLOCKS:
                        yield rows(known.pop(next(iter(known))))
                    known[asked] = Best(*unpacked(asked, asked_parts), k)
                known[asked].add(*unpacked(*vectors))
        for best in known.values():
            yield rows(best)

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k``
    vectors with the highest inner products for every query, all if there are
    fewer; ties go to the smaller id and a query never finds its own id.

    Both tables have a unique long id first and an array<long> without nulls
    second; other columns are ignored. A shorter vector counts as one that ends
    in zeros. Without queries or vectors the result is empty.
    """
    def packed(rows: DataFrame, most: int, name: str) -> DataFrame:
        rows = rows.select(F.col(rows.columns[0]).alias("id"), F.col(rows.columns[1]).alias("parts"))
        return stored(rows.mapInArrow(_pack(most), _PACKED), name)

    asked = packed(queries.coalesce(max(1, -(-queries.count() // QUERY_BLOCK))), QUERY_BLOCK, "queries")
    blocks = packed(vectors, VECTOR_BLOCK, "vectors").withColumnsRenamed({"ids": "vec_ids", "parts": "vec_parts"})
    # The stated queries meet all vectors a block of thousands at a time, so
    # these are pairs of blocks, not of rows.
    found = asked.crossJoin(blocks).mapInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
