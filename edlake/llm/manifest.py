"""A manifest of a dataset as a tree of hashes that proves single rows.

Rows are leaves, ordered within their group. Every WIDTH consecutive nodes have
a parent, the SHA-256 of their digests (as hex text) one after the other; the
last run may be shorter. What remains of a group is its subroot, and the
subroots of all groups are the leaves of the same kind of tree, whose top is
the root.

While a parent is hashed, it keeps a copy of the hash state before each child's
slot. Folding a leaf into the root takes up the state before its slot and feeds
it the leaf and its right siblings only: what lies left of it is in the state.

Trees are built in chunks of CHUNK nodes, each a whole subtree and a task's
work of fixed size, whatever the size of its group. The tops of chunks are the
nodes of the next floor. On the way back down a chunk learns the siblings
between its top and the root.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edlake.llm.places import numbered
from edlake.llm.tables import stored

WIDTH = 2
#: Levels of a chunk, and the nodes below it.
LEVELS = 12
CHUNK = WIDTH**LEVELS

_NODES = "tree string, place long, node string, total long"
_PATHS = "tree string, place long, left array<string>, right array<string>, subroot string, root string"
_PATH_TYPES = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("left", pa.list_(pa.string())),
                         ("right", pa.list_(pa.string())), ("subroot", pa.string()), ("root", pa.string())])


def record_hash(*columns: str | Column) -> Column:
    """SHA-256 of a row's values as lower-case hex text. A value counts as its
    size in UTF-8 bytes, a colon and itself as text, null as ``-``."""
    def part(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def _levels(total: int) -> int:
    """Levels between ``total`` nodes and their top, those of a chunk at most."""
    levels = 0
    while total > 1 and levels < LEVELS:
        total, levels = -(-total // WIDTH), levels + 1
    return levels


class Subtree:
    """The parents over a chunk's nodes, each with its states before its slots."""

    def __init__(self, nodes: list[str], total: int):
        self.levels, row = [], [n.encode() for n in nodes]
        for _ in range(_levels(total)):
            parents, states = [], []
            for at in range(0, len(row), WIDTH):
                state = sha256()
                for child in row[at:at + WIDTH]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.levels.append((row, states))
            row = parents
        self.top = row[0].decode()

    def siblings(self, place: int) -> Iterator[tuple[bytes, bytes]]:
        """The siblings left and right of a node and of each parent above it."""
        for row, _ in self.levels:
            run = place - place % WIDTH
            yield b"".join(row[run:place]), b"".join(row[place + 1:run + WIDTH])
            place //= WIDTH

    def fold(self, place: int, node: bytes) -> bytes:
        """The top as it would be with ``node`` at ``place``."""
        for row, states in self.levels:
            state = states[place].copy()
            state.update(node)
            state.update(b"".join(row[place + 1:place - place % WIDTH + WIDTH]))
            node, place = state.hexdigest().encode(), place // WIDTH
        return node


def _subtree(table: pa.Table) -> tuple[pa.Table, Subtree]:
    table = table.sort_by("place")
    return table, Subtree(table["node"].to_pylist(), table["total"][0].as_py())


def _tops(table: pa.Table) -> pa.Table:
    """The top of one chunk."""
    table, tree = _subtree(table)
    return pa.table({"tree": table["tree"][:1], "place": [table["place"][0].as_py() // CHUNK], "node": [tree.top],
                     "total": [-(-table["total"][0].as_py() // CHUNK)]})


def _paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The siblings from every node of a chunk up to the root."""
    table, tree = _subtree(nodes)
    over = above.to_pylist()[0]
    own = [list(tree.siblings(place)) for place in range(len(table))]
    return pa.table({
        "tree": table["tree"], "place": table["place"],
        "left": [[x.decode() for x, _ in path] + over["left"] for path in own],
        "right": [[x.decode() for _, x in path] + over["right"] for path in own],
        "subroot": [over["subroot"]] * len(table), "root": [over["root"]] * len(table),
    }, _PATH_TYPES)


def _proofs(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Every leaf of a chunk folded into the root, and the hash of its proof."""
    table, tree = _subtree(nodes)
    over = above.to_pylist()[0]
    rest = [(x.encode(), y.encode()) for x, y in zip(over["left"], over["right"], strict=True)]
    states, proof_end = [(sha256(x), y) for x, y in rest], b"".join(x + y for x, y in rest)
    proofs, folded = [], []
    for place, (leaf, now) in enumerate(zip(table["node"].to_pylist(), table["now"].to_pylist(), strict=True)):
        proofs.append(sha256(b"".join(x + y for x, y in tree.siblings(place)) + proof_end).hexdigest())
        node = tree.fold(place, (now or leaf).encode())
        for before, right in states:
            state = before.copy()
            state.update(node + right)
            node = state.hexdigest().encode()
        folded.append(node.decode())
    return pa.table({"id": table["id"], "leaf": table["node"], "subroot": [over["subroot"]] * len(table),
                     "root": [over["root"]] * len(table), "proof_sha256": proofs, "folded_root": folded})


def _chunked(nodes: DataFrame):
    return nodes.withColumn("chunk", F.floor(F.col("place") / CHUNK)).groupBy("tree", "chunk")


def _below(nodes: DataFrame, paths: DataFrame):
    """Chunks of nodes, each with the path of its top."""
    return _chunked(nodes).cogroup(paths.withColumn("chunk", F.col("place")).groupBy("tree", "chunk"))


def _floors(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the tops of their chunks, up to one node for each tree."""
    floors, most = [nodes], nodes.agg(F.max("total")).first()[0] or 0
    while most > 1 or len(floors) == 1:
        floors.append(stored(_chunked(floors[-1].select("tree", "place", "node", "total")).applyInArrow(_tops, _NODES), "nodes"))
        most = -(-most // CHUNK)
    return floors


def _descend(floors: list[DataFrame], paths: DataFrame) -> DataFrame:
    """Paths of the second floor's nodes from those of the top floor's."""
    for nodes in floors[-2:0:-1]:
        paths = stored(_below(nodes, paths).applyInArrow(_paths, _PATHS), "paths")
    return paths


def prove_rows(leaves: DataFrame) -> DataFrame:
    """One row per leaf: ``id``, ``leaf``, ``subroot`` of its group, ``root``,
    ``proof_sha256`` (of its siblings from the leaf up, left to right),
    ``folded_root`` and ``verified``.

    ``leaves`` has an ``id`` (long), a ``group`` (text; null is a group and comes
    first), a ``leaf`` and ``now`` (hex digests): the row's hash when the manifest
    was made and today. The root is folded from ``now``, or from ``leaf`` where
    that is null, and the row is verified if that gives the manifest's root.
    Rows of equal id are ordered by their leaf. Without rows there is no result.
    """
    tree = F.coalesce(F.concat(F.lit("="), "group"), F.lit(""))
    rows = stored(numbered(leaves.select("id", tree.alias("tree"), F.col("leaf").alias("node"), "now"), "tree", ["id", "node"]), "leaves")
    floors = _floors(rows)
    groups = floors[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "node")
    groups = stored(numbered(groups, "tree", ["of"]), "subroots")

    upper = _floors(groups)
    none = F.array().cast("array<string>")
    top = upper[-1].select("tree", "place", none.alias("left"), none.alias("right"), F.lit("").alias("subroot"), F.col("node").alias("root"))
    paths = _below(groups.select("tree", "place", "node", "total"), _descend(upper, top)).applyInArrow(_paths, _PATHS)
    paths = groups.select("place", "of", "node").join(paths.drop("tree", "subroot"), "place")
    paths = stored(paths.select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("place"), "left", "right", F.col("node").alias("subroot"), "root"), "paths")

    found = _below(rows, _descend(floors, paths)).applyInArrow(
        _proofs, "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
