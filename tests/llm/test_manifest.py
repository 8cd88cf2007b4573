"""The manifest against a tree built in plain Python."""

from hashlib import sha256

import pytest

from edlake.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The top, and for every node its runs of siblings (left, right)."""
    places, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, place in zip(paths, places, strict=True):
            run = place - place % 2
            path.append((nodes[run:place], nodes[place + 1:run + 2]))
        places = [p // 2 for p in places]
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def plain_proofs(rows):
    groups = sorted({g for _, g, _, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: sorted((i, leaf, now) for i, h, leaf, now in rows if h == g) for g in groups}
    tops = {g: plain_tree([leaf for _, leaf, _ in trees[g]]) for g in groups}
    root, upper = plain_tree([tops[g][0] for g in groups])
    out = []
    for g, above in zip(groups, upper, strict=True):
        for (i, leaf, now), path in zip(trees[g], tops[g][1], strict=True):
            node = now or leaf
            for left, right in path + above:
                node = digest(*left, node, *right)
            proof = digest(*[x for left, right in path + above for x in left + right])
            out.append((i, leaf, tops[g][0], root, proof, node, node == root))
    return sorted(out)


def leaf_rows(groups):
    """About one row in five has changed; an id occurs twice."""
    rows = [(i, g, digest(str(i)), digest("new", str(i)) if i % 5 == 0 else None) for i, g in enumerate(groups)]
    return [*rows, (rows[-1][0], rows[-1][1], digest("a repeated id"), None)]


@pytest.mark.parametrize("groups", [
    [None], [None, "", "de", "en", "en", "é", "en"],
    ["en"] * (2 * manifest.CHUNK + 3) + [f"g{i}" for i in range(manifest.CHUNK + 1)],
], ids=["one", "few", "chunks"])
def test_proofs_equal_a_plain_tree(spark, groups):
    rows = leaf_rows(groups)
    found = manifest.prove_rows(spark.createDataFrame(rows, "id long, group string, leaf string, now string"))
    assert sorted(map(tuple, found.collect())) == plain_proofs(rows)


def test_a_manifest_of_nothing(spark):
    assert manifest.prove_rows(spark.createDataFrame([], "id long, group string, leaf string, now string")).count() == 0


def test_record_hash_tells_nulls_sizes_and_bytes(spark):
    rows = spark.createDataFrame([(1, "é", None), (None, "", "-")], "a long, b string, c string")
    found = [r[0] for r in rows.select(manifest.record_hash("a", "b", "c")).collect()]
    assert found == [digest("1:1", "2:é", "-"), digest("-", "0:", "1:-")]
