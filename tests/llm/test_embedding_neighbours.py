"""Nearest vectors from a stored table against a comparison of all pairs."""

import math
import random

from edlake.llm.queries import embedding_neighbours


def test_neighbours_equal_all_pairs_and_skip_incomplete_vectors(spark, scratch):
    rng = random.Random(8)
    # Eighths repeat often, so that scores tie.
    rows = {i: [rng.randrange(-8, 9) / 8 + 0.001 for _ in range(6)] for i in range(160)}
    rows |= {3: None, 4: [None, *rows[4][1:]], 50: [math.nan, *rows[50][1:]], 7: [math.inf, *rows[7][1:]], 9: rows[8]}
    spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>").write.parquet(f"{scratch}/embeddings.parquet")

    steps = {i: [math.floor(256 * x) for x in v] for i, v in rows.items() if i not in (3, 4, 7, 50)}
    want = set()
    for query in (0, 100, 150):
        scores = sorted((-sum(a * b for a, b in zip(steps[query], v, strict=True)), i) for i, v in steps.items() if i != query)
        want |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    found = embedding_neighbours(spark, scratch).select("query_id", "rank", "vec_id", "score").collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want
