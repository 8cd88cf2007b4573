import re

import numpy as np
import pyarrow as pa

from edlake.llm import shingles
from edlake.llm.components import connected_components
from edlake.llm.words import SLICE_BYTES, Words, text_buffer, word_slices

TEXTS = ["The cat\tsat", None, "", "  the  ", "été THE\x0bcat", "x" * (SLICE_BYTES + 5) + " the", "a b c d e f the cat"]


def plain_words(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", folded)


def test_equal_words_have_equal_hashes_across_slices():
    seen = {}
    for at, to, words in word_slices(pa.array(TEXTS), most=64):
        for i in range(at, to):
            hashes = words.hashes[words.bounds[i - at]:words.bounds[i - at + 1]].tolist()
            want = plain_words(TEXTS[i])
            assert len(hashes) == len(want)
            for h, w in zip(hashes, want, strict=True):
                assert seen.setdefault(w, h) == h
    assert len(set(seen.values())) == len(seen)


def test_shingle_sets_are_distinct_runs_of_five():
    texts = ["a b c d e a b c d e a", "a b", "", "a b c d e"]
    values, bounds = shingles.shingle_sets(Words(*text_buffer(pa.array(texts))))
    assert np.diff(bounds).tolist() == [5, 1, 0, 1]
    assert values[bounds[3]] in values[:5]


def test_odd_sketches_tell_near_sets_from_others():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 400, dtype=np.uint64)
    near, far = base.copy(), base.copy()
    near[:20] = rng.integers(0, 2**63, 20, dtype=np.uint64)
    far[:300] = rng.integers(0, 2**63, 300, dtype=np.uint64)
    values = np.concatenate([np.sort(x) for x in (base, near, far)])
    sketches = shingles.odd_sketches(shingles.min_hashes(values, np.array([0, 400, 800, 1200])))
    flips = [int(np.bitwise_count(sketches[0] ^ s).sum()) for s in sketches]
    assert flips[0] == 0 and flips[1] <= shingles.most_flips(0.75) < flips[2]


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 200: 200, 201: 200}


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
