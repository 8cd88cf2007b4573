"""The n-gram join against a comparison of all pairs, on made-up texts."""

import random
import re

import numpy as np
import pytest

from edlake.llm.clusters import Sketches
from edlake.llm.similarity_join import parity_bitmap, prefix_lengths, similar_documents


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def plain_components(texts, percent, width):
    sets = [shingle_set(t, width) for t in texts]
    group = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= percent * len(x | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def edited(rng, words, edits):
    words = list(words)
    for k in rng.sample(range(len(words)), edits):
        words[k] = f"w{rng.randrange(60)}"
    return " ".join(words)


def made_up_corpus(seed):
    """Copies, texts a few edits apart, texts that share a long passage, and odd ones."""
    rng = random.Random(seed)
    texts = [None, "", " \n\t", "a", "A", "a b", "a b c", "a  B\nc"]
    passage = [f"w{rng.randrange(60)}" for _ in range(40)]
    for _ in range(12):
        base = [f"w{rng.randrange(60)}" for _ in range(rng.choice([5, 30, 90, 200]))]
        texts += [edited(rng, base, min(len(base), k)) for k in rng.choices([0, 0, 1, 2, 3, 6], k=7)]
        texts.append(" ".join(passage + base[:30]))
        texts.append(" ".join(base[:-1]))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("percent", "width"), [(90, 3), (60, 2)])
def test_components_equal_all_pairs(spark, percent, width):
    texts = made_up_corpus(percent)
    docs = spark.createDataFrame([(i, t, i, "") for i, t in enumerate(texts)], "doc_id long, text string, size long, key string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, percent=percent, width=width).collect()}
    assert found == plain_components(texts, percent, width)


def test_no_documents(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_prefixes_and_bitmaps_lose_no_link():
    assert prefix_lengths(np.array([0, 1, 9, 10, 11, 100]), 90).tolist() == [0, 1, 1, 2, 2, 11]
    rng = np.random.default_rng(3)
    x, y = (np.unique(rng.integers(0, 20_000, n).astype(np.uint64)) for n in (1100, 900))
    flips = Sketches([parity_bitmap(s).tobytes() for s in (x, y)]).flips(0)
    assert flips[0] == 0 and 200 < flips[1] <= len(np.setxor1d(x, y))
