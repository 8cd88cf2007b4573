"""Phrases against plain counts, on made-up texts; filters by round trips."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from edlake.llm import quotient_filter as qf
from edlake.llm.phrases import collocations


def plain_phrases(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    counts[lang][tuple(words[i:i + n])] += 1
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in found.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    longer[p[i:i + n]] = max(longer[p[i:i + n]], a)
        rows = []
        for p, a in found.items():
            if 100 * longer[p] >= 80 * a:
                continue
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up_rows():
    rng = random.Random(4)
    words = ["Stone", "é", "over", "the", "a", "ÉA", "w-1", "rare", "z z"]
    set_phrases = ["once upon a time", "by and large", "a a", "New York"]
    rows = [(None, None), ("en", ""), ("und", "..,\n"), ("fr", "seul")]
    for i in range(300):
        parts = [rng.choice(set_phrases if rng.random() < 0.2 else words) + rng.choice(["", "", "", "", ".", "\n", " ,"]) for _ in range(rng.randrange(60))]
        rows.append((rng.choice(["en", "de", None, "und"]), rng.choice([" ", "\t", "  "]).join(parts) + f" only{i}"))
    return rows


@pytest.mark.parametrize("top", [2000, 7])
def test_phrases_equal_plain_counts(spark, top):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "") for r in rows], "lang string, text string, n long, word string")
    found = collocations(docs, least=8, top=top).collect()
    assert sorted(map(tuple, found)) == plain_phrases(rows, 8, top)
    assert found


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


@pytest.mark.parametrize("bits", [0, 3, 11])
@pytest.mark.parametrize("n", [1, 40, 5000])
def test_filters_keep_every_entry_and_count(bits, n):
    rng = np.random.default_rng(n)
    ids = rng.integers(0, 2**32, (n, 4)) * rng.integers(0, 2, (n, 4))
    assert (qf.unpack(qf.restore(qf.permute(qf.pack(ids)))) == ids).all()
    entries, counts = qf.counted(qf.permute(qf.pack(np.concatenate([ids, ids[: n // 2]]))), rng.integers(1, 400, n + n // 2))
    for shard in np.unique(qf.shard_of(entries, bits)):
        here = qf.shard_of(entries, bits) == shard
        again = qf.read_filter(qf.write_filter(entries[here], counts[here], bits), int(shard), bits)
        assert (again[0] == entries[here]).all() and (again[1] == counts[here]).all()
