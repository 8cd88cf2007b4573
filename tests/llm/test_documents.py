"""Operators on documents, on small made-up rows and against plain Python."""

import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict
from math import log10
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from edlake.llm import clusters, language_model, near_duplicates, queries
from edlake.llm.decontamination import benchmark_matches
from edlake.llm.languages import fit_languages, label_languages
from edlake.llm.mixing import mixed_times, source_targets
from edlake.llm.quality import fit_quality, score_quality
from edlake.llm.tables import new_folder
from edlake.llm.token_files import WordEncoder, read_token_files, with_checksum, write_token_files
from edlake.llm.web_pages import page_blocks

DOCS = "doc_id long, text string, lang string, source string, size int"
WORDS = ["stone", "river", "under", "walks", "green", "quiet", "seven", "letter", "window", "carry", "moss", "harbour", "lamp", "thirty", "plain"]


def made_up(seed, n, words=WORDS):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))


def table(spark, texts):
    """The extra column ``size`` clashes with names that the operators use."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def odd_texts():
    base = made_up(1, 300)
    near = base.replace("moss1 ", "moss2 ", 2)
    return [base, None, "", " \n", "one two", "One  TWO", base, near, made_up(2, 300), made_up(3, 30_000), "x", base + " end"]


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_components(texts):
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= 75 * len(x | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    return {i: (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def found_components(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_near_duplicates_equal_all_pairs(spark):
    texts = odd_texts()
    assert found_components(near_duplicates.near_duplicates(table(spark, texts))) == plain_components(texts)


def test_a_large_cluster_in_blocks_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr(clusters, "BLOCK_SHINGLES", 1500)
    rng, base = random.Random(5), made_up(9, 120).split()
    texts = []
    for i in range(90):
        words = list(texts[-1].split() if i % 4 == 3 else base)
        for k in rng.sample(range(120), rng.choice([1, 3, 5, 8])):
            words[k] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    assert found_components(near_duplicates.near_duplicates(table(spark, texts))) == plain_components(texts)


def test_benchmark_items_are_found_whole_and_reworded(spark):
    items = [made_up(50 + i, 40) for i in range(6)] + ["one two", None, ""]
    reworded = items[1].split()
    reworded[3] = reworded[11] = reworded[20] = "other"
    texts = [made_up(1, 200) + " " + items[0] + " " + made_up(2, 100), " ".join(reworded), made_up(3, 400), None, "", "so one two go", made_up(4, 20_000)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = benchmark_matches(table(spark, texts), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 0), (1, 1), (5, 6)]
    assert benchmark_matches(table(spark, []), benchmark).count() == 0
    assert benchmark_matches(table(spark, texts), benchmark.limit(0)).count() == 0


def test_long_reworded_items_are_found_wherever_they_start(spark):
    rng = random.Random(8)
    items = [made_up(300 + i, 45 + i % 20) for i in range(24 * 4)]
    texts = []
    for i, item in enumerate(items):
        words = item.split()
        answer = len(words) - max(3, len(words) // 4)
        for k in rng.sample(range(answer), int(len(words) * (0.44, 0.39, 0.34, 0.3)[i // 24])):
            words[k] = f"other{rng.randrange(10**6)}"
        texts.append(" ".join([made_up(500 + i, 48 + i % 24), *words, made_up(700 + i, 90)]))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = benchmark_matches(table(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(len(items))]


def test_language_model_counts_and_beats_word_frequency(spark):
    phrases = ["the old harbour lamp burns all night", "seven green letters lie under the window", "a quiet river carries moss to the sea"]
    rng = random.Random(3)
    texts = [" ".join(rng.choice(phrases) for _ in range(12)) for _ in range(200)] + [None, "", "never seen words", "the " * 5000]
    rows = language_model.score_texts(table(spark, texts), F.col("doc_id") % 5 != 1).collect()
    words = {i: (t or "").split() + [None] for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in words.items() if i % 5 != 1 for w in ws)
    mass = sum(counts.values()) + 0.5 * (len(counts) + 1)
    for r in rows:
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words[r.doc_id]), sum(w in counts for w in words[r.doc_id]), sum(counts.values()))
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 0.5) / mass) for w in words[r.doc_id]))
    unseen = [r for r in rows if r.doc_id % 5 == 1 and r.doc_id < 200]
    assert sum(r.score for r in unseen) > 0.6 * sum(r.base_score for r in unseen)


def test_language_model_without_texts(spark):
    assert language_model.score_texts(table(spark, []), F.lit(True)).count() == 0
    rows = language_model.score_texts(table(spark, ["a b"]), F.lit(False)).collect()
    assert rows[0].n_known == 0 and rows[0].score == pytest.approx(rows[0].base_score, abs=1e-4)


def test_quality_on_made_up_junk(spark):
    texts = [made_up(i, 60) if i % 2 else " ".join(["buy!!!"] * 30 + made_up(i, 9).upper().split()) for i in range(240)] + [None, ""]
    labels = spark.createDataFrame([(i, i % 2 if i % 7 else None, 0) for i in range(160)], "doc_id long, quality int, toxic int")
    docs = table(spark, texts)
    scored = score_quality(docs, fit_quality(docs, labels))
    assert scored.columns == [*docs.columns, "score"]
    scores = {r.doc_id: r.score for r in scored.collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(160, 240))
    assert scores[240] == scores[241] and 0 < scores[240] < 1
    assert {r.score for r in score_quality(docs, fit_quality(docs, labels.limit(0))).collect()} == {0.5}


def test_quality_knows_words_of_unlabelled_texts_by_their_company(spark):
    rng = random.Random(4)
    known, new = ([[f"{a}{b}word" for a in letters for b in "aeiou"] for letters in pair] for pair in (("bcdfg", "klmnp"), ("hjqrs", "tvwxz")))

    def text(words):
        return " ".join(rng.choices(words, k=60))

    texts = [text(known[i % 2]) for i in range(200)] + [text(known[i % 2] + new[i % 2]) for i in range(200)] + [text(new[i % 2]) for i in range(40)]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs.where("doc_id >= 400"), fit_quality(docs.where("doc_id < 400"), labels)).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(400, 440))


def test_languages_and_spans(spark):
    speech = {"en": "the of and when this house with they would".split(), "fr": "les des une dans avec pour être où déjà".split(), "el": "και του είναι στην από".split()}
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(speech[lang]) for _ in range(40)), lang) for i, lang in enumerate(["en", "fr", "el"] * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs)
    mixed = " ".join([*(speech["en"] * 4), *(speech["fr"] * 3)])
    asked = spark.createDataFrame([(1, mixed), (2, None), (3, "12 34 ..."), (4, "και του"), (5, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in label_languages(asked, model).collect()}
    assert [tuple(s) for s in got[1].spans] == [("en", 0, 36), ("fr", 36, 27)]
    assert [got[i].lang_pred for i in range(1, 6)] == ["en", "und", "und", "el", "und"]
    assert got[1].score == pytest.approx(36 / 63) and got[2].score == 0 and got[2].spans == []
    assert {r.lang_pred for r in label_languages(asked, fit_languages(docs.limit(0))).collect()} == {"und"}


def test_targets_share_the_budget_by_weight(spark):
    sizes = spark.createDataFrame([("a", 1000, 3.0), ("b", 10, 1.0), (None, 500, 2.0), ("c", 0, 3.0)], "source string, source_size long, weight double")
    got = {r.source: r.target for r in source_targets(sizes).collect()}
    # b ends at its limit of 20, c has nothing; the other two share the rest 3 to 2, and null ends at 1000.
    assert got["b"] == 20 and got["c"] == 0
    assert got[None] == pytest.approx(min(1000, (2265 - 20) * 2 / 5)) and sum(got.values()) == pytest.approx(2265)


def test_mix_keeps_to_targets_and_reruns_agree(spark):
    docs = table(spark, [*(made_up(i, 5 + i % 9) for i in range(2000)), None, ""])
    first = mixed_times(docs, queries.source_weights(docs)).collect()
    assert sorted(first) == sorted(mixed_times(docs.repartition(7), queries.source_weights(docs)).collect())
    source = {r.doc_id: r.source for r in docs.collect()}
    taken, target = defaultdict(int), {}
    for r in first:
        assert r.taken == r.times * r.size <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert len(first) == 2002 and all(abs(taken[s] - target[s]) <= 60 for s in target)


def test_known_words_take_little_memory():
    encoder = WordEncoder(Path(queries.tokenizer_file()).read_text(encoding="utf-8"))
    # Made-up words, each in one text only.
    texts = pa.array([" ".join(f"{chr(97 + i % 26)}{i}" for i in range(at, at + 1000)) for at in range(0, 60_000, 1000)])
    for _ in encoder.encode(texts, 1):
        pass
    encoder.forget(1)  # what is kept for any text has been made by now
    tracemalloc.start()
    for _ in encoder.encode(texts, 1):
        pass
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 60_000 * 80


def test_token_files_hold_exact_ids(spark):
    from tokenizers import Tokenizer

    path = queries.tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    texts = [*odd_texts(), "It's <|endoftext|> or <|ENDOFTEXT|>,", "dogs' don't, été!? ΣΑΣ. ½, 12.5%"]
    docs = table(spark, texts)
    folder = new_folder(spark, "tokens")
    write_token_files(docs.repartition(5), folder, path)
    start = 0
    rows = {r.doc_id: r for r in with_checksum(read_token_files(spark, folder)).collect()}
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        crc = zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), crc), text
        start += len(ids)
    plan = read_token_files(spark, folder).where("doc_id = 3")._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(doc_id), EqualTo(doc_id,3)" in plan


def test_pipeline_on_odd_tables(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    more = docs.limit(3).withColumn("doc_id", F.col("doc_id") + 10**6)
    docs = docs.union(more).union(docs.limit(1).select((-F.col("doc_id") - 5).alias("doc_id"), F.lit(None).cast("string"), "lang", "source", "n_chars"))
    docs = docs.withColumns({"score": F.lit(1), "times": F.lit(2), "turn": F.lit(3)})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        assert after.select("doc_id").subtract(docs.select("doc_id")).count() == 0
        assert 0 < after.count() and stage(spark, docs.limit(0), folder).count() == 0
        docs = spark.createDataFrame(after.collect(), docs.schema)
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.count() == docs.count()


def test_mix_equals_a_plain_queue(spark):
    """One source has only wordless texts, and null is a source."""
    rows = [(i, "w " * (i * 7 % 23), ["a", "b", None][i % 3]) for i in range(60)] + [(60 + i, t, "empty") for i, t in enumerate([None, "", " "])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    place = {r[0]: r[1] for r in docs.select("doc_id", F.pmod(F.xxhash64("doc_id", F.lit(0)), F.lit(1 << 40))).collect()}
    found = {r.doc_id: r for r in mixed_times(docs, queries.source_weights(docs)).collect()}
    served = []
    for source in {r[2] for r in rows}:
        queued, queue = 0, sorted((i for i, _, s in rows if s == source), key=lambda i: (place[i], i))
        for i in queue:
            queued += found[i].size
            served += [((queued + turn * found[i].source_size) / found[i].target if found[i].target else 0.0, i, turn) for turn in (0, 1)]
    times, words = Counter(), 0
    for _, i, _ in sorted(served):
        words += found[i].size
        times[i] += words <= sum({found[k].source_size: found[k].target for k in found}.values()) + 0.5
    assert {i: r.times for i, r in found.items()} == {i: times[i] for i in found}
    assert all(r.taken == r.times * r.size for r in found.values())


def test_blocks_go_on_after_odd_elements():
    page = ("<p>one <svg/> and</p><button>press<p>two</p><select><option>x<p>three</p><button>no</button><svg><text>no</text></svg>"
            "<p>four</p><SCRIPT>no</p></script><p>five</p><!doctype <p>six<!doctype no")
    assert [b.text for b in page_blocks(page)] == ["one and", "press", "two", "x", "three", "four", "five", "six"]


def test_blocks_take_linear_time():
    def seconds(piece, n):
        start = time.perf_counter()
        page_blocks(piece * n)
        return time.perf_counter() - start

    for piece in ("<!", "<script ", "<button>", "<select x", "<svg "):
        assert seconds(piece, 40_000) < 2
