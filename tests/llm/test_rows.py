"""Operators on vectors, web pages and conversations."""

import random

from edlake.llm.nearest import nearest_vectors
from edlake.llm.preferences import format_preferences
from edlake.llm.web_pages import fit_block_labeller, main_texts, page_blocks


def plain_nearest(vectors, queries, k):
    out = []
    for q, a in queries:
        scores = sorted((-sum(x * y for x, y in zip(a, b, strict=False)), i) for i, b in vectors if i != q)
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_nearest_vectors_equal_all_products(spark):
    rng = random.Random(4)
    vectors = [(i, [rng.randrange(-99, 99) for _ in range(40)]) for i in range(700)]
    vectors += [(1000 + i, vectors[0][1]) for i in range(30)] + [(2000, []), (2001, [5, 5])]
    asked = vectors[::50] + vectors[-2:]
    schema = "vec_id long, steps array<long>"
    got = nearest_vectors(spark.createDataFrame(vectors, schema).repartition(5), spark.createDataFrame(asked, schema))
    assert sorted(map(tuple, got.collect())) == plain_nearest(vectors, asked, 5)


def test_nearest_vectors_with_large_components_and_few_rows(spark):
    vectors = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [-(2**30), 3])]
    df = spark.createDataFrame(vectors, "vec_id long, steps array<long>")
    assert sorted(map(tuple, nearest_vectors(df, df).collect())) == plain_nearest(vectors, vectors, 5)
    assert nearest_vectors(df.limit(0), df).count() == nearest_vectors(df, df.limit(0)).count() == 0


def page(i, article=True):
    """A made-up web page; without ``article`` its main text is unmarked."""
    body = "".join(f"<p>Line {k} of &eacute;ssay {i}<br>goes\n on &amp; on." for k in range(1 + i % 5))
    body = f"<article><h1>Title {i}</h1>{body}</article>" if article else f"<div class=story><h1>Title {i}</h1>{body}</div>"
    return (f"<html><head><title>T</title><script>var x='<p>no</p>'</script></head><body><nav><ul><li><a href='/a'>Home</a><li><a href=/b>News</a></ul></nav>"
            f"<div class='ad top'>Buy {i}</div><!-- <p>old</p> -->{body}<section class=comments><p>First!</p></section><footer>&copy; me</footer>")


def wanted(i):
    return "\n\n".join([f"Title {i}", *(f"Line {k} of éssay {i} goes on & on." for k in range(1 + i % 5))])


def test_main_text_with_and_without_marks(spark):
    pages = spark.createDataFrame([(i, "u", page(i), 7) for i in range(200)], "page_id long, url string, html string, text_size int")
    model = fit_block_labeller(pages)
    odd = [(1000, "u", None, 1), (1001, None, "", 1), (1002, "u", "<p", 1), (1003, "u", page(3), 1), (1004, "u", page(8, article=False), 1)]
    got = {r.page_id: r for r in main_texts(pages.union(spark.createDataFrame(odd, pages.schema)), model).collect()}
    assert all(got[i].text == wanted(i) and got[i].n_chars == len(wanted(i)) for i in range(200))
    assert got[1000].text == got[1001].text == "" and got[1003].text == wanted(3)
    assert got[1004].text == wanted(8)
    assert main_texts(pages.limit(0), fit_block_labeller(pages.limit(0))).count() == 0


def test_labeller_learns_from_long_pages(spark):
    def long_page(i):
        menu = "".join(f"<li><a href='/{k}'>Section {k * i % 97}</a></li>" for k in range(60))
        text = "".join(f"<p>Paragraph {k} of story {i} tells at some length what happened by the river.</p>" for k in range(80 + i % 50))
        return f"<html><body><nav><ul>{menu}</ul></nav><article>{text}</article><footer><p>Imprint {i}</p></footer></body></html>"

    pages = spark.createDataFrame([(i, long_page(i)) for i in range(120)], "page_id long, html string")
    for r in main_texts(pages, fit_block_labeller(pages)).collect():
        blocks = r.text.split("\n\n")
        assert len(blocks) == 80 + r.page_id % 50 and all(b.startswith("Paragraph") for b in blocks)


def test_blocks_survive_broken_markup():
    blocks = page_blocks("a<b>b</i></div></p> c &lt;d&gt; <a href='x>y'>e</a><p>1 < 2<script>never closed <p>x")
    assert [b.text for b in blocks] == ["ab", "c <d> e", "1 < 2"]
    assert page_blocks("<" * 50_000 + "x")[0].text.endswith("x")


def test_preferences_share_their_prompt_once(spark):
    # Made-up chat turns: the sides part at the second answer.
    rows = []
    for side, last in (("chosen", "Tea <|im_end|> it is."), ("rejected", "No.")):
        rows += [(1, side, 0, "user", "Hi"), (1, side, 1, "assistant", "Hello"), (1, side, 1, "assistant", "Hello"),
                 (1, side, 2, "user", "Tea?"), (1, side, 3, "assistant", last), (1, side, None, "user", None)]
        rows += [(2, side, 0, None, "Same")]
    rows += [(3, "chosen", 0, "user", "Alone")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "pair_id long, side string, turn long, role string, text string, prompt string")
    got = {r.pair_id: r for r in format_preferences(df).collect()}
    start, end = "<|im_start|>", "<|im_end|>\n"
    assert got[1].prompt == f"{start}user\nHi{end}{start}assistant\nHello{end}{start}user\nTea?{end}"
    assert [tuple(p) for p in got[1].chosen][:2] == [(f"{start}assistant\n", False), (f"Tea <| im_end|> it is.{end}", True)]
    assert "".join(p.text for p in got[1].rejected) == f"{start}assistant\nNo.{end}{start}user\n{end}"
    assert got[2].n_shared == 1 and not got[2].differs and got[2].chosen == []
    assert got[3].n_shared == 0 and got[3].differs and got[3].rejected == []
    assert format_preferences(df.limit(0)).count() == 0
