"""Main text of web pages by a recurrent labeller of their blocks.

A page is cut into blocks of text at its block-level tags. Each block is a
vector: random index vectors of the elements around it (tag names, classes and
ids) and of its words, with its length and its share of links. A bidirectional
LSTM reads the whole sequence and labels every block as main text or not.

Pages teach it themselves: most mark their article, their menus and their
footers. In half of the training pages the marks of the article are hidden, so
that the model also learns to find it by what is around and in the blocks.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edlake.llm.samples import bounded_sample
from edlake.llm.tables import stored
from edlake.llm.words import sum_rows, word_slices

#: Pages that a model is fitted on at most, about, and their characters together:
#: where pages are long on average it takes fewer of them, whole and of any length.
MAX_PAGES, MAX_CHARS = 1200, 60_000_000
#: Blocks that training reads in one go; longer pages are cut into several windows.
WINDOW = 100
PATH, WORDS, EXTRA, HIDDEN = 40, 16, 4, 16
INPUT = PATH + WORDS + EXTRA
UPDATES, WINDOWS_A_STEP = 120, 64
_PAGES_AT_ONCE = 512

#: Elements whose content isn't markup and never text of the page. It ends with
#: the page if they are not closed, as does a tag.
_RAW = "script|style|noscript|template|title|textarea|iframe"
#: Elements with markup that is never text of the page: the next of their tags.
#: Where that isn't the closing one, only the tag itself is left out.
_WIDGETS = {tag: re.compile(rf"<(/?){tag}\b[^>]*>", re.I) for tag in ("select", "button", "svg", "object", "canvas")}
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*(?:>.*?(?:</\1\s*>|\Z)|\Z)|<[!?][^>]*(?:>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|</?[a-z][^<>]*>""", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold a page's main text, and names of those that never do.
_MAIN = frozenset(("article", "main"))
_ASIDE = frozenset("""nav footer aside form menu dialog sidebar side-bar ad ads advert advertisement adverts banner promo sponsored
    cookie cookies consent notice notices comment comments respond disqus breadcrumb breadcrumbs pagination share sharing social
    related recommended newsletter subscribe signup popup modal toolbar navigation navbar contentinfo complementary search""".split())


_RANDOM = np.random.default_rng(17)
_ELEMENTS = _RANDOM.choice(np.array([-1, 1], np.float32), (1 << 12, PATH))
_TERMS = _RANDOM.choice(np.array([-1, 1], np.float32), (1 << 12, WORDS))


@dataclass
class Block:
    text: str
    path: tuple[str, ...]
    linked: int


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, with white space made single blanks.
    Tags that are never closed, or closed twice, only shift the path."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    text: list[str] = []
    at = linked = links = 0

    def finish() -> None:
        nonlocal linked
        if text:
            joined = "".join(text)
            joined = " ".join((html.unescape(joined) if "&" in joined else joined).split())
            if joined:
                blocks.append(Block(joined, tuple(n for _, names in stack for n in names), linked))
            text.clear()
        linked = 0

    while found := _TOKEN.search(page, at):
        if found.start() > at:
            text.append(page[at:found.start()])
            if links:
                linked += found.start() - at
        at = found.end()
        tag = found[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _WIDGETS:
            opened = not found[2] and not found[4].endswith("/")
            end = _WIDGETS[tag].search(page, at) if opened else None
            if end and end[1]:
                at = end.end()
            continue
        if tag in _INLINE:
            if tag == "a":
                links = 0 if found[2] else 1
            elif tag == "br":
                text.append(" ")
            continue
        finish()
        links = 0
        if found[2]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
        elif tag not in _VOID and not found[4].endswith("/"):
            if tag in ("p", "li") and stack and stack[-1][0] == tag:
                stack.pop()
            names = [w.lower() for x in _NAMES.findall(found[4]) for w in x.strip("\"'").split()] if found[4] else []
            stack.append((tag, (tag, *("." + n for n in names))))
    text.append(page[at:])
    finish()
    return blocks


def block_vectors(pages: list[list[Block]], hidden: bool = False) -> np.ndarray:
    """A row for every block of all ``pages``; ``hidden``: without the marks of
    main text."""
    blocks = [b for page in pages for b in page]
    out = np.zeros((len(blocks), INPUT), np.float32)
    paths: dict[tuple[str, ...], np.ndarray] = {}
    for i, b in enumerate(blocks):
        if b.path not in paths:
            names = set(b.path) - (_MAIN if hidden else frozenset())
            paths[b.path] = _ELEMENTS[[crc32(n.encode("utf-8", "replace")) & 0xFFF for n in names]].sum(0)
        out[i, :PATH] = paths[b.path]
    at = 0
    for _, to, words in word_slices(pa.array([b.text for b in blocks], pa.large_string())):
        terms = _TERMS[(words.hashes & np.uint64(0xFFF)).astype(np.int64)]
        out[at:to, PATH:PATH + WORDS] = sum_rows(terms, words.bounds) / np.maximum(words.counts, 1)[:, None]
        at = to
    length = np.array([len(b.text) for b in blocks], np.float32)
    out[:, -EXTRA] = np.log1p(length) / 4
    out[:, 1 - EXTRA] = np.array([b.linked for b in blocks], np.float32) / (length + 1)
    ends = np.cumsum([len(page) for page in pages if page], dtype=np.int64)
    out[ends - 1, 2 - EXTRA] = 1
    out[np.append(0, ends)[:-1], 3 - EXTRA] = 1
    return out


def taught_labels(blocks: list[Block]) -> np.ndarray:
    """Main text by the page's own marks: what is in its article, or without
    one everything, but for elements that never hold main text."""
    marked = any(_MAIN & set(b.path) for b in blocks)
    return np.array([(not marked or bool(_MAIN & set(b.path))) and not any(n.lstrip(".") in _ASIDE for n in b.path) for b in blocks], np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Steps:
    """Sequences side by side, the longest first, so that a step takes the
    first ``active[t]`` of them. ``back``: from their ends to their starts."""

    def __init__(self, sizes: np.ndarray, back: bool):
        order = np.argsort(-sizes, kind="stable")
        starts, self.sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
        longest = int(sizes.max(initial=0))
        active = np.searchsorted(-self.sizes, -np.arange(longest), "left")
        self.at = [starts[:n] + (self.sizes[:n] - 1 - t if back else t) for t, n in enumerate(active)]


def _read(x: np.ndarray, steps: Steps, w: np.ndarray, u: np.ndarray, b: np.ndarray, keep: bool = False):
    """Hidden states of an LSTM over all sequences; ``keep``: what training needs."""
    given = x @ w + b
    out = np.zeros((len(x), HIDDEN), np.float32)
    h = c = np.zeros((len(steps.sizes), HIDDEN), np.float32)
    tape = []
    for at in steps.at:
        h, c = h[:len(at)], c[:len(at)]
        gates = given[at] + h @ u
        fio = _sigmoid(gates[:, :3 * HIDDEN])
        f, i, o = fio[:, :HIDDEN], fio[:, HIDDEN:2 * HIDDEN], fio[:, 2 * HIDDEN:]
        g = np.tanh(gates[:, 3 * HIDDEN:])
        new = f * c + i * g
        wide = np.tanh(new)
        if keep:
            tape.append((h, c, f, i, o, g, wide))
        h, c = o * wide, new
        out[at] = h
    return (out, tape) if keep else out


def _back(x: np.ndarray, steps: Steps, u: np.ndarray, tape: list, slope: np.ndarray) -> list[np.ndarray]:
    """Gradients of w, u and b, given those of the hidden states."""
    gates = np.zeros((len(x), 4 * HIDDEN), np.float32)
    du = np.zeros_like(u)
    dh = dc = np.zeros((0, HIDDEN), np.float32)
    for at, (h, c, f, i, o, g, wide) in zip(reversed(steps.at), reversed(tape), strict=True):
        more = np.zeros((len(at) - len(dh), HIDDEN), np.float32)
        dh, dc = np.vstack([dh, more]) + slope[at], np.vstack([dc, more])
        dc = dc + dh * o * (1 - wide**2)
        now = np.hstack([dc * c * f * (1 - f), dc * g * i * (1 - i), dh * wide * o * (1 - o), dc * i * (1 - g**2)])
        gates[at] = now
        du += h.T @ now
        dh, dc = now @ u.T, dc * f
    return [x.T @ gates, du, gates.sum(0)]


@dataclass
class BlockLabeller:
    """``layers``: w, u, b of the forward and of the backward reader, then the
    weights and the bias of the label."""

    layers: list[np.ndarray]

    def main(self, x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Which blocks are main text; ``sizes``: blocks of each page."""
        states = [_read(x, Steps(sizes, back), *self.layers[3 * back:3 * back + 3]) for back in (0, 1)]
        return np.hstack(states) @ self.layers[6] + self.layers[7] > 0


def _fit(windows: list[tuple[np.ndarray, np.ndarray, np.ndarray, int]]) -> BlockLabeller:
    """``windows``: vectors with and without the marks of main text, labels, and
    the number of blocks of the whole page."""
    rng = np.random.default_rng(13)
    layers = []
    for _ in range(2):
        layers += [rng.normal(0, INPUT**-0.5 / 2, (INPUT, 4 * HIDDEN)), rng.normal(0, HIDDEN**-0.5 / 2, (HIDDEN, 4 * HIDDEN)),
                   np.repeat([1.0, 0, 0, 0], HIDDEN)]
    layers = [v.astype(np.float32) for v in [*layers, rng.normal(0, 0.1, 2 * HIDDEN), np.zeros(1)]]
    first, second = [np.zeros_like(v) for v in layers], [np.zeros_like(v) for v in layers]
    t, share = 0, np.mean([len(w[2]) / w[3] for w in windows]) if windows else 1.0
    for _ in range(-(-UPDATES * WINDOWS_A_STEP // max(1, len(windows)))):
        order = rng.permutation(len(windows))
        for k in range(0, len(order), WINDOWS_A_STEP):
            chosen = [windows[i] for i in order[k:k + WINDOWS_A_STEP]]
            x = np.vstack([p[int(rng.random() < 0.5)] for p in chosen])
            y = np.concatenate([p[2] for p in chosen])
            sizes = np.array([len(p[2]) for p in chosen])
            steps = [Steps(sizes, back) for back in (0, 1)]
            read = [_read(x, steps[d], *layers[3 * d:3 * d + 3], keep=True) for d in (0, 1)]
            states = np.hstack([r[0] for r in read])
            # Pages weigh the same, however many blocks they have.
            error = (_sigmoid(states @ layers[6] + layers[7]) - y) / np.repeat([p[3] for p in chosen], sizes) / (len(sizes) * share)
            slope = np.outer(error, layers[6]).astype(np.float32)
            slopes = [s for d in (0, 1) for s in _back(x, steps[d], layers[3 * d + 1], read[d][1], slope[:, d * HIDDEN:(d + 1) * HIDDEN])]
            slopes += [states.T @ error, np.array([error.sum()])]
            t += 1
            for i, s in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * s
                second[i] = 0.99 * second[i] + 0.01 * s**2
                layers[i] = (layers[i] - 0.01 * (first[i] / (1 - 0.9**t)) / (np.sqrt(second[i] / (1 - 0.99**t)) + 1e-8)).astype(np.float32)
    return BlockLabeller(layers)


def _lessons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for page in batch.column(0).to_pylist():
            blocks = page_blocks(page)
            if not blocks:
                continue
            page_rows, n = (block_vectors([blocks]), block_vectors([blocks], hidden=True), taught_labels(blocks)), -(-len(blocks) // WINDOW)
            cuts = [len(blocks) * k // n for k in range(n + 1)]
            rows += [[*(v[a:b].tobytes() for v in page_rows), len(blocks)] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        yield pa.record_batch([*(pa.array([r[k] for r in rows], pa.binary()) for k in range(3)), pa.array([r[3] for r in rows], pa.int64())],
                              ["shown", "hidden", "labels", "blocks"])


def fit_block_labeller(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", max_pages: int = MAX_PAGES) -> BlockLabeller:
    """Fit on about ``max_pages`` whole pages, or MAX_CHARS if that is less."""
    rows = pages.where(F.length(html_col) > 0).select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
    length = rows.agg(F.avg(F.length("html"))).first()[0] or 1
    rows = stored(bounded_sample(rows, "id", min(max_pages, MAX_CHARS / length)).repartition(8, "id").sortWithinPartitions("id"), "pages")
    found = rows.select("html").mapInArrow(_lessons, "shown binary, hidden binary, labels binary, blocks long").collect()
    found = sorted(found, key=lambda r: (crc32(r[0]), r[0]))
    return _fit([(np.frombuffer(a, np.float32).reshape(-1, INPUT), np.frombuffer(b, np.float32).reshape(-1, INPUT), np.frombuffer(c, np.float32), n)
                 for a, b, c, n in found])


def main_texts(pages: DataFrame, model: BlockLabeller, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text`` and ``n_chars`` in place of ``html_col``: the
    blocks of main text in page order, a blank line between. Null and empty
    pages, and pages without main text, give an empty text."""
    shared = pages.sparkSession.sparkContext.broadcast(model)
    others = [c for c in pages.columns if c != html_col]
    rows = pages.select(*others, html_col)
    schema = rows.select(*others, F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _PAGES_AT_ONCE):
                part = batch.slice(at, _PAGES_AT_ONCE)
                found = [page_blocks(x or "") for x in part.column(len(others)).to_pylist()]
                sizes = np.array([len(b) for b in found])
                main = shared.value.main(block_vectors(found), sizes)
                ends = np.cumsum(sizes)
                texts = ["\n\n".join(b.text for b, keep in zip(blocks, main[end - len(blocks):end], strict=True) if keep)
                         for blocks, end in zip(found, ends, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                                 names=[*others, "text", "n_chars"])

    return rows.mapInArrow(extract, schema)
