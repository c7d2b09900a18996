"""Main text of web pages by a recurrent block labeller.

A page becomes its sequence of leaf blocks.  Each block is described by hashed
vectors of its tag path and words and a few proportions.  A bidirectional LSTM
reads the sequence in both directions, so every block is judged in the context
of the whole page.  The network is fitted once per process to page layouts that
``sample_page`` composes; no page of the corpus is labelled.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavern.llm.training import Adam, sigmoid

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([A-Za-z][A-Za-z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
                    re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*[\"']?([^\"'>]*)", re.IGNORECASE)
INLINE = {"a", "abbr", "b", "bdi", "cite", "code", "em", "font", "i", "kbd", "mark", "q", "s", "small", "span", "strong", "sub", "sup", "time", "u", "wbr", "img", "br"}
# Nothing stays open behind these.  A head has no text but its title, and its end tag may be missing.
VOID = {"hr", "input", "link", "meta", "source", "area", "base", "col", "embed", "track", "param", "head"}
CLOSED_BY_NEXT = {"p", "li", "tr", "td", "th", "dt", "dd", "option"}
PATH_SIZE, WORD_SIZE, HIDDEN = 96, 32, 20


def leaf_blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """(tag path, text, characters inside links) of every block with text, in page order."""
    blocks, path, parts, at, linked, in_link = [], [], [], 0, 0, False

    def close() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((tuple(path), text, linked))
        parts, linked = [], 0

    for m in MARKUP.finditer(page):
        if m.start() > at:
            parts.append(page[at:m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            in_link = not m[2] if tag == "a" else in_link
            if tag == "br":
                parts.append(" ")
            continue
        close()
        if tag in VOID:
            continue
        if m[2]:
            tops = [i for i, x in enumerate(path) if x.split(" ")[0] == tag]
            path = path[:tops[-1]] if tops else path
        else:
            if path and tag in CLOSED_BY_NEXT and path[-1].split(" ")[0] == tag:
                path = path[:-1]
            path = [*path, " ".join([tag, *NAMES.findall(m[4])]).lower()]
    parts.append(page[at:])
    close()
    return blocks


@lru_cache(maxsize=20_000)
def path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Hashed tags and class names; the nearest ones weigh most."""
    out = np.zeros(PATH_SIZE)
    for distance, step in enumerate(reversed(path)):
        for word in re.findall("[a-z0-9]+", step):
            out[zlib.crc32(word.encode()) % PATH_SIZE] += 1 / (1 + 0.3 * distance)
    return out


def page_vectors(blocks: list[tuple[tuple[str, ...], str, int]]) -> np.ndarray:
    rows = np.zeros((len(blocks), PATH_SIZE + WORD_SIZE + 4))
    for row, (path, text, linked) in zip(rows, blocks):
        row[:PATH_SIZE] = path_vector(path)
        words = text.lower().split()
        for word in words:
            row[PATH_SIZE + zlib.crc32(word.encode()) % WORD_SIZE] += 1 / len(words)
        row[-4:] = np.log1p(len(text)) / 5, min(linked / len(text), 1), min(text.count(".") / len(words or "x"), 1), 1
    return rows


class BlockLabeller:
    """Bidirectional LSTM with one logistic output per block."""

    def __init__(self, size: int = PATH_SIZE + WORD_SIZE + 4) -> None:
        rng = np.random.default_rng(5)
        self.weights = []
        for _ in range(2):
            self.weights += [rng.normal(0, 0.1, (size, 4 * HIDDEN)), rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)), np.zeros(4 * HIDDEN)]
        self.weights += [rng.normal(0, 0.2, 2 * HIDDEN), np.zeros(1)]

    def run(self, x: np.ndarray, mask: np.ndarray, w: np.ndarray, u: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states of one direction for pages x blocks x inputs; padding leaves the state as it is."""
        h, c, out, steps = np.zeros((len(x), HIDDEN)), np.zeros((len(x), HIDDEN)), np.zeros((*x.shape[:2], HIDDEN)), []
        inputs = x @ w + b
        for t in range(x.shape[1]):
            gates = inputs[:, t] + h @ u
            i, f, o = (sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN] + (k == 1)) for k in range(3))
            g, on = np.tanh(gates[:, 3 * HIDDEN:]), mask[:, t, None]
            new = f * c + i * g
            steps.append((h, c, i, f, o, g, np.tanh(new)))
            h, c = np.where(on, o * np.tanh(new), h), np.where(on, new, c)
            out[:, t] = h
        return out, steps

    def score(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        forward, _ = self.run(x, mask, *self.weights[:3])
        backward, _ = self.run(x[:, ::-1], mask[:, ::-1], *self.weights[3:6])
        return sigmoid(np.concatenate([forward, backward[:, ::-1]], 2) @ self.weights[6] + self.weights[7][0])

    def slopes(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean logistic loss, backwards through every step."""
        views = [(x, mask), (x[:, ::-1], mask[:, ::-1])]
        runs = [self.run(a, m, *self.weights[3 * k:3 * k + 3]) for k, (a, m) in enumerate(views)]
        both = np.concatenate([runs[0][0], runs[1][0][:, ::-1]], 2)
        miss = (sigmoid(both @ self.weights[6] + self.weights[7][0]) - y) * mask / mask.sum()
        out = []
        for k, (a, m) in enumerate(views):
            u = self.weights[3 * k + 1]
            up = miss[..., None] * self.weights[6][k * HIDDEN:(k + 1) * HIDDEN]
            up = up[:, ::-1] if k else up
            dh, dc = np.zeros((len(x), HIDDEN)), np.zeros((len(x), HIDDEN))
            gates, du = np.zeros((*x.shape[:2], 4 * HIDDEN)), np.zeros_like(u)
            for t in range(x.shape[1] - 1, -1, -1):
                h, c, i, f, o, g, bent = runs[k][1][t]
                on = m[:, t, None]
                total = dh + up[:, t]
                inner = np.where(on, dc + total * o * (1 - bent**2), 0)
                gates[:, t] = np.where(on, np.concatenate([inner * g * i * (1 - i), inner * c * f * (1 - f), total * bent * o * (1 - o), inner * i * (1 - g**2)], 1), 0)
                du += h.T @ gates[:, t]
                dh, dc = np.where(on, gates[:, t] @ u.T, total), np.where(on, inner * f, dc)
            out += [np.einsum("pti,ptg->ig", a, gates), du, gates.sum((0, 1))]
        return [*out, np.einsum("pt,pth->h", miss, both), np.array([miss.sum()])]


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x, mask = np.zeros((len(pages), longest, pages[0].shape[1])), np.zeros((len(pages), longest), bool)
    for i, page in enumerate(pages):
        x[i, :len(page)], mask[i, :len(page)] = page, True
    return x, mask


def sample_page(rng: np.random.Generator) -> tuple[str, list[bool]]:
    """A made-up page in one of many layouts, and which of its blocks are main text."""
    out, labels = [], []
    letters = np.array(list("aeiourstlnmdc"))

    def pick(*options: str) -> str:
        return options[rng.integers(len(options))]

    def say(most: int) -> str:
        words = ["".join(letters[rng.integers(0, 13, rng.integers(1, 9))]) for _ in range(rng.integers(1, most))]
        return " ".join(words).capitalize() + pick(".", ".", "", "!")

    def block(tag: str, main: bool, most: int) -> None:
        text = say(most)
        out.append(f"<{tag}>{f'<a href=#>{text}</a>' if tag == 'li' and not main else text}</{tag}>")
        labels.append(main)

    def part(opening: str, tag: str, low: int, high: int, most: int) -> None:
        out.append(f"<{opening}>")
        for _ in range(rng.integers(low, high)):
            block(tag, False, most)
        out.append(f"</{opening.split()[0]}>")

    before = ["header", "nav", 'div class="menu"', 'div class="ad"', 'div class="cookie notice"', 'div id="banner"', 'aside class="sidebar"', "form"]
    after = ["footer", 'div class="footer"', 'div class="comments"', 'section id="comments"', 'div class="related"', "aside", 'div class="ad"', 'form class="subscribe"', 'div class="share"']
    for opening in rng.permutation(before)[:rng.integers(0, 5)]:
        part(str(opening), pick("li", "p", "div", "label"), 1, 7, pick_length(rng))
    body = pick("article", "article", "main", 'div class="content"', 'div id="post"', 'div class="entry article body"')
    out.append(f"<{body}>")
    if rng.random() < 0.8:
        block("h1", True, 12)
    for _ in range(rng.integers(0 if labels and labels[-1] else 1, 9)):
        if rng.random() < 0.06:
            part(pick('div class="ad"', 'aside class="promo"', "form"), "p", 1, 3, 15)
        block(pick("p", "p", "p", "p", "h2", "li", "blockquote", "td", "pre"), True, pick_length(rng))
    out.append(f"</{body.split()[0]}>")
    for opening in rng.permutation(after)[:rng.integers(0, 5)]:
        part(str(opening), pick("li", "p", "div", "label"), 1, 6, pick_length(rng))
    return "<html><body>" + "".join(out) + "</body></html>", labels


def pick_length(rng: np.random.Generator) -> int:
    return int(rng.choice([4, 15, 60]))


@lru_cache(maxsize=1)
def trained_labeller(steps: int = 250, pages: int = 1500) -> BlockLabeller:
    rng = np.random.default_rng(17)
    samples = []
    for _ in range(pages):
        page, labels = sample_page(rng)
        samples.append((page_vectors(leaf_blocks(page)), np.array(labels, float)))
    model = BlockLabeller()
    adam = Adam([w.shape for w in model.weights], 0.01)
    for _ in range(steps):
        chosen = [samples[i] for i in rng.integers(0, pages, 48)]
        x, mask = padded([v for v, _ in chosen])
        y = np.zeros(mask.shape)
        y[mask] = np.concatenate([labels for _, labels in chosen])
        adam.step(model.weights, model.slopes(x, mask, y))
    return model


def main_texts(pages: list[str], model: BlockLabeller, batch_cells: int = 6000) -> list[str]:
    """Main text per page.  Pages of similar length are read together; a long one is read alone, whole."""
    split = [leaf_blocks(page) for page in pages]
    out = [""] * len(pages)
    order = sorted((i for i in range(len(pages)) if split[i]), key=lambda i: len(split[i]))
    while order:
        take = 1
        while take < len(order) and (take + 1) * len(split[order[take]]) <= batch_cells:
            take += 1
        chosen, order = order[:take], order[take:]
        x, mask = padded([page_vectors(split[i]) for i in chosen])
        for i, scores in zip(chosen, model.score(x, mask)):
            out[i] = "\n".join(text for (_, text, _), score in zip(split[i], scores) if score >= 0.5)
    return out


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """All columns of ``pages`` but ``html_col``, plus text and n_chars (code points).

    Blocks keep page order and are joined by one line end.  Null, empty and
    tag-only pages have an empty text.  Columns named like a result are replaced.
    """
    model = trained_labeller()
    kept = pages.drop("text", "n_chars") if html_col not in ("text", "n_chars") else pages
    names = [c for c in kept.columns if c != html_col]
    ordered = kept.select(*names, F.col(html_col).cast("string").alias("__html"))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                rows = batch.slice(first, 1000)
                texts = main_texts([p or "" for p in rows.column(len(names)).to_pylist()], model)
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], [*names, "text", "n_chars"])

    schema = ordered.drop("__html").withColumns({"text": F.lit(""), "n_chars": F.lit(0).cast("long")}).schema
    return ordered.mapInArrow(extracted, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"))
