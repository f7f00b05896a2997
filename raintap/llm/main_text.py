"""Main text of web pages by a recurrent labeller of text blocks.

A page is cut into text blocks (see ``html_blocks``). Each block becomes a vector from the
hashed elements around it, its hashed words, and its length and links. A bidirectional LSTM
reads the page's blocks in order, so each is judged by all that stands before and after it.
The network is written in numpy and trained on made-up layouts filled with the words of a
bounded sample of the pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raintap.llm.html_blocks import PATH_BUCKETS, Block, blocks
from raintap.llm.layouts import page as layout
from raintap.llm.sampling import sampled_rows
from raintap.llm.words import Texts, steps

WORD_BUCKETS = 1024
PATH_WIDTH, WORD_WIDTH, HIDDEN = 16, 4, 16
SAMPLE_PAGES = 200
STEPS, BATCH, RATE = 250, 16, 0.015

# Blocks padded together when pages are read.
READ_BLOCKS = 8192


class Page:
    """Vectors of one page's blocks in raw form: hashed path, hashed words, and three numbers."""

    def __init__(self, found: list[Block]):
        self.path = np.array([h for b in found for h in b.path], np.int64)
        self.paths = np.cumsum([0, *(len(b.path) for b in found)])
        texts = Texts(pa.array([b.text for b in found], pa.large_string()), lower=True)
        starts, ends, self.words = texts.words()
        self.word = (texts.hashes(starts, ends) % np.uint64(WORD_BUCKETS)).astype(np.int64)
        size = np.array([len(b.text) for b in found], np.float64)
        self.numbers = np.column_stack([np.log1p(size) / 5, [b.linked for b in found], np.ones(len(found))])

    def __len__(self) -> int:
        return len(self.numbers)


def _sums(table: np.ndarray, items: np.ndarray, cuts: np.ndarray, mean: bool) -> np.ndarray:
    total = np.zeros((len(items) + 1, table.shape[1]))
    np.cumsum(table[items], axis=0, out=total[1:])
    out = total[cuts[1:]] - total[cuts[:-1]]
    return out / np.maximum(np.diff(cuts), 1)[:, None] if mean else out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class BlockLabeller:
    """Bidirectional LSTM over block vectors; ``label`` gives the chance that a block is main text."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        width = PATH_WIDTH + WORD_WIDTH + 3
        self.w = {"path": rng.normal(size=(PATH_BUCKETS, PATH_WIDTH)) * 0.1,
                  "word": rng.normal(size=(WORD_BUCKETS, WORD_WIDTH)) * 0.1,
                  "out": np.zeros((2 * HIDDEN + width, 1))}
        for side in "fb":
            self.w[side] = rng.normal(size=(width + HIDDEN, 4 * HIDDEN)) * 0.2

    def _vectors(self, pages: list[Page]) -> tuple[np.ndarray, np.ndarray]:
        longest = max(map(len, pages))
        x, there = np.zeros((longest, len(pages), self.w["f"].shape[0] - HIDDEN)), np.zeros((longest, len(pages)), bool)
        for i, p in enumerate(pages):
            x[:len(p), i] = np.hstack([_sums(self.w["path"], p.path, p.paths, False),
                                       _sums(self.w["word"], p.word, p.words, True), p.numbers])
            there[:len(p), i] = True
        return x, there

    def _run(self, side: str, x: np.ndarray, there: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states of one direction; steps past a page's end leave its state as it is."""
        w = self.w[side]
        h, c = np.zeros((x.shape[1], HIDDEN)), np.zeros((x.shape[1], HIDDEN))
        out = np.zeros((*there.shape, HIDDEN))
        fed = x @ w[:x.shape[2]]
        for t in (range(len(x)) if side == "f" else reversed(range(len(x)))):
            gate = fed[t] + h @ w[x.shape[2]:]
            i, f, o = (_sigmoid(gate[:, k * HIDDEN:(k + 1) * HIDDEN] + (k == 1)) for k in range(3))
            g = np.tanh(gate[:, 3 * HIDDEN:])
            on = there[t][:, None]
            if keep is not None:
                keep.append((t, h, c, i, f, o, g, on))
            c = np.where(on, f * c + i * g, c)
            h = np.where(on, o * np.tanh(c), h)
            out[t] = h
        return out

    def label(self, pages: list[Page]) -> list[np.ndarray]:
        x, there = self._vectors(pages)
        both = np.concatenate([self._run("f", x, there), self._run("b", x, there), x], -1)
        chance = _sigmoid(both @ self.w["out"])[..., 0]
        return [chance[:len(p), i] for i, p in enumerate(pages)]

    def _gradients(self, pages: list[Page], labels: list[np.ndarray]) -> dict[str, np.ndarray]:
        x, there = self._vectors(pages)
        kept: dict[str, list] = {"f": [], "b": []}
        both = np.concatenate([*(self._run(s, x, there, kept[s]) for s in "fb"), x], -1)
        goal = np.zeros(there.shape)
        for i, y in enumerate(labels):
            goal[:len(y), i] = y
        d = ((_sigmoid(both @ self.w["out"])[..., 0] - goal) * there / there.sum())[..., None]
        grad = {k: np.zeros_like(v) for k, v in self.w.items()}
        grad["out"] = np.tensordot(both, d, ((0, 1), (0, 1)))
        back = d @ self.w["out"].T
        dx, n = back[..., 2 * HIDDEN:].copy(), x.shape[2]
        for k, side in enumerate("fb"):
            dh = dc = np.zeros((x.shape[1], HIDDEN))
            for t, h, c, i, f, o, g, on in reversed(kept[side]):
                dh = dh + back[t, :, k * HIDDEN:(k + 1) * HIDDEN]
                now = np.tanh(f * c + i * g)
                dcell = dc + dh * o * (1 - now ** 2)
                gate = np.hstack([dcell * g * i * (1 - i), dcell * c * f * (1 - f), dh * now * o * (1 - o),
                                  dcell * i * (1 - g ** 2)]) * on
                grad[side][:n] += x[t].T @ gate
                grad[side][n:] += h.T @ gate
                dx[t] += gate @ self.w[side][:n].T
                dh = np.where(on, gate @ self.w[side][n:].T, dh)
                dc = np.where(on, dcell * f, dc)
        for i, p in enumerate(pages):
            np.add.at(grad["path"], p.path, np.repeat(dx[:len(p), i, :PATH_WIDTH], np.diff(p.paths), axis=0))
            each = dx[:len(p), i, PATH_WIDTH:PATH_WIDTH + WORD_WIDTH] / np.maximum(np.diff(p.words), 1)[:, None]
            np.add.at(grad["word"], p.word, np.repeat(each, np.diff(p.words), axis=0))
        return grad

    def fit(self, words: list[str], steps_: int = STEPS, seed: int = 9) -> BlockLabeller:
        """Train by Adam on layouts made up from ``words``."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.w.items()}
        square = {k: np.zeros_like(v) for k, v in self.w.items()}
        for step in range(1, steps_ + 1):
            made = [layout(rng, words) for _ in range(BATCH)]
            pages = [Page(blocks(text)) for text, _ in made]
            for k, g in self._gradients(pages, [np.array(y) for _, y in made]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.w[k] -= (RATE * (1 - step / (steps_ + 1)) * (mean[k] / (1 - 0.9 ** step))
                              / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8))
        return self


def train_labeller(pages: DataFrame, sample: int = SAMPLE_PAGES) -> BlockLabeller:
    """A labeller trained on layouts with the words of at most ``sample`` of ``pages(page_id, html)``."""
    rows = sampled_rows(pages.where("html is not null"), "page_id", sample).select("html").collect()
    words = [w for r in rows for b in blocks(r["html"]) for w in b.text.replace("<", "").replace("&", "").split()]
    return BlockLabeller().fit(words or ["word"])


def main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """``(page_id, url, text, n_chars)`` of every row of ``pages(page_id, url, html)``.

    ``text`` joins the main blocks in page order by one space; it is empty for NULL, empty and
    textless pages. Repeated rows stay repeated.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    def texts(column: list[str | None]) -> list[str]:
        found = [blocks(page) for page in column]
        out, order = [""] * len(found), sorted((i for i, f in enumerate(found) if f), key=lambda i: len(found[i]))
        while order:
            # Pages of like length are padded together; the last of a group is its longest.
            take = 1
            while take < len(order) and (take + 1) * len(found[order[take]]) <= READ_BLOCKS:
                take += 1
            group, order = order[:take], order[take:]
            for i, chance in zip(group, shared.value.label([Page(found[i]) for i in group]), strict=True):
                out[i] = " ".join(b.text for b, c in zip(found[i], chance, strict=True) if c > 0.5)
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "html"):
                out = texts(part.column("html").to_pylist())
                yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(out, pa.string()),
                                       pa.array(list(map(len, out)), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
            .mapInArrow(run, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return main_text(pages, train_labeller(pages))
