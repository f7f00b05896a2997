"""Documents that contain benchmark items, also cut up and put in another order.

Greedy string tiling: runs of five words that a document shares with an item are found by
their rolling (Karp-Rabin) hashes and joined into common stretches; the longest stretch is
marked, then the longest among what is still unmarked, and so on. An item counts as
contained if the marked tiles cover at least 80 % of its words.

The benchmark goes to the tasks in blocks of bounded size, each of which is held against
all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raintap.llm.words import Texts, owners, range_hashes, steps

TILE_WORDS = 5
COVERAGE = 0.8

# Bytes of benchmark text held in a task at once.
BLOCK_BYTES = 8_000_000

FILTER_BITS = 24

FOUND = "doc_id long, item_id long, coverage double, tiles array<struct<start: int, item_start: int, words: int>>"


def runs_of_words(hashes: np.ndarray, firsts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(at, hash)`` of each run of ``length`` words within one text."""
    owner = owners(firsts)
    at = np.flatnonzero(owner[length - 1:] == owner[:len(owner) - length + 1]) if len(owner) >= length \
        else np.zeros(0, np.int64)
    return at, range_hashes(hashes, at, at + length)


def tile(doc_at: np.ndarray, item_at: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(start, item_start, words)`` from shared runs of ``length`` words at these positions."""
    order = np.lexsort((doc_at, doc_at - item_at))
    doc_at, item_at = doc_at[order], item_at[order]
    new = np.ones(len(order), bool)
    new[1:] = (doc_at[1:] != doc_at[:-1] + 1) | (item_at[1:] != item_at[:-1] + 1)
    new = np.flatnonzero(new)
    sizes = np.diff(np.r_[new, len(order)]) + length - 1
    heap = [(-int(n), int(d), int(i)) for n, d, i in zip(sizes, doc_at[new], item_at[new], strict=True)]
    heapify(heap)
    in_doc: set[int] = set()
    in_item: set[int] = set()
    tiles = []
    while heap:
        size, d, i = heappop(heap)
        free = [d + k not in in_doc and i + k not in in_item for k in range(-size)]
        if all(free):
            tiles.append((d, i, -size))
            in_doc.update(range(d, d - size))
            in_item.update(range(i, i - size))
            continue
        start = None
        for k, ok in enumerate([*free, False]):  # what is left of it may still make a tile
            if ok and start is None:
                start = k
            elif not ok and start is not None:
                if k - start >= length:
                    heappush(heap, (start - k, d + start, i + start))
                start = None
    return tiles


class Benchmark:
    """A block of items, searchable by the hashes of their runs of ``length`` words."""

    def __init__(self, item_ids: list[int], texts: list[str], length: int = TILE_WORDS, coverage: float = COVERAGE):
        self.length, self.coverage = length, coverage
        words = Texts(pa.array(texts, pa.large_string()), lower=True)
        starts, ends, firsts = words.words()
        at, runs = runs_of_words(words.hashes(starts, ends), firsts, length)
        owner = owners(firsts)[at]
        order = np.argsort(runs, kind="stable")
        self.runs, self.item, self.at = runs[order], owner[order], (at - firsts[owner])[order]
        self.size, self.ids = np.diff(firsts), np.array(item_ids, np.int64)
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[(self.runs >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True

    def find(self, column: pa.Array) -> list[tuple[int, int, float, list[tuple[int, int, int]]]]:
        """``(text, item_id, coverage, tiles)`` of each item that a text contains."""
        texts = Texts(column, lower=True)
        starts, ends, firsts = texts.words()
        at, runs = runs_of_words(texts.hashes(starts, ends), firsts, self.length)
        may = self.seen[(runs >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
        at, runs = at[may], runs[may]
        low, high = np.searchsorted(self.runs, runs), np.searchsorted(self.runs, runs, side="right")
        many = high - low
        seed = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        at = np.repeat(at, many)
        text = np.searchsorted(firsts, at, side="right") - 1
        if not len(text):
            return []
        item, item_at, doc_at = self.item[seed], self.at[seed], at - firsts[text]
        order = np.lexsort((item, text))
        text, item, item_at, doc_at = text[order], item[order], item_at[order], doc_at[order]
        cuts = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (item[1:] != item[:-1])])
        found = []
        for a, b in zip(cuts, np.r_[cuts[1:], len(text)], strict=True):
            need = self.coverage * self.size[item[a]]
            if len(np.unique(item_at[a:b, None] + np.arange(self.length))) < need:
                continue
            tiles = tile(doc_at[a:b], item_at[a:b], self.length)
            covered = sum(t[2] for t in tiles)
            if covered >= need:
                found.append((int(text[a]), int(self.ids[item[a]]), covered / int(self.size[item[a]]), sorted(tiles)))
        return found


def benchmark_blocks(benchmark: DataFrame, size: int = BLOCK_BYTES) -> Iterator[Benchmark]:
    """The items of ``benchmark(item_id, text)`` in blocks of about ``size`` bytes; NULL ids and texts are left out."""
    ids, texts, held = [], [], 0
    rows = benchmark.select(F.col("item_id").cast("long"), "text").dropna().distinct()
    for row in rows.toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        held += len(row["text"].encode())
        if held >= size:
            yield Benchmark(ids, texts)
            ids, texts, held = [], [], 0
    if ids:
        yield Benchmark(ids, texts)


def contained_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, coverage, tiles)`` of each benchmark item that a row of ``docs`` contains.

    Words are compared without regard to the case of A-Z. ``tiles`` are in word numbers of the
    document and the item. NULL and short texts contain nothing, items under five words are
    never found, and repeated rows are reported as often as they occur.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], FOUND)
    for block in benchmark_blocks(benchmark):
        shared = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in steps(batch, "text"):
                    rows = shared.value.find(part.column("text"))
                    if rows:
                        text, item, coverage, tiles = zip(*rows, strict=True)
                        yield pa.record_batch([
                            part.column("doc_id").take(pa.array(text)), pa.array(item, pa.int64()), pa.array(coverage),
                            pa.array([[dict(zip(("start", "item_start", "words"), t, strict=True)) for t in ts]
                                      for ts in tiles], pa.list_(pa.struct([("start", pa.int32()),
                                                                            ("item_start", pa.int32()),
                                                                            ("words", pa.int32())])))],
                            ["doc_id", "item_id", "coverage", "tiles"])

        found = found.unionByName(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, FOUND))
    return found


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every row of ``documents`` that contains an item of ``benchmark``."""
    return contained_items(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                           spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without the rows that contain a benchmark item; NULL texts contain none."""
    for block in benchmark_blocks(spark.read.parquet(f"{sf_dir}/benchmark.parquet")):
        shared = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in steps(batch, "text"):
                    clean = np.ones(part.num_rows, bool)
                    clean[[row[0] for row in shared.value.find(part.column("text"))]] = False
                    yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
