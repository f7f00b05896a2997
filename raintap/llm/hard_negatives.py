"""Hard negatives: for anchors and their positives, the closest vectors of other labels.

Anchors meet all vectors in tiles whose scores are exact integer products. Each task keeps the few best
candidates per anchor in heaps; heaps of different tasks merge into one by the same rule. A first pass
finds the positives, a second the negatives within the window of scores that each positive opens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raintap.llm.strassen import multiply
from raintap.operators.storage import cut_lineage

# Anchors sent to every task at once, by the numbers in their vectors: 8 bytes each.
NUMBERS_PER_PASS = 4_000_000

# Anchors and candidates of a tile.
TILE = (512, 4096)

RESULT_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
HEAP_SCHEMA = "heap long, candidate_id long, score long"


def integer_vectors(rows: DataFrame, vector: str, scale: int, label: Column) -> DataFrame:
    """``(vec_id, label, vector)`` with every component ``x`` as the whole number ``floor(scale * x)``.

    Rows without an id, label or vector, and those with a component that is NULL or not finite, are left out.
    """
    x = F.col(vector)
    whole = F.transform(x, lambda v: F.floor(F.lit(scale) * v.cast("double")).cast("long"))
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(usable, F.lit(False)))
            .select(F.col("vec_id").cast("long").alias("vec_id"), label.cast("long").alias("label"), whole.alias("vector")))


class Heaps:
    """The ``k`` best candidates of each heap: higher scores first, then smaller ids; repeats count once."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.heap = self.id = self.score = np.zeros(0, np.int64)
        # The least score that could still enter a heap.
        self.floor = np.full(n, np.iinfo(np.int64).min)

    def push(self, heap: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        heap, ids, score = (np.concatenate(p) for p in ((self.heap, heap), (self.id, ids), (self.score, score)))
        order = np.lexsort((ids, ~score, heap))
        heap, ids, score = heap[order], ids[order], score[order]
        new = np.ones(len(heap), bool)
        new[1:] = (np.diff(heap) != 0) | (np.diff(ids) != 0) | (np.diff(score) != 0)
        heap, ids, score = heap[new], ids[new], score[new]
        place = np.arange(len(heap)) - np.searchsorted(heap, heap)
        best = place < self.k
        self.heap, self.id, self.score = heap[best], ids[best], score[best]
        full = place == self.k - 1
        self.floor[heap[full]] = score[full]


def _matrix(vectors: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``width`` numbers each, and which vectors have that many."""
    fits = np.diff(vectors.offsets.to_numpy()) == width
    values = vectors.filter(pa.array(fits)).flatten().to_numpy()
    return values.reshape(-1, width), fits


def _search(rows: DataFrame, vectors: np.ndarray, k: int, n_heaps: int,
            hits: Callable[[np.ndarray, slice, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]],
            ) -> DataFrame:
    """The ``k`` best of ``rows`` for every heap, over all tasks.

    ``hits`` gets a tile of scores, its anchors, the ids and labels of its candidates and the floor of
    every heap; it yields heaps and places of the candidates that may enter.
    """
    width = vectors.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = Heaps(n_heaps, k)
        for batch in batches:
            for start in range(0, batch.num_rows, TILE[1]):
                part = batch.slice(start, TILE[1])
                candidates, fits = _matrix(part.column("vector"), width)
                ids, labels = (part.column(c).to_numpy()[fits] for c in ("vec_id", "label"))
                for first in range(0, len(vectors) if len(ids) else 0, TILE[0]):
                    anchors = slice(first, min(first + TILE[0], len(vectors)))
                    scores = multiply(vectors[anchors], candidates.T)
                    for heap, row, column in hits(scores, anchors, ids, labels, heaps.floor):
                        heaps.push(heap, ids[column], scores[row, column])
        yield pa.record_batch([pa.array(heaps.heap), pa.array(heaps.id), pa.array(heaps.score)],
                              ["heap", "candidate_id", "score"])

    found = rows.mapInArrow(run, HEAP_SCHEMA).distinct()
    rank = F.row_number().over(Window.partitionBy("heap").orderBy(F.desc("score"), "candidate_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _one_pass(rows: DataFrame, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, k: int,
              window: tuple[int, int]) -> DataFrame:
    """Negatives of a bounded number of anchors."""

    def positive_hits(scores, anchors, candidate_ids, candidate_labels, floor):
        hit = ((labels[anchors, None] == candidate_labels) & (ids[anchors, None] != candidate_ids)
               & (scores >= floor[anchors, None]))
        row, column = np.nonzero(hit)
        yield row + anchors.start, row, column

    positives = cut_lineage(_search(rows, vectors, k, len(ids), positive_hits))
    # At most k rows per anchor. The window of a negative score is empty, so that -1 stands for none.
    top = np.full((len(ids), k), -1, np.int64)
    found = positives.select("heap", "rank", "score").toPandas()
    top[found["heap"], found["rank"] - 1] = found["score"]
    low, high = window

    def negative_hits(scores, anchors, candidate_ids, candidate_labels, floor):
        other, scaled = labels[anchors, None] != candidate_labels, high * scores
        for i in range(k):
            limit = top[anchors, i]
            heap = np.arange(anchors.start, anchors.stop) * k + i
            least = np.maximum(low * limit, high * floor[heap].clip(0))
            row, column = np.nonzero(other & (scaled <= high * limit[:, None]) & (scaled >= least[:, None]))
            yield heap[row], row, column

    negatives = _search(rows, vectors, k, len(ids) * k, negative_hits)
    anchor = F.floor(F.col("heap") / k)
    negatives = negatives.select(anchor.alias("anchor"), (F.col("heap") % k + 1).cast("int").alias("positive"), "rank",
                                 F.col("candidate_id").alias("negative_id"), F.col("score").alias("negative_score"))
    positives = positives.select(F.col("heap").alias("anchor"), F.col("rank").alias("positive"),
                                 F.col("candidate_id").alias("positive_id"), F.col("score").alias("positive_score"))
    names = rows.sparkSession.createDataFrame(list(enumerate(ids.tolist())), "anchor long, anchor_id long")
    return negatives.join(positives, ["anchor", "positive"]).join(F.broadcast(names), "anchor").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def hard_negatives(rows: DataFrame, anchors: Column, k: int = 5, window: tuple[int, int] = (80, 100),
                   numbers_per_pass: int = NUMBERS_PER_PASS) -> DataFrame:
    """For each anchor and each of its ``k`` best positives, the ``k`` best negatives within the window.

    ``rows`` come from :func:`integer_vectors`; ``anchors`` tells which of them are anchors. Positives are
    other rows of the same label, negatives rows of other labels whose score lies between ``window[0]``
    and ``window[1]`` hundredths of the positive's. Exact repeats of a row count once, and vectors of
    another length than the anchor's are not compared with it. If an id has several vectors, its anchor
    is the least of them.

    Anchors are taken in passes of bounded size, so that what is sent to the tasks stays small.
    """
    rows = cut_lineage(rows)
    anchors = cut_lineage(rows.where(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
                          .select("vec_id", "row.*", F.size("row.vector").alias("width")).where("width > 0"))
    out = rows.sparkSession.createDataFrame([], RESULT_SCHEMA)
    for (width,) in sorted(anchors.select("width").distinct().collect()):
        left = anchors.where(F.col("width") == width)
        size = max(1, numbers_per_pass // width)
        while True:
            page = left.orderBy("vec_id").limit(size).toArrow()
            if not page.num_rows:
                break
            ids, labels = (page.column(c).to_numpy() for c in ("vec_id", "label"))
            vectors, _ = _matrix(page.column("vector").combine_chunks(), width)
            out = out.unionByName(cut_lineage(_one_pass(rows, ids, labels, vectors, k, window)))
            left = left.where(F.col("vec_id") > int(ids[-1]))
    return out
