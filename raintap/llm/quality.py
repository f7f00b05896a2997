"""Document quality: fixed rules, then an isolation forest over rule statistics.

Each whole text is reduced to a few statistics (repetition, symbols, capitals, word
lengths, ...). The fixed rules reject short and repetitive texts. For the rest, trees
that split the statistics at random measure how soon a document stands alone: the
shorter its mean path, the odder it is. They split how far a statistic lies outside the
range usual for good labelled rows, so ordinary variety counts for nothing. The score
above which a document goes is the one that best parts good from bad labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raintap.llm.words import SPACE, Texts, owners, range_hashes, steps

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Labelled rows the forest is fitted and calibrated on: those with the lowest hash of their doc_id.
LABELLED_ROWS = 10_000
TREES = 100
TREE_ROWS = 256

# Share of good labelled rows on either side of a statistic's usual range, the least width of
# that range, and how many caught bad rows outweigh a lost good one (as shares of their kind).
TAIL = 0.002
LEAST_WIDTH = 0.05
GOOD_WEIGHT = 10

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_LETTER = _UPPER | ((np.arange(256) >= 97) & (np.arange(256) <= 122)) | (np.arange(256) >= 0xC0)
_DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)
_MARK = (np.arange(256) > 32) & (np.arange(256) < 127) & ~_LETTER & ~_DIGIT
_START = (np.arange(256) & 0xC0) != 0x80

BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(found before, found twice or more)`` of each item among the items of its owner."""
    order = np.lexsort((hashes, owner))
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = (hashes[order[1:]] == hashes[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    before, many = np.zeros(len(order), bool), np.zeros(len(order), bool)
    before[order] = same[:-1]
    many[order] = same[:-1] | same[1:]
    return before, many


def statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """The ``BASE`` counts of each text, and ``features`` (one row of ratios a text) for the forest."""
    texts = Texts(column)
    data, n = texts.data, texts.n

    def per_text(flags: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][cuts])

    starts, ends, firsts = texts.words()
    words = np.diff(firsts)
    hashes, owner = texts.hashes(starts, ends), owners(firsts)
    chars = per_text(_START[data] & ~SPACE[data], texts.bounds)
    symbols = per_text(_SYMBOL[data], texts.bounds)

    breaks = np.unique(np.r_[texts.bounds, np.flatnonzero(data == 10) + 1])
    line_start, line_end = breaks[:-1], breaks[1:].copy()
    line_end -= (data[line_end - 1] == 10) if len(line_end) else 0
    worded = np.searchsorted(starts, line_start) < np.searchsorted(starts, line_end)
    line_start, line_end = line_start[worded], line_end[worded]
    line_owner = np.searchsorted(texts.bounds, line_start, side="right") - 1
    line_before, _ = _repeats(line_owner, texts.hashes(line_start, line_end))
    dup_lines = np.bincount(line_owner[line_before], minlength=n)

    covered = np.zeros(len(hashes), bool)
    if len(hashes) >= 3:
        inside = np.flatnonzero(owner[2:] == owner[:-2])
        _, many = _repeats(owner[inside], range_hashes(hashes, inside, inside + 3))
        for k in range(3):
            covered[inside[many] + k] = True
    repeat = per_text(covered, firsts)

    some, letters = np.maximum(words, 1), np.maximum(per_text(_LETTER[data], texts.bounds), 1)
    size = np.maximum(chars, 1)
    features = np.column_stack([
        symbols / some, repeat / some, per_text(_UPPER[data], texts.bounds) / letters,
        per_text(_MARK[data], texts.bounds) / size, per_text(_DIGIT[data], texts.bounds) / size,
        np.minimum(chars / some, 40), dup_lines / np.maximum(np.bincount(line_owner, minlength=n), 1),
        per_text(data == ord("|"), texts.bounds) / some, per_text(data == ord("!"), texts.bounds) / some])
    return {"n_words": words, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": dup_lines,
            "n_repeat_words": repeat, "features": features}


def base_failed(stats: dict[str, np.ndarray]) -> np.ndarray:
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"])


@dataclass
class IsolationForest:
    """Random split trees as arrays; node i has children 2i+1 and 2i+2."""

    feature: np.ndarray
    value: np.ndarray
    extra: np.ndarray
    rows: int

    @staticmethod
    def _expected(n: np.ndarray) -> np.ndarray:
        """Mean path length of a random search tree with n rows."""
        n = np.asarray(n, float)
        safe = np.maximum(n, 2)
        return np.where(n > 1, 2 * (np.log(safe - 1) + np.euler_gamma) - 2 * (safe - 1) / safe, 0.0)

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 7) -> IsolationForest:
        rng = np.random.default_rng(seed)
        size = min(tree_rows, len(rows))
        depth = max(1, int(np.ceil(np.log2(max(size, 2)))))
        shape = (trees, 2 ** (depth + 1) - 1)
        feature, value, extra = np.full(shape, -1), np.zeros(shape), np.zeros(shape)
        for t in range(trees):
            todo = [(0, 0, rows[rng.choice(len(rows), size, replace=False)])]
            while todo:
                node, level, part = todo.pop()
                low, high = part.min(0), part.max(0)
                can = np.flatnonzero(high > low)
                if level == depth or len(part) < 2 or not len(can):
                    extra[t, node] = level + cls._expected(len(part))
                    continue
                f = rng.choice(can)
                feature[t, node], value[t, node] = f, rng.uniform(low[f], high[f])
                left = part[:, f] <= value[t, node]
                for child, side in ((2 * node + 1, left), (2 * node + 2, ~left)):
                    if side.any():
                        todo.append((child, level + 1, part[side]))
                    else:
                        extra[t, child] = level + 1
        return cls(feature, value, extra, size)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row between 0 and 1: 2 to the power of minus its mean path over the expected one."""
        total, at = np.zeros(len(rows)), np.arange(len(rows))
        for feature, value, extra in zip(self.feature, self.value, self.extra, strict=True):
            node = np.zeros(len(rows), np.int64)
            while (inner := feature[node] >= 0).any():
                right = rows[at, np.maximum(feature[node], 0)] > value[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += extra[node]
        return 2.0 ** -(total / len(self.feature) / max(float(self._expected(self.rows)), 1e-9))


@dataclass
class QualityModel:
    forest: IsolationForest | None
    threshold: float = 2.0
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    def excess(self, features: np.ndarray) -> np.ndarray:
        """How far each statistic lies outside its usual range, in widths of that range (logarithmic)."""
        outside = np.maximum(0, np.maximum(self.low - features, features - self.high))
        return np.log1p(outside / np.maximum(self.high - self.low, LEAST_WIDTH))

    def judge(self, stats: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """``(anomaly, kept)`` of each text."""
        score = (self.forest.score(self.excess(stats["features"])) if self.forest
                 else np.zeros(len(stats["n_words"])))
        return score, ~base_failed(stats) & (score <= self.threshold)


def fit_model(features: np.ndarray, good: np.ndarray) -> QualityModel:
    """Forest over labelled rows, and the threshold that best parts the good from the bad.

    Without rows of both kinds there is nothing to calibrate on and no document is an anomaly.
    """
    if not good.any() or good.all():
        return QualityModel(None)
    low, high = np.quantile(features[good], [TAIL, 1 - TAIL], axis=0)
    model = QualityModel(None, 2.0, low, high)
    excess = model.excess(features)
    model.forest = IsolationForest.fit(excess)
    score = model.forest.score(excess)
    levels = np.unique(score)
    caught = 1 - np.searchsorted(np.sort(score[~good]), levels, side="right") / (~good).sum()
    lost = 1 - np.searchsorted(np.sort(score[good]), levels, side="right") / good.sum()
    best = int(np.argmax(caught - GOOD_WEIGHT * lost))
    model.threshold = float(levels[best:best + 2].mean())
    return model


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> QualityModel:
    """Fit on up to ``rows`` labelled documents; NULL labels and ids without a document are left out."""
    labelled = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    # At most ``rows`` rows by construction, so they may be broadcast.
    chosen = (labelled.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "text"):
                stats = statistics(part.column("text"))
                yield pa.record_batch([pa.array(list(stats["features"]), pa.list_(pa.float64())), part.column("good"),
                                       pa.array(base_failed(stats))], ["features", "good", "failed"])

    found = (docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
             .select("text", F.col("good").cast("long").alias("good"))
             .mapInArrow(run, "features array<double>, good long, failed boolean").where("not failed").toPandas())
    if found.empty:
        return QualityModel(None)
    return fit_model(np.array(found["features"].tolist()), found["good"].to_numpy() > 0)


def quality_table(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, <base counts>, base_failed, anomaly, kept)`` of every row of ``docs(doc_id, text)``.

    NULL, empty and blank texts have no words and fail the base rules.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "text"):
                stats = statistics(part.column("text"))
                anomaly, kept = model.judge(stats)
                yield pa.record_batch(
                    [part.column("doc_id"), *(pa.array(stats[c], pa.int64()) for c in BASE),
                     pa.array(base_failed(stats)), pa.array(anomaly), pa.array(kept)],
                    ["doc_id", *BASE, "base_failed", "anomaly", "kept"])

    columns = ", ".join(f"{c} long" for c in ("doc_id", *BASE))
    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, f"{columns}, base_failed boolean, anomaly double, kept boolean"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics and verdict of the whole ``documents`` table, calibrated on ``labels``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return quality_table(docs, train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The rows of ``docs`` that pass the rules and the forest, with all their columns; NULL texts fail."""
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "text"):
                yield part.filter(pa.array(model.judge(statistics(part.column("text")))[1]))

    return docs.mapInArrow(run, docs.schema)
