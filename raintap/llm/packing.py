"""Packing documents into training sequences by the sum-of-squares rule.

Full windows are cut from a document first. What is left goes into the fill level that
keeps the number of partly filled windows spread most evenly: the one that minimises the
sum of squares of the counts per level, which are kept in an array. Windows that are
still open at the end of a task are joined and cut anew, so that only sequences of
exactly ``size`` tokens, and a few whose length is a power of two, remain: no padding.

Each task packs the documents it reads; nothing is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raintap.llm.tokens import encoder, vocabulary_path
from raintap.llm.words import steps

SIZE = 4096

# Open windows a task holds (at most 16 KB each) before it joins and cuts them.
OPEN_WINDOWS = 2048

COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")

# A piece of a document: doc_id, start in the document, its ids as bytes, tokens of the document.
Piece = tuple[int | None, int, bytes, int]


class Packer:
    """Places documents one after the other; ``closed`` gathers rows of ``COLUMNS``."""

    def __init__(self, first_sequence: int = 0, size: int = SIZE):
        self.size, self.sequence = size, first_sequence
        self.counts = np.zeros(size + 1, np.int64)
        self.levels: list[list[list[Piece]]] = [[] for _ in range(size)]
        self.closed: list[tuple] = []

    def _close(self, pieces: list[Piece]) -> None:
        at = 0
        for doc_id, start, ids, total in pieces:
            self.closed.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), total, self.sequence, at))
            at += len(ids) // 4
        self.sequence += 1

    def level_for(self, length: int) -> int:
        """Fill level whose window takes ``length`` more tokens; 0 opens a new window. Ties: the fullest."""
        counts = self.counts
        room = counts[:self.size - length + 1]
        cost = np.where(room > 0, 1 - 2 * room, np.iinfo(np.int64).max // 2)
        cost[0] = 0
        cost[:-1] += 2 * counts[length:self.size] + 1
        return len(cost) - 1 - int(np.argmin(cost[::-1]))

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total = len(ids) // 4
        whole = total - total % self.size
        for start in range(0, whole, self.size):
            self._close([(doc_id, start, ids[4 * start:4 * (start + self.size)], total)])
        length = total - whole
        if not length:
            return
        level = self.level_for(length)
        window = self.levels[level].pop() if level else []
        self.counts[level] -= level > 0
        window.append((doc_id, whole, ids[4 * whole:], total))
        if level + length == self.size:
            self._close(window)
        else:
            self.levels[level + length].append(window)
            self.counts[level + length] += 1
            if self.counts.sum() > OPEN_WINDOWS:
                self.finish()

    def finish(self) -> None:
        """Join what the open windows hold and cut it to full sequences, the rest to powers of two."""
        pieces = [piece for level in reversed(self.levels) for window in level for piece in window]
        left = sum(len(p[2]) for p in pieces) // 4
        sizes = [self.size] * (left // self.size)
        sizes += [1 << k for k in reversed(range(self.size.bit_length())) if left % self.size >> k & 1]
        pieces.reverse()
        for size in sizes:
            window: list[Piece] = []
            while size:
                doc_id, start, ids, total = pieces.pop()
                take = min(size, len(ids) // 4)
                window.append((doc_id, start, ids[:4 * take], total))
                if 4 * take < len(ids):
                    pieces.append((doc_id, start + take, ids[4 * take:], total))
                size -= take
            self._close(window)
        self.levels = [[] for _ in range(self.size)]
        self.counts[:] = 0


def pack(docs: DataFrame, vocabulary: str, size: int = SIZE) -> DataFrame:
    """Pieces of every row of ``docs(doc_id, text)`` and their place in a sequence (``COLUMNS``).

    NULL, empty and blank texts hold only the closing id. Repeated rows are packed as often
    as they occur. Sequence ids are unique over all tasks. No rows give an empty table.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, packer = encoder(vocabulary), Packer(TaskContext.get().partitionId() << 40, size)

        def flush() -> pa.RecordBatch:
            rows, packer.closed = packer.closed, []
            return pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], COLUMNS)

        for batch in batches:
            for part in steps(batch, "text"):
                ids, bounds = encode(part.column("text"))
                data, at = ids.astype("<u4").tobytes(), (4 * bounds).tolist()
                for doc_id, a, b in zip(part.column("doc_id").to_pylist(), at[:-1], at[1:], strict=True):
                    packer.add(doc_id, data[a:b])
                if packer.closed:
                    yield flush()
        packer.finish()
        if packer.closed:
            yield flush()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ", ".join(f"{c} long" for c in COLUMNS))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of at most 4096 tokens."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary_path())


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` packed into sequences of at most 4096 tokens; NULL texts count as empty."""
    return pack(docs, vocabulary_path())
