"""Token ids of a corpus in compressed, searchable files.

Documents are put in ascending doc_id order and cut into shards. Each shard is one file:
a wavelet matrix of its token ids (see ``wavelet``) with the doc_id and the length of
each document. A shard answers token access, counts and occurrences by itself;
``read_documents`` unpacks all of them again.

Files are written under a final name only when complete, and a repeated task writes
the same bytes, so lost executors leave nothing half visible.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raintap.llm.tokens import encoder, vocabulary_path
from raintap.llm.wavelet import WaveletMatrix
from raintap.llm.words import steps
from raintap.operators.storage import new_table_path, store_and_reload

SHARD_TOKENS = 2_000_000


def _store(uri: str, data: bytes) -> None:
    store, path = fs.FileSystem.from_uri(uri)
    part = f"{path}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(part) as out:
        out.write(data)
    store.move(part, path)


def load_shard(uri: str) -> tuple[WaveletMatrix, dict[str, np.ndarray]]:
    """A shard's token ids, and ``doc_id``, ``has_id`` (0 for NULL ids) and ``length`` of its documents."""
    store, path = fs.FileSystem.from_uri(uri)
    with store.open_input_stream(path) as data:
        return WaveletMatrix.from_bytes(data.read())


def write_shards(docs: DataFrame, folder: str, vocabulary: str, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Write ``docs(doc_id, text)`` to ``folder``; returns ``(part, shard, path, n_tokens)`` of each file.

    Shards follow each other in the order of ``part, shard``. A shard is closed once it
    holds ``shard_tokens``; no document is cut, so a very long one makes a longer shard. NULL texts count as empty, documents
    without a doc_id come first, and repeated rows are written as often as they occur.
    """
    root = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    fs.FileSystem.from_uri(root)[0].create_dir(fs.FileSystem.from_uri(root)[1], recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, part = encoder(vocabulary), TaskContext.get().partitionId()
        held: list[np.ndarray] = []
        lengths: list[np.ndarray] = []
        owners: list[pa.Array] = []
        size = shard = 0

        def close() -> pa.RecordBatch:
            tokens, ids = np.concatenate(held), pa.chunked_array(owners)
            matrix = WaveletMatrix.of(tokens.astype(np.uint16) if tokens.max() < 1 << 16 else tokens)
            uri = f"{root}/{part:06d}-{shard:06d}.wvm"
            _store(uri, matrix.to_bytes(doc_id=ids.fill_null(0).to_numpy(), has_id=ids.is_valid().to_numpy(),
                                        length=np.concatenate(lengths)))
            return pa.record_batch([pa.array([part], pa.int64()), pa.array([shard], pa.int64()), pa.array([uri]),
                                    pa.array([len(tokens)], pa.int64())], ["part", "shard", "path", "n_tokens"])

        for batch in batches:
            for rows in steps(batch, "text"):
                ids, bounds = encode(rows.column("text"))
                held.append(ids)
                lengths.append(np.diff(bounds))
                owners.append(rows.column("doc_id"))
                size += len(ids)
                if size >= shard_tokens:
                    yield close()
                    held, lengths, owners, size, shard = [], [], [], 0, shard + 1
        if held:
            yield close()

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    return ordered.mapInArrow(run, "part long, shard long, path string, n_tokens long")


def read_documents(shards: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the files that ``shards`` lists.

    ``start`` counts the ids of all documents before it. The running total over files has one small row a file.
    """
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(*(batch.column(c).to_pylist() for c in ("path", "base")), strict=True):
                matrix, tables = load_shard(path)
                data = memoryview(matrix.decode().astype("<u4").tobytes())
                ends = np.cumsum(tables["length"])
                starts = ends - tables["length"]
                sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.record_batch([
                    pa.array(tables["doc_id"], pa.int64(), mask=tables["has_id"] == 0), pa.array(starts + base),
                    pa.array(tables["length"]), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (placed.select("path", "base").repartition(max(1, shards.count()))
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the whole ``documents`` table as token files and read every document back from them."""
    folder = new_table_path(spark, "token_files")
    shards = write_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder, vocabulary_path())
    return read_documents(store_and_reload(shards, new_table_path(spark, "token_file_list")))
