"""Removing long passages that an earlier document already has.

A window of 50 consecutive words is a repeat if the same words stand in a document with
a smaller doc_id; every word that such a window covers goes.

How repeats are brought together without comparing documents: of the 20-word runs in a
window, the one with the smallest hash is its anchor. Equal windows have equal anchors,
and neighbouring windows mostly share one, so a document becomes a short list of
passages, one for each stretch with the same anchor. Only passages whose anchor also
stands in a different passage are fetched, dealt out by anchor, and put into compressed
indexes (see ``fm_index``), through which their windows are then slid. Equal passages are
indexed once, under their smallest doc_id. A very common anchor is dealt out in pairs of
chunks, so no index grows with it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raintap.llm.fm_index import PassageIndex
from raintap.llm.words import Texts, range_hashes, steps
from raintap.operators.storage import new_table_path, store_and_reload

WINDOW = 50
ANCHOR = 20

# Passages of one anchor that one index takes in; more are dealt out in pairs of such chunks.
CHUNK = 20_000

# Bytes of passages after which an index is closed at the last anchor.
INDEX_BYTES = 4_000_000

# Size, as a power of two, of the bit set that sorts out passages whose anchor stands in one document only.
FILTER_BITS = 27

# Tells rows apart: a doc_id may come twice with different texts.
KEY = ("doc_id", "text_key")


def passages(hashes: np.ndarray, firsts: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """``(text, start, windows, anchor)`` of each stretch of windows with one anchor."""
    empty = np.zeros(0, np.int64)
    if len(hashes) < window:
        return empty, empty, empty, empty.astype(np.uint64)
    at = np.arange(len(hashes) - anchor + 1)
    low = range_hashes(hashes, at, at + anchor)
    span = window - anchor + 1
    done = 1
    while done < span:
        step = min(done, span - done)
        low = np.minimum(low[:-step], low[step:])
        done += step
    owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    inside = owner[:len(low)] == owner[window - 1:]
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (low[1:] != low[:-1]) | (owner[1:len(low)] != owner[:len(low) - 1])
    start = np.flatnonzero(new)
    if not len(start):
        return empty, empty, empty, empty.astype(np.uint64)
    return owner[start], start, np.add.reduceat(inside.astype(np.int64), start), low[start]


def passage_table(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``(anchor, passage, doc_id, text_key, start, windows)`` of ``docs(doc_id, text_key, text)``.

    ``passage`` is a hash of the passage's words, ``start`` the number of its first word.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "text"):
                texts = Texts(part.column("text"))
                begins, ends, firsts = texts.words()
                hashes = texts.hashes(begins, ends)
                owner, start, windows, low = passages(hashes, firsts, window, anchor)
                whole = range_hashes(hashes, start, start + windows + window - 1)
                yield pa.record_batch(
                    [pa.array(low.view(np.int64)), pa.array(whole.view(np.int64)),
                     *(part.column(c).take(pa.array(owner)) for c in KEY),
                     pa.array((start - firsts[owner]).astype(np.int32)), pa.array(windows.astype(np.int32))],
                    ["anchor", "passage", *KEY, "start", "windows"])

    return docs.mapInArrow(run, "anchor long, passage long, doc_id long, text_key long, start int, windows int")


CUT = pa.schema([("anchor", pa.int64()), ("chunks", pa.int32()), ("doc_id", pa.int64()), ("text_key", pa.int64()),
                 ("start", pa.int32()), ("body", pa.string())])


def _cut(window: int):
    """Texts with their wanted passages -> one row per passage with its words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "text"):
                rows: list[tuple] = []
                for doc_id, key, text, wanted in zip(
                        *(part.column(c).to_pylist() for c in (*KEY, "text", "wanted")), strict=True):
                    words = text.encode().split()
                    for w in wanted:
                        body = b" ".join(words[w["start"]:w["start"] + w["windows"] + window - 1])
                        rows.append((w["anchor"], w["chunks"], doc_id, key, w["start"], body.decode()))
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), CUT, strict=True)],
                                      schema=CUT)
    return run


def _repeats(table: pa.Table, window: int) -> pa.RecordBatch:
    """Index ``table``'s passages and report their windows that a smaller doc_id has, as stretches."""
    texts = Texts(table["body"].combine_chunks())
    begins, ends, firsts = texts.words()
    doc, start = table["doc_id"].to_numpy(), table["start"].to_numpy()
    which, at, first = PassageIndex(texts.hashes(begins, ends), np.diff(firsts), doc, window).earliest()
    late = first < doc[which]
    order = np.lexsort((at[late], which[late]))
    which, at = which[late][order], at[late][order]
    new = np.ones(len(which), bool)
    new[1:] = (which[1:] != which[:-1]) | (at[1:] != at[:-1] + 1)
    new = np.flatnonzero(new)
    return pa.record_batch([
        pa.array(doc[which[new]]), pa.array(table["text_key"].to_numpy()[which[new]]),
        pa.array((start[which[new]] + at[new]).astype(np.int32)),
        pa.array(np.diff(np.r_[new, len(which)]).astype(np.int32))], [*KEY, "start", "windows"])


def _search(window: int):
    """Passages in the order of their anchors -> stretches of windows that an earlier document has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size < INDEX_BYTES:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            anchor, cell = table["anchor"].to_numpy(), table["cell"].to_numpy()
            whole = int(np.argmax((anchor == anchor[-1]) & (cell == cell[-1])))
            if whole:
                yield _repeats(table[:whole], window)
                table = table[whole:]
            held = table.to_batches()
            size = table.nbytes
        if held:
            yield _repeats(pa.Table.from_batches(held).combine_chunks(), window)
    return run


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")


def _shared_anchors(rows: DataFrame) -> np.ndarray:
    """A bit set of fixed size (16 MB) that holds every anchor found in two documents, and a few others."""
    place = F.shiftrightunsigned("anchor", 64 - FILTER_BITS)
    words = (rows.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
             .where("low < high").select(F.shiftright(place, 6).alias("word"), place.bitwiseAND(F.lit(63)).alias("bit"))
             .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, int(bit))")).alias("bits")).toPandas())
    bits = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return bits


def repeated_windows(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR, chunk: int = CHUNK) -> DataFrame:
    """``(doc_id, text_key, start, windows)``: stretches of windows that a document with a smaller doc_id has.

    ``text_key`` is Spark's ``xxhash64`` of the text. Rows without a doc_id or text take no part.
    """
    spark = docs.sparkSession
    docs = _keyed(docs).where("doc_id is not null and text is not null")
    rows = store_and_reload(passage_table(docs, window, anchor), new_table_path(spark, "passages"))
    shared = spark.sparkContext.broadcast(_shared_anchors(rows))

    def may_repeat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("anchor").to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)
            bit = shared.value[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))
            yield batch.filter(pa.array((bit & np.uint64(1)).astype(bool)))

    # Most passages stand alone and go no further.
    rows = store_and_reload(rows.mapInArrow(may_repeat, rows.schema), new_table_path(spark, "shared_passages"))
    distinct = rows.groupBy("anchor", "passage").agg(F.min("doc_id").alias("first_id"),
                                                     F.max("doc_id").alias("last_id"))
    # A later copy of a whole passage: each of its windows stands in the first one.
    copies = (rows.join(distinct.where("last_id > first_id"), ["anchor", "passage"]).where("doc_id > first_id")
              .select(*KEY, "start", "windows"))
    several = (distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
               .select("anchor", F.ceil(F.col("texts") / chunk).cast("int").alias("chunks")))
    wanted = (rows.join(distinct.join(several, "anchor"), ["anchor", "passage"]).where("doc_id = first_id")
              .groupBy(*KEY).agg(F.collect_set(F.struct("anchor", "chunks", "start", "windows")).alias("wanted")))
    cut = docs.join(wanted, list(KEY)).mapInArrow(
        _cut(window), "anchor long, chunks int, doc_id long, text_key long, start int, body string")
    own = F.pmod(F.xxhash64("doc_id", "start"), F.col("chunks")).cast("int")
    dealt = (cut.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .select("anchor", (F.least("own", "other") * F.lit(1 << 15) + F.greatest("own", "other")).alias("cell"),
                     *KEY, "start", "body"))
    searched = (dealt.repartition("anchor", "cell").sortWithinPartitions("anchor", "cell")
                .mapInArrow(_search(window), "doc_id long, text_key long, start int, windows int"))
    return copies.unionByName(searched)


def remove_repeats(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_sha256, kept)`` of every row of ``docs(doc_id, text)``.

    ``kept`` is the text of the words that stay, joined by one space, and ``kept_sha256`` the
    SHA-256 of its UTF-8 bytes. NULL texts have no words. Rows without a doc_id keep all words.
    """
    gone = (repeated_windows(docs, window, anchor).groupBy(*KEY)
            .agg(F.collect_list(F.struct("start", "windows")).alias("gone")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "text"):
                rows: list[tuple] = []
                for text, gone in zip(part.column("text").to_pylist(), part.column("gone").to_pylist(), strict=True):
                    words = kept = (text or "").encode().split()
                    if gone:
                        depth = np.zeros(len(words) + 1, np.int64)
                        np.add.at(depth, [g["start"] for g in gone], 1)
                        np.add.at(depth, [g["start"] + g["windows"] + window - 1 for g in gone], -1)
                        kept = list(compress(words, (np.cumsum(depth[:-1]) == 0).tolist()))
                    body = b" ".join(kept)
                    rows.append((len(words), len(words) - len(kept), hashlib.sha256(body).hexdigest(), body.decode()))
                yield pa.record_batch([part.column("doc_id"), *map(pa.array, zip(*rows, strict=True))],
                                      ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    return _keyed(docs).join(gone, list(KEY), "left").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each row of ``documents`` go and stay, and a digest of what stays."""
    return remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("kept")
