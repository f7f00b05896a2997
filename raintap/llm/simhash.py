"""Near-duplicate documents by SimHash, linked with a binary trie self-join.

Every text gets a 64-bit fingerprint of its word shingles. Fingerprints that differ
in at most ``max_bits`` bits link, and a group is whatever links connect.

How the links are found: 64 bits are cut into ``max_bits + 1`` blocks, so two linked
fingerprints agree on a whole block. Each distinct fingerprint is sent once per block
to the subtree below that block's value, rotated so that the block comes first. Inside
a subtree the trie is joined with itself: pairs of nodes go down together, add up the
bits in which they differ, and stop as soon as the budget is spent or everything below
both is already connected. A subtree with very many fingerprints is dealt out in
pairs of chunks. A task returns at most one row per fingerprint (a spanning link),
never all pairs, and the links are then connected across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raintap.llm.words import steps
from raintap.operators.graph import connected_components
from raintap.operators.storage import new_table_path, store_and_reload

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

# Fingerprints of one subtree that one task joins; a larger subtree is dealt out in pairs of chunks.
CHUNK = 1 << 18

# Node pairs advanced at once, and pairs of leaves at which two nodes are compared directly.
FRONT = 1 << 19
LEAF_PAIRS = 16

_LOW = np.uint64(0x0101010101010101)


def fingerprints(texts: list[str | None], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text: a bit is set if it is set in over half of the shingles' XXH64 values.

    A-Z are lower-cased. A text with fewer words than a shingle is one shingle; one
    without words (or NULL) has fingerprint 0.
    """
    hashes: list[int] = []
    sizes = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        if not words:
            continue
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = [0, *ends[:-1].tolist()]
        stops = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
        sizes[i] = len(stops)
        hashes.extend(map(xxhash.xxh64_intdigest, map(joined.__getitem__, map(slice, starts, stops)), repeat(SEED)))
    out = np.zeros(len(texts), np.uint64)
    if not hashes:
        return out
    h = np.array(hashes, np.uint64)
    full = np.flatnonzero(sizes)
    first = np.cumsum(sizes[full]) - sizes[full]
    # Eight counters of one byte share a word, so at most 255 hashes are added up at once.
    runs = -(-sizes[full] // 255)
    at = np.repeat(first, runs) + 255 * (np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs))
    for lane in range(8):
        counts = np.add.reduceat((h >> np.uint64(lane)) & _LOW, at).view(np.uint8).reshape(-1, 8).astype(np.int64)
        counts = np.add.reduceat(counts, np.cumsum(runs) - runs, axis=0)
        majority = (2 * counts > sizes[full, None]).astype(np.uint8)
        out[full] |= np.ascontiguousarray(majority).view(np.uint64).ravel() << np.uint64(lane)
    return out


def fingerprint_table(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row of ``docs(doc_id, text)``; fingerprint as a signed 64-bit integer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "text"):
                prints = fingerprints(part.column("text").to_pylist(), shingle_words).view(np.int64)
                yield pa.record_batch([part.column("doc_id"), pa.array(prints)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Connect items a[i] and b[i]; ``root`` names the smallest member of each item's group."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := root[root], root):
            root = up


def trie_components(keys: np.ndarray, group: np.ndarray, depth: int, max_bits: int = MAX_BITS) -> np.ndarray:
    """Smallest connected index of each key, linking keys of one group within ``max_bits`` bits.

    ``keys`` (uint64) are sorted within ``group``, which is ascending; keys of one group
    agree in their first ``depth`` bits. Budgets of 1, 2, ... bits run in turn: near copies
    connect early, and the wider budgets then skip node pairs that are already connected.
    """
    n = len(keys)
    root = np.arange(n)
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if n else np.zeros(0, np.int64)
    last = np.r_[first[1:], n][:len(first)]
    ones: dict[int, np.ndarray] = {}
    for budget in range(max_bits + 1):
        big = last - first > 1
        lo, hi = first[big], last[big]
        fronts = [(depth, lo, hi, lo, hi, np.zeros(len(lo), np.int64))]
        while fronts:
            at, a0, a1, b0, b1, spent = fronts.pop()
            if len(a0) > FRONT:
                cut = len(a0) // 2
                fronts += [(at, *(x[s] for x in (a0, a1, b0, b1, spent))) for s in (slice(cut), slice(cut, None))]
                continue
            # Below both nodes everything is one group already: nothing left to find.
            turns = np.r_[0, np.cumsum(root[1:] != root[:-1])]
            done = (turns[a0] == turns[a1 - 1]) & (turns[b0] == turns[b1 - 1]) & (root[a0] == root[b0])
            small = ((a1 - a0) * (b1 - b0) <= LEAF_PAIRS) | (at == 64)
            leaf = small & ~done
            if leaf.any():
                wide = (b1 - b0)[leaf]
                count = (a1 - a0)[leaf] * wide
                which = np.repeat(np.arange(len(count)), count)
                k = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
                x, y = a0[leaf][which] + k // wide[which], b0[leaf][which] + k % wide[which]
                near = np.bitwise_count(keys[x] ^ keys[y]) <= budget
                root = _merge(root, x[near], y[near])
            go = ~small & ~done
            if not go.any():
                continue
            a0, a1, b0, b1, spent = (x[go] for x in (a0, a1, b0, b1, spent))
            if at not in ones:
                ones[at] = np.r_[0, np.cumsum((keys >> np.uint64(63 - at)) & np.uint64(1), dtype=np.int64)]
            set_bits = ones[at]
            am, bm = a1 - (set_bits[a1] - set_bits[a0]), b1 - (set_bits[b1] - set_bits[b0])
            same = a0 == b0
            # Children that agree in this bit, then those that differ; a node with itself has one such pair.
            nxt = [np.concatenate(x) for x in zip(
                (a0, am, b0, bm, spent), (am, a1, bm, b1, spent), (a0, am, bm, b1, spent + 1),
                (am[~same], a1[~same], b0[~same], bm[~same], spent[~same] + 1), strict=True)]
            live = (nxt[1] > nxt[0]) & (nxt[3] > nxt[2]) & (nxt[4] <= budget)
            fronts.append((at + 1, *(x[live] for x in nxt)))
    return root


def _links(max_bits: int):
    blocks = max_bits + 1
    depth = 64 // blocks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [b for b in batches if b.num_rows]
        if not got:
            return
        table = pa.Table.from_batches(got)
        block, cell, bits = (table.column(c).to_numpy() for c in ("block", "cell", "bits"))
        keys = bits.view(np.uint64)
        order = np.lexsort((keys, cell, keys >> np.uint64(64 - depth), block))
        block, cell, keys = block[order], cell[order], keys[order]
        top = keys >> np.uint64(64 - depth)
        new = (block[1:] != block[:-1]) | (cell[1:] != cell[:-1]) | (top[1:] != top[:-1])
        root = trie_components(keys, np.r_[0, np.cumsum(new)], depth, max_bits)
        linked = np.flatnonzero(root != np.arange(len(root)))
        turn = (block[linked] * depth).astype(np.uint64)
        back = [np.where(turn > 0, (k >> turn) | (k << ((np.uint64(64) - turn) % np.uint64(64))), k).view(np.int64)
                for k in (keys[linked], keys[root[linked]])]
        yield pa.record_batch([pa.array(x) for x in back], ["a", "b"])
    return run


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, chunk: int = CHUNK) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values within ``max_bits`` bits (0 to 7)."""
    blocks = max_bits + 1
    depth = 64 // blocks
    print_ = F.col("fingerprint")

    def rotated(k: int):
        return F.shiftleft(print_, k * depth).bitwiseOR(F.shiftrightunsigned(print_, 64 - k * depth)) if k else print_

    rows = prints.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("block"), rotated(k).alias("bits")) for k in range(blocks)])).alias("r")).select("r.*")
    rows = rows.withColumn("top", F.shiftrightunsigned("bits", 64 - depth))
    # At most one row per value of a block: a few tens of thousands for 4 bits, whatever the input.
    crowded = (rows.groupBy("block", "top").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > chunk)
               .select("block", "top", F.ceil(F.col("size") / chunk).cast("int").alias("chunks")))
    rows = rows.join(F.broadcast(crowded) if depth <= 16 else crowded, ["block", "top"], "left")
    own = F.pmod(F.xxhash64("bits"), F.coalesce("chunks", F.lit(1)))
    others = F.sequence(F.lit(0), F.coalesce("chunks", F.lit(1)) - 1)
    rows = (rows.withColumn("own", own).withColumn("other", F.explode(others))
            .withColumn("cell", F.least("own", "other") * F.lit(1 << 20) + F.greatest("own", "other")))
    return (rows.repartition("block", "top", "cell").select("block", "cell", "bits")
            .mapInArrow(_links(max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row of ``docs(doc_id, text)``.

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` is the smallest doc_id in
    the group. NULL, empty and blank texts have fingerprint 0 and are linked like any
    other. Repeated rows stay repeated. Rows without a doc_id keep their place with the
    group's component_id (NULL if no member has an id). No rows give an empty table.
    """
    spark: SparkSession = docs.sparkSession
    table = store_and_reload(fingerprint_table(docs, shingle_words), new_table_path(spark, "fingerprints"))
    distinct = store_and_reload(table.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                                new_table_path(spark, "distinct_fingerprints"))
    group = connected_components(fingerprint_links(distinct, max_bits), "a", "b")
    named = distinct.join(group, distinct["fingerprint"] == group["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(ids, "component").select("fingerprint", "component_id")
    return table.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def keep_first_of_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with one document per near-duplicate group: the one with the smallest doc_id.

    Of repeated rows of that document one stays. Rows without a doc_id stay, as they cannot be told apart.
    """
    groups = near_duplicates(docs).where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    named = docs.where(F.col("doc_id").isNotNull()).join(groups, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))
