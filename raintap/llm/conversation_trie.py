"""Conversations that begin alike, as a prefix tree: who shares each prefix, and what sharing it saves.

Conversations are sorted by their turns and cut into shards. Each shard numbers its turns and builds a
ternary search tree. A prefix that reaches beyond a shard begins the first or the last conversation
there; such nodes are few, and are merged once all shards are done. All others are complete within
their shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raintap.llm.ternary_tree import TernaryTree
from raintap.operators.joins import bounded_broadcast
from raintap.operators.storage import cut_lineage

# Turns of all conversations in a shard.
SHARD_TURNS = 200_000

# Bytes that identify a turn's role and text.
KEY_BYTES = 16

NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
SHARD_SCHEMA = pa.schema([
    ("node", pa.string()), ("parent", pa.string()), ("conv_id", pa.int64()), ("depth", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("length", pa.int64()), ("ends_sha256", pa.string())])
SHARD_DDL = ("node string, parent string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
             "n_leaves long, saved_tokens long, length long, ends_sha256 string")


def turn_sequences(turns: DataFrame) -> DataFrame:
    """``(conv_id, turns)`` with each conversation's turns ``(key, length)`` in order.

    ``turn`` NULL comes first; turns of the same number follow their role, then the start of their text.
    NULL roles and texts are empty; rows without a conv_id take no part. A turn takes about a hundred
    bytes however long its text, so that even a very long conversation fits one task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct(F.col("turn").alias("at"), role.alias("role"), F.left(text, F.lit(32)).alias("start"),
                    key.alias("key"), F.length(text).cast("long").alias("length"))
    listed = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return listed.select("conv_id", F.transform("turns", lambda t: F.struct(t["key"], t["length"])).alias("turns"))


def _ids_hash(ids) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def _path(keys: bytes) -> list[str]:
    """The name of every prefix of a sequence: the digest of its keys, from none to all."""
    digest = hashlib.md5()
    names = [digest.hexdigest()]
    for i in range(0, len(keys), KEY_BYTES):
        digest.update(keys[i:i + KEY_BYTES])
        names.append(digest.hexdigest())
    return names


def _shard_nodes(sequences: list[bytes], members: list[list[int]], lengths: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Nodes of one shard, given its distinct sequences in ascending order and who has each.

    Nodes that may reach into other shards come with their name ``node``, and their children, leaves and
    savings count only what lies below nodes of this shard alone.
    """
    turns = np.frombuffer(b"".join(sequences), f"S{KEY_BYTES}")
    _, ids = np.unique(turns, return_inverse=True)
    bounds = np.cumsum([0] + [len(s) // KEY_BYTES for s in sequences])
    ids = ids.tolist()
    tree, ends_at = TernaryTree.of([ids[a:b] for a, b in zip(bounds, bounds[1:])])
    length_of = dict(zip(ids, np.concatenate(lengths).tolist() if len(ids) else []))

    size = len(tree.key)
    ends: dict[int, list[int]] = dict(zip(ends_at, members))
    n, least = [0] * size, [None] * size
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node, who in ends.items():
        n[node], least[node] = len(who), who[0]
    shared: dict[int, tuple[str, str | None]] = {}
    for which in (0, -1):
        names, node = _path(sequences[which]), ends_at[which]
        for depth in range(len(names) - 1, -1, -1):
            shared[node] = (names[depth], names[depth - 1] if depth else None)
            node = tree.parent[node]
    order = tree.walk()
    for node in reversed(order):
        if node not in shared:
            leaves[node] = leaves[node] or 1
            saved[node] += (n[node] - 1) * length_of[tree.key[node]]
        if node:
            above = tree.parent[node]
            n[above] += n[node]
            least[above] = least[node] if least[above] is None else min(least[above], least[node])
            if node not in shared:
                children[above] += 1
                leaves[above] += leaves[node]
                saved[above] += saved[node]

    rows = []
    for node in order:
        above = tree.parent[node]
        if node in shared:
            name, parent, parent_id, hashed = *shared[node], None, None
        else:
            name, parent = None, shared[above][0] if above in shared else None
            parent_id, hashed = (None if parent else least[above]), _ids_hash(ends.get(node, ()))
        rows.append((name, parent, least[node], tree.depth[node], parent_id, n[node], children[node], leaves[node],
                     saved[node], length_of[tree.key[node]] if node else 0, hashed))
        if len(rows) == 20_000:
            yield _batch(rows)
            rows = []
    yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(SHARD_SCHEMA)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, SHARD_SCHEMA.types, strict=True)], schema=SHARD_SCHEMA)


def _build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sequences: list[bytes] = []
    members: list[list[int]] = []
    lengths: list[np.ndarray] = []
    for batch in batches:
        for conv_id, keys, each in zip(batch.column("conv_id").to_pylist(), batch.column("keys").to_pylist(),
                                       batch.column("lengths"), strict=True):
            if not sequences or sequences[-1] != keys:
                sequences.append(keys)
                members.append([])
                lengths.append(each.values.to_numpy())
            members[-1].append(conv_id)
    if sequences:
        yield from _shard_nodes(sequences, members, lengths)


def _settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up children, leaves and savings of the nodes that shards share, deepest first."""
    parts = list(batches)
    if not parts:
        return
    nodes = pd.concat(parts).sort_values("depth", ascending=False)
    rows = {r["node"]: r for r in nodes.to_dict("records")}
    for row in rows.values():
        row["n_leaves"] = row["n_leaves"] or 1
        row["saved_tokens"] += (row["n_convs"] - 1) * row["length"]
        above = rows.get(row["parent"])
        row["parent_conv_id"] = above["conv_id"] if above else None
        if above:
            above["n_children"] += 1
            above["n_leaves"] += row["n_leaves"]
            above["saved_tokens"] += row["saved_tokens"]
    out = pd.DataFrame(list(rows.values()), columns=["node", *NODE_COLUMNS[:-1]])
    yield out.astype({"parent_conv_id": "Int64"})


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the ascending ids of each node as they stream by, so that no node is too large."""
    node, digest = None, None
    for batch in batches:
        for name, conv_id in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
            if name != node:
                if node is not None:
                    yield pa.record_batch([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])
                node, digest = name, hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(f",{conv_id}".encode())
    if node is not None:
        yield pa.record_batch([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def prefix_tree(sequences: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct beginning of the ``turns`` of ``sequences(conv_id, turns)``.

    A node is known by its ``depth`` and its smallest member ``conv_id``. ``n_leaves`` and ``saved_tokens``
    cover its whole subtree: a prefix saves its last turn's characters for every member but one.
    ``ends_sha256`` hashes the ids of those that end there. Conversations without turns end at the root;
    an empty table has no nodes.

    The nodes that shards share are settled in one task: at most two paths per shard.
    """
    convs = cut_lineage(sequences.select(
        "conv_id", F.unhex(F.array_join(F.transform("turns", lambda t: t["key"]), "")).alias("keys"),
        F.transform("turns", lambda t: t["length"]).alias("lengths")))
    turns = convs.agg(F.sum(F.size("lengths") + 1)).first()[0] or 0
    # Equal conversations are told apart by their id, so that a crowd of them spreads over shards.
    shards = (convs.repartitionByRange(max(1, -(-turns // shard_turns)), "keys", "conv_id")
              .sortWithinPartitions("keys", "conv_id").mapInArrow(_build_shard, SHARD_DDL))
    shards = cut_lineage(shards)

    summed = shards.where("node IS NOT NULL").groupBy("node", "parent", "depth", "length").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    types = dict(f.rsplit(" ", 1) for f in SHARD_DDL.split(", "))
    shared = cut_lineage(summed.coalesce(1).mapInPandas(
        _settle, ", ".join(f"{c} {types[c]}" for c in ("node", *NODE_COLUMNS[:-1]))))
    names = bounded_broadcast(shared.select("node"))
    ends = (convs.select(F.md5("keys").alias("node"), "conv_id").join(names, "node")
            .repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_hash_ends, "node string, ends_sha256 string"))
    shared_nodes = shared.join(ends, "node", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(_ids_hash(()))))
    above = bounded_broadcast(shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above")))
    inner = (shards.where("node IS NULL").join(above, "parent", "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above")))
    return shared_nodes.select(*NODE_COLUMNS).unionByName(inner.select(*NODE_COLUMNS))
