"""Web archives, prefix trees and hard negatives against brute-force versions on rows made up for the tests."""

import hashlib
import io
import struct
import zipfile
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from raintap.llm import conversation_trie, hard_negatives, web_archives, zip_directory
from raintap.llm.strassen import multiply
from raintap.llm.ternary_tree import TernaryTree


class _File(io.BytesIO):
    def size(self):
        return len(self.getvalue())

    def read_at(self, n, offset):
        return self.getvalue()[offset:offset + n]


def test_directory_of_many_members_needs_zip64():
    file = _File()
    with zipfile.ZipFile(file, "w") as out:
        for i in range(66_000):
            out.writestr(f"é{i}", str(i) * (i % 3))
        out.comment = b"with PK\x05\x06 in its comment"
        expected = [(m.filename, m.compress_size, m.header_offset) for m in out.infolist()]
    found = zip_directory.members(file)
    assert [(m.name, m.packed_size, m.header) for m in found] == expected
    last = found[65_999 - 1]
    assert file.read_at(last.size, zip_directory.data_offset(file, last)) == b"65998"


def test_wide_values_come_from_the_extra_field():
    full = 0xFFFFFFFF
    extra = struct.pack("<2H3s", 9, 3, b"xyz") + struct.pack("<2H2Q", 1, 16, 5 << 32, 7 << 32)
    assert zip_directory._wide_values(extra, [full, 12, full]) == [5 << 32, 12, 7 << 32]
    assert zip_directory._wide_values(b"", [full, 1, 2]) == [full, 1, 2]


def test_compressed_members_and_other_files_are_refused():
    file = _File()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as out:
        out.writestr("a", "a" * 100)
    with pytest.raises(ValueError, match="compressed"):
        zip_directory.data_offset(file, zip_directory.members(file)[0])
    with pytest.raises(ValueError, match="not a ZIP"):
        zip_directory.members(_File(b"plain text"))


@pytest.mark.parametrize("max_rows", [1000, 0])
def test_pages_come_back_from_their_packages(spark, tmp_path, max_rows):
    shared, other = "<p>é</p>" * 200, "x" * 1000
    pages = [(1, "http://a", shared), (5, "http://b/\r\nX: y", shared), (3, None, shared), (9, "u", "short"), (8, "u", "short"),
             (10, "e", None), (11, "e", ""), (12, "l", "long " * 300_000), (13, "t", "a\r\n\r\nb"), (20, "o", other),
             (21, "o", other), (21, "o", other), (None, "n", other)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    marked = web_archives.with_originals(df.repartition(3), max_rows=max_rows)
    packages = web_archives.write_packages(marked, str(tmp_path / "out"), package_bytes=500).cache()
    assert packages.count() > 3
    index = web_archives.package_index(packages)
    got = {}
    for r in web_archives.read_records(index).collect():
        got.setdefault(r["page_id"], []).append(r)
    originals = {1: 5, 3: 5, 20: 21}
    assert sum(map(len, got.values())) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        for r in got[page_id]:
            assert r["refers_to"] == originals.get(page_id)
            assert r["record_type"] == ("revisit" if page_id in originals else "response")
            assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
            assert r["payload"] == (None if page_id in originals else payload)
    assert got[5][0]["url"] == "http://b/%0D%0AX: y" and got[3][0]["url"] is None
    # Single records are read without the others; any tool for ZIP and gzip can open a package.
    assert [r["page_id"] for r in web_archives.read_records(index.where("url = 'l'")).collect()] == [12]
    with zipfile.ZipFile(packages.first()["package"].removeprefix("file://")) as package:
        assert package.testzip() is None and package.namelist() == [web_archives.ARCHIVE_MEMBER, web_archives.INDEX_MEMBER]


def test_no_pages_give_no_packages(spark, tmp_path):
    none = web_archives.with_originals(spark.createDataFrame([], "page_id long, url string, html string"))
    packages = web_archives.write_packages(none, str(tmp_path / "out"))
    assert web_archives.read_records(web_archives.package_index(packages)).collect() == []


def test_ternary_tree_finds_every_prefix_and_stays_balanced():
    rng = np.random.default_rng(1)
    sequences = sorted({tuple(map(int, rng.integers(0, 50, rng.integers(0, 4)))) for _ in range(3000)})
    tree, nodes = TernaryTree.of(sequences)
    prefixes = {s[:d] for s in sequences for d in range(len(s) + 1)}
    assert len(tree.key) == len(prefixes) == len(tree.walk())
    assert nodes == [tree.insert(s) for s in sequences] and len(tree.key) == len(prefixes)
    order = {node: i for i, node in enumerate(tree.walk())}
    assert all(order[tree.parent[n]] < order[n] for n in order if n)
    wide, _ = TernaryTree.of([(i,) for i in range(1023)])
    steps, node = 0, wide.down[0]
    while node:
        steps, node = steps + 1, wide.high[node]
    assert steps == 10


def _conversations():
    """Made-up chats: a crowd of equal ones, long and turnless ones, NULLs, repeated and unnumbered turns."""
    rng = np.random.default_rng(2)
    hello, rest = ("system", "Hello é"), [("user", "a"), ("assistant", ""), (None, None), ("user", "b" * 40)]
    turns = []
    for c in range(60):
        chat = [hello, rest[1]] if c % 3 == 0 else [rest[i] for i in rng.integers(0, 4, rng.integers(1, 5))]
        turns += [(c, t, *turn) for t, turn in enumerate([hello, *chat] if c % 2 else chat)]
    turns += [(70, t, "user", str(t % 7)) for t in range(500)]
    turns += [(71, 1, "user", "b"), (71, None, "user", "first"), (71, 1, "assistant", "b"), (71, 1, "user", "b")]
    return [*turns, (None, 0, "user", "nobody")]


@pytest.mark.parametrize("shard_turns", [20, 100_000])
def test_prefix_tree_equals_brute_force(spark, shard_turns):
    turns = _conversations()
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("node", F.lit(1))
    sequences = conversation_trie.turn_sequences(df.repartition(5))
    sequences = sequences.unionByName(spark.createDataFrame([(99, [])], sequences.schema))
    chats = defaultdict(list)
    for c, at, role, text in turns:
        if c is not None:
            chats[c].append((at is not None, at or 0, role or "", text or ""))
    chats = {c: tuple(t[2:] for t in sorted(chat)) for c, chat in chats.items()} | {99: ()}
    members = defaultdict(list)
    for c in sorted(chats):
        for d in range(len(chats[c]) + 1):
            members[chats[c][:d]].append(c)
    want = []
    for node, who in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in below if n}
        ends = ",".join(str(c) for c in who if chats[c] == node)
        want.append((who[0], len(node), members[node[:-1]][0] if node else -1, len(who),
                     sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below),
                     sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    got = conversation_trie.prefix_tree(sequences, shard_turns)
    assert got.columns == list(conversation_trie.NODE_COLUMNS)
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got.collect()) == sorted(want)


def test_no_conversations_have_no_nodes(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.prefix_tree(conversation_trie.turn_sequences(none)).collect() == []


@pytest.mark.parametrize("shape", [(1, 1, 1), (3, 64, 5), (70, 65, 131), (40, 0, 40)])
@pytest.mark.parametrize("largest", [300, 2**40])
def test_strassen_is_exact(shape, largest):
    rng = np.random.default_rng(3)
    a, b = rng.integers(-largest, largest, shape[:2]), rng.integers(-largest, largest, shape[1:])
    # Products that leave int64 wrap around the same way.
    assert (multiply(a, b, leaf=8) == a @ b).all()


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(4, 6))
    data = [(i, (centres[i % 4] + 0.3 * rng.normal(size=6)).tolist(), int(rng.integers(0, 3))) for i in range(300)]
    data += [(400 + i, data[i][1], data[i][2]) for i in range(40)]  # ties
    odd = [(500, None, 1), (510, [1.0, None] * 3, 1), (520, [float("nan")] * 6, 1), (530, [float("inf")] * 6, 1),
           (540, [1.0] * 6, None), (None, [1.0] * 6, 1), (550, [1.0] * 5, 1), (560, [], 1)]
    df = spark.createDataFrame(data + data[:30] + odd, "vec_id long, v array<double>, label int").withColumn("rank", F.lit(0))
    rows = hard_negatives.integer_vectors(df, "v", 16, F.col("label"))
    got = hard_negatives.hard_negatives(rows.repartition(4), F.col("vec_id") % 10 == 0, k=3, numbers_per_pass=100)

    whole = {i: (np.floor(16 * np.array(v)).astype(int), label) for i, v, label in data}
    want = []
    for a in (i for i in whole if i % 10 == 0):
        ranked = sorted((-int(whole[a][0] @ v), i, label) for i, (v, label) in whole.items() if i != a)
        for ps, positive, _ in [r for r in ranked if r[2] == whole[a][1]][:3]:
            window = [(s, i) for s, i, label in ranked if label != whole[a][1] and 80 * ps >= 100 * s >= 100 * ps]
            want += [(a, positive, n, i, -ps, -s) for n, (s, i) in enumerate(window[:3], start=1)]
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 100
    assert hard_negatives.hard_negatives(rows.limit(0), F.lit(True)).collect() == []
