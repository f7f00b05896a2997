"""The corpus pipeline and each of its stages, on small tables made up for the tests."""

import numpy as np
import pytest

import corpus_pipeline
from raintap.llm.decontamination import drop_contaminated
from raintap.llm.packing import pack_documents
from raintap.llm.quality import keep_good_documents
from raintap.llm.simhash import keep_first_of_group

# Columns after the text bear names that the stages use inside.
SCHEMA = "doc_id long, text string, kept string, component_id long, n_removed_lines string, n_chars long"
_rng = np.random.default_rng(21)
STOCK = ["".join(_rng.choice(list("abcdefghij"), _rng.integers(3, 9))) for _ in range(3000)]


def say(n):
    return " ".join(_rng.choice(STOCK, n, replace=False))


ITEM = say(30)
LINE = say(12)
GOOD = [(i, f"{say(90)}\n{say(80)}") for i in range(12)]
BLANK = [(90, None), (91, ""), (None, None)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 5, "y", None if t is None else len(t)) for i, t in rows], SCHEMA)


def kept(stage, spark, rows, folder):
    out = stage(spark, frame(spark, rows), folder)
    assert out.schema.simpleString() == frame(spark, []).schema.simpleString()
    found = out.collect()
    assert all((r.kept, r.component_id, r.n_removed_lines) == ("x", 5, "y") for r in found)
    return sorted(((r.doc_id, r.text) for r in found), key=str)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(0, 1, 0), (1, None, 0), (None, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_quality_stage_drops_short_and_repetitive_documents(spark, folder):
    bad = [(50, say(20)), (51, "one two three four " * 60), *BLANK]
    assert kept(keep_good_documents, spark, GOOD + bad + GOOD[:1], folder) == sorted(GOOD + GOOD[:1], key=str)


def test_near_duplicate_stage_keeps_one_document_of_a_group(spark, folder):
    text = say(900)
    rows = [(33, text), (31, text), (31, text), (32, text + " end"), (None, text), GOOD[0]]
    assert kept(keep_first_of_group, spark, rows, folder) == sorted([(31, text), (None, text), GOOD[0]], key=str)


def test_decontamination_stage_drops_documents_with_benchmark_items(spark, folder):
    rows = [(40, f"{say(50)} {ITEM} {say(40)}"), (None, ITEM), *GOOD[:2], GOOD[0], *BLANK]
    assert kept(drop_contaminated, spark, rows, folder) == sorted([*GOOD[:2], GOOD[0], *BLANK], key=str)


def test_packing_stage_holds_every_document(spark, folder):
    rows = GOOD + BLANK + GOOD[:1]
    pieces = pack_documents(spark, frame(spark, rows), folder).collect()
    assert {p.doc_id for p in pieces} == {i for i, _ in rows}
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 4096
    assert sum(filled.values()) == sum(p.doc_tokens for p in pieces if p.start == 0)


def test_stages_of_empty_tables(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, frame(spark, []), folder).count() == 0


def test_whole_pipeline(spark, folder):
    rows = [*GOOD, (50, say(20)), (60, GOOD[3][1]), (61, f"{say(60)} {ITEM} {say(40)}"), (62, f"{LINE}\n{say(90)}"),
            (63, f"{say(90)}\n{LINE}"), *BLANK]
    frame(spark, rows).write.parquet(f"{folder}/documents.parquet")
    pieces = {p.doc_id: p for p in corpus_pipeline.run(spark, folder).collect()}
    # The copy 60 loses all its lines to document 3.
    assert set(pieces) - {60} == {*range(12), 62, 63}
    assert pieces[60].doc_tokens <= 2 if 60 in pieces else True
