"""Landed archives with every layout drift, built here, read back to canonical rows."""

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from raintap.plans import landed
from raintap.sources.archives import archive_lines
from tests.conftest import rows

HEADER = ["JOUR", "CODE_STIF_TRNS", "CODE_STIF_RES", "CODE_STIF_LIGNE", "LIBELLE_LIGNE", "CATEGORIE_TITRE", "NB_VALD"]


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def _text(lines, sep="\t", end="\n"):
    return end.join(sep.join(f) for f in lines) + end


ROW = ["04/03/2019", "100", "1000", "000001", "Bus 1", "NAVIGO", "12"]

ARCHIVES = {
    # Canonical layout, UTF-8, with an hourly-profile decoy beside the fact file.
    "landing/a2019": _zip({
        "data-rs-2019/2019_T1_NB_SURFACE.txt": _text([HEADER, ROW, ["05/03/2019", "100", "1000", "000001",
                                                                     "Gare – Église", "Navigo", "Moins de 5"]]).encode(),
        "data-rs-2019/2019_T1_PROFIL_SURFACE.txt": b"JOUR\tHEURE\n04/03/2019\t8\n",
    }),
    # Semicolons, a quoted label holding ';' and a doubled quote, and a line with a missing field.
    "landing/a2022": _zip({
        "data-rs-2022/2022_T3_NB_SURFACE.txt": (
            ";".join(HEADER) + "\n"
            + '01/07/2022;100;1000;000002;"Ligne A; ""express""";IMAGINE R;7\n'
            + "02/07/2022;100;1000;000002;Ligne A;IMAGINE R\n").encode(),
    }),
    # Three extra columns after JOUR, two-digit years, CRLF line ends, reordered label and category.
    "landing/a2024": _zip({
        "data-rs-2024/2024_T4_NB_SURFACE.txt": _text(
            [["JOUR", "X1", "X2", "X3", "CODE_STIF_TRNS", "CODE_STIF_RES", "CODE_STIF_LIGNE", "CATEGORIE_TITRE",
              "LIBELLE_LIGNE", "NB_VALD"],
             ["01/10/24", "a", "b", "c", "100", "1000", "000003", "NAVIGO", "Bus 3", "5"],
             ["24/10/24", "a", "b", "c", "100", "1000", "000003", "NAVIGO", "Bus /24", ""]], end="\r\n").encode(),
    }),
    # Latin-1 text and members at the archive root.
    "landing/a2016": _zip({
        "2016_T1_NB_SURFACE.txt": _text([HEADER, ["01/01/2016", "100", "1000", "000004", "Église", "Contrat Solidarité",
                                                  "3"]]).encode("iso-8859-1"),
        "2016_T2_NB_SURFACE.txt": _text([HEADER]).encode(),
    }),
    "landing/NOTICE.txt": b"Made-up notice that is not an archive.\n",
    "landing/empty": b"",
}


@pytest.fixture(scope="module")
def listing(spark):
    data = [(p, dt.datetime(2025, 1, 1), len(c), bytearray(c)) for p, c in ARCHIVES.items()]
    return spark.createDataFrame(data, "path string, modification_time timestamp, length long, content binary")


def test_lines_keep_provenance_and_drop_line_ends(listing):
    got = rows(archive_lines(listing))
    assert ("landing/a2024", "data-rs-2024/2024_T4_NB_SURFACE.txt", 2,
            "01/10/24\ta\tb\tc\t100\t1000\t000003\tNAVIGO\tBus 3\t5") in got
    assert ("landing/a2016", "2016_T1_NB_SURFACE.txt", 2,
            "01/01/2016\t100\t1000\t000004\tÉglise\tContrat Solidarité\t3") in got
    assert not any(p in ("landing/NOTICE.txt", "landing/empty") for p, *_ in got)
    assert len(got) == (3 + 2) + 3 + 3 + (2 + 1)  # a header-only member has one line


def test_canonical_rows_bind_by_name(listing):
    result = landed.landed_records(listing)
    got = rows(result.records)
    assert got == [
        ("landing/a2016", "2016_T1_NB_SURFACE.txt", 2, "01/01/2016", "100", "1000", "000004", "Église",
         "Contrat Solidarité", "3"),
        ("landing/a2019", "data-rs-2019/2019_T1_NB_SURFACE.txt", 2, *ROW),
        ("landing/a2019", "data-rs-2019/2019_T1_NB_SURFACE.txt", 3, "05/03/2019", "100", "1000", "000001",
         "Gare – Église", "Navigo", "Moins de 5"),
        ("landing/a2022", "data-rs-2022/2022_T3_NB_SURFACE.txt", 2, "01/07/2022", "100", "1000", "000002",
         'Ligne A; "express"', "IMAGINE R", "7"),
        ("landing/a2024", "data-rs-2024/2024_T4_NB_SURFACE.txt", 2, "01/10/2024", "100", "1000", "000003", "Bus 3",
         "NAVIGO", "5"),
        ("landing/a2024", "data-rs-2024/2024_T4_NB_SURFACE.txt", 3, "24/10/2024", "100", "1000", "000003",
         "Bus /24", "NAVIGO", ""),
    ]
    assert rows(result.quarantine) == [("landing/a2022", "data-rs-2022/2022_T3_NB_SURFACE.txt", 3, 6, 7)]


def test_layout_report_and_headers(listing):
    report = {(r[0], r[1]): r[2:] for r in landed.landed_layout_report(listing).collect()}
    assert report[("landing/NOTICE.txt", None)] == (False, len(ARCHIVES["landing/NOTICE.txt"]), None, None, None)
    assert report[("landing/empty", None)] == (False, 0, None, None, None)
    assert report[("landing/a2022", "data-rs-2022/2022_T3_NB_SURFACE.txt")][2:] == (";", 7, 3)
    assert report[("landing/a2024", "data-rs-2024/2024_T4_NB_SURFACE.txt")][2:] == ("tab", 10, 3)
    assert report[("landing/a2019", "data-rs-2019/2019_T1_PROFIL_SURFACE.txt")] == (False, 24, None, None, None)
    heads = {(r[0], r[1]): (r[2], list(r[3]), r[4]) for r in landed.fact_file_headers(listing).collect()}
    assert heads[("landing/a2022", "data-rs-2022/2022_T3_NB_SURFACE.txt")] == (";", HEADER, 7)
    assert len(heads) == 5


def test_ingest_stores_both_tables(listing, spark, scratch):
    out = landed.ingest_landed_archives(listing, f"{scratch}/landed")
    assert out.records.count() == 6 and out.quarantine.count() == 1
    assert spark.read.parquet(f"{scratch}/landed-quarantine").count() == 1


def test_reconcile_counts_both_sides(listing, spark):
    from tests.helpers import record, records_df
    recs = records_df(spark, [record("04/03/2019", "000001", "Bus 1", "NAVIGO", "10"),
                              record("01/01/2020", "000009", "Bus 9", "NAVIGO", "4")])
    got = {(r[0], r[1], r[2]): r[3:] for r in
           landed.reconcile_landed_with_records(landed.landed_records(listing).records, recs).collect()}
    assert got[("000001", 2019, 1)] == (12, 10, 2)
    assert got[("000009", 2020, 1)] == (None, 4, None)
    assert got[("000003", 2024, 4)] == (5, None, None)


def test_large_archives_spread_their_lines(listing):
    from raintap.sources.archives import spread_lines

    lines = archive_lines(listing)
    spread = spread_lines(lines, chunk=2)
    assert "RepartitionByExpression" in spread._jdf.queryExecution().logical().toString()
    assert rows(spread) == rows(lines)


def test_members_are_expanded_apart_and_decoys_not_at_all(spark):
    # Made-up members; the decoy's content is damaged, so expanding it would fail.
    names = [f"2019_T{q}_NB_SURFACE.txt" for q in range(1, 5)]
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name in names:
            zf.writestr(name, f"{name}\n" * 3)
        zf.writestr("2019_T1_PROFIL_SURFACE.txt", b"decoy" * 50, zipfile.ZIP_STORED)
    data = buf.getvalue().replace(b"decoydecoy", b"DECOYdecoy")
    listing = spark.createDataFrame([("a", bytearray(data))], "path string, content binary")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = (archive_lines(listing, "NB_SURFACE.txt").withColumn("task", F.spark_partition_id())
               .groupBy("member").agg(F.count("line"), F.min("task"), F.max("task")).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r[0], r[1]) for r in got) == [(n, 3) for n in names]
    assert all(r[2] == r[3] for r in got) and len({r[2] for r in got}) > 1
