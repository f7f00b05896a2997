"""Reading extracted fact files and station files written by the test."""

import os

from raintap.plans.landed import fact_text_files
from raintap.sources.tables import read_weather_files
from raintap.sources.text_lines import numbered_lines
from tests.conftest import rows


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_fact_files_in_folders_and_loose(spark, scratch):
    header = "JOUR\tCODE_STIF_TRNS\tCODE_STIF_RES\tCODE_STIF_LIGNE\tLIBELLE_LIGNE\tCATEGORIE_TITRE\tNB_VALD\n"
    _write(f"{scratch}/data-rs-2019/2019_T1_NB_SURFACE.txt",
           (header + "04/03/2019\t100\t1000\t000001\tBus 1\tNAVIGO\t12\r\n").encode())
    _write(f"{scratch}/2023_T1_NB_SURFACE.txt",
           (header.replace("\t", ";") + '01/01/2023;100;1000;000002;"A;B";Navigo;5\n').encode("iso-8859-1"))
    _write(f"{scratch}/data-rs-2019/2019_T1_PROFIL_SURFACE.txt", b"JOUR\tHEURE\n04/03/2019\t8\n")
    got = sorted(r[1:] for r in rows(fact_text_files(spark, scratch).records))
    assert got == [("2019_T1_NB_SURFACE.txt", 2, "04/03/2019", "100", "1000", "000001", "Bus 1", "NAVIGO", "12"),
                   ("2023_T1_NB_SURFACE.txt", 2, "01/01/2023", "100", "1000", "000002", "A;B", "Navigo", "5")]


def test_station_files(spark, scratch):
    # Made-up observations in the station's file layout.
    _write(f"{scratch}/meteo-2019", b"POSTE;DATE;RR;TN;TX;TM;UM;FFM\n98999001;20190101;0,4;1,0;5,0;3,0;80;2,1\n"
                                    b"98999001;20190102;;1,0;5,0;;81;2,0\n")
    _write(f"{scratch}/meteo-2020", b"poste;date;rr;tn;tx;tm;um;ffm;extra\n98999001;20200101;3,2;0,0;4,0;2,0;90;5,0;x\n")
    got = rows(read_weather_files(spark, scratch))
    assert got == [("98999001", "20190101", "0,4", "1,0", "5,0", "3,0", "80", "2,1", "meteo-2019"),
                   ("98999001", "20190102", "", "1,0", "5,0", "", "81", "2,0", "meteo-2019"),
                   ("98999001", "20200101", "3,2", "0,0", "4,0", "2,0", "90", "5,0", "meteo-2020")]


def test_station_files_with_different_column_orders(spark, scratch):
    # Made-up observations: rainfall and minimum temperature change places.
    _write(f"{scratch}/meteo-2019", b"POSTE;DATE;RR;TN\n98999001;20190101;0,4;1,0\n")
    _write(f"{scratch}/meteo-2020", b"POSTE;DATE;TN;RR\r\n98999001;20200101;-3,5;7,2\r\n98999001;20200102;mq;1,0\r\n")
    got = read_weather_files(spark, scratch, null_value="mq").select("date", "rr", "tn", "tx")
    assert rows(got) == [("20190101", "0,4", "1,0", None), ("20200101", "7,2", "-3,5", None),
                         ("20200102", "1,0", None, None)]


def test_large_files_are_numbered_across_the_tasks_that_read_them(spark, scratch):
    big = [f"line {i} {'x' * (i % 90)}" for i in range(1, 20_001)]
    _write(f"{scratch}/in/a folder/big.txt", "\n".join(big).encode())
    _write(f"{scratch}/in/latin.txt", "é\r\n\r\nplain\n".encode("iso-8859-1"))
    _write(f"{scratch}/in/utf8.txt", "é;ü\n".encode())
    _write(f"{scratch}/in/empty.txt", b"")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        text = numbered_lines(spark, f"{scratch}/in", glob="*.txt")
        assert text.lines.rdd.getNumPartitions() > 5
        got = sorted(r[1:] for r in text.lines.collect())
        heads = sorted(r[1:] for r in text.first_lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    small = [("latin.txt", 1, "é"), ("latin.txt", 2, ""), ("latin.txt", 3, "plain"), ("utf8.txt", 1, "é;ü")]
    assert got == [("big.txt", i, line) for i, line in enumerate(big, start=1)] + small
    assert heads == [("big.txt", 1, big[0]), ("latin.txt", 1, "é"), ("utf8.txt", 1, "é;ü")]


def test_quoted_fields_of_any_length(spark, scratch):
    label = 'He said ""x"";\t' * 10_000
    header = "JOUR;CODE_STIF_TRNS;CODE_STIF_RES;CODE_STIF_LIGNE;LIBELLE_LIGNE;CATEGORIE_TITRE;NB_VALD\n"
    _write(f"{scratch}/2022_T3_NB_SURFACE.txt", (header + f'01/07/2022;1;2;3;"{label}";Navigo;5\n').encode())
    [row] = fact_text_files(spark, scratch).records.collect()
    assert row["libelle_ligne"] == label.replace('""', '"') and row["nb_vald"] == "5"
