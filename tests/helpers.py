"""Builders of small tables shaped like the raw inputs."""

from __future__ import annotations

import datetime as dt

RECORD_SCHEMA = (
    "jour string, code_stif_trns string, code_stif_res string, code_stif_ligne string, "
    "libelle_ligne string, categorie_titre string, nb_vald string, file_name string, published_at timestamp"
)
WEATHER_SCHEMA = (
    "poste string, date string, rr string, tn string, tx string, tm string, um string, ffm string, file_name string"
)

PUBLISHED = dt.datetime(2024, 4, 1, 8, 0, 0)


def record(jour, code, label, category, count, *, trns="100", res="1000", file="data-rs-2023/f.txt",
           published=PUBLISHED):
    return (jour, trns, res, code, label, category, count, file, published)


def weather_row(date, rr, tm="10,0", ffm="2,0", file="meteo"):
    return ("98999001", date, rr, "1,0", "20,0", tm, "70", ffm, file)


def records_df(spark, recs):
    return spark.createDataFrame(recs, RECORD_SCHEMA)


def weather_df(spark, rows):
    return spark.createDataFrame(rows, WEATHER_SCHEMA)
