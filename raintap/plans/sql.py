"""Shared DuckDB SQL that states the cleaning rules, used to check queries.

Query modules build their reference SQL by prefixing one of these common
table expressions; the SQL runs over views named after the raw tables.
"""

# Typed fact rows: rec(day, n, category, year, dow, ...raw columns).
RECORDS_CTE = """
rec AS (
  SELECT *,
    CASE WHEN regexp_full_match(jour, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN CAST(try_strptime(jour, '%d/%m/%Y') AS DATE) END AS day,
    coalesce(CASE WHEN regexp_full_match(trim(nb_vald), '[+-]?[0-9]+')
                  THEN TRY_CAST(trim(nb_vald) AS INTEGER) END, 0) AS n,
    CASE WHEN lower(categorie_titre) LIKE '%solidarit%' THEN 'contrat solidarite'
         WHEN lower(categorie_titre) LIKE '%autre%' THEN 'autre titre'
         ELSE lower(categorie_titre) END AS category
  FROM validation_records
),
recd AS (
  SELECT *, CAST(year(day) AS INTEGER) AS yr, CAST(month(day) AS INTEGER) AS mon,
         CAST(dayofweek(day) + 1 AS INTEGER) AS dow
  FROM rec
)"""

# Weather rows: wx(wday, date, rr, mm) with rainfall cleaned to a float.
WEATHER_CTE = """
wx0 AS (
  SELECT *,
    CASE WHEN regexp_full_match(date, '[0-9]{8}')
         THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS wday,
    TRY_CAST(replace(rr, ',', '.') AS FLOAT) AS mm0,
    TRY_CAST(replace(tm, ',', '.') AS DOUBLE) AS tm0,
    TRY_CAST(replace(ffm, ',', '.') AS DOUBLE) AS ffm0
  FROM weather_obs
),
wx AS (
  SELECT *, coalesce(CASE WHEN NOT isnan(mm0) THEN mm0 END, CAST(0 AS FLOAT)) AS mm,
         CASE WHEN NOT isnan(tm0) THEN tm0 END AS tmv,
         CASE WHEN NOT isnan(ffm0) THEN ffm0 END AS ffmv
  FROM wx0
),
wday AS (
  SELECT wday, max(mm) AS mm, max(tmv) AS tm, max(ffmv) AS ffm, count(*) AS wrows
  FROM wx WHERE wday IS NOT NULL GROUP BY wday
)"""

# Row-level join: each fact row with every weather row of its day.
JOINED_CTE = """
joined AS (
  SELECT recd.*, wx.date, wx.rr, coalesce(wx.mm, CAST(0 AS FLOAT)) AS mm,
         CASE WHEN coalesce(wx.mm, 0) >= 15 THEN 2.0
              WHEN coalesce(wx.mm, 0) >= 1 THEN 1.0 ELSE 0.0 END AS bucket
  FROM recd LEFT JOIN wx ON recd.day = wx.wday
)"""

# Daily network totals without weather fan-out, with the day's rainfall.
DAILY_CTE = """
daily AS (
  SELECT day, any_value(yr) AS yr, any_value(mon) AS mon, any_value(dow) AS dow,
         CAST(sum(n) AS BIGINT) AS total, count(*) AS nrec
  FROM recd WHERE day IS NOT NULL GROUP BY day
),
dailyw AS (
  SELECT daily.*, coalesce(wday.mm, CAST(0 AS FLOAT)) AS mm, wday.tm, wday.ffm,
         CASE WHEN coalesce(wday.mm, 0) >= 15 THEN 2.0
              WHEN coalesce(wday.mm, 0) >= 1 THEN 1.0 ELSE 0.0 END AS bucket
  FROM daily LEFT JOIN wday ON daily.day = wday.wday
)"""


def with_ctes(*ctes: str) -> str:
    """``WITH`` clause over the given common table expressions."""
    return "WITH " + ",".join(ctes) + "\n"
