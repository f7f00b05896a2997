"""Secrets in whole texts: fixed patterns, and strings that look random.

Three patterns find assigned passwords and tokens, access keys and long hexadecimal
strings. Everything else that stands in one piece and is long enough is judged by two
character chains: how likely are its neighbouring characters in random strings, and how
likely in ordinary words? Both chains are counted on labelled samples: random strings in
the usual encodings, and the shorter words of a bounded number of documents outside the patterns.

Only DataFrame functions are used.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raintap.llm.sampling import sampled_rows

ASSIGN = (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
ASSIGN_LENGTH = 12

# What the chains judge: unbroken strings of at least this many characters.
PIECE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12,}"

# Those with a digit or a capital after a small letter may be secrets themselves, so they don't stand for ordinary words.
CODED = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=-]*(?:[0-9]|[a-z][A-Z]))[A-Za-z0-9+/_=-]{12,}"

NO_SPANS = "array<struct<start:int,kind:int,end:int,match:string>>"

# Matches whose places are added up together.
BLOCK = 256

KINDS = ("assign", "access", "hex", "random")

# Documents whose words stand for ordinary ones, and random strings of each encoding.
SAMPLE_DOCS = 500
RANDOM_STRINGS = 2000

# Log-odds, in all and per pair of characters, from which a string counts as random.
LEAST_ODDS = 12.0
LEAST_ODDS_EACH = 0.5

# Weight, in pairs, of the back-off.
BACK_OFF = 5.0

_FIRST, _CODES = 32, 95


def _running_totals(part: Column, start: Column) -> Column:
    """``start`` plus the sum of ``part`` up to each of its elements."""
    first = F.struct(start.cast("int").alias("total"), F.array().cast("array<int>").alias("all"))
    return F.aggregate(part, first, lambda seen, x: F.struct(
        (seen["total"] + x).alias("total"), F.concat(seen["all"], F.array(seen["total"] + x)).alias("all")), lambda seen: seen["all"])


def with_spans(rows: DataFrame, name: str, pattern: str, kind: int, least: int = 0) -> DataFrame:
    """``rows`` with the places of all matches in ``text`` as ``name``: ``(start, kind, end, match)``.

    ``least`` is the least length of the pattern's group, if any. Each step is a column of its own, and no
    function called per match refers to the text, so that long texts take time in proportion.
    """
    text = F.col("text")
    rows = rows.withColumn("_has", text.rlike(pattern))
    rows = rows.withColumns({"_found": F.when(F.col("_has"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))),
                             "_between": F.when(F.col("_has"), F.split(text, pattern, -1))})
    # A match starts after all gaps and matches before it. Totals run over blocks first, then within each.
    steps = F.zip_with("_between", F.concat(F.array(F.lit("")), "_found"), lambda gap, match: F.length(gap) + F.length(match))
    rows = rows.withColumn("_steps", steps)
    rows = rows.withColumn("_blocks", F.transform(F.sequence(F.lit(1), F.size("_steps"), F.lit(BLOCK)),
                                                  lambda at: F.slice("_steps", at, BLOCK)))
    sums = F.transform("_blocks", lambda part: F.aggregate(part, F.lit(0), lambda total, x: total + x))
    before = F.concat(F.array(F.lit(0)), _running_totals(sums, F.lit(0)))
    rows = rows.withColumn("_before", F.slice(before, F.lit(1), F.size("_blocks")))
    starts = F.flatten(F.zip_with("_blocks", "_before", _running_totals))
    spans = F.zip_with(F.slice(starts, F.lit(1), F.size("_found")), "_found", lambda start, match: F.struct(
        start.alias("start"), F.lit(kind).alias("kind"), (start + F.length(match)).alias("end"), match.alias("match")))
    if least:
        spans = F.filter(spans, lambda s: F.length(F.regexp_extract(s["match"], pattern, 1)) >= least)
    spans = F.when(F.col("_has"), spans).otherwise(F.array().cast(NO_SPANS))
    return rows.withColumn(name, spans).drop("_has", "_found", "_between", "_steps", "_blocks", "_before")


def _pair(text: Column, at: Column) -> Column:
    """Number of the pair of printable ASCII characters at ``at`` (from 1)."""
    return ((F.ascii(F.substr(text, at, F.lit(1))) - _FIRST) * _CODES
            + F.ascii(F.substr(text, at + 1, F.lit(1))) - _FIRST)


def pair_odds(docs: DataFrame) -> list[float]:
    """Log-odds of every pair of characters, random strings against ordinary words."""
    spark = docs.sparkSession
    digest = F.sha2(F.col("id").cast("string"), 256)
    alike = F.base64(F.unhex(digest))
    random = spark.range(RANDOM_STRINGS).select(F.explode(F.array(
        F.substring(digest, 1, 40), F.substring(alike, 1, 40), F.translate(F.substring(alike, 1, 40), "+/=", "-_"),
        F.upper(F.regexp_replace(alike, "[^A-Za-z0-9]", "")))).alias("piece"), F.lit(1).alias("random"))
    without = F.regexp_replace(F.regexp_replace("text", ASSIGN, " "), f"{ACCESS}|{HEX}|{CODED}", " ")
    sample = sampled_rows(docs.where("text is not null"), "doc_id", SAMPLE_DOCS).select(without.alias("text"))
    ordinary = sample.select(F.explode(F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9+/_=-]{4,}"), F.lit(0)))
                             .alias("piece"), F.lit(0).alias("random"))
    pairs = (random.unionByName(ordinary).where("length(piece) > 1")
             .select("random", F.explode(F.transform(F.sequence(F.lit(1), F.length("piece") - 1),
                                                     lambda at: _pair(F.col("piece"), at))).alias("pair"))
             .groupBy("random", "pair").count())
    counts = [[0.0] * _CODES ** 2, [0.0] * _CODES ** 2]
    for row in pairs.collect():  # at most two numbers for each pair of characters
        counts[row["random"]][row["pair"]] += row["count"]

    def logs(n: list[float]) -> list[float]:
        # A rare first character falls back on how often the second one stands anywhere.
        first = [sum(n[k:k + _CODES]) for k in range(0, len(n), _CODES)]
        second = [(sum(n[k::_CODES]) + 1) / (sum(n) + _CODES) for k in range(_CODES)]
        return [math.log((x + BACK_OFF * second[k % _CODES]) / (first[k // _CODES] + BACK_OFF)) for k, x in enumerate(n)]

    ordinary_logs, random_logs = map(logs, counts)
    return [r - o for r, o in zip(random_logs, ordinary_logs, strict=True)]


def find_secrets(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_assign, n_access, n_hex, n_random, base_sha256, spans)`` of every row of ``docs(doc_id, text)``.

    ``spans`` lists ``kind:start:end`` in code points, end exclusive, by start and then kind, with
    commas between; ``base_sha256`` is the SHA-256 of that list without the random strings. Random
    strings are not listed again if a match of a pattern holds them whole, or if they end in an
    assigned password or token. NULL texts have no secrets.
    """
    # A constant that Spark computes once, not a column of the data.
    odds = F.from_json(F.lit(json.dumps([round(x, 4) for x in pair_odds(docs)])), "array<double>")

    def looks_random(piece: Column) -> Column:
        score = F.aggregate(F.sequence(F.lit(1), F.length(piece) - 1), F.lit(0.0),
                            lambda total, at: total + F.get(odds, _pair(piece, at)))
        return score >= F.greatest(F.lit(LEAST_ODDS), LEAST_ODDS_EACH * (F.length(piece) - 1))

    found = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    found = with_spans(found, "assigned", ASSIGN, 0, ASSIGN_LENGTH)
    found = with_spans(with_spans(found, "keys", ACCESS, 1), "hexes", HEX, 2)
    found = with_spans(found, "pieces", PIECE, 3)
    # Matches of the other two patterns never reach beyond a piece.
    whole = f"^({ACCESS}|{HEX})$"
    random = found.withColumn("pieces", F.filter("pieces", lambda p: ~p["match"].rlike(whole) & looks_random(p["match"])))
    found = random.select(
        "doc_id", F.concat("assigned", "keys", "hexes").alias("base"),
        F.filter("pieces", lambda p: ~F.exists("assigned", lambda b: (p["end"] <= b["end"]) & (b["start"] < p["end"])))
        .alias("more"))

    def listed(spans: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.size("more").cast("long").alias("n_random"), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.concat("base", "more")).alias("spans"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in the whole ``documents`` table."""
    return find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
