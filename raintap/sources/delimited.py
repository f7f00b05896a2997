"""Parsing delimited text lines whose layout is given by a header line.

The publishers' files drift: tab or ``;`` separators, double-quoted fields
holding the separator (``""`` for a quote), extra columns, reordered columns.
Lines are parsed with Spark SQL expressions against their own file's header,
and fields bind to canonical columns by header name, so one pass handles
every layout at once instead of one scan per layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raintap.functions.cleaning import widen_two_digit_year
from raintap.functions.columns import as_column
from raintap.operators.joins import bounded_broadcast

# Header names of a quarterly fact file, in their usual order.
FACT_HEADER = ("JOUR", "CODE_STIF_TRNS", "CODE_STIF_RES", "CODE_STIF_LIGNE", "LIBELLE_LIGNE",
               "CATEGORIE_TITRE", "NB_VALD")

# Members whose name ends like this are quarterly fact files; hourly-profile files end otherwise.
FACT_SUFFIX = "NB_SURFACE.txt"

# Text between quotes, in which "" stands for a quote. Possessive repeats never backtrack, so that
# fields of any length fit Java's stack.
_QUOTED = '"[^"]*+(?:""[^"]*+)*+"'

# One field with the separator before it. Quotes count only if they open the field and close it.
_FIELD = f"%s({_QUOTED}(?=%s|$)|[^%s]*+)"


def is_fact_member(member: Column | str = "member") -> Column:
    return F.coalesce(as_column(member).endswith(FACT_SUFFIX), F.lit(False))


def delimiter_name(header: Column | str) -> Column:
    """``'tab'`` when the header line holds a tab, else ``';'``."""
    return F.when(as_column(header).contains("\t"), F.lit("tab")).otherwise(F.lit(";"))


def split_fields(line: Column | str, delimiter: Column | str) -> Column:
    """Fields of a line (array of strings), splitting only on separators outside quoted fields.

    Quoted fields lose their quotes and ``""`` becomes ``"``; a quote elsewhere in a field is an
    ordinary character. Empty fields are empty strings, trailing ones included.
    """
    text = as_column(line)
    tab, semi = (F.regexp_extract_all(F.concat(F.lit(s), text), F.lit(_FIELD % (s, s, s)), F.lit(1)) for s in "\t;")
    raw = F.when(as_column(delimiter) == "tab", tab).otherwise(semi)
    return F.transform(raw, lambda f: F.when(
        f.rlike(f"^{_QUOTED}$"),
        F.regexp_replace(F.regexp_extract(f, '(?s)^"(.*)"$', 1), '""', '"')).otherwise(f))


def header_names(line: Column | str, delimiter: Column | str) -> Column:
    """Header fields, trimmed and upper-cased; a byte-order mark before the first name is dropped."""
    return F.transform(split_fields(F.regexp_replace(as_column(line), "^\uFEFF", ""), delimiter),
                       lambda f: F.upper(F.trim(f)))


def member_headers(lines: DataFrame, suffix: str = FACT_SUFFIX) -> DataFrame:
    """``(path, member, delimiter, columns)`` from the first line of every member named like ``suffix``."""
    first = lines.where((F.col("line_no") == 1) & F.col("member").endswith(suffix))
    delim = delimiter_name("line")
    return first.select("path", "member", delim.alias("delimiter"),
                        header_names("line", delim).alias("columns"))


def bind_by_header(lines: DataFrame, headers: DataFrame,
                   names: Sequence[str] = FACT_HEADER, suffix: str = FACT_SUFFIX) -> DataFrame:
    """Data lines of members named like ``suffix`` with fields bound to ``names`` by header position.

    Returns ``path, member, line_no``, one lower-case column per name (NULL when
    the header lacks it), ``n_fields`` and ``n_header``. The header table has one
    row per member and is broadcast after its size is checked.
    """
    data = lines.where((F.col("line_no") > 1) & F.col("member").endswith(suffix))
    h = bounded_broadcast(headers.withColumnsRenamed({"path": "h_path", "member": "h_member"}))
    joined = data.join(h, (data["path"] == h["h_path"]) & (data["member"] == h["h_member"]))
    joined = joined.withColumn("fields", split_fields("line", "delimiter"))
    bound = [F.when(F.array_position("columns", n) > 0,
                    F.try_element_at("fields", F.array_position("columns", n).cast("int")))
             .alias(n.lower()) for n in names]
    return joined.select("path", "member", "line_no", *bound,
                         F.size("fields").alias("n_fields"), F.size("columns").alias("n_header"))


def canonical_fact_rows(bound: DataFrame, names: Sequence[str] = FACT_HEADER) -> DataFrame:
    """Bound lines whose field count matches their header, with two-digit years widened."""
    good = bound.where(F.col("n_fields") == F.col("n_header"))
    cols = [widen_two_digit_year(n.lower()).alias(n.lower()) if n == "JOUR" else F.col(n.lower())
            for n in names]
    return good.select("path", "member", "line_no", *cols)


def misshapen_lines(bound: DataFrame) -> DataFrame:
    """Lines whose field count differs from their header's."""
    return (bound.where(F.col("n_fields") != F.col("n_header"))
            .select("path", "member", "line_no", "n_fields", "n_header"))
