"""Column expressions that turn the publishers' raw text into typed values.

Every function here maps ``Column -> Column`` and uses only built-in Spark SQL
functions, so it stays inside whole-stage code generation and never calls
Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from raintap.functions.columns import as_column

# Service days in the fact files are written day/month/year with a four-digit year.
SERVICE_DAY_FORMAT = "dd/MM/yyyy"
SERVICE_DAY_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"

# Weather observations carry their day as year, month, day without separators.
WEATHER_DAY_FORMAT = "yyyyMMdd"
WEATHER_DAY_SHAPE = r"^[0-9]{8}$"

# A readable validation count: an optional sign and digits, once spaces are trimmed.
COUNT_SHAPE = r"^[+-]?[0-9]+$"

# The value publishers print in place of counts below five.
MASKED_COUNT = "Moins de 5"

# Rain levels: dry below 1 mm, medium from 1 mm, heavy from 15 mm (left-closed bins).
RAIN_SPLITS = (1.0, 15.0)

# Digits of a line code as published.
LINE_CODE_WIDTH = 6

# Ticket categories: (substring of the lower-cased text, canonical name), first match wins.
CATEGORY_RULES = (
    ("solidarit", "contrat solidarite"),
    ("autre", "autre titre"),
)


def parse_day(text: Column | str, fmt: str = SERVICE_DAY_FORMAT,
              shape: str = SERVICE_DAY_SHAPE) -> Column:
    """Date written exactly as ``fmt``, or NULL.

    The shape check rejects one-digit days, two-digit years and ISO dates that a
    lenient parser might accept; the strict parser then rejects impossible
    calendar days such as 31/02.
    """
    c = as_column(text)
    return F.when(c.rlike(shape), F.try_to_date(c, fmt))


def service_day(jour: Column | str = "jour") -> Column:
    """Service day of a fact row (``dd/MM/yyyy``), NULL when unreadable."""
    return parse_day(jour, SERVICE_DAY_FORMAT, SERVICE_DAY_SHAPE)


def weather_day(date: Column | str = "date") -> Column:
    """Day of a weather observation (``yyyyMMdd``), NULL when unreadable."""
    return parse_day(date, WEATHER_DAY_FORMAT, WEATHER_DAY_SHAPE)


def is_readable_count(nb_vald: Column | str = "nb_vald") -> Column:
    """True when the trimmed count is a sign and digits that fit a 32-bit integer."""
    t = F.trim(as_column(nb_vald))
    return F.coalesce(t.rlike(COUNT_SHAPE) & t.try_cast("int").isNotNull(), F.lit(False))


def validation_count(nb_vald: Column | str = "nb_vald", default: int = 0) -> Column:
    """Validation count as ``int``; masked, blank, decimal or overflowing text gives ``default``.

    Text that is not a plain integer (``12.7``, ``1 234``, ``Moins de 5``) is
    unreadable, not rounded or repaired.
    """
    t = F.trim(as_column(nb_vald))
    return F.coalesce(F.when(t.rlike(COUNT_SHAPE), t.try_cast("int")), F.lit(default))


def decimal_comma(text: Column | str, dtype: str = "float") -> Column:
    """Number written with a decimal comma, cast to ``dtype``; NULL when unreadable."""
    return F.translate(as_column(text), ",", ".").try_cast(dtype)


def rainfall_mm(rr: Column | str = "rr") -> Column:
    """Rainfall in mm as a 32-bit float; missing, unreadable or NaN readings count as 0."""
    mm = decimal_comma(rr, "float")
    return F.coalesce(F.nanvl(mm, F.lit(0.0).cast("float")), F.lit(0.0).cast("float")).cast("float")


def rain_bucket(mm: Column | str, splits: Sequence[float] = RAIN_SPLITS) -> Column:
    """Rain level as a double: 0.0 below ``splits[0]``, then one level per split passed.

    Bins are closed on the left, so a reading equal to a split belongs to the
    higher level. Readings below the first split, negative ones included, are
    level 0.
    """
    c = as_column(mm)
    expr = F.lit(0.0)
    for level, bound in enumerate(splits, start=1):
        expr = F.when(c >= F.lit(bound), F.lit(float(level))).otherwise(expr)
    return expr


def canonical_category(text: Column | str = "categorie_titre",
                       rules: Sequence[tuple[str, str]] = CATEGORY_RULES) -> Column:
    """Lower-cased ticket category with the rule names applied; NULL stays NULL."""
    low = F.lower(as_column(text))
    expr = low
    for needle, name in reversed(list(rules)):
        expr = F.when(low.contains(needle), F.lit(name)).otherwise(expr)
    return expr


def line_code(code: Column | str = "code_stif_ligne", width: int = LINE_CODE_WIDTH) -> Column:
    """Line code with its leading zeros restored: digits only are written with at least ``width`` digits.

    Other codes, and NULL, stay as stored.
    """
    c = as_column(code)
    number = F.regexp_replace(c, r"^0+(?=[0-9])", "")
    return F.when(c.rlike(r"^[0-9]+\z"),
                  F.when(F.length(number) < width, F.lpad(number, width, "0")).otherwise(number)).otherwise(c)


def normalized_label(text: Column | str = "libelle_ligne") -> Column:
    """Line label compared loosely: trimmed, inner white space collapsed, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(as_column(text), r"\s+", " ")))


def is_blank(text: Column | str) -> Column:
    """True for a string that is empty or only white space (NULL is not blank)."""
    return as_column(text).rlike(r"^\s*$")


def widen_two_digit_year(jour: Column | str = "jour") -> Column:
    """Rewrite ``dd/MM/yy`` as ``dd/MM/20yy``; any other text is returned unchanged."""
    return F.regexp_replace(as_column(jour), r"^([0-9]{2}/[0-9]{2})/([0-9]{2})$", "$1/20$2")
