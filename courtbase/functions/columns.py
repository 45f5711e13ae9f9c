"""Column expressions shared by every job.

All of these are built-in Spark expressions, so they stay inside whole-stage
codegen. The one exception is :func:`ascii_fold`, which needs Unicode NFKD
decomposition that Spark SQL does not provide; it is an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c: str | Column, places: int) -> Column:
    """Round half away from zero to ``places`` decimals.

    Scaling first and rounding to an integer keeps the result identical to
    ``round(x * 10^n) / 10^n`` on the binary double, so values such as 1.005
    round the way a C ``round`` on the scaled value does.
    """
    scale = float(10**places)
    return F.round(col(c) * F.lit(scale), 0) / F.lit(scale)


def exact_sum(c: str | Column, scale: int) -> Column:
    """Sum of values that sit on a grid of ``1/scale`` (cents, seconds, tenths).

    Each value is snapped to its integer count of grid steps before summing,
    so the total is exact and does not depend on the order in which partial
    sums arrive from tasks; rounding the result afterwards is then stable
    even on ties such as 16.775.
    """
    return F.sum(F.round(col(c) * F.lit(float(scale)))) / F.lit(float(scale))


def exact_mean(c: str | Column, scale: int) -> Column:
    """Mean of values on a ``1/scale`` grid, with the exact sum of :func:`exact_sum`."""
    return F.sum(F.round(col(c) * F.lit(float(scale)))) / F.count(col(c)) / F.lit(float(scale))


def div(a: str | Column, b: str | Column) -> Column:
    """Division that yields NULL on a zero or NULL divisor."""
    return F.try_divide(col(a), col(b))


def blank_to_null(c: str | Column) -> Column:
    """Trim surrounding blanks; an empty result becomes NULL."""
    t = F.trim(col(c))
    return F.when(t == "", F.lit(None)).otherwise(t)


def person_code_from_raw(c: str | Column) -> Column:
    """Person code from a raw live-feed player id.

    Blanks are trimmed and a blank id is NULL. Ids longer than one character
    that start with ``P`` lose exactly that one letter (``PTGB`` gives ``TGB``);
    coach markers such as ``CO_A`` do not start with ``P`` and stay as they are.
    """
    t = blank_to_null(c)
    return F.when((F.length(t) > 1) & t.startswith("P"), F.substr(t, F.lit(2))).otherwise(t)


def contains_ci(haystack: str | Column, needle: str | Column) -> Column:
    """Case-insensitive literal substring test; ``%`` and ``_`` match themselves."""
    return F.instr(F.lower(col(haystack)), F.lower(col(needle))) > 0


def is_flag_set(c: str | Column) -> Column:
    """True exactly when the trimmed raw flag is ``'1'``; NULL and ``'0'`` are false."""
    return F.coalesce(F.trim(col(c)) == "1", F.lit(False))


def season_year(season_code: str | Column) -> Column:
    """The integer year after the competition letter of a season code."""
    return F.regexp_extract(col(season_code), r"^[A-Za-z]+(\d+)$", 1).cast("int")


def competition_of(season_code: str | Column) -> Column:
    """The competition letter(s) in front of the year of a season code."""
    return F.regexp_extract(col(season_code), r"^([A-Za-z]+)", 1)


def _fold(text: str | None) -> str | None:
    if text is None:
        return None
    return unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")


@pandas_udf(T.StringType())
def ascii_fold(s: pd.Series) -> pd.Series:
    """Decompose accented characters (NFKD) and drop what is not ASCII."""
    return s.map(_fold, na_action="ignore")


def name_key(c: str | Column) -> Column:
    """Accent- and case-free match key of a name.

    NFKD fold, upper-case, keep only the letters A to Z and spaces, collapse
    runs of spaces and trim. A name without such letters has the key ''.

    The fold is marked non-deterministic so that Catalyst keeps it in the one
    projection that computes it: otherwise a filter on the key (say, on its
    number of tokens) is pushed below that projection with the UDF inlined,
    and every name crosses into Python twice.
    """
    folded = F.upper(ascii_fold.asNondeterministic()(col(c)))
    letters = F.regexp_replace(folded, r"[^A-Z ]", "")
    return F.trim(F.regexp_replace(letters, r" +", " "))


def first_token(c: str | Column) -> Column:
    """First space-separated token of an already trimmed string, or NULL."""
    t = F.split(col(c), " ").getItem(0)
    return F.when(t == "", F.lit(None)).otherwise(t)
