"""Hand-kept availability corrections.

The file is CSV text with the header ``player,status,note``. Comment lines
(first non-blank character ``#``) and blank lines are dropped before parsing.
A row with more than three fields or an unknown status fails the whole job:
a correction that silently loses half its note, or applies a status nobody
defined, is worse than no correction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Statuses a correction may carry; all but "available" take the player off boards.
EXCLUDING_STATUSES = ["left_league", "retired", "unavailable"]
VALID_STATUSES = EXCLUDING_STATUSES + ["available"]

# A value that cannot occur in the file, so that an empty CSV field reads as ''
# and only an absent field reads as NULL.
_ABSENT = "\u0000absent\u0000"


class OverrideError(ValueError):
    """A correction that cannot be applied."""


def strip_ws(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def override_rows(lines: DataFrame) -> DataFrame:
    """Parsed data rows (lazy, unvalidated): player, status, note, extra, line_no."""
    kept = lines.where(~F.ltrim(F.col("line")).startswith("#") & (strip_ws("line") != ""))
    header = kept.agg(F.min("line_no").alias("header_no"))
    body = kept.join(F.broadcast(header), F.col("line_no") > F.col("header_no")).drop("header_no")
    parsed = body.select(
        "line_no",
        F.from_csv(
            "line",
            "player STRING, status STRING, note STRING, extra STRING",
            {"nullValue": _ABSENT, "emptyValue": "", "quote": '"', "escape": '"'},
        ).alias("f"),
    )
    return parsed.select(
        "line_no",
        strip_ws("f.player").alias("player"),
        F.lower(strip_ws("f.status")).alias("status"),
        F.coalesce(strip_ws("f.note"), F.lit("")).alias("note"),
        F.col("f.extra").alias("extra"),
    ).where(F.coalesce(F.col("player"), F.lit("")) != "")


def read_overrides(lines: DataFrame) -> DataFrame:
    """Clean correction rows from ``(line_no, line)``; raises on a bad row.

    The validation is one small aggregate action; the rows themselves stay a
    lazy DataFrame.
    """
    rows = override_rows(lines)
    bad = rows.where(F.col("extra").isNotNull() | ~F.col("status").isin(VALID_STATUSES) | F.col("status").isNull())
    problems = (
        bad.orderBy("line_no")
        .select(
            F.when(F.col("extra").isNotNull(), F.concat(F.col("player"), F.lit(": more than three fields; quote any field that holds a comma")))
            .otherwise(F.concat(F.col("player"), F.lit(": unknown status '"), F.coalesce("status", F.lit("")), F.lit("'")))
            .alias("msg")
        )
        .collect()
    )
    if problems:
        raise OverrideError("; ".join(r.msg for r in problems))
    return rows.select("player", "status", "note")
