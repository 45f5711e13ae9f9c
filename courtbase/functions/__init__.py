"""Column-level helpers: rounding, null-safe division, id and name cleaning."""

from courtbase.functions.columns import (
    ascii_fold,
    blank_to_null,
    competition_of,
    contains_ci,
    div,
    exact_mean,
    exact_sum,
    first_token,
    is_flag_set,
    name_key,
    person_code_from_raw,
    rnd,
    season_year,
)

__all__ = [
    "ascii_fold",
    "blank_to_null",
    "competition_of",
    "contains_ci",
    "div",
    "exact_mean",
    "exact_sum",
    "first_token",
    "is_flag_set",
    "name_key",
    "person_code_from_raw",
    "rnd",
    "season_year",
]
