"""Text cleaning: empty to null, defaults, space trimming, category recodes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: Column | str) -> Column:
    """'' becomes NULL; blank or padded text is kept."""
    c = col_of(c)
    return F.nullif(c, F.lit(""))


def null_default(c: Column | str, default: str | None) -> Column:
    """Replace NULL by ``default``; ``None`` keeps the NULL."""
    c = col_of(c)
    return c if default is None else F.coalesce(c, F.lit(default))


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and other white space stay."""
    return F.trim(col_of(c))


def clean_text(c: Column | str, default: str | None) -> Column:
    """Silver text rule: '' counts as NULL, then the default, then the spaces are stripped.

    Defaulting comes first, so blank text becomes '' and not the default.
    """
    return trim_spaces(null_default(empty_to_null(c), default))


def recode(c: Column | str, codes: Mapping[str, Sequence[str]], fallback: str) -> Column:
    """Map upper-cased spellings to a value; anything else, NULL included, gets ``fallback``.

    The input is not trimmed first, so ' Male' does not match 'MALE'.
    """
    upper = F.upper(col_of(c))
    out = None
    for value, spellings in codes.items():
        cond = upper.isin(*spellings)
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return F.lit(fallback) if out is None else out.otherwise(F.lit(fallback))


def over_limit(c: Column | str, limit: int) -> Column:
    """True when the text is longer than ``limit`` characters once trailing spaces are removed."""
    return F.length(F.rtrim(col_of(c))) > F.lit(limit)


def fit_varchar(c: Column | str, limit: int, what: str) -> Column:
    """VARCHAR(n) store rule: excess made only of trailing spaces is cut, other excess fails."""
    c = col_of(c)
    return (
        F.when(over_limit(c, limit), F.raise_error(F.lit(f"value too long for {what} (limit {limit})")))
        .when(F.length(c) > F.lit(limit), F.substring(c, 1, limit))
        .otherwise(c)
    )
