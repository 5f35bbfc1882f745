"""Ids: strict integer casts, URL id segments and the id-list text format.

The exchange format writes an id list as Python prints a list of strings,
``['12', '7']`` or ``[]``; loading strips the brackets and quotes and splits on
commas. The functions here are exact inverses of each other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from layercake.functions.text import col_of
from layercake.model import URL_ID_SEGMENT

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def strict_int(c: Column | str, what: str) -> Column:
    """Cast to a 32-bit integer; a non-null value that does not fit fails the job.

    Works the same whatever ``spark.sql.ansi.enabled`` says.
    """
    c = col_of(c)
    cast = c.try_cast("int")
    return F.when(c.isNotNull() & cast.isNull(), F.raise_error(F.concat(
        F.lit(f"{what}: not a 32-bit integer: "), c.cast("string")))).otherwise(cast)


def url_segment(url: Column | str, index: int = URL_ID_SEGMENT) -> Column:
    """The ``index``-th '/'-separated field of a URL, or NULL if it has fewer fields."""
    return F.get(F.split(col_of(url), "/"), index)


def url_ids(urls: Column | str) -> Column:
    """Array of URL id segments, in order and with repeats (NULL for a short URL)."""
    return F.transform(col_of(urls), lambda u: url_segment(u))


def strict_url_segment(url: Column, what: str) -> Column:
    """The id segment of a URL; a URL with too few fields fails the job."""
    seg = url_segment(url)
    return F.when(seg.isNull(), F.raise_error(F.concat(
        F.lit(f"{what}: URL has no id segment: "), F.coalesce(url, F.lit("NULL"))))).otherwise(seg)


def id_list_encode(ids: Column | str) -> Column:
    """Render an array of id texts as ``['1', '2']`` (or ``[]``); NULL stays NULL."""
    ids = col_of(ids)
    quoted = F.transform(ids, lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def id_list_strip(text: Column | str) -> Column:
    """Delete every '[', ']' and single quote."""
    return F.translate(col_of(text), "[]'", "")


def id_list_split(text: Column | str) -> Column:
    """Split stripped id text on commas; empty text gives an empty array."""
    text = col_of(text)
    return F.when(text == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(text, ","))


def id_list_decode(text: Column | str) -> Column:
    """Inverse of ``id_list_encode``: the id texts (with their surrounding spaces)."""
    return id_list_split(id_list_strip(text))


def digits_only(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits."""
    return col_of(c).rlike(r"^[0-9]+\z")
