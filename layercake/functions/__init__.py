"""Column -> Column building blocks used by the operators."""

from layercake.functions.dates import parse_long_date, try_parse_long_date, utc_day
from layercake.functions.ids import (
    digits_only,
    id_list_decode,
    id_list_encode,
    id_list_split,
    id_list_strip,
    strict_int,
    url_ids,
    url_segment,
)
from layercake.functions.json import body_class, is_usable_json, is_valid_json, results_array
from layercake.functions.text import clean_text, empty_to_null, null_default, recode, trim_spaces

__all__ = [
    "body_class",
    "clean_text",
    "digits_only",
    "empty_to_null",
    "id_list_decode",
    "id_list_encode",
    "id_list_split",
    "id_list_strip",
    "is_usable_json",
    "is_valid_json",
    "null_default",
    "parse_long_date",
    "recode",
    "results_array",
    "strict_int",
    "trim_spaces",
    "try_parse_long_date",
    "url_ids",
    "url_segment",
    "utc_day",
]
