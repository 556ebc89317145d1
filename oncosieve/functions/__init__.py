"""Column-expression helpers: null-aware rules and record parsers."""

from oncosieve.functions.nullsafe import (
    is_member, null_text, num, paste_key, r_ifelse, safe_ratio, str_c_key,
)
from oncosieve.functions.parse import (
    barcode_cut, file_name, format_map, format_value, info_map, info_value,
    listed_value, pair_part, record_caller, record_sample,
)

__all__ = [
    "is_member", "null_text", "num", "paste_key", "r_ifelse", "safe_ratio", "str_c_key",
    "barcode_cut", "file_name", "format_map", "format_value", "info_map",
    "info_value", "listed_value", "pair_part", "record_caller", "record_sample",
]
