"""Column expressions shared by the operators; all run inside the JVM."""

from sylva.functions.columns import (
    digits_to,
    first_set_index,
    has_invalid_indicator,
    keyed_hash,
    keyed_part,
    non_null_strings,
    recode,
    set_count,
    strip_one_cr,
)

__all__ = [
    "digits_to",
    "first_set_index",
    "has_invalid_indicator",
    "keyed_hash",
    "keyed_part",
    "non_null_strings",
    "recode",
    "set_count",
    "strip_one_cr",
]
