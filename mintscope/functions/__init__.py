"""Column expressions shared by the jobs. All are Spark built-ins, so they
stay inside whole-stage code generation."""

from mintscope.functions.binary import (
    ZERO_ADDRESS, bytes_text, hex_to_binary, short_address,
)
from mintscope.functions.numbers import (
    digits_sort_key, exact_quotient, registry_edition, registry_project, scaled_amount,
)
from mintscope.functions.time import day_of, midnight_before, ts_literal, year_before

__all__ = [
    "ZERO_ADDRESS", "bytes_text", "hex_to_binary", "short_address",
    "digits_sort_key", "exact_quotient", "registry_edition", "registry_project",
    "scaled_amount", "day_of", "midnight_before", "ts_literal", "year_before",
]
