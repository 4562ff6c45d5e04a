"""Column builders: pure expressions that stay inside Spark's code generation."""

from strata.functions.codes import code_map, in_codes
from strata.functions.numbers import (
    is_decimal_text,
    is_plain_integer,
    one_decimal_label,
    parse_percent,
    pearson,
    pearson_of_sums,
    rate_percent,
    round_half_up,
)
from strata.functions.bands import band
from strata.functions.terms import previous_term, term_index

__all__ = [
    "band",
    "code_map",
    "in_codes",
    "is_decimal_text",
    "is_plain_integer",
    "one_decimal_label",
    "parse_percent",
    "pearson",
    "pearson_of_sums",
    "previous_term",
    "rate_percent",
    "round_half_up",
    "term_index",
]
