"""Column expressions shared by the operators: text, parsing and ranges."""

from sparkwrangle.functions.parse import (
    INT32_MAX,
    INT32_MIN,
    clamp,
    clamp_to_int32,
    parse_date_text,
    parse_number_text,
    is_number_text,
)
from sparkwrangle.functions.text import strip_whitespace, title_case_letter_runs

__all__ = [
    "INT32_MAX",
    "INT32_MIN",
    "clamp",
    "clamp_to_int32",
    "parse_date_text",
    "parse_number_text",
    "is_number_text",
    "strip_whitespace",
    "title_case_letter_runs",
]
