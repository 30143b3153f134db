"""Column expressions shared by the operators: parsing, trimming and codes."""

from promoscope.functions.cleaning import (
    parse_int,
    parse_money,
    strip_blanks,
    trim_text,
)

__all__ = ["parse_int", "parse_money", "strip_blanks", "trim_text"]
