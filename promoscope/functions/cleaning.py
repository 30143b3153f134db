"""Parsing of raw text values into typed columns.

Every rule here is a built-in Spark expression, so cleaning stays inside
whole-stage code generation and never crosses into Python.

* Integers: surrounding spaces and tabs are ignored; the rest must be an
  optional sign followed by digits and fit the target type. Anything else
  ('n/a', blank, '1.5', '1e2', overflow) is NULL.
* Money: surrounding spaces and tabs are ignored; a signed decimal number,
  optionally in scientific notation, rounded half-up to cents. Text that is
  not a number ('n/a', blank, '4,25') or that overflows decimal(10,2) is NULL.

``try_cast`` already rejects inner junk ('1.5' or '1e2' as an integer, '4,25'
as money), but it would also strip other whitespace and control characters
around a value. So the first and last character are checked to be ones a
number may start or end with, and only then is the value cast. This keeps
the rules exact while avoiding a pattern match per value, and it spares the
cast its exception path for most invalid text.
* Text: only leading and trailing spaces are removed; tabs and inner spaces
  stay, and case is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promoscope.schemas import MONEY

_BLANKS = " \t"
_DIGITS = tuple("0123456789")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.btrim(_col(c), F.lit(_BLANKS))


def trim_text(c: Column | str) -> Column:
    """Remove leading and trailing spaces only; NULL stays NULL."""
    return F.trim(_col(c))


def _edges_are(s: Column, first: tuple[str, ...], last: tuple[str, ...]) -> Column:
    return F.substring(s, 1, 1).isin(*first) & F.substring(s, -1, 1).isin(*last)


def parse_int(c: Column | str, data_type: T.DataType) -> Column:
    """Strict integer parse into ``data_type``; invalid or overflowing text is NULL."""
    s = strip_blanks(c)
    return F.when(_edges_are(s, _DIGITS + ("+", "-"), _DIGITS), s.try_cast(data_type))


def parse_money(c: Column | str) -> Column:
    """Parse a money amount into decimal(10,2), half-up to cents; invalid text is NULL."""
    s = strip_blanks(c)
    return F.when(_edges_are(s, _DIGITS + ("+", "-", "."), _DIGITS + (".",)), s.try_cast(MONEY))

