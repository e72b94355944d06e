"""String expressions: number and year parsing, names, codes and LIKE patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as written in a cell: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.  '1,5', '12.3 e' and 'n.a.'
# are not numbers.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# An integer total as the map service reports it.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# Only ASCII digits: '-', '-5' and '42.0' are not readings.
DIGITS_PATTERN = r"^[0-9]+\z"


def is_blank(c: Column) -> Column:
    """A missing or empty cell."""
    return c.isNull() | (c == F.lit(""))


def parse_decimal(c: Column) -> Column:
    """The cell as a DOUBLE when it is a decimal number, else NULL."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def is_decimal(c: Column) -> Column:
    return F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False))


def year_of(c: Column) -> Column:
    """Year from a period or time cell: its first four characters when all digits.

    '2020', '2020-03', '2020-Q2', '2020.0' and '2020-06-01T00:00:00' give 2020;
    'total', '20X1', 'later' and blanks give NULL.
    """
    head = F.substring(c, 1, 4)
    return F.when(head.rlike(DIGITS_PATTERN), head.try_cast("int"))


def country_of(code: Column) -> Column:
    """Country of a place code: its first two characters, case kept."""
    return F.substring(code, 1, 2)


def clean_name(name: Column) -> Column:
    """Place name for lookups: text before the first '(' with outer white space removed."""
    head = F.substring_index(name, "(", 1)
    return F.regexp_replace(head, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def base_name(path: Column) -> Column:
    """File name without its folders."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def like_prefix_pattern(code: Column) -> Column:
    """LIKE pattern ``code%`` where a backslash in the code stays literal.

    '_' and '%' inside the code keep their wildcard meaning, as in a plain
    ``LIKE code || '%'``.
    """
    return F.concat(F.replace(code, F.lit("\\"), F.lit("\\\\")), F.lit("%"))


def strip_chars(c: Column, chars: str) -> Column:
    """Remove every leading and trailing character found in ``chars``."""
    return F.btrim(c, F.lit(chars))
