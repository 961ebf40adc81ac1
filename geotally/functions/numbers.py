"""Number recognition with the rules of Java's ``Double.parseDouble``.

Raw coordinates are accepted exactly when Java's parser would accept them:
the text is first stripped of leading and trailing characters up to U+0020,
then it must be an optionally signed decimal or hexadecimal floating literal
(exponent and a final ``f``, ``F``, ``d`` or ``D`` allowed), ``NaN`` or
``Infinity``.  Spark's own cast is more permissive (it also takes ``inf`` or
``nan`` in any case), so the grammar is checked with a regular expression
and only then is the value cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Java's String.trim() removes: U+0000 to U+0020.
_JAVA_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# The Java floating literal grammar (Double.valueOf), anchored.
_DECIMAL = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?"
_HEX = r"0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?"
JAVA_DOUBLE_PATTERN = rf"^[+-]?(?:NaN|Infinity|{_DECIMAL}|{_HEX})\z"

# A decimal integer: optional sign, ASCII digits only.
DECIMAL_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _java_trim(col: Column) -> Column:
    return F.regexp_replace(col, _JAVA_TRIM, "")


def is_java_double(col: Column) -> Column:
    """True when ``col`` is a number for Java's parser, false otherwise (null stays null)."""
    return _java_trim(col).rlike(JAVA_DOUBLE_PATTERN)


def parse_java_double(col: Column) -> Column:
    """The parsed double, or null when ``col`` is not a Java number.

    NaN and the infinities are kept as values.
    """
    trimmed = _java_trim(col)
    return F.when(trimmed.rlike(JAVA_DOUBLE_PATTERN), trimmed.try_cast("double"))


def parse_decimal_integer(col: Column) -> Column:
    """A BIGINT for text made only of an optional sign and digits, else null.

    Values outside the BIGINT range are null too.
    """
    return F.when(col.rlike(DECIMAL_INTEGER_PATTERN), col.try_cast("bigint"))
