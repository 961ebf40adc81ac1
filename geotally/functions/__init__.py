"""Column expressions shared by the operators.

Every helper here returns a :class:`pyspark.sql.Column` built only from
Spark's own SQL functions, so it runs inside whole-stage code generation
and never calls back into Python.
"""

from geotally.functions.numbers import is_java_double, parse_java_double, parse_decimal_integer
from geotally.functions.text import (
    WORD_SEPARATORS,
    decode_tag,
    normalize_word,
    split_tags,
    split_tsv,
    tsv_field_count,
    words,
)
from geotally.functions.time import epoch_day, taken_month, utc_day

__all__ = [
    "WORD_SEPARATORS",
    "decode_tag",
    "epoch_day",
    "is_java_double",
    "normalize_word",
    "parse_decimal_integer",
    "parse_java_double",
    "split_tags",
    "split_tsv",
    "taken_month",
    "tsv_field_count",
    "utc_day",
    "words",
]
