"""Split, parse and normalisation rules of the column expressions."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from geotally.functions import (
    decode_tag,
    epoch_day,
    normalize_word,
    parse_decimal_integer,
    parse_java_double,
    split_tags,
    split_tsv,
    taken_month,
    tsv_field_count,
    words,
)


def one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"x {type_}").select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("De de de,", ["De", "de", "de,"]),
        (" a\t\tb\fc ", ["a", "b", "c"]),
        ("a\x0bb c\xa0d", ["a\x0bb", "c\xa0d"]),
        ("", []),
        ("\f \t", []),
        ("x\r\ny", ["x", "y"]),
    ],
)
def test_words_split_on_five_separators_only(spark, text, expected):
    assert one(spark, words, text) == expected


@pytest.mark.parametrize(
    "tags, expected",
    [
        ("", [""]),
        (",", []),
        (",,,", []),
        ("a,", ["a"]),
        (",a", ["", "a"]),
        ("a,,a", ["a", "", "a"]),
        ("x+y, caf%C3%A9", ["x+y", " caf%C3%A9"]),
        ("Paris,paris, paris", ["Paris", "paris", " paris"]),
    ],
)
def test_tags_follow_java_split(spark, tags, expected):
    assert one(spark, split_tags, tags) == expected


@pytest.mark.parametrize(
    "line, expected, count",
    [
        ("", [""], 0),
        ("\t\t", [""], 0),
        ("a\t\tb\t\t", ["a", "", "b"], 3),
        ("\ta", ["", "a"], 2),
        ("a", ["a"], 1),
    ],
)
def test_tsv_fields_drop_trailing_empties(spark, line, expected, count):
    assert one(spark, split_tsv, line) == expected
    assert one(spark, lambda c: tsv_field_count(split_tsv(c)), line) == count


@pytest.mark.parametrize(
    "raw, expected",
    [
        (" 12.5", 12.5),
        ("1e1", 10.0),
        ("0x1p3", 8.0),
        ("-0x1.8p1", -3.0),
        ("1d", 1.0),
        ("1.5F", 1.5),
        ("\x0b3", 3.0),
        ("3.", 3.0),
        (".5", 0.5),
        ("+1", 1.0),
        ("Infinity", math.inf),
        ("-Infinity", -math.inf),
        ("", None),
        ("n/a", None),
        ("-", None),
        ("null", None),
        ("4,5", None),
        ("inf", None),
        ("nan", None),
        ("INF", None),
        ("1e", None),
        ("0x1", None),
        ("1_000", None),
    ],
)
def test_numbers_follow_java_parse_double(spark, raw, expected):
    assert one(spark, parse_java_double, raw) == expected


def test_nan_is_a_number(spark):
    assert math.isnan(one(spark, parse_java_double, "NaN"))
    assert math.isnan(one(spark, parse_java_double, "+NaN"))


@pytest.mark.parametrize("raw, expected", [("1740784767", 1740784767), ("-5", -5), ("1.0", None), ("", None), ("9" * 30, None)])
def test_decimal_integers(spark, raw, expected):
    assert one(spark, parse_decimal_integer, raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("caf%C3%A9", "café"),
        ("Caf%C3%A9", "café"),
        (" café ", "café"),
        ("CAFÉ", "café"),
        ("new+york", "new york"),
        ("100%", "100%"),
        ("%ZZ", "%zz"),
        ("%FF", "%ff"),
        ("%EF%BF%BD", "�"),
        ("+", ""),
    ],
)
def test_decoded_tags(spark, raw, expected):
    assert one(spark, decode_tag, raw) == expected


@pytest.mark.parametrize(
    "word, expected",
    [("De", "de"), ("de,", "de"), ("«Fin.»", "fin"), ("l'homme", "l'homme"), ("peut-être!", "peut-être"), ("...", "")],
)
def test_normalized_words(spark, word, expected):
    assert one(spark, normalize_word, word) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("2021-05-17 00:27:32.0", "2021-05"),
        ("2021-05-17 00:27:32", "2021-05"),
        ("2021-02-30 00:00:00.0", None),
        ("0000-00-00 00:00:00.0", None),
        ("null", None),
        ("2021-05-17", None),
    ],
)
def test_taken_month(spark, raw, expected):
    assert one(spark, taken_month, raw) == expected


def test_epoch_day_is_utc(spark):
    assert one(spark, epoch_day, 86_399, "bigint") == dt.date(1970, 1, 1)
    assert one(spark, epoch_day, -1, "bigint") == dt.date(1969, 12, 31)
