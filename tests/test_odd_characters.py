"""Words, tags and times with unusual characters or values; all rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from geotally.functions import decode_tag, normalize_word, split_tags
from geotally.functions.time import epoch_day, epoch_timestamp
from geotally.plans import jobs
from geotally.sources import read_key_value_text, tables
from geotally.sources.text import write_sharded_key_value_text
from geotally.streaming import jobs as streams

LINE_ENDS = ["\u0085", "\u2028", "\u2029"]


def value(spark, column, text):
    return spark.createDataFrame([(text,)], "x STRING").select(column(F.col("x"))).first()[0]


@pytest.mark.parametrize("end", [*LINE_ENDS, "\r", "\n"])
def test_only_final_commas_are_trimmed(spark, end):
    assert value(spark, split_tags, f"a,{end}") == ["a", end]
    assert value(spark, split_tags, "a,,b,,") == ["a", "", "b"]
    assert value(spark, split_tags, ",,") == []
    assert value(spark, split_tags, "") == [""]


@pytest.mark.parametrize("end", LINE_ENDS)
def test_punctuation_before_a_line_end_character_stays(spark, end):
    assert value(spark, normalize_word, f"de,{end}") == f"de,{end}"


def test_letters_are_lowered_one_by_one(spark):
    assert value(spark, normalize_word, "ΟΔΟΣ") == "οδοσ"


def test_broken_escapes_keep_the_raw_tag(spark):
    assert value(spark, decode_tag, "50%+discount") == "50%+discount"
    assert value(spark, decode_tag, "caf%C3%A9+noir") == "café noir"


@pytest.mark.parametrize("end", LINE_ENDS)
def test_word_count_keeps_line_end_characters(spark, scratch_dir, end):
    path = os.path.join(scratch_dir, uuid.uuid4().hex)
    spark.createDataFrame([(f"x{end}y z",), (f"x{end}y",)], "value STRING").write.text(path)
    rows = jobs.word_count_job(spark, path, f"{path}-out").collect()
    assert sorted(map(tuple, rows)) == [(f"x{end}y", 2), ("z", 1)]


def test_sharded_text_round_trips_line_ends_and_backslashes(spark, scratch_dir):
    path = os.path.join(scratch_dir, uuid.uuid4().hex)
    rows = [("FR", "a\r\nb", 1), ("FR", "a\\nb", 2), ("FR", "\\b\\", 3), ("FR", "", 4), ("FR", "a b\tc", 5)]
    df = spark.createDataFrame(rows, "country STRING, tag STRING, n BIGINT")
    write_sharded_key_value_text(df, path, ["country", "tag"], "n", 2, escape=True)
    back = read_key_value_text(spark, path, ["country", "tag"], "n", escape=True)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_extreme_times_give_null_or_a_value_but_no_error(spark):
    seconds = [-(1 << 63), -1, 1_700_000_000_000, (1 << 63) - 1]
    df = spark.createDataFrame([(s,) for s in seconds], "s BIGINT")
    row = df.select(
        F.count(epoch_day(F.col("s"))).alias("days"), F.count(epoch_timestamp(F.col("s"))).alias("times")
    ).first()
    assert tuple(row) == (2, 2)


@pytest.mark.parametrize("files", [1, None])
def test_odd_upload_times_lose_no_other_line(spark, scratch_dir, files):
    path = os.path.join(scratch_dir, uuid.uuid4().hex)
    base = dt.datetime(2024, 5, 1)

    def line(number, hours, uploaded):
        fields = [str(number), "o", "", "", str(uploaded), "", "", "", "t", "", "5", "5"]
        return (number, "f", base + dt.timedelta(hours=hours), "\t".join(fields))

    epoch = int(base.replace(tzinfo=dt.timezone.utc).timestamp())
    first = [line(1, 0, epoch * 1000), line(2, 0, -(1 << 63))]
    rest = [line(3 + h, h, epoch + 3600 * h) for h in range(20)]
    for rows in (first, rest):
        spark.createDataFrame(rows, tables.PHOTO_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/in")
    box = [(0, "FR", 0.0, 0.0, 10.0, 10.0, 5.0, 5.0)]
    boxes = spark.createDataFrame(box, tables.COUNTRY_BOXES_SCHEMA)
    streams.start_upload_windows(
        spark, f"{path}/in", boxes, f"{path}/cp", f"{path}/out", files_per_trigger=files
    ).awaitTermination()
    hours = {r["window_start"]: r["n"] for r in spark.read.parquet(f"{path}/out").collect()}
    # Lines 1 and 2 count by their arrival, in the first hour like line 3; windows up to six hours before the last line are closed.
    expected = {base + dt.timedelta(hours=h): 3 if h == 0 else 1 for h in range(13)}
    assert {k: n for k, n in hours.items() if k.year == 2024} == expected
