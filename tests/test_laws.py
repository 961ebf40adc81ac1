"""Laws that the query descriptions state: idempotence, coverage, sums and ordering."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from geotally.plans import corpus, photos, quality
from geotally.sources import tables


def test_dedup_of_dedup_changes_nothing(spark, sf001, scratch_dir):
    first = quality.photo_dedup(spark, sf001, os.path.join(scratch_dir, f"d1-{uuid.uuid4().hex}"))
    again = quality.latest_line_per_photo(first.drop("photo_id").join(first.select("line_id", "photo_id"), "line_id"))
    assert sorted(again.select(*first.columns).collect()) == sorted(first.collect())


def test_quarantine_and_geocoded_lines_cover_every_line_once(spark, sf001, scratch_dir):
    quarantined = quality.photo_quarantine(spark, sf001, os.path.join(scratch_dir, f"q-{uuid.uuid4().hex}"))
    located = photos.reverse_geocode(spark, sf001).where("country IS NOT NULL").select("line_id")
    ids = quarantined.select("line_id").unionAll(located)
    total = tables.photo_lines(spark, sf001).count()
    assert ids.count() == total
    assert ids.distinct().count() == total


def test_volume_counts_sum_to_corpus_counts(spark, sf001):
    by_volume = corpus.word_counts_by_volume(spark, sf001).groupBy("word").agg(F.sum("n").alias("n"))
    assert sorted(by_volume.collect()) == sorted(corpus.word_count(spark, sf001).collect())


def test_daily_counts_never_exceed_totals(spark, sf001):
    daily = photos.daily_tag_counts(spark, sf001).groupBy("country", "tag").agg(F.sum("n").alias("daily"))
    joined = daily.join(photos.country_tag_count(spark, sf001), ["country", "tag"])
    assert joined.count() == daily.count()
    assert joined.where(F.col("daily") > F.col("n")).count() == 0


def test_normalized_counts_ignore_case_and_outer_punctuation(spark, scratch_dir):
    from geotally.operators import count_by, tokenize
    from geotally.functions import normalize_word

    # Made-up lines: the same words upper-cased and wrapped in punctuation.
    plain = spark.createDataFrame([("de la mer",), ("l'homme peut-être",)], "value string")
    noisy = spark.createDataFrame([("«DE», La. MER!",), ("(L'HOMME) peut-être…",)], "value string")

    def counts(lines):
        words = tokenize(lines).select(normalize_word(F.col("word")).alias("word")).where("word <> ''")
        return sorted(count_by(words, ["word"]).collect())

    assert counts(plain) == counts(noisy)


def test_job_counters_are_ordered(spark, sf001):
    row = photos.tag_job_counters(spark, sf001).first()
    assert row["input_lines"] >= row["kept_lines"]
    assert row["emitted_pairs"] >= row["partial_rows"] >= row["groups"]
    words = corpus.corpus_job_counters(spark, sf001).first()
    assert words["emitted_words"] == corpus.tokenize_lines(spark, sf001).count()
