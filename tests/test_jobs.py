"""File-writing jobs: text layouts, refused outputs, fail mode, saved stages and the totals table."""

from __future__ import annotations

import datetime as dt
import glob
import os
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from geotally.plans import jobs, photos, upsert
from geotally.plans.jobs import MalformedInputError
from geotally.sources import read_latest_run, tables


def fresh(scratch_dir, name):
    return os.path.join(scratch_dir, f"{name}-{uuid.uuid4().hex}")


@pytest.fixture(scope="module")
def corpus_text(spark, sf001, scratch_dir):
    path = fresh(scratch_dir, "corpus")
    tables.corpus_lines(spark, sf001).select("value").write.text(path)
    return path


@pytest.fixture(scope="module")
def photo_text(spark, sf001, scratch_dir):
    path = fresh(scratch_dir, "photos")
    tables.photo_lines(spark, sf001).select("value").write.text(path)
    return path


def part_lines(path):
    files = sorted(glob.glob(os.path.join(path, "part-*")))
    return [[line.rstrip("\n") for line in open(f, encoding="utf-8")] for f in files]


def test_word_count_text_is_sorted_and_complete(spark, corpus_text, scratch_dir):
    out = fresh(scratch_dir, "wc")
    counts = jobs.word_count_job(spark, corpus_text, out)
    lines = [line for part in part_lines(out) for line in part]
    words = [line.rsplit("\t", 1)[0] for line in lines]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))
    assert len(lines) == counts.count() == len(set(words))


def test_existing_output_is_refused(spark, corpus_text, scratch_dir):
    out = fresh(scratch_dir, "wc")
    jobs.word_count_job(spark, corpus_text, out)
    with pytest.raises(AnalysisException):
        jobs.word_count_job(spark, corpus_text, out)


def test_sharded_word_count_layout(spark, corpus_text, scratch_dir):
    out = fresh(scratch_dir, "wc3")
    counts = jobs.word_count_sharded_job(spark, corpus_text, out, shards=3)
    parts = part_lines(out)
    assert 1 <= len(parts) <= 3
    seen = set()
    for part in parts:
        words = [line.rsplit("\t", 1)[0] for line in part]
        assert words == sorted(words, key=lambda w: w.encode("utf-8"))
        assert not seen & set(words)
        seen |= set(words)
    assert len(seen) == counts.count()


def test_ranking_lines_are_best_first(spark, photo_text, sf001, scratch_dir):
    out = fresh(scratch_dir, "top")
    ranking = jobs.top_tags_job(spark, photo_text, tables.table_path(sf001, "country_boxes"), out, 8)
    lines = [line for part in part_lines(out) for line in part]
    expected = [f"{r['country']}\t{r['tag']}" for r in ranking.orderBy("country", "rank").collect()]
    assert lines == expected


def test_text_job_equals_table_query(spark, photo_text, sf001, scratch_dir):
    boxes = tables.table_path(sf001, "country_boxes")
    from_text = jobs.country_tag_count_job(spark, photo_text, boxes, fresh(scratch_dir, "ctc"))
    assert sorted(from_text.collect()) == sorted(photos.country_tag_count(spark, sf001).collect())


def test_non_integer_k_is_refused_before_reading(spark, scratch_dir):
    with pytest.raises(TypeError):
        jobs.top_tags_job(spark, "/nonexistent", "/nonexistent", fresh(scratch_dir, "x"), "eight")


def test_fail_mode_stops_before_writing(spark, photo_text, sf001, scratch_dir):
    out = fresh(scratch_dir, "guarded")
    with pytest.raises(MalformedInputError):
        jobs.top_tags_guarded_job(spark, photo_text, tables.table_path(sf001, "country_boxes"), out, 8, "fail")
    assert not os.path.exists(out)


def test_fail_mode_passes_on_clean_lines(spark, sf001, scratch_dir):
    from geotally.operators import guarded_failures
    from geotally.plans.pairs import parsed_lines

    clean = parsed_lines(spark, sf001).join(
        guarded_failures(parsed_lines(spark, sf001)).select("line_id"), "line_id", "left_anti"
    )
    path = fresh(scratch_dir, "clean")
    clean.select("value").write.text(path)
    boxes = tables.table_path(sf001, "country_boxes")
    ranking = jobs.top_tags_guarded_job(spark, path, boxes, fresh(scratch_dir, "g"), 8, "fail")
    assert sorted(ranking.collect()) == sorted(photos.top_tags_guarded(spark, sf001, 8).collect())


def test_two_stage_equals_one_stage_and_stage_serves_any_k(spark, photo_text, sf001, scratch_dir):
    boxes = tables.table_path(sf001, "country_boxes")
    stage = fresh(scratch_dir, "stage")
    two = jobs.top_tags_two_stage_job(spark, photo_text, boxes, stage, fresh(scratch_dir, "t2"), 8, "drop")
    assert sorted(two.collect()) == sorted(photos.top_tags_guarded(spark, sf001, 8).collect())
    three = jobs.rank_stage(spark, stage, fresh(scratch_dir, "t3"), 3)
    assert sorted(three.collect()) == sorted(photos.top_tags_guarded(spark, sf001, 3).collect())


def test_ingest_rerun_replaces_output(spark, sf001, scratch_dir):
    out, quarantine, feed = (fresh(scratch_dir, name) for name in ("typed", "q", "feed"))
    tables.photo_lines(spark, sf001).write.json(feed, timestampFormat=jobs.FEED_TIME_FORMAT)
    boxes = tables.table_path(sf001, "country_boxes")
    first = jobs.photo_feed_ingest_job(spark, feed, boxes, out, quarantine).count()
    second = jobs.photo_feed_ingest_job(spark, feed, boxes, out, quarantine).count()
    total = tables.photo_lines(spark, sf001).count()
    assert first == second
    assert first + read_latest_run(spark, quarantine).count() == total


def test_upsert_applies_each_batch_once(spark, sf001, scratch_dir):
    table = fresh(scratch_dir, "totals")
    once = sorted(upsert.count_batches_upsert(spark, sf001, table).collect())
    again = sorted(upsert.count_batches_upsert(spark, sf001, table).collect())
    assert once == again


def test_upsert_one_by_one_equals_all_at_once(spark, sf001, scratch_dir):
    batches = tables.count_batches(spark, sf001)
    cut = batches.agg(F.percentile_approx(F.unix_micros("delivered_at"), 0.5)).first()[0]
    early = batches.where(F.unix_micros("delivered_at") <= cut)
    table = fresh(scratch_dir, "split")
    upsert.apply_batches(spark, early, table)
    upsert.apply_batches(spark, batches, table)
    stepwise = sorted(upsert.read_totals(spark, table).collect())
    whole = sorted(upsert.count_batches_upsert(spark, sf001, fresh(scratch_dir, "whole")).collect())
    assert stepwise == whole


def test_repeated_step_counts_once(spark, sf001, scratch_dir):
    table = fresh(scratch_dir, "repeated")
    batches = tables.count_batches(spark, sf001)
    upsert.append_sums(batches, table, step=4)
    upsert.append_sums(batches, table, step=4)
    got = sorted(upsert.read_totals(spark, table).collect())
    assert got == sorted(upsert.count_batches_upsert(spark, sf001, fresh(scratch_dir, "ok")).collect())


def test_late_earlier_delivery_replaces_the_newer_one(spark, scratch_dir):
    table = fresh(scratch_dir, "newest-first")
    schema = "batch_id BIGINT, delivered_at TIMESTAMP, country STRING, tag STRING, n BIGINT"
    for step, day in enumerate((2, 1)):
        rows = [(7, dt.datetime(2024, 5, day), "FR", "paris", 5)]
        upsert.append_sums(spark.createDataFrame(rows, schema), table, step=step)
    assert [r["n"] for r in upsert.read_totals(spark, table).collect()] == [5]


def test_ranking_job_refuses_existing_output_before_reading(spark, sf001, scratch_dir):
    out = fresh(scratch_dir, "taken")
    spark.createDataFrame([("x",)], "value string").write.text(out)
    with pytest.raises(FileExistsError):
        jobs.top_tags_job(spark, "/nonexistent", tables.table_path(sf001, "country_boxes"), out, 8)


def test_outputs_are_never_overwritten(spark, sf001, scratch_dir):
    out = fresh(scratch_dir, "dedup")
    from geotally.plans import quality

    quality.photo_dedup(spark, sf001, out)
    first_runs = sorted(p for p in os.listdir(out) if p.startswith("run-"))
    again = quality.photo_dedup(spark, sf001, out)
    runs = sorted(p for p in os.listdir(out) if p.startswith("run-"))
    assert len(runs) == 2 and first_runs[0] in runs
    assert sorted(read_latest_run(spark, out).collect()) == sorted(again.collect())


def test_a_fold_that_breaks_off_or_is_repeated_counts_nothing_twice(spark, sf001, scratch_dir, monkeypatch):
    from geotally.sources import versioned

    batches = tables.count_batches(spark, sf001)
    table = f"{scratch_dir}/folded-totals"
    cuts = batches.selectExpr("percentile_approx(delivered_at, array(0.4, 0.7)) AS c").first()["c"]
    first, second = (batches.where(F.col("delivered_at") <= cut) for cut in cuts)
    upsert.append_sums(first, table, step=0)
    before = sorted(upsert.read_totals(spark, table).collect())

    # The fold writes its rows but stops before its log row, which makes it current.
    with monkeypatch.context() as patched:
        patched.setattr(versioned, "RUNS_SCHEMA", "broken")
        with pytest.raises(Exception):
            versioned.write_run(first.limit(5), f"{table}/folds")
    assert sorted(upsert.read_totals(spark, table).collect()) == before

    upsert.fold_settled(spark, table, cuts[0])
    assert sorted(upsert.read_totals(spark, table).collect()) == before
    # A replay of the step that was folded, then the rest, in which batches are delivered again.
    upsert.append_sums(first, table, step=0)
    assert sorted(upsert.read_totals(spark, table).collect()) == before
    upsert.append_sums(second.join(first, ["batch_id", "delivered_at"], "left_anti"), table, step=1)
    upsert.fold_settled(spark, table)
    upsert.apply_batches(spark, batches, table)
    expected = f"{scratch_dir}/plain-totals"
    upsert.append_sums(batches, expected)
    assert sorted(upsert.read_totals(spark, table).collect()) == sorted(upsert.read_totals(spark, expected).collect())
    totals = spark.read.parquet(versioned.latest_folder(spark, f"{table}/folds")).where("kind = 'total'")
    assert totals.count() == totals.select("country", "tag").distinct().count() > 0
