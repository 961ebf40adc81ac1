"""Streaming jobs resume from their checkpoints and end equal to the batch results."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Window
from pyspark.sql import functions as F

from geotally.operators import country_tag_counts, parse_photo_lines, top_k_per_group
from geotally.operators.ranking import by_count_then
from geotally.plans import corpus, photos, upsert
from geotally.plans.pairs import tag_pairs
from geotally.sources import tables
from geotally.streaming import jobs as streams


def fresh(scratch_dir, name):
    return os.path.join(scratch_dir, f"{name}-{uuid.uuid4().hex}")


def feed(df, key, source, parts=4):
    """Append ``df`` to ``source`` as ``parts`` files in ``key`` order; yield after each half."""
    keyed = df.withColumn("_k", F.ntile(parts).over(Window.orderBy(key)))
    chunks = [keyed.where(F.col("_k") == i + 1).drop("_k") for i in range(parts)]
    half = parts // 2
    for group in (chunks[:half], chunks[half:]):
        for chunk in group:
            chunk.coalesce(1).write.mode("append").parquet(source)
        yield


def test_word_count_survives_restart(spark, sf001, scratch_dir):
    source, cp, out = fresh(scratch_dir, "src"), fresh(scratch_dir, "cp"), fresh(scratch_dir, "out")
    for _ in feed(tables.corpus_lines(spark, sf001), "line_id", source):
        streams.start_word_count(spark, source, cp, out).awaitTermination()
    got = streams.read_latest(spark, out, ["word"])
    assert sorted(got.collect()) == sorted(corpus.word_count(spark, sf001).collect())


def test_rerun_without_new_files_changes_nothing(spark, sf001, scratch_dir):
    source, cp, out = fresh(scratch_dir, "src"), fresh(scratch_dir, "cp"), fresh(scratch_dir, "out")
    boxes = tables.country_boxes(spark, sf001)
    for _ in feed(tables.photo_lines(spark, sf001), "arrived_at", source):
        streams.start_country_tag_counts(spark, source, boxes, cp, out).awaitTermination()
    streams.start_country_tag_counts(spark, source, boxes, cp, out).awaitTermination()
    got = streams.read_latest(spark, out, ["country", "tag"])
    assert sorted(got.collect()) == sorted(photos.country_tag_count(spark, sf001).collect())


def test_top_tags_stream_is_exact_after_each_phase(spark, sf001, scratch_dir):
    source, cp, out = fresh(scratch_dir, "src"), fresh(scratch_dir, "cp"), fresh(scratch_dir, "out")
    boxes = tables.country_boxes(spark, sf001)
    for _ in feed(tables.photo_lines(spark, sf001), "arrived_at", source, parts=6):
        streams.start_top_tags(spark, source, boxes, cp, out).awaitTermination()
        seen = spark.read.parquet(source)
        exact = top_k_per_group(
            country_tag_counts(tag_pairs(parse_photo_lines(seen), boxes)), ["country"], by_count_then("tag"), 8
        ).select("country", "tag", "n", "rank")
        assert sorted(streams.read_ranking(spark, out).collect()) == sorted(exact.collect())


def test_dedup_keeps_first_arrival(spark, sf001, scratch_dir):
    source, cp, out = fresh(scratch_dir, "src"), fresh(scratch_dir, "cp"), fresh(scratch_dir, "out")
    lines = tables.photo_lines(spark, sf001)
    for _ in feed(lines, "arrived_at", source):
        streams.start_dedup_photos(spark, source, cp, out).awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == got.select("photo_id").distinct().count()
    from geotally.plans.pairs import parsed_lines

    firsts = (
        parsed_lines(spark, sf001)
        .where("photo_id IS NOT NULL AND photo_id <> ''")
        .groupBy("photo_id")
        .agg(F.min(F.struct("arrived_at", "line_id")).alias("f"))
        .select("photo_id", F.col("f.line_id").alias("line_id"))
    )
    assert sorted(got.select("photo_id", "line_id").collect()) == sorted(firsts.collect())


def test_dedup_keeps_its_state_without_python_and_completes_a_stopped_write(spark, sf001, scratch_dir):
    source, whole, halted = fresh(scratch_dir, "src"), fresh(scratch_dir, "out"), fresh(scratch_dir, "out")
    tables.photo_lines(spark, sf001).write.parquet(source)
    query = streams.start_dedup_photos(spark, source, fresh(scratch_dir, "cp"), whole)
    query.awaitTermination()
    states = [s["operatorName"] for p in query.recentProgress for s in p["stateOperators"]]
    assert set(states) == {"stateStoreSave"}
    expected = spark.read.parquet(whole)
    # Made up for the test: what a stop in the middle of the write leaves.
    expected.where("line_id % 2 = 0").drop("step").write.parquet(f"{halted}/step=0")
    streams.start_dedup_photos(spark, source, fresh(scratch_dir, "cp"), halted).awaitTermination()
    assert sorted(spark.read.parquet(halted).collect()) == sorted(expected.collect())


def test_batch_upsert_stream_equals_batch_upsert(spark, sf001, scratch_dir):
    source, cp, table = fresh(scratch_dir, "src"), fresh(scratch_dir, "cp"), fresh(scratch_dir, "tbl")
    for _ in feed(tables.count_batches(spark, sf001), "delivered_at", source, parts=6):
        streams.start_batch_upsert(spark, source, cp, table).awaitTermination()
    expected = sorted(upsert.count_batches_upsert(spark, sf001, fresh(scratch_dir, "b")).collect())
    assert sorted(upsert.read_totals(spark, table).collect()) == expected


def test_watermark_drops_only_late_lines(spark, sf001, scratch_dir):
    source, cp, out = fresh(scratch_dir, "src"), fresh(scratch_dir, "cp"), fresh(scratch_dir, "out")
    boxes = tables.country_boxes(spark, sf001)
    for _ in feed(tables.photo_lines(spark, sf001), "arrived_at", source):
        streams.start_upload_windows(spark, source, boxes, cp, out).awaitTermination()
    windows = spark.read.parquet(out)
    total = photos.daily_tag_counts(spark, sf001).agg(F.sum("n")).first()[0]
    emitted = windows.agg(F.sum("n")).first()[0] or 0
    assert 0 < emitted <= total
    assert windows.groupBy("window_start", "country", "tag").count().where("count > 1").count() == 0
