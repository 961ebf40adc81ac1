"""Structured Streaming versions of the counting jobs.

Inputs are folders that keep receiving Parquet files (the photo feed, the
corpus, delivered count batches), read with a fixed schema in arrival
(modification time) order.  A micro-batch takes all files that have arrived,
or at most ``files_per_trigger``.  Every query
keeps its progress and state in a checkpoint folder, so a stopped query
restarts where it left off and counts each line exactly once:

* running aggregates keep their totals in the state store and emit only the
  keys a micro-batch changed (``update`` mode); ``foreachBatch`` appends
  those rows, tagged with the micro-batch id, to a changelog table, and
  :func:`read_latest` gives the current value of every key.  A replayed
  micro-batch appends the same rows again, which reading ignores;
* the running top K per country is kept incrementally: counts only grow,
  so the new top K lies within the previous top K and the keys the
  micro-batch changed; each micro-batch ranks just those and writes a new
  version of a small table (a replayed micro-batch finds its version done);
* row streams (typed photos, quarantine, closed windows) append to Parquet
  file sinks, whose commit log makes them exactly-once;
* deduplicated photos go to one folder per micro-batch, which a replayed
  micro-batch only completes;
* delivered count batches add their sums to the totals table of
  :mod:`geotally.plans.upsert`, tagged with the micro-batch id.

Each ``start_*`` function returns the started :class:`StreamingQuery`.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geotally.functions import parse_decimal_integer
from geotally.functions.time import epoch_timestamp
from geotally.operators import count_by, parse_photo_lines, top_k_per_group, tokenize
from geotally.operators.ranking import by_count_then
from geotally.plans.jobs import quarantined_short_lines, typed_photos
from geotally.plans.pairs import tag_pairs
from geotally.plans.upsert import append_sums, fold_settled
from geotally.sources import latest_folder, latest_run, tables, write_run
from geotally.sources.versioned import read_parquet_or_none


def _stream(spark: SparkSession, path: str, schema: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def photo_line_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    return _stream(spark, path, tables.PHOTO_LINES_SCHEMA, files_per_trigger)


def corpus_line_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    return _stream(spark, path, tables.CORPUS_LINES_SCHEMA, files_per_trigger)


def count_batch_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    return _stream(spark, path, tables.COUNT_BATCHES_SCHEMA, files_per_trigger)


def _start(writer, available_now: bool, interval: str) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


EPOCH = "_batch"


def _append_changes(path: str, shape=None):
    """foreachBatch sink appending the changed rows of a micro-batch, tagged with its id."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = shape(batch) if shape else batch
        rows.withColumn(EPOCH, F.lit(epoch_id).cast("bigint")).write.mode("append").parquet(path)

    return write


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current value of every key of a changelog table: its row from the latest micro-batch."""
    changes = spark.read.parquet(path)
    values = [c for c in changes.columns if c not in keys and c != EPOCH]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), EPOCH).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])


def _running(
    aggregate: DataFrame,
    checkpoint_path: str,
    result_path: str,
    shape=None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    writer = (
        aggregate.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_append_changes(result_path, shape))
    )
    return _start(writer, available_now, interval)


def start_word_count(
    spark: SparkSession,
    source_path: str,
    checkpoint_path: str,
    result_path: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running word counts of the corpus lines arriving in ``source_path``."""
    counts = count_by(tokenize(corpus_line_stream(spark, source_path, files_per_trigger).select("value")), ["word"])
    return _running(counts, checkpoint_path, result_path, available_now=available_now)


def _lenient_stream_pairs(
    spark: SparkSession, source_path: str, boxes: DataFrame, files_per_trigger: int | None, keep=()
) -> DataFrame:
    lines = parse_photo_lines(photo_line_stream(spark, source_path, files_per_trigger))
    return tag_pairs(lines, boxes, "lenient", keep=keep)


def start_country_tag_counts(
    spark: SparkSession,
    source_path: str,
    boxes: DataFrame,
    checkpoint_path: str,
    result_path: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running lenient (country, tag) counts over the photo feed; unreadable lines are skipped."""
    counts = count_by(_lenient_stream_pairs(spark, source_path, boxes, files_per_trigger), ["country", "tag"])
    return _running(counts, checkpoint_path, result_path, available_now=available_now)


RANKING_SCHEMA = "country STRING, tag STRING, n BIGINT, rank BIGINT"


def read_ranking(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed version of a running top-K table."""
    folder = latest_folder(spark, path)
    if folder is None:
        return spark.createDataFrame([], RANKING_SCHEMA)
    return spark.read.schema(RANKING_SCHEMA).parquet(folder)


def start_top_tags(
    spark: SparkSession,
    source_path: str,
    boxes: DataFrame,
    checkpoint_path: str,
    result_path: str,
    k: int = 8,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Continuously updated top K tags per country over the photo feed.

    Each micro-batch receives only the (country, tag) counts it changed.
    Counts never decrease, so a tag outside the previous top K that did not
    change cannot enter it: ranking the previous top K together with the
    changed counts gives the exact new top K, without reading all counts.
    """
    counts = count_by(_lenient_stream_pairs(spark, source_path, boxes, files_per_trigger), ["country", "tag"])

    def merge(changed: DataFrame, epoch_id: int) -> None:
        session = changed.sparkSession
        done = latest_run(session, result_path)
        if done is not None and done >= epoch_id:
            return
        previous = read_ranking(session, result_path).select("country", "tag", "n")
        candidates = previous.unionByName(changed.select("country", "tag", "n")).groupBy("country", "tag").agg(
            F.max("n").alias("n")
        )
        ranked = top_k_per_group(candidates, ["country"], by_count_then("tag"), k, salt_cols=["tag"])
        write_run(ranked.select("country", "tag", "n", "rank"), result_path, run=epoch_id)

    writer = (
        counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(merge)
    )
    return _start(writer, available_now, "1 minute")


def start_hourly_tag_counts(
    spark: SparkSession,
    source_path: str,
    boxes: DataFrame,
    checkpoint_path: str,
    result_path: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Tag occurrences per country in one-hour arrival windows; late lines still count."""
    pairs = _lenient_stream_pairs(spark, source_path, boxes, files_per_trigger, keep=["arrived_at"])
    counts = pairs.groupBy(F.window("arrived_at", "1 hour"), "country", "tag").agg(F.count(F.lit(1)).alias("n"))

    def flatten(batch: DataFrame) -> DataFrame:
        return batch.select(F.col("window.start").alias("window_start"), "country", "tag", "n")

    return _running(counts, checkpoint_path, result_path, shape=flatten, available_now=available_now)


def start_tag_first_seen(
    spark: SparkSession,
    source_path: str,
    boxes: DataFrame,
    checkpoint_path: str,
    result_path: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """When each tag first appeared in each country, with the line and the running count."""
    pairs = _lenient_stream_pairs(spark, source_path, boxes, files_per_trigger, keep=["arrived_at"])
    first = pairs.groupBy("country", "tag").agg(
        F.min(F.struct("arrived_at", "line_id")).alias("first"), F.count(F.lit(1)).alias("n")
    )

    def flatten(batch: DataFrame) -> DataFrame:
        return batch.select(
            "country",
            "tag",
            F.col("first.arrived_at").alias("first_arrived"),
            F.col("first.line_id").alias("first_line_id"),
            "n",
        )

    return _running(first, checkpoint_path, result_path, shape=flatten, available_now=available_now)


def start_upload_windows(
    spark: SparkSession,
    source_path: str,
    boxes: DataFrame,
    checkpoint_path: str,
    result_path: str,
    lateness: str = "6 hours",
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Hourly tag counts by upload time, emitted once a window closes; later lines are dropped.

    The watermark trails the greatest event time seen by ``lateness``; a
    window is final and appended to the Parquet sink when the watermark
    passes its end.  A line's event time is its upload time or, if earlier,
    its arrival, which also stands in for a number that no timestamp can hold:
    an upload time in the future cannot close windows that other
    lines still belong to.
    """
    pairs = _lenient_stream_pairs(spark, source_path, boxes, files_per_trigger, keep=["uploaded_raw", "arrived_at"])
    uploaded = parse_decimal_integer(F.col("uploaded_raw"))
    timed = pairs.where(uploaded.isNotNull()).withColumn("uploaded_at", F.least(epoch_timestamp(uploaded), "arrived_at"))
    counts = (
        timed.withWatermark("uploaded_at", lateness)
        .groupBy(F.window("uploaded_at", "1 hour"), "country", "tag")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("window.start").alias("window_start"), "country", "tag", "n")
    )
    writer = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", result_path)
        .option("checkpointLocation", checkpoint_path)
    )
    return _start(writer, available_now, "1 minute")


def start_photo_ingest(
    spark: SparkSession,
    source_path: str,
    boxes: DataFrame,
    checkpoint_path: str,
    typed_path: str,
    quarantine_path: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Append typed photos and quarantined short lines to two Parquet tables, exactly once."""
    lines = photo_line_stream(spark, source_path, files_per_trigger)
    started = []
    for name, rows, path in (
        ("typed", typed_photos(lines, boxes), typed_path),
        ("quarantine", quarantined_short_lines(lines), quarantine_path),
    ):
        writer = (
            rows.writeStream.outputMode("append")
            .format("parquet")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint_path}/{name}")
        )
        started.append(_start(writer, available_now, "1 minute"))
    return started


DEDUP_OUTPUT = "photo_id string, line_id bigint, arrived_at timestamp, value string"


def start_dedup_photos(
    spark: SparkSession,
    source_path: str,
    checkpoint_path: str,
    result_path: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Pass on each photo id's first line and drop later repeats, however late they come.

    The checkpointed state holds the number of lines of each photo id seen so far (no
    lateness bound, so it grows with the number of distinct photos).  An id is new when all of its lines
    are in the current micro-batch.  Each micro-batch writes its first lines to a folder ``step=<id>`` of the table; when it is
    replayed, it adds only the lines that are not there yet.
    """
    lines = parse_photo_lines(photo_line_stream(spark, source_path, files_per_trigger)).where(
        F.col("photo_id").isNotNull() & (F.col("photo_id") != "")
    )
    line = F.struct("arrived_at", "line_id", "value")
    totals = lines.groupBy("photo_id").agg(F.count(F.lit(1)).alias("total"))
    both = lines.select("photo_id", line.alias("line")).unionByName(totals, allowMissingColumns=True)

    def write(batch: DataFrame, epoch_id: int) -> None:
        path = f"{result_path}/step={epoch_id}"
        ids = batch.groupBy("photo_id").agg(F.min("line").alias("first"), F.count("line").alias("here"), F.max("total").alias("total"))
        firsts = ids.where("here = total").select("photo_id", "first.line_id", "first.arrived_at", "first.value")
        written = read_parquet_or_none(batch.sparkSession, path, DEDUP_OUTPUT)
        if written is not None:
            firsts = firsts.join(written.select("photo_id"), "photo_id", "left_anti")
        firsts.write.mode("append").parquet(path)

    writer = both.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(write)
    return _start(writer, available_now, "1 minute")


def start_batch_upsert(
    spark: SparkSession,
    source_path: str,
    checkpoint_path: str,
    table_path: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
    fold_every: int = 50,
    settle_hours: float = 48,
) -> StreamingQuery:
    """Merge delivered count batches into the totals table as they arrive, once per batch.

    After every ``fold_every`` micro-batches, batches delivered ``settle_hours`` before the newest one are
    folded into the totals per key; by then their deliveries must be complete.

    Each micro-batch appends the sums of its own rows, tagged with its id, so a
    micro-batch replayed after a restart adds nothing new.
    """

    def merge(batch: DataFrame, epoch_id: int) -> None:
        append_sums(batch, table_path, step=epoch_id)
        if epoch_id % fold_every == fold_every - 1:
            newest = batch.agg(F.max("delivered_at")).first()[0]
            if newest is not None:
                fold_settled(batch.sparkSession, table_path, newest - timedelta(hours=settle_hours))

    writer = (
        count_batch_stream(spark, source_path, files_per_trigger).writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(merge)
    )
    return _start(writer, available_now, "1 minute")
