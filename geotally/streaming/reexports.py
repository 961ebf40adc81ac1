"""Repeated photo lines in the live feed, each matched with the line it repeats.

Every micro-batch is compared with the lines of the last hours before it,
kept as a small table of ids, times and hashes that each micro-batch writes
anew without the lines grown too old.  The checkpoint holds the progress in the feed; a
micro-batch replayed after a stop starts from the table its predecessor left and replaces its own matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geotally.operators import parse_photo_lines
from geotally.operators.sequences import cut_into_pieces, latest_before
from geotally.sources.versioned import folder_before, read_parts, write_parts, write_run
from geotally.streaming.jobs import photo_line_stream

MATCHES_SCHEMA = "line_id BIGINT, photo_id STRING, first_line_id BIGINT, delay_seconds DOUBLE, changed BOOLEAN, step BIGINT"


def first_matches(lines: DataFrame, bound_hours: float = 48) -> DataFrame:
    """``lines(photo_id, line_id, arrived, digest, ...)`` with ``first``: the earliest line of the photo within the bound.

    ``arrived`` is in microseconds.  ``first`` is null for lines without an earlier one at
    most ``bound_hours`` before them.  Each line asks at the time ``arrived - bound`` for the next line of its
    photo, so one walk back through lines and questions answers all of them.
    """
    bound = F.lit(int(bound_hours * 3_600_000_000))
    own = F.struct("line_id", "arrived", "digest")
    events = F.array(
        # Backwards in time; at equal times a question comes after the lines it asks for.
        F.struct((-F.col("arrived")).alias("back"), F.lit(0).alias("kind"), (-F.col("line_id")).alias("back_id"), own.alias("held")),
        F.struct((bound - F.col("arrived")).alias("back"), F.lit(1).alias("kind"), (-F.col("line_id")).alias("back_id"), F.lit(None).alias("held")),
    )
    order = ["back", "kind", "back_id"]
    walked = cut_into_pieces(lines.select("*", F.inline(events)), ["photo_id"], order)
    answered = latest_before(walked, ["photo_id"], order, "held", "first").where("kind = 1")
    itself = F.col("first.line_id") == F.col("line_id")
    return answered.select(*lines.columns, F.when(~itself, F.col("first")).alias("first"))


def start_reexports(
    spark: SparkSession,
    source_path: str,
    checkpoint_path: str,
    result_path: str,
    bound_hours: float = 48,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Match each line arriving in ``source_path`` with the earliest line of its photo at most ``bound_hours`` before.

    Files must arrive in the order of their lines.  Read the matches with :func:`read_reexports`.
    """
    recent_path, match_path = f"{result_path}/recent", f"{result_path}/matches"
    parsed = parse_photo_lines(photo_line_stream(spark, source_path, files_per_trigger))
    lines = parsed.where(F.col("photo_id").isNotNull() & (F.col("photo_id") != "")).select(
        "photo_id", "line_id", F.unix_micros("arrived_at").alias("arrived"), F.sha2("value", 256).alias("digest")
    )

    def match(batch: DataFrame, step: int) -> None:
        session = batch.sparkSession
        known = batch.withColumn("new", F.lit(True))
        before = folder_before(session, recent_path, step)
        if before is not None:
            known = known.unionByName(session.read.parquet(before).withColumn("new", F.lit(False)))
        matched = first_matches(known, bound_hours).where("new AND first IS NOT NULL")
        found = matched.select(
            "line_id",
            "photo_id",
            F.col("first.line_id").alias("first_line_id"),
            ((F.col("arrived") - F.col("first.arrived")) / F.lit(1e6)).alias("delay_seconds"),
            (F.col("digest") != F.col("first.digest")).alias("changed"),
            F.lit(step).cast("long").alias("step"),
        )
        write_parts(found, match_path, "step", [str(step)])
        newest = known.agg(F.max("arrived")).first()[0]
        if newest is not None:
            known = known.where(F.col("arrived") >= newest - int(bound_hours * 3_600_000_000))
        write_run(known.drop("new"), recent_path, run=step)

    writer = lines.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(match)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_reexports(spark: SparkSession, result_path: str) -> DataFrame:
    """``(line_id, photo_id, first_line_id, delay_seconds, changed)`` of all matches so far."""
    return read_parts(spark, f"{result_path}/matches", "step", MATCHES_SCHEMA).drop("step")
