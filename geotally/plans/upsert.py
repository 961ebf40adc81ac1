"""A running (country, tag) totals table fed by delivered count batches.

New deliveries are appended as sums, one row per ``(batch_id, delivered_at,
country, tag)`` and step.  A batch counts once, by its earliest delivery,
whatever the order in which deliveries arrive: which one counts is decided on
reading.  A step that is repeated after a failure appends the rows it had
appended before, and readers count equal rows of one step once.

From time to time the sums of settled batches are folded into totals per key
(:func:`fold_settled`), so that readers add up only what came since.  A fold is written
beside the last one and becomes current with one appended log row, so a fold that breaks off changes nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.plans.batches import chosen_deliveries, rows_of_deliveries
from geotally.session import fresh_path
from geotally.sources import tables
from geotally.sources.versioned import latest_folder, latest_run, read_parquet_or_none, write_run

SUMS_SCHEMA = "batch_id BIGINT, delivered_at TIMESTAMP, country STRING, tag STRING, n BIGINT, step BIGINT"
TOTAL_COLUMNS = ["country", "tag", "n", "batch_id", "delivered_at"]
# Step of batches applied outside a stream.
NO_STEP = -1


def _folded(spark: SparkSession, table_path: str, kind: str) -> DataFrame:
    """Rows of the last fold: per-key ``total``, ``delivery`` of a folded batch, or ``open`` sums it left."""
    folder = latest_folder(spark, f"{table_path}/folds")
    if folder is None:
        return spark.createDataFrame([], SUMS_SCHEMA)
    return spark.read.schema(f"{SUMS_SCHEMA}, kind STRING").parquet(folder).where(F.col("kind") == kind).drop("kind")


def _sums_path(spark: SparkSession, table_path: str) -> str:
    """Where sums are appended since the last fold."""
    return f"{table_path}/sums-{latest_run(spark, f'{table_path}/folds') or 0}"


def read_sums(spark: SparkSession, table_path: str) -> DataFrame:
    """The sums of every delivery that is not folded into the totals, each once."""
    left = _folded(spark, table_path, "open")
    new = read_parquet_or_none(spark, _sums_path(spark, table_path), SUMS_SCHEMA)
    folded = _folded(spark, table_path, "delivery").select("batch_id")
    return (left if new is None else left.unionByName(new)).distinct().join(folded, "batch_id", "left_anti")


def _added_up(rows: DataFrame) -> DataFrame:
    """Rows ``(country, tag, n, batch_id, delivered_at)`` as totals with the greatest batch and time."""
    return rows.groupBy("country", "tag").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.max("batch_id").alias("batch_id"),
        F.max("delivered_at").alias("delivered_at"),
    )


def _counted(sums: DataFrame, deliveries: DataFrame) -> DataFrame:
    return rows_of_deliveries(sums, deliveries).where(F.col("country").isNotNull()).select(*TOTAL_COLUMNS)


def read_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """``(country, tag, n, last_batch_id, updated_at)`` over the earliest delivery of every batch."""
    sums = read_sums(spark, table_path)
    counted = _counted(sums, chosen_deliveries(sums, "earliest"))
    totals = _added_up(_folded(spark, table_path, "total").select(*TOTAL_COLUMNS).unionByName(counted))
    return totals.withColumnsRenamed({"batch_id": "last_batch_id", "delivered_at": "updated_at"})


def fold_settled(spark: SparkSession, table_path: str, settled_before: datetime | None = None) -> None:
    """Update the totals per key with all batches first delivered before ``settled_before`` (by default all).

    A batch is settled when its delivery is complete and no earlier one can still
    arrive; later deliveries of it are ignored from then on.  Not to be run while batches are being applied.
    """
    sums = read_sums(spark, table_path)
    chosen = chosen_deliveries(sums, "earliest")
    if settled_before is not None:
        chosen = chosen.where(F.col("delivered_at") < F.lit(settled_before))
    totals = _added_up(_folded(spark, table_path, "total").select(*TOTAL_COLUMNS).unionByName(_counted(sums, chosen)))
    settled = sums.join(chosen.select("batch_id"), "batch_id", "left_semi").select("batch_id", "delivered_at").distinct()
    parts = {
        "total": totals,
        "delivery": _folded(spark, table_path, "delivery").select("batch_id", "delivered_at").unionByName(settled),
        "open": sums.join(chosen.select("batch_id"), "batch_id", "left_anti"),
    }
    rows = spark.createDataFrame([], f"{SUMS_SCHEMA}, kind STRING")
    for kind, part in parts.items():
        rows = rows.unionByName(part.withColumn("kind", F.lit(kind)), allowMissingColumns=True)
    write_run(rows, f"{table_path}/folds", partition_by=["kind"])


def append_sums(batches: DataFrame, table_path: str, step: int = NO_STEP) -> None:
    """Add the sums of the rows of ``batches`` to the table.

    A delivery may be split over several steps, whose sums then add up.
    Rows without a country count for no total, but they tell which delivery
    of their batch was the earliest.
    """
    sums = batches.groupBy("batch_id", "delivered_at", "country", "tag").agg(F.sum("n").cast("bigint").alias("n"))
    sums.withColumn("step", F.lit(step).cast("bigint")).write.mode("append").parquet(
        _sums_path(batches.sparkSession, table_path)
    )


def apply_batches(spark: SparkSession, batches: DataFrame, table_path: str) -> None:
    """Add the deliveries of ``batches`` that the table does not hold yet; each must be complete."""
    known = read_sums(spark, table_path).select("batch_id", "delivered_at")
    known = known.unionByName(_folded(spark, table_path, "delivery").select("batch_id", "delivered_at")).distinct()
    append_sums(batches.join(known, ["batch_id", "delivered_at"], "left_anti"), table_path)


def count_batches_upsert(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge every not yet applied delivered batch into the totals table and return its state."""
    path = table_path or fresh_path(spark, "tag_totals")
    apply_batches(spark, tables.count_batches(spark, tables_dir), path)
    fold_settled(spark, path)
    return read_totals(spark, path)
