"""Fixed schemas and readers for the input tables.

Every reader passes an explicit schema, so no file is sampled for
inference and Parquet scans prune to the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PHOTO_LINES_SCHEMA = "line_id BIGINT, source_file STRING, arrived_at TIMESTAMP, value STRING"
CORPUS_LINES_SCHEMA = "line_id BIGINT, volume STRING, value STRING"
COUNTRY_BOXES_SCHEMA = (
    "country_id INT, country STRING, min_lon DOUBLE, min_lat DOUBLE, max_lon DOUBLE, "
    "max_lat DOUBLE, centre_lon DOUBLE, centre_lat DOUBLE"
)
COUNT_BATCHES_SCHEMA = (
    "batch_id BIGINT, site STRING, delivered_at TIMESTAMP, country STRING, tag STRING, n BIGINT"
)

SCHEMAS = {
    "photo_lines": PHOTO_LINES_SCHEMA,
    "corpus_lines": CORPUS_LINES_SCHEMA,
    "country_boxes": COUNTRY_BOXES_SCHEMA,
    "count_batches": COUNT_BATCHES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``tables_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def photo_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "photo_lines")


def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines")


def country_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "country_boxes")


def count_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "count_batches")
