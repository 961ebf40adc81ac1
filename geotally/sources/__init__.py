"""Readers and writers: Parquet input tables, text lines, key/value text and stages."""

from geotally.sources.stage import STAGE_SCHEMA, read_stage, write_stage
from geotally.sources.tables import (
    SCHEMAS,
    count_batches,
    corpus_lines,
    country_boxes,
    photo_lines,
    read_table,
    table_path,
)
from geotally.sources.versioned import latest_folder, latest_run, read_latest_run, write_run
from geotally.sources.text import (
    read_key_value_text,
    read_text_lines,
    refuse_existing,
    write_key_value_text,
    write_sharded_key_value_text,
    write_text_lines,
)

__all__ = [
    "SCHEMAS",
    "STAGE_SCHEMA",
    "count_batches",
    "latest_folder",
    "latest_run",
    "read_latest_run",
    "write_run",
    "corpus_lines",
    "country_boxes",
    "photo_lines",
    "read_key_value_text",
    "read_stage",
    "read_table",
    "read_text_lines",
    "refuse_existing",
    "table_path",
    "write_key_value_text",
    "write_sharded_key_value_text",
    "write_stage",
    "write_text_lines",
]
