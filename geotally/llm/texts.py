"""Shared pieces of the text operators: table access, saved intermediates and bounded slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.session import fresh_path
from geotally.sources.tables import table_path

# Text that one step of a Python worker holds at a time; a single longer text forms a slice of its own.
SLICE_BYTES = 4 << 20

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to a fresh shared folder and read back.

    Later steps and repeated readers then start from the files, also after an
    executor is lost.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drawn(docs: DataFrame, share: float | Column, *content: str) -> DataFrame:
    """About a ``share`` (0 to 1) of the rows, chosen by a hash of ``doc_id`` and the columns ``content``.

    With the text among them, rows without an id or of one common id are sampled like all others.
    """
    return docs.where(F.pmod(F.xxhash64("doc_id", *content), F.lit(1_000_000)) < F.lit(1e6) * share)


def one_of_repeats(docs: DataFrame, repeated: DataFrame, *content: str) -> DataFrame:
    """``docs`` with one row for each ``(doc_id, text_hash)`` of ``repeated``; ``text_hash`` hashes the columns ``content``.

    Repeated rows are rare, and without any the texts are not read.
    """
    if repeated.isEmpty():
        return docs
    same = docs["doc_id"].eqNullSafe(repeated["doc_id"]) & (F.xxhash64(*(docs[c] for c in content)) == repeated["text_hash"])
    single = docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", *content])
    return docs.join(repeated, same, "left_anti").unionByName(single)


def slices(batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches with a ``text`` column into runs of rows of at most ``max_bytes`` of text each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        row = 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(row, stop - row)
            row = stop


def text_bytes(batch: pa.RecordBatch) -> list[bytes | None]:
    """The ``text`` column as UTF-8 bytes."""
    return batch.column("text").cast(pa.binary()).to_pylist()


def with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """``batch`` with one of its columns replaced."""
    i = batch.schema.get_field_index(name)
    columns = [values if k == i else c for k, c in enumerate(batch.columns)]
    return pa.RecordBatch.from_arrays(columns, schema=batch.schema)
