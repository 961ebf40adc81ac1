"""Run reference SQL in DuckDB over the same tables and compare rows with a Spark result."""

from __future__ import annotations

import os
import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("photo_lines", "corpus_lines", "country_boxes", "count_batches")


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> int:
    """Assert the Spark result and the DuckDB result hold the same rows (any order); return the count."""
    columns, expected = duck_rows(tables_dir, sql)
    assert spark_df.columns == columns, (spark_df.columns, columns)
    got = normalized(spark_df.collect())
    want = normalized(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
    return sum(want.values())


def table_folder(name: str) -> str:
    """The folder of one set of test tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
