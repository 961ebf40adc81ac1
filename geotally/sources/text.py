"""Plain-text sources and sinks.

Results are written the way the original jobs wrote them: one
``key<TAB>value`` line per row, composite keys joined by a single space.
Writers use Spark's default ``errorifexists`` mode, so an existing output
path is refused and never overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT_SCHEMA = "value STRING"


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` when ``path`` already exists, before any work is done."""
    try:
        spark.read.format("text").load(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return
        raise
    raise FileExistsError(f"output path already exists: {path}")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text file or folder at ``path`` (column ``value``).

    Lines end at LF, CR or CRLF; blank lines are kept as empty strings.
    """
    return spark.read.schema(TEXT_SCHEMA).text(path)


def write_text_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the single string column of ``lines`` as text."""
    lines.write.mode(mode).text(path)


# Line ends inside a key are written as escapes.  Backslashes get an escape of
# their own that no other escape can be mistaken for.
_ESCAPES = (("\\", "\\b"), ("\n", "\\n"), ("\r", "\\r"))


def _escaped(key: Column) -> Column:
    for plain, written in _ESCAPES:
        key = F.replace(key, F.lit(plain), F.lit(written))
    return key


def _unescaped(key: Column) -> Column:
    for plain, written in reversed(_ESCAPES):
        key = F.replace(key, F.lit(written), F.lit(plain))
    return key


def _line(key_cols: Sequence[str], value_col: str, escape: bool = False) -> Column:
    keys = F.concat_ws(" ", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key_cols])
    keys = _escaped(keys) if escape else keys
    return F.concat(keys, F.lit("\t"), F.coalesce(F.col(value_col).cast("string"), F.lit("")))


def write_key_value_text(
    df: DataFrame,
    path: str,
    key_cols: Sequence[str],
    value_col: str,
    order_by: Sequence[str | Column] | None = None,
) -> None:
    """Write ``key<TAB>value`` lines in one global order.

    The sort is a range-partitioned ``orderBy``: part files come out in
    order and each is sorted, so reading them in name order gives the
    sorted whole without funnelling it through one task.
    """
    order = list(order_by) if order_by is not None else list(key_cols)
    df.orderBy(*order).select(_line(key_cols, value_col).alias("value")).write.text(path)


def write_sharded_key_value_text(
    df: DataFrame,
    path: str,
    key_cols: Sequence[str],
    value_col: str,
    shards: int = 3,
    escape: bool = False,
) -> None:
    """Write at most ``shards`` text files with disjoint keys, each sorted by key.

    Rows are hash-partitioned on the key columns into exactly ``shards``
    partitions (adaptive execution keeps an explicit partition count), then
    sorted inside each partition; empty partitions write no file.  With
    ``escape``, keys may hold line ends: these and backslashes are written as
    ``\\n``, ``\\r`` and ``\\b``.
    """
    if isinstance(shards, bool) or not isinstance(shards, int) or shards < 1:
        raise ValueError(f"shards must be a positive integer, got {shards!r}")
    (
        df.repartition(shards, *key_cols)
        .sortWithinPartitions(*key_cols)
        .select(_line(key_cols, value_col, escape).alias("value"))
        .write.text(path)
    )


def read_key_value_text(
    spark: SparkSession,
    path: str,
    key_names: Sequence[str],
    value_name: str,
    value_type: str = "bigint",
    escape: bool = False,
) -> DataFrame:
    """Read ``key<TAB>value`` lines written by the writers above.

    The value follows the last tab.  With two key names, the first key ends
    at the first space and the second key is the rest (it may hold spaces).
    ``escape`` must be as it was for writing.
    """
    lines = read_text_lines(spark, path)
    value = F.substring_index("value", "\t", -1)
    key = F.substring("value", F.lit(1), F.char_length("value") - F.char_length(value) - 1)
    key = _unescaped(key) if escape else key
    if len(key_names) == 1:
        keys = [key.alias(key_names[0])]
    elif len(key_names) == 2:
        first = F.substring_index(key, " ", 1)
        keys = [
            first.alias(key_names[0]),
            F.substring(key, F.char_length(first) + 2, F.char_length(key)).alias(key_names[1]),
        ]
    else:
        raise ValueError("one or two key columns are supported")
    return lines.select(*keys, value.cast(value_type).alias(value_name))
