"""Output tables that a rerun replaces without deleting anything.

Each run writes its rows to a new, uniquely named folder under the table
path and then appends one row naming that folder to the table's
``_runs`` log; the append is the commit.  Readers take the newest
committed run, so a rerun replaces the table as readers see it, a failed
run is never visible, and no earlier file is removed or overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUNS_SCHEMA = "run BIGINT, folder STRING"
PARTS_SCHEMA = "part STRING, run BIGINT, folder STRING"


def read_parquet_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing has been written there yet."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return None
        raise


def _runs(spark: SparkSession, path: str) -> DataFrame | None:
    return read_parquet_or_none(spark, f"{path}/_runs", RUNS_SCHEMA)


def latest_folder(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed run of the table at ``path``, or None."""
    runs = _runs(spark, path)
    if runs is None:
        return None
    row = runs.orderBy(F.desc("run")).select("folder").first()
    return None if row is None else f"{path}/{row['folder']}"


def folder_before(spark: SparkSession, path: str, run: int) -> str | None:
    """Folder of the newest committed run of the table at ``path`` numbered below ``run``, or None."""
    runs = _runs(spark, path)
    row = None if runs is None else runs.where(F.col("run") < run).agg(F.max_by("folder", F.struct("run", "folder"))).first()
    return f"{path}/{row[0]}" if row and row[0] else None


def latest_run(spark: SparkSession, path: str) -> int | None:
    """Number of the newest committed run of the table at ``path``, or None."""
    runs = _runs(spark, path)
    return None if runs is None else runs.agg(F.max("run")).first()[0]


def write_run(df: DataFrame, path: str, run: int | None = None, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new run of the table at ``path``, commit it, and return its folder.

    Rows with equal ``partition_by`` columns lie in a folder of their own and can be read alone.

    ``run`` numbers the run (a streaming micro-batch passes its id); by
    default it is one past the newest committed run.
    """
    spark = df.sparkSession
    if run is None:
        last = latest_run(spark, path)
        run = 1 if last is None else last + 1
    folder = f"run-{run:06d}-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(f"{path}/{folder}")
    spark.createDataFrame([(run, folder)], RUNS_SCHEMA).write.mode("append").parquet(f"{path}/_runs")
    return f"{path}/{folder}"


def read_latest_run(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest committed run of the table at ``path``."""
    folder = latest_folder(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no committed run at {path}")
    return spark.read.parquet(folder)


def write_parts(df: DataFrame, path: str, column: str, parts: Iterable[str]) -> None:
    """Replace the given ``parts`` of the table at ``path`` by the rows of ``df``.

    A part is all rows with one value of ``column``, named by that value as
    text.  A part without rows in ``df`` becomes empty; other parts stay.
    """
    spark = df.sparkSession
    log = read_parquet_or_none(spark, f"{path}/_parts", PARTS_SCHEMA)
    run = 1 if log is None else log.agg(F.max("run")).first()[0] + 1
    folder = f"{run:06d}-{uuid.uuid4().hex}"
    df.write.partitionBy(column).parquet(f"{path}/rows/run={folder}")
    # One file, so that all parts are replaced at once.
    rows = spark.createDataFrame([(part, run, folder) for part in parts], PARTS_SCHEMA)
    rows.coalesce(1).write.mode("append").parquet(f"{path}/_parts")


def read_parts(spark: SparkSession, path: str, column: str, schema: str, part: str | None = None) -> DataFrame:
    """The current rows of a table of :func:`write_parts`, or of one ``part`` only.

    ``schema`` lists the columns of the table.  Only the folders of the
    parts asked for are read.
    """
    log = spark.read.schema(PARTS_SCHEMA).parquet(f"{path}/_parts")
    if part is not None:
        log = log.where(F.col("part") == part)
    current = log.groupBy("part").agg(F.max_by("folder", "run").alias("folder")).collect()
    rows = spark.read.schema(f"{schema}, run STRING").parquet(f"{path}/rows")
    place = F.concat_ws("/", "run", F.col(column).cast("string"))
    return rows.where(place.isin([f"{r['folder']}/{r['part']}" for r in current])).drop("run")
