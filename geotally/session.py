"""Session setup and the shared folders jobs write to.

Jobs that save tables or cut lineage use the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system path).  Output tables
without an explicit path go to a fresh folder under it, or under
``spark.sql.warehouse.dir`` when no checkpoint folder is configured.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Settings for large clusters: scan splits of 256 MB, many initial shuffle
# partitions that adaptive execution coalesces to about 256 MB each, and
# skewed join partitions split at runtime.
CLUSTER_CONF = {
    **DEFAULT_CONF,
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
}


def build_session(app_name: str = "geotally", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and the UTC session time zone."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when it has none."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root or None


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for job output named after ``name``."""
    root = checkpoint_root(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise ``df`` in a shared folder and return a DataFrame that reads it back.

    ``df.checkpoint()`` into ``spark.checkpoint.dir`` when it is set;
    otherwise a Parquet table in a fresh folder under
    ``spark.sql.warehouse.dir``.  Used for intermediate results that several
    later steps read, and to keep iterative plans short; a lost executor then
    repeats only the work since the last cut.
    """
    spark = df.sparkSession
    if checkpoint_root(spark):
        return df.checkpoint()
    path = fresh_path(spark, "intermediate")
    df.write.parquet(path)
    return spark.read.parquet(path)
