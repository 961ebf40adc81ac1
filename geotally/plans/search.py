"""A search index of the corpus, and the phrases its words form.

Words are compared without case and outer punctuation
(:func:`geotally.functions.normalize_word`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions import normalize_word, words
from geotally.operators import tokenize
from geotally.session import cut_lineage, fresh_path
from geotally.sources import latest_folder, tables, write_run

# Folders that the words of an index are spread over.
INDEX_SHARDS = 64


def _shard(word: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(shards)).cast("int")


def corpus_index(lines: DataFrame, shards: int = INDEX_SHARDS) -> DataFrame:
    """``(shard, word, line_id, volume, positions)``, sorted by word within each shard.

    Positions count all words of the line from zero, in ascending order.
    """
    tokens = tokenize(lines, keep=["line_id", "volume"]).withColumn("word", normalize_word(F.col("word")))
    placed = tokens.where(F.col("word") != "").withColumn("shard", _shard(F.col("word"), shards))
    # One shuffle serves the grouping and the order on disk; a very frequent word spreads over several files.
    order = ["shard", "word", "line_id"]
    grouped = placed.repartitionByRange(*order).groupBy(*order).agg(
        F.first("volume").alias("volume"), F.array_sort(F.collect_list("pos")).alias("positions")
    )
    return grouped.sortWithinPartitions(*order)


def corpus_index_job(
    spark: SparkSession, tables_dir: str, output_path: str | None = None, shards: int = INDEX_SHARDS
) -> DataFrame:
    """Write the index of the corpus as a new run of a table and read it back; see :func:`find_word`."""
    path = output_path or fresh_path(spark, "corpus-index")
    write_run(corpus_index(tables.corpus_lines(spark, tables_dir), shards), path, partition_by=["shard"])
    return read_index(spark, path).drop("shard")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The newest index at ``path``."""
    schema = "word STRING, line_id BIGINT, volume STRING, positions ARRAY<INT>, shard INT"
    return spark.read.schema(schema).parquet(latest_folder(spark, path))


def find_word(spark: SparkSession, path: str, word: str, shards: int = INDEX_SHARDS) -> DataFrame:
    """``(word, line_id, volume, positions)`` of every line that holds ``word``.

    Only the word's shard is opened, and of its sorted files only the parts that can
    hold the word.  ``shards`` is the number the index was written with.
    """
    name = normalize_word(F.lit(word))
    return read_index(spark, path).where((F.col("shard") == _shard(name, shards)) & (F.col("word") == name)).drop("shard")


def collocations(lines: DataFrame, min_n: int = 5) -> DataFrame:
    """``(first, second, n, lift)``: pairs of neighbouring words on at least ``min_n`` places.

    ``lift`` compares ``n`` with what the frequencies of both words, rare pairs
    included, would give by chance.
    """
    normal = F.filter(F.transform(words(F.col("value")), normalize_word), lambda word: word != "")
    runs = lines.select(normal.alias("words")).where(F.size("words") > 1)
    neighbours = F.arrays_zip(
        F.slice("words", F.lit(1), F.size("words") - 1).alias("first"),
        F.slice("words", F.lit(2), F.size("words") - 1).alias("second"),
    )
    pairs = cut_lineage(
        runs.select(F.inline(neighbours)).toDF("first", "second").groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))
    )
    total = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    firsts = pairs.groupBy("first").agg(F.sum("n").alias("as_first"))
    seconds = pairs.groupBy("second").agg(F.sum("n").alias("as_second"))
    frequent = pairs.where(F.col("n") >= min_n)
    lift = F.col("n").cast("double") * F.lit(float(total)) / (F.col("as_first").cast("double") * F.col("as_second"))
    return frequent.join(firsts, "first").join(seconds, "second").select("first", "second", "n", lift.alias("lift"))


def word_collocations_job(spark: SparkSession, tables_dir: str, min_n: int = 5) -> DataFrame:
    """The phrases of the corpus: words that follow each other, and how much more often than by chance."""
    return collocations(tables.corpus_lines(spark, tables_dir), min_n)
