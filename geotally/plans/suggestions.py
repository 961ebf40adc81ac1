"""Tags to suggest: the tag that usually goes with others, and the common tag a misspelling stands for."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions import decode_tag, split_tags
from geotally.plans.pairs import current_photos
from geotally.plans.photos import decoded_tag_counts
from geotally.session import cut_lineage


def tag_rules(photo_tags: DataFrame, min_photos: int = 10, min_confidence: float = 0.5) -> DataFrame:
    """``(given, tag, photos, confidence)`` from distinct rows ``(photo_id, tag)``.

    A set of tags can only be on ``min_photos`` photos if each smaller set in
    it is, so rare tags are dropped before pairs are formed, and rare pairs before triples.
    """

    def frequent(rows: DataFrame, tags: Sequence[str]) -> DataFrame:
        return rows.groupBy(*tags).agg(F.count(F.lit(1)).alias("photos")).where(F.col("photos") >= min_photos)

    singles = cut_lineage(frequent(photo_tags, ["tag"]))
    kept = cut_lineage(photo_tags.join(singles, "tag", "left_semi"))
    a, b = (kept.select("photo_id", F.col("tag").alias(name)) for name in "ab")
    together = a.join(b, "photo_id").where("a < b")
    pairs = cut_lineage(frequent(together, ["a", "b"]))
    paired = cut_lineage(together.join(pairs, ["a", "b"], "left_semi"))
    triples = frequent(paired.join(paired.withColumnRenamed("b", "c"), ["photo_id", "a"]).where("b < c"), ["a", "b", "c"])

    def rule(tag: str, *given: str) -> Column:
        return F.struct(F.array(*given).alias("given"), F.col(tag).alias("tag"))

    rules = pairs.select("photos", F.explode(F.array(rule("a", "b"), rule("b", "a"))).alias("rule")).unionByName(
        triples.select("photos", F.explode(F.array(rule("a", "b", "c"), rule("b", "a", "c"), rule("c", "a", "b"))).alias("rule"))
    )
    bases = singles.select(F.array("tag").alias("given"), F.col("photos").alias("base")).unionByName(
        pairs.select(F.array("a", "b").alias("given"), F.col("photos").alias("base"))
    )
    measured = rules.select("rule.*", "photos").join(bases, "given").withColumn("confidence", F.col("photos") / F.col("base"))
    return measured.where(F.col("confidence") >= min_confidence).select("given", "tag", "photos", "confidence")


def tag_rules_job(spark: SparkSession, tables_dir: str, min_photos: int = 10, min_confidence: float = 0.5) -> DataFrame:
    """Which tag usually goes with one or two others, over all photos with or without coordinates."""
    tags = F.array_distinct(F.filter(F.transform(split_tags(F.col("tags")), decode_tag), lambda tag: tag != ""))
    photo_tags = current_photos(spark, tables_dir, "tags").select("photo_id", F.explode(tags).alias("tag"))
    return tag_rules(photo_tags, min_photos, min_confidence)


def likely_misspellings(counts: DataFrame, min_length: int = 5, ratio: float = 10) -> DataFrame:
    """``(tag, n, likely_tag, likely_n)``: tags of ``counts(tag, n)`` one edit from a tag at least ``ratio`` times as frequent.

    Two tags one edit apart become equal when at most one character is removed
    from each.  So every tag is joined on the hashes of itself and of its shortened forms, and only
    tags that meet there are compared.
    """
    size = F.length("tag")

    def without(i: Column) -> Column:
        return F.xxhash64(F.concat(F.substring(F.col("tag"), F.lit(1), i - 1), F.substring(F.col("tag"), i + 1, size)))

    forms = F.array_distinct(F.concat(F.array(F.xxhash64("tag")), F.transform(F.sequence(F.lit(1), size), without)))
    spread = counts.where(size >= min_length).select("tag", "n", F.explode(forms).alias("form"))
    common = spread.where(F.col("n") >= ratio).select("form", F.col("tag").alias("likely_tag"), F.col("n").alias("likely_n"))
    met = spread.join(common, "form").where(F.col("likely_n") >= F.col("n") * ratio)
    one_edit = F.levenshtein("tag", "likely_tag", 1) == 1
    best = F.min(F.struct(-F.col("likely_n"), "likely_tag", "likely_n")).alias("best")
    return met.where(one_edit).groupBy("tag", "n").agg(best).select("tag", "n", "best.likely_tag", "best.likely_n")


def misspelled_tags(spark: SparkSession, tables_dir: str, min_length: int = 5, ratio: float = 10) -> DataFrame:
    """Tags that look like misspellings of a far more common tag, with that tag."""
    counts = decoded_tag_counts(spark, tables_dir).groupBy("tag").agg(F.sum("n").alias("n"))
    return likely_misspellings(cut_lineage(counts), min_length, ratio)
