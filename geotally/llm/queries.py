"""Ready-made runs of the text operators over a folder of tables, with one digest row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.llm import (
    decontamination,
    language,
    likelihood,
    mixing,
    pii,
    quality,
    secrets,
    simhash,
    tokens,
    topk,
    vector_duplicates,
)
from geotally.llm.texts import read, saved


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by fingerprints of four-word shingles at most 4 bits apart."""
    groups = simhash.near_duplicate_groups(read(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def covered_words(matches: Column) -> Column:
    """Number of words inside any match; matches may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(0).cast("long").alias("end"))

    def add(state: Column, match: Column) -> Column:
        end = F.greatest(state["end"], match["start_word"] + match["n_words"])
        new = F.greatest(F.lit(0).cast("long"), end - F.greatest(state["end"], match["start_word"]))
        return F.struct((state["covered"] + new).alias("covered"), end.alias("end"))

    return F.aggregate(F.array_sort(matches), start, add, lambda state: state["covered"])


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages of ten words, and of which items."""
    found = decontamination.benchmark_matches(
        read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), window=10
    )
    return found.select(
        "doc_id",
        "n_words",
        covered_words(F.col("matches")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
        "matches",
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document gives to a mix of all sources at weights 3, 1 and 2."""
    sizes = mixing.measured(read(spark, tables_dir, "documents"))
    sources = saved(mixing.source_targets(sizes), "source-targets")
    taken = mixing.mix_plan(sizes, sources).groupBy("row_no").agg(F.sum("n_words").alias("taken"))
    named = sources.select(F.col("source").alias("_source"), "source_size", "target")
    return (
        sizes.join(named, F.col("source").eqNullSafe(F.col("_source")))
        .join(taken, "row_no", "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def held_out() -> Column:
    """Whether a document is kept from learning, to measure accuracy on."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    model = language.fit_languages(docs.where(~held_out()))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    weights = quality.fit_quality(docs, read(spark, tables_dir, "labels").where(~held_out()))
    return quality.score_quality(docs, weights).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "worst_passage",
    )


def span_digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of pattern matches per kind, a hash of them, and all spans as ``kind:start:end`` text."""
    base = F.filter("spans", lambda s: s["base"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number(kind) for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    docs = read(spark, tables_dir, "documents")
    return span_digest(pii.personal_data(docs, pii.fit_field(docs)), pii.KINDS)


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, access keys, hexadecimal keys and other unpredictable strings in every document."""
    return span_digest(secrets.secret_spans(read(spark, tables_dir, "documents")), ("assign", "access", "hex"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five rows of ``embeddings`` with the highest inner product for every fiftieth vector."""
    vectors = read(spark, tables_dir, "embeddings")
    return topk.top_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and vocabulary tokens of every document."""
    return tokens.token_counts(read(spark, tables_dir, "documents"), tokens.read_pieces())


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How predictable every document is, word by word, to a model of the whole corpus."""
    return likelihood.pseudo_likelihood(read(spark, tables_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicate vectors of every row of ``embeddings``, within its label."""
    return vector_duplicates.near_duplicate_vectors(read(spark, tables_dir, "embeddings"), threshold=0.98)
