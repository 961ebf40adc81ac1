"""Mix text sources to target weights in fixed-length blocks of words, with DataFrame functions only.

The words of each source form one long sequence that is cut into blocks of
equal length.  Every source gets as many output slots as its target needs.
Slots fall into output shards by a seeded hash, so the number of slots a
source has in a shard is a multinomial draw.  A keyed permutation of the
source's block numbers maps slots to blocks: one pass over the slots uses
every block once before any block comes again.  Blocks and slots then meet
in a join on the block number.

Nothing is gathered by source: word positions come from sums of hashed
buckets of documents, so one source may hold most of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotally.llm.texts import WORD_PATTERN, one_of_repeats, saved

# Weights of the sources in order of their names, repeated as often as needed.
WEIGHTS = (3, 1, 2)
# Words in the mix, as a share of all words.
MIX_SHARE = 1.5
# No text is used more often than this.
MAX_REPEATS = 2
BLOCK_WORDS = 128
OUTPUT_SHARDS = 64
SEED = 17
PERMUTATION_ROUNDS = 8
# Documents per bucket when word positions are summed, and slots made from one row.
BUCKET_ROWS = 10_000
SLOT_CHUNK = 10_000


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, mix_share: float = MIX_SHARE, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """``(source, source_size, source_no, target)``: the words each source should give.

    Sources are weighted in code point order, null last.  A target stops at
    ``max_repeats`` times its source's size; the excess goes to the other
    sources by weight.  The common level of words per unit of weight follows
    from one pass over the sources, ordered by the level that fills them.
    """
    if mix_share > max_repeats:
        raise ValueError("the mix cannot be larger than max_repeats times the input")
    everything = Window.partitionBy()
    by_level = Window.orderBy("full_level")
    ranked = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn(
            "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
        )
        .withColumn("cap", F.col("source_size") * float(max_repeats))
        .withColumn("full_level", F.col("cap") / F.col("weight"))
    )
    filled = (
        ranked.withColumn("wanted", F.sum("source_size").over(everything) * mix_share)
        .withColumn("all_weight", F.sum("weight").over(everything))
        .withColumn("full_words", F.sum("cap").over(by_level))
        .withColumn("open_weight", F.col("all_weight") - F.sum("weight").over(by_level))
        .withColumn("is_full", F.col("full_words") + F.col("full_level") * F.col("open_weight") <= F.col("wanted"))
    )
    rest = F.col("wanted") - F.coalesce(F.sum(F.when(F.col("is_full"), F.col("cap"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("is_full"), F.col("weight"))).over(everything)
    return filled.withColumn("level", rest / open_weight).select(
        "source",
        "source_size",
        "source_no",
        F.when(F.col("is_full"), F.col("cap"))
        .otherwise(F.least(F.col("cap"), F.col("level") * F.col("weight")))
        .alias("target"),
    )


def permuted(df: DataFrame, column: str, size: str, keys: list[str], rounds: int = PERMUTATION_ROUNDS) -> DataFrame:
    """Replace ``column`` (0 to ``size`` - 1) by its image under a pseudorandom permutation chosen by ``keys``.

    Each round pairs every number with its mirror image about a keyed point
    and swaps the pair if a hash of the pair says so.
    """
    for r in range(rounds):
        point = F.pmod(F.xxhash64(F.lit(SEED), F.lit(r), *keys), F.col(size))
        df = df.withColumn("_mirror", F.pmod(point - F.col(column), F.col(size)))
        pair = F.greatest(F.col("_mirror"), F.col(column))
        swap = F.pmod(F.xxhash64(F.lit(SEED + 1), F.lit(r), pair, *keys), F.lit(2)) == 1
        df = df.withColumn(column, F.when(swap, F.col("_mirror")).otherwise(F.col(column)))
    return df.drop("_mirror")


def output_slots(sources: DataFrame, block_words: int, shards: int, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source_no, block_no, shard, slot)``: which block fills each slot of the mix."""
    blocks = F.ceil(F.col("source_size") / block_words)
    wanted = F.least(blocks * max_repeats, F.round(F.col("target") * blocks / F.col("source_size")).cast("long"))
    chunks = (
        sources.where("source_size > 0")
        .select("source_no", blocks.alias("blocks"), wanted.alias("slots"))
        .where("slots > 0")
        .select("*", F.explode(F.expr(f"sequence(0L, (slots - 1) div {SLOT_CHUNK})")).alias("chunk"))
        .repartition("source_no", "chunk")
    )
    first = F.col("chunk") * SLOT_CHUNK
    slots = (
        chunks.select(
            "source_no",
            "blocks",
            F.explode(F.sequence(first, F.least(first + SLOT_CHUNK, F.col("slots")) - 1)).alias("slot"),
        )
        .withColumn("shard", F.pmod(F.xxhash64(F.lit(SEED + 2), "source_no", "slot"), F.lit(shards)).cast("int"))
        .withColumn("pass_no", F.expr("slot div blocks"))
        .withColumn("block_no", F.expr("slot % blocks"))
    )
    mapped = permuted(slots, "block_no", "blocks", ["source_no", "pass_no"])
    # Conditions on the generated column stay above the generator; pushed into
    # the rounds of the permutation they would grow with every round.
    return mapped.select("source_no", F.explode(F.array("block_no")).alias("block_no"), "shard", "slot")


def measured(docs: DataFrame) -> DataFrame:
    """``(row_no, doc_id, text_hash, source, size)`` of every document, saved because several steps read it.

    ``row_no`` tells rows of one ``doc_id`` apart.
    """
    return saved(
        docs.select(
            F.monotonically_increasing_id().alias("row_no"),
            "doc_id",
            F.xxhash64("text", "source").alias("text_hash"),
            "source",
            word_count(F.col("text")).alias("size"),
        ),
        "text-sizes",
    )


def mix_plan(
    sizes: DataFrame, sources: DataFrame, block_words: int = BLOCK_WORDS, shards: int = OUTPUT_SHARDS
) -> DataFrame:
    """The mix as runs of words: ``(shard, slot, source_no, row_no, doc_id, text_hash, start_word, n_words)``.

    The runs of one ``(shard, source_no, slot)`` are one block.
    ``sizes`` and ``sources`` come from :func:`measured` and :func:`source_targets`.
    Empty texts give no runs.
    """
    buckets = max(1, -(-sizes.count() // BUCKET_ROWS))
    placed = (
        sizes.where("size > 0")
        .join(sources.select(F.col("source").alias("_source"), "source_no"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("bucket", F.pmod(F.xxhash64(F.lit(SEED), "doc_id", "text_hash"), F.lit(buckets)))
        .select("source_no", "row_no", "doc_id", "text_hash", "size", "bucket")
    )
    before_bucket = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bucket_starts = (
        placed.groupBy("source_no", "bucket")
        .agg(F.sum("size").alias("words"))
        .select("source_no", "bucket", F.coalesce(F.sum("words").over(before_bucket), F.lit(0)).alias("bucket_start"))
    )
    in_order = Window.partitionBy("source_no", "bucket").orderBy("doc_id", "text_hash", "row_no")
    in_bucket = in_order.rowsBetween(Window.unboundedPreceding, 0)
    runs = (
        placed.withColumn("end", F.sum("size").over(in_bucket))
        .join(bucket_starts, ["source_no", "bucket"])
        .withColumn("end", F.col("end") + F.col("bucket_start"))
        .withColumn("start", F.col("end") - F.col("size"))
        .withColumn("block_no", F.explode(F.expr(f"sequence(start div {block_words}, (end - 1) div {block_words})")))
        .withColumn("from", F.greatest(F.col("start"), F.col("block_no") * block_words))
        .withColumn("to", F.least(F.col("end"), (F.col("block_no") + 1) * block_words))
        .select(
            "source_no",
            "block_no",
            "row_no",
            "doc_id",
            "text_hash",
            (F.col("from") - F.col("start")).alias("start_word"),
            (F.col("to") - F.col("from")).alias("n_words"),
        )
    )
    # The slots grow with the corpus although they come from a few source rows, so they must not be broadcast.
    slots = output_slots(sources, block_words, shards).hint("merge")
    return runs.join(slots, ["source_no", "block_no"]).select(
        "shard", "slot", "source_no", "row_no", "doc_id", "text_hash", "start_word", "n_words"
    )


def mixed_texts(docs: DataFrame, block_words: int = BLOCK_WORDS, shards: int = OUTPUT_SHARDS) -> DataFrame:
    """The mixed corpus: ``(shard, slot, source, doc_id, start_word, n_words, text)``, one row per run of words.

    ``text`` holds the run's words joined by single spaces.  Null sources are
    a source of their own; null and blank texts add nothing; an empty table
    gives an empty mix.  Rows that repeat an id, or have none, take part like
    any other.
    """
    sizes = measured(docs)
    sources = saved(source_targets(sizes), "source-targets")
    wanted = (
        mix_plan(sizes, sources, block_words, shards)
        .groupBy(F.col("doc_id").alias("_id"), "text_hash")
        .agg(F.collect_list(F.struct("shard", "slot", "start_word", "n_words")).alias("runs"))
    )
    words = F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), r"[\x20\x09-\x0D]+")
    cut = F.transform(
        "runs",
        lambda r: F.struct(
            r["shard"].alias("shard"),
            r["slot"].alias("slot"),
            r["start_word"].alias("start_word"),
            r["n_words"].alias("n_words"),
            F.array_join(F.slice("words", r["start_word"] + 1, r["n_words"]), " ").alias("text"),
        ),
    )
    # The copies of a repeated row share one list of runs, so one copy provides them all.
    repeated = sizes.where("size > 0").groupBy("doc_id", "text_hash").count().where("count > 1")
    texts = one_of_repeats(docs.select("doc_id", "source", "text"), repeated, "text", "source")
    same = texts["doc_id"].eqNullSafe(wanted["_id"]) & (F.xxhash64(texts["text"], texts["source"]) == wanted["text_hash"])
    return (
        texts.join(wanted, same)
        # A one-row generator, so that the split runs once per text and not once per run.
        .select("doc_id", "source", "runs", F.explode(F.array(words)).alias("words"))
        .select("doc_id", "source", F.explode(cut).alias("run"))
        .select("run.shard", "run.slot", "source", "doc_id", "run.start_word", "run.n_words", "run.text")
    )
