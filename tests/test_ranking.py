"""Counting, merging and top-K rules, including the pruning and tie cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geotally.operators import merge_partial_counts, parse_k, top_k_per_group
from geotally.operators.ranking import by_count_then
from geotally.plans import photos


def counts(spark, rows):
    return spark.createDataFrame(rows, "country string, tag string, n bigint")


def ranked(df, k, **kw):
    out = top_k_per_group(df, ["country"], by_count_then("tag"), k, salt_cols=["tag"], **kw)
    return [(r["tag"], r["n"], r["rank"]) for r in out.orderBy("country", "rank").collect()]


def test_partials_are_summed(spark):
    merged = merge_partial_counts(counts(spark, [("X", "x", 10), ("X", "x", 7)]))
    assert [(r["tag"], r["n"]) for r in merged.collect()] == [("x", 17)]


def test_null_country_is_its_own_group(spark):
    merged = merge_partial_counts(counts(spark, [(None, "x", 1), (None, "x", 2), ("QM", "x", 4)]))
    assert sorted((r["country"] or "", r["n"]) for r in merged.collect()) == [("", 3), ("QM", 4)]


def test_ties_go_to_the_smaller_tag(spark):
    assert ranked(counts(spark, [("X", "b", 2), ("X", "a", 2)]), 1) == [("a", 2, 1)]


def test_k_bounds(spark):
    df = counts(spark, [("X", "b", 2), ("X", "a", 3)])
    assert ranked(df, 0) == []
    assert ranked(df, -1) == []
    assert ranked(df, 99) == [("a", 3, 1), ("b", 2, 2)]


@pytest.mark.parametrize("bad", [1.5, "8x", None, True, "1.0"])
def test_non_integer_k_is_refused(bad):
    with pytest.raises(TypeError):
        parse_k(bad)


def test_integer_text_k_is_accepted():
    assert parse_k(" 8 ") == 8


def test_top_k_is_prefix_of_top_k_plus_one(spark, sf001):
    small = {(r["country"], r["rank"]): r["tag"] for r in photos.top_tags(spark, sf001, 3).collect()}
    large = {(r["country"], r["rank"]): r["tag"] for r in photos.top_tags(spark, sf001, 4).collect()}
    assert all(large[key] == tag for key, tag in small.items())


def test_salted_path_above_group_limit_threshold(spark, sf001):
    exact = sorted(photos.top_tags(spark, sf001, 5).collect())
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "2")
    try:
        salted = photos.top_tags(spark, sf001, 5)
        plan = salted._jdf.queryExecution().executedPlan().toString()
        assert "_salt" in plan
        assert sorted(salted.collect()) == exact
    finally:
        spark.conf.unset("spark.sql.optimizer.windowGroupLimitThreshold")


def test_group_limit_runs_before_the_shuffle(spark, sf001):
    plan = photos.top_tags(spark, sf001, 8)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_pruning_loses_a_tag_that_leads_overall(spark):
    # Made-up shards within one country: the overall leader c is second in both shards.
    rows = [("s1", "X", "a")] * 3 + [("s1", "X", "c")] * 2 + [("s2", "X", "b")] * 3 + [("s2", "X", "c")] * 2
    pairs = spark.createDataFrame(rows, "shard string, country string, tag string")
    exact = pairs.groupBy("country", "tag").agg(F.count(F.lit(1)).alias("n"))
    assert ranked(exact, 1) == [("c", 4, 1)]
    per_shard = pairs.groupBy("shard", "country", "tag").agg(F.count(F.lit(1)).alias("n"))
    kept = top_k_per_group(per_shard, ["shard", "country"], by_count_then("tag"), 1)
    assert sorted((r["tag"], r["n"]) for r in kept.collect()) == [("a", 3), ("b", 3)]


def test_single_shard_pruning_equals_guarded_ranking(spark, sf001):
    from geotally.operators import country_tag_counts
    from geotally.plans.pairs import guarded_pairs

    pairs = guarded_pairs(spark, sf001).withColumn("shard", F.lit("all"))
    per_shard = country_tag_counts(pairs, by=["shard"])
    pruned = top_k_per_group(per_shard, ["shard", "country"], by_count_then("tag"), 8).drop("shard")
    exact = photos.top_tags_guarded(spark, sf001, 8)
    assert sorted(pruned.select("country", "tag", "n", "rank").collect()) == sorted(exact.collect())


def test_counts_sum_to_pair_total(spark, sf001):
    pairs = photos.country_tag_pairs(spark, sf001).count()
    total = photos.country_tag_count(spark, sf001).agg(F.sum("n")).first()[0]
    assert pairs == total


def test_duplicate_lines_count_twice(spark, sf001):
    from geotally.operators import country_tag_counts
    from geotally.plans.pairs import boxes, parsed_lines, tag_pairs

    parsed = parsed_lines(spark, sf001)
    once = country_tag_counts(tag_pairs(parsed, boxes(spark, sf001))).agg(F.sum("n")).first()[0]
    twice = country_tag_counts(tag_pairs(parsed.unionAll(parsed), boxes(spark, sf001))).agg(F.sum("n")).first()[0]
    assert twice == 2 * once


def test_repartitioning_changes_nothing(spark, sf001):
    from geotally.operators import country_tag_counts
    from geotally.plans.pairs import boxes, parsed_lines, tag_pairs

    parsed = parsed_lines(spark, sf001)
    a = country_tag_counts(tag_pairs(parsed, boxes(spark, sf001)))
    b = country_tag_counts(tag_pairs(parsed.repartition(13), boxes(spark, sf001)))
    assert sorted(a.collect()) == sorted(b.collect())
