"""Approximate queries stay within their stated error of the exact answers; clusters match union-find."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from geotally.plans import cooccurrence, corpus, estimates, model, photos
from geotally.plans.pairs import lenient_pairs


def test_count_min_never_undercounts_and_stays_close(spark, sf001):
    exact = {r["word"]: r["n"] for r in corpus.word_count(spark, sf001).collect()}
    total = sum(exact.values())
    est = {r["word"]: r["n_estimate"] for r in corpus.approx_word_frequencies(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    assert all(est[w] >= n for w, n in exact.items())
    close = sum(est[w] <= n + 0.0001 * total for w, n in exact.items())
    assert close >= 0.99 * len(exact)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_heavy_hitters_meet_their_bounds(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    phi, eps = 0.01, 0.001
    pairs = lenient_pairs(spark, folder)
    exact = {(r["country"], r["tag"]): r["n"] for r in pairs.groupBy("country", "tag").count().withColumnRenamed("count", "n").collect()}
    totals = {r["country"]: r["count"] for r in pairs.groupBy("country").count().collect()}
    got = {(r["country"], r["tag"]): r["n_estimate"] for r in estimates.approx_heavy_hitter_tags(spark, folder).collect()}
    for key, n in exact.items():
        if n >= phi * totals[key[0]]:
            assert key in got
    for key, estimate in got.items():
        n, total = exact[key], totals[key[0]]
        assert n >= (phi - eps) * total
        assert n - eps * total <= estimate <= n


def test_heavy_hitter_summary_is_bounded_per_task(spark):
    from geotally.operators.sketches import misra_gries_heavy_hitters

    # Made-up occurrences: one hot tag and a long tail of single tags in one country.
    rows = [("X", "hot")] * 500 + [("X", f"t{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "country string, tag string").repartition(4)
    got = {r["tag"]: r["n_estimate"] for r in misra_gries_heavy_hitters(df, "country", "tag", 0.1, 0.01).collect()}
    assert set(got) == {"hot"}
    assert 500 - 0.01 * 3500 <= got["hot"] <= 500


def test_distinct_estimates_within_five_percent(spark, sf001):
    exact = {r["country"]: r["n"] for r in lenient_pairs(spark, sf001).groupBy("country").agg(F.countDistinct("tag").alias("n")).collect()}
    got = {r["country"]: r["tags_estimate"] for r in estimates.approx_distinct_tags_per_country(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[c] - n) <= 0.05 * n for c, n in exact.items())
    owners = {r["country"]: r["owners"] for r in photos.country_photo_counts(spark, sf001).collect()}
    got = {r["country"]: r["owners_estimate"] for r in estimates.approx_distinct_owners_per_country(spark, sf001).collect()}
    assert got.keys() == owners.keys()
    assert all(abs(got[c] - n) <= 0.05 * n for c, n in owners.items())


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    values = sorted(r["lines"] for r in photos.owner_activity(spark, sf001).collect())
    row = estimates.approx_lines_per_owner_quantiles(spark, sf001).first()
    for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
        exact_rank = math.ceil(q * len(values))
        ranks = [i + 1 for i, v in enumerate(values) if v == got]
        assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * len(values))


def test_pairs_of_lines_with_very_many_tags(spark):
    tags = ",".join(f"t{i:04}" for i in range(1200))
    lines = spark.createDataFrame([(i, "X", tags) for i in range(5)], "line_id BIGINT, country STRING, tags STRING")
    counts = cooccurrence.tag_pair_counts_table(lines, min_lines=5)
    assert counts.where("tag_a < tag_b AND lines = 5").count() == counts.count() == 1200 * 1199 // 2


def union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for key, a, b in edges:
        ra, rb = find((key, a)), find((key, b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v)[1] for v in parent}


def test_components_match_union_find(spark, sf001):
    edges = [(r["country"], r["tag_a"], r["tag_b"]) for r in cooccurrence.tag_pair_counts(spark, sf001).collect()]
    expected = union_find_components(edges)
    got = {(r["country"], r["tag"]): r["component"] for r in cooccurrence.tag_cooccurrence_components(spark, sf001).collect()}
    assert got == expected


def test_components_of_a_long_chain(spark):
    from geotally.operators.graph import connected_components

    # A made-up path graph t00 - t01 - ... - t39 and a separate pair.
    chain = [("X", f"t{i:02d}", f"t{i + 1:02d}") for i in range(39)] + [("X", "u1", "u0")]
    edges = spark.createDataFrame(chain, "country string, a string, b string")
    got = {r["vertex"]: r["component"] for r in connected_components(edges, ["country"], "a", "b").collect()}
    assert got == {**{f"t{i:02d}": "t00" for i in range(40)}, "u0": "u0", "u1": "u0"}


def test_components_settle_in_few_rounds_on_the_longest_chain(spark, monkeypatch):
    from geotally.operators import graph

    # Name 0 sits at the far end of 1 - 2 - ... - 999, the slowest order for spreading the smallest name.
    names = [*range(1, 1000), 0]
    edges = spark.createDataFrame([("X", *ends) for ends in zip(names, names[1:])], "country string, a int, b int")
    cuts = []
    cut = graph.cut_lineage
    monkeypatch.setattr(graph, "cut_lineage", lambda df: cuts.append(1) or cut(df))
    got = graph.connected_components(edges, ["country"], "a", "b").collect()
    assert {r["vertex"] for r in got} == set(names)
    assert {r["component"] for r in got} == {0}
    assert len(cuts) - 2 <= 20


def test_country_model_beats_the_baseline(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "country-model")
    predictions = model.country_from_tags_model(spark, sf001, model_path=path)
    report = spark.read.parquet(f"{path}/holdout_report").first()
    assert report["accuracy"] >= 0.3
    assert report["accuracy"] >= report["baseline_accuracy"] + 0.1
    rows = predictions.collect()
    assert rows and all(0.0 <= r["confidence"] <= 1.0 for r in rows)
    assert len({r["line_id"] for r in rows}) == len(rows)
