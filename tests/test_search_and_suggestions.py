"""The corpus index, published changes, map tiles, tag rules, misspellings and re-exports on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

from geotally.plans import corrections, search, suggestions, tiles
from geotally.streaming import reexports


def files_read(df) -> int:
    """How many files the scan of ``df`` opens."""
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    return len({file.toPath().toString() for part in scan.inputRDD().partitions() for file in part.files()})


def test_a_word_is_found_without_reading_the_whole_index(spark, sf001, scratch_dir):
    path = f"{scratch_dir}/index"
    everything = search.corpus_index_job(spark, sf001, path)
    by_word = defaultdict(set)
    for r in everything.collect():
        by_word[r["word"]].add((r["line_id"], tuple(r["positions"])))
    assert files_read(everything) >= search.INDEX_SHARDS
    for word in (max(by_word, key=lambda w: len(by_word[w])), min(by_word)):
        found = search.find_word(spark, path, f"«{word.upper()},")
        assert {(r["line_id"], tuple(r["positions"])) for r in found.collect()} == by_word[word]
        assert files_read(found) <= 3
    assert search.find_word(spark, path, "no-such-word").collect() == []


def test_index_positions_count_dropped_words(spark):
    lines = spark.createDataFrame([(1, "v", "« De la, de"), (2, "v", " ,"), (3, "v", "")], "line_id BIGINT, volume STRING, value STRING")
    found = {(r["word"], r["line_id"]): r["positions"] for r in search.corpus_index(lines).collect()}
    assert found == {("de", 1): [1, 3], ("la", 1): [2]}


def test_neighbouring_words_of_a_repetitive_line(spark):
    lines = spark.createDataFrame([("a A a.",), ("b - a",), ("b",)], "value STRING")
    found = {(r["first"], r["second"]): (r["n"], r["lift"]) for r in search.collocations(lines, min_n=1).collect()}
    assert found == {("a", "a"): (2, 2 * 3 / (2 * 3)), ("b", "a"): (1, 1 * 3 / (1 * 3))}


def test_one_zoom_level_is_read_alone(spark, sf001, scratch_dir):
    path = f"{scratch_dir}/tiles"
    everything = tiles.photo_map_tiles_job(spark, sf001, path)
    totals = {r["zoom"]: r["n"] for r in everything.groupBy("zoom").agg({"photos": "sum"}).toDF("zoom", "n").collect()}
    assert len(totals) == 9 and len(set(totals.values())) == 1
    one = tiles.read_tiles(spark, path, zoom=3)
    assert one.count() == everything.where("zoom = 3").count()
    assert files_read(one) < files_read(everything) / 3


def test_photos_on_the_borders_of_the_map(spark):
    rows = [(180.0, -90.0, ""), (180.0, 90.0, "x"), (-180.0, -90.0, None)]
    found = tiles.map_tiles(spark.createDataFrame(rows, "lon DOUBLE, lat DOUBLE, tags STRING"), deepest=1).collect()
    assert {(r["zoom"], r["x"], r["y"]): (r["photos"], r["top_tag"]) for r in found} == {
        (0, 1, 0): (2, "x"), (0, 0, 0): (1, None), (1, 3, 1): (1, None), (1, 3, 0): (1, "x"), (1, 0, 1): (1, None),
    }


def test_a_rerun_of_a_day_replaces_its_changes(spark, sf001, scratch_dir):
    path = f"{scratch_dir}/changes"
    first = corrections.tag_count_changes_job(spark, sf001, path)
    expected = Counter(map(tuple, first.collect()))
    day = str(next(iter(expected))[0])
    again = corrections.tag_count_changes_job(spark, sf001, path, days=[day])
    assert Counter(map(tuple, again.collect())) == expected
    one = corrections.read_changes(spark, path, day)
    assert {str(r["day"]) for r in one.collect()} == {day}
    assert files_read(one) < files_read(again)


def test_tag_rules_equal_a_plain_count(spark):
    rng = random.Random(6)
    photos = {f"p{i}": set(rng.choices("abcdefgh", weights=range(1, 9), k=rng.randrange(7))) for i in range(300)}
    photos["many"] = {f"t{i}" for i in range(300)} | {"a"}
    rows = [(photo, tag) for photo, tags in photos.items() for tag in tags]
    found = suggestions.tag_rules(spark.createDataFrame(rows, "photo_id STRING, tag STRING"), 10, 0.5).collect()
    counts = Counter(c for name, tags in photos.items() if name != "many" for n in (1, 2, 3) for c in combinations(sorted(tags), n))
    counts["a",] += 1
    expected = {}
    for tags, n in counts.items():
        for tag in tags if len(tags) > 1 and n >= 10 else ():
            given = tuple(t for t in tags if t != tag)
            if n / counts[given] >= 0.5:
                expected[given, tag] = (n, n / counts[given])
    assert expected and {(tuple(r["given"]), r["tag"]): (r["photos"], r["confidence"]) for r in found} == expected


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_misspellings_equal_all_edit_distances(spark):
    rng = random.Random(9)
    tags = {"".join(rng.choices("ab", k=rng.randrange(4, 9))) for _ in range(150)} | {"café1", "cafe1", "😀😀😀😀😀", "😀😀😀😀"}
    counts = {tag: rng.choice((1, 2, 5, 10, 20, 60, 200)) for tag in tags} | {"café1": 1, "cafe1": 10}
    found = suggestions.likely_misspellings(spark.createDataFrame(list(counts.items()), "tag STRING, n BIGINT")).collect()
    expected = set()
    for tag, n in counts.items():
        near = [(-m, other) for other, m in counts.items() if m >= 10 * n and min(len(tag), len(other)) >= 5 and one_edit_apart(tag, other)]
        if near:
            expected.add((tag, n, min(near)[1], -min(near)[0]))
    assert len(expected) > 20 and {tuple(r) for r in found} == expected


def feed_lines() -> list[tuple]:
    """A made-up feed in order of arrival, in which one photo is exported over and over."""
    rng = random.Random(12)
    at, rows = dt.datetime(2020, 1, 1), []
    for i in range(400):
        at += dt.timedelta(hours=rng.choice((0, 0, 1, 2)))
        rows.append((i, "f.tsv", at, f"{'7' if i % 2 else rng.randrange(60)}\towner\t{rng.randrange(3)}"))
    return rows


def test_reexports_do_not_depend_on_batches_and_survive_a_replay(spark, scratch_dir):
    rows = feed_lines()
    expected = set()
    for i, _, at, value in rows:
        same = [r for r in rows[:i] if r[3].split("\t")[0] == value.split("\t")[0] and at - r[2] <= dt.timedelta(hours=48)]
        if same:
            expected.add((i, value.split("\t")[0], same[0][0], (at - same[0][2]).total_seconds(), same[0][3] != value))
    schema = "line_id BIGINT, source_file STRING, arrived_at TIMESTAMP, value STRING"
    for name, cuts in (("few", [0, 150, 400]), ("many", [0, 3, 90, 91, 200, 400])):
        source, out = f"{scratch_dir}/feed-{name}", f"{scratch_dir}/reexports-{name}"
        for start, stop in zip(cuts, cuts[1:]):
            spark.createDataFrame(rows[start:stop], schema).coalesce(1).write.mode("append").parquet(source)
            reexports.start_reexports(spark, source, f"{out}/checkpoint", out).awaitTermination()
        assert {tuple(r) for r in reexports.read_reexports(spark, out).collect()} == expected
        # A stop after the last micro-batch has written, but before its progress was kept, replays it.
        (spark._jvm.java.io.File(f"{out}/checkpoint/commits/{len(cuts) - 2}")).delete()
        (spark._jvm.java.io.File(f"{out}/checkpoint/commits/.{len(cuts) - 2}.crc")).delete()
        reexports.start_reexports(spark, source, f"{out}/checkpoint", out).awaitTermination()
        replayed = reexports.read_reexports(spark, out).collect()
        assert len(replayed) == len(expected) and {tuple(r) for r in replayed} == expected
        recent = spark.read.parquet(reexports.folder_before(spark, f"{out}/recent", 10**6))
        assert recent.count() < 100
