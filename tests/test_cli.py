"""The command-line entry runs the jobs and refuses existing outputs."""

from __future__ import annotations

import glob
import os
import uuid

import pytest
from pyspark.errors import AnalysisException

from geotally.__main__ import main
from geotally.plans import corpus, photos
from geotally.sources import read_key_value_text, tables


def fresh(scratch_dir, name):
    return os.path.join(scratch_dir, f"{name}-{uuid.uuid4().hex}")


def test_word_count_command(spark, sf001, scratch_dir):
    text = fresh(scratch_dir, "corpus")
    tables.corpus_lines(spark, sf001).select("value").write.text(text)
    out = fresh(scratch_dir, "wc")
    assert main(["word-count", text, out]) == 0
    got = read_key_value_text(spark, out, ["word"], "n")
    assert sorted(got.collect()) == sorted(corpus.word_count(spark, sf001).collect())
    with pytest.raises(AnalysisException):
        main(["word-count", text, out])


def test_top_tags_command(spark, sf001, scratch_dir):
    text = fresh(scratch_dir, "photos")
    tables.photo_lines(spark, sf001).select("value").write.text(text)
    out = fresh(scratch_dir, "top")
    assert main(["top-tags", text, tables.table_path(sf001, "country_boxes"), out, "8"]) == 0
    lines = [line.rstrip("\n") for f in sorted(glob.glob(f"{out}/part-*")) for line in open(f, encoding="utf-8")]
    expected = [f"{r['country']}\t{r['tag']}" for r in photos.top_tags(spark, sf001, 8).orderBy("country", "rank").collect()]
    assert lines == expected


def test_bad_k_is_refused(scratch_dir):
    with pytest.raises(TypeError):
        main(["top-tags", "/nonexistent", "/nonexistent", fresh(scratch_dir, "x"), "eight"])
