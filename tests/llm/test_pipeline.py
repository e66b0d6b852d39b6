"""Stages of the corpus pipeline on small rows that the tests make up."""

from __future__ import annotations

import pytest

from corpus_pipeline import STAGES, drop_leaks, drop_near_copies


def test_a_document_loaded_twice_stays_once(spark):
    rows = [(1, "one two three four five six"), (2, "seven eight nine ten eleven twelve"), (3, "one two three four five six")]
    rows = [(i, text, "kept") for i, text in rows]
    docs = spark.createDataFrame([*rows, *rows, (None, "no id", "a"), (None, "no id", "b")], "doc_id long, text string, unnamed string")
    kept = [tuple(row) for row in drop_near_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([*rows[:2], (None, "no id", "a"), (None, "no id", "b")], key=str)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables made up for the test: a benchmark, one item of which has no id, and labels."""
    path = str(tmp_path_factory.mktemp("tables"))
    items = [(1, "which river runs through the old town of the north"), (None, "how many eggs does a sparrow lay in one spring"), (3, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, i % 2, 1 - i % 2) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_leaks_go_with_or_without_an_id(spark, folder):
    leaks = ["so which river runs through the old town of the north then", "How many eggs does a sparrow lay in one spring?"]
    rows = [(1, leaks[0], 0), (2, leaks[1], 0), (None, leaks[0], 0), (None, "clean text", 1), (None, None, 1), (4, None, 1), (5, "river", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    kept = drop_leaks(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(str(r) for r in rows if r[2])


@pytest.mark.parametrize("stage", STAGES, ids=[name for name, _ in STAGES])
def test_stages_take_odd_and_empty_tables(spark, folder, stage):
    texts = ["vile filth " * 6, "a kind and gentle note about gardens in spring " * 2]
    rows = [(i, texts[i % 2] + f" w{i}", "en", "web", None, "x") for i in range(40)]
    rows += [(None, None, None, None, None, None), (50, "", None, "s", 0, "y"), (50, "", None, "s", 0, "y"), (51, "z " * 5000, "de", None, 1, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, score string")
    name, run = stage
    found = run(spark, docs, folder)
    kept = {r.doc_id for r in found.collect()}
    if name in ("toxicity", "quality"):
        assert kept & set(range(40)) == set(range(1, 40, 2))
    if name != "encoding":
        assert found.columns == docs.columns
    assert run(spark, docs.limit(0), folder).count() == 0
