"""The columns that the corpus jobs derive from their operators, recomputed row by row on the small tables."""

from __future__ import annotations

import hashlib
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from stockpile.llm import queries
from tests.conftest import data_dir
from tests.llm.test_repetition_and_codes import SPACES, codes_by_brute_force


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_compressed_embeddings(spark, scale):
    rows = pq.read_table(os.path.join(data_dir(scale), "embeddings.parquet")).to_pylist()
    finite = [r for r in rows if r["embedding"] and all(x is not None and math.isfinite(x) for x in r["embedding"])]
    vectors = {r["vec_id"]: [math.floor(256 * x) for x in r["embedding"]] for r in finite}
    codes, books = codes_by_brute_force(vectors, 16, 64, 2)
    digest = hashlib.sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
    by_label = defaultdict(int)
    for r in finite:
        by_label[r["label"]] += codes[r["vec_id"]][1]
    expected = {(r["vec_id"], codes[r["vec_id"]][0].hex(), codes[r["vec_id"]][1], by_label[r["label"]], digest) for r in finite}
    got = queries.compressed_embeddings(spark, data_dir(scale)).collect()
    assert len(got) == len(finite) and {tuple(r) for r in got} == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_equal_documents(spark, scale):
    rows = pq.read_table(os.path.join(data_dir(scale), "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
    groups = defaultdict(list)
    for r in rows:
        groups[SPACES.sub(" ", r["text"] or "")].append(r["doc_id"])
    expected = {
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    got = queries.equal_documents(spark, data_dir(scale)).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == expected
