"""Periodic runs, exact copies and vector codes against brute-force versions on small rows that the tests make up."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from stockpile.llm.exact_dedup import compared_bucket, equal_texts, shared_buckets
from stockpile.llm.periodic_runs import find_runs
from stockpile.llm.vector_codes import Assigned, compress_vectors, moved, reassigned

SPACES = re.compile("[\x20\x09-\x0d]+")


def runs_by_brute_force(words: list[str], least: int = 12) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        place = 0
        while place < len(words) - period:
            start = place
            while place < len(words) - period and words[place] == words[place + period]:
                place += 1
            length = place - start + period
            if length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            place += place == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def repetitive_text(pick: random.Random) -> str:
    """Made-up words, some stretches of which repeat."""
    words = [f"w{pick.randrange(pick.choice((1, 3, 50, 2000)))}" for _ in range(pick.choice((5, 11, 12, 60, 300)))]
    for _ in range(pick.randint(0, 3)):
        start = pick.randrange(len(words))
        period = pick.randint(1, max(1, len(words) // 3))
        for i in range(start + period, pick.randint(start, len(words))):
            words[i] = words[i - period]
    return pick.choice((" ", "\n", "\t \n")).join(words)


def test_runs_equal_those_of_a_full_scan(spark):
    pick = random.Random(3)
    texts = [None, "", " \n", "one", "a " * 11, "a " * 12, "la la " * 20, "x" * 5000, "A a " * 9]
    texts += [repetitive_text(pick) for _ in range(120)]
    rows = [(i, t, "z") for i, t in enumerate(texts)] + [(None, "b c " * 8, "z"), (4, "b c " * 8, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = find_runs(docs).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got if r.doc_id not in (None, 4)}
    for doc_id, row in by_id.items():
        words = [w for w in SPACES.split(texts[doc_id] or "") if w]
        expected = runs_by_brute_force(words)
        assert [tuple(run) for run in row.runs] == expected, texts[doc_id]
        assert row.n_runs == len(expected)
        dropped = {i for s, n, p in expected for i in range(s + p, s + n)}
        assert bytes(row.collapsed).decode() == " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = max(expected, key=lambda run: (run[1], -run[0], -run[2]), default=(None, None, None))
        assert (row.start, row.length, row.period) == best
        assert row.exponent_milli == (1000 * best[1] // best[2] if expected else None)
    assert find_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bucket_bytes", [32 << 20, 2000, 150])
def test_one_row_of_equal_texts_stays(spark, bucket_bytes):
    """Small buckets split the directory often, and leave copies that fill several pages."""
    pick = random.Random(8)
    pool = [None, "", " ", "\n\t", "a b", "a  b", " a b", "a b ", "A b", "a b", "é", "é", "y" * 3000]
    texts = [pick.choice(pool + [f"text {i % 40}"]) for i in range(400)] + ["a\n b"] * 200
    rows = [(i // 2 if i % 50 < 2 else i, t, "k") for i, t in enumerate(texts)] + [(None, "alone", "k")] * 2 + [(None, "", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(5)
    got = equal_texts(docs, bucket_bytes).collect()
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(SPACES.sub(" ", text or ""), []).append(doc_id)
    expected = []
    for text, ids in groups.items():
        ids.sort(key=lambda i: (i is None, i))
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(i, ids[0], len(ids), k == 0, digest) for k, i in enumerate(ids)]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))
    assert equal_texts(docs.limit(0), bucket_bytes).count() == 0


def test_texts_of_one_key_are_told_apart_by_their_bytes():
    lists = pa.array([[3], [1, 5], [2], [4]], pa.list_(pa.int64()))
    bucket = pa.table({"key": [7, 7, 7, 9], "doc_ids": lists, "text": pa.array([b"a", b"b", b"a", b"a"])})
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in compared_bucket(bucket).to_pylist()}
    assert got == {1: (1, 2, True), 5: (1, 2, False), 2: (2, 2, True), 3: (2, 2, False), 4: (4, 1, True)}


def test_slots_share_a_bucket_as_long_as_it_has_room():
    assert shared_buckets(np.array([1, 1, 9, 1, 2, 2, 2, 2]), 10).tolist() == [0, 0, 2, 2, 4, 4, 4, 4]
    assert shared_buckets(np.array([5]), 10).tolist() == [0]


def codes_by_brute_force(vectors: dict[int, list[int]], parts: int, entries: int, rounds: int):
    width = len(next(iter(vectors.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in vectors.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(piece, book):
        return min((sum((x - y) ** 2 for x, y in zip(piece, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = [[] for _ in books[p]]
            for pieces in cut.values():
                members[nearest(pieces[p], books[p])[1]].append(pieces[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else e for m, e in zip(members, books[p])]
    found = {i: [nearest(pieces[p], books[p]) for p in range(parts)] for i, pieces in cut.items()}
    return {i: (bytes(k for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("rounds", [0, 2, 5])
def test_vector_codes_equal_those_of_full_comparisons(spark, rounds):
    pick = random.Random(1)
    vectors = [[pick.gauss(i % 5, 0.4) for _ in range(12)] for i in range(300)]
    vectors[40:45] = [vectors[2]] * 5
    odd = [None, [None] + [0.5] * 11, [math.nan] * 12, [math.inf] + [0.0] * 11]
    rows = [(i, v, i % 3 or None, "s") for i, v in enumerate(odd + vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, sums string").repartition(4)
    usable = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, _, _ in rows[len(odd) :]}
    expected, books = codes_by_brute_force(usable, 4, 16, rounds)
    got = compress_vectors(table, parts=4, entries=16, rounds=rounds)
    assert {r.vec_id: (bytes(r.codes), r.error) for r in got.vectors.collect()} == expected
    assert got.codebooks.tolist() == books
    assert compress_vectors(table.limit(0)).vectors.count() == 0


def test_vectors_of_odd_lengths_are_filled_with_zeros(spark):
    rows = [(1, [0.5], None), (2, [], None), (None, [0.5, 0.25, 1.0], None), (1, [0.5], None)]
    got = compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string"), parts=2)
    assert got.codebooks.shape == (2, 4, 2)
    assert {r.error for r in got.vectors.collect()} == {0}


def test_bounds_spare_most_comparisons():
    random_state = np.random.default_rng(2)
    centres = random_state.integers(-400, 400, (8, 1, 4))
    vectors = centres[random_state.integers(0, 8, 2000)] + random_state.integers(-20, 20, (2000, 1, 4))
    history = [centres.transpose(1, 0, 2) + 9]
    state = Assigned(*(np.zeros((2000, 1), t) for t in (np.uint8, np.float32, np.uint8)))
    compared = []
    for _ in range(3):
        state, _, n = reassigned(vectors, state, history)
        compared.append(n)
        sums = np.zeros((1, 8, 5), np.int64)
        np.add.at(sums[0, :, :4], state.codes[:, 0], vectors[:, 0])
        sums[0, :, 4] = np.bincount(state.codes[:, 0], minlength=8)
        history.append(moved(history[-1], sums))
    assert compared[0] == 2000 and max(compared[1:]) < 200
