"""Document operators against brute-force versions on small, partly odd rows that the tests make up."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockpile.llm import class_lm
from stockpile.llm.byte_pair_codec import PATTERN, decode_documents, encode_documents, load_encoding
from stockpile.llm.class_lm import exchange_clusters, likelihood, score_documents, xlogx
from stockpile.llm.decontamination import find_leaks, tiled
from stockpile.llm.linear import Sparse
from stockpile.llm.ngram_join import may_link, ngram_components, pairs_of_blocks, signature
from stockpile.llm.quality import fit_quality, metadata_features, score_quality
from stockpile.llm.token_counts import count_tokens, load_tokenizer, spliced_count
from stockpile.llm.toxicity import bucket_of, fit_toxicity, fitted, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, block string, word string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ta", "re", "su") for b in ("n", "r", "st", "l", "ve", "do")]
ODD_TEXTS = [
    None, "", " \t\n ", "one", "Two words", "a  b\n\nc \u00a0 d\u3000 e", "<|endoftext|> isn't it", "é\u0301 ß İ",
    "x" * 3000, "\u2003 wide", "tail \n", "100 % of 12,345", "the the the the the the the the",
]


def texts_of(seed: int, n: int, length: int = 60) -> list[str]:
    pick = random.Random(seed)
    return [" ".join(pick.choice(WORDS) for _ in range(length)) for _ in range(n)]


def documents(spark, texts):
    """Documents whose further columns have names that operators use inside, and one row twice."""
    rows = [(i, t, None if i % 7 == 0 else "en", f"s{i % 3}", None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd_docs(spark):
    return documents(spark, [*ODD_TEXTS, *texts_of(1, 5), ODD_TEXTS[4]]).cache()


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_those_of_whole_texts(spark, odd_docs):
    path = tokenizer_path("word_bpe_49k.json")
    whole = load_tokenizer(path)
    got = {r.doc_id: r for r in count_tokens(odd_docs, path, chunk=64, overlap=4).collect()}
    for row in odd_docs.collect():
        text = row.text or ""
        assert got[row.doc_id].n_tokens == len(whole.encode(text, add_special_tokens=False)), text
        assert got[row.doc_id].n_bytes == len(text.encode())
    assert count_tokens(odd_docs.limit(0), path).count() == 0


def test_overlaps_widen_until_both_chunks_agree():
    def starts(text):
        return np.array([i for i, c in enumerate(text) if c != " " and (i == 0 or text[i - 1] == " ")], np.int64)

    text = " ".join(["ab"] * 40 + ["c" * 90] + ["de"] * 40)
    for chunk in (8, 16, 33, 500):
        assert spliced_count(text, starts, chunk, 2) == 81


def test_codec_equals_plain_encoding_and_decodes_to_the_text(spark, odd_docs):
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    encoding = load_encoding(path, PATTERN)
    got = {r.doc_id: r for r in decode_documents(encode_documents(odd_docs, path), path).collect()}
    for row in odd_docs.collect():
        text = row.text or ""
        assert list(got[row.doc_id].token_ids) == encoding.encode_ordinary(text), text
        assert bytes(got[row.doc_id].decoded) == text.encode()
    assert encode_documents(odd_docs.limit(0), path).count() == 0


def groups_of(texts: list[str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_similar_documents_form_the_groups_of_all_links(spark):
    pick = random.Random(5)
    texts = [*ODD_TEXTS, *texts_of(2, 10), ODD_TEXTS[4]]
    base = texts_of(3, 1)[0].split()
    for _ in range(40):  # near copies of one text, linked through one another
        copy = list(base)
        for _ in range(pick.randint(0, 3)):
            copy[pick.randrange(len(copy))] = pick.choice(WORDS)
        texts.append(" ".join(copy))
    passage = texts_of(4, 1, 30)[0]
    texts += [f"{passage} {t}" for t in texts_of(6, 20, 12)]  # a common passage alone is no link
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_components(documents(spark, texts), 4, 85).collect()}
    assert got == groups_of(texts, 4, 85)


def test_crowded_keys_lose_no_link_when_compared_in_blocks(spark):
    """Copies that differ too much from most others, but not from all, under one key made up for the test."""
    draw = np.random.default_rng(4)
    base = draw.integers(0, 2**63, 200, dtype=np.uint64)
    sets = []
    for i in range(150):
        changed = base.copy()
        changed[: draw.integers(0, 40)] = draw.integers(0, 2**63, 1, dtype=np.uint64)
        sets.append(np.unique(np.append(changed, draw.integers(0, 2**63, draw.integers(0, 120), dtype=np.uint64))))
    rows = [(7, i, len(s), i % 50, signature(s), len(sets)) for i, s in enumerate(sets)]
    schema = "key long, doc_id long, n long, component_id long, signature binary, size long"
    for block_rows in (2048, 40):
        found = pairs_of_blocks(spark.createDataFrame(rows, schema), 85, block_rows).collect()
        got = {(r.a, r.b) for r in found}
        assert len(got) == len(found)
        for a in range(150):
            for b in range(a + 1, 150):
                shared = len(np.intersect1d(sets[a], sets[b]))
                links = 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared)
                if a % 50 == b % 50:
                    assert (a, b) not in got
                elif links:
                    assert (a, b) in got and may_link(signature(sets[a]), signature(sets[b]), len(sets[a]) + len(sets[b]), 85)


def test_similar_documents_of_an_empty_table(spark, odd_docs):
    assert ngram_components(odd_docs.limit(0)).count() == 0


def test_tiles_cover_reordered_passages():
    # the document holds the item's second half before its first
    assert tiled(np.array([0, 10]), np.array([10, 0]), np.array([7, 7]), 5) == [7, 7]
    assert sum(tiled(np.array([0, 0]), np.array([0, 5]), np.array([5, 5]), 5)) == 5  # one passage can't cover two


def tiles_by_brute_force(doc: list[str], item: list[str], size: int) -> list[int]:
    """Greedy string tiling that looks at every pair of places for each tile."""
    doc, item, tiles = list(doc), list(item), []
    while True:
        best = (size - 1, 0, 0)
        for i in range(len(doc)):
            for j in range(len(item)):
                n = 0
                while i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n] is not None:
                    n += 1
                best = max(best, (n, -i, -j))
        length, i, j = best
        if length < size:
            return tiles
        tiles.append(length)
        doc[-i : length - i] = item[-j : length - j] = [None] * length


def test_leaks_equal_those_of_a_full_comparison(spark):
    pick = random.Random(5)
    texts = [" ".join(pick.choice("abc"[: 1 + k % 3]) for _ in range(pick.randrange(60))) for k in range(36)]
    docs, items = texts[:24], [t for t in texts[24:] if len(t.split()) >= 3]
    expected = {}
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            tiles = tiles_by_brute_force(doc.split(), item.split(), 3)
            if sum(tiles) >= 0.6 * len(item.split()):
                expected[d, i] = (sum(tiles) / len(item.split()), len(tiles))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_leaks(documents(spark, docs), benchmark, size=3, coverage=0.6).collect()
    assert {(r.doc_id, r.item_id): (r.coverage, r.tiles) for r in found} == expected
    assert len(found) == len(expected) > 50


def test_leaks_in_a_very_long_text_of_one_word(spark):
    benchmark = spark.createDataFrame([(1, "again " * 2000), (2, "again " * 1500 + "and then no more " * 200)], "item_id long, text string")
    found = find_leaks(documents(spark, ["again " * 300_000]), benchmark).collect()
    assert [(r.item_id, r.coverage, r.tiles) for r in found] == [(1, 1.0, 1)]


def test_leaks_are_found_in_any_order_and_clean_documents_left_alone(spark):
    item = texts_of(11, 1, 40)[0].split()
    leak = " ".join([*texts_of(12, 1)[0].split(), *item[20:], "between", *item[:20]]).upper()
    part = " ".join([*item[:12], *texts_of(13, 1)[0].split()])
    docs = documents(spark, [*ODD_TEXTS, leak, part])
    rows = [(7, " ".join(item)), (8, None), (9, "too short")]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    found = find_leaks(docs, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.tiles) for r in found] == [(len(ODD_TEXTS), 7, 2)]
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_exchange_clustering_ends_where_no_single_move_helps():
    follows = np.random.default_rng(2).integers(0, 30, size=(14, 14)).astype(float) ** 2

    def likelihood(own: np.ndarray) -> float:
        member = np.eye(3)[own]
        table = member.T @ follows @ member
        return xlogx(table).sum() - xlogx(table.sum(0)).sum() - xlogx(table.sum(1)).sum()

    own = exchange_clusters(follows, 3, epochs=50)
    for word in range(14):
        for other in range(3):
            moved = own.copy()
            moved[word] = other
            assert likelihood(moved) <= likelihood(own) + 1e-6


def test_class_model_beats_word_frequencies_on_held_out_text(spark):
    pick = random.Random(9)
    first, second = WORDS[:18], WORDS[18:]
    texts = [" ".join(w for _ in range(40) for w in (pick.choice(first), pick.choice(second))) for _ in range(60)]
    docs = documents(spark, [None, "", "Never seen", *texts]).withColumn("held_out", F.col("doc_id") % 5 == 1)
    got = {r.doc_id: r for r in score_documents(docs, classes=4, clustered=30).collect()}
    held = [r for r in got.values() if r.held_out and r.doc_id > 2]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 10
    assert (got[0].n_tokens, got[0].n_known) == (1, 1) and got[2].n_tokens == 3
    assert score_documents(docs.limit(0)).count() == 0


def test_word_frequencies_match_a_plain_count(odd_docs):
    docs = odd_docs.withColumn("held_out", F.col("doc_id") % 5 == 1)
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = {r.doc_id: [*re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").translate(lower)), None] for r in docs.collect()}
    seen = Counter(token for i, row in tokens.items() if i % 5 != 1 for token in row)
    total, kinds = sum(seen.values()), len(seen)
    for r in score_documents(docs, classes=3, clustered=5).collect():
        row = tokens[r.doc_id]
        base = sum(math.log10((seen[token] + 0.5) / (total + 0.5 * (kinds + 1))) for token in row)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id % 5 == 1, len(row), total)
        assert r.n_known == sum(seen[token] > 0 for token in row) and r.base_score == pytest.approx(base)


def test_class_model_does_not_depend_on_how_documents_are_dealt(spark):
    texts = [" ".join(t.split() + [f"rare{i % 5}"] + t.split()[:9] + [f"rare{i % 3}"]) for i, t in enumerate(texts_of(5, 90))]
    docs = documents(spark, texts).withColumn("held_out", F.col("doc_id") % 5 == 1)
    one, many = (
        {r.doc_id: r.score for r in score_documents(x, classes=4, clustered=20).collect()}
        for x in (docs.coalesce(1), docs.repartition(12, "doc_id"))
    )
    assert one == pytest.approx(many)


def test_words_outside_the_first_clustering_move_too(spark, monkeypatch):
    # made-up words of twelve kinds take turns; the start sees only six words
    pick = random.Random(3)
    texts = [" ".join(pick.choice(WORDS[k % 12 :: 12]) for k in range(80)) for _ in range(60)]
    docs = documents(spark, texts).withColumn("held_out", F.col("doc_id") % 5 == 1)
    reached = []
    monkeypatch.setattr(class_lm, "likelihood", lambda table: reached.append(likelihood(table)) or reached[-1])
    held = score_documents(docs, classes=4, clustered=6).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert max(reached) > reached[0] + 100 and held[0] > held[1] + 100


def test_identity_terms_hardly_change_toxicity():
    # made-up sets of words: one group is mostly named in toxic texts
    rude, named, other = bucket_of("vile"), bucket_of("muslims"), bucket_of("christians")
    filler = np.arange(10)
    toxic = [np.unique([rude, named, *filler[:3]])] * 40 + [np.unique([named, *filler[4:6]])] * 10
    clean = [np.unique([other, *filler[:5]])] * 50 + [np.unique(filler[2:7])] * 50
    marks = np.array([1.0] * 50 + [0.0] * 100)
    groups = (("muslims", "christians"),)

    def gap(weight: float) -> float:
        model = fitted(toxic + clean, marks, weight, groups)
        weights = dict(zip(model.features, model.weights))
        return abs(weights[named] - weights[other])

    assert gap(10.0) < 0.2 * gap(0.0)


def test_toxicity_on_held_out_and_odd_texts(spark):
    # made-up insults in made-up prose
    texts = [t + (" vile, creature!" if i % 4 == 0 else "") for i, t in enumerate(texts_of(21, 200))]
    docs = documents(spark, texts + ODD_TEXTS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(200, None)], "doc_id long, toxic int")
    scores = score_toxicity(docs, fit_toxicity(docs, labels, F.col("doc_id") % 5 != 0)).collect()
    assert all(r.predicted == int(r.doc_id % 4 == 0) for r in scores if r.doc_id < 200)
    assert all(r.predicted == 0 and 0 <= r.score <= 1 for r in scores if r.doc_id >= 200) and len(scores) == 213
    without = score_toxicity(docs, fit_toxicity(docs, labels.limit(0))).collect()
    assert {r.score for r in without} == {0.5}


def test_quality_views_learn_from_each_other(spark):
    texts = [t if i % 3 else " ".join(["buy $$$"] * 30) for i, t in enumerate(texts_of(31, 240))]
    docs = documents(spark, texts + ODD_TEXTS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(80)], "doc_id long, quality int")
    got = score_quality(docs, fit_quality(docs, labels)).collect()
    assert all(r.predicted == int(r.doc_id % 3 > 0) for r in got if r.doc_id < 240) and len(got) == 253
    assert {r.score for r in score_quality(docs, fit_quality(docs, labels.limit(0))).collect()} == {0.5}


def test_a_source_without_labels_is_learnt_from_its_texts(spark):
    """Made-up documents: those of source "ads" have no labels, but their texts look like poor ones."""
    poor, good = " ".join(["buy now cheap pills"] * 9), texts_of(32, 300)
    rows = [(i, poor if i % 3 == 0 else good[i], "en", "ads" if i % 3 == 0 and i >= 150 else f"s{i % 2}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    batch = pa.record_batch({"source": ["ads", "never seen"], "lang": ["en", "en"]})
    ads, unseen = model.page.weights[metadata_features(batch)[:, 0]]
    assert ads < -0.1 and unseen == 0


def test_a_matrix_of_all_rows_is_not_copied():
    whole = Sparse(np.array([0, 1, 1]), np.array([2, 0, 1]), np.array([1.0, 2.0, 3.0]), 2)
    assert whole.taken(np.arange(2)) is whole
    assert whole.taken(np.array([1])).values.tolist() == [2.0, 3.0]
