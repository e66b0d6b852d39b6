"""Embedding, URL and archive operators on small, partly odd rows that the tests make up."""

from __future__ import annotations

import gzip
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockpile.llm.embedding_dedup import near_duplicates
from stockpile.llm.queries import URL_RULES, url_verdicts
from stockpile.llm.url_filter import fit_url_model, judge_urls, labelled_urls, url_parts
from stockpile.llm.warc import assemble_captures, read_records, records, write_archives
from tests.conftest import data_dir


@pytest.mark.parametrize("bucket_rows", [16_384, 20])
def test_vectors_link_as_in_brute_force(spark, bucket_rows):
    draw = np.random.default_rng(3)
    vectors = list(draw.normal(size=(60, 16)))
    vectors += [vectors[k % 6] + 0.08 * draw.normal(size=16) for k in range(60)] + [vectors[0]] * 4
    rows = [(i, [float(x) for x in v], i % 2, "x") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [1.0] * 3]
    rows += [(200 + i, v, 0, "y") for i, v in enumerate(odd)] + [(300, rows[0][1], None, "z")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, root string")
    got = {r.vec_id: tuple(r)[1:] for r in near_duplicates(frame, 0.93, bucket_rows, block_rows=16).collect()}
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    linked = (unit @ unit.T >= 0.93) & (np.arange(124)[:, None] % 2 == np.arange(124) % 2) & ~np.eye(124, dtype=bool)
    group = np.arange(124)
    for _ in range(124):
        group = np.array([min([group[i], *group[linked[i]]]) for i in range(124)])
    want = {i: (int(linked[i].sum()), int(group[i]), bool(group[i] == i)) for i in range(124)}
    want |= {r[0]: (0, r[0], True) for r in rows[124:]}
    assert got == want
    assert near_duplicates(frame.limit(0)).count() == 0


def test_urls_are_judged_by_the_longest_rule_then_by_the_model(spark):
    urls = [
        "HTTP://A.Example.NET/en/1?x=/de/", "http://a.example.net/de/", "https://badexample.com/de/1", "http://x.org/fr/#top",
        "http://example.com/de/", "http://net", None, "no scheme/de/", "http://u:p@h.net:80/p", "a://b://c/d",
    ]
    frame = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    taught = [(f"http://spam{i}.biz/buy", "block") for i in range(30)] + [(f"http://news{i}.edu/read", "allow") for i in range(30)]
    model = fit_url_model(spark.createDataFrame(taught, "url string, verdict string"))
    got = {r.page_id: r for r in judge_urls(frame, URL_RULES, model).collect()}
    rules = [got[i].rule for i in range(10)]
    assert rules == ["example.net/en/", "net/", None, "org/fr/", "example.com/de/", None, None, None, None, None]
    assert (got[0].host, got[0].path, got[0].verdict) == ("a.example.net", "/en/1", "allow")
    assert (got[6].host, got[6].path, got[7].host) == ("", "", "") and (got[9].host, got[9].path) == ("b:", "//c/d")
    new = spark.createDataFrame([(1, "http://spam99.biz/buy"), (2, "http://news99.edu/read")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in judge_urls(new, URL_RULES, model).collect()} == {1: "block", 2: "allow"}


def test_very_long_and_repeated_urls_are_judged_each(spark):
    model = fit_url_model(labelled_urls(spark))
    urls = ["http://casino-bets.com/bonus", "http://a.com/" + "x" * 3_000_000, "http://" + "b" * 2_000_000 + ".com/y", "http://a.com/news"]
    rows = [(i % 4, urls[i % 4]) for i in range(8)]
    frame = spark.createDataFrame(rows, "page_id long, url string").coalesce(1)
    got = judge_urls(frame, URL_RULES, model).collect()
    alone = {i: judge_urls(frame.where(f"page_id = {i}"), URL_RULES, model).first().block_score for i in range(4)}
    assert sorted(r.page_id for r in got) == [0, 0, 1, 1, 2, 2, 3, 3]
    assert [r.block_score for r in got] == pytest.approx([alone[r.page_id] for r in got])
    assert judge_urls(frame.limit(0), URL_RULES, model).count() == 0


def test_unseen_sites_without_a_rule_are_judged_by_their_kind(spark):
    site = F.regexp_extract(url_parts(F.col("url"))[0], r"([^.]+)\.example", 1)
    labelled = labelled_urls(spark).withColumn("fold", F.crc32(site.cast("binary")) % 4).cache()
    right = {"block": [], "allow": []}
    for fold in range(4):
        pages = labelled.where(F.col("fold") == fold).withColumn("page_id", F.monotonically_increasing_id())
        judged = judge_urls(pages, URL_RULES, fit_url_model(labelled.where(F.col("fold") != fold)))
        judged = judged.where("rule is null").withColumnRenamed("verdict", "got")
        for row in judged.join(pages, "page_id").collect():
            right[row.verdict].append(row.got == row.verdict)
    assert np.mean(right["block"]) > 0.65 and np.mean(right["allow"]) > 0.9


def test_pages_without_a_rule_are_blocked_for_their_site_not_their_language(spark):
    judged = url_verdicts(spark, data_dir("sf0.1")).where("rule is null")
    unwanted = F.col("host").rlike("casino|bets|pills|adult|ads-|spam").alias("unwanted")
    shares = judged.groupBy(unwanted).agg(F.avg((F.col("verdict") == "block").cast("int")).alias("blocked"))
    blocked = {r.unwanted: r.blocked for r in shares.collect()}
    assert blocked[True] > 0.95 and blocked[False] < 0.05


def test_archives_give_back_every_payload(spark, tmp_path):
    large = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 60
    html = [None, "", "small", "small", large, large, large, large[:-1], "x" * 300_000]
    rows = [(i * 3, None if i == 2 else f"http://a/{i}\n", h, "x") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    write_archives(pages, f"{tmp_path}/archives")
    found = {r.capture_id: r for r in assemble_captures(read_records(spark, f"{tmp_path}/archives")).collect()}
    assert sorted(found) == [r[0] for r in rows]
    for page, _, text, _ in rows:
        reply, payload = found[page].response, (text or "").encode()
        assert (reply.payload_bytes, reply.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        if page in (12, 15):
            assert (reply.type, reply.refers_to, reply.payload) == ("revisit", "<urn:capture:response:18>", None)
        else:
            assert reply.type == "response" and bytes(reply.payload) == payload


def test_repeated_and_unnamed_pages_are_captures_of_their_own(spark, tmp_path):
    text = "z" * 2000
    rows = [(1, "http://a/1", text), (1, "http://a/1", text), (2, "http://a/2", text), (None, None, text), (None, None, None), (2, "b", "s")]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/archives")
    found = assemble_captures(read_records(spark, f"{tmp_path}/archives")).collect()
    kinds = sorted((r.capture_id or 0, r.response.type, r.response.payload_bytes) for r in found)
    assert kinds == [(0, "response", 0), (0, "response", 2000), (1, "revisit", 2000), (1, "revisit", 2000), (2, "response", 1), (2, "response", 2000)]
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/none")
    assert assemble_captures(read_records(spark, f"{tmp_path}/none")).count() == 0


def test_archives_with_a_gzip_member_for_each_record():
    """Records made up for the test, one of them longer than a piece that is inflated at once."""
    blocks = [b"a: 1", b"", bytes(range(256)) * 9000]
    heads = [f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: {i}\r\nContent-Length: {len(b)}\r\n\r\n" for i, b in enumerate(blocks)]
    members = [gzip.compress(h.encode() + b + b"\r\n\r\n") for h, b in zip(heads, blocks)]
    assert [r["record_id"] for r in records(memoryview(b"".join(members)))] == ["0", "1", "2"]
