"""URL filter: the longest fitting rule decides, and a classifier of URL spelling decides the rest.

The classifier is a logistic regression on hashed character n-grams of host
and path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpile.llm.linear import Sparse, fit_logistic
from stockpile.llm.words import byte_buffer, mixed, text_slices

LABELS = Path(__file__).with_name("url_labels.csv")
BUCKETS = 1 << 16
#: Hosts and paths are judged in slices of about this size; their n-grams take a hundred times as much.
SLICE_BYTES = 1 << 20
SIZES = (2, 3, 4, 5)
CAPITALS, SMALLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """What becomes of URLs of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def spelling(self) -> str:
        return self.host + self.path


class UrlModel(NamedTuple):
    """Weights by hashed n-gram; a positive sum blocks."""

    weights: np.ndarray
    bias: float


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path; both empty for a null or a text without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), CAPITALS, SMALLS)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule], field: str) -> Column:
    """``field`` of the longest rule that fits, else null; the first of equally long ones wins."""
    found = F.lit(None).cast("string")
    for rule in sorted(reversed(rules), key=lambda r: len(r.spelling)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(getattr(rule, field))).otherwise(found)
    return found


def url_ngrams(hosts: pa.Array, paths: pa.Array) -> Sparse:
    """Hashed n-grams of ``host`` and ``path``, each marked with the part it comes from."""
    rows, columns, start = [], [], 0
    for part, texts in enumerate((hosts, paths)):
        bounds, data = byte_buffer(texts)
        text = np.repeat(np.arange(len(texts)), np.diff(bounds))
        grams = data.astype(np.uint64)
        for size in range(2, max(SIZES) + 1):
            with np.errstate(over="ignore"):
                grams = mixed(grams[: max(len(data) - size + 1, 0)]) + data[size - 1 :]
            inside = text[: len(grams)] == text[size - 1 :]
            if size in SIZES:
                rows.append(text[: len(grams)][inside])
                columns.append((mixed(grams[inside], part + 1) % np.uint64(BUCKETS)).astype(np.int64))
    pairs = np.unique(np.concatenate(rows) * BUCKETS + np.concatenate(columns))
    count = np.bincount(pairs // BUCKETS, minlength=len(hosts))
    return Sparse(pairs // BUCKETS, pairs % BUCKETS, 1 / np.sqrt(count[pairs // BUCKETS]), len(hosts))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``url, verdict``: made-up URLs of the kinds of site to block and of ordinary ones.

    To block are gambling, pills, adult content, advertising and tracking,
    link farms, scams and cracked software. Languages, top-level domains and
    subdomains are spread alike over both verdicts, so they decide nothing.
    """
    with LABELS.open(encoding="utf-8", newline="") as file:
        rows = [(row["url"], row["verdict"]) for row in csv.DictReader(file)]
    return spark.createDataFrame(rows, "url string, verdict string")


def fit_url_model(labelled: DataFrame, sample: int = 20_000) -> UrlModel:
    """Fit to ``labelled (url, verdict)``, whose verdicts are ``block`` or ``allow``.

    At most ``sample`` distinct URLs are used, picked by a hash. Without
    labelled URLs the model allows everything.
    """
    host, path = url_parts(F.col("url"))
    rows = labelled.where("verdict in ('block', 'allow')").select(host.alias("host"), path.alias("path"), "verdict")
    table = rows.distinct().orderBy(F.xxhash64("host", "path"), "host", "path", "verdict").limit(sample).toArrow()
    if not table.num_rows:
        return UrlModel(np.zeros(BUCKETS), 0.0)
    marks = np.array(table.column("verdict").to_pylist()) == "block"
    x = url_ngrams(table.column("host").combine_chunks(), table.column("path").combine_chunks())
    return UrlModel(*fit_logistic(x, marks.astype(float), BUCKETS))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], model: UrlModel) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_score`` for every row of ``pages (page_id, url)``.

    ``rule`` is the longest rule that fits, or null; its verdict stands.
    Otherwise a positive ``block_score`` blocks. URLs without a host are
    judged by the classifier's bias alone. Rows that repeat are judged each.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(text_slices(batches, SLICE_BYTES, "host"), SLICE_BYTES, "path"):
            x = url_ngrams(batch.column("host"), batch.column("path"))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(x.times(model.weights) + model.bias)], [*batch.schema.names, "block_score"]
            )

    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = parts.withColumns(
        {
            "rule": longest_rule(F.col("host"), F.col("path"), rules, "spelling"),
            "ruled": longest_rule(F.col("host"), F.col("path"), rules, "verdict"),
        }
    )
    scored = ruled.mapInArrow(
        score, "page_id long, host string, path string, rule string, ruled string, block_score double"
    )
    judged = F.when(F.col("block_score") > 0, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", judged).alias("verdict"), "block_score")
