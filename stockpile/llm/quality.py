"""Quality classifier that two views of a document teach each other.

One logistic regression sees only the text, by its words and its form, the other
only the metadata of its page: source and language. In every round both
views score all documents on Spark. Each labels the unlabelled ones it is surest
about, in the proportions of the labelled ones, and the other view learns from
them. Both scores are then calibrated and combined on labelled documents that
neither view was fitted to.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpile.llm.linear import Sparse, fit_logistic, sigmoid
from stockpile.llm.words import byte_buffer, hashes, split_words, text_slices
from stockpile.llm.workspace import Workspace

SLICE_BYTES = 8 << 20
METADATA_BUCKETS = 4096
FORM_FEATURES = 12
WORD_BUCKETS = 1 << 14
STEPS = 150
#: Scores beyond this are sure enough to teach the other view: odds of 19 to 1.
SURE = float(np.log(19))
#: Classes of bytes: capitals, small letters, digits, symbols and line ends.
CAPITAL = np.isin(np.arange(256), np.arange(65, 91))
SMALL = np.isin(np.arange(256), np.arange(97, 123))
DIGIT = np.isin(np.arange(256), np.arange(48, 58))
SYMBOL = np.isin(np.arange(256), np.frombuffer(b"!#$%&*+/<=>?@[\\]^_`{|}~", np.uint8))
LINE_END = np.arange(256) == 10


def text_features(texts: pa.Array) -> Sparse:
    """Shares and rates that describe each text's form, then its distinct words in buckets, a row per text."""
    bounds, data = byte_buffer(texts)
    size = np.maximum(np.diff(bounds), 1)

    def share(kind: np.ndarray) -> np.ndarray:
        upto = np.concatenate(([0], np.cumsum(kind[data], dtype=np.int64)))
        return (upto[bounds[1:]] - upto[bounds[:-1]]) / size

    words = split_words(texts)
    n_words = np.diff(words.bounds)
    text = np.repeat(np.arange(len(texts)), n_words)
    pairs, often = np.unique(text * (len(words.distinct) + 1) + words.codes, return_counts=True)
    of = pairs // (len(words.distinct) + 1)
    distinct = np.bincount(of, minlength=len(texts))
    commonest = np.zeros(len(texts))
    np.maximum.at(commonest, of, often)
    repeated = np.zeros(len(texts))
    for lag in (1, 2):
        same = (words.codes[lag:] == words.codes[:-lag]) & (text[lag:] == text[:-lag])
        repeated += np.bincount(text[lag:][same], minlength=len(texts))
    some = np.maximum(n_words, 1)
    capitals, small = share(CAPITAL), share(SMALL)
    columns = [
        n_words == 0,
        capitals / np.maximum(capitals + small, 1e-3),
        10 * share(DIGIT),
        np.minimum(20 * share(SYMBOL), 4),
        np.minimum(100 * share(LINE_END), 4),
        share(SYMBOL) > 0.01,
        np.log(some) / np.log(np.maximum(distinct, 2)) * (n_words > 1),
        4 * commonest / some * (n_words >= 20),
        np.minimum(10 * repeated / some, 5),
        repeated / some > 0.05,
        np.minimum(np.diff(bounds) / some / 10, 3),
        np.log1p(n_words) / 10,
    ]
    form = np.column_stack(columns).astype(float)
    rows, filled = np.nonzero(form)
    bucket = (hashes(words.distinct) % np.uint64(WORD_BUCKETS)).astype(np.int64)[pairs % (len(words.distinct) + 1)]
    return Sparse(
        np.append(rows, of),
        np.append(filled, FORM_FEATURES + bucket),
        np.append(form[rows, filled], 1 / np.sqrt(distinct[of])),
        len(texts),
    )


def metadata_features(rows: pa.RecordBatch) -> np.ndarray:
    """The buckets of each row's source and language; a null is a value of its own."""
    columns = [
        [f"source {x}" for x in rows.column("source").to_pylist()],
        [f"lang {x}" for x in rows.column("lang").to_pylist()],
    ]
    named = [pa.array([x.encode() for x in column], pa.binary()).dictionary_encode() for column in columns]
    found = [(hashes(x.dictionary) % np.uint64(METADATA_BUCKETS))[x.indices.to_numpy()] for x in named]
    return np.column_stack(found).astype(np.int64)


class View(NamedTuple):
    """A classifier of one view."""

    weights: np.ndarray
    bias: float

    def of(self, x: Sparse) -> np.ndarray:
        return x.times(self.weights) + self.bias


class QualityModel(NamedTuple):
    """Both views and the weights that combine their calibrated scores."""

    text: View
    page: View
    text_scale: View
    page_scale: View
    mix: View

    def views(self, text: Sparse, page: Sparse) -> tuple[np.ndarray, np.ndarray]:
        """The calibrated score of each view."""
        by_text = self.text.of(text) * self.text_scale.weights[0] + self.text_scale.bias
        by_page = self.page.of(page) * self.page_scale.weights[0] + self.page_scale.bias
        return sigmoid(by_text), sigmoid(by_page)

    def score(self, by_text: np.ndarray, by_page: np.ndarray) -> np.ndarray:
        """The combined probability of good quality."""
        return sigmoid(np.column_stack([odds(by_text), odds(by_page)]) @ self.mix.weights + self.mix.bias)


def odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def dense(x: np.ndarray) -> Sparse:
    rows, columns = np.nonzero(x)
    return Sparse(rows, columns, x[rows, columns], len(x))


def one_hot(buckets: np.ndarray) -> Sparse:
    rows = np.repeat(np.arange(len(buckets)), buckets.shape[1])
    return Sparse(rows, buckets.ravel(), np.ones(buckets.size), len(buckets))


class Examples(NamedTuple):
    """Documents as both views see them, with the marks that each view learns from; NaN where it has none."""

    text: Sparse
    page: Sparse
    for_text: np.ndarray
    for_page: np.ndarray


def examples_of(docs: DataFrame, chosen: DataFrame) -> Examples:
    """The documents of ``chosen (doc_id, for_text, for_page)``, a bounded number, in the order of their ids."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, SLICE_BYTES):
            text, page = text_features(rows.column("text")), metadata_features(rows)
            order = np.argsort(text.rows, kind="stable")
            bounds = np.searchsorted(text.rows[order], np.arange(1, rows.num_rows))
            packed = {
                "columns": [x.astype("<i4").tobytes() for x in np.split(text.columns[order], bounds)],
                "shares": [x.astype("<f4").tobytes() for x in np.split(text.values[order], bounds)],
                "page": [x.astype("<i4").tobytes() for x in page],
            }
            kept = {name: rows.column(name) for name in ("doc_id", "for_text", "for_page")}
            yield pa.record_batch(kept | {name: pa.array(x, pa.binary()) for name, x in packed.items()})

    rows = docs.select("doc_id", "text", "source", "lang").join(F.broadcast(chosen), "doc_id")
    schema = "doc_id long, for_text double, for_page double, columns binary, shares binary, page binary"
    table = rows.mapInArrow(features, schema).toArrow().sort_by("doc_id")
    columns = [np.frombuffer(x, "<i4") for x in table.column("columns").to_pylist()]
    number = np.repeat(np.arange(len(columns)), [len(x) for x in columns])
    shares = np.frombuffer(b"".join(table.column("shares").to_pylist()), "<f4").astype(float)
    page = np.frombuffer(b"".join(table.column("page").to_pylist()), "<i4").reshape(len(columns), 2)
    text = Sparse(number, np.concatenate([*columns, np.zeros(0, np.int64)]).astype(np.int64), shares, len(columns))
    return Examples(text, one_hot(page), *(table.column(name).to_numpy() for name in ("for_text", "for_page")))


def fitted_views(known: Examples, *taught: Examples) -> tuple[View, View]:
    """Both views, fitted to all examples that have a mark for them.

    Only the marked rows of one view at a time are put together, as they are large beside the other data.
    """

    def gathered(view: str, marks: str) -> tuple[Sparse, np.ndarray]:
        rows, given = None, []
        for some in (known, *taught):
            marked = np.flatnonzero(~np.isnan(getattr(some, marks)))
            part = getattr(some, view).taken(marked)
            rows = part if rows is None else rows.stacked(part)
            given.append(getattr(some, marks)[marked])
        return rows, np.concatenate(given)

    by_text = fit_logistic(*gathered("text", "for_text"), FORM_FEATURES + WORD_BUCKETS, ridge=1e-5, steps=STEPS)
    return View(*by_text), View(*fit_logistic(*gathered("page", "for_page"), METADATA_BUCKETS, ridge=1e-3))


def lessons(scored: DataFrame, good: float, share: float) -> DataFrame:
    """``doc_id, for_text, for_page``: marks that each view gives the other, for documents it is among the surest of.

    The limits are found over all rows of ``scored (doc_id, by_text, by_page)``.
    """
    ends = [share * (1 - good), 1 - share * good]
    limits = scored.agg(*(F.percentile_approx(view, ends, 10_000).alias(view) for view in ("by_text", "by_page"))).first()

    def marks(view: str) -> Column:
        low, high = limits[view] or (0.0, 0.0)
        return F.when(F.col(view) <= min(low, -SURE), 0.0).when(F.col(view) >= max(high, SURE), 1.0)

    given = scored.select("doc_id", marks("by_page").alias("for_text"), marks("by_text").alias("for_page"))
    return given.where("for_text is not null or for_page is not null")


def fit_quality(
    docs: DataFrame, labels: DataFrame, sample: int = 10_000, taught_sample: int = 5_000, rounds: int = 2, share: float = 0.1
) -> QualityModel:
    """Fit to ``docs (doc_id, text, source, lang)``, some of which ``labels (doc_id, quality)`` marks 0 or 1.

    All unlabelled documents take part in every round. The two bounds say how
    many labelled documents, and how many of those that the views have labelled,
    a fit reads; they are picked by a hash of their id. Every fifth labelled one is kept for
    calibration. Without labels every document scores 0.5. Documents without an id teach nothing.
    """
    order = (F.xxhash64("doc_id"), "doc_id")
    mark = F.col("quality").cast("double")
    marked = labels.where("quality in (0, 1)").select("doc_id", mark.alias("for_text"), mark.alias("for_page"))
    labelled = examples_of(docs, marked.orderBy(*order).limit(sample))
    numbers = np.arange(len(labelled.for_text))
    kept = numbers[::5] if len(numbers) >= 10 else numbers
    fit = np.setdiff1d(numbers, kept) if len(numbers) >= 10 else numbers
    known = Examples(labelled.text.taken(fit), labelled.page.taken(fit), labelled.for_text[fit], labelled.for_page[fit])
    text, page, marks = labelled.text.taken(kept), labelled.page.taken(kept), labelled.for_text[kept]
    del labelled  # its rows are all in the two parts
    by_text, by_page = fitted_views(known)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, SLICE_BYTES):
            text, page = by_text.of(text_features(rows.column("text"))), by_page.of(one_hot(metadata_features(rows)))
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "by_text": text, "by_page": page})

    rows = docs.select(F.col("doc_id").cast("long"), "text", "source", "lang")
    with Workspace(docs.sparkSession) as work:
        for _ in range(rounds if len(fit) else 0):
            scored = work.keep(rows.mapInArrow(score, "doc_id long, by_text double, by_page double"), "view-scores")
            unlabelled = scored.join(marked, "doc_id", "left_anti")
            given = lessons(unlabelled, known.for_text.mean(), share).orderBy(*order).limit(taught_sample)
            by_text, by_page = fitted_views(known, examples_of(docs, given.dropDuplicates(["doc_id"])))
            work.drop(scored)

    scales = [View(*fit_logistic(dense(view.of(x)[:, None]), marks, 1, ridge=1e-3)) for view, x in ((by_text, text), (by_page, page))]
    model = QualityModel(by_text, by_page, *scales, View(np.zeros(2), 0.0))
    both = np.column_stack([odds(x) for x in model.views(text, page)])
    return model._replace(mix=View(*fit_logistic(dense(both), marks, 2, ridge=1e-3)))


def quality_scores(rows: pa.RecordBatch, model: QualityModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The score of each row by its text, by its metadata and by both."""
    by_text, by_page = model.views(text_features(rows.column("text")), one_hot(metadata_features(rows)))
    return by_text, by_page, model.score(by_text, by_page)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, text_score, page_score, score, predicted`` for every row of ``docs``.

    Scores are probabilities of good quality; predicted is 1 from a score of
    0.5. Null metadata is a value of its own; a null text counts as empty.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, SLICE_BYTES):
            by_text, by_page, scores = quality_scores(rows, model)
            yield pa.record_batch(
                {
                    "doc_id": rows.column("doc_id"),
                    "text_score": by_text,
                    "page_score": by_page,
                    "score": scores,
                    "predicted": (scores >= 0.5).astype(np.int32),
                }
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "source", "lang")
    return rows.mapInArrow(
        score, "doc_id long, text_score double, page_score double, score double, predicted int"
    )
