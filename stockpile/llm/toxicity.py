"""Toxicity classifier whose scores hardly depend on which group a text mentions.

A logistic regression on the words of a text. Training adds, for every
labelled text that names an identity group, the same text with the group
swapped for another, and penalises the change of score. A group that is named
more often in toxic training texts then does not make a neutral mention toxic.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpile.llm.linear import Sparse, fit_logistic, sigmoid
from stockpile.llm.words import Words, bare, hashes, split_words, text_slices

BUCKETS = 1 << 20
SLICE_BYTES = 16 << 20
#: Words that name groups; a swap exchanges words of one line.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("immigrants", "refugees", "natives"),
    ("disabled", "blind", "deaf", "elderly"),
)


class ToxicityModel:
    """Weights by hashed word; a text scores by the distinct words it holds."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float):
        self.features, self.weights, self.bias = features, weights, bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of toxicity of each text; an empty or null one has that of no word."""
        words = split_words(texts)
        place, known = located(word_buckets(words), self.features)
        at = np.flatnonzero(known[words.codes]) if len(known) else np.zeros(0, np.int64)
        text = np.searchsorted(words.bounds, at, "right") - 1
        pairs = np.unique(text * (len(self.features) + 1) + place[words.codes[at]])
        text, feature = np.divmod(pairs, len(self.features) + 1)
        return sigmoid(np.bincount(text, self.weights[feature], len(texts)) + self.bias)


def located(values: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in the sorted ``among``, and whether it does."""
    if not len(among):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    place = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return place, among[place] == values


def word_buckets(words: Words) -> np.ndarray:
    """The feature of each distinct word, without punctuation around it."""
    return (hashes(bare(words.distinct)) % np.uint64(BUCKETS)).astype(np.int64)


def bucket_of(word: str) -> int:
    return int(hashes(pa.array([word.encode()], pa.binary()))[0] % np.uint64(BUCKETS))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    usable: Column | None = None,
    sample: int = 20_000,
    swap_weight: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit to the texts of ``docs (doc_id, text)`` that ``labels (doc_id, toxic)`` marks 0 or 1.

    At most ``sample`` labelled rows are used, picked by a hash of their id;
    ``usable`` is a condition on ``doc_id`` that they must fulfil. Rows with a
    null label are left out. Without labelled rows every text scores 0.5.
    """
    labelled = labels.where("toxic in (0, 1)")
    if usable is not None:
        labelled = labelled.where(usable)
    picked = labelled.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, SLICE_BYTES):
            words = split_words(rows.column("text"))
            buckets = word_buckets(words)
            found = [
                np.unique(buckets[words.codes[a:b]]).astype("<i4").tobytes()
                for a, b in zip(words.bounds[:-1], words.bounds[1:])
            ]
            yield pa.record_batch({"toxic": rows.column("toxic"), "buckets": pa.array(found, pa.binary())})

    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(F.col("toxic").cast("int").alias("toxic"), "text")
    table = texts.mapInArrow(features, "toxic int, buckets binary").toArrow()
    marks = table.column("toxic").to_numpy().astype(float)
    sets = [np.frombuffer(x, "<i4") for x in table.column("buckets").to_pylist()]
    return fitted(sets, marks, swap_weight, identity_terms)


def fitted(
    sets: list[np.ndarray], marks: np.ndarray, swap_weight: float, identity_terms: Sequence[Sequence[str]]
) -> ToxicityModel:
    """The model for texts given as sets of buckets with their labels."""
    if not sets:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(1), 0.0)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    buckets = np.concatenate(sets).astype(np.int64)
    groups = [[bucket_of(term) for term in group] for group in identity_terms]
    kept = np.union1d(telling(buckets, rows, marks), np.intersect1d(buckets, np.array(sum(groups, []), np.int64)))
    place, use = located(buckets, kept)
    x = Sparse(rows[use], place[use], np.ones(int(use.sum())), len(sets))
    weights, bias = fit_logistic(x, marks, len(kept), swaps=swapped(sets, kept, groups), swap_weight=swap_weight)
    return ToxicityModel(kept, np.append(weights, 0.0), bias)


def telling(buckets: np.ndarray, rows: np.ndarray, marks: np.ndarray, least: int = 5, deviations: float = 4.0) -> np.ndarray:
    """Features in ``least`` texts or more whose share of toxic texts is far from the overall share."""
    share = marks.mean()
    often = np.bincount(buckets, minlength=BUCKETS)
    toxic = np.bincount(buckets, marks[rows], BUCKETS)
    with np.errstate(divide="ignore", invalid="ignore"):
        away = np.abs(toxic - often * share) / np.sqrt(often * share * (1 - share))
    return np.flatnonzero((often >= least) & (away >= deviations))


def swapped(sets: list[np.ndarray], kept: np.ndarray, groups: list[list[int]]) -> Sparse:
    """For each text and each identity term in it, what swapping the term changes in its features."""
    rows, columns, values, n = [], [], [], 0
    for group in groups:
        for own in sets:
            present = [term for term in group if term in own]
            for term in present:
                for other in group:
                    if other != term and other not in present:
                        for bucket, value in ((term, 1.0), (other, -1.0)):
                            place, known = located(np.array([bucket]), kept)
                            if known[0]:
                                rows.append(n)
                                columns.append(int(place[0]))
                                values.append(value)
                        n += 1
    return Sparse(np.array(rows, np.int64), np.array(columns, np.int64), np.array(values, float), n)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``; predicted is 1 from a score of 0.5."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, SLICE_BYTES):
            scores = model.scores(rows.column("text"))
            predicted = (scores >= 0.5).astype(np.int32)
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "score": scores, "predicted": predicted})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(score, "doc_id long, score double, predicted int")
