"""Product quantisation of vectors: each part of a vector is stored as the number of its nearest codebook entry.

The codebooks come from rounds of assigning parts to entries and moving each
entry to the mean of its parts. Most parts keep their entry from round to
round. Each part therefore carries a lower bound of its distance to all other
entries, with the round in which it was measured, and every former codebook is
kept. How far the others can have come nearer since is then the length of
their net displacement, which is at most the sum of their single moves. Only
parts that this bound can't settle are compared with all entries again.
All distances are whole numbers, so results don't depend on how rows are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpile.llm.workspace import Workspace

#: Scaled components beyond this are held at it, so that squared distances stay exact.
LARGEST = 1 << 27
STATE = "vector binary, codes binary, bounds binary, stamps binary, error long, sums array<long>"


class Assigned(NamedTuple):
    """For each vector and part: its entry, the bound for all others and the round that measured it."""

    codes: np.ndarray
    bounds: np.ndarray
    stamps: np.ndarray


class Compressed(NamedTuple):
    """``vectors (vec_id, label, codes, error)`` and the codebooks, by part, entry and position."""

    vectors: DataFrame
    codebooks: np.ndarray


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every entry."""
    found = np.zeros((len(points), len(entries)), np.int64)
    for k in range(points.shape[1]):
        found += (points[:, k, None] - entries[None, :, k]) ** 2
    return found


def others_moved(history: list[np.ndarray], part: int) -> np.ndarray:
    """For each earlier round and entry, how far any other entry has moved since, all in all."""
    moves = np.stack([np.sqrt(((history[-1][part] - old[part]) ** 2).sum(1, dtype=float)) for old in history])
    if moves.shape[1] == 1:
        return np.zeros_like(moves)
    farthest = moves.argmax(1)
    result = np.repeat(moves.max(1)[:, None], moves.shape[1], 1)
    rounds = np.arange(len(history))
    moves[rounds, farthest] = 0
    result[rounds, farthest] = moves.max(1)
    return result


def reassigned(vectors: np.ndarray, last: Assigned, history: list[np.ndarray]) -> tuple[Assigned, np.ndarray, int]:
    """Every part at its nearest entry, the squared distances, and how many parts were compared with all entries.

    Of equally near entries the first counts.
    """
    codes, bounds, stamps = (values.copy() for values in last)
    errors = np.empty(codes.shape, np.int64)
    compared = 0
    for part, entries in enumerate(history[-1]):
        points = vectors[:, part]
        errors[:, part] = ((points - entries[codes[:, part]]) ** 2).sum(1)
        least = bounds[:, part] - others_moved(history, part)[stamps[:, part], codes[:, part]]
        unsure = np.flatnonzero(~(np.sqrt(errors[:, part]) * (1 + 1e-6) < least))
        if not len(unsure):
            continue
        found = distances(points[unsure], entries)
        nearest, rows = found.argmin(1), np.arange(len(unsure))
        codes[unsure, part], errors[unsure, part] = nearest, found[rows, nearest]
        found[rows, nearest] = np.iinfo(np.int64).max
        bounds[unsure, part] = np.sqrt(found.min(1)) * (1 - 1e-6)
        stamps[unsure, part] = len(history) - 1
        compared += len(unsure)
    return Assigned(codes, bounds, stamps), errors, compared


def moved(entries: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Entries at the mean of their parts, rounded down; ``sums`` ends with the number of parts."""
    counts = sums[..., -1:]
    return np.where(counts > 0, sums[..., :-1] // np.maximum(counts, 1), entries)


def compress_vectors(
    embeddings: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256
) -> Compressed:
    """Codes of every usable row of ``embeddings (vec_id, embedding, label)`` and the codebooks.

    Components are multiplied by ``scale`` and rounded down. The codebooks start
    with the ``entries`` vectors (256 at most) of the smallest ids. ``codes`` holds one byte for
    each part, and ``error`` the squared distance between vector and code.

    Rows whose vector is null or holds a null, infinite or NaN component are left
    out. Shorter vectors count as filled up with zeros, as do all if their
    length can't be divided by ``parts``. Rows that repeat an id or have none
    are kept; those without an id come last among the smallest. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>")
    )
    width = -(-(usable.agg(F.max(F.size("embedding"))).first()[0] or 0) // parts)
    names = ["vec_id", "label", *(field.split()[0] for field in STATE.split(", "))]
    label = embeddings.schema["label"].dataType.simpleString()

    def scaled(vectors: pa.Array) -> np.ndarray:
        lengths = pa.compute.list_value_length(vectors).to_numpy()
        rows = np.repeat(np.arange(len(vectors)), lengths)
        places = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        filled = np.zeros((len(vectors), parts * width), np.int64)
        values = np.floor(scale * vectors.flatten().to_numpy())
        filled[rows, places] = np.clip(values, -LARGEST, LARGEST)
        return filled.reshape(len(vectors), parts, width)

    smallest = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding")
    history = [scaled(smallest.toArrow().column("embedding").combine_chunks()).transpose(1, 0, 2)]

    def state_of(rows: pa.RecordBatch) -> tuple[np.ndarray, Assigned]:
        size = (rows.num_rows, parts)
        if "embedding" in rows.schema.names:
            return scaled(rows.column("embedding")), Assigned(*(np.zeros(size, t) for t in (np.uint8, np.float32, np.uint8)))
        kept = [
            np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)
            for name, kind in (("vector", "<i4"), ("codes", np.uint8), ("bounds", "<f4"), ("stamps", np.uint8))
        ]
        return kept[0].reshape(-1, parts, width).astype(np.int64), Assigned(*(k.reshape(size) for k in kept[1:]))

    def binary(values: np.ndarray) -> pa.Array:
        return pa.array([row.tobytes() for row in values], pa.binary())

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, history[0].shape[1], width + 1), np.int64)
        for rows in batches:
            vectors, last = state_of(rows)
            now, errors, _ = reassigned(vectors, last, history)
            for part in range(parts):
                np.add.at(sums[part, :, :width], now.codes[:, part], vectors[:, part])
                sums[part, :, width] += np.bincount(now.codes[:, part], minlength=sums.shape[1])
            columns = [binary(vectors.astype("<i4")), *map(binary, now), pa.array(errors.sum(1))]
            none = pa.nulls(rows.num_rows, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([rows.column("vec_id"), rows.column("label"), *columns, none], names)
        # The last row of a task holds the sums of all its parts.
        total = {"sums": pa.array([sums.ravel()], pa.list_(pa.int64())), "vec_id": pa.nulls(1, pa.int64())}
        kinds = [pa.binary()] * 4 + [pa.int64()]
        total |= {name: pa.nulls(1, kind) for name, kind in zip(names[2:], kinds)}
        total["label"] = pa.nulls(1, label_type)
        yield pa.RecordBatch.from_arrays([total[name] for name in names], names)

    label_type = usable.select("label").limit(0).toArrow().schema.field("label").type
    with Workspace(spark) as work:
        state = usable
        for turn in range(rounds + 1):
            found = work.keep(state.mapInArrow(assign, f"vec_id long, label {label}, {STATE}"), "vector-codes")
            if turn:
                work.drop(last)
            last, state = found, found.where("sums is null").drop("sums", "error")
            if turn < rounds and history[0].size:
                cells = found.where("sums is not null").select(F.posexplode("sums").alias("cell", "n"))
                summed = cells.groupBy("cell").agg(F.sum("n").alias("n")).orderBy("cell").toArrow()
                sums = summed.column("n").to_numpy().reshape(parts, -1, width + 1)
                history.append(moved(history[-1], sums))
        vectors = found.where("sums is null").select("vec_id", "label", "codes", "error")
        return Compressed(work.result(vectors, "compressed-vectors"), history[-1])
