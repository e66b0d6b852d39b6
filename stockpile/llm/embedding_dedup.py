"""Near-duplicate embeddings by binary codes of randomly rotated vectors.

A vector's code holds the signs of its coordinates after a random rotation,
one bit each, and a correction factor. With them, the inner product of another
vector with the code gives an unbiased estimate of the cosine, whose error has
a known spread. Only codes, factors and coordinates rounded to a byte are
shuffled to estimate. Pairs whose estimate lies so low that the true cosine
cannot reach the threshold are passed over; the vectors of the others are
fetched, once for each block that needs them, and computed exactly in double
precision.

Codes meet in buckets of signs along further random directions, in several
tables, so that a pair at the threshold is missed with a chance of less than
``MISS``. A bucket of very many codes is cut into blocks that meet pairwise.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpile.llm.components import connected_components
from stockpile.llm.workspace import Workspace

MISS = 1e-6
#: How many standard deviations an estimate may fall short of the threshold.
DEVIATIONS = 6.0
#: How many estimates are held at once.
ESTIMATES_AT_ONCE = 4 << 20
PAIRS_AT_ONCE = 100_000


class Codes(NamedTuple):
    """What estimates need of some vectors of one length, a row each."""

    signs: np.ndarray  # of the rotated coordinates, eight to a byte
    factor: np.ndarray  # inner product of the rotated vector and its signs
    rounded: np.ndarray  # rotated coordinates as multiples of ``step``
    step: np.ndarray


def tables_for(rows: int, bucket_rows: int, threshold: float) -> tuple[int, int]:
    """How many signs make a bucket, and in how many tables, for ``rows`` vectors of one label."""
    bits = max(0, math.ceil(math.log2(max(rows, 1) / bucket_rows)))
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, 1 if same == 1 else math.ceil(math.log(MISS) / math.log(1 - same))


@cache
def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


def encode(vectors: np.ndarray) -> Codes:
    """The codes of unit vectors."""
    turned = vectors @ rotation(vectors.shape[1])
    step = np.abs(turned).max(1) / 127
    rounded = np.rint(turned / step[:, None]).astype(np.int8)
    return Codes(np.packbits(turned >= 0, axis=1), np.abs(turned).sum(1), rounded, step)


def undecided_pairs(codes: Codes, others: Codes, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the pairs whose cosine may reach ``threshold`` by their estimates' confidence bounds."""
    size = codes.rounded.shape[1]
    agreement = np.minimum(others.factor / math.sqrt(size), 1)
    spread = np.sqrt((1 - agreement**2) / agreement**2 * (1 - threshold**2) / max(size - 1, 1))
    least = (threshold - DEVIATIONS * spread - 1e-6) * others.factor
    signs = np.unpackbits(others.signs, axis=1, count=size).astype(np.float32).T * 2 - 1
    height = max(1, ESTIMATES_AT_ONCE // max(len(least), 1))
    for start in range(0, len(codes.step), height):
        part = slice(start, start + height)
        products = codes.rounded[part].astype(np.float32) @ signs
        # Rounding moves a product by half a step for each coordinate at most.
        one, other = np.nonzero(products + size / 2 >= least / codes.step[part, None])
        for k in range(0, len(one), PAIRS_AT_ONCE):
            yield one[k : k + PAIRS_AT_ONCE] + start, other[k : k + PAIRS_AT_ONCE]


def first_meetings(group: pa.Table, codes: Codes, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Undecided pairs between the two blocks of ``group`` that share no bucket of an earlier table."""
    block, table = group.column("own").to_numpy(), group.column("table")[0].as_py()
    low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
    earlier = np.array(group.column("buckets").to_pylist(), np.int64)[:, :table]
    one, other = np.flatnonzero(block == low), np.flatnonzero(block == high)
    sides = [Codes(*(part[rows] for part in codes)) for rows in (one, other)]
    for a, b in undecided_pairs(*sides, threshold):
        a, b = one[a], other[b]
        new = ~(earlier[a] == earlier[b]).any(1) & ((low != high) | (a < b))
        yield a[new], b[new]


def unit_vectors(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray | None]:
    """Vectors scaled to length 1; None for those without a direction."""
    found = []
    for vector in column:
        values = vector.values
        if values is None or values.null_count or not len(values):
            found.append(None)
            continue
        values = values.to_numpy().astype(float)
        largest = np.abs(values).max()
        usable = np.isfinite(largest) and largest > 0
        scaled = values / largest if usable else values
        found.append(scaled / np.linalg.norm(scaled) if usable else None)
    return found


def digest(vector: np.ndarray | None) -> bytes | None:
    """Stands for a unit vector where vectors are tested for being equal."""
    return None if vector is None else hashlib.blake2b(vector.tobytes(), digest_size=16).digest()


def near_duplicates(
    embeddings: DataFrame, threshold: float = 0.93, bucket_rows: int = 16_384, block_rows: int = 4096
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings (vec_id, embedding, label)``.

    Two vectors link if their labels are equal and not null and their cosine
    is at least ``threshold``. ``component_id`` is the smallest id reachable by
    links, and that vector is kept. A vector that is null or zero or holds a
    null or non-finite number links with nothing; so do vectors of different
    length. Equal vectors are compared once. Rows with a null id are left out;
    those that repeat an id count as further vectors of it.
    """
    spark = embeddings.sparkSession
    label = f"label {embeddings.schema['label'].dataType.simpleString()}"
    rows = embeddings.where("vec_id is not null").select(F.col("vec_id").cast("long"), "label", "embedding")
    largest = rows.where("label is not null").groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits, tables = tables_for(largest, bucket_rows, threshold)
    code = "signs binary, factor double, rounded binary, step double"
    place = "length int, buckets array<long>"

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({
            "vector": pa.binary(), "signs": pa.binary(), "factor": pa.float64(), "rounded": pa.binary(),
            "step": pa.float64(), "length": pa.int32(), "buckets": pa.list_(pa.int64()),
        })
        for batch in batches:
            vectors = unit_vectors(batch.column("embedding"))
            found = [dict.fromkeys(schema.names)] * len(vectors)
            for size in {len(v) for v in vectors if v is not None}:
                places = [k for k, v in enumerate(vectors) if v is not None and len(v) == size]
                alike = np.array([vectors[k] for k in places])
                sides = (alike @ directions_for(size, bits * tables).T >= 0).reshape(len(alike), tables, bits)
                buckets = sides @ (1 << np.arange(bits, dtype=np.int64))
                for k, vector, signs, factor, rounded, step, keys in zip(places, alike, *encode(alike), buckets):
                    values = digest(vector), signs.tobytes(), factor, rounded.tobytes(), step, size, keys.tolist()
                    found[k] = dict(zip(schema.names, values))
            codes = pa.RecordBatch.from_pylist(found, schema)
            names = ["vec_id", "label", *schema.names]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), *codes.columns], names)

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = pa.array([digest(v) for v in unit_vectors(batch.column("embedding"))], pa.binary())
            columns = [batch.column("label"), names, batch.column("embedding")]
            yield pa.RecordBatch.from_arrays(columns, ["label", "vector", "embedding"])

    def with_partners(group: pa.Table) -> pa.Table:
        signs, rounded = (
            np.array([np.frombuffer(v, kind) for v in group.column(name).to_pylist()])
            for name, kind in (("signs", np.uint8), ("rounded", np.int8))
        )
        codes = Codes(signs, group.column("factor").to_numpy(), rounded, group.column("step").to_numpy())
        partnered = np.zeros(len(group), bool)
        for a, b in first_meetings(group, codes, threshold):
            partnered[a] = partnered[b] = True
        return group.drop_columns(["signs", "factor", "rounded", "step"]).filter(pa.array(partnered))

    def linked(group: pa.Table) -> pa.Table:
        vectors = np.array(unit_vectors(group.column("embedding")))
        ids, copies = group.column("same").to_numpy(), group.column("copies").to_numpy()
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for a, b in first_meetings(group, encode(vectors), threshold):
            near = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= threshold
            a, b = a[near], b[near]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            join_roots(root, a, b)
        found = {"same": ids, "root": ids[root], "links": links}
        return pa.table({"label": group.column("label"), "vector": group.column("vector"), **found})

    with Workspace(spark) as work:
        codes = work.keep(rows.mapInArrow(coded, f"vec_id long, {label}, vector binary, {code}, {place}"), "codes")
        parts = [F.first(name).alias(name) for name in ("signs", "factor", "rounded", "step", "length", "buckets")]
        classes = codes.where("label is not null and vector is not null").groupBy("label", "vector")
        classes = work.keep(classes.agg(F.min("vec_id").alias("same"), F.count("*").alias("copies"), *parts), "distinct-codes")
        keys = ["label", "length", "table", "bucket"]
        placed = classes.select("*", F.posexplode("buckets").alias("table", "bucket"))
        sizes = work.keep(placed.groupBy(*keys).count(), "bucket-sizes").withColumn(
            "blocks", F.ceil(F.col("count") / block_rows).cast("int")
        )
        own = F.pmod(F.xxhash64("same"), F.col("blocks")).cast("int")
        blocked = placed.join(sizes, keys).withColumn("own", own)
        met = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("met")
        pair = [*keys, "low", "high"]
        member = ["own", "vector", "same", "copies", "buckets"]
        paired = blocked.select("*", met).select(
            *keys, F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"),
            *member, "signs", "factor", "rounded", "step",
        )
        kept = paired.select(*pair, *member).schema
        undecided = work.keep(paired.groupBy(*pair).applyInArrow(with_partners, kept), "undecided")
        kind = embeddings.schema["embedding"].dataType.simpleString()
        vectors = rows.where("label is not null").mapInArrow(named, f"{label}, vector binary, embedding {kind}")
        vectors = vectors.join(undecided.select("label", "vector").distinct(), ["label", "vector"], "left_semi")
        vectors = vectors.groupBy("label", "vector").agg(F.first("embedding").alias("embedding"))
        fetched = undecided.join(work.keep(vectors, "undecided-vectors"), ["label", "vector"])
        parts = fetched.groupBy(*pair).applyInArrow(
            linked, f"{label}, vector binary, same long, root long, links long"
        )
        parts = work.keep(parts.where("links > 0"), "links-of-blocks")
        links = parts.groupBy("label", "vector").agg(F.sum("links").alias("links"))
        groups = connected_components(work, parts.select(F.col("same").alias("a"), F.col("root").alias("b")))
        found = classes.select("label", "vector", "same", "copies").join(links, ["label", "vector"], "left")
        found = found.join(groups, found.same == groups.node, "left").select(
            "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "same").alias("component_id"),
        )
        joined = codes.select("vec_id", "label", "vector").join(
            work.keep(found, "found-vectors"), ["label", "vector"], "left"
        )
        component = F.coalesce("component_id", "vec_id")
        result = joined.select(
            "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
            (component == F.col("vec_id")).alias("kept"),
        )
        return work.result(result, "near-duplicate-vectors")


def directions_for(size: int, count: int, seed: int = 11) -> np.ndarray:
    """Random directions, the same in every task."""
    return np.random.default_rng(seed).normal(size=(count, size))


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all rows that the links ``a[k], b[k]`` connect the same root."""
    while True:
        one, other = root[a], root[b]
        apart = one != other
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(one, other)[apart], np.minimum(one, other)[apart])
        while (root[root] != root).any():
            root[:] = root[root]
