"""Similarity join of documents on their word n-grams, by prefix filters under several orders of the n-grams.

If two sets have a Jaccard similarity of at least t, then under any order of
all n-grams they share one among the first n - ceil(t * n) + 1 of each set.
All orders put common n-grams last, the most common at the end, so texts
that only share common passages don't meet. A short signature of each set then
rules out pairs that differ too much, and those left must pass the filter under
two further orders before their sets are compared exactly.

Not every pair of a large group of similar documents is formed. Pairs are
tried with a few leading documents first; after that only pairs whose
documents are still in different groups matter, and all of those are tried.
The groups are therefore those of all links.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpile.llm.components import connected_components
from stockpile.llm.words import mixed, shingles, split_words, text_slices
from stockpile.llm.workspace import Workspace

SLICE_BYTES = 8 << 20
#: An n-gram is common if this share of all documents has it among its first; so at most (first n-grams per document) / share are.
COMMON_SHARE = 1 / 5000
#: The first bits of a key tell how common the n-gram is.
FREQUENCY_BITS = 6
#: Documents of a key whose pairs are formed by a join; those of more are compared in blocks.
FEW = 32
BLOCK_ROWS = 2048
#: N-grams of one task that are counted together.
COUNTED_AT_ONCE = 4 << 20


def order_keys(grams: np.ndarray, order: int) -> np.ndarray:
    """The places of n-grams in one of the random orders; the first bits are left free."""
    return mixed(grams, order + 1) >> np.uint64(FREQUENCY_BITS)


def prefix_length(size: int, percent: int) -> int:
    """Of how many first n-grams a set shares one with every similar set."""
    return size - -(-percent * size // 100) + 1


class Common(NamedTuple):
    """First-order keys of common n-grams, ascending, and how common each is, in steps of two."""

    keys: np.ndarray
    steps: np.ndarray


def prefix(grams: np.ndarray, common: Common, percent: int, order: int) -> np.ndarray:
    """The first n-grams of a set under one of the orders, each as a 64-bit key. The rarer come first."""
    if not len(grams):
        return grams
    keys = order_keys(grams, order)
    if len(common.keys):
        first = keys if order == 0 else order_keys(grams, 0)
        place = np.minimum(np.searchsorted(common.keys, first), len(common.keys) - 1)
        steps = np.where(common.keys[place] == first, common.steps[place], 0).astype(np.uint64)
        keys = keys | steps << np.uint64(64 - FREQUENCY_BITS)
    length = prefix_length(len(grams), percent)
    return np.partition(keys, length - 1)[:length]


def signature(grams: np.ndarray) -> bytes:
    """About as many bits as there are n-grams, each telling whether an odd number of them falls on it.

    An n-gram that only one of two sets holds changes one bit. So the sets
    differ in at least as many n-grams as their signatures do in bits.
    """
    size = 64
    while size < len(grams):
        size *= 2
    places = (grams & np.uint64(size - 1)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=size) & 1, bitorder="little").tobytes()


def may_link(one: bytes, other: bytes, sizes: int, percent: int) -> bool:
    """Whether sets with these signatures, and this many n-grams in all, can be similar enough."""
    length = min(len(one), len(other))
    differ = int(np.bitwise_count(folded(one, length) ^ folded(other, length)).sum())
    return (100 + percent) * differ <= (100 - percent) * sizes


def ngram_components(
    docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` with an id.

    Words are runs of characters other than ASCII white space, A-Z lower-cased.
    A document's set holds its distinct runs of ``size`` words; a shorter text
    is one run. Documents link if the intersection of their sets is at least
    ``percent`` hundredths of the union. ``component_id`` is the smallest id
    reachable by links. A text without words links with nothing. Rows that
    repeat an id are returned each.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    )

    def gram_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
        for part in text_slices(batches, SLICE_BYTES):
            yield part.column("doc_id"), list(shingles(split_words(part.column("text")), size))

    def sizes_and_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "gram", "n", "digest", "signature"]
        held, size = [], 0
        for ids, sets in gram_sets(batches):
            lengths = pa.array([len(s) for s in sets], pa.int64())
            digests = pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())
            signatures = pa.array(map(signature, sets), pa.binary())
            yield pa.RecordBatch.from_arrays([ids, pa.nulls(len(ids), pa.int64()), lengths, digests, signatures], names)
            # Common n-grams only matter if they come among the first, or just after them.
            for grams in sets:
                length = min(2 * prefix_length(len(grams), percent), len(grams))
                held.append(np.partition(order_keys(grams, 0), length - 1)[:length] if length else grams)
                size += length
            if size >= COUNTED_AT_ONCE:
                yield often_held(held)
                held, size = [], 0
        if held:
            yield often_held(held)

    def often_held(held: list[np.ndarray]) -> pa.RecordBatch:
        grams, often = np.unique(np.concatenate(held), return_counts=True)
        grams, often = (pa.array(x[often > 2].astype(np.int64)) for x in (grams, often))
        missing = [pa.nulls(len(grams), kind) for kind in (pa.int64(), pa.binary(), pa.binary())]
        return pa.RecordBatch.from_arrays([missing[0], grams, often, *missing[1:]], ["doc_id", "gram", "n", "digest", "signature"])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in gram_sets(batches):
            found = [prefix(s, common.value, percent, 0) for s in sets]
            each = np.repeat(ids.to_numpy(), [len(f) for f in found])
            yield pa.record_batch({"key": np.concatenate(found).view(np.int64), "doc_id": each})

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in gram_sets(batches):
            lists = [[s.view(np.int64) for s in sets]]
            for order in (1, 2):
                lists.append([prefix(s, common.value, percent, order).astype(np.uint32).view(np.int32) for s in sets])
            columns = [pa.array(x, pa.list_(t)) for x, t in zip(lists, (pa.int64(), pa.int32(), pa.int32()))]
            yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "grams", "second", "third"])

    def similar_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in batches:
            one, other = pairs.column("signature_a").to_pylist(), pairs.column("signature_b").to_pylist()
            sizes = pc.add(pairs.column("n_a"), pairs.column("n_b")).to_pylist()
            kept = pa.array([may_link(a, b, n, percent) for a, b, n in zip(one, other, sizes)], pa.bool_())
            yield pairs.select(["a", "b"]).filter(kept)

    spark = docs.sparkSession
    with Workspace(spark) as work:
        columns = "doc_id long, gram long, n long, digest binary, signature binary"
        counted = work.keep(rows.mapInArrow(sizes_and_counts, columns), "set-sizes")
        lengths = counted.where("doc_id is not null").select("doc_id", F.col("n").alias("n_shingles"))
        often = counted.where("gram is not null").groupBy("gram").agg(F.sum("n").alias("n"))
        least = max(3, COMMON_SHARE * lengths.count())
        table = often.where(F.col("n") >= least).orderBy("gram").toArrow()
        steps = 1 + np.log2(table.column("n").to_numpy() / least).astype(np.uint8)
        common = spark.sparkContext.broadcast(Common(table.column("gram").to_numpy().view(np.uint64), steps))

        keyed = work.keep(rows.mapInArrow(keys, "key long, doc_id long"), "keys")
        met = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        met = work.keep(met.where("low < high"), "shared-keys")
        many = work.keep(keyed.join(met.where("n > 2").select("key"), "key").distinct(), "large-keys")
        work.drop(keyed)

        # Documents with equal sets are one document from here on.
        equal = counted.where("doc_id is not null and n > 0").select("doc_id", "digest", "n")
        firsts = work.keep(equal.groupBy("digest").agg(F.min("doc_id").alias("same")), "first-of-equal")
        same = work.keep(equal.join(firsts, "digest").select("doc_id", "same", "n").distinct(), "equal-sets")
        copies = same.select(F.col("doc_id").alias("a"), F.col("same").alias("b"))
        members = same.where("doc_id = same").select("doc_id", "n")
        signatures = counted.where("doc_id is not null").select("doc_id", "n", "signature")

        def represented(pairs: DataFrame) -> DataFrame:
            """Pairs of documents as distinct pairs of the first documents with equal sets."""
            for side in ("a", "b"):
                first = same.select(F.col("doc_id").alias(side), F.col("same").alias("to"))
                pairs = pairs.join(first, side).drop(side).withColumnRenamed("to", side)
            return pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

        def linked(pairs: DataFrame, label: str) -> DataFrame:
            """The pairs that pass the filters of all orders and the exact comparison."""
            sized = pairs.join(renamed(signatures, "a"), "a").join(renamed(signatures, "b"), "b")
            near = sized.where(near_sizes("n_a", "n_b", percent)).mapInArrow(similar_signatures, "a long, b long")
            near = work.keep(near, f"{label}-near")
            ids = near.select(F.col("a").alias("doc_id")).union(near.select("b")).distinct()
            schema = "doc_id long, grams array<long>, second array<int>, third array<int>"
            sets = work.keep(rows.join(ids, "doc_id", "left_semi").mapInArrow(full_sets, schema), f"{label}-sets")
            short = sets.select("doc_id", "second", "third")
            passed = near.join(renamed(short, "a"), "a").join(renamed(short, "b"), "b")
            passed = passed.where("arrays_overlap(second_a, second_b) and arrays_overlap(third_a, third_b)")
            passed = work.keep(passed.select("a", "b"), f"{label}-candidates")
            full = sets.select("doc_id", "grams")
            both = passed.join(renamed(full, "a"), "a").join(renamed(full, "b"), "b")
            shared = both.select(
                "a", "b", F.size(F.array_intersect("grams_a", "grams_b")).alias("shared"),
                (F.size("grams_a") + F.size("grams_b")).alias("sizes"),
            )
            links = work.keep(shared.where(f"100 * shared >= {percent} * (sizes - shared)").select("a", "b"), label)
            work.drop(sets)
            return links

        # The first and last document of each key lead: every other one is compared with both.
        big = work.keep(many.join(members, "doc_id"), "large-key-members")
        ends = work.keep(big.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")), "leaders")
        led = big.join(ends, "key")
        pairs = met.select(F.col("low").alias("a"), F.col("high").alias("b"))
        pairs = represented(pairs).union(led.select("low", "doc_id")).union(led.select("doc_id", "high"))
        links = linked(work.keep(pairs.where("a < b").distinct(), "led-pairs"), "led-links")
        groups = connected_components(work, links.union(copies))

        # Then the best-linked document of each key leads those outside its group.
        degree = links.select(F.col("a").alias("doc_id")).union(links.select("b")).groupBy("doc_id").agg(F.count("*").alias("degree"))
        big = grouped(big, groups).join(work.keep(degree, "degrees"), "doc_id", "left").fillna(0, ["degree"])
        big = work.keep(big, "grouped-keys")
        rank = F.struct("degree", "doc_id", "component_id")
        best = big.groupBy("key").agg(F.max(rank).alias("best"), F.min("component_id").alias("x"), F.max("component_id").alias("y"))
        best = work.keep(best.where("x < y").select("key", "best"), "best-linked")
        if not best.isEmpty():
            pairs = big.join(best, "key").where("component_id <> best.component_id")
            pairs = pairs.select(F.least("doc_id", "best.doc_id").alias("a"), F.greatest("doc_id", "best.doc_id").alias("b"))
            links = linked(work.keep(pairs.distinct(), "second-pairs"), "second-links")
            groups = merged(work, groups, links)
            big = grouped(big.select("key", "doc_id", "n"), groups)

        # Last, all pairs of a key whose documents are still in different groups.
        shares = work.keep(big.groupBy("key", "component_id").agg(F.count("*").alias("size")), "groups-of-keys")
        main = shares.groupBy("key").agg(
            F.max(F.struct("size", "component_id")).alias("main"), F.count("*").alias("groups"), F.sum("size").alias("size")
        )
        main = work.keep(main.where("groups > 1").select("key", F.col("main.component_id").alias("main"), "size"), "main-groups")
        if not main.isEmpty():
            apart = work.keep(big.join(main, "key"), "open-keys")
            pairs = open_pairs(apart.where(F.col("size") <= FEW), percent)
            crowded = apart.where(F.col("size") > FEW).join(signatures.select("doc_id", "signature"), "doc_id")
            pairs = work.keep(pairs.union(pairs_of_blocks(crowded, percent)).distinct(), "last-pairs")
            groups = merged(work, groups, linked(pairs, "last-links"))

        found = lengths.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        found = found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        return work.result(found, "ngram-components")


def near_sizes(one: str, other: str, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return F.least(one, other) * 100 >= F.greatest(one, other) * percent


def renamed(sets: DataFrame, side: str) -> DataFrame:
    """The columns of one side of a pair."""
    return sets.select(F.col("doc_id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in sets.columns[1:])).dropDuplicates([side])


def grouped(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``members`` with the group of each document; one without links is its own."""
    found = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return found.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def merged(work: Workspace, groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after further links between their documents."""
    if links.isEmpty():
        return groups
    for side in ("a", "b"):
        own = groups.select(F.col("node").alias(side), F.col("component_id").alias("to"))
        links = links.join(own, side, "left").withColumn("to", F.coalesce("to", side)).drop(side).withColumnRenamed("to", side)
    joined = connected_components(work, links.select("a", "b")).withColumnsRenamed({"node": "old", "component_id": "new"})
    known = groups.join(joined, groups.component_id == joined.old, "left")
    known = known.select("node", F.coalesce("new", "component_id").alias("component_id"))
    alone = joined.join(groups, joined.old == groups.node, "left_anti").select("old", "new")
    return work.keep(known.union(alone), "merged-groups")


def open_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs of documents that share a key but no group.

    ``main`` is the largest group of each key; its members meet only the others.
    """
    columns = ("doc_id", "n", "component_id")
    one = members.where("component_id <> main").select("key", *(F.col(c).alias(f"{c}_a") for c in columns))
    other = members.select("key", "main", *(F.col(c).alias(f"{c}_b") for c in columns))
    apart = (F.col("component_id_a") != F.col("component_id_b")) & (
        (F.col("component_id_b") == F.col("main")) | (F.col("doc_id_a") < F.col("doc_id_b"))
    )
    pairs = one.join(other, "key").where(apart & near_sizes("n_a", "n_b", percent))
    return pairs.select(
        F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")
    ).distinct()


def pairs_of_blocks(members: DataFrame, percent: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Pairs of documents that share a key but no group and whose signatures are close enough.

    The members of a key are dealt into blocks, and each two blocks are compared
    by one task. Only pairs that pass become rows.
    """
    blocks = F.ceil(F.col("size") / block_rows).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int").alias("own")
    dealt = members.select("key", "doc_id", "n", "component_id", "signature", own, F.explode(F.sequence(F.lit(0), blocks - 1)).alias("met"))
    paired = dealt.select(
        "key", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"), "own", "doc_id", "n", "component_id", "signature"
    )

    def compare(group: pa.Table) -> pa.Table:
        own, ids, sizes, component = (group.column(c).to_numpy() for c in ("own", "doc_id", "n", "component_id"))
        signatures = group.column("signature").to_pylist()
        lengths = np.fromiter(map(len, signatures), np.int64, len(signatures))
        low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
        found = [np.zeros((0, 2), np.int64)]
        for length in np.unique(lengths):
            # Sets of near sizes have signatures of equal length, or one has twice that of the other.
            near = np.flatnonzero((lengths == length) | (lengths == 2 * length))
            bits = np.stack([folded(signatures[i], length) for i in near])
            for i in near[lengths[near] == length]:
                fits = (own[near] == (high if own[i] == low else low)) & (component[near] != component[i])
                fits &= (lengths[near] > length) | (near > i)
                fits &= 100 * np.minimum(sizes[near], sizes[i]) >= percent * np.maximum(sizes[near], sizes[i])
                others = np.flatnonzero(fits)
                differ = np.bitwise_count(bits[others] ^ folded(signatures[i], length)).sum(1, dtype=np.int64)
                others = near[others[(100 + percent) * differ <= (100 - percent) * (sizes[near[others]] + sizes[i])]]
                found.append(np.stack([np.minimum(ids[others], ids[i]), np.maximum(ids[others], ids[i])], 1))
        pairs = np.concatenate(found)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return paired.groupBy("key", "low", "high").applyInArrow(compare, "a long, b long")


def folded(signature: bytes, length: int) -> np.ndarray:
    """A signature as 64-bit words, brought to ``length`` bytes."""
    words = np.frombuffer(signature, np.uint64)
    return np.bitwise_xor.reduce(words.reshape(-1, length // 8), 0)
