"""Exact de-duplication of texts through an extendible-hash index on shared files.

Every text gets a 64-bit key. The first bits of a key name a slot of the
directory, and slots name buckets. While some slot holds too much text, the
directory doubles; slots next to each other share a bucket as long as it has
room, so only overfull buckets are split. Each bucket, a range of keys, is then
read by the one task that owns it. It chains texts of equal keys and compares their bytes.

A key whose copies alone overfill a bucket can't be split by its bits. Its
chain is dealt over several pages, and Spark combines the copies within each
task before any of them travel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpile.llm.words import SPACE, as_array, byte_buffer, text_slices
from stockpile.llm.workspace import Workspace

SLICE_BYTES = 8 << 20
RESULT = "doc_id long, keep_id long, group_size long, kept boolean, text_sha256 string"


def single_spaced(texts: pa.Array) -> pa.Array:
    """The texts as UTF-8, each run of ASCII white space replaced by one space; null counts as empty."""
    bounds, data = byte_buffer(texts)
    space = SPACE[data]
    after_space = np.append(False, space[:-1])[: len(data)]
    after_space[bounds[:-1][bounds[:-1] < len(data)]] = False
    keep = ~(space & after_space)
    return as_array(np.where(space, 0x20, data).astype(np.uint8)[keep], np.append(0, np.cumsum(keep))[bounds])


def entries_of(rows: pa.RecordBatch, first: int) -> pa.RecordBatch:
    """One index entry for each distinct text of ``rows``, with the ids of its rows in ascending order, null last."""
    texts = single_spaced(rows.column("text")).dictionary_encode()
    ids = rows.column("doc_id")
    order = np.lexsort((ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False), texts.indices.to_numpy()))
    sizes = np.bincount(texts.indices.to_numpy(), minlength=len(texts.dictionary))
    distinct = texts.dictionary.to_pylist()
    keys = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    room = np.fromiter(map(len, distinct), np.int64, len(distinct)) + 8 * sizes + 64
    doc_ids = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), ids.take(pa.array(order)))
    columns = [pa.array(first + np.arange(len(distinct))), pa.array(keys.view(np.int64)), pa.array(room), doc_ids, texts.dictionary]
    return pa.RecordBatch.from_arrays(columns, ["entry", "key", "room", "doc_ids", "text"])


def slot(depth: int) -> Column:
    """The directory slot of a key: its first ``depth`` bits."""
    return F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("long")


def shared_buckets(room: np.ndarray, limit: int) -> np.ndarray:
    """The bucket of each slot, named by its first slot: the largest aligned group of slots within ``limit``."""
    slots = np.arange(len(room))
    bucket, whole, bits = slots.copy(), np.ones(len(room), bool), 0
    while len(room) > 1:
        room, whole, bits = room.reshape(-1, 2).sum(1), whole.reshape(-1, 2).all(1), bits + 1
        whole &= room <= limit
        joined = whole[slots >> bits]
        bucket[joined] = slots[joined] >> bits << bits
    return bucket


def build_directory(keys: DataFrame, limit: int) -> tuple[int, np.ndarray]:
    """Depth of the directory and the bucket of each slot, for ``keys (key, room)`` of at most ``limit`` each."""
    total = keys.agg(F.sum("room")).first()[0] or 0
    depth = max(0, int(total // limit).bit_length() - 1)
    while True:
        found = keys.groupBy(slot(depth).alias("slot")).agg(F.sum("room").alias("room")).toArrow()
        room = np.zeros(1 << depth, np.int64)
        room[found.column("slot").to_numpy()] = found.column("room").to_numpy()
        if room.max() <= limit:
            return depth, shared_buckets(room, limit)
        depth += 1


def compared_bucket(entries: pa.Table) -> pa.Table:
    """The rows of a bucket's entries, with the row that stays of each group of equal texts."""
    texts = entries.column("text").to_pylist()
    chains: dict[int, list[int]] = {}
    same = np.arange(len(texts))
    for i, key in enumerate(entries.column("key").to_pylist()):
        chain = chains.setdefault(key, [])
        equal = next((j for j in chain if texts[j] == texts[i]), None)
        if equal is None:
            chain.append(i)
        else:
            same[i] = equal
    lists = entries.column("doc_ids").combine_chunks()
    ids, group = lists.flatten(), np.repeat(same, pa.compute.list_value_length(lists).to_numpy())
    order = np.lexsort((ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False), group))
    ids, group = ids.take(pa.array(order)), group[order]
    first = np.append(True, group[1:] != group[:-1])
    starts = np.flatnonzero(first)
    turn = np.cumsum(first) - 1
    digests = pa.array([hashlib.sha256(texts[g]).hexdigest() for g in group[starts]])
    sizes = np.diff(np.append(starts, len(group)))
    return pa.table(
        {
            "doc_id": ids,
            "keep_id": ids.take(pa.array(starts[turn])),
            "group_size": sizes[turn],
            "kept": first,
            "text_sha256": digests.take(pa.array(turn)),
        }
    )


def equal_texts(docs: DataFrame, bucket_bytes: int = 32 << 20) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs (doc_id, text)``.

    Texts are equal if they are identical once every run of ASCII white space is
    one space; a null text counts as empty. Of equal texts the row with the
    smallest id stays. Of several rows with that id one stays. Rows without an
    id come last, so one of them stays only if none of the group has an id; its
    ``keep_id`` is null then. Other columns are ignored.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry = TaskContext.get().partitionId() << 40
        for rows in text_slices(batches, SLICE_BYTES):
            found = entries_of(rows, entry)
            entry += found.num_rows
            yield found

    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    with Workspace(spark) as work:
        schema = "entry long, key long, room long, doc_ids array<long>, text binary"
        entries = work.keep(rows.mapInArrow(index, schema), "text-index")
        keys = work.keep(entries.groupBy("key").agg(F.sum("room").alias("room")), "text-keys")
        paged = keys.where(F.col("room") > bucket_bytes)
        depth, buckets = build_directory(keys.where(F.col("room") <= bucket_bytes), bucket_bytes)
        slots = pa.table({"slot": np.arange(len(buckets)), "bucket": buckets})
        directory = work.keep(spark.createDataFrame(slots), "directory")
        split = entries if paged.isEmpty() else entries.join(paged, "key", "left_anti")
        placed = split.withColumn("slot", slot(depth)).join(directory, "slot").select("bucket", "key", "doc_ids", "text")
        owned = placed.repartition(len(np.unique(buckets)), "bucket").groupBy("bucket")
        result = owned.applyInArrow(compared_bucket, RESULT)
        if split is not entries:
            result = result.union(compared_pages(entries, paged, bucket_bytes))
        return work.result(result, "equal-texts")


def compared_pages(entries: DataFrame, keys: DataFrame, page_bytes: int) -> DataFrame:
    """The same for the entries of ``keys (key, room)``, each of which fills several pages."""
    pages = keys.select("key", F.ceil(F.col("room") / page_bytes).alias("pages"))
    dealt = entries.join(pages, "key").withColumn("page", F.pmod("entry", "pages"))
    smallest = F.struct(F.col("doc_ids")[0].isNull(), F.col("doc_ids")[0].alias("keep_id"), "entry")
    groups = dealt.groupBy("key", "text", "pages").agg(
        F.min(smallest).alias("best"), F.sum(F.size("doc_ids")).alias("group_size")
    )
    spread = groups.select(
        "key", "text", "best", "group_size", F.sha2("text", 256).alias("text_sha256"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("pages") - 1)).alias("page"),
    )
    members = dealt.join(spread, ["key", "page", "text"]).select("*", F.posexplode("doc_ids").alias("place", "doc_id"))
    kept = (F.col("entry") == F.col("best.entry")) & (F.col("place") == 0)
    return members.select("doc_id", "best.keep_id", "group_size", kept.alias("kept"), "text_sha256")
