"""Byte-level BPE encoding in which the whole corpus encodes each distinct word once, and decoding.

Encoding splits texts where white space follows other text. No match of the
split pattern crosses such a place, so the pieces encode independently. Documents
are held in blocks, each with its distinct pieces dealt by spelling into
parts. A part of all blocks meets in one task, which encodes each distinct
piece once; the ids go back to the documents' positions. Pieces and ids
travel packed, one row for each block and part, so a frequent piece makes no
task larger than others. Decoding looks up every id in the token-byte table.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpile.llm.word_blocks import BLOCK_BYTES, gathered, packed, unpacked
from stockpile.llm.words import SPACE, Words, as_array, byte_buffer, hashes, release_memory, text_slices
from stockpile.llm.workspace import Workspace
from stockpile.operators.layout import estimated_parts

#: The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space beyond ASCII, as the last three bytes of its UTF-8 form (two for the first two).
WIDE_SPACE = [
    chr(c).encode()
    for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
]
TOKENS_AT_ONCE = 1 << 20
ITEMS_AT_ONCE = 1 << 18
#: A task that has met this many distinct pieces forgets them and encodes anew what recurs.
PIECES_KNOWN = 500_000
#: Text for each part of the pieces, and for each bucket of blocks.
PART_BYTES = 64 << 20

BLOCKS = pa.schema(
    {
        "block": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "bounds": pa.binary(),
        "codes": pa.binary(),
        "parts": pa.binary(),
        "dealt": pa.list_(pa.struct({"part": pa.int32(), "pieces": pa.binary()})),
    }
)


@lru_cache(maxsize=4)
def load_ranks(path: str) -> dict[bytes, int]:
    """The rank of each token's bytes from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=4)
def load_encoding(path: str, pattern: str):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=load_ranks(path), special_tokens={})


@lru_cache(maxsize=4)
def token_bytes(path: str) -> tuple[np.ndarray, np.ndarray]:
    """The token-byte table: offsets by id, and the bytes of all tokens in order of id."""
    ranks = load_ranks(path)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return np.concatenate(([0], np.cumsum([len(t) for t in table]))), np.frombuffer(b"".join(table), np.uint8)


def split_pieces(texts: pa.Array) -> Words:
    """Texts cut before each white-space run that follows other text."""
    bounds, data = byte_buffer(texts)
    if not len(data):
        return Words(pa.array([], pa.binary()), np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64))
    space = SPACE[data]
    cuts = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    wide = cuts[data[cuts - 1] >= 0x80]
    if len(wide):
        before = [bytes(data[max(0, c - 3) : c]) for c in wide]
        after_space = [any(x.endswith(s) for s in WIDE_SPACE) for x in before]
        cuts = np.setdiff1d(cuts, wide[after_space], assume_unique=True)
    offsets = np.union1d(cuts, bounds)
    coded = as_array(data, offsets).dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(), np.searchsorted(offsets, bounds))


def gather(offsets: np.ndarray, data: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``data[offsets[i]:offsets[i + 1]]`` of all ``items`` joined, and where each begins."""
    sizes = np.diff(offsets)[items]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    found = np.empty(ends[-1], data.dtype)
    for start in range(0, len(items), ITEMS_AT_ONCE):
        stop = min(start + ITEMS_AT_ONCE, len(items))
        shift = offsets[items[start:stop]] - ends[start:stop]
        places = np.arange(ends[start], ends[stop]) + np.repeat(shift, sizes[start:stop])
        found[ends[start] : ends[stop]] = data[places]
    return found, ends


def encode_documents(
    docs: DataFrame,
    ranks_file: str,
    pattern: str = PATTERN,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, token_ids array<int>`` for every row of ``docs``.

    A null or empty text has an empty list; a repeated row is encoded like any
    other; further columns are ignored. Special strings are ordinary text.
    The ids are found when the result is read; the documents' pieces stay in
    the checkpoint folder for that.
    """

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    fewest = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(fewest, estimated_parts(rows, PART_BYTES))

    def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for n, texts in enumerate(text_slices(gathered(batches), BLOCK_BYTES)):
            pieces = split_pieces(texts.column("text"))
            part = (hashes(pieces.distinct) % np.uint64(parts)).astype(np.int64)
            often = np.bincount(pieces.codes, minlength=len(part))
            by_count = np.argsort(-often, kind="stable")
            slot = np.empty(len(part), np.int64)
            slot[by_count] = np.arange(len(part))
            part = part[by_count]
            order = np.argsort(part, kind="stable")
            ends = np.searchsorted(part[order], np.arange(parts + 1))
            dealt = pieces.distinct.take(pa.array(by_count[order]))
            lists = [
                {"part": k, "pieces": pack_runs(*byte_buffer_of(dealt.slice(ends[k], ends[k + 1] - ends[k])))}
                for k in np.flatnonzero(np.diff(ends)).tolist()
            ]
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "block": first + n,
                        "doc_ids": texts.column("doc_id").to_pylist(),
                        "bounds": pieces.bounds.astype("<i8").tobytes(),
                        "codes": packed(slot[pieces.codes]),
                        "parts": packed(part),
                        "dealt": lists,
                    }
                ],
                BLOCKS,
            )
            del pieces, part, often, by_count, slot, order, dealt, lists
            release_memory()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_file, pattern)
        known: dict[bytes, bytes] = {}
        for rows in batches:
            found = []
            for data in rows.column("pieces"):
                offsets, letters = unpack_runs(data.as_py())
                pieces = as_array(letters, offsets).to_pylist()
                if len(known) > PIECES_KNOWN:
                    known.clear()
                for piece in pieces:
                    if piece not in known:
                        known[piece] = np.array(encoding.encode_ordinary(piece.decode()), "<u4").tobytes()
                ids = [known[piece] for piece in pieces]
                ends = np.cumsum([0, *map(len, ids)])
                found.append(pack_runs(ends // 4, np.frombuffer(b"".join(ids), "<u4")))
            yield pa.record_batch(
                {"block": rows.column("block"), "part": rows.column("part"), "ids": pa.array(found, pa.binary())}
            )
        known.clear()
        release_memory()

    def assemble(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block = blocks.to_pylist()[0]
        order = np.argsort(unpacked(block["parts"]), kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        runs = [unpack_runs(data, "<u4") for data in answers.sort_by("part").column("ids").to_pylist()]
        sizes = np.concatenate([np.zeros(1, np.int64), *(np.diff(offsets) for offsets, _ in runs)])
        data = np.concatenate([np.zeros(0, np.uint32), *(ids for _, ids in runs)])
        ids, ends = gather(np.cumsum(sizes), data, place[unpacked(block["codes"])])
        bounds = np.frombuffer(block["bounds"], "<i8")
        del data, runs, place, order
        release_memory()
        lists = pa.LargeListArray.from_arrays(ends[bounds], pa.array(ids.astype(np.int32)))
        return pa.table({"doc_id": pa.array(block["doc_ids"], pa.int64()), "token_ids": lists.cast(pa.list_(pa.int32()))})

    with Workspace(docs.sparkSession) as work:
        schema = (
            "block long, doc_ids array<long>, bounds binary, codes binary, parts binary, "
            "dealt array<struct<part: int, pieces: binary>>"
        )
        blocks = work.result_in_buckets(rows.mapInArrow(blocks_of, schema), "pieces", "block", parts)
    answers = (
        blocks.select("block", F.inline("dealt"))
        .repartition("part")
        .mapInArrow(encode, "block long, part int, ids binary")
    )
    texts = blocks.select("block", "doc_ids", "bounds", "codes", "parts")
    encoded = texts.groupBy("block").cogroup(answers.groupBy("block"))
    return encoded.applyInArrow(assemble, "doc_id long, token_ids array<int>")


def pack_runs(offsets: np.ndarray, data: np.ndarray) -> bytes:
    """Runs ``data[offsets[i]:offsets[i + 1]]`` as compressed bytes: their number, their sizes and their contents."""
    sizes = np.diff(offsets).astype("<u4")
    return zstandard.compress(np.array([len(sizes)], "<u4").tobytes() + sizes.tobytes() + data.tobytes(), 3)


def unpack_runs(packed_runs: bytes, kind: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Offsets and contents of :func:`pack_runs`; ``kind`` is the type of the contents."""
    data = zstandard.decompress(packed_runs)
    count = int(np.frombuffer(data, "<u4", 1)[0])
    sizes = np.frombuffer(data, "<u4", count, 4).astype(np.int64)
    return np.concatenate(([0], np.cumsum(sizes))), np.frombuffer(data, kind, offset=4 + 4 * count)


def byte_buffer_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a binary column without nulls."""
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int32)[values.offset : values.offset + len(values) + 1]
    return bounds - bounds[0], np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id, token_ids, decoded binary``: the bytes that the ids of each row stand for.

    An empty list decodes to no bytes.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offsets, data = token_bytes(ranks_file)
        for rows in batches:
            start = 0
            bounds = np.concatenate(([0], np.cumsum(pa.compute.list_value_length(rows.column("token_ids")))))
            while start < rows.num_rows:
                stop = int(np.searchsorted(bounds, bounds[start] + TOKENS_AT_ONCE, "right")) - 1
                part = rows.slice(start, min(max(stop, start + 1), rows.num_rows) - start)
                ids = part.column("token_ids").flatten().to_numpy()
                joined, ends = gather(offsets, data, ids)
                own = bounds[start : start + part.num_rows + 1] - bounds[start]
                texts = as_array(joined, ends[own])
                yield pa.RecordBatch.from_arrays([*part.columns, texts], ["doc_id", "token_ids", "decoded"])
                start += part.num_rows
            release_memory()

    rows = encoded.select("doc_id", "token_ids")
    return rows.mapInArrow(decode, "doc_id long, token_ids array<int>, decoded binary")
