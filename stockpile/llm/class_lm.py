"""Brown class-based bigram language model, trained and scored over whole corpora.

The probability of a word is that of its class after the previous word's
class, times that of the word within its class. Exchange clustering starts with
the most frequent words: each in turn moves to the class that raises the
likelihood of the training text most. A rarer word starts in the companion
class of the class it follows most often. Then all words of the training text
take part: in each round every word moves to the class that suits its
neighbours best, for as long as the likelihood rises. Transitions are
smoothed towards the classes' overall shares, so the model falls back to
smoothed word frequencies where a class has little history.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpile.llm.word_blocks import Block, packed, unpacked, word_blocks
from stockpile.llm.words import hashes, split_words
from stockpile.llm.workspace import Workspace

EPOCHS = 6
#: The classes' overall shares make up this part of each transition, and more where fewer than about PRIOR were seen.
OVERALL = 0.3
PRIOR = 20.0
#: A part of the vocabulary holds about this many words, each counted once for every block it occurs in.
WORDS_IN_PART = 1 << 19
WORDS_AT_ONCE = 1 << 14
HEADS = pa.list_(pa.struct({"word": pa.binary(), "n": pa.int64(), "id": pa.int64()}))


def smoothed(moves: np.ndarray, sizes: np.ndarray, unknown: int) -> np.ndarray:
    """The probability of each class after each other one.

    An unknown word, which training text cannot hold, is as likely after any
    class as it is overall. A class without words has a share of 0, and the
    smallest positive number stands for it.
    """
    shares = sizes / sizes.sum()
    known = np.where(np.arange(len(sizes)) == unknown, 0.0, sizes)
    known = known / known.sum() if known.any() else known
    seen = moves.sum(1, keepdims=True)
    own = OVERALL + (1 - OVERALL) * PRIOR / (seen + PRIOR)
    after = (1 - own) * moves / np.maximum(seen, 1) + own * known
    after *= 1 - shares[unknown]
    after[:, unknown] = shares[unknown]
    return np.maximum(after, np.finfo(float).tiny)


def xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def exchange_clusters(follows: np.ndarray, classes: int, epochs: int = EPOCHS) -> np.ndarray:
    """A class for each word, given how often word j follows word i.

    Words start spread evenly over the classes in a fixed random order; ties
    keep the lower class. Stops early when no word moves.
    """
    size = len(follows)
    own = np.random.default_rng(1).permutation(np.arange(size) % classes)
    member = np.zeros((size, classes))
    member[np.arange(size), own] = 1
    table = member.T @ follows @ member
    for _ in range(epochs):
        moved = False
        for word in range(size):
            same = follows[word, word]
            after = np.bincount(own, follows[word], classes)
            before = np.bincount(own, follows[:, word], classes)
            now = own[word]
            after[now] -= same
            before[now] -= same
            table[now] -= after
            table[:, now] -= before
            table[now, now] -= same
            rows, columns, logs = table.sum(1), table.sum(0), xlogx(table)
            right = xlogx(table + after) - logs
            down = xlogx(table + before[:, None]) - logs
            corner = xlogx(np.diag(table) + after + before + same) - np.diag(logs)
            gain = right.sum(1) - np.diag(right) + down.sum(0) - np.diag(down) + corner
            gain -= xlogx(rows + after.sum() + same) - xlogx(rows)
            gain -= xlogx(columns + before.sum() + same) - xlogx(columns)
            best = int(np.argmax(gain))
            if gain[best] <= gain[now] + 1e-9:
                best = now
            table[best] += after
            table[:, best] += before
            table[best, best] += same
            moved |= best != now
            own[word] = best
        if not moved:
            break
    return own


def likelihood(table: np.ndarray) -> float:
    """The part of the training text's log likelihood that depends on the classes, given their transitions."""
    return float(xlogx(table).sum() - xlogx(table.sum(0)).sum() - xlogx(table.sum(1)).sum())


def best_classes(after: np.ndarray, before: np.ndarray, own: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class that makes each word's neighbours likeliest under the transitions in ``table``.

    ``after`` and ``before`` count the classes of each word's neighbours. The
    last class is for words without neighbours: none moves there.
    """
    seen = table + 0.5
    moves = np.log(seen / seen.sum(1, keepdims=True))
    gain = after @ moves.T + before @ (moves - np.log(seen.sum(0)))
    gain = gain[:, :-1]
    best = gain.argmax(1)
    rows = np.arange(len(own))
    stay = (own < gain.shape[1]) & (gain[rows, best] <= gain[rows, np.minimum(own, gain.shape[1] - 1)] + 1e-9)
    return np.where(stay | (after.sum(1) + before.sum(1) == 0), own, best)


def score_documents(
    docs: DataFrame,
    held_out: str = "held_out",
    id_col: str = "doc_id",
    text_col: str = "text",
    classes: int = 48,
    clustered: int = 1024,
) -> DataFrame:
    """Log10 probability of every text, learning from the rows whose ``held_out`` is false.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``. Tokens are the text's words, A-Z lower-cased, and one end token.
    ``base_score`` is the smoothed word-frequency model, ``score`` the class
    model. A null or empty text is its end token alone; a null ``held_out``
    counts as held out. Repeated rows are learnt and scored each. Without
    training rows every token is unknown. ``clustered`` says how many words the
    clustering starts with; all words take part in its later rounds.
    """
    wide = 2 * classes
    unplaced, end, unknown, kinds = wide, wide + 1, wide + 2, wide + 3
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        (~F.coalesce(F.col(held_out), F.lit(True))).alias("flag"),
        F.col(text_col).alias("text"),
    )

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block's distinct words and their counts, by part of the vocabulary."""
        for batch in batches:
            for i in range(batch.num_rows):
                words, counts = batch.column("words")[i].values, batch.column("counts")[i].values.to_numpy()
                part = part_of(words, parts)
                order = np.argsort(part, kind="stable")
                ends = np.searchsorted(part[order], np.arange(parts + 1))
                spelt = words.take(pa.array(order)).to_pylist()
                used = np.flatnonzero(np.diff(ends)).tolist()
                lists = [zstandard.compress(b"\n".join(spelt[ends[k] : ends[k + 1]]), 3) for k in used]
                often = [packed(counts[order[ends[k] : ends[k + 1]]]) for k in used]
                block = pa.repeat(batch.column("block")[i], len(used))
                yield pa.record_batch(
                    {
                        "block": block,
                        "part": pa.array(used, pa.int32()),
                        "words": pa.array(lists, pa.binary()),
                        "counts": pa.array(often, pa.binary()),
                    }
                )

    def numbered(rows: pa.Table) -> pa.Table:
        """One part of the vocabulary: a number and a total for each word, and the most frequent words."""
        rows = rows.sort_by("block")
        lists = [zstandard.decompress(x).split(b"\n") for x in rows.column("words").to_pylist()]
        cuts = np.cumsum([0, *map(len, lists)])
        coded = pa.array([w for words in lists for w in words], pa.binary()).dictionary_encode()
        codes, size = coded.indices.to_numpy(), len(coded.dictionary)
        counts = np.concatenate([unpacked(x) for x in rows.column("counts").to_pylist()])
        totals = np.bincount(codes, counts, size).astype(np.int64)
        firsts = np.zeros(len(codes), bool)
        firsts[np.unique(codes, return_index=True)[1]] = True
        least = max(np.partition(totals, -clustered)[-clustered] if size > clustered else 1, 1)
        heads = np.flatnonzero(totals >= least)
        heads = pa.table({"word": coded.dictionary.take(pa.array(heads)), "n": totals[heads], "id": heads})
        heads = heads.sort_by([("n", "descending"), ("word", "ascending")]).slice(0, clustered).to_pylist()
        runs = list(zip(cuts[:-1], cuts[1:]))
        return pa.table(
            {
                "block": rows.column("block"),
                "part": rows.column("part"),
                "ids": pa.array([packed(codes[a:b]) for a, b in runs], pa.binary()),
                "totals": pa.array([zstandard.compress(totals[codes[a:b]].tobytes(), 1) for a, b in runs], pa.binary()),
                "firsts": pa.array([firsts[a:b].tobytes() for a, b in runs], pa.binary()),
                "heads": pa.array([heads, *[None] * (len(runs) - 1)], HEADS),
            }
        )

    def united(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks whose words are given by part and number, no longer by spelling."""
        for batch in batches:
            for i in range(batch.num_rows):
                part = part_of(batch.column("words")[i].values, parts)
                order = np.argsort(part, kind="stable")
                found = batch.column("found")[i].as_py() or []

                def by_slot(name: str, kind: str, read: Callable[[bytes], bytes | np.ndarray]) -> np.ndarray:
                    values = np.zeros(len(part), kind)
                    if found:
                        values[order] = np.concatenate([np.frombuffer(read(x[name]), kind) for x in found])
                    return values

                totals = by_slot("totals", "<i8", zstandard.decompress)
                new = {
                    "parts": packed(part),
                    "ids": packed(by_slot("ids", "<u4", unpacked)),
                    "totals": zstandard.compress(totals.tobytes(), 1),
                    "firsts": zstandard.compress(by_slot("firsts", "?", bytes).tobytes(), 1),
                }
                row = batch.slice(i, 1)
                kept = {c: row.column(c) for c in ("block", "doc_ids", "flags", "bounds", "codes", "counts")}
                yield pa.record_batch(kept | {c: pa.array([x], pa.binary()) for c, x in new.items()})

    def placed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Placed, pa.RecordBatch]]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                yield Placed(row, parts), row

    def classed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Placed, pa.RecordBatch]]:
        """Blocks with the class of each word: the last one it moved to, or that of the first clustering."""
        for block, row in placed_rows(batches):
            block.kind = np.where(block.totals > 0, unplaced, unknown)
            if moved := row.column("moved")[0].as_py():
                block.kind[block.order] = np.frombuffer(b"".join(x["kinds"] for x in moved), "<u2")
            else:
                first = block.among(frequent)
                block.kind = np.where(first >= 0, own_class[first], block.kind)
            yield block, row

    def counted_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often one frequent word follows another."""
        for block, _ in placed_rows(batches):
            index = block.among(frequent)
            first, second = (index[codes] for codes in block.learnt_pairs())
            use = (first >= 0) & (second >= 0)
            known, n = np.unique(first[use] * len(frequent) + second[use], return_counts=True)
            yield pa.record_batch({"pair": known, "n": n.astype(np.int64)})

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """By part of the vocabulary, how often each class stands beside each word; in part -1 the transitions."""
        near = wide + 1
        for block, _ in classed_rows(batches):
            first, second = block.learnt_pairs()
            small = len(block.kind) * 2 * near < 2**31
            kind = block.kind.astype(np.int32 if small else np.int64)
            place = np.zeros(len(kind), kind.dtype)
            place[block.order] = np.arange(len(block.order))
            beside = (place[first] * 2 * near + kind[second], place[second] * 2 * near + near + kind[first])
            pairs, n = np.unique(np.concatenate(beside), return_counts=True)
            cuts = np.searchsorted(pairs, block.ends * 2 * near)
            found = [(-1, b"", b"", b"", packed(table_of(block)))]
            for k in np.flatnonzero(np.diff(block.ends)).tolist():
                start, stop, low, high = block.ends[k], block.ends[k + 1], cuts[k], cuts[k + 1]
                here = block.order[start:stop]
                steps = np.diff(pairs[low:high], prepend=start * 2 * near)
                own = zstandard.compress(kind[here].astype("<u2").tobytes(), 1)
                found.append((k, packed(np.diff(block.ids[here], prepend=0)), own, packed(steps), packed(n[low:high])))
            names = ("part", "ids", "own", "pairs", "n")
            columns = dict(zip(names, map(list, zip(*found))))
            yield pa.record_batch(
                {"block": pa.array([block.number] * len(found), pa.int64()), "part": pa.array(columns["part"], pa.int32())}
                | {c: pa.array(columns[c], pa.binary()) for c in names[1:]}
            )

    def table_of(block: Placed) -> np.ndarray:
        """How often one class follows another in the block's training texts."""
        first, second = block.learnt_pairs()
        return np.bincount(block.kind[first] * (wide + 1) + block.kind[second], minlength=(wide + 1) ** 2)

    def last_transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The transitions alone, for classes that will not change any more."""
        total = np.zeros((wide + 1) ** 2, np.int64)
        for block, _ in classed_rows(batches):
            total += table_of(block)
        found = np.flatnonzero(total)
        yield pa.record_batch({"pair": found, "n": total[found]})

    def transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((wide + 1) ** 2, np.int64)
        for batch in batches:
            for data in batch.column("n").to_pylist():
                total += unpacked(data)
        found = np.flatnonzero(total)
        yield pa.record_batch({"pair": found, "n": total[found]})

    def moved(choose: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> Callable[[pa.Table], pa.Table]:
        """The words of one part in the classes that ``choose(after, before, own)`` gives them."""

        def move(rows: pa.Table) -> pa.Table:
            width = 2 * (wide + 1)
            ids = [np.cumsum(unpacked(x), dtype=np.int64) for x in rows.column("ids").to_pylist()]
            own = np.zeros(max(x[-1] for x in ids) + 1, np.int64)
            sides = []
            for own_ids, kind, pairs, n in zip(ids, *(rows.column(c).to_pylist() for c in ("own", "pairs", "n"))):
                own[own_ids] = np.frombuffer(zstandard.decompress(kind), "<u2")
                at = np.cumsum(unpacked(pairs), dtype=np.int64)
                sides.append((own_ids[at // width] * width + at % width, unpacked(n)))
            for start in range(0, len(own), WORDS_AT_ONCE):
                stop = min(start + WORDS_AT_ONCE, len(own))
                counts = np.zeros((stop - start) * width)
                for keys, often in sides:
                    low, high = np.searchsorted(keys, (start * width, stop * width))
                    counts[keys[low:high] - start * width] += often[low:high]
                counts = counts.reshape(-1, width)
                own[start:stop] = choose(counts[:, : width // 2], counts[:, width // 2 :], own[start:stop])
            kinds = pa.array([own[x].astype("<u2").tobytes() for x in ids], pa.binary())
            return pa.table({"block": rows.column("block"), "part": rows.column("part"), "kinds": kinds})

        return move

    def companions(after: np.ndarray, before: np.ndarray, own: np.ndarray) -> np.ndarray:
        """For words without a class, the companion of the class they follow most often."""
        follows = before[:, :classes]
        return np.where((own == unplaced) & follows.any(1), classes + follows.argmax(1), own)

    def tallied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tokens and distinct words of each class."""
        tokens, types = np.zeros(kinds, np.int64), np.zeros(kinds, np.int64)
        for block, row in classed_rows(batches):
            np.add.at(tokens, block.kind, row.column("counts")[0].values.to_numpy())
            np.add.at(types, block.kind, block.firsts)
        yield pa.record_batch({"kind": np.arange(kinds), "tokens": tokens, "types": types})

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _ in classed_rows(batches):
            yield assembled(block)

    def assembled(block: Placed) -> pa.RecordBatch:
        total, kind = block.totals, block.kind
        sizes = np.diff(block.bounds)
        base = np.log10((total + 0.5) / (n_train + 0.5 * (n_types + 1)))
        within = np.where(kind == unknown, 0.0, np.log10((total + 0.5) / (kind_tokens + 0.5 * kind_types)[kind]))

        def sums(values: np.ndarray) -> np.ndarray:
            upto = np.concatenate(([0], np.cumsum(values[block.codes])))
            return upto[block.bounds[1:]] - upto[block.bounds[:-1]]

        sequence = kind[block.codes].astype("<u2")
        cuts = zip(block.bounds[:-1], block.bounds[1:])
        return pa.record_batch(
            {
                "doc_id": block.doc_ids,
                "held_out": ~block.flags,
                "n_tokens": sizes + 1,
                "n_known": sums((total > 0).astype(np.int64)) + int(n_ends > 0),
                "base_score": sums(base) + np.log10((n_ends + 0.5) / (n_train + 0.5 * (n_types + 1))),
                "within": sums(within),
                "kinds": pa.array([zstandard.compress(sequence[a:b].tobytes(), 1) for a, b in cuts], pa.binary()),
            }
        )

    def steps(kind_bytes: bytes) -> np.ndarray:
        """Transitions of one text as ``before * kinds + after``, from and to the end token."""
        inner = np.frombuffer(zstandard.decompress(kind_bytes), "<u2").astype(np.int64)
        return np.concatenate(([end], inner)) * kinds + np.concatenate((inner, [end]))

    def counted_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(kinds * kinds, np.int64)
        for batch in batches:
            for sequence in batch.column("kinds").to_pylist():
                np.add.at(seen, steps(sequence), 1)
        found = np.flatnonzero(seen)
        yield pa.record_batch({"pair": found, "n": seen[found]})

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moves = np.array([log_move[steps(x)].sum() for x in batch.column("kinds").to_pylist()])
            columns = {c: batch.column(c) for c in ("doc_id", "held_out", "n_tokens", "n_known")}
            columns["train_tokens"] = np.full(batch.num_rows, n_train, np.int64)
            columns["base_score"] = batch.column("base_score")
            columns["score"] = batch.column("within").to_numpy() + moves
            yield pa.record_batch(columns)

    with Workspace(spark) as work:
        blocks = work.keep(word_blocks(rows, split_words), "words")
        n_ends = rows.where("flag").count()
        met = blocks.agg(F.sum(F.size("counts"))).first()[0] or 0
        parts = met // WORDS_IN_PART + 1
        lists = blocks.mapInArrow(dealt, "block long, part int, words binary, counts binary").groupBy("part")
        heads = "array<struct<word: binary, n: long, id: long>>"
        places = f"block long, part int, ids binary, totals binary, firsts binary, heads {heads}"
        places = work.keep(lists.applyInArrow(numbered, places), "word-numbers")
        top = places.select("part", F.inline("heads")).orderBy(F.desc("n"), "word").limit(clustered).collect()
        frequent = np.array([(row.part << 32) + row.id for row in top], np.int64)
        found = F.sort_array(F.collect_list(F.struct("part", "ids", "totals", "firsts"))).alias("found")
        texts = work.keep(
            blocks.join(places.groupBy("block").agg(found), "block", "left").mapInArrow(
                united,
                "block long, doc_ids array<long>, flags binary, bounds binary, codes binary, counts array<long>, "
                "parts binary, ids binary, totals binary, firsts binary",
            ),
            "texts",
        )
        work.drop(places)
        work.drop(blocks)

        follows = np.zeros((len(frequent), len(frequent)))
        if len(frequent):
            pairs = texts.mapInArrow(counted_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
            found = pairs.toArrow()
            np.put(follows, found.column("pair").to_numpy(), found.column("n").to_numpy())
        own_class = np.append(exchange_clusters(follows, classes), -1)

        def beside_words(current: DataFrame) -> DataFrame:
            sides = "block long, part int, ids binary, own binary, pairs binary, n binary"
            return work.keep(current.mapInArrow(neighbours, sides), "neighbours")

        def after_moves(beside: DataFrame, choose: Callable[..., np.ndarray]) -> tuple[DataFrame, DataFrame]:
            """The new classes of all words, and the texts with them."""
            found = beside.where("part >= 0").groupBy("part")
            found = found.applyInArrow(moved(choose), "block long, part int, kinds binary").groupBy("block")
            found = work.keep(found.agg(F.sort_array(F.collect_list(F.struct("part", "kinds"))).alias("moved")), "moves")
            return found, texts.join(found, "block", "left")

        beside = beside_words(texts.withColumn("moved", F.lit(None).cast("array<struct<part: int, kinds: binary>>")))
        moves, current = after_moves(beside, companions)
        work.drop(beside)
        best, chosen, kept = -np.inf, current, None
        for turn in range(EPOCHS + 1):
            table = np.zeros((wide + 1) ** 2)
            if turn < EPOCHS:
                beside = beside_words(current)
                seen = beside.where("part < 0").select("n").mapInArrow(transitions, "pair long, n long")
            else:
                seen = current.mapInArrow(last_transitions, "pair long, n long")
            for row in seen.groupBy("pair").agg(F.sum("n")).collect():
                table[row[0]] = row[1]
            table = table.reshape(wide + 1, wide + 1)
            reached = likelihood(table)
            if reached <= best:
                break
            if kept is not None:
                work.drop(kept)
            best, chosen, kept = reached, current, moves
            if turn < EPOCHS:
                moves, current = after_moves(beside, partial(best_classes, table=table))
                work.drop(beside)

        kind_tokens, kind_types = np.zeros(kinds), np.zeros(kinds)
        tallies = chosen.mapInArrow(tallied, "kind long, tokens long, types long").groupBy("kind")
        for row in tallies.agg(F.sum("tokens"), F.sum("types")).collect():
            kind_tokens[row[0]], kind_types[row[0]] = row[1], row[2]
        kind_tokens[end], kind_types[end] = n_ends, int(n_ends > 0)
        kind_tokens[unknown], kind_types[unknown] = 0, 0
        n_train, n_types = int(kind_tokens.sum()), int(kind_types.sum())
        kind_types[unknown] = 1

        sequence = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, within double, kinds binary"
        sequences = work.keep(chosen.mapInArrow(assemble, sequence), "class-sequences")
        moves = np.zeros(kinds * kinds)
        learnt = sequences.where("not held_out").select("kinds").mapInArrow(counted_steps, "pair long, n long")
        for row in learnt.groupBy("pair").agg(F.sum("n")).collect():
            moves[row[0]] = row[1]
        moves = moves.reshape(kinds, kinds)
        log_move = np.log10(smoothed(moves, kind_tokens + 0.5 * kind_types, unknown)).ravel()
        return work.result(
            sequences.mapInArrow(
                scored,
                "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                "base_score double, score double",
            ),
            "scores",
        )


class Placed(Block):
    """A block whose words are known by part of the vocabulary and number.

    ``order`` holds the slots of training words part by part, by number within
    each, and ``ends`` where each part begins and ends in it.
    """

    def __init__(self, batch: pa.RecordBatch, parts: int):
        names = ("block", "doc_ids", "flags", "bounds", "codes", "parts", "ids", "totals", "firsts")
        row = {c: batch.column(c)[0].as_py() for c in names}
        super().__init__(row)
        self.number = row["block"]
        self.ids = unpacked(row["ids"]).astype(np.int64)
        self.keys = (unpacked(row["parts"]).astype(np.int64) << 32) + self.ids
        self.totals = np.frombuffer(zstandard.decompress(row["totals"]), "<i8")
        self.firsts = np.frombuffer(zstandard.decompress(row["firsts"]), "?")
        known = np.flatnonzero(self.totals > 0)
        self.order = known[np.argsort(self.keys[known])]
        self.ends = np.searchsorted(self.keys[self.order], np.arange(parts + 1) << 32)

    def among(self, keys: np.ndarray) -> np.ndarray:
        """The place of each word in ``keys``, or -1."""
        return pa.compute.index_in(pa.array(self.keys), pa.array(keys)).fill_null(-1).to_numpy().astype(np.int64)

    def learnt_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The slots of all pairs of neighbouring words in training texts."""
        text = np.repeat(np.arange(len(self.flags)), np.diff(self.bounds))
        use = (text[1:] == text[:-1]) & self.flags[text[1:]]
        return self.codes[:-1][use].astype(np.int64), self.codes[1:][use].astype(np.int64)


def part_of(words: pa.Array, parts: int) -> np.ndarray:
    """The part of the vocabulary that each word belongs to."""
    return (hashes(words) % np.uint64(parts)).astype(np.int64)
