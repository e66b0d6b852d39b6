"""Prepares a text corpus for training: filters, de-duplicates, decontaminates and encodes documents.

Each stage takes the session, the documents that the stage before it kept and
the folder of the source tables. All but the last return rows of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpile.llm.byte_pair_codec import encode_documents
from stockpile.llm.decontamination import find_leaks
from stockpile.llm.filtering import keep_where
from stockpile.llm.ngram_join import ngram_components
from stockpile.llm.quality import fit_quality, quality_scores
from stockpile.llm.queries import table, tokenizer_file
from stockpile.llm.toxicity import fit_toxicity
from stockpile.llm.workspace import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier scores below 0.5.

    Every row is judged by its own text, so repeated rows share their fate. A null or empty text counts as one without words.
    """
    model = fit_toxicity(docs, table(spark, folder, "labels"))
    return keep_where(docs, lambda rows: model.scores(rows.column("text")) < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier scores 0.5 or more.

    Every row is judged by itself. A null text counts as empty, and null metadata is a value of its own.
    """
    model = fit_quality(docs, table(spark, folder, "labels"))
    return keep_where(docs, lambda rows: quality_scores(rows, model)[2] >= 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 % or more of its 5-word shingles.

    Rows that repeat an id are the same document, and one of them stays. Rows
    without an id, a text or words all stay.
    """
    copies = ngram_components(docs).where("doc_id <> component_id").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).union(docs.where("doc_id is null"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item. Those without a text stay; those without an id are told apart by their text."""
    name = F.coalesce("doc_id", F.xxhash64("text"))
    with Workspace(spark) as work:
        leaks = find_leaks(docs.withColumn("doc_id", name), table(spark, folder, "benchmark"))
        found = work.result(leaks.select("doc_id").distinct(), "leaks")
    return docs.join(found, F.coalesce(docs["doc_id"], F.xxhash64(docs["text"])) == found["doc_id"], "left_anti")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document; a null or empty text has none, and repeated rows are encoded each."""
    encoded = encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each one's rows are written before the next reads them."""
    docs = table(spark, folder, "documents")
    with Workspace(spark) as work:
        for name, stage in STAGES[:-1]:
            docs = work.keep(stage(spark, docs, folder), name)
        name, stage = STAGES[-1]
        return work.result(stage(spark, docs, folder), name)
