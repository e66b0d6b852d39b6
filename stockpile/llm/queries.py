"""One function per corpus job: each reads its tables below a source folder and returns its whole result."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpile.llm.byte_pair_codec import decode_documents, encode_documents
from stockpile.llm.class_lm import score_documents
from stockpile.llm.decontamination import find_leaks
from stockpile.llm.embedding_dedup import near_duplicates
from stockpile.llm.exact_dedup import equal_texts
from stockpile.llm.ngram_join import ngram_components
from stockpile.llm.quality import fit_quality, score_quality
from stockpile.llm.token_counts import count_tokens
from stockpile.llm.toxicity import fit_toxicity, score_toxicity
from stockpile.llm.url_filter import Rule, fit_url_model, judge_urls, labelled_urls
from stockpile.llm.vector_codes import compress_vectors
from stockpile.llm.warc import assemble_captures, read_records, write_archives
from stockpile.storage import fresh_path

URL_RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)
TOKEN_LIMIT = 2048


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column) -> Column:
    """A document's fold, 0 to 4, by which training and held-out rows are told apart."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 4-word shingles overlap by 85 % or more."""
    return ngram_components(table(spark, folder, "documents"), size=4, percent=85)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they cover."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of 0.93 or more."""
    return near_duplicates(table(spark, folder, "embeddings"), threshold=0.93)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which page URLs to block: by rule, else by a classifier taught by the library's labelled URLs."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES, fit_url_model(labelled_urls(spark)))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed the model's context."""
    counts = count_tokens(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = decode_documents(encode_documents(table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a class-based model learnt from four fifths of them."""
    docs = table(spark, folder, "documents").withColumn("held_out", fold(F.col("doc_id")) == 1)
    return score_documents(docs)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out."""
    docs = table(spark, folder, "documents")
    model = fit_toxicity(docs, table(spark, folder, "labels"), usable=fold(F.col("doc_id")) != 0)
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by its text, by its page's metadata and by both."""
    docs = table(spark, folder, "documents")
    return score_quality(docs, fit_quality(docs, table(spark, folder, "labels")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page after a round trip through web archives, with its payload's size and digest."""
    path = fresh_path(spark, "archives")
    write_archives(table(spark, folder, "pages"), path)
    captures = assemble_captures(read_records(spark, path, payloads=False))
    original = F.regexp_extract("response.refers_to", r":(-?\d+)>$", 1)
    return captures.select(
        F.col("capture_id").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        F.col("response.type").alias("record_type"),
        F.when(F.col("response.type") == "revisit", original.cast("long")).alias("refers_to"),
    )


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Product-quantised code and error of every embedding, the error of its label, and a digest of the codebooks."""
    vectors, codebooks = compress_vectors(table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    errors = vectors.groupBy(F.col("label").alias("name")).agg(F.sum("error").alias("label_error"))
    return vectors.join(errors, F.col("label").eqNullSafe(F.col("name"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space, and the one that stays of each."""
    return equal_texts(table(spark, folder, "documents"))
