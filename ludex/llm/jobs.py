"""Corpus jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm import byte_tokens, chat, fingerprints, licenses, near_text, near_vectors, packing, quality, token_files, toxicity, urls
from ludex.plans import work_folder
from ludex.sources.tables import read_table

#: Which pages a crawl keeps, before the models judge the rest.
PAGE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, from a network fitted without the fifth of the labels that is held out."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    weights = toxicity.fit(documents, labels.where(~_held_out()))
    return _scored(documents, toxicity.toxicity_score(weights, F.col("text")), 0.5)


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, from a classifier fitted without the fifth of the labels that is held out."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = quality.fit(documents, labels.where(~_held_out()))
    return _scored(documents, quality.quality_score(model, F.col("text")), 0.3)


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.find_licenses(read_table(spark, root, "documents"))


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return fingerprints.edited_fingerprints(read_table(spark, root, "documents"))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents, packed into training sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"))


def encode_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the token ids of every document and of the bytes that they decode to."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    encoded = byte_tokens.encode(read_table(spark, root, "documents"), ranks)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(byte_tokens.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def group_near_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their word shingles."""
    return near_text.near_duplicates(read_table(spark, root, "documents"), percent=85)


def group_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings of the same label with a cosine of at least 0.93."""
    return near_vectors.near_vectors(read_table(spark, root, "embeddings"), limit=0.93)


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return urls.judge_urls(read_table(spark, root, "pages"), PAGE_RULES)


def format_conversations(spark: SparkSession, root: str) -> DataFrame:
    """All conversations as chat text with their roles in a legal order."""
    return chat.render_conversations(read_table(spark, root, "conversations"))


def write_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Sizes and checksums of the token ids of every document, read back from compressed files."""
    folder = work_folder(spark, "token-files")
    token_files.write_tokens(read_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"), folder)
    return token_files.read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def tokenizer_path(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _scored(documents: DataFrame, score: Column, limit: float) -> DataFrame:
    scored = documents.select("doc_id", _held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= limit).cast("int"))
