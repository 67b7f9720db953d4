"""Turns raw documents into packed training sequences.

Each stage takes the documents that the stage before it kept.  Stages are
written to the shared work folder and read again, so a lost executor costs no
more than its part of the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm import near_text, packing, quality, toxicity
from ludex.llm.jobs import tokenizer_path
from ludex.plans import work_folder
from ludex.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose probability of good quality is at least 0.3."""
    model = quality.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(model, docs["text"]) >= 0.3)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose probability of being toxic is under 0.5."""
    weights = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score(weights, docs["text"]) < 0.5)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Rows with the same id are one document, and so are rows without an id that
    have the same text.  The latter get large ids from a hash while groups are formed.
    """
    hashed = F.shiftrightunsigned(F.xxhash64("text"), 1).bitwiseOR(F.lit(1 << 62))
    keyed = docs.select(F.coalesce("doc_id", hashed).alias("key"), F.struct(*docs.columns).alias("row"))
    found = near_text.near_duplicates(keyed.select(F.col("key").alias("doc_id"), "row.text"), percent=80)
    copies = found.where(~F.col("kept")).select(F.col("doc_id").alias("key"))
    return keyed.join(copies, "key", "left_anti").groupBy("key").agg(F.min("row").alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", keep_civil),
    ("near-duplicates", keep_distinct),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
