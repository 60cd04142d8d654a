"""Cleans a corpus of documents for training, stage by stage.

Each stage takes (spark, docs, folder) and works on all that the one before it
kept. Stages return the columns of ``docs``; the last one adds the tokens.
Documents are named by ``doc_id``: rows that share an id share a decision, and
rows without one are never taken for each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm import bpe, decontamination, lines, simhash
from lakecurate.session import run_folder


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are short, repetitive or mostly made of their source's frequent lines."""
    judged = lines.judge_quality(docs)
    return judged.where(F.col(judged.columns[-1])["kept"]).select(*docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes a source's boilerplate lines out of its documents."""
    cut = lines.drop_boilerplate(docs)
    size = F.when(F.col(cut.columns[-1]) > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document of smallest id of each near-duplicate group."""
    groups = simhash.near_duplicates(docs)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that quote a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    hit = decontamination.find_contamination(docs, items).where("n_hit > 0").select("doc_id").distinct()
    return docs.join(hit, "doc_id", "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document and the text that they decode to."""
    encoded = bpe.encode_and_decode(docs, bpe.tokenizer_file("word_bpe_49k.json"))
    return encoded.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "decoded")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontaminate),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is stored before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = run_folder(spark, f"pipeline-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
