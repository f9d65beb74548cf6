"""Turns raw documents into a training mix, stage by stage.

Each stage takes every document that the one before it kept. The last one
keeps the documents that the mix takes words from, and adds how many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from officina.llm import decontamination, quality_rules, queries, secrets, simhash
from officina.sources.files import table
from officina.workspace import run_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    rules = quality_rules.fit_rules(docs, table(spark, sf_dir, "labels"))
    # The whole row travels along, so that no column of the documents is lost to a statistic of the same name.
    judged = quality_rules.judge(docs.select("doc_id", "text", F.struct("*").alias("document")), rules)
    return judged.where("kept").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.keep_one(docs, queries.NEAR_COPY_SHINGLE, queries.NEAR_COPY_BITS).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.without_leaks(docs, table(spark, sf_dir, "benchmark")).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return secrets.mask_secrets(docs).selectExpr(*[f"cast(char_length(text) as bigint) as {c}" if c == "n_chars" else c for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return queries.mixed(docs).where("taken > 0")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents of ``sf_dir``. Each result is
    written to the session's shared folder and read by the next stage."""
    folder = run_dir(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
