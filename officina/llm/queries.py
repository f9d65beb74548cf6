"""The corpus operators applied to the tables of a data folder, with the
parameters they run with in production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from officina.llm import decontamination, main_text, mixing, personal_data, quality_rules, secrets, simhash, suffix_tree, toxicity, url_filter
from officina.llm import text as T
from officina.sources.files import table

NEAR_COPY_SHINGLE = 4
NEAR_COPY_BITS = 4

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
# Domains of adult, betting, pill and link-farm sites.
BLOCKED_DOMAINS = [f"{name}.example.{top}" for name in ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm") for top in ("com", "net", "org")]


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's statistics, base checks and learned quality verdict."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    rules = quality_rules.fit_rules(documents, table(spark, data_dir, "labels"))
    return quality_rules.judge(documents, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it is in."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), NEAR_COPY_SHINGLE, NEAR_COPY_BITS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other names or numbers."""
    return decontamination.leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def span_report(found: DataFrame, base_kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the ``found`` spans of each base kind, a digest of these, and
    all spans as text."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"].isin(*base_kinds))
    return found.select("doc_id", *map(count, base_kinds), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets, with counts by kind and a digest of
    the findings of the base patterns."""
    found = table(spark, data_dir, "documents").select("doc_id", secrets.find_secrets(F.col("text")).alias("found"))
    return span_report(found, ("assign", "access", "hex"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, with counts by kind and a
    digest of the findings of the base patterns."""
    found = table(spark, data_dir, "documents").select("doc_id", personal_data.find_personal_data(F.col("text")).alias("found"))
    return span_report(found, personal_data.BASE_KINDS)


def source_weights(sources: list) -> dict:
    """Weights 3, 1 and 2 in turn."""
    return {source: (3.0, 1.0, 2.0)[i % 3] for i, source in enumerate(sources)}


def mixed(documents: DataFrame) -> DataFrame:
    """The documents with the words that a mix of 150 % of the corpus takes."""
    n_words = T.n_matches(T.text_or_empty("text"), r"[^\x20\x09-\x0D]+")
    return mixing.mix(documents, F.array("source"), n_words, source_weights)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of the sources takes from each document."""
    return mixed(table(spark, data_dir, "documents").select("doc_id", "source", "text")).select("doc_id", "size", "source_size", "target", "taken")


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each text is under a model of the corpus. One document in
    seven is held out of the model."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    return suffix_tree.score(table(spark, data_dir, "documents"), held_out)


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page and its length."""
    pages = table(spark, data_dir, "pages")
    text = main_text.extract(F.col("html"), main_text.learn_weights(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url may be used, and the rule that says so."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge(pages, URL_RULES, BLOCKED_DOMAINS).select("page_id", "host", "path", "rule", "verdict")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, and its toxic words. One document in
    five is held out of the training."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    field = toxicity.fit(documents.where(~held_out), table(spark, data_dir, "labels").where(~held_out))
    judged = documents.select("doc_id", held_out.alias("held_out"), toxicity.judge(F.col("text"), field).alias("j"))
    return judged.select("doc_id", "held_out", "j.score", (F.col("j.score") >= 0.5).cast("int").alias("predicted"), "j.spans")
