"""Corpus jobs: each applies one operator to whole tables of a folder of Parquet tables.

Every job takes the session and the folder and returns a DataFrame. The tables are
``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from libvault.llm import secret_scan
from libvault.llm.decontaminate import find_benchmark_passages
from libvault.llm.html_text import extract_main_text
from libvault.llm.licenses import scan_licenses
from libvault.llm.packing import pack_documents
from libvault.llm.quality import judge_quality, learn_quality_rules
from libvault.llm.simhash import near_duplicate_groups
from libvault.llm.substrings import remove_repeated_passages
from libvault.llm.token_files import segments, write_token_matrices
from libvault.llm.toxicity import learn_toxicity, score_toxicity
from libvault.llm.urls import judge_urls, outcomes_from_documents
from libvault.sources.tables import read_table

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents whose three-word SimHash fingerprints differ in at most three bits."""
    return near_duplicate_groups(read_table(spark, tables, "documents"), shingle_words=3, max_bits=3)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the article text of every web page, with its length in characters."""
    return extract_main_text(read_table(spark, tables, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Decide which documents are good enough to train on, by fixed and learned rules."""
    docs = read_table(spark, tables, "documents")
    rules = learn_quality_rules(docs, read_table(spark, tables, "labels"))
    found = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judge_quality(docs.select("doc_id", "text"), rules).select(
        "doc_id", *[F.col(f"statistics.{name}").alias(name) for name in found], "base_failed", "kept", "rule")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page's address by written rules and host reputation."""
    pages = read_table(spark, tables, "pages")
    outcomes = outcomes_from_documents(pages, read_table(spark, tables, "documents"),
                                       read_table(spark, tables, "labels"))
    return judge_urls(pages, URL_RULES, outcomes)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove passages of 13 words or more that an earlier document has, and digest the rest."""
    return remove_repeated_passages(read_table(spark, tables, "documents"), width=13).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def _held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document's toxicity with a model that never saw the held-out fifth."""
    docs = read_table(spark, tables, "documents")
    labels = read_table(spark, tables, "labels").filter(~_held_out(F.col("doc_id")))
    return score_toxicity(docs.select("doc_id", "text"), learn_toxicity(docs, labels)).select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and digest each piece's ids."""
    return pack_documents(read_table(spark, tables, "documents"), length=1024).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """List the benchmark passages found in documents, one row each."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read_table(spark, tables, "benchmark"))
    return found.select("doc_id", F.inline("passages"))


def token_matrices(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as packed token matrices and list what the written rows hold."""
    written = write_token_matrices(read_table(spark, tables, "documents"))
    return segments(written).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def secrets_found(spark: SparkSession, tables: str) -> DataFrame:
    """Locate credentials and other random strings in every document."""
    found = secret_scan.scan_secrets(read_table(spark, tables, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        rank = secret_scan.KINDS.index(kind)
        return F.size(F.filter("secret_spans", lambda s: s["rank"] == rank)).cast("bigint").alias(f"n_{kind}")

    fixed = F.filter("secret_spans", lambda s: s["rank"] < secret_scan.KINDS.index("random"))
    return found.select("doc_id", *[count(kind) for kind in secret_scan.KINDS if kind != "random"],
                        F.sha2(secret_scan.spans_text(fixed), 256).alias("base_sha256"),
                        secret_scan.spans_text(F.col("secret_spans")).alias("spans"), count("random"))


def license_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Tell which licenses every document names or carries, and how surely."""
    found = scan_licenses(read_table(spark, tables, "documents").select("doc_id", "text"))
    phrases = F.filter("licenses.found", lambda d: d["kind"] == "phrase")
    starts = F.transform(phrases, lambda d: d["start"])

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda d: d["label"]))), ",")

    return found.select("doc_id", "licenses.n_words", F.size(phrases).cast("bigint").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(phrases).alias("base_labels"), labels(F.col("licenses.found")).alias("labels"),
                        "licenses.score")
