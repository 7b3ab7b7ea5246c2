"""From raw documents to training sequences, stage by stage.

Each stage takes the session, the documents its predecessor kept and the folder of
tables (for labels and benchmark items), and returns a DataFrame. All but the last
return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from libvault.llm.decontaminate import find_benchmark_passages
from libvault.llm.packing import pack_documents
from libvault.llm.quality import judge_quality, learn_quality_rules
from libvault.llm.secret_scan import redacted, scan_secrets
from libvault.llm.simhash import keep_one_per_group
from libvault.session import saved
from libvault.sources.tables import read_table


def _with_row(docs: DataFrame) -> DataFrame:
    """Id and text beside the whole row, so that added columns clash with none of the row's."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the fixed limits or the learned quality rules reject."""
    rules = learn_quality_rules(docs, read_table(spark, tables, "labels"))
    return judge_quality(_with_row(docs), rules).filter("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return keep_one_per_group(docs, shingle_words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = find_benchmark_passages(_with_row(docs), read_table(spark, tables, "benchmark"))
    return found.filter(F.size("passages") == 0).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace every secret by a mark; the documents stay, with ``n_chars`` brought up to date."""
    found = scan_secrets(_with_row(docs)).select(
        "row", redacted(F.col("text"), F.col("secret_spans")).alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.coalesce(F.length("clean"), F.lit(0)).cast("bigint")}
    return found.select(*[new[c].alias(c) if c in new else F.col(f"row.`{c}`") for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack what is left into sequences of 1,024 tokens."""
    return pack_documents(docs, length=1024)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read back for the next."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
