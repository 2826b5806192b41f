"""The operators applied to whole tables in a folder of ``<name>.parquet`` tables.

Each function takes the session and the folder. Texts, spans and files stay with the operators;
these queries return compact digests of them, which are easy to store and compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.decontamination import find_benchmark_passages, hit_words
from feedlens.llm.lexical_packing import pack_similar_documents
from feedlens.llm.licenses import scan_licenses
from feedlens.llm.neighbours import nearest_neighbours
from feedlens.llm.packing import pack_documents
from feedlens.llm.personal_data import find_personal_data, spans_text
from feedlens.llm.repeated_passages import remove_repeated_passages
from feedlens.llm.similar_documents import similar_document_components
from feedlens.llm.token_files import read_token_files, write_token_files
from feedlens.llm.toxicity import score_toxicity, train_toxicity_classifier
from feedlens.llm.url_rules import judge_urls, read_pattern_rules, site_rule
from feedlens.session import run_folder

#: Verdicts for top-level domains and language sections of sites; the longest that fits decides.
SITE_RULES = (
    site_rule("allow", "org"),
    site_rule("block", "example.org", "/es/"),
    site_rule("block", "example.org", "/en/1"),
    site_rule("allow", "com", "/fr/"),
    site_rule("block", "com", "/de/"),
)


def _table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet")).select(*columns)


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "documents", "doc_id", "text")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, all spans, and a digest of the four basic kinds."""
    kinds = ("email", "ip", "card", "phone")
    found = find_personal_data(_texts(spark, tables_dir))

    def of(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in kinds),
        F.sha2(spans_text(of(*kinds)), 256).alias("base_sha256"),
        spans_text(F.col("personal_data")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and the site rule that decided, if one did."""
    judged = judge_urls(_table(spark, tables_dir, "pages", "page_id", "url"), (*SITE_RULES, *read_pattern_rules()))
    by_site = F.col("rule").isin(*(r.name for r in SITE_RULES))
    return judged.select(
        "page_id", "host", "path", F.when(by_site, F.col("rule")).alias("rule"), "verdict", F.when(~by_site, F.col("rule")).alias("pattern")
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return similar_document_components(_texts(spark, tables_dir))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files and report every document's place as read back from them."""
    folder = run_folder(spark, "token-files")
    write_token_files(_texts(spark, tables_dir), folder, end_id=1)
    return read_token_files(spark, folder)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_neighbours(_table(spark, tables_dir, "embeddings", "vec_id", "embedding"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in training sequences of 2,048 tokens."""
    return pack_documents(_texts(spark, tables_dir))


def license_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of each document, the places of the basic phrases, and the strongest statement's score."""
    scanned = scan_licenses(_texts(spark, tables_dir))
    starts = F.transform("base", lambda p: p["start"])
    basic = F.array_distinct(F.transform("base", lambda p: p["label"]))
    labels = F.array_union(basic, F.transform("licenses", lambda p: p["label"]))
    # Each further word of a statement halves the doubt.
    longest = F.array_max(F.transform(F.concat("base", "licenses"), lambda p: p["end"] - p["start"]))
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(basic), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.coalesce(1 - F.pow(F.lit(0.5), longest), F.lit(0.0)).alias("score"),
    )


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and of how many items."""
    found = find_benchmark_passages(_texts(spark, tables_dir), _table(spark, tables_dir, "benchmark", "item_id", "text"))
    return found.select(
        "doc_id",
        "n_words",
        hit_words("hit_spans").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def _held_out(doc_id="doc_id"):
    """The fifth of the documents whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of them."""
    documents = _texts(spark, tables_dir)
    labels = _table(spark, tables_dir, "labels", "doc_id", "toxic").where(~_held_out())
    scored = score_toxicity(documents, train_toxicity_classifier(documents, labels))
    return scored.select(
        "doc_id", _held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages that earlier documents hold."""
    cleaned = remove_repeated_passages(_texts(spark, tables_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def similar_packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in full training sequences, beside documents that share its words."""
    return pack_similar_documents(_texts(spark, tables_dir))
