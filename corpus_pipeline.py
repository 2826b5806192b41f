"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the folder of tables, and
returns the documents it keeps, with the columns of the input. Stages are written as Parquet and
read again, so each one works on fixed rows, and a lost executor never repeats earlier stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.decontamination import remove_benchmark_passages
from feedlens.llm.packing import pack_documents
from feedlens.llm.personal_data import mask_personal_data
from feedlens.llm.similar_documents import one_of_each_group
from feedlens.llm.toxicity import score_toxicity, train_toxicity_classifier
from feedlens.session import run_folder


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))


def _like(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` in their order, with ``n_chars`` brought up to date."""
    kind = dict(docs.dtypes)
    length = {"n_chars": F.length("text").cast(kind["n_chars"])} if "n_chars" in kind else {}
    return changed.withColumns(length).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on the labelled ones, does not reject."""
    model = train_toxicity_classifier(docs, _table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).where("toxicity < 0.5").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest ``doc_id``."""
    return one_of_each_group(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that they share with benchmark items."""
    return _like(remove_benchmark_passages(docs, _table(spark, sf_dir, "benchmark")), docs)


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _like(mask_personal_data(docs), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", keep_one_of_similar),
    ("benchmark decontamination", remove_benchmark),
    ("personal data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in a folder of tables and return the last one's result."""
    folder, docs = run_folder(spark, "corpus"), _table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
