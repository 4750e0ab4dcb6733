"""Prepare a text corpus for training: filter, de-duplicate, mix, tokenize.

Each stage takes the documents that the stage before it kept.  ``run`` writes
every stage's result to the shared folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import benchmark_overlap, near_copies, site_quality, source_mix, token_files
from barwise.llm.tables import documents, saved, without


def clean_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    judged = site_quality.judge(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return without(docs, saved(judged.where("not kept").select("doc_id"), "rejected"))


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the least id of each class of near copies."""
    classes = near_copies.near_copies(docs)
    return without(docs, saved(classes.where("class_id != doc_id").select("doc_id"), "copies"))


def unseen_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    items = spark.read.parquet(f"{root}/benchmark.parquet")
    found = benchmark_overlap.search(benchmark_overlap.build_index(docs), items)
    return without(docs, saved(found.where("n_hit > 0").select("doc_id"), "contaminated"))


def mixed_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their weights."""
    mixed = source_mix.mixed(docs, [1, 2, 3])
    copy = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return mixed.where("copies > 0").withColumn("copy", copy).select(docs.columns)


def token_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the token files and return their index."""
    return token_files.token_index(docs)


STAGES = [
    ("quality", clean_documents),
    ("near copies", distinct_documents),
    ("benchmark", unseen_documents),
    ("mix", mixed_documents),
    ("tokens", token_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in folder ``root``."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
