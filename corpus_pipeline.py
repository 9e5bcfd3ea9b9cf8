"""Clean and pack a corpus of documents for training, in stages that are each written out.

``run(spark, folder)`` takes the ``documents`` table of a folder through all stages:
toxic documents go, one document of each group of near copies stays, repeated passages
are cut, documents that hold benchmark items go, and what is left is packed.

Null and empty texts pass every stage unchanged.  Of repeated rows with one doc_id, one is
left after near copies; rows without a doc_id are kept.  Further columns stay as they are,
except those that the stages use under their own names (``_spans``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm import contamination, packing, repeated_text, similar_sets, toxicity
from postlake.llm.common import documents, fold_of, saved

#: Words of a benchmark item that rejects documents.
LEAST_WORDS = 8


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity grammar scores below one half."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold_of("doc_id", 5) != 0)
    scores = toxicity.score_toxicity(docs, labels)
    return _without(docs, scores.where("score >= 0.5").select("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group whose five-word shingles are 80 % alike."""
    groups = similar_sets.similar_groups(docs, size=5, percent=80)
    docs = _without(docs, groups.where("component_id != doc_id").select("doc_id"))
    twice = saved(docs.groupBy("doc_id").count().where("doc_id is not null and count > 1").select("doc_id"), "repeated-rows")
    return docs.join(twice, "doc_id", "left_anti").unionByName(docs.join(twice, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages of 200 bytes or more that occur elsewhere too."""
    spans = saved(repeated_text.cut_repeats(docs).select("doc_id", F.col("spans").alias("_spans")), "repeated-spans")
    cut = docs.join(spans.dropDuplicates(["doc_id"]), "doc_id", "left")
    cut = cut.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(repeated_text.text_without("text", "_spans")))
    return cut.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.lit(0))).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item of at least ``LEAST_WORDS`` words."""
    items = contamination.longer_items(spark.read.parquet(f"{folder}/benchmark.parquet"), LEAST_WORDS)
    found = contamination.leaks(docs, items)
    return _without(docs, found.select("doc_id").distinct())


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 1024 tokens."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(saved(rejected, "rejected"), "doc_id", "left_anti").select(*docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each stage's result is written and read again."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
