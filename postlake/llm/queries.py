"""The corpus jobs over a folder of landed tables, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm import alignment, binary_codes, contamination, host_reputation, language_model, packing, quality, repeated_text, similar_sets, token_totals, top_k, toxicity
from postlake.llm.common import documents, fold_of
from postlake.session import new_work_dir

URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of the documents that classifiers may learn from: all folds but the held-out one."""
    return spark.read.parquet(f"{folder}/labels.parquet").where(fold_of("doc_id", 5) != 0)


def _judged(scores: DataFrame, least: float) -> DataFrame:
    held_out = (fold_of("doc_id", 5) == 0).alias("held_out")
    return scores.select("doc_id", held_out, "score", (F.col("score") >= least).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from trusted good documents of the training folds."""
    labels = _labels(spark, folder).select("doc_id", F.col("quality").alias("good"))
    return _judged(quality.score_quality(documents(spark, folder), labels), 0.3)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 1024 tokens, with a checksum of their ids."""
    pieces = packing.pack(documents(spark, folder), os.environ["TOKENIZER_DIR"])
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by whole-number inner product."""
    return top_k.top_k(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of the training folds."""
    return _judged(toxicity.score_toxicity(documents(spark, folder), _labels(spark, folder)), 0.5)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by rules and host reputation.

    The number that ends a page's path names the document taken from the page; that
    document's quality label is the page's outcome.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    host, path = host_reputation.address(F.col("url"))
    number = F.regexp_extract(path, r"/(\d{1,18})(?:\.\w+)?/?$", 1)
    taken = pages.select(host.alias("host"), F.nullif(number, F.lit("")).cast("long").alias("doc_id"))
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("good"))
    return host_reputation.judge(pages, taken.join(labels, "doc_id").select("host", "good"), URL_RULES)


def corpus_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, from one committed load of all documents."""
    totals = token_totals.TokenTotals(spark, new_work_dir(spark, "token-totals"))
    counts = token_totals.count_tokens(documents(spark, folder), os.environ["TOKENIZER_DIR"])
    totals.commit("load", token_totals.inserted(counts))
    return totals.totals()


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of each item's shingles that they hold."""
    return contamination.leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes or more that occur elsewhere too."""
    docs = documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cut = repeated_text.cut_repeats(docs).select(
        "doc_id",
        F.aggregate("spans", F.lit(0).cast("long"), lambda sum_, span: sum_ + span["end"] - span["start"]).alias("removed"),
        F.size("spans").cast("long").alias("spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    whole = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha256"))
    return whole.join(cut, "doc_id", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("removed", F.lit(0)).alias("n_removed"),
        F.coalesce("spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"),
    )


def copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are copies or near copies: at least 85 of 100 four-word shingles in common."""
    return similar_sets.similar_groups(documents(spark, folder))


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of the corpus."""
    docs = documents(spark, folder)
    held_out = fold_of("doc_id", 10) == 0
    return language_model.score_texts(docs, docs.where(~held_out)).withColumn("held_out", held_out)


def nearest_by_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth vector, found by their binary codes."""
    near = binary_codes.nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
    return near.withColumnRenamed("distance", "score")


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies cover each other in every document, with a checksum of its groups."""
    aligned = alignment.align(documents(spark, folder), os.environ["TOKENIZER_DIR"])
    groups = alignment.groups(aligned)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rows = groups.withColumn("groups_sha256", digest).drop("groups").join(alignment.link_scores(aligned), ["run", "place"], "left")
    sums = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *sums, "groups_sha256")
