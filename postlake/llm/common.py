"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.session import shared_dir


def fold_of(doc_id: str | Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary") if isinstance(doc_id, str) else doc_id) % folds


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder of the cluster's shared folder and read it back.

    This cuts lineage and survives lost executors: readers need the files only.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a landed folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")
