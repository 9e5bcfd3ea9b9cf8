"""Token totals by source, language and tokenizer version, kept up to date by signed changes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.encoding import Encoder
from postlake.session import ship_package

KEYS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, tokenizer_dir: str, tokenizer: str = "byte_bpe_50k") -> DataFrame:
    """Per document: doc_id, source, lang, tokenizer and n_tokens (0 for a null or empty text)."""
    ship_package(docs.sparkSession)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_dir, tokenizer)
        for read in batches:
            counts = [len(encoder.encode(text.as_py())) // 4 for text in read.column(3)]
            columns = [*read.columns[:3], pa.array([tokenizer] * len(counts), pa.string()), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "source", "lang", "tokenizer", "n_tokens"])

    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(source as string) source", "cast(lang as string) lang", "text")
    return docs.mapInArrow(rows, "doc_id long, source string, lang string, tokenizer string, n_tokens long")


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add documents."""
    return counts.select(*KEYS, F.lit(1).alias("sign"), "n_tokens")


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take documents away, by the counts they were added with."""
    return counts.select(*KEYS, F.lit(-1).alias("sign"), "n_tokens")


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace earlier counts: the old ones are taken away, the new ones added."""
    return deleted(before).unionByName(inserted(after))


class TokenTotals:
    """Additive totals in a folder: one summed set of changes for each committed batch.

    A batch is written aside and then renamed to its id in one step.  Committing an id
    again changes nothing, so a job that failed or is unsure can simply be repeated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")

    def committed(self, batch: str) -> bool:
        path = self._path(f"batch={batch}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Apply signed changes (source, lang, tokenizer, sign, n_tokens) once; False if the batch was there.

        Null sources and languages are keys of their own; null signs and counts add nothing.
        """
        if self.committed(batch):
            return False
        sums = changes.groupBy(*KEYS).agg(
            F.coalesce(F.sum("sign"), F.lit(0)).alias("documents"),
            F.coalesce(F.sum(F.col("sign") * F.col("n_tokens")), F.lit(0)).alias("tokens"),
        )
        aside = f"_writing-{uuid.uuid4().hex}"
        sums.coalesce(1).write.parquet(f"{self.folder}/{aside}")
        gateway, jvm = self.spark.sparkContext._gateway, self.spark._jvm
        target = self._path(f"batch={batch}")
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).getUri(), self.spark._jsc.hadoopConfiguration()
        )
        # Without options, a rename fails if another writer has committed the batch meanwhile.
        files.rename(self._path(aside), target, gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0))
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens per source, language and tokenizer; keys that are back at nothing are left out."""
        path = self._path("batch=*")
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path):
            return self.spark.createDataFrame([], TOTALS)
        batches = self.spark.read.schema(TOTALS).parquet(f"{self.folder}/batch=*")
        sums = batches.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents != 0 or tokens != 0")
