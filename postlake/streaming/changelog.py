"""An idempotent changelog sink for streaming aggregations in update mode.

Each micro-batch's updated rows go to their own ``batch_id=<n>`` folder,
replaced if the batch is replayed after a failure, so the sink is exactly
once.  The current table is the newest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_changelog(path: str):
    """A ``foreachBatch`` function writing each batch's updates under ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write


def latest_rows(spark: SparkSession, path: str, keys: list[str], ddl: str) -> DataFrame:
    """The newest changelog row per key (by batch), as the table the aggregation keeps current."""
    rows = spark.read.schema(f"{ddl}, batch_id long").option("basePath", path).parquet(path)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    newest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return rows.groupBy(*keys).agg(newest).select(*keys, *[F.col("_v")[c].alias(c) for c in values])
