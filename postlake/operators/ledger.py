"""The ledger of published job ids: Parquet partitioned by run, plus the single-file JSON-array format.

The Parquet ledger is append-only per run (``run_id=<n>`` folders); a replayed
run overwrites only its own folder.  The JSON-array file is the state format of
the original single-process publisher and is supported for import and export.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.schemas import SEEN_IDS
from postlake.session import ship_package
from postlake.sources import files


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The Parquet ledger (jobId, run_id); a missing folder is the empty ledger."""
    if not files.exists(spark, path):
        return spark.createDataFrame([], SEEN_IDS)
    return spark.read.schema(SEEN_IDS).option("basePath", path).parquet(path)


def write_run(ids: DataFrame, path: str, run_id: int) -> None:
    """Write the ids one run published as ledger partition ``run_id``, replacing a replayed run."""
    ids.select("jobId").distinct().write.mode("overwrite").parquet(f"{path.rstrip('/')}/run_id={run_id}")


def import_seen_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Distinct ids of a JSON-array state file; a missing file gives no rows.

    Spark splits the file at quotes, wherever its lines end, so that several tasks read a
    file of one long line.  A piece lies within a string if an odd number of unescaped
    quotes comes before it; quotes are counted in each block of the file, and then over the
    blocks.  The pieces of a string with escaped quotes are put together again.
    """
    if not files.exists(spark, path):
        return spark.createDataFrame([], "jobId string")
    pieces = spark.read.option("lineSep", '"').text(path).select(
        "value", F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place")
    )
    # A quote is escaped if an odd number of backslashes comes before it.
    backslashes = F.length("value") - F.length(F.rtrim("value", F.lit("\\")))
    pieces = pieces.withColumn("quotes", 1 - backslashes % 2)
    blocks = pieces.groupBy("block").agg(F.sum("quotes").alias("quotes"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("block", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)).alias("earlier"))
    before = Window.partitionBy("block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    numbered = pieces.withColumn("before", F.coalesce(F.sum("quotes").over(before), F.lit(0))).join(blocks, "block")
    strings = numbered.withColumn("nth", F.col("earlier") + F.col("before")).where("nth % 2 = 1")
    whole = strings.groupBy("nth").agg(F.array_sort(F.collect_list(F.struct("block", "place", "value"))).alias("parts"))
    text = F.array_join(F.col("parts.value"), '"')
    return whole.select(F.from_json(F.concat(F.lit('["'), text, F.lit('"]')), "array<string>")[0].alias("jobId")).distinct()


def export_seen_ledger(spark: SparkSession, seen: DataFrame, path: str) -> DataFrame:
    """Write the distinct ids as one JSON array file at ``path``, in place of any earlier file; return them."""
    ids = seen.select("jobId").where(F.col("jobId").isNotNull()).distinct()
    write_json_array(ids, path)
    return ids


def write_json_array(ids: DataFrame, path: str) -> None:
    """Write every ``jobId`` into one JSON array file, in any order.

    One file has one writer.  All other work is spread over the cluster; the ids, already
    quoted, pass through the writing task in batches, unsorted, so its memory stays flat.
    The file is written beside the target and renamed over it: readers never see a part of it.
    """
    spark = ids.sparkSession
    ship_package(spark)
    quoted = ids.select(F.expr("substr(to_json(array(jobId)), 2, length(to_json(array(jobId))) - 2)").alias("value"))
    # The NULL row makes the writing task run when there are no ids.
    rows = quoted.unionByName(spark.range(1).select(F.lit(None).cast("string").alias("value"))).repartition(1)
    staging = f"{path}.{uuid.uuid4().hex}"
    rows.mapInPandas(_array_lines, "value string").write.text(staging)
    folder = spark._jvm.org.apache.hadoop.fs.Path(staging)
    system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    part = next(s.getPath() for s in system.listStatus(folder) if s.getPath().getName().startswith("part-"))
    files.move_over(spark, part.toString(), path)
    system.delete(folder, True)


def _array_lines(batches):
    """The text of a JSON array whose elements are the non-NULL values of all batches."""
    opening = "["
    for batch in batches:
        quoted = batch["value"].dropna()
        if len(quoted):
            yield pd.DataFrame({"value": [opening + ",\n".join(quoted)]})
            opening = ","
    yield pd.DataFrame({"value": ["[]" if opening == "[" else "]"]})


def merge_seen_ledger(seen: DataFrame, new_ids: DataFrame, run_id: int) -> DataFrame:
    """Union of earlier and new ids, one row per id with the run that first published it."""
    both = seen.select("jobId", "run_id").unionByName(
        new_ids.select("jobId", F.lit(run_id).cast("long").alias("run_id"))
    )
    return both.groupBy("jobId").agg(F.min("run_id").alias("first_run"))


def merge_run(seen: DataFrame, new_ids: DataFrame, path: str, run_id: int) -> DataFrame:
    """Add a run's new ids to the ledger at ``path`` and return the merged ledger.

    Only ids that no earlier run lists are written, as partition ``run_id``, which a replay replaces.
    """
    earlier = seen.where(F.col("run_id") < F.lit(run_id))
    write_run(new_ids.join(earlier, "jobId", "left_anti"), path, run_id)
    written = read_ledger(seen.sparkSession, path).where(F.col("run_id") == F.lit(run_id))
    return merge_seen_ledger(earlier, written, run_id)


def seen_ledger_audit(seen: DataFrame) -> DataFrame:
    """Per run: rows, distinct ids, ids first listed by it, ids an earlier run had listed, empty id."""
    first = seen.groupBy("jobId").agg(F.min("run_id").alias("_first_run"))
    per_id = seen.groupBy("run_id", "jobId").agg(F.count(F.lit(1)).alias("_n")).join(first, "jobId")
    return per_id.groupBy("run_id").agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_ids"),
        F.count(F.when(F.col("run_id") == F.col("_first_run"), 1)).alias("n_first"),
        F.count(F.when(F.col("run_id") > F.col("_first_run"), 1)).alias("n_repeat_elsewhere"),
        F.max(F.col("jobId") == F.lit("")).alias("has_empty_id"),
    )


def ledger_growth_by_run(seen: DataFrame) -> DataFrame:
    """Ids each run was the first to list, and all ids listed up to that run.

    The running total passes over one row per run; the ids themselves are only aggregated.
    """
    added = seen.groupBy("jobId").agg(F.min("run_id").alias("run_id")).groupBy("run_id").agg(F.count(F.lit(1)).alias("_n"))
    runs = seen.select("run_id").distinct().join(added, "run_id", "left")
    upto = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return runs.select("run_id", F.coalesce("_n", F.lit(0)).cast("long").alias("n_added")).withColumn(
        "total", F.sum("n_added").over(upto)
    )


# Ids that each run added to the ledger, with the running total.
LEDGER_GROWTH_BY_RUN_SQL = """
SELECT r.run_id, count(f.jobId) AS n_added, sum(count(f.jobId)) OVER (ORDER BY r.run_id)::BIGINT AS total
FROM (SELECT DISTINCT run_id FROM seen_ids) r
LEFT JOIN (SELECT jobId, min(run_id) AS run_id FROM seen_ids GROUP BY jobId) f ON f.run_id = r.run_id
GROUP BY r.run_id
"""


def import_to_ledger(spark: SparkSession, state_file: str, ledger_path: str, run_id: int) -> DataFrame:
    """Import a JSON-array state file as one ledger run; return the distinct ids imported."""
    ids = import_seen_ledger(spark, state_file)
    write_run(ids, ledger_path, run_id)
    return read_ledger(spark, ledger_path).where(F.col("run_id") == F.lit(run_id)).select("jobId")


# The set of ids the ledger lists, compared exactly.
DISTINCT_LEDGER_IDS_SQL = "SELECT DISTINCT jobId FROM seen_ids"

# Per run: rows, ids, ids first listed by the run, ids an earlier run listed, empty id present.
SEEN_LEDGER_AUDIT_SQL = """
WITH firsts AS (SELECT jobId, min(run_id) AS first_run FROM seen_ids GROUP BY jobId),
per_id AS (SELECT run_id, jobId, count(*) AS n FROM seen_ids GROUP BY run_id, jobId)
SELECT p.run_id, sum(p.n)::BIGINT AS n_rows, count(*) AS n_ids,
       count(*) FILTER (WHERE p.run_id = f.first_run) AS n_first,
       count(*) FILTER (WHERE p.run_id > f.first_run) AS n_repeat_elsewhere,
       bool_or(p.jobId = '') AS has_empty_id
FROM per_id p JOIN firsts f USING (jobId) GROUP BY p.run_id
"""
