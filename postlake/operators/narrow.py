"""Drop what a job doesn't need from a large history where it is read, before any shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 64-bit words of the bit map; at 16 bytes each they take 4 MB when sent to a task.
WORDS = 1 << 18


def narrowed(table: DataFrame, column: str, wanted: DataFrame, key: str) -> DataFrame:
    """Rows of ``table`` whose ``column`` may be among the values of ``key`` in ``wanted``.

    No such row is lost, and some others slip through: one in ten for every 1.6 million wanted keys.  The
    wanted keys are marked in a bit map of fixed size that is broadcast to the table's scan, so a
    join or grouping behind this shuffles little of a long history when few keys are new.
    ``wanted`` is read twice by a job that also joins it: pass rows that are written down.
    """
    return _marked(table, column, wanted, key, "inner").where("_mark = 1").select(*table.columns)


def cleared(table: DataFrame, column: str, unwanted: DataFrame, key: str) -> DataFrame:
    """The other rows of ``table``: those whose ``column`` is surely not among the values of ``key`` in ``unwanted``."""
    return _marked(table, column, unwanted, key, "left").where("coalesce(_mark, 0) = 0").select(*table.columns)


def _marked(table: DataFrame, column: str, keys: DataFrame, key: str, how: str) -> DataFrame:
    def bit(name: str):
        return F.pmod(F.xxhash64(name), F.lit(64 * WORDS))

    marks = keys.select(bit(key).alias("_bit")).groupBy(F.shiftright("_bit", 6).alias("_word"))
    marks = marks.agg(F.expr("bit_or(shiftleft(1L, int(_bit & 63)))").alias("_marks"))
    read = table.withColumn("_bit", bit(column)).withColumn("_word", F.shiftright("_bit", 6))
    return read.join(F.broadcast(marks), "_word", how).withColumn("_mark", F.getbit("_marks", F.expr("int(_bit & 63)")))
