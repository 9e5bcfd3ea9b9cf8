"""Single files and versioned tables in the shared storage, through the file system that Spark itself uses.

A versioned table is a folder of folders with a file ``CURRENT`` that lists the live ones.  A
change writes new folders and then replaces that file in one step, so readers see the table
either before or after it.  A table takes one writer at a time: of two changes made at once, one would be lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target))


def names(spark: SparkSession, folder: str) -> list[str]:
    """The names of what a folder holds; none for a missing folder."""
    if not exists(spark, folder):
        return []
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return [s.getPath().getName() for s in path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)]


def qualified(spark: SparkSession, path: str) -> str:
    """The full address of a path, with the file system that Spark takes it to be on."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(target).toString()


def write_file(spark: SparkSession, path: str, data: bytes) -> None:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    out.write(data)
    out.close()


def move_over(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file to ``target``, in place of the file that may be there (one atomic step on HDFS)."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    how = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    how[0] = hadoop.Options.Rename.OVERWRITE
    source, target = (hadoop.Path(p) for p in (source, target))
    system = source.getFileSystem(spark._jsc.hadoopConfiguration())
    context = hadoop.FileContext.getFileContext(system.getUri(), spark._jsc.hadoopConfiguration())
    context.rename(source, target, how)


def live_folders(spark: SparkSession, table: str) -> list[str]:
    """The live folders of a versioned table; none for a table not yet written."""
    if not exists(spark, f"{table}/CURRENT"):
        return []
    return [f"{table}/{r.value}" for r in spark.read.text(f"{table}/CURRENT").collect()]


def set_live_folders(spark: SparkSession, table: str, folders: list[str]) -> None:
    """Make ``folders``, all below ``table``, the live ones; they are listed again in this order."""
    names = [f.removeprefix(f"{table}/") for f in folders]
    staged = f"{table}/next-{uuid.uuid4().hex}"
    write_file(spark, staged, "\n".join(names).encode())
    move_over(spark, staged, f"{table}/CURRENT")


def new_folder(table: str, kind: str) -> str:
    """A name for a folder of a versioned table that no other writer uses."""
    return f"{table}/{kind}-{uuid.uuid4().hex}"
