"""Find benchmark items inside documents, however long, by MinHash sketches of the items."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = r"[\p{L}\p{N}]+"
#: Characters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, kana and Han.
UNSPACED = r"[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]"


def words(text: str) -> Column:
    """The lower-cased words of a text without marks; each letter counts as a word in scripts without spaces."""
    spaced = F.when(F.col(text).rlike(UNSPACED), F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(F.col(text))
    return F.regexp_extract_all(F.lower(spaced), F.lit(WORDS), F.lit(0))


def longer_items(items: DataFrame, least: int) -> DataFrame:
    """Items of at least ``least`` words: shorter ones, such as "yes", also occur in texts that leak nothing."""
    return items.where(F.size(words("text")) >= least)


def with_shingles(rows: DataFrame, size: int) -> DataFrame:
    """Replace ``text`` by ``shingles``: 64-bit hashes of all runs of ``size`` words, in order.

    Words are lower-cased and marks left out.  Runs are doubled up from runs of half their
    length.  Each step is a column of its own: within one expression, Spark would work out
    an array again for every mention of it.
    """
    rest = lambda column, skip: F.slice(column, skip + 1, 1 << 30)
    joined = lambda runs, more: F.zip_with(runs, more, lambda a, b: F.xxhash64(a, b))
    rows = rows.withColumn("_words", words("text")).drop("text")
    rows, width = rows.withColumn("_runs", F.col("_words")), 1
    for bit in bin(size)[3:]:
        rows, width = rows.withColumn("_runs", joined(F.col("_runs"), rest("_runs", width))), 2 * width
        if bit == "1":
            rows, width = rows.withColumn("_runs", joined(F.col("_runs"), rest("_words", width))), width + 1
    whole = F.greatest(F.size("_words") - (size - 1), F.lit(0))
    return rows.withColumn("shingles", F.slice("_runs", F.lit(1), whole)).drop("_words", "_runs")


def leaks(docs: DataFrame, items: DataFrame, least: float = 0.8, size: int = 5) -> DataFrame:
    """Pairs of a document and a benchmark item whose word shingles it holds to ``least`` or more.

    Returns doc_id, item_id, n_shared, n_item and containment.  Items are partitioned by
    size, and each partition has its own sketch length: so many of an item's smallest
    hashes that no document can hold ``least`` of the item and miss them all.  Documents
    are probed with all their shingles, so an item is found in a text of any length.
    Each candidate is then checked against all shingles of the item.

    An item with fewer than ``size`` words is one shingle, looked up as a whole.  Texts
    without words and null ids take no part; equal items and repeated rows are reported for
    each id once.
    """
    items = items.where("item_id is not null").select("item_id", "text").withColumn("width", F.least(F.size(words("text")), F.lit(size)))
    # At most ``size`` small rows: the shingle lengths that the items need.
    widths = [row.width for row in items.where("width > 0").select("width").distinct().collect()] or [size]
    return reduce(DataFrame.unionByName, [_leaks(docs, items.where(F.col("width") == width), least, width) for width in sorted(widths)])


def _leaks(docs: DataFrame, items: DataFrame, least: float, size: int) -> DataFrame:
    """The pairs of ``leaks`` for items of at least ``size`` words."""
    items = with_shingles(items.select("item_id", "text"), size)
    items = items.select("item_id", F.array_distinct("shingles").alias("item")).where(F.size("item") > 0)
    items = items.withColumn("n_item", F.size("item"))
    largest = F.pow(F.lit(2.0), F.floor(F.log2("n_item")) + 1) - 1  # of the item's size partition
    length = (F.floor(largest * F.lit(1 - least) + F.lit(1e-9)) + 1).cast("int")
    sketches = items.select("item_id", F.explode(F.slice(F.array_sort("item"), F.lit(1), length)).alias("shingle"))
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    probes = with_shingles(docs, size).select("doc_id", F.explode("shingles").alias("shingle"))
    candidates = probes.join(sketches, "shingle").select("doc_id", "item_id").distinct()
    texts = docs.join(candidates.groupBy("doc_id").agg(F.collect_list("item_id").alias("items")), "doc_id")
    texts = with_shingles(texts, size).select("doc_id", F.explode("items").alias("item_id"), F.col("shingles").alias("document"))
    shared = F.size(F.array_intersect("item", "document"))
    checked = texts.join(items, "item_id").select("doc_id", "item_id", shared.alias("n_shared"), "n_item")
    return checked.where(F.col("n_shared") >= least * F.col("n_item") - 1e-9).distinct().withColumn("containment", F.col("n_shared") / F.col("n_item"))
