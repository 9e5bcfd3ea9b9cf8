"""Match the postings of another site's feed with the topic's postings of the same vacancy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions import fold
from postlake.operators import feeds, wire

DAY_US = 86_400_000_000


def match_feed_postings(polls: DataFrame, envelopes: DataFrame, days: int = 14) -> DataFrame:
    """Every feed link with the topic posting that is most likely the same vacancy, see ``match_vacancies``.

    A link counts with its first item; a job with its last message, seen when its first one was sent.
    """
    items = feeds.extract_feed_items(polls).where(F.col("link").isNotNull()).groupBy("link").agg(feeds.first_item())
    wanted = items.select("link", "_first.company", "_first.title", F.col("_first._fetched_ts").alias("seen_at"))
    messages = wire.decode_postings(envelopes, extra=("timestamp",)).where(F.col("jobId").isNotNull())
    jobs = messages.groupBy("jobId").agg(
        F.max(F.struct("timestamp", "partition", "offset", "company", "title")).alias("last"), F.min("timestamp").alias("seen_at")
    )
    return match_vacancies(wanted, jobs.select("jobId", "last.company", "last.title", "seen_at"), days)


def match_vacancies(wanted: DataFrame, offered: DataFrame, days: int = 14) -> DataFrame:
    """Per link of ``wanted``: the jobId of ``offered`` with equal company and title that was seen nearest in time.

    Both tables have company, title and seen_at.  Names are compared by their normal forms; missing
    or empty ones match nothing.  Sightings more than ``days`` apart are not matched; ties go to the smaller
    jobId.  Both sides are sorted by time and looked through once, so postings of one common title are
    never paired; spans of ``days`` keep such a title from landing in one task.
    """
    reach = days * DAY_US
    names = [fold.name_norm(F.col("company")).alias("company"), fold.title_norm(F.col("title")).alias("title")]
    is_named = F.coalesce((F.col("company") != "") & (F.col("title") != ""), F.lit(False))
    span = F.expr(f"at div {reach}")

    offers = offered.select("jobId", *names, F.unix_micros("seen_at").alias("at")).where(is_named)
    offers = offers.groupBy("company", "title", "at").agg(F.min("jobId").alias("jobId"))
    offers = offers.withColumn("span", F.explode(F.array(span - 1, span, span + 1)))
    links = wanted.select("link", *names, F.unix_micros("seen_at").alias("at")).withColumn("span", span)
    # A link without names stays by itself.
    links = links.withColumn("alone", F.when(~is_named, F.col("link")))
    rows = links.unionByName(offers, allowMissingColumns=True)

    same = Window.partitionBy("company", "title", "alone", "span")
    is_link = F.col("link").isNotNull()
    offer = F.when(~is_link, F.struct("at", "jobId"))

    def nearest(order: Column) -> Column:
        """The offer met last on the way to a link, as (time apart, jobId)."""
        way = same.orderBy(order, is_link).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        met = F.last(offer, ignorenulls=True).over(way)
        apart = F.abs(F.col("at") - met["at"])
        return F.when(apart <= reach, F.struct(apart.alias("apart_us"), met["jobId"].alias("jobId")))

    found = rows.select("link", F.array(nearest(F.asc("at")), nearest(F.desc("at"))).alias("near")).where(is_link)
    return found.withColumn("best", F.array_min("near")).select("link", "best.jobId", "best.apart_us")
