"""Plan crawls: which searches find the most jobs with the fewest requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.operators import cards, reports
from postlake.session import saved


def choose_searches(crawls: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Searches ranked by the jobs that each adds to those ranked before it; ties by keywords, then location."""
    search = F.struct(F.col("keywords_norm").alias("keywords"), F.col("location_norm").alias("location"))
    named = reports.searches(crawls).select("crawl_id", search.alias("search"))
    jobs = cards.kept_cards(search_pages).where("jobId != ''").select("crawl_id", "jobId")
    return rank_by_gain(jobs.join(named, "crawl_id").select("search", "jobId"))


def rank_by_gain(found: DataFrame) -> DataFrame:
    """Greedy cover of all jobs by searches, from rows of a search (keywords, location) and a jobId it finds.

    A search that adds more than every other search with which it shares an uncovered job will be taken
    before them, whatever happens elsewhere.  So each round takes all such searches at once, and their order
    follows from what they add.  Jobs found by the same searches are counted together beforehand.
    """
    found = saved(found.distinct(), "found-jobs")
    alike = found.groupBy("jobId").agg(F.array_sort(F.collect_set("search")).alias("searches"))
    alike = alike.groupBy("searches").agg(F.count(F.lit(1)).alias("n")).withColumn("id", F.monotonically_increasing_id())
    left = saved(alike.select("id", "n", F.explode("searches").alias("search")), "job-groups")
    taken = None
    while True:
        gains = left.groupBy("search").agg(F.sum("n").alias("gain"))
        first = F.min(F.struct((-F.col("gain")).alias("loss"), "search")).alias("first")
        best = saved(left.join(gains, "search").groupBy("id", "n").agg(first).select("id", "n", "first.*"), "best-searches")
        won = best.groupBy("search", "loss").agg(F.sum("n").alias("n_added")).where("n_added = -loss").select("search", "n_added")
        taken = won if taken is None else taken.unionByName(won)
        left = saved(left.join(best.join(won, "search", "left_semi"), "id", "left_anti"), "job-groups")
        if left.isEmpty():
            break
    taken = taken.join(found.groupBy("search").agg(F.count(F.lit(1)).alias("n_jobs")), "search")
    # One row a search: short, however many jobs there are.
    order = Window.orderBy(F.desc("n_added"), "search")
    so_far = F.sum("n_added").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    every = F.sum("n_added").over(Window.partitionBy())
    return taken.select(
        F.row_number().over(order).alias("rank"), "search.keywords", "search.location", "n_jobs", "n_added", (so_far / every).alias("covered")
    )
