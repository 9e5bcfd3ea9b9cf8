"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.session import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id but the smallest itself: columns id and component.

    ``links`` has two columns of ids.  Each round hangs every id's neighbours on the
    smallest one it knows (alternating large and small stars), so chains shrink fast and
    an id with many neighbours is only ever summed up, not expanded into pairs.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("id"), F.least(a, b).alias("component"))
    edges, before = saved(edges.distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "component").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        both = edges.unionByName(edges.select(F.col("component").alias("id"), F.col("id").alias("component")))
        least = both.groupBy("id").agg(F.least("id", F.min("component")).alias("least"))
        large = both.join(least, "id").where("component > id")
        large = large.select(F.col("component").alias("id"), F.col("least").alias("component")).distinct()
        least = large.groupBy("id").agg(F.min("component").alias("least"))
        is_least = F.col("component") == F.col("least")
        small = large.join(least, "id").select(
            F.when(is_least, F.col("id")).otherwise(F.col("component")).alias("id"), F.col("least").alias("component")
        )
        edges = saved(small.distinct(), "links")
