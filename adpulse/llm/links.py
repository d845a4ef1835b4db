"""Groups of linked ids, found on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.sources.tables import materialise


def connected(links: DataFrame, folder: str) -> DataFrame:
    """id and group (the least id reachable) of every id in ``links`` (a, b).

    Every round points each id, with all its larger neighbours, at the least neighbour,
    so chains shrink to stars in about as many rounds as the logarithm of their length.
    Each round is written under ``folder``, which all executors share.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        # Larger neighbours to the least one, then each id to its least smaller neighbour.
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("m"))
        links = links.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        links = materialise(links.select("l.*").where("a <> b").distinct(), folder)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("id"), F.col("b").alias("group")).union(links.select("b", "b").distinct())
