"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.session import shared_dir


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has ``a`` and ``b``, both longs. Returns ``id`` and ``component_id``
    for every node with a link. Each round points nodes at the smallest neighbour of
    their neighbours, which shortens all paths at once, so that few rounds suffice.
    A node with very many links is reduced before the shuffle, and each round is
    saved in the shared checkpoint folder.
    """
    shared_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        low = least.select("a", F.least("a", "low").alias("low"))
        # Larger neighbours move to the smallest one, then smaller ones follow.
        large = edges.select(F.col("b").alias("a"), F.col("a").alias("node")).join(low, "a").select("node", "low")
        large = large.union(low.select(F.col("a").alias("node"), "low")).where("node > low").distinct()
        lowest = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(lowest, "node").select(F.explode(F.array("node", "low")).alias("a"), F.col("least").alias("b"))
        edges = small.where("a > b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = edges.groupBy("a").agg(F.min("b").alias("b"))
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
        stars.select("b", "b").distinct()
    )
