"""Connected components of a link table, as repeated Spark aggregations and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealwright.llm.common import checkpointed


#: Links that one task handles at a time; few links then need no shuffles.
LINKS_PER_TASK = 500_000


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger (or not larger) neighbours to the smallest node around it.

    ``edges`` has ``a > b``.  Minima are combined before the shuffle.
    """
    around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    joined = around.join(least, "a")
    if larger:
        tied = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        tied = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return tied.filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every linked id: the smallest id reachable from it over ``links`` (``a``, ``b``).

    Alternates large-star and small-star steps, which keep all connections and shorten paths, until the
    links no longer change: then each id is tied to its component's smallest.  Links of a row with itself
    and links with nulls are ignored.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b")
    edges, before = checkpointed(links.distinct()), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before = now
        edges = edges.coalesce(-(-now[0] // LINKS_PER_TASK))
        edges = checkpointed(_to_smallest(_to_smallest(edges, larger=True), larger=False))
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
