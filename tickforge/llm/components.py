"""Connected components of links, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.tables import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_smallest(neighbours: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours (and itself, unless ``larger_only``) to the smallest among them.

    The smallest is found by a grouped aggregate and joined back, so a node
    with very many neighbours is not gathered in one task.
    """
    lowest = neighbours.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = neighbours.join(lowest, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """Nodes (``a``) with the smallest node that links lead to (``b``).

    ``links`` has ``a`` and ``b`` of one ordered type, without nulls. Nodes that
    are the smallest of their component do not appear. The number of passes
    grows with the logarithm of the longest chain; each is kept in shared
    storage, and only a count and a checksum come to the driver.
    """
    links = stored(links.where("a <> b").distinct(), "links")
    state = _state(links)
    while True:
        large = _to_smallest(_both_ways(links), larger_only=True)
        downward = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        links = stored(_to_smallest(downward, larger_only=False), "links")
        before, state = state, _state(links)
        if state == before:
            return links
