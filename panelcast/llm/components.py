"""Connected components of a link table, as distributed union-find.

Links are rewired until every node points at the smallest node it can reach.
One round joins each node's neighbours to its smallest neighbour, first among
the larger ones, then among the smaller ones; the number of rounds grows with
the logarithm of the longest chain.  Only minima are aggregated, so a node with
very many links is combined before it is shuffled and is never held as a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.storage import stored


def _hang(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Link each larger end ``a`` of ``links`` to the lowest neighbour of its other end."""
    return links.join(lowest, "b").select("a", F.col("low").alias("b"))


def _fingerprint(links: DataFrame) -> tuple:
    """The number of links and a hash of them that doesn't depend on their order."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def component_roots(links: DataFrame) -> DataFrame:
    """``node, root`` for each node of ``links`` (columns ``a, b``): the smallest node it reaches.

    Links have no direction; repeated links and links of a node to itself or to
    null are harmless.  A node all of whose links lead to itself has no row.
    """
    ordered = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, seen = stored(ordered.distinct(), "links"), None
    while (now := _fingerprint(current)) != seen:
        seen = now
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("low"))
        low = low.select("b", F.least("b", "low").alias("low"))
        large = _hang(both.where("a > b"), low).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        current = stored(small.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "links")
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
