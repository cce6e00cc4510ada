"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.io import materialize


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) of every node in ``links`` (``a``, ``b``: long), root being the smallest node.

    Each pass points all larger neighbours of a node to its smallest one, then all
    smaller neighbours of a node to the smallest of these; links shrink to stars in
    a number of passes that grows with the logarithm of the longest path. Each pass
    is written to the shared folder, so neither a lost executor nor a long lineage
    starts it over. Links of a node with itself and repeated links do no harm. The
    minima are written before they are joined, which lets Spark split a node with
    very many links over several tasks.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = materialize(ordered.distinct(), "links")
    state = _checksum(current)
    while state[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "minima")
        spread = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        spread = materialize(spread.where("a <> b").distinct(), "links")
        low = materialize(spread.groupBy("a").agg(F.min("b").alias("low")), "minima")
        joined = spread.join(low, "a")
        current = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            low.select("a", F.col("low").alias("b"))
        )
        current = materialize(current.where("a <> b").distinct(), "links")
        before, state = state, _checksum(current)
        if state == before:
            break
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
