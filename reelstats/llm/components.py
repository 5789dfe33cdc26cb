"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.tables import stored


def _closest(links: DataFrame) -> DataFrame:
    """``links`` (a, b) with ``least``, the smallest b of each a."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("least")), "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component_id (the smallest node reachable) for all nodes of ``links``.

    ``links`` has the long columns a and b; direction, repeats and links of a
    node to itself don't matter. Each step hangs all neighbours of a node
    below the smallest of them, first the larger ones, then the smaller ones,
    so the number of steps grows with the logarithm of the longest path. A
    step's links are written to the shared folder; they never outnumber the
    input's.
    """
    current = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "component-links"
    )
    state = None
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        raised = (
            _closest(both)
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
            .distinct()
        )
        lowered = _closest(raised).select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link")
        )
        current = stored(lowered.select("link.*").where("a <> b").distinct(), "component-links")
        seen = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if seen == state:
            break
        state = seen
    return current.select(F.col("a").alias("node"), F.col("b").alias("component_id")).union(
        current.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct()
    )
