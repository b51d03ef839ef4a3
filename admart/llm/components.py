"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.llm.joins import with_group_values
from admart.sources.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (two columns, any order).

    ``component`` is the smallest node that can be reached.  Links are rewired
    to ever smaller neighbours in alternating large-star and small-star steps
    until each component is one star around its smallest node, which takes a
    number of rounds logarithmic in the graph's size, not in its diameter.
    Each round is written to shared storage.  Links of a node to itself and
    links with a NULL end add nothing.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = stored(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(a.isNotNull() & b.isNotNull() & (a != b))
        .distinct()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        edges = stored(_small_star(_large_star(edges)))
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    return (
        with_group_values(both, "node", least=F.min(F.least("node", "other")))
        .where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    around = with_group_values(edges, "high", least=F.min("low"))
    moved = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return around.select(moved.alias("high"), F.col("least").alias("low")).distinct()
