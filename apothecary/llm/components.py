"""Connected components of a graph given as a table of links, computed with joins.

Alternates two steps that keep the components and shorten every path: each vertex links its
larger neighbours, then its smaller ones, to the smallest vertex it knows. It ends when every
link leads to its component's smallest vertex, after a number of rounds that grows with the
logarithm of the longest path. Links never leave the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apothecary.llm.shared_tables import written


def _relinked(links: DataFrame, larger: bool) -> DataFrame:
    """Links (a > b) after one step; ``larger`` says which neighbours are linked anew."""
    near = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger:
        near = near.union(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = near.groupBy("u").agg(F.min("v").alias("low"))
    least = least.withColumn("low", F.least("low", "u"))
    moved = near.join(least, "u").where((F.col("v") > F.col("u")) if larger else F.lit(True))
    out = moved.select(F.col("v").alias("a"), F.col("low").alias("b"))
    if not larger:
        out = out.union(least.select(F.col("u").alias("a"), F.col("low").alias("b")))
    return out.where(F.col("a") != F.col("b")).distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """For each linked vertex its component's smallest vertex: columns vertex, label.

    ``links`` has columns a and b of one ordered type, in any direction; links with a null
    end and links of a vertex to itself count for nothing.
    """
    ends = links.where(F.col("a") != F.col("b"))
    now = written(
        ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    while True:
        now = written(_relinked(_relinked(now, larger=True), larger=False), "links")
        before, mark = mark, now.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if mark == before:
            break
    lowest = now.select(F.col("b").alias("vertex"), F.col("b").alias("label")).distinct()
    return now.select(F.col("a").alias("vertex"), F.col("b").alias("label")).union(lowest)
