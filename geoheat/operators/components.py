"""Connected components of a link table, without bringing links to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.sources.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``id, label`` for every end of the links ``a, b``: the smallest id that can be reached.

    Each round hangs every node's neighbours under the smallest of them, first
    for larger and then for all neighbours. That keeps what is connected
    connected, at most doubles no node's links, and ends after about
    log(nodes) rounds with every node linked to its smallest one alone. Only
    one sum of each round reaches the driver.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        # Larger neighbours go under the smallest node around, itself included.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # Then each node and its smaller neighbours go under the smallest of these.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            low.select("a", F.col("low").alias("b")))
        edges = stored(small.where("a <> b").distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("label")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("label")).distinct())


def with_more_links(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` of ``components`` after more links ``a, b``; only those between components cost anything."""
    label_of = lambda end: labels.select(F.col("id").alias(end), F.col("label").alias(f"label_{end}"))
    between = links.join(label_of("a"), "a", "left").join(label_of("b"), "b", "left").select(
        F.coalesce("label_a", "a").alias("a"), F.coalesce("label_b", "b").alias("b"))
    joined = components(between)
    renamed = labels.join(joined.select(F.col("id").alias("label"), F.col("label").alias("lower")), "label", "left").select(
        "id", F.coalesce("lower", "label").alias("label"))
    return stored(renamed.unionByName(joined.join(labels, "id", "left_anti")), "labels")
