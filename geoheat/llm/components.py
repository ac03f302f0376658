"""Connected components that grow as links are found."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.llm.common import stored
from geoheat.operators.components import components


def with_more_links(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` of ``components`` after more links ``a, b``; only those between components cost anything."""
    label_of = lambda end: labels.select(F.col("id").alias(end), F.col("label").alias(f"label_{end}"))
    between = links.join(label_of("a"), "a", "left").join(label_of("b"), "b", "left").select(
        F.coalesce("label_a", "a").alias("a"), F.coalesce("label_b", "b").alias("b"))
    joined = components(between)
    renamed = labels.join(joined.select(F.col("id").alias("label"), F.col("label").alias("lower")), "label", "left").select(
        "id", F.coalesce("lower", "label").alias("label"))
    return stored(renamed.unionByName(joined.join(labels, "id", "left_anti")), "labels")
