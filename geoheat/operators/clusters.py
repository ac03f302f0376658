"""Connected hot spots: connected components of cells under 3 x 3 x 3 adjacency.

Distributed min-label propagation with pointer jumping, written as DataFrame
joins and aggregates:

1. every cell starts labelled with the smallest cell of its block;
2. each round, a cell takes the smallest label among its neighbours, and then
   the label of that label (pointer jumping), which roughly halves the
   remaining distance to the component's minimum;
3. rounds stop when no label changes.

Each round's labels are checkpointed to the shared checkpoint folder, which
cuts the lineage so that plans stay small and a lost executor only replays
one round. Only the number of changed labels reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.operators.grid import neighbor_join

_CELL = ["x", "y", "z"]


def _label(prefix: str) -> F.Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in _CELL])


def connected_cells(cells: DataFrame) -> DataFrame:
    """Label each cell with the smallest cell of its connected component.

    ``cells`` has ``x, y, z, point_count`` (one row per cell). Returns
    ``x, y, z, cluster_x, cluster_y, cluster_z, cluster_cells, cluster_count``.
    """
    nodes = cells.select(*_CELL, "point_count")
    edges = neighbor_join(nodes).select(*_CELL, "x2", "y2", "z2").checkpoint()

    # Start from the smallest cell of each block (edges only join existing cells).
    first = F.struct(F.col("x2").alias("x"), F.col("y2").alias("y"), F.col("z2").alias("z"))
    labels = (
        edges.groupBy(*_CELL)
        .agg(F.min(first).alias("m"))
        .select(*_CELL, F.col("m.x").alias("lx"), F.col("m.y").alias("ly"), F.col("m.z").alias("lz"))
        .checkpoint()
    )

    while True:
        # Smallest label among the neighbours (the cell itself included).
        nbr = labels.select(F.col("x").alias("x2"), F.col("y").alias("y2"), F.col("z").alias("z2"),
                            F.col("lx").alias("nx"), F.col("ly").alias("ny"), F.col("lz").alias("nz"))
        spread = (
            edges.join(nbr, ["x2", "y2", "z2"])
            .groupBy(*_CELL)
            .agg(F.min(_label("n")).alias("m"))
            .select(*_CELL, F.col("m.x").alias("lx"), F.col("m.y").alias("ly"), F.col("m.z").alias("lz"))
        )
        # Pointer jumping: adopt the label of one's label.
        parent = spread.select(F.col("x").alias("lx"), F.col("y").alias("ly"), F.col("z").alias("lz"),
                               F.col("lx").alias("px"), F.col("ly").alias("py"), F.col("lz").alias("pz"))
        jumped = (
            spread.join(parent, ["lx", "ly", "lz"], "left")
            .select(*_CELL,
                    F.least(_label("l"), F.coalesce(_label("p"), _label("l"))).alias("m"))
            .select(*_CELL, F.col("m.x").alias("lx"), F.col("m.y").alias("ly"), F.col("m.z").alias("lz"))
            .checkpoint()
        )
        changed = (
            jumped.alias("n").join(labels.alias("o"), _CELL)
            .where((F.col("n.lx") != F.col("o.lx")) | (F.col("n.ly") != F.col("o.ly"))
                   | (F.col("n.lz") != F.col("o.lz")))
            .count()
        )
        labels = jumped
        if changed == 0:
            break

    sized = (
        labels.join(nodes, _CELL)
        .groupBy("lx", "ly", "lz")
        .agg(F.count(F.lit(1)).alias("cluster_cells"), F.sum("point_count").cast("bigint").alias("cluster_count"))
    )
    return labels.join(sized, ["lx", "ly", "lz"]).select(
        *_CELL,
        F.col("lx").alias("cluster_x"), F.col("ly").alias("cluster_y"), F.col("lz").alias("cluster_z"),
        F.col("cluster_cells").cast("bigint"), "cluster_count",
    )
