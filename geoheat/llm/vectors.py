"""Near-duplicate embeddings by navigable small-world graphs, one for each shard.

Distinct vectors are dealt over shards, and each shard gets a hierarchical
navigable small-world graph. Every vector then queries every shard. A beam
search walks the graph for a block of queries at once. A sample of queries is
checked against all vectors of the shard; while it misses links, the beam is
doubled. A query whose whole beam lies within the threshold goes on with a
wider one, so large groups are found whole. Where the beam would take longer
than comparing the query with every vector of the shard, that is done instead,
which misses nothing. Cosines are verified in double
precision, and the links' components are the duplicate groups.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.llm.common import stored
from geoheat.llm.components import components
from geoheat.sources.tables import read_table

THRESHOLD = 0.9
#: Bytes of vectors that a shard holds at most on average, and the least number of shards.
SHARD_BYTES, LEAST_SHARDS = 100 << 20, 6
#: Vectors that query at once, and the least blocks of them for which a task gets a shard's graph once.
QUERY_BLOCK, LOT_BLOCKS = 256, 32
#: Candidates that beams hold at once; the wider they are, the fewer queries go on together.
BEAM_CELLS = 1 << 19
NEIGHBORS = 16
BEAM = 48
#: A widened beam of more than one in this many vectors of a shard takes longer than a product with all of them.
WIDE_BEAM = 64
#: Queries audited in each block of each shard, and the share of their links to be found.
AUDITED, RECALL = 8, 0.98


class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 9):
        # Nodes of the upper layers come first, so a layer is a prefix of the nodes.
        levels = np.random.default_rng(seed).geometric(1 - 1 / NEIGHBORS, len(vectors)) - 1
        self.order = np.argsort(-levels, kind="stable")
        self.vectors = vectors[self.order]
        self.sizes = [int((levels >= k).sum()) for k in range(levels.max() + 1)]
        self.layers = [np.full((n, NEIGHBORS * (1 if k else 2)), -1, np.int32) for k, n in enumerate(self.sizes)]
        done = 1
        while done < len(vectors):
            end = min(len(vectors), done + min(done, QUERY_BLOCK))
            self._insert(done, end)
            done = end
        self._connect()

    def _connect(self) -> None:
        """Link nodes that no path from the entry reaches, as in tight groups whose links in were all replaced.

        Each gets a link from the nearest node within reach, in a column of its own.
        """
        links = self.layers[0] = np.pad(self.layers[0], ((0, 0), (0, 1)), constant_values=-1)
        reached, start = np.zeros(len(links), bool), 0
        while True:
            reached[start], new = True, np.array([start])
            while len(new):
                new = np.unique(links[new])
                new = new[(new >= 0) & ~reached[new]]
                reached[new] = True
            if reached.all():
                break
            start = int(np.argmin(reached))
            hosts = np.flatnonzero(reached & (links[:, -1] < 0))
            links[hosts[(self.vectors[hosts] @ self.vectors[start]).argmax()], -1] = start

    def _insert(self, start: int, end: int) -> None:
        """Link nodes ``start`` to ``end`` with those before them and with each other."""
        new = self.vectors[start:end]
        entry = np.zeros((len(new), 1), np.int64)
        for k in range(len(self.layers) - 1, -1, -1):
            found, near = self._beam(new, entry, k, BEAM)
            entry = found[:, :4]
            members = min(end, self.sizes[k]) - start
            if members <= 0:
                continue
            inside = new[:members] @ new[:members].T
            np.fill_diagonal(inside, -2)
            ids = np.hstack([found[:members], np.broadcast_to(np.arange(start, start + members), inside.shape)])
            near = np.hstack([near[:members], inside])
            best = np.argsort(-near, axis=1)[:, :BEAM]
            ids, near = np.take_along_axis(ids, best, 1), np.take_along_axis(near, best, 1)
            for q in range(members):
                chosen = self._diverse(ids[q][near[q] > -2], near[q][near[q] > -2], NEIGHBORS)
                links = self.layers[k]
                for other in chosen:
                    self._link(links, start + q, other)
                    self._link(links, other, start + q)

    def _diverse(self, ids: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
        """Candidates, nearest first, that are nearer to the node than to any one chosen before."""
        between = self.vectors[ids] @ self.vectors[ids].T
        chosen: list[int] = []
        for c in range(len(ids)):
            if not chosen or near[c] > between[c, chosen].max():
                chosen.append(c)
                if len(chosen) == most:
                    break
        return ids[chosen]

    def _link(self, links: np.ndarray, node: int, other: int) -> None:
        row = links[node]
        if other in row:
            return
        free = np.flatnonzero(row < 0)
        if len(free):
            row[free[0]] = other
            return
        ids = np.append(row, other)
        near = self.vectors[ids] @ self.vectors[node]
        best = np.argsort(-near)
        kept = self._diverse(ids[best], near[best], len(row))
        row[:] = -1
        row[: len(kept)] = kept

    def _beam(self, queries: np.ndarray, entry: np.ndarray, layer: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest nodes that a beam search finds for each query, nearest first; similarity -2 marks none."""
        links, n, rows = self.layers[layer], len(queries), np.arange(len(queries))[:, None]
        seen = np.zeros((n, len(links) + 1), bool)  # the last column stands for "no node"
        seen[:, -1] = True
        ids = np.full((n, width), -1, np.int64)
        near = np.full((n, width), -2.0)
        entry = entry[:, :width]
        ids[:, : entry.shape[1]] = entry
        near[:, : entry.shape[1]] = np.where(entry >= 0, np.einsum("qd,qed->qe", queries, self.vectors[entry]), -2)
        seen[rows, entry] = True
        open_ = ids >= 0
        active = np.arange(n)
        while len(active):
            best = np.where(open_[active], near[active], -3).argmax(axis=1)
            live = open_[active, best]
            active, best = active[live], best[live]
            if not len(active):
                break
            open_[active, best] = False
            around = links[ids[active, best]].astype(np.int64)
            fresh = ~seen[active[:, None], around]
            seen[active[:, None], around] = True
            close = np.where(fresh, np.einsum("qd,qed->qe", queries[active], self.vectors[around]), -2)
            all_near = np.hstack([near[active], close])
            top = np.argsort(-all_near, axis=1)[:, :width]
            near[active] = np.take_along_axis(all_near, top, 1)
            ids[active] = np.take_along_axis(np.hstack([ids[active], np.where(fresh, around, -1)]), top, 1)
            open_[active] = np.take_along_axis(np.hstack([open_[active], fresh]), top, 1)
        order = np.argsort(-near, axis=1)
        return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)

    def too_wide(self, width: int) -> bool:
        """Whether queries are compared with all vectors rather than by a beam of this width."""
        return width > BEAM and width * WIDE_BEAM > len(self.vectors)

    def within(self, queries: np.ndarray, threshold: float, width: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, vector) pairs found at ``threshold`` or nearer."""
        entry = np.zeros((len(queries), 1), np.int64)
        for k in range(len(self.layers) - 1, 0, -1):
            entry = self._beam(queries, entry, k, 8)[0][:, :4]
        left, out = np.arange(len(queries)), []
        while len(left):
            if self.too_wide(width):
                for part in np.split(left, range(step := max(1, BEAM_CELLS // len(self.vectors)), len(left), step)):
                    query, place = np.nonzero(queries[part] @ self.vectors.T >= threshold)
                    out.append((part[query], self.order[place]))
                break
            width, wider = min(width, len(self.vectors)), []
            for part in np.split(left, range(step := max(1, BEAM_CELLS // width), len(left), step)):
                ids, near = self._beam(queries[part], entry[part], 0, width)
                full = (near[:, -1] >= threshold) & (width < len(self.vectors))
                query, place = np.nonzero((near >= threshold) & ~full[:, None])
                out.append((part[query], self.order[ids[query, place]]))
                wider.append(part[full])
            left, width = np.concatenate(wider), width * 4
        return tuple(map(np.concatenate, zip(*out)))


def _unit(rows: pd.Series) -> np.ndarray:
    vectors = np.stack(rows.to_numpy()).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _built(shard: pd.DataFrame) -> pd.DataFrame:
    graph = pickle.dumps((shard["id"].to_numpy(), SmallWorld(_unit(shard["embedding"]))), 5)
    return pd.DataFrame({"shard": shard["shard"].iloc[:1], "graph": [graph]})


def _queried(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between blocks of queries and the graph that comes before them."""
    for frame in frames:
        for graph, ids, rows in zip(frame["graph"], frame["ids"], frame["rows"]):
            if graph is not None:
                own = world = None  # let go of the graph before, so that a task holds one at a time
                (own, world), width = pickle.loads(graph), BEAM
                continue
            # One hard block doesn't slow down all that follow.
            queries, width = _unit(pd.Series(list(rows))), max(BEAM, width // 2)
            truth = queries[:AUDITED] @ world.vectors.T >= THRESHOLD
            while True:
                query, found = world.within(queries, THRESHOLD, width)
                if (query < AUDITED).sum() >= RECALL * truth.sum() or world.too_wide(width) or width >= len(own):
                    break
                width *= 2
            a, b = np.asarray(ids)[query], own[found]
            yield pd.DataFrame({"a": a, "b": b})[a != b]


def _shard_links(nodes: DataFrame) -> DataFrame:
    """Links ``a, b`` that the graphs of all shards give for all stored ``nodes``."""
    n, size = nodes.agg(F.count(F.lit(1)), F.sum(F.size("embedding") * F.lit(8).cast("long"))).first()
    shards, blocks = max(LEAST_SHARDS, -(-(size or 0) // SHARD_BYTES)), max(1, -(-n // QUERY_BLOCK))
    # Each lot costs a copy of every graph, so there are only as many as keep all cores busy.
    cores = nodes.sparkSession.sparkContext.defaultParallelism
    lots = min(-(-blocks // LOT_BLOCKS), max(1, -(-4 * cores // shards)))
    numbers = lambda k: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(k - 1).cast("long")))
    graphs = stored(nodes.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards))).select("shard", "id", "embedding")
                    .groupBy("shard").applyInPandas(_built, "shard long, graph binary"), "graphs")
    queries = nodes.groupBy(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).alias("block")).agg(
        F.collect_list("id").alias("ids"), F.collect_list("embedding").alias("rows"))
    queries = queries.withColumn("lot", F.col("block") % lots).withColumn("shard", numbers(shards))
    # A graph goes once to each lot of query blocks, ahead of them, not along with every block.
    stream = queries.select("shard", "lot", "ids", "rows").unionByName(graphs.withColumn("lot", numbers(lots)), allowMissingColumns=True)
    return (stream.repartition("shard", "lot").sortWithinPartitions("shard", "lot", F.col("graph").isNull())
            .select("graph", "ids", "rows").mapInPandas(_queried, "a long, b long"))


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vec_id, embedding``.

    Vectors link at a cosine of THRESHOLD or more. Vectors that are null, zero,
    or hold null, infinite or NaN components link with nothing, and neither do
    rows without an id. Equal vectors are one node of the graphs and link with
    each other. All vectors must have one length.
    """
    vectors = vectors.select("vec_id", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    table = vectors.withColumn("usable", usable)
    nodes = table.where("usable").groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    nodes = stored(nodes, "vectors")
    found = stored(_shard_links(nodes), "vector-links")
    links = stored(found.unionByName(found.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "vector-links")
    groups = components(links)
    copies = nodes.select(F.col("id").alias("b"), "copies")
    linked = links.join(copies, "b").groupBy(F.col("a").alias("id")).agg(F.sum("copies").alias("others"))
    by_node = nodes.join(groups, "id", "left").join(linked, "id", "left").select(
        "embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("label", "id").alias("component_id"))
    return (
        table.where("usable").join(by_node, "embedding").select("vec_id", "n_links", "component_id")
        .unionByName(table.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
