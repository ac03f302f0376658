"""Near-duplicate documents: a Jaccard join on word shingles by parity sketches.

A document's set is hashed into a sketch of pieces: each shingle falls into
one piece, and a piece is the XOR of its shingles. Two sets that differ in
``d`` elements differ in at most ``d`` pieces, so sets within the threshold
agree on a known number of pieces. By the pigeonhole principle two of them
share a piece among the first ``d + 1`` of each, in any order that is the same
for all documents; only those become join keys. The order puts pieces made of
a very common shingle last. The number of pieces depends on a band of set
sizes, and sets near the top of a band also take part in the next.

Candidates must pass the size ratio and a bit sketch (one parity bit per
hashed place), whose Hamming distance is never more than the number of
elements that differ. The shingles of the rest are compared.

Documents with one and the same set are one node of the join. Sets that share
a key with many others (a crowd) are not paired all with all. First each
meets one member of its largest crowd, which joins most of a large group. Then
each round compares a few members with those of other components, until no
crowd holds an untested pair between components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoheat.llm.common import documents, give_back, slices, stored, utf8
from geoheat.llm.components import components, with_more_links

WORDS = 5
#: Documents link when 100 * intersection >= PERCENT * union.
PERCENT = 75
SKETCH_BITS = 1024
#: Sets that share a key are paired directly up to this many, and in rounds beyond.
CROWD = 12
#: Members of each crowd compared with the others in the first round, and how many times more in each further one.
PIVOTS, MORE_PIVOTS = 16, 8
#: Documents sampled to find common shingles, and sampled documents that make a shingle common.
SAMPLE_DOCUMENTS, COMMON = 8_000, 4
BROADCAST_ROWS = 1_000_000
#: Shingles, of eight bytes each, whose sets are compared in one task.
BLOCK_SHINGLES = 2_000_000

_U = np.uint64
_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z as a-z
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads the bits of 64-bit integers."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, ascending, in one array, and its ``n + 1`` offsets.

    ``data, offsets`` hold the texts in UTF-8. Words are runs of bytes other
    than white space, with A-Z lower-cased. A text of fewer words than a
    shingle has one element, all of them; one without words has none.
    """
    n = len(offsets) - 1
    inside = ~_SPACE[data]
    before = np.empty_like(inside)
    before[1:], before[:1] = inside[:-1], False
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    before[firsts] = False  # a word never runs on from the text before
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[:-1], after[-1:] = inside[1:], False
    after[firsts[firsts > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    if not len(starts):
        return np.empty(0, _U), np.zeros(n + 1, np.int64)
    # Polynomial hash of each word: one pass by place in the word.
    words, place, live = np.zeros(len(starts), _U), starts.copy(), np.arange(len(starts))
    while len(live):
        words[live] = words[live] * _U(_MULTIPLIER) + _BYTE_CODES[data[place[live]]]
        place[live] += 1
        live = live[place[live] < ends[live]]
    words = _mix(words)
    document = np.searchsorted(offsets, starts, side="right") - 1
    count = np.bincount(document, minlength=n)
    first = np.cumsum(count) - count
    hashes = np.zeros(len(words), _U)
    size = np.minimum(count, WORDS)[document]
    for k in range(WORDS):
        at = np.minimum(np.arange(len(words)) + k, len(words) - 1)
        hashes = np.where(k < size, hashes * _U(_MULTIPLIER) + words[at], hashes)
    whole = np.arange(len(words)) - first[document] <= np.maximum(count[document] - WORDS, 0)
    hashes, document = _mix(hashes[whole] + size[whole].astype(_U)), document[whole]
    order = np.lexsort((hashes, document))
    hashes, document = hashes[order], document[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(np.bincount(document[new], minlength=n))])


def set_ids(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit id of each set; sets are equal if their ids are."""
    total = np.concatenate([np.zeros(1, _U), np.cumsum(_mix(hashes ^ _U(7)), dtype=_U)])
    return _mix(total[offsets[1:]] - total[offsets[:-1]] + np.diff(offsets).astype(_U)).view(np.int64)


def bit_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of SKETCH_BITS parity bits, packed into 64-bit integers, for each set."""
    n = len(offsets) - 1
    row = np.repeat(np.arange(n), np.diff(offsets))
    hits = np.bincount(row * SKETCH_BITS + (hashes % _U(SKETCH_BITS)).astype(np.int64), minlength=n * SKETCH_BITS)
    return np.packbits((hits & 1).astype(np.uint8).reshape(n, SKETCH_BITS), axis=1).view(np.int64)


def wide_sketches(hashes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray | None]:
    """Parity bits of sets too large for SKETCH_BITS: at least one bit for each shingle, a power of two in all.

    The halves of such a sketch, XORed, are the sketch of half the width.
    """
    out = []
    for start, end in zip(offsets, offsets[1:]):
        if end - start <= SKETCH_BITS:
            out.append(None)
            continue
        bits = 1 << int(end - start - 1).bit_length()
        hits = np.bincount((hashes[start:end] & _U(bits - 1)).astype(np.int64), minlength=bits)
        out.append(np.packbits((hits & 1).astype(np.uint8)).view(np.int64))
    return out


def _bands(size: int) -> list[int]:
    """Upper ends of the size bands (powers of four) in which a set can meet a partner at least as large."""
    own = 4
    while own < size:
        own *= 4
    return [own, own * 4] if size * 100 > own * PERCENT else [own]


def join_keys(hashes: np.ndarray, band: int, common: np.ndarray) -> np.ndarray:
    """The pieces of one set's sketch that serve as join keys in a band."""
    size = len(hashes)
    # Sets a and b with 100 |a & b| >= P |a | b| differ in at most (100 - P) / (100 + P) (|a| + |b|) elements.
    partner = size * 100 // PERCENT
    differing = (100 - PERCENT) * (size + partner) // (100 + PERCENT)
    if band <= 256:
        pieces = hashes  # each shingle has a piece of its own
    else:
        # Ascending hashes fall into ascending pieces.
        piece = ((hashes >> _U(32)) * _U(band)) >> _U(32)
        pieces = np.bitwise_xor.reduceat(hashes, np.flatnonzero(np.diff(piece, prepend=_U(band))))
        if len(pieces) <= differing:
            pieces = hashes
    keys = _mix(pieces + _U(band))
    if len(common):
        at = np.minimum(np.searchsorted(common, pieces), len(common) - 1)
        rank = np.where(common[at] == pieces, 1, 0)
        return keys[np.lexsort((keys, rank))[: differing + 1]]
    return np.partition(keys, differing)[: differing + 1] if differing < size - 1 and differing < len(keys) else keys


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    give_back(state=True)
    for batch in batches:
        for part in slices(batch, "text"):
            yield part, *shingle_sets(*utf8(part, "text"))


def set_table(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_id, sketch, wide`` for each document; ``wide`` is null for small sets."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, hashes, offsets in _sets(batches):
            words = pa.array(bit_sketches(hashes, offsets).ravel())
            places = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * (SKETCH_BITS // 64))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(set_ids(hashes, offsets)), pa.ListArray.from_arrays(places, words),
                 pa.array(wide_sketches(hashes, offsets), pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "sketch", "wide"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_id long, sketch array<long>, wide array<long>")


def common_shingles(docs: DataFrame, n_docs: int) -> np.ndarray:
    """Shingles found in several documents of a bounded sample. They only steer the order of keys."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found, _ in _sets(batches):
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["hash"])

    share = min(1 << 20, (SAMPLE_DOCUMENTS << 20) // max(1, n_docs) + 1)
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share).select("text")
    counted = sample.mapInArrow(hashes, "hash long").groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= COMMON)
    top = counted.orderBy(F.desc("n"), "hash").limit(200_000).select("hash").toPandas()["hash"]
    return np.sort(top.to_numpy(np.int64).view(_U))


def keyed_sets(docs: DataFrame, common: np.ndarray, parts: int) -> DataFrame:
    """Join keys and set ids as packed arrays, one row for each part of the key space and slice of text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes, offsets in _sets(batches):
            keys, owners = [], []
            for k, owner in enumerate(set_ids(hashes, offsets)):
                own = hashes[offsets[k] : offsets[k + 1]]
                for band in _bands(len(own)) if len(own) else ():
                    keys.append(join_keys(own, band, common))
                    owners.append(np.full(len(keys[-1]), owner))
            if keys:
                keys, owners = np.concatenate(keys), np.concatenate(owners)
                part = ((keys >> _U(32)) * _U(parts)) >> _U(32)
                order = np.argsort(part, kind="stable")
                found, starts = np.unique(part[order], return_index=True)
                ends = [*starts[1:], len(order)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.astype(np.int32)), pa.array([keys[order[a:b]].tobytes() for a, b in zip(starts, ends)]),
                     pa.array([owners[order[a:b]].tobytes() for a, b in zip(starts, ends)])], ["part", "keys", "sets"])

    return docs.select("text").mapInArrow(rows, "part int, keys binary, sets binary")


def _meetings(table: pa.Table) -> pa.Table:
    """Sets that share a key in one part: pairs from small groups, members of crowds."""
    joined = lambda name, kind: np.frombuffer(b"".join(x.as_py() for x in table.column(name)), kind)
    keys, sets = joined("keys", _U), joined("sets", np.int64)
    order = np.lexsort((sets, keys))
    keys, sets = keys[order], sets[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1])
    keys, sets = keys[new], sets[new]
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ _U(1)))
    sizes = np.diff(np.append(starts, len(keys)))
    pairs, crowds = [np.empty((0, 2), np.int64)], {}
    for size in range(2, CROWD + 1):
        rows = sets[starts[sizes == size][:, None] + np.arange(size)]
        left, right = np.triu_indices(size, 1)
        pairs.append(np.stack([rows[:, left].ravel(), rows[:, right].ravel()], axis=1))
    for start, size in zip(starts[sizes > CROWD], sizes[sizes > CROWD]):
        members = sets[start : start + size]
        crowds[int(_mix(np.add.reduce(_mix(members.view(_U)))[None])[0].view(np.int64))] = members
    pairs = np.unique(np.concatenate(pairs), axis=0)
    ids = np.repeat(np.fromiter(crowds, np.int64, len(crowds)), [len(m) for m in crowds.values()])
    members = np.concatenate([*crowds.values(), np.empty(0, np.int64)])
    nothing = pa.nulls(len(pairs), pa.int64())
    return pa.table({"crowd": pa.concat_arrays([nothing, pa.array(ids)]),
                     "a": np.concatenate([pairs[:, 0], members]),
                     "b": pa.concat_arrays([pa.array(pairs[:, 1]), pa.nulls(len(ids), pa.int64())])})


def _near(a: str, b: str) -> F.Column:
    """Whether the sizes and sketches of the sets ``a`` and ``b`` leave room for a link."""
    n_a, n_b = F.col(f"n_{a}"), F.col(f"n_{b}")
    differing = sum((F.bit_count(F.col(f"sketch_{a}")[k].bitwiseXOR(F.col(f"sketch_{b}")[k])) for k in range(SKETCH_BITS // 64)), F.lit(0))
    return (F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * PERCENT) & (differing * (100 + PERCENT) <= (n_a + n_b) * (100 - PERCENT))


def _side(sets: DataFrame, name: str) -> DataFrame:
    return sets.select(F.col("set_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))


def _near_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` that pass the sketch test, with the sizes ``n_a, n_b``."""
    return pairs.join(_side(sets, "a"), "a").join(_side(sets, "b"), "b").where(_near("a", "b")).select("a", "b", "n_a", "n_b")


def _near_when_wide(near: DataFrame, sets: DataFrame) -> DataFrame:
    """Of the pairs ``a, b, n_a, n_b``, those whose wide sketches leave room for a link too.

    Most sketches of SKETCH_BITS are alike for large sets. Pairs with a small set pass.
    """
    large = F.least("n_a", "n_b") > SKETCH_BITS
    pairs = near.where(large)
    for end in ("a", "b"):
        pairs = pairs.join(sets.where("wide is not null").select(F.col("set_id").alias(end), F.col("wide").alias(f"wide_{end}")), end)
    width = F.least(F.size("wide_a"), F.size("wide_b"))
    xor = lambda x, y: x.bitwiseXOR(y)
    # Sizes that can link differ by a third at most, so one sketch is at most twice as wide.
    folded = [F.when(F.size(wide) > width, F.zip_with(F.slice(wide, 1, width), F.slice(wide, width + 1, width), xor)).otherwise(F.col(wide))
              for wide in ("wide_a", "wide_b")]
    differing = F.aggregate(F.zip_with(*folded, xor), F.lit(0), lambda total, word: total + F.bit_count(word))
    pairs = pairs.where(differing * (100 + PERCENT) <= (F.col("n_a") + F.col("n_b")) * (100 - PERCENT))
    columns = ["a", "b", "n_a", "n_b"]
    return near.where(~large).select(columns).unionByName(pairs.select(columns))


def _links(pairs: pa.Table, shingles: pa.Table) -> pa.Table:
    """Of the pairs of one block, those that link; ``shingles`` holds each of their sets once."""
    hashes = {k: np.frombuffer(row.as_buffer(), _U) for k, row in zip(shingles["set_id"].to_pylist(), shingles["hashes"])}
    keep = []
    for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist()):
        left, right = hashes[a], hashes[b]
        both = len(np.intersect1d(left, right, assume_unique=True))
        keep.append(100 * both >= PERCENT * (len(left) + len(right) - both))
    return pairs.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _in_blocks(near: DataFrame) -> DataFrame:
    """``block, a, b``: pairs dealt so that few sets are needed in more than one block.

    Sets go where their smallest partner is, since near copies of one text have
    most partners in common. A group too large for a block is cut into a grid.
    """
    ends = near.select(F.inline(F.array(
        F.struct(F.col("a").alias("set"), F.col("n_a").alias("n"), F.col("a").alias("home")),
        F.struct(F.col("b").alias("set"), F.col("n_b").alias("n"), F.col("a").alias("home")))))
    homes = ends.groupBy("set").agg(F.min("home").alias("home"), F.first("n").alias("n"))
    homes = stored(homes, "homes")
    volume = homes.agg(F.sum("n")).first()[0] or 0
    cuts = homes.groupBy("home").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("cuts"))
    placed = near.join(homes.select(F.col("set").alias("a"), "home"), "a").join(cuts, "home")
    cell = lambda end: F.pmod(F.xxhash64(end), F.col("cuts"))
    block = F.pmod(F.xxhash64("home", cell("a"), cell("b")), F.lit(volume // BLOCK_SHINGLES + 8))
    return placed.select(block.alias("block"), "a", "b")


def _verified(near: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Of stored pairs ``a, b, n_a, n_b`` of set ids and sizes, those that link."""
    near = stored(_near_when_wide(near, sets), "likely-pairs")

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes, offsets in _sets(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(set_ids(hashes, offsets)), pa.array([hashes[s:e].tobytes() for s, e in zip(offsets, offsets[1:])], pa.binary())],
                ["set_id", "hashes"])

    wanted = stored(near.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(sets, "set_id").select("doc_id"), "compared")
    chosen = docs.join(F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted, "doc_id").select("text")
    shingles = stored(chosen.mapInArrow(own, "set_id long, hashes binary").dropDuplicates(["set_id"]), "shingles")
    pairs = stored(_in_blocks(near), "blocks")
    needed = pairs.select(F.col("block").alias("needed_in"), F.explode(F.array("a", "b")).alias("set_id")).distinct().join(shingles, "set_id")
    links = pairs.groupBy("block").cogroup(needed.groupBy("needed_in")).applyInArrow(_links, "a long, b long")
    return stored(links, "set-links")


def _first_pairs(crowds: DataFrame) -> DataFrame:
    """One pair for each set in a crowd: with the lowest member of the largest crowd it is in."""
    sizes = crowds.groupBy("crowd").agg(F.count(F.lit(1)).alias("size"), F.min("a").alias("pivot"))
    met = crowds.join(sizes, "crowd").groupBy("a").agg(F.max_by("pivot", F.struct("size", "pivot")).alias("pivot"))
    return met.where("a <> pivot").select(F.least("a", "pivot").alias("a"), F.greatest("a", "pivot").alias("b")).distinct()


def _crowd_pairs(crowds: DataFrame, labels: DataFrame, sets: DataFrame, pivots: int) -> tuple[DataFrame, DataFrame]:
    """Near pairs of ``pivots`` members with those of other components, and the crowds without the pivots."""
    labelled = crowds.join(labels, crowds.a == labels.id, "left").select("crowd", "a", F.coalesce("label", "a").alias("label"))
    open_ = labelled.groupBy("crowd").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high").select("crowd")
    sizes = labelled.groupBy("crowd", "label").agg(F.count(F.lit(1)).alias("of_label"))
    ranked = labelled.join(open_, "crowd").join(sizes, ["crowd", "label"]).withColumn(
        "rank", F.row_number().over(Window.partitionBy("crowd").orderBy("of_label", "a")))
    ranked = stored(ranked.join(_side(sets, "a"), "a"), "crowds")
    chosen = ranked.where(F.col("rank") <= pivots).select(
        "crowd", F.col("a").alias("pivot"), F.col("label").alias("pivot_label"), F.col("n_a").alias("n_pivot"), F.col("sketch_a").alias("sketch_pivot"))
    # The sketch test is part of the join, so pairs that can't link are never rows.
    ends = [F.struct(F.col(end).alias("set"), F.col(f"n_{end}").alias("n")) for end in ("a", "pivot")]
    pairs = ranked.join(chosen, (ranked.crowd == chosen.crowd) & (F.col("label") != F.col("pivot_label")) & _near("a", "pivot")).select(
        F.least(*ends).alias("low"), F.greatest(*ends).alias("high"))
    pairs = pairs.select(F.col("low.set").alias("a"), F.col("high.set").alias("b"), F.col("low.n").alias("n_a"), F.col("high.n").alias("n_b")).distinct()
    return pairs, ranked.where(F.col("rank") > pivots).select("crowd", "a")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    Documents link when their sets of five-word shingles have a Jaccard
    similarity of PERCENT / 100 or more; ``component_id`` is the smallest
    ``doc_id`` that links lead to. Null texts and texts without words have an
    empty set and link with nothing, not even with each other. Rows that
    repeat an id count as documents of their own with that id.
    """
    docs = docs.select("doc_id", "text")
    table = stored(set_table(docs), "sets")
    n_docs = table.count()
    sets = table.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"), F.first("wide").alias("wide"))
    sets = stored(sets, "distinct-sets")
    volume = table.agg(F.sum("n_shingles")).first()[0] or 0
    parts = max(8, volume // 2_000_000)
    keyed = keyed_sets(docs, common_shingles(docs, n_docs), parts)
    met = stored(keyed.groupBy("part").applyInArrow(_meetings, "crowd long, a long, b long"), "meetings")
    crowds, pivots = met.where("crowd is not null").select("crowd", "a").distinct(), PIVOTS
    pairs = met.where("crowd is null").select("a", "b").unionByName(_first_pairs(crowds)).distinct()
    labels = components(_verified(stored(_near_pairs(pairs, sets), "near-pairs"), sets, docs))
    while not crowds.isEmpty():
        pairs, crowds = _crowd_pairs(crowds, labels, sets, pivots)
        pairs = stored(pairs, "near-pairs")
        if not pairs.isEmpty():
            labels = with_more_links(labels, _verified(pairs, sets, docs))
        pivots *= MORE_PIVOTS

    lowest = labels.join(sets, F.col("id") == F.col("set_id")).groupBy("label").agg(F.min("doc_id").alias("component"))
    groups = labels.join(lowest, "label").select(F.col("id").alias("set_id"), "component")
    members = sets.select("set_id", F.col("doc_id").alias("lowest")).join(groups, "set_id", "left").select(
        "set_id", F.coalesce("component", "lowest").alias("component_id"))
    return (
        table.where("n_shingles > 0").join(members, "set_id").select("doc_id", "n_shingles", "component_id")
        .unionByName(table.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(documents(spark, tables_dir))
