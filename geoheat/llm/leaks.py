"""Passages of benchmark items in training documents, found with suffix arrays.

A *window* is ten words of an item in a row; an item of fewer words is one
window. A document is contaminated if it holds a window anywhere.

Every task turns the documents it reads into shards of a few MB, sorts the
shard's suffixes, and looks all suffixes of the items up in them by binary
search. What it finds are all places of every window; places that overlap join
to the longest verbatim stretches. Documents are never shuffled.

Only suffixes that start with two words with which some window starts are
sorted, since no other can hold one. Items go to the tasks in lots of at most
``LOT_BYTES`` of text, so the size of a benchmark bounds no memory; a
further lot costs a further pass over the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.llm.common import documents, slices, stored, utf8
from geoheat.sources.tables import read_table

#: Words that must agree in a row.
WINDOW = 10
#: Text of one shard and of one lot of items; about 45 bytes a word are held of either.
SHARD_BYTES = 8 << 20
LOT_BYTES = 8 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
# Words are made of digits, letters and everything beyond ASCII.
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_IN_WORD[ord("A") : ord("Z") + 1] = False
_KEY = f"S{4 * WINDOW}"


def words(batch: pa.RecordBatch, column: str = "text") -> tuple[pa.Array, np.ndarray]:
    """All words of a column in a row, A-Z in lower case, and how many each text has."""
    data, offsets = utf8(batch, column)
    data = _LOWER[data]
    inside = _IN_WORD[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    firsts = offsets[:-1][np.diff(offsets) > 0]
    starts[firsts] = inside[firsts]
    counts = np.diff(np.searchsorted(np.flatnonzero(starts), offsets))
    letters = np.ascontiguousarray(data[inside])
    bounds = np.append(np.flatnonzero(starts[inside]), len(letters)).astype(np.int64)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(letters)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers), counts


def _in_a_row(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Word codes of all texts, with a 0 after each text and a window of zeros at the end."""
    row = np.zeros(len(codes) + len(counts) + WINDOW, ">u4")
    row[np.arange(len(codes)) + np.repeat(np.arange(len(counts)), counts)] = codes
    return row


def _keys(row: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The first words of the suffixes at ``places``, as byte strings that sort like the suffixes."""
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(row, WINDOW)[places]).view(_KEY).ravel()


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


@dataclass
class Windows:
    """The distinct windows of a lot of items in sorted order, and which items have them."""

    vocabulary: pa.Array
    lowest: np.ndarray  # the window, filled up with zeros
    highest: np.ndarray  # the last suffix that starts with it
    lengths: np.ndarray
    starts: np.ndarray  # pairs of first words, sorted; single words come with a 0
    item_bounds: np.ndarray
    items: np.ndarray
    ids: list[str | None]

    @classmethod
    def of(cls, items: pa.RecordBatch) -> Windows:
        """Windows of ``item_id, text`` rows. Items without words have none."""
        found, counts = words(items)
        vocabulary = found.unique()
        codes = np.asarray(pc.index_in(found, vocabulary), np.uint32) + 1
        row = _in_a_row(codes, counts)
        first = np.cumsum(counts + 1) - counts - 1
        windows = np.where(counts > 0, np.maximum(counts - WINDOW, 0) + 1, 0)
        item = np.repeat(np.arange(len(counts)), windows)
        places = first[item] + np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
        lengths = np.minimum(counts, WINDOW)[item]
        table = np.lib.stride_tricks.sliding_window_view(row, WINDOW)[places]
        table = np.where(np.arange(WINDOW) < lengths[:, None], table, 0).astype(">u4")
        lowest, where, inverse = np.unique(table.view(_KEY).ravel(), return_index=True, return_inverse=True)
        table = table[where]
        highest = np.where(np.arange(WINDOW) < lengths[where, None], table, 2**32 - 1).astype(">u4").view(_KEY).ravel()
        pairs = np.unique(inverse.astype(np.int64) * len(counts) + item)
        bounds = np.searchsorted(pairs, np.arange(len(lowest) + 1) * len(counts))
        starts = np.unique(table[:, 0].astype(np.int64) << 32 | table[:, 1])
        ids = [None if k is None else str(k) for k in items.column("item_id").to_pylist()]
        return cls(vocabulary, lowest, highest, lengths[where], starts, bounds, pairs % max(len(counts), 1), ids)

    def find(self, shard: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list[str]]]:
        """For each text of a shard, which of its words are in a window, and the ids of the items it is from."""
        found, counts = words(shard)
        codes = pc.fill_null(pc.add(pc.index_in(found, self.vocabulary), 1), 0)
        row = _in_a_row(np.asarray(codes, np.uint32), counts)
        suffixes = self._sorted_suffixes(row)
        keys = _keys(row, suffixes)
        low = np.searchsorted(keys, self.lowest)
        times = np.searchsorted(keys, self.highest, side="right") - low
        window = np.repeat(np.arange(len(times)), times)
        places = suffixes[low[window] + np.arange(len(window)) - np.repeat(np.cumsum(times) - times, times)]
        change = np.bincount(places, minlength=len(row)) - np.bincount(places + self.lengths[window], minlength=len(row))
        hit = np.cumsum(change) > 0
        ends = np.cumsum(counts + 1)
        text = np.searchsorted(ends, places, side="right")
        pairs = np.unique(text * max(len(times), 1) + window)
        bounds = np.searchsorted(pairs, np.arange(len(counts) + 1) * max(len(times), 1))
        pairs %= max(len(times), 1)
        for k, (end, count) in enumerate(zip(ends, counts)):
            seen = [self.items[self.item_bounds[w] : self.item_bounds[w + 1]] for w in pairs[bounds[k] : bounds[k + 1]]]
            ids = {self.ids[item] for item in np.unique(np.concatenate(seen))} - {None} if seen else ()
            yield hit[end - 1 - count : end - 1], sorted(ids)

    def _sorted_suffixes(self, row: np.ndarray) -> np.ndarray:
        places = np.flatnonzero(row[:-WINDOW])
        first = row[places].astype(np.int64) << 32
        places = places[_among(first | row[places + 1], self.starts) | _among(first, self.starts)]
        return places[np.argsort(_keys(row, places), kind="stable")]


def _lots(benchmark: DataFrame) -> Iterator[Windows]:
    """The items in lots of about ``LOT_BYTES``; a longer item is a lot of its own at most."""
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    lots = size // LOT_BYTES + 1
    for lot in range(lots):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(lots)) == lot).toArrow()
        yield Windows.of(rows.combine_chunks().to_batches()[0] if rows.num_rows else pa.RecordBatch.from_pylist([], rows.schema))


Search = Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, list[str]]]]


def _mapped(docs: DataFrame, windows: Windows, work: Callable[[pa.RecordBatch, Search], pa.RecordBatch], schema) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(windows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in slices(batch, "text", SHARD_BYTES):
                yield work(shard, shared.value.find)

    return docs.mapInArrow(run, schema)


def _add_matches(shard: pa.RecordBatch, find: Search) -> pa.RecordBatch:
    """Join the words hit and the items found to those of earlier lots."""
    hits, items = [], []
    for (hit, ids), hit_before, before in zip(find(shard), shard["hits"].to_pylist(), shard["items"].to_pylist()):
        if hit_before:
            hit = hit | np.frombuffer(hit_before, bool)
        hits.append(hit.tobytes())
        items.append(sorted({*ids, *(before or ())}))
    columns = {name: shard[name] for name in shard.schema.names}
    return pa.RecordBatch.from_pydict(columns | {"hits": pa.array(hits, pa.binary()), "items": pa.array(items, pa.list_(pa.string()))})


def _report(shard: pa.RecordBatch) -> pa.RecordBatch:
    """Per document the counts, the longest stretches of words found, and the items."""
    hits = [np.frombuffer(hit, bool) for hit in shard["hits"].to_pylist()]
    edges = [np.flatnonzero(np.diff(hit, prepend=False, append=False)).reshape(-1, 2) if hit.any() else () for hit in hits]
    spans = [[{"start": int(a), "words": int(b - a)} for a, b in spans] for spans in edges]
    return pa.RecordBatch.from_pydict({
        "doc_id": shard["doc_id"],
        "n_words": pa.array(map(len, hits), pa.int64()),
        "n_hit": pa.array((int(hit.sum()) for hit in hits), pa.int64()),
        "stretches": pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "words": pa.int64()}))),
        "items": shard["items"],
    })


def matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For every document ``doc_id, n_words, n_hit, stretches, items``.

    ``stretches`` (start, words) are the longest runs of words that windows
    cover, counted in words from 0; ``n_hit`` is their total; ``items`` are the
    ids of the items whose windows occur, sorted as text.

    Null and empty texts have no words. Repeated documents each get a row, and
    a repeated item counts once. An item without an id is searched for, but has
    no id to list. An empty benchmark leaves every document clean.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text", F.lit(None).cast("binary").alias("hits"), F.lit(None).cast("array<string>").alias("items"))
    schema, lots = found.schema, list(_lots(benchmark))
    for windows in lots[:-1]:
        found = stored(_mapped(found, windows, _add_matches, schema), "leaks")
    return _mapped(found, lots[-1], lambda shard, find: _report(_add_matches(shard, find)),
                   f"doc_id {id_type}, n_words long, n_hit long, stretches array<struct<start: long, words: long>>, items array<string>")


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no window of any item, with all their columns."""
    def clean(shard: pa.RecordBatch, find: Search) -> pa.RecordBatch:
        return shard.filter(pa.array([not hit.any() for hit, _ in find(shard)], pa.bool_()))

    for windows in _lots(benchmark):
        docs = _mapped(docs, windows, clean, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each row of ``documents`` has in common with ``benchmark``: counts and a digest of the items."""
    found = matches(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
