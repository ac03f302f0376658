"""Removal of passages that occur elsewhere, by a distributed suffix sort.

A byte goes if a SPAN-byte string that covers it also starts anywhere else.
Sorting every suffix of a corpus is not needed for that. Of each SPAN-byte
window, the GRAM bytes with the smallest hash are an anchor; a repeated window
has its anchor at one and the same place in each copy. So only suffixes that
start at anchors are sorted, and of these only those whose anchor occurs twice.

The sort is a merge sort by common prefixes. Each task sorts its suffixes into
front-coded runs (what a suffix shares with the one before is not written
again). Runs are exchanged by anchor and merged by a loser tree that knows how
much of each head agrees with the last suffix it gave out, and compares on
from there. Neighbours that share an anchor then have their windows compared.

No task holds all suffixes of a very common anchor. They are split into groups;
each compares its own windows and passes on one of each kind, and those that
several groups have passed on are repeated as well.

Texts that are equal are one text of several copies, and go as a whole.
"""

from __future__ import annotations

import pickle
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.llm.common import documents, slices, stored, utf8

SPAN = 200
GRAM = 100
_LEFT = SPAN - GRAM
#: Suffixes whose windows are compared at a time. Anchors that start more are split into groups of about as many.
MEMBERS = 8_000
#: Suffixes whose windows are hashed at a time.
_HASHED = 1_000

#: A place in a text, of an anchor or a window, with the hash of what stands there and how many such places it speaks for.
_PLACE = np.dtype([("hash", "<u8"), ("text", "<i8"), ("place", "<u4"), ("n", "<u4")])

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(10).integers(1, 2**63, 256, dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(31))) * _U(0x7FB5D329728EA185)
    x = (x ^ (x >> _U(27))) * _U(0x81DADEF4BC2DD44D)
    return x ^ (x >> _U(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, _U)
    out[:1] = 1
    return np.cumprod(out, dtype=_U)


def _rolling(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each place, along the last axis."""
    n = data.shape[-1]
    sums = np.zeros((*data.shape[:-1], n + 1), _U)
    np.cumsum(_CODES[data] * _powers(_BASE, n), axis=-1, out=sums[..., 1:])
    return _mix((sums[..., size:] - sums[..., : n + 1 - size]) * _powers(_INVERSE, n + 1 - size))


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``data`` of the anchors of all windows that lie within one text, and their hashes."""
    if len(data) < SPAN:
        return np.empty(0, np.int64), np.empty(0, _U)
    grams = _rolling(data, GRAM)
    bits = int(len(data)).bit_length()
    # The place in the low bits: of equal hashes in a window, the first one counts.
    least = (grams >> _U(bits) << _U(bits)) | np.arange(len(grams), dtype=_U)
    width, wanted = 1, _LEFT + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    edges = np.zeros(len(data) + 1, np.int64)
    long = np.diff(offsets) >= SPAN
    np.add.at(edges, offsets[:-1][long], 1)
    np.add.at(edges, offsets[1:][long] - SPAN + 1, -1)
    places = np.unique((least[np.cumsum(edges)[: len(least)] > 0] & _U((1 << bits) - 1)).astype(np.int64))
    return places, grams[places]


def _packed(found: np.ndarray, parts: int) -> tuple[pa.Array, pa.Array]:
    """Places in order of their hashes as one packed array for each part of the hash space, and the parts."""
    part = (((found["hash"] >> _U(32)) * _U(parts)) >> _U(32)).astype(np.int32)
    names, starts = np.unique(part, return_index=True)
    return pa.array(names), pa.array([found[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(found)])], pa.binary())


def _unpacked(column: pa.ChunkedArray) -> np.ndarray:
    found = np.frombuffer(b"".join(x.as_py() for x in column), _PLACE)
    return found[np.lexsort((found["place"], found["text"], found["hash"]))]


def _new(found: np.ndarray, *names: str) -> np.ndarray:
    """Which rows differ from the one before in any of the fields."""
    new = np.ones(len(found), bool)
    new[1:] = np.any([found[name][1:] != found[name][:-1] for name in names], axis=0)
    return new


def _by_text(found: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Texts, and the places in each."""
    found = found[np.argsort(found["text"], kind="stable")]
    texts, starts = np.unique(found["text"], return_index=True)
    return pa.array(texts), pa.ListArray.from_arrays(pa.array(np.append(starts, len(found)).astype(np.int32)), pa.array(found["place"].astype(np.int64)))


def anchor_table(texts: DataFrame, parts: int) -> DataFrame:
    """The anchors of each slice of text, for each part of the hash space, as packed ``anchors``.

    Of an anchor that a slice holds at several places, only the first is among
    them. All of its places are repeated, and go to rows of ``text_key, places``.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = utf8(part, "text")
                places, hashes = anchors(data, offsets)
                if not len(places):
                    continue
                owner = np.searchsorted(offsets, places, side="right") - 1
                found = np.empty(len(places), _PLACE)
                found["hash"], found["place"], found["n"] = hashes, places - offsets[owner], 1
                found["text"] = np.asarray(part.column("text_key"))[owner]
                found = found[np.lexsort((found["place"], found["text"], found["hash"]))]
                found = found[_new(found, "hash", "text", "place")]  # copies of a text
                starts = np.flatnonzero(_new(found, "hash"))
                sizes = np.diff(np.append(starts, len(found)))
                known = _by_text(found[np.repeat(sizes > 1, sizes)])
                found = found[starts]
                found["n"] = sizes
                names, packed = _packed(found, parts)
                nothing, more = pa.nulls(len(names)), pa.nulls(len(known[0]))
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([names, more.cast(pa.int32())]), pa.concat_arrays([packed, more.cast(pa.binary())]),
                     pa.concat_arrays([nothing.cast(pa.int64()), known[0]]), pa.concat_arrays([nothing.cast(known[1].type), known[1]])],
                    ["part", "anchors", "text_key", "places"])

    return texts.select("text", "text_key").mapInArrow(rows, "part int, anchors binary, text_key long, places array<long>")


def _repeated(table: pa.Table, most: int) -> pa.Table:
    """Anchors that start at two places or more, as places by text, and those that start at more than ``most``.

    The latter go to rows of ``anchor, n``, where ``n`` is never less than the number of places.
    """
    found = _unpacked(table.column("anchors"))
    found = found[_new(found, "hash", "text", "place") | (found["n"] > 1)]  # copies of a text
    starts = np.flatnonzero(_new(found, "hash"))
    sizes = np.add.reduceat(found["n"].astype(np.int64), starts)
    common = found["hash"][starts].view(np.int64)[sizes > most]
    found = found[_new(found, "hash", "text", "place")]
    same = found["hash"][1:] == found["hash"][:-1]
    texts, places = _by_text(found[np.append(same, False) | np.append(False, same)])
    nothing, more = pa.nulls(len(texts), pa.int64()), pa.nulls(len(common))
    return pa.table({"text_key": pa.concat_arrays([texts, more.cast(pa.int64())]), "places": pa.concat_arrays([places, more.cast(places.type)]),
                     "anchor": pa.concat_arrays([nothing, pa.array(common)]), "n": pa.concat_arrays([nothing, pa.array(sizes[sizes > most])])})


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree on ``known`` bytes."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (differ.bit_length() + 7) // 8


Suffix = tuple[bytes, bytes, int, int]  # suffix from the anchor, bytes before it, text, place


def front_coded(suffixes: list[Suffix]) -> bytes:
    """A sorted run in which each suffix holds only what the one before lacks."""
    rows, before = [], b""
    for suffix, *rest in sorted(suffixes):
        shared = common_prefix(before, suffix)
        rows.append((shared, suffix[shared:], *rest))
        before = suffix
    return zlib.compress(pickle.dumps(rows, 5), 1)


def read_run(run: bytes) -> Iterator[tuple[int, Suffix]]:
    """Suffixes of a run with what each shares with the one before."""
    before = b""
    for shared, tail, *rest in pickle.loads(zlib.decompress(run)):
        before = before[:shared] + tail
        yield shared, (before, *rest)


def merge_runs(runs: Iterable[Iterator[tuple[int, Suffix]]]) -> Iterator[tuple[int, Suffix]]:
    """All suffixes in order, each with the length it shares with the one before.

    A loser tree: inner nodes hold the run that lost there. ``shared[r]`` is
    what the head of run ``r`` has in common with the head that beat it. Of two
    heads that lost to the same suffix, the one that shares more with it comes
    first; only heads that share equally much are compared, from there on.
    """
    runs = list(runs)
    n = len(runs)
    heads: list[Suffix | None] = [None] * n
    shared = [0] * n

    def advance(r: int) -> None:
        shared[r], heads[r] = next(runs[r], (-1, None))

    def winner(a: int, b: int) -> tuple[int, int]:
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        if heads[a] is None:
            return a, b
        x, y = heads[a][0], heads[b][0]
        both = common_prefix(x, y, shared[a])
        if x[both : both + 1] > y[both : both + 1]:
            a, b = b, a
        shared[b] = both
        return a, b

    for r in range(n):
        advance(r)
    losers, up = [0] * n, [*[0] * n, *range(n)]
    for node in range(n - 1, 0, -1):
        up[node], losers[node] = winner(up[2 * node], up[2 * node + 1])
    best = up[1] if n > 1 else 0
    while n and heads[best] is not None:
        yield shared[best], heads[best]
        advance(best)
        node = (best + n) // 2
        while node:
            best, losers[node] = winner(best, losers[node])
            node //= 2


def repeated_windows(members: list[Suffix]) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
    """``text, start, end`` of the stretches around anchors whose windows occur in two members or more.

    Also one place of each distinct window, to be compared with those of other
    members. Its ``n`` is 1 if the window occurs once here, else 2.
    """
    # Members inside one long passage have the same bytes around the anchor; those are hashed once.
    numbers: dict[tuple[bytes, bytes], int] = {}
    number = np.array([numbers.setdefault((suffix, left), len(numbers)) for suffix, left, _, _ in members])
    texts, places = np.array([m[2:] for m in members], np.int64).T
    lefts = np.array([len(left) for _, left in numbers])
    ends = np.array([len(suffix) for suffix, _ in numbers]) + _LEFT
    start = np.arange(_LEFT + 1)
    valid = (start >= _LEFT - lefts[:, None]) & (start + SPAN <= ends[:, None])
    rows = [left.rjust(_LEFT, b"\0") + suffix.ljust(SPAN, b"\0") for suffix, left in numbers]
    hashes = []
    for k in range(0, len(rows), _HASHED):
        some = np.frombuffer(b"".join(rows[k : k + _HASHED]), np.uint8).reshape(-1, _LEFT + SPAN)
        hashes.append(_mix(_rolling(some, SPAN) + start.astype(_U))[valid[k : k + _HASHED]])
    hashes = np.concatenate(hashes)
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    twice = np.zeros(len(hashes), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    flags = np.zeros((len(numbers), _LEFT + 3), np.int8)
    flags[:, 1:-1][valid] = twice
    flags[:, 1:-1] |= valid & (np.bincount(number) > 1)[:, None]
    steps = np.diff(flags, axis=1)[number]
    member, first = np.nonzero(steps == 1)
    last = np.nonzero(steps == -1)[1] - 1
    base = places[member] - _LEFT
    chosen = order[np.append(True, ~same)]
    row, at = (x[chosen] for x in np.nonzero(valid))
    windows = np.empty(len(chosen), _PLACE)
    windows["n"] = 1 + (twice[chosen] | (np.bincount(number) > 1)[row])
    row = np.unique(number, return_index=True)[1][row]
    windows["hash"], windows["text"], windows["place"] = hashes[chosen], texts[row], places[row] - _LEFT + at
    return (texts[member], base + first, base + last + SPAN), windows


def _merged(table: pa.Table, parts: int, most: int) -> pa.Table:
    """Merge the runs of one group and return the stretches to remove.

    Groups from ``parts`` on hold some of the suffixes of one anchor. Their
    windows go to packed ``windows``, for each part of the hash space.
    """
    shares = table.column("group")[0].as_py() >= parts
    spans, members, names, packed = [], [], [], []

    def compare() -> None:
        found, windows = repeated_windows(members)
        spans.append(found)
        if shares:
            for column, more in zip((names, packed), _packed(windows, parts)):
                column.append(more)
        members.clear()

    for shared, suffix in merge_runs(read_run(run.as_py()) for run in table.column("run")):
        if len(members) >= most and (shares or shared < GRAM):
            compare()
        members.append(suffix)
    compare()
    spans = [pa.array(np.concatenate(x)) for x in zip(*spans)]
    names, packed = pa.concat_arrays([pa.array([], pa.int32()), *names]), pa.concat_arrays([pa.array([], pa.binary()), *packed])
    return pa.table({name: pa.concat_arrays([x, pa.nulls(len(names), x.type)]) for name, x in zip(("text_key", "start", "end"), spans)}
                    | {name: pa.concat_arrays([pa.nulls(len(spans[0]), x.type), x]) for name, x in (("part", names), ("windows", packed))})


def _shared_windows(table: pa.Table) -> pa.Table:
    """Stretches of those windows in one part of the hash space that no comparison before has found to be repeated."""
    found = _unpacked(table.column("windows"))
    found = found[_new(found, "hash", "text", "place")]
    same = found["hash"][1:] == found["hash"][:-1]
    found = found[(np.append(same, False) | np.append(False, same)) & (found["n"] == 1)]
    found = found[np.lexsort((found["place"], found["text"]))]
    start = found["place"].astype(np.int64)
    first = _new(found, "text")
    first[1:] |= np.diff(start) > SPAN
    last = np.append(first[1:], True)[: len(found)]
    return pa.table({"text_key": found["text"][first], "start": start[first], "end": start[last] + SPAN})


def _split_groups(raw: bytes, key: int, places: list[int], split: np.ndarray) -> dict[int, int]:
    """The groups of those places whose anchor is one of ``split``."""
    at = np.array(places)
    hashes = _rolling(np.frombuffer(raw, np.uint8), GRAM)[at]
    rows = split[np.minimum(np.searchsorted(split["hash"], hashes), len(split) - 1)]
    groups = rows["first"] + _mix(_mix(at.astype(_U)) + _U(key % (1 << 64))) % rows["groups"]
    hit = rows["hash"] == hashes
    return dict(zip(at[hit].tolist(), groups[hit].tolist()))


def _runs(joined: DataFrame, parts: int, split: np.ndarray) -> DataFrame:
    """Front-coded runs of the suffixes at the given places, by group.

    All suffixes of an anchor are in one of the first ``parts`` groups, or else
    dealt over the ``groups`` from ``first`` on that ``split`` has for its ``hash``.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                by_group = defaultdict(list)
                for text, key, places in zip(*(part.column(c).to_pylist() for c in ("text", "text_key", "places"))):
                    raw = text.encode()
                    places = sorted({p for some in places for p in some})
                    apart = _split_groups(raw, key, places, split) if len(split) else {}
                    for p in places:
                        suffix = raw[p : p + SPAN]
                        group = apart[p] if p in apart else zlib.crc32(suffix[:GRAM]) % parts
                        by_group[group].append((suffix, raw[max(0, p - _LEFT) : p], key, p))
                for k, found in by_group.items():
                    yield pa.RecordBatch.from_pydict({"group": pa.array([k], pa.int32()), "run": [front_coded(found)]})

    return joined.mapInArrow(rows, "group int, run binary")


def _split(common: pd.DataFrame, parts: int, most: int) -> np.ndarray:
    """``hash, first, groups`` of the anchors that are dealt over several groups, by hash."""
    split = np.empty(len(common), [("hash", "<u8"), ("first", "<u8"), ("groups", "<u8")])
    split["hash"], split["groups"] = common["anchor"].to_numpy(np.int64).view(_U), -(-common["n"].to_numpy(np.int64) // most)
    split.sort(order="hash")
    split["first"] = parts + np.cumsum(split["groups"]) - split["groups"]
    return split


def remove_repeats(docs: DataFrame, most: int = MEMBERS) -> DataFrame:
    """Add ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` to every row.

    Null texts are empty and keep nothing. Texts under SPAN bytes stay whole.
    Rows that repeat a text are copies of it, whatever their ids. Input columns
    with the names of the added ones are replaced. Anchors that start more than
    ``most`` suffixes are compared by several tasks.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans", "text_key")
    texts = docs.withColumn("text_key", F.xxhash64(F.coalesce("text", F.lit(""))))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(max(8, size // (16 << 20)))
    # Stored, since a repeated task could see other slices and choose other places.
    table = stored(anchor_table(texts, parts), "anchors")
    repeated = stored(table.where("part is not null").groupBy("part").applyInArrow(
        lambda t: _repeated(t, most), "text_key long, places array<long>, anchor long, n long"), "repeated-anchors")
    split = _split(repeated.where("anchor is not null").select("anchor", "n").toPandas(), parts, most)
    places = table.select("text_key", "places").unionByName(repeated.select("text_key", "places")).where("text_key is not null").groupBy(
        "text_key").agg(F.collect_list("places").alias("places"))
    chosen = texts.select("text", "text_key").join(places, "text_key").dropDuplicates(["text_key"])
    found = _runs(chosen, parts, split).groupBy("group").applyInArrow(
        lambda t: _merged(t, parts, most), "text_key long, start long, end long, part int, windows binary")
    if len(split):
        found = stored(found, "compared-windows")
        shared = found.where("part is not null").groupBy("part").applyInArrow(_shared_windows, "text_key long, start long, end long")
        found = found.where("part is null").select("text_key", "start", "end").unionByName(shared)
    found = found.select("text_key", "start", "end")
    copies = texts.groupBy("text_key").agg(F.count(F.lit(1)).alias("n"), F.max(F.octet_length("text")).alias("end")).where(
        (F.col("n") > 1) & (F.col("end") >= SPAN)).select("text_key", F.lit(0).cast("long").alias("start"), F.col("end").cast("long").alias("end"))
    spans = stored(found.unionByName(copies).groupBy("text_key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")), "repeated-spans")
    made = pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])

    @F.arrow_udf("struct<kept binary, n_bytes long, n_removed long, n_spans long>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts, spans):
            raw, kept, at, runs = (text.as_py() or "").encode(), [], 0, 0
            for span in found.as_py() or ():
                if span["start"] > at or not runs:
                    runs += 1
                    kept.append(raw[at : span["start"]])
                at = max(at, span["end"])
            kept = b"".join([*kept, raw[at:]])
            rows.append({"kept": kept, "n_bytes": len(raw), "n_removed": len(raw) - len(kept), "n_spans": runs})
        return pa.array(rows, made)

    return texts.join(spans, "text_key", "left").withColumn("__cut", cut("text", "spans")).select(
        *[F.col(f"`{c}`") for c in docs.columns], "__cut.*")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document occurs elsewhere, and a digest of what is left."""
    cut = remove_repeats(documents(spark, tables_dir).select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
