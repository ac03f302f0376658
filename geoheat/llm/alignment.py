"""How two tokenizers cut the same texts: groups of tokens that cover the same bytes.

Both token rows of a text are laid over its bytes. Wherever a token of each ends
at the same byte, a group closes. Tokens that overlap are *linked*; how often
each pair of ids is linked in the whole corpus tells which ids stand for each other.

Long texts are cut into ranges of ``CHUNK_BYTES``, aligned in different tasks. A
range yields a *fragment*: tokens up to its first common end (the open prefix),
closed groups, and tokens after its last common end (the open suffix). Fragments
that follow each other compose into one, in any grouping, so a tree of Spark
tasks puts a text together again. A token belongs to the range it ends in; to
find the tokens at its edges, a range is read on to the next white space.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import pickle
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoheat.llm.common import documents, give_back, kept, slices, stored
from geoheat.llm.tokens import LETTERS, PLAIN, SPACES, ChunkEncoder, tokenizer_path

CHUNK_BYTES = 1 << 16
#: Distinct chunks of text that a Python worker keeps, about 250 bytes each, and text that it takes up at a time.
KNOWN_CHUNKS = 100_000
TEXT_BYTES = 1 << 20
#: Fragments that one task composes into one.
FAN_IN = 16
#: Pairs of ids whose counts are sent to the tasks at a time, 17 bytes each.
LOT_PAIRS = 4_000_000

# Both tokenizers end a token before a space that follows a letter or a sign.
_SAFE_CUT = re.compile(rb"(?:[!-~]|[\xC3-\xDF][\x80-\xBF])(?= )")


@dataclass
class Tokens:
    """Ids and the bytes where they end, in order."""

    ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    ends: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def __getitem__(self, part: slice) -> Tokens:
        return Tokens(self.ids[part], self.ends[part])

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(np.concatenate([self.ids, other.ids]), np.concatenate([self.ends, other.ends]))


@functools.cache
def _decimals() -> pa.Array:
    """All ids below 2^17 as decimal text, each followed by a comma, a bar and a semicolon."""
    return pa.array([f"{k}{mark}".encode() for k in range(1 << 17) for mark in ",|;"], pa.large_binary())


class Groups:
    """The groups of two token rows over the same bytes, up to their last common end."""

    def __init__(self, a: Tokens, b: Tokens):
        # A stable sort merges two sorted rows in one go.
        overlaps = np.sort(np.concatenate([a.ends, b.ends]), kind="stable")
        common = np.append(overlaps[1:] == overlaps[:-1], False)[: len(overlaps)]
        self.ends, overlaps = overlaps[common], overlaps[~common]
        #: How many tokens of each row and how many links come before each group.
        self.a_before = np.append(0, np.searchsorted(a.ends, self.ends, side="right"))
        self.b_before = np.append(0, np.searchsorted(b.ends, self.ends, side="right"))
        self.links_before = self.a_before + self.b_before - np.arange(len(self.a_before))
        a, b = a[: self.a_before[-1]], b[: self.b_before[-1]]
        # Each end of a token of either row ends an overlap.
        overlaps = overlaps[: self.links_before[-1]]
        self.links = np.stack([a.ids[np.searchsorted(a.ends, overlaps)], b.ids[np.searchsorted(b.ends, overlaps)]], 1).astype("<u4")
        self._write(a, b)

    def _write(self, a: Tokens, b: Tokens) -> None:
        a_group = np.repeat(np.arange(len(self.ends)), np.diff(self.a_before))
        b_group = np.repeat(np.arange(len(self.ends)), np.diff(self.b_before))
        row = np.empty(len(a.ids) + len(b.ids), np.int64)
        row[np.arange(len(a.ids)) + self.b_before[a_group]] = a.ids * 3
        row[np.arange(len(b.ids)) + self.a_before[b_group + 1]] = b.ids * 3
        row[self.a_before[1:] + self.b_before[:-1] - 1] += 1
        row[self.a_before[1:] + self.b_before[1:] - 1] += 2
        written = _decimals().take(pa.array(row)) if len(row) else pa.array([], pa.large_binary())
        _, offsets, data = written.buffers()
        offsets = np.frombuffer(offsets, np.int64) if len(row) else np.zeros(1, np.int64)
        self.whole_text, self.text_before = data or b"", offsets[self.a_before + self.b_before]

    def text(self, first: int, last: int) -> bytes:
        """Groups ``first`` to ``last`` (exclusive) as ``a1,a2|b1;``."""
        start, end = self.text_before[first], self.text_before[last]
        return bytes(memoryview(self.whole_text)[start:end])


@dataclass
class Fragment:
    """What is known of a range of bytes; ``closed`` tells whether any common end lies in it.

    Without one, all tokens are in the prefix. ``same`` is false if the tokens
    don't spell the text.
    """

    prefix: tuple[Tokens, Tokens] = field(default_factory=lambda: (Tokens(), Tokens()))
    closed: bool = False
    counts: tuple[int, int, int] = (0, 0, 0)
    text: bytes = b""
    links: bytes = b""
    suffix: tuple[Tokens, Tokens] = field(default_factory=lambda: (Tokens(), Tokens()))
    same: bool = True

    @classmethod
    def of(cls, a: Tokens, b: Tokens, same: bool = True) -> Fragment:
        """The fragment of the tokens that end in a range."""
        groups = Groups(a, b)
        n = len(groups.ends)
        if not n:
            return cls((a, b), same=same)
        a1, b1, an, bn = groups.a_before[1], groups.b_before[1], groups.a_before[n], groups.b_before[n]
        links = groups.links[groups.links_before[1] :].tobytes()
        return cls((a[:a1], b[:b1]), True, (int(an - a1), int(bn - b1), n - 1), groups.text(1, n), links, (a[an:], b[bn:]), same)

    def __add__(self, right: Fragment) -> Fragment:
        same = self.same and right.same
        if not right.closed:
            open_end = self.suffix if self.closed else self.prefix
            joined = tuple(x + y for x, y in zip(open_end, right.prefix))
            if not self.closed:
                return Fragment(joined, same=same)
            return Fragment(self.prefix, True, self.counts, self.text, self.links, joined, same)
        if not self.closed:
            prefix = tuple(x + y for x, y in zip(self.prefix, right.prefix))
            return Fragment(prefix, True, right.counts, right.text, right.links, right.suffix, same)
        middle = Groups(*(x + y for x, y in zip(self.suffix, right.prefix)))
        counts = (int(middle.a_before[-1]), int(middle.b_before[-1]), len(middle.ends))
        return Fragment(
            self.prefix, True, tuple(map(sum, zip(self.counts, counts, right.counts))),
            self.text + middle.text(0, len(middle.ends)) + right.text, self.links + middle.links.tobytes() + right.links, right.suffix, same)


#: A text starts at a common end.
START = Fragment(closed=True)


def compose(fragments: Iterable[Fragment]) -> Fragment:
    return functools.reduce(Fragment.__add__, fragments)


def _keys(links: np.ndarray) -> np.ndarray:
    """One number for each pair of ids."""
    return links[:, 0].astype(np.int64) << 32 | links[:, 1]


class Aligner:
    """Both tokenizers, and what is known of the chunks of text seen so far.

    Neither tokenizer joins anything across white space, nor across the end of a
    word of plain letters, so both end a token there. A text's groups are those
    of its chunks in a row, and each distinct chunk is aligned once.
    """

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor

        self._bytewise = ChunkEncoder(byte_path, plain=True)
        self._pieces = model = SentencePieceProcessor(model_file=piece_path)
        pieces = [model.id_to_piece(k) for k in range(model.get_piece_size())]
        over_word_end = re.compile(rf"[{LETTERS}][!-/:-@\[-`{{-~]").search
        texts = [p for k, p in enumerate(pieces) if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k))]
        words = "" if any(map(over_word_end, texts)) else rf" ?{PLAIN}|"
        self._split = re.compile(rf"[{SPACES}]{{2,}}[^{SPACES}]*|{words} ?[^{SPACES}]+|[{SPACES}][^{SPACES}]*").findall
        spelt = [bytes([int(p[3:5], 16)]) if model.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
        self._spelling = pa.array(self._bytewise.token_bytes(), pa.large_binary()), pa.array(spelt, pa.large_binary())
        self._known: dict[str, int] = {}
        self._counts = np.empty((0, 3), np.int64)
        self._texts = self._links = pa.array([], pa.large_binary())
        self._uses = np.empty(0, np.int64)
        self._odd_links: list[bytes] = []

    def __len__(self) -> int:
        return len(self._known)

    def _keep(self, kept: np.ndarray) -> None:
        """Renumber the chunks to keep; their uses start from 0."""
        place = np.full(len(self._uses) + 1, -2)  # the last entry is for chunks that aren't spelt
        place[kept] = np.arange(len(kept))
        self._known = {chunk: int(place[k]) for chunk, k in self._known.items() if place[k] >= 0}
        self._counts = self._counts[kept]
        self._texts, self._links = self._texts.take(pa.array(kept)), self._links.take(pa.array(kept))
        self._uses = np.zeros(len(kept), np.int64)

    def _piece_ids(self, texts: list[str]) -> list[list[int]]:
        """Ids of texts and chunks. The model puts a space before each, so one that has none is put on a new line."""
        given = [text[1:] if text[:1] == " " else "\n" + text for text in texts]
        ids = self._pieces.encode(given, num_threads=1)
        space = [self._pieces.piece_to_id("▁")]
        return [space if text == " " else k if text[:1] == " " else k[2:] for text, k in zip(texts, ids)]

    def tokens(self, texts: list[str], chunks: bool = False) -> tuple[Tokens, Tokens, np.ndarray]:
        """Tokens of both kinds over all texts in a row, and which texts they spell. Others have no tokens."""
        raw = [text.encode() for text in texts]
        same, found = np.ones(len(texts), bool), []
        bytewise = self._bytewise.encode_chunks(texts) if chunks else self._bytewise.encode_whole(texts)
        for encoded, spelling in zip((bytewise, self._piece_ids(texts)), self._spelling):
            sizes = np.array([len(ids) for ids in encoded], np.int64)
            ids = np.fromiter(itertools.chain.from_iterable(encoded), np.int64, sizes.sum())
            joined, ends = _data(spelling.take(pa.array(ids)))
            bounds = ends[np.append(0, np.cumsum(sizes))].tolist()
            same &= [joined[i:j] == text for i, j, text in zip(bounds, bounds[1:], raw)]
            found.append((ids, ends[1:], np.array(bounds[:-1], np.int64), np.repeat(np.arange(len(texts)), sizes)))
        lengths = np.where(same, [len(text) for text in raw], 0)
        starts, rows = np.cumsum(lengths) - lengths, []
        for ids, ends, begins, text in found:
            kept = same[text]
            rows.append(Tokens(ids[kept], (ends - begins[text] + starts[text])[kept]))
        return *rows, same

    def _learn(self, chunks: list[str]) -> None:
        a, b, same = self.tokens(chunks, chunks=True)
        groups = Groups(a, b)
        # Chunks that aren't spelt keep the index -1: their texts are aligned whole.
        good = np.flatnonzero(same)
        ends = np.cumsum([len(chunks[k].encode()) for k in good])
        bounds = np.append(0, np.searchsorted(groups.ends, ends) + 1)
        index = np.full(len(chunks), -1)
        index[good] = len(self._counts) + np.arange(len(good))
        self._known.update(zip(chunks, index.tolist()))
        columns = groups.a_before, groups.b_before, np.arange(len(groups.ends) + 1)
        self._counts = np.concatenate([self._counts, np.stack([np.diff(c[bounds]) for c in columns], 1)])
        self._texts = pa.concat_arrays([self._texts, _cut_up(groups.whole_text, groups.text_before[bounds])])
        self._links = pa.concat_arrays([self._links, _cut_up(groups.links, 8 * groups.links_before[bounds])])
        self._uses = np.append(self._uses, np.zeros(len(good), np.int64))

    def align(self, texts: list[str]) -> Iterator[tuple[tuple[int, int, int], bytes, bytes]]:
        """Counts, groups as text, and links of each text. Texts should be a few MB at most."""
        split = [self._split(text) for text in texts]
        self._learn(list(set(itertools.chain.from_iterable(split)).difference(self._known)))
        known = self._known
        rows = [np.array([known[chunk] for chunk in chunks], np.int64) for chunks in split]
        whole = [bool(len(row)) and row.min() < 0 for row in rows]
        rows = [row[:0] if odd else row for row, odd in zip(rows, whole)]
        index = np.concatenate(rows)
        self._uses += np.bincount(index, minlength=len(self._uses))
        bounds = np.cumsum([0, *map(len, rows)])
        counts = np.concatenate([np.zeros((1, 3), np.int64), self._counts[index].cumsum(0)])
        counts = np.diff(counts[bounds], axis=0).tolist()
        columns = [_data(column.take(pa.array(index))) for column in (self._texts, self._links)]
        parts = [[data[i:j] for i, j in itertools.pairwise(ends[bounds].tolist())] for data, ends in columns]
        for text, odd, count, written, links in zip(texts, whole, counts, *parts):
            if odd:
                a, b, _ = self.tokens([text])
                done = START + Fragment.of(a, b)
                self._odd_links.append(done.links)
                count, written, links = done.counts, done.text, done.links
            yield count, written, links

    def link_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """How often each pair was linked since the last call. If too many chunks are known, those used once go."""
        used = np.flatnonzero(self._uses)
        links, bounds = _data(self._links.take(pa.array(used)))
        pairs = np.frombuffer(b"".join([links, *self._odd_links]), "<u4").reshape(-1, 2)
        times = np.ones(len(pairs), np.int64)
        sizes = np.diff(bounds) // 8
        times[: sizes.sum()] = np.repeat(self._uses[used], sizes)
        self._odd_links = []
        if len(self._known) > KNOWN_CHUNKS:
            self._keep(np.flatnonzero(self._uses > 1))
        self._uses[:] = 0
        keys, inverse = np.unique(_keys(pairs), return_inverse=True)
        return keys, np.bincount(inverse, times, len(keys)).astype(np.int64)


def _cut_up(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])


def _data(parts: pa.Array) -> tuple[bytes, np.ndarray]:
    """All values of an array that ``take`` has made, in a row, and the bounds between them."""
    _, bounds, data = parts.buffers()
    if not len(parts) or data is None:
        return b"", np.zeros(len(parts) + 1, np.int64)
    bounds = np.frombuffer(bounds, np.int64)[: len(parts) + 1]
    return data.to_pybytes()[: bounds[-1]], bounds


_COLUMNS = "n_a long, n_b long, n_groups long, groups_sha256 string, links binary, pair long, times long"
_NAMES = [column.split()[0] for column in _COLUMNS.split(", ")]
Batches = Iterator[pa.RecordBatch]


def _results(ids: pa.Array, name: str, found: Iterable[tuple[tuple[int, int, int], bytes, bytes]]) -> pa.RecordBatch:
    """Rows of texts; ``pair`` and ``times`` are null."""
    counts, texts, links = zip(*found)
    digests = [hashlib.sha256(text[:-1]).hexdigest() if text else "" for text in texts]
    columns = [*(pa.array(c, pa.int64()) for c in zip(*counts)), pa.array(digests, pa.string()), pa.array(links, pa.binary())]
    return pa.RecordBatch.from_arrays([ids, *columns, *[pa.nulls(len(ids), pa.int64())] * 2], names=[name, *_NAMES])


def _pair_rows(pairs: np.ndarray, times: np.ndarray, name: str, kind: pa.DataType) -> pa.RecordBatch:
    """Rows of link counts; all columns of texts are null."""
    kinds = [kind, *[pa.int64()] * 3, pa.string(), pa.binary()]
    columns = [*(pa.nulls(len(pairs), k) for k in kinds), pa.array(pairs), pa.array(times)]
    return pa.RecordBatch.from_arrays(columns, names=[name, *_NAMES])


def _align_whole(paths: tuple[str, str]) -> Callable[[Batches], Batches]:
    """Align texts that fit one range. The link counts of a task follow its texts."""
    def run(batches: Batches) -> Batches:
        aligner, kind = kept(Aligner, *paths), None
        aligner.link_counts()  # what a failed task may have left
        for batch in batches:
            kind = batch["doc_id"].type
            for part in slices(batch, "text", TEXT_BYTES):
                yield _results(part["doc_id"], "doc_id", aligner.align([" " + text if text else "" for text in part["text"].to_pylist()]))
                if len(aligner) > KNOWN_CHUNKS:
                    yield _pair_rows(*aligner.link_counts(), "doc_id", kind)
        if kind is not None:
            yield _pair_rows(*aligner.link_counts(), "doc_id", kind)
    return run


def ranges(text: bytes, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, int, int]]:
    """Byte ranges ``first, last`` of a text, and from where to where to read to find their tokens.

    White space is looked for within a sixteenth of a range; an edge without any nearby is given up.
    """
    first = read_from = 0
    for edge in range(size, len(text), size):
        cuts = [m.end() for m in _SAFE_CUT.finditer(text, edge - size // 16, edge + size // 16)]
        before, after = [c for c in cuts if c <= edge], [c for c in cuts if c >= edge]
        if before and after:
            yield first, edge, read_from, after[0]
            first, read_from = edge, before[-1]
    yield first, len(text), read_from, len(text)


def _cut(size: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for row in batch.to_pylist():
                text = b" " + row["text"].encode()
                for part, (first, last, start, end) in enumerate(ranges(text, size)):
                    yield pa.RecordBatch.from_pylist([{
                        "row": row["row"], "part": part, "first": first, "last": last, "start": start, "text": text[start:end].decode()}])
    return run


_FRAGMENT_DDL = "row long, part long, fragment binary"


def _fragments(paths: tuple[str, str]) -> Callable[[Batches], Batches]:
    """Align one range at a time."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for row in batch.to_pylist():
                *both, same = kept(Aligner, *paths).tokens([row["text"]])
                own = []
                for tokens in both:
                    ends = tokens.ends + row["start"]
                    owned = (ends > row["first"]) & (ends <= row["last"])
                    own.append(Tokens(tokens.ids[owned], ends[owned]))
                yield _packed(row["row"], row["part"], Fragment.of(*own, same=bool(same[0])))
    return run


def _packed(row: int, part: int, fragment: Fragment) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"row": pa.array([row], pa.int64()), "part": pa.array([part], pa.int64()),
                                       "fragment": pa.array([pickle.dumps(fragment)], pa.binary())})


def _composed(table: pa.Table) -> Fragment:
    return compose(pickle.loads(f) for f in table.sort_by("part")["fragment"].to_pylist())


def _compose_some(table: pa.Table) -> pa.Table:
    return pa.Table.from_batches([_packed(table["row"][0].as_py(), table["part"][0].as_py() // FAN_IN, _composed(table))])


def _finish(batches: Batches) -> Batches:
    give_back(state=True)
    for batch in batches:
        for k in range(batch.num_rows):
            whole = START + _composed(pa.Table.from_batches([batch.slice(k, 1)]))
            if not whole.same:
                whole = START
            yield _results(batch["row"].slice(k, 1), "row", [(whole.counts, whole.text, whole.links)])
            pairs, times = np.unique(_keys(np.frombuffer(whole.links, "<u4").reshape(-1, 2)), return_counts=True)
            yield _pair_rows(pairs, times, "row", pa.int64())


def aligned(docs: DataFrame, byte_path: str, piece_path: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, groups_sha256, links`` for each document; ``links`` holds pairs of 32-bit ids.

    Rows with a ``pair`` are no documents: they tell how many ``times`` a task
    linked the first id (times 2^32) and the second, and are to be added up.

    Null and empty texts have no tokens, nor have texts that either tokenizer
    doesn't spell byte by byte. Repeated documents each get a row.
    """
    paths = byte_path, piece_path
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    is_long = F.coalesce(F.octet_length("text") >= chunk_bytes, F.lit(False))
    whole = docs.where(~is_long).mapInArrow(_align_whole(paths), f"doc_id {id_type}, {_COLUMNS}")
    long_docs = stored(docs.where(is_long).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    parts = long_docs.select("row", "text").mapInArrow(_cut(chunk_bytes), "row long, part long, first long, last long, start long, text string")
    fragments = stored(parts.repartition("row", "part").mapInArrow(_fragments(paths), _FRAGMENT_DDL), "fragments")
    parts_left = (fragments.agg(F.max("part")).first()[0] or 0) + 1
    while parts_left > 1:
        fragments = fragments.groupBy("row", F.floor(F.col("part") / FAN_IN)).applyInArrow(_compose_some, _FRAGMENT_DDL)
        parts_left = -(-parts_left // FAN_IN)
    joined = fragments.mapInArrow(_finish, f"row long, {_COLUMNS}").join(long_docs.select("row", "doc_id"), "row", "left")
    return whole.unionByName(joined.select("doc_id", *_NAMES))


def link_counts(texts: DataFrame) -> DataFrame:
    """``pair, times, best`` from ``aligned``: ``best`` if the second id is linked with no other as often."""
    pairs = texts.where("pair is not null").groupBy("pair").agg(F.sum("times").alias("times"))
    # One id has at most as many partners as the other vocabulary has entries.
    highest = F.max("times").over(Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF)))
    return pairs.select("pair", "times", (F.col("times") == highest).alias("best"))


def _only(values: np.ndarray, place: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Values at places that are known, and 0 elsewhere."""
    out = np.zeros(len(place), np.int64)
    out[known] = values[place[known]]
    return out


def with_link_counts(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n_links``, ``n_best`` (links that are their second id's best) and ``count_sum`` to documents, in place of ``links``.

    The counts go to the tasks in lots of ``LOT_PAIRS``, usually a single one.
    """
    counts = stored(counts, "link-counts")
    lots = counts.count() // LOT_PAIRS + 1
    texts = texts.withColumns({name: F.lit(0).cast("long") for name in ("n_links", "n_best", "count_sum")})
    for lot in range(lots):
        rows = counts.where(F.pmod(F.xxhash64("pair"), F.lit(lots)) == lot).toArrow().sort_by("pair")
        table = texts.sparkSession.sparkContext.broadcast([rows[name].to_numpy() for name in ("pair", "times", "best")])

        last = lot == lots - 1
        names = [name for name in texts.columns if not (last and name == "links")]

        def look_up(batches: Batches, table=table, names=names) -> Batches:
            give_back(state=True)
            pairs, times, best = table.value
            for batch in batches:
                for part in slices(batch, "links", 8 << 20):
                    links = part["links"].to_pylist()
                    keys = _keys(np.frombuffer(b"".join(links), "<u4").reshape(-1, 2))
                    place = np.searchsorted(pairs, keys)
                    place[place == len(pairs)] = 0
                    known = pairs[place] == keys if len(pairs) else np.zeros(len(keys), bool)
                    bounds = np.cumsum([0, *[len(row) // 8 for row in links]])
                    columns = {name: part[name] for name in names}
                    for name, values in (("n_best", best), ("count_sum", times)):
                        sums = np.append(0, np.cumsum(_only(values, place, known)))
                        columns[name] = pc.add(columns[name], pa.array(np.diff(sums[bounds]).astype(np.int64)))
                    yield pa.RecordBatch.from_pydict(columns | {"n_links": pa.array(np.diff(bounds))})

        texts = texts.mapInArrow(look_up, texts.select(names).schema)
        if not last:
            texts = stored(texts, "aligned")
    return texts


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of a byte-level and a piece vocabulary over every text of ``documents``."""
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    texts = stored(aligned(documents(spark, tables_dir), *paths), "aligned")
    return with_link_counts(texts.where("pair is null").drop("pair", "times"), link_counts(texts)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
