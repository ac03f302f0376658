"""Byte-pair encoding of distinct words along a shared trie, and decoding.

A word's encoding is fixed by the last token of each of its prefixes: the last
token of a prefix is the one token ``t`` ending there that the merges leave
standing after the last token of the prefix before ``t``. So a prefix shared
by many words needs its last token once. The distinct words of a batch, in
sorted order, are their trie in depth-first order; the states of the current
path are a stack, cut back to the common prefix at each new word.
"""

from __future__ import annotations

import itertools
import json
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from geoheat.llm.common import documents, kept, slices
from geoheat.llm.tokens import LETTERS, WORDS, ChunkCache, byte_characters, tokenizer_path

#: Token pairs of which a Python worker remembers whether they stand.
KNOWN_PAIRS = 200_000

_PLAIN = regex.compile(rf"[{LETTERS}]+").fullmatch
# What the tokenizer file's pre-tokenizer keeps of a text.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall


class TrieEncoder:
    """BPE with word ends from a ``tokenizers`` JSON file, for lower-cased text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self._end = model["end_of_word_suffix"]
        self._ids = model["vocab"]
        self._ranks = {tuple(m if isinstance(m, list) else m.split(" ")): k for k, m in enumerate(model["merges"])}
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._specials = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")") if self._special else None
        self._longest = max(map(len, self._ids))
        self._bytes = dict(enumerate(byte_characters()))
        self._stands: dict[tuple[str, str], bool] = {}
        self.encode = ChunkCache(WORDS.findall, self._encode_new).encode
        self.tokens = np.full(max([*self._ids.values(), *self._special.values()]) + 1, "", object)
        for token, k in {**self._ids, **self._special}.items():
            self.tokens[k] = token

    def _merged(self, symbols: list[str]) -> list[str]:
        rank, none = self._ranks.get, len(self._ranks)
        while len(symbols) > 1:
            ranks = [rank(pair, none) for pair in itertools.pairwise(symbols)]
            best = min(ranks)
            if best == none:
                break
            ranks.append(none)
            out, k = [], 0
            while k < len(symbols):
                both = ranks[k] == best
                out.append(symbols[k] + symbols[k + 1] if both else symbols[k])
                k += 2 if both else 1
            symbols = out
        return symbols

    def _stand(self, left: str, right: str) -> bool:
        """Whether merging the characters of two tokens gives back just these two; the left one may be empty."""
        known = self._stands.get((left, right))
        if known is None:
            body = right.removesuffix(self._end)
            symbols = [*left, *body[:-1], body[-1] + right[len(body):]]
            known = self._stands[left, right] = self._merged(symbols) == ([left, right] if left else [right])
        return known

    def _last(self, word: str, n: int, path: list[str], end: str) -> str:
        """The last token of ``word[:n]``; ``path[k]`` is that of its first ``k`` characters."""
        ids, stands = self._ids, self._stands
        for start in range(max(0, n - self._longest), n):
            token = word[start:n] + end
            if token in ids:
                known = stands.get((path[start], token))
                if known or known is None and self._stand(path[start], token):
                    return token
        raise ValueError(f"no token ends {word[:n]!r}")

    def encode_words(self, words: list[str]) -> dict[str, list[int]]:
        """Ids of distinct words, given in byte characters."""
        out, path, before = {}, [""], ""
        for word in sorted(words):
            shared, most = 0, min(len(before), len(word) - 1)
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del path[min(shared, len(path) - 1) + 1 :]
            for n in range(len(path), len(word)):
                path.append(self._last(word, n, path, ""))
            token, n, tokens = self._last(word, len(word), path, self._end), len(word), []
            size = len(token) - len(self._end)
            while True:
                tokens.append(self._ids[token])
                n -= size
                if not n:
                    break
                token = path[n]
                size = len(token)
            out[word], before = tokens[::-1], word
        return out

    def decode(self, rows: pa.Array) -> pa.Array:
        """The tokens of each row of ids, joined by a space; null stays null."""
        return pa.array([" ".join(self.tokens[np.asarray(row.values)]) if row.is_valid else None for row in rows], pa.string())

    def _split(self, chunk: str) -> list[str | int]:
        """A chunk between white space as words in byte characters and special ids."""
        out: list[str | int] = []
        for part in self._specials.split(chunk) if self._specials else [chunk]:
            if part in self._special:
                out.append(self._special[part])
            elif part:
                # Letter by letter: a whole word's lower case depends on its end in Greek.
                part = unicodedata.normalize("NFC", part)
                part = "".join(map(str.lower, part)) if "\u03a3" in part else part.lower()
                out += [w.encode().decode("latin-1").translate(self._bytes) for w in _PIECES(part)]
        return out

    def _encode_new(self, chunks: list[str]) -> Iterator[bytes]:
        if len(self._stands) > KNOWN_PAIRS:
            self._stands.clear()
        plain = [chunk for chunk in chunks if _PLAIN(chunk)]
        # A line for each word: one call prepares them all.
        lines = "\n".join(plain).lower().encode().decode("latin-1").translate({**self._bytes, ord("\n"): "\n"}).split("\n")
        known = dict(zip(plain, lines))
        split = [(known[chunk],) if chunk in known else self._split(chunk) for chunk in chunks]
        words = self.encode_words({w for parts in split for w in parts if isinstance(w, str)})
        for parts in split:
            yield array("I", [k for w in parts for k in (words[w] if isinstance(w, str) else (w,))]).tobytes()


def encode(docs: DataFrame, tokenizer: str, decoded: bool = False) -> DataFrame:
    """``doc_id, ids`` of every whole text; null and empty texts have no ids.

    With ``decoded``, a column ``text`` has what the ids decode to (see ``decode``).

    Each row is encoded by itself, so repeated ids or rows do no harm. Columns
    other than ``doc_id`` and ``text`` are not used.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                encoder = kept(TrieEncoder, tokenizer)
                rows = encoder.encode([t or "" for t in part.column("text").to_pylist()])
                offsets = np.cumsum([0, *(len(r) // 4 for r in rows)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), np.int32)))
                texts = [encoder.decode(ids)] if decoded else []
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, *texts], ["doc_id", "ids", "text"][: 2 + len(texts)])

    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {id_type}, ids array<int>" + ", text string" * decoded)


def decode(ids: F.Column, tokenizer: str) -> F.Column:
    """The text of an id array: its tokens, special ones too, joined by a space.

    The tokenizer file names no decoder, so word ends stay visible, as in
    ``Tokenizer.decode(ids, skip_special_tokens=False)``.
    """

    @F.arrow_udf(StringType())
    def decoded(column: pa.Array) -> pa.Array:
        return kept(TrieEncoder, tokenizer).decode(column)

    return decoded(ids)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of all documents and the text that they decode to, as digests."""
    tokenizer = tokenizer_path("word_bpe_49k.json")
    # One pass for both, so that a machine loads the tokenizer once for each core.
    rows = encode(documents(spark, tables_dir), tokenizer, decoded=True)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))
