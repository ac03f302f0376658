"""Token ids of whole texts, through a cache of white-space chunks.

Both kinds of tokenizer files used here cut a text at white space before they
merge anything, so a text's ids are the ids of its chunks in a row. They also
cut where letters end, so a word and the punctuation after it are two chunks.
Each distinct chunk goes through the ``tokenizers`` library once and its ids
are kept as bytes; a text is then a join of cached bytes. Plain words go to
the file's BPE model many at a time, without the library's text preparation,
which leaves them as they are. A text with special tokens or unusual white
space in it goes to the library whole.
"""

from __future__ import annotations

import itertools
import json
import os
import re
import struct
from collections.abc import Callable, Iterable
from typing import TYPE_CHECKING

import numpy as np

from geoheat.llm.common import kept

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Chunks in each of the two generations that a Python worker keeps, about 200 bytes each.
CACHED_CHUNKS = 300_000

#: Plain words that go to the model as one text, and texts and chunks that go to it in one call.
#: The library's results take many times the room of the ids.
WORDS_AT_ONCE = 2_000
TEXTS_AT_ONCE = 8
CHUNKS_AT_ONCE = 5_000

SPACES = " \t\n\r"
#: Letters of words that normalising leaves as they are but for their case.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# Letters are cut off only before ASCII punctuation: a combining mark would still change them.
PLAIN = rf"[{LETTERS}]+(?=[{SPACES}!-/:-@\[-`{{-~]|\Z)"
# With word ends: words only. Else byte-level, where a word takes the one space before it.
WORDS = re.compile(rf"{PLAIN}|[^{SPACES}]+")
WORDS_WITH_SPACE = re.compile(rf" ?{PLAIN}| ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = itertools.count(256)
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class ChunkCache:
    """Joins cached ids of chunks. Chunks in use outlive the generation they came in with."""

    def __init__(self, split: Callable[[str], list[str]], encode_new: Callable[[list[str]], Iterable[bytes | None]]):
        self._split, self._encode_new = split, encode_new
        self._cache: dict[str, bytes | None] = {}
        self._earlier: dict[str, bytes | None] = {}

    def encode(self, texts: list[str]) -> list[bytes | None]:
        """The ids of each text; None where one of its chunks has None. ``texts`` should be a few MB at most."""
        if len(self._cache) > CACHED_CHUNKS:
            self._earlier, self._cache = self._cache, {}
        cache, earlier = self._cache, self._earlier
        split = [self._split(text) for text in texts]
        new = set(itertools.chain.from_iterable(split)).difference(cache)
        for chunk in new.intersection(earlier):
            cache[chunk] = earlier[chunk]
        new = list(new.difference(earlier))
        cache.update(zip(new, self._encode_new(new)))
        out = []
        for chunks in split:
            try:
                out.append(b"".join([cache[chunk] for chunk in chunks]))
            except TypeError:
                out.append(None)
        return out


class PlainWords:
    """Encodes words of letters with the BPE model of a tokenizer, many in one call.

    Words of a byte-level vocabulary come with the space before them, so the
    first token of each begins with it; others end in a token with a word end.
    """

    def __init__(self, tokenizer: Tokenizer, word_end: str | None):
        from tokenizers import Tokenizer, pre_tokenizers

        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self._word_end = word_end
        characters = dict(enumerate(byte_characters()))
        edge, at_edge = (word_end, str.endswith) if word_end else (characters[ord(" ")], str.startswith)
        vocabulary = self._model.get_vocab()
        self._edges = np.zeros(max(vocabulary.values()) + 1, bool)
        self._edges[[k for token, k in vocabulary.items() if at_edge(token, edge)]] = True
        del characters[ord("\n")]  # stands between words
        self._characters = characters
        self.matches = re.compile(rf"{'' if word_end else ' '}[{LETTERS}]+").fullmatch

    def encode(self, words: list[str]) -> list[bytes]:
        texts = ["\n".join(words[k : k + WORDS_AT_ONCE]) for k in range(0, len(words), WORDS_AT_ONCE)]
        if self._word_end:
            texts = [text.lower() for text in texts]
        texts = [text.encode().decode("latin-1").translate(self._characters) for text in texts]
        out = []
        lots = (self._model.encode_batch_fast(lot, add_special_tokens=False) for lot in itertools.batched(texts, TEXTS_AT_ONCE))
        for encoding in itertools.chain.from_iterable(lots):
            ids = np.array(encoding.ids, "<u4")
            edges = np.flatnonzero(self._edges[ids]) * 4
            cuts = [0, *(edges + 4).tolist()] if self._word_end else [*edges.tolist(), 4 * len(ids)]
            raw = ids.tobytes()
            out += [raw[start:end] for start, end in itertools.pairwise(cuts)]
        return out


class ChunkEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids without added special tokens.

    With ``plain``, special tokens that stand in a text are ordinary text.
    """

    def __init__(self, path: str, plain: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain
        word_end = json.loads(self._tokenizer.to_str())["model"].get("end_of_word_suffix")
        special = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._unsafe = re.compile("|".join([*special, rf"[^\S{SPACES}]"])).search
        self._plain = PlainWords(self._tokenizer, word_end)
        self._chunks = ChunkCache((WORDS if word_end else WORDS_WITH_SPACE).findall, self._encode_new)

    def _encode_new(self, chunks: list[str]) -> list[bytes | None]:
        plain = [chunk for chunk in chunks if self._plain.matches(chunk)]
        ids: dict[str, bytes | None] = dict(zip(plain, self._plain.encode(plain), strict=True))
        others = [chunk for chunk in chunks if chunk not in ids]
        for lot in itertools.batched(others, CHUNKS_AT_ONCE):
            for chunk, encoding in zip(lot, self._tokenizer.encode_batch_fast(lot, add_special_tokens=False)):
                ids[chunk] = None if self._unsafe(chunk) else _as_bytes(encoding.ids)
        return [ids[chunk] for chunk in chunks]

    def encode_whole(self, texts: list[str]) -> list[list[int]]:
        """Ids from the library alone, for texts that hardly share chunks with others."""
        return [encoding.ids for encoding in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        """Ids of distinct chunks. One that can't be told apart from the text around it has none."""
        return [np.frombuffer(ids or b"", "<u4").tolist() for ids in self._encode_new(chunks)]

    def token_bytes(self) -> list[bytes]:
        """What each id of a byte-level vocabulary spells."""
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        tokens = (self._tokenizer.id_to_token(k) or "" for k in range(self._tokenizer.get_vocab_size()))
        return [bytes(byte_of[c] for c in token) for token in tokens]

    def encode(self, texts: list[str]) -> list[bytes]:
        return [_as_bytes(self._tokenizer.encode(text, add_special_tokens=False).ids) if ids is None else ids
                for text, ids in zip(texts, self._chunks.encode(texts))]


def chunk_encoder(path: str) -> ChunkEncoder:
    """The encoder of a file, kept from task to task."""
    return kept(ChunkEncoder, path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
