"""Aligned tokens against a walk over both token rows. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from geoheat.llm import alignment
from geoheat.llm.alignment import Fragment, Tokens, compose
from geoheat.llm.tokens import byte_characters, tokenizer_path

PATHS = "byte_bpe_50k.json", "piece_bpe_32k.model"


def _groups(a, b):
    """Groups and links of two rows of (id, bytes)."""
    groups, links, i, j, left, right = [], [], 0, 0, 0, 0
    group = [[], []]
    while i < len(a) and j < len(b):
        links.append((a[i][0], b[j][0]))
        a_end, b_end = left + len(a[i][1]), right + len(b[j][1])
        if a_end <= b_end:
            group[0].append(a[i][0])
            left, i = a_end, i + 1
        if b_end <= a_end:
            group[1].append(b[j][0])
            right, j = b_end, j + 1
        if a_end == b_end:
            groups.append(group)
            group = [[], []]
    return groups, links


def _written(groups):
    return ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)


@pytest.fixture(scope="module")
def expected_of():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(tokenizer_path(PATHS[0]))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=tokenizer_path(PATHS[1]))
    byte_of = {c: b for b, c in enumerate(byte_characters())}

    def spelt(k):
        piece = second.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(k) else piece.replace("▁", " ").encode()

    def expected(text):
        if not text:
            return [], [], 0, 0
        a = [(k, bytes(byte_of[c] for c in first.id_to_token(k))) for k in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(k, spelt(k)) for k in second.encode(text)]
        if any(b"".join(t for _, t in row) != (" " + text).encode() for row in (a, b)):
            return [], [], 0, 0
        return *_groups(a, b), len(a), len(b)

    return expected


@pytest.mark.parametrize("chunk_bytes", [256, alignment.CHUNK_BYTES])
def test_documents_equal_a_plain_walk(spark, expected_of, chunk_bytes):
    rng = random.Random(2)
    words = ["the", "Straße", "naïve", "don't", "x=1;", "漢字かな", "слово", "a,b.", "<|endoftext|>", "</s>", " ", "  ", "\n", "\t\t", "1234"]
    texts = [" ".join(rng.choices(words, k=n)) for n in (1, 5, 30, 200, 1500)]
    texts += [None, "", " ", "  ", "\n", "a ", " a", "a  \n b", "x▁y", "\x00", "é", "z" * 3000, "漢" * 900, texts[2], "end.　 　 x"]
    rows = [(k, text, 1, "s") for k, text in enumerate(texts)] + [(2, texts[2], 1, "s"), (None, texts[1], 1, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair long, links string").repartition(3)
    found = alignment.aligned(docs, *map(tokenizer_path, PATHS), chunk_bytes=chunk_bytes).checkpoint()
    counts = alignment.link_counts(found)
    result = alignment.with_link_counts(found.where("pair is null").drop("pair", "times"), counts).collect()

    walks = [(doc_id, *expected_of(text)) for doc_id, text, *_ in rows]
    times = Counter(link for _, _, links, *_ in walks for link in links)
    best = Counter()
    for (_, b), n in times.items():
        best[b] = max(best[b], n)
    expected = []
    for doc_id, groups, links, n_a, n_b in walks:
        digest = hashlib.sha256(_written(groups).encode()).hexdigest() if groups else ""
        expected.append((doc_id, n_a, n_b, len(groups), len(links), sum(times[k] == best[k[1]] for k in links), sum(times[k] for k in links), digest))
    got = [(r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in result]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_counts_in_several_lots(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "one two three, one two"), (2, "two. Two two")], "doc_id long, text string")
    found = alignment.aligned(docs, *map(tokenizer_path, PATHS)).checkpoint()
    texts, counts = found.where("pair is null").drop("pair", "times"), alignment.link_counts(found)
    whole = alignment.with_link_counts(texts, counts).orderBy("doc_id").collect()
    monkeypatch.setattr(alignment, "LOT_PAIRS", 3)
    assert alignment.with_link_counts(texts, counts).orderBy("doc_id").collect() == whole


def test_fragments_compose_in_any_grouping():
    rng = np.random.default_rng(4)
    for _ in range(40):
        size = int(rng.integers(1, 60))
        a, b = (Tokens(rng.integers(0, 99, len(e)), e) for e in (
            np.append(np.flatnonzero(rng.random(size - 1) < 0.4) + 1, size) for _ in range(2)))
        edges = [0, *sorted(rng.integers(0, size + 1, 5).tolist()), size]
        parts = [Fragment.of(*(t[np.searchsorted(t.ends, i, "right") : np.searchsorted(t.ends, j, "right")] for t in (a, b)))
                 for i, j in zip(edges, edges[1:])]
        whole = alignment.START + Fragment.of(a, b)
        for cut in range(1, len(parts)):
            joined = alignment.START + (compose(parts[:cut]) + compose(parts[cut:]))
            assert (joined.counts, joined.text, joined.links) == (whole.counts, whole.text, whole.links)
            assert not len(joined.suffix[0].ids)


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    found = alignment.aligned(docs, *map(tokenizer_path, PATHS)).checkpoint()
    assert alignment.with_link_counts(found.drop("pair", "times"), alignment.link_counts(found)).count() == 0
