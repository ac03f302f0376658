"""Benchmark passages against brute force over every window. All texts are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from geoheat.llm import leaks

_WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
_A_TO_Z = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _words(text):
    return _WORD.findall((text or "").translate(_A_TO_Z))


def _windows(text):
    words = _words(text)
    size = min(leaks.WINDOW, len(words))
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set()


def _expected(docs, items):
    rows = []
    for doc_id, text, *_ in docs:
        words, hit, ids = _words(text), set(), set()
        for item_id, item in items:
            for window in _windows(item):
                found = [k for k in range(len(words)) if tuple(words[k : k + len(window)]) == window]
                hit.update(p for k in found for p in range(k, k + len(window)))
                if found and item_id is not None:
                    ids.add(str(item_id))
        rows.append((doc_id, len(words), len(hit), tuple(sorted(ids))))
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(3)
    words = ["alpha", "Beta", "gamma", "été", "42", "x", "δέλτα", "the", "of", "and"] + [f"w{k}" for k in range(60)]
    items = [(k, " ".join(rng.choices(words, k=n))) for k, n in enumerate([30, 12, 10, 9, 3, 1, 25])]
    items += [(7, items[0][1]), (0, items[0][1]), (None, items[1][1]), (8, None), (9, " .,! "), (10, "")]
    plain = lambda n: " ".join(rng.choices(words, k=n))
    docs = [
        (1, plain(40)), (2, f"{plain(20)} {items[0][1].upper()}! {plain(5)}"), (3, items[0][1][: len(items[0][1]) // 2]),
        (4, f"{items[1][1]}\n{items[6][1]}"), (5, None), (6, ""), (7, "..."), (8, items[3][1].replace(" ", " - ")),
        (9, items[4][1]), (9, items[4][1]), (None, items[2][1]), (11, plain(30_000)), (12, "x" * 50_000),
    ]
    # Half a window at the end of one text and the rest at the start of the next.
    first = items[2][1].split()
    docs += [(13, " ".join(first[:5])), (14, " ".join(first[5:]))]
    rows = [(*d, 0.5, "other") for d in docs]
    return (rows, items, spark.createDataFrame(rows, "doc_id long, text string, hits double, items string").coalesce(2),
            spark.createDataFrame(items, "item_id long, text string"))


@pytest.mark.parametrize("lot_bytes", [leaks.LOT_BYTES, 200])
def test_matches_equal_brute_force(tables, monkeypatch, lot_bytes):
    monkeypatch.setattr(leaks, "LOT_BYTES", lot_bytes)
    rows, items, docs, benchmark = tables
    found = leaks.matches(docs, benchmark).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found), key=repr) == _expected(rows, items)
    assert all(sum(s.words for s in r.stretches) == r.n_hit for r in found)


def test_only_clean_documents_stay(tables):
    rows, items, docs, benchmark = tables
    clean = leaks.decontaminate(docs, benchmark)
    assert clean.columns == docs.columns
    expected = [doc_id for doc_id, _, hit, _ in _expected(rows, items) if not hit]
    assert sorted((r.doc_id for r in clean.collect()), key=repr) == sorted(expected, key=repr)


def test_empty_tables(tables):
    _, _, docs, benchmark = tables
    assert leaks.matches(docs.limit(0), benchmark).count() == 0
    assert leaks.decontaminate(docs, benchmark.limit(0)).count() == docs.count()
