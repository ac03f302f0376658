"""Corpus operators on small tables with odd rows, against brute force or an exact round trip.

All texts and chat turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoheat.llm import chat, exact_dedup, jaccard, language, packing, suffixes, token_store, toxicity, trie_bpe

_SCHEMA = "doc_id long, text string, lang string, __sha long"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 60, 150]))) for _ in range(40)]
    shared = " ".join(rng.choices(words, k=70))
    texts += [f"{a} {shared} {b}" for a, b in zip(texts[:6], texts[6:12])]
    near = texts[50 - 10].split()
    texts += [" ".join([*near[:5], f"other{k}", *near[6:]]) for k in range(20)]
    texts += [texts[0], texts[0].upper(), texts[1], None, "", " \n", "one", "don't <|endoftext|> ΑΣ  é\t!", "the word " * 4000]
    return [(k * 3, t, "en", 1) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, _SCHEMA).repartition(3)


def _tokenizer(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, lambda text: Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_exact_duplicates_keep_the_largest_id(docs, rows):
    marked = exact_dedup.mark_repeats(docs.withColumn("h", exact_dedup.normalised_sha256("text")), "h")
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault((text or "").encode().lower(), []).append(doc_id)
    expected = {(i, max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert {tuple(r) for r in marked.select("doc_id", "keep_id", "group_size", "kept").collect()} == expected
    tiny = exact_dedup.drop_exact_duplicates(docs.unionByName(docs), max_filter_bits=1 << 16)
    assert tiny.columns == docs.columns and tiny.count() == len(groups)


def test_dropping_exact_duplicates_sends_only_possible_repeats_to_python(spark):
    texts = ["Été", "été", "ÉTÉ", "SUN", "sun", "Sun", "moon", None, ""]
    docs = spark.createDataFrame([*enumerate(texts), (5, "sUN"), (None, "SUn"), (None, "star")], "doc_id long, text string")
    left = exact_dedup.drop_exact_duplicates(docs)
    plan = left._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"ArrowEvalPython", plan)) == 1
    found = Counter((r["doc_id"], (r["text"] or "").encode().lower().decode()) for r in left.collect())
    assert found == Counter([(0, "Été"), (1, "été"), (2, "ÉtÉ"), (5, "sun"), (6, "moon"), (8, ""), (None, "star")])


def test_near_duplicates_equal_brute_force(docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets[doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[i]] == label[i] for i in label):
            break
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_duplicates(docs).collect()}
    assert found == {i: (len(s), label[i]) for i, s in sets.items()}


def test_large_sets_keep_their_links_and_lose_other_pairs(spark):
    rng = random.Random(4)
    words = [[f"{k}w{n}" for n in range(2_300)] for k in range(3)]
    # Around 2,048 shingles, partners have sketches of different widths.
    texts = [w[:size] for w in words for size in (2_300, 2_060, 2_050, 1_740, 1_500)]
    texts.append([w if rng.random() > 0.2 else "other" for w in words[0]])
    sets = [{tuple(t[k : k + 5]) for k in range(len(t) - 4)} for t in texts]
    pairs = [(a, b) for a in range(len(sets)) for b in range(a + 1, len(sets))]
    linked = {(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    table = jaccard.set_table(spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string"))
    size, set_of = {}, {}
    for row in table.collect():
        set_of[row["set_id"]], size[row["doc_id"]] = row["doc_id"], (row["set_id"], row["n_shingles"])
    close = [(a, b) for a, b in pairs if min(size[a][1], size[b][1]) * 100 >= max(size[a][1], size[b][1]) * 75]
    near = spark.createDataFrame([(size[a][0], size[b][0], size[a][1], size[b][1]) for a, b in close], "a long, b long, n_a long, n_b long")
    kept = {(set_of[r["a"]], set_of[r["b"]]) for r in jaccard._near_when_wide(near, table).collect()}
    assert linked <= kept
    assert all(a // 5 == b // 5 for a, b in kept)  # texts without a common word are told apart


@pytest.mark.parametrize("most", [suffixes.MEMBERS, 3])
def test_repeated_passages_equal_brute_force(docs, rows, most):
    raw = [(text or "").encode() for _, text, *_ in rows]
    seen = Counter(t[k : k + 200] for t in raw for k in range(len(t) - 199))
    expected = {}
    for (doc_id, *_), text in zip(rows, raw):
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - 199):
            if seen[text[k : k + 200]] > 1:
                gone[k : k + 200] = True
        expected[doc_id] = (bytes(b for b, g in zip(text, gone) if not g), int((np.diff(gone.astype(int), prepend=0) == 1).sum()))
    cut = suffixes.remove_repeats(docs, most).collect()
    assert {r["doc_id"]: (bytes(r["kept"]), r["n_spans"]) for r in cut} == expected


def test_no_task_gets_all_suffixes_of_a_common_passage(spark, monkeypatch):
    rng = random.Random(4)
    passage, *others = ("".join(rng.choices("abcdefgh ", k=n)) for n in [200, *[150] * 800])
    docs = spark.createDataFrame([(k, a + passage + b) for k, (a, b) in enumerate(zip(others[::2], others[1::2]))], "doc_id long, text string")
    runs, make_runs = [], suffixes._runs
    monkeypatch.setattr(suffixes, "_runs", lambda *args: runs.append(make_runs(*args)) or runs[0])
    cut = suffixes.remove_repeats(docs.repartition(4), most=40).collect()
    # A byte on either side can happen to be the same in two documents.
    assert all(200 <= r["n_removed"] < 210 and r["n_spans"] == 1 for r in cut)
    sizes = Counter()
    for r in runs[0].collect():
        sizes[r["group"]] += sum(1 for _ in suffixes.read_run(r["run"]))
    assert sum(sizes.values()) >= 400 and max(sizes.values()) <= 100


def test_merge_gives_sorted_suffixes_with_shared_lengths():
    rng = random.Random(2)
    runs = [[(bytes(rng.choices(b"ab", k=rng.randint(0, 9))), b"", k, 0) for _ in range(rng.randint(0, 30))] for k in range(7)]
    merged = list(suffixes.merge_runs(suffixes.read_run(suffixes.front_coded(run)) for run in runs))
    strings = [suffix[0] for _, suffix in merged]
    assert strings == sorted(s[0] for run in runs for s in run)
    assert [n for n, _ in merged][1:] == [suffixes.common_prefix(a, b) for a, b in zip(strings, strings[1:])]


def test_packing_holds_every_token_once(docs, rows):
    path, encode = _tokenizer("byte_bpe_50k.json")
    pieces = packing.pack_documents(docs, path, capacity=128).collect()
    texts, places = {}, {}
    for r in sorted(pieces, key=lambda r: (r["doc_id"], r["start"])):
        texts.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert texts == {doc_id: [*encode(text), 0] for doc_id, text, *_ in rows}
    for place in places.values():
        ends = np.cumsum([length for _, length in sorted(place)])
        assert ends[-1] <= 128 and [o for o, _ in sorted(place)] == [0, *ends[:-1]]


def test_plan_is_best_fit():
    rng = random.Random(3)
    lengths = sorted((rng.randint(1, 50) for _ in range(500)), reverse=True)
    room = []
    for length in lengths:
        fits = [r for r in room if r >= length]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else 64) - length)
    slots = packing.plan_slots(Counter(lengths), 64)
    assert max(first + -(-n // per) for _, _, n, first, per, _ in slots) == len(room)


def test_token_store_round_trip(spark, docs, rows, scratch_dir):
    path, encode = _tokenizer("word_bpe_49k.json")
    token_store.write_store(docs, f"{scratch_dir}/store", path)
    expected, start = {}, 0
    for doc_id, text, *_ in rows:
        ids = [*encode(text), 2]
        expected[doc_id] = (start, ids)
        start += len(ids)
    read = lambda df: {r["doc_id"]: (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in df.collect()}
    assert read(token_store.read_store(spark, f"{scratch_dir}/store")) == expected
    some = [rows[5][0], rows[-1][0]]
    assert read(token_store.read_documents(spark, f"{scratch_dir}/store", some)) == {i: expected[i] for i in some}


def test_trie_encoding_equals_library(docs, rows):
    path, encode = _tokenizer("word_bpe_49k.json")
    found = trie_bpe.encode(docs, path)
    assert {r["doc_id"]: r["ids"] for r in found.collect()} == {doc_id: encode(text) for doc_id, text, *_ in rows}
    rng = random.Random(4)
    odd = ["".join(rng.choices("ab 's Σςé́ \x1c\x85½中<|endoftext|>\n,!", k=rng.randint(1, 25))) for _ in range(300)]
    assert [np.frombuffer(x, "<u4").tolist() for x in trie_bpe.TrieEncoder(path).encode(odd)] == [encode(t) for t in odd]


@pytest.mark.parametrize("text", ["", "ok", "<|end|>", "<\\|end|>", "a<|user|>b<\\\\|", "</s>[INST] ok [/INST]", "<", "|>\n"])
def test_turns_read_back(text):
    rendered = chat.render("user|\\", text) + chat.render("assistant", text)
    assert chat.parse(rendered) == [("user|\\", text), ("assistant", text)]


def test_conversation_digests(spark):
    turns = [(1, 1, "assistant", "b <|end|>"), (1, 0, "user", "a"), (1, 2, "assistant", None), (None, 0, None, "x")]
    found = {r["conv_id"]: r for r in chat.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    whole = "user\na\nassistant\nb <|end|>\nassistant\n\n"
    assert found[1]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
    assert (found[1]["n_turns"], found[1]["loss_chars"]) == (3, 9)
    assert found[1]["loss_sha256"] == hashlib.sha256(b"b <|end|>").hexdigest() and found[None]["n_turns"] == 1


def test_languages_of_held_out_documents(spark, sf001):
    found = language.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.9
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %")], "doc_id long, text string")
    assert {r["lang_pred"] for r in language.identify(odd, {"en": b"the", "de": b"der"}).collect()} == {"und"}


def test_toxicity_grades(spark):
    rng = random.Random(5)
    # Invented words; "grum" and "blarg" stand for insults. Enough others that no two texts are alike.
    others = ["".join(rng.choices("aeiostln", k=5)) for _ in range(80)]
    text = lambda bad: " ".join([*rng.choices(others, k=20), *bad])
    rows = [(k, text(rng.sample(["grum", "blarg"], 1 + k % 2) if k % 4 == 0 else [])) for k in range(400)]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)] + [(5000, None)], "doc_id long, toxic int")
    graded = toxicity.grade(docs, toxicity.train(docs, labels)).collect()
    assert {r["doc_id"] for r in graded if r["toxic"]} == set(range(0, 400, 4))


@pytest.mark.parametrize("operator", [exact_dedup.drop_exact_duplicates, jaccard.near_duplicates, suffixes.remove_repeats])
def test_empty_table(docs, operator):
    assert operator(docs.limit(0)).count() == 0
