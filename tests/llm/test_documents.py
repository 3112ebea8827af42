"""Corpus operations against plain Python on small, made-up documents."""

from __future__ import annotations

import itertools
import os
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from fareline.llm.hamming import nearest_codes
from fareline.llm.lattice_lm import Pieces, score_documents
from fareline.llm.mixing import mix_documents, mix_sizes, source_targets
from fareline.llm.order_minhash import ENTRIES, fingerprint, likeness
from fareline.llm.packing import pack_documents, plan_packing
from fareline.llm.quality import fit_quality
from fareline.llm.queries import nearest_vectors
from fareline.llm.substrings import _repeated, _repeats, remove_repeats
from fareline.llm.words import shingle_sets

SPACES = re.compile(r"[\x20\x09-\x0D]+")


def words(text):
    return [w for w in SPACES.split(text or "") if w]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, edited copies, a shared passage, blanks, one long text."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, out = text(40), []
    for _ in range(60):
        own = text(rng.randint(1, 120)).split()
        out.append(" ".join(own))
        for _ in range(rng.randint(0, 3)):
            copy = list(own)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            out.append(" ".join(copy))
    out += [f"{text(30)} {passage}\n{text(9)}" for _ in range(8)]
    out += [None, "", " \t\n", "One", "one", "A b", "a b", text(9000), out[0], out[0].upper(), " ".join(["la"] * 70)]
    out += ["p q r s t u v w", "p q r s t u v w x", "P1 Q1 R1 S1 T1 U1 V1 W1", "O1 P1 Q1 R1 S1 T1 U1 V1 W1"]  # 4 of 5 runs in common
    return [(i * 7 % 1009, t, f"s{i % 4}" if i % 9 else None) for i, t in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The documents with extra columns whose names the operations use themselves."""
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    return frame.withColumns({"n": F.lit(1), "node": F.lit("x"), "key": F.lit(2), "size": F.lit(3)})


@pytest.fixture
def empty(docs):
    return docs.where("false")


def test_repeats_equal_a_scan_in_order(docs, rows, empty):
    seen, want = set(), {}
    for key, text, _ in sorted(rows, key=lambda r: r[0]):
        w = words(text)
        gone = [False] * len(w)
        for i in range(len(w) - 19):
            if tuple(w[i:i + 20]) in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(tuple(w[i:i + 20]))
        want[key] = (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in remove_repeats(docs).collect()}
    assert got == want
    assert sum(w[1] for w in want.values()) > 300
    assert remove_repeats(empty).count() == 0


def test_repeated_minimisers_are_found_across_parts(spark):
    rng = random.Random(2)
    # Number 0 has a third of the rows; most others are alone or in pairs.
    rows = [(rng.randrange(-500, 500), 0 if rng.random() < 0.33 else rng.randrange(1, 900)) for _ in range(900)]
    times = Counter(m for _, m in rows)
    assert 1 in times.values() and 2 in times.values()
    got = _repeated(spark.createDataFrame(rows, "row_key long, minimiser long")).collect()
    assert sorted(map(tuple, got)) == sorted(r for r in rows if times[r[1]] > 1)


def test_repeats_are_covered_whatever_the_order_of_their_stretches(spark):
    # Many passages of 60 words, each in two documents; their 41 windows come in four stretches, in every order.
    rows = []
    for p, order in enumerate(itertools.permutations(range(4))):
        passage = [f"p{p}w{i}" for i in range(60)]
        for place, (start, n) in zip(order, [(0, 10), (10, 10), (20, 10), (30, 11)]):
            stretch = " ".join(passage[start:start + n + 19]).encode()
            rows += [(4 * p + place, doc, doc, start, n, stretch) for doc in (2 * p, 2 * p + 1)]
    packed = spark.createDataFrame(rows, "bucket long, doc_id long, row_key long, start long, windows long, words binary")
    got = {(r["row_key"], i) for r in _repeats(packed, 20).collect() for i in range(r["low"], r["high"])}
    assert got == {(2 * p + 1, i) for p in range(24) for i in range(60)}


def test_packing_places_every_piece_without_gaps(docs, rows, empty):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    coder = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), capacity=256).collect()
    lengths, places = {}, {}
    for p in pieces:
        lengths[p["doc_id"]] = lengths.get(p["doc_id"], 0) + p["length"]
        places.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert lengths == {k: len(coder.encode(t or "", add_special_tokens=False).ids) + 1 for k, t, _ in rows}
    for spots in places.values():
        end = 0
        for offset, length in sorted(spots):
            assert offset == end
            end += length
        assert end <= 256
    assert len(places) <= sum(lengths.values()) / 256 * 1.03 + 1
    assert pack_documents(empty, os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0


def test_token_ids_equal_the_tokenizers_own(rows):
    import pyarrow as pa
    from tokenizers import Tokenizer

    from fareline.llm.packing import WordTokenizer

    folder = os.environ["TOKENIZER_DIR"]
    coder = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    odd = ["", " ", "  a  b ", "a\r\nb \r c", "don't  stop\n\n now ", "x  y  z", "é ê \t ñ", "12 345 <|endoftext|> 6", "\r", "日本 語 "]
    texts = odd + [t or "" for _, t, _ in rows[:50]]
    ids, ends = WordTokenizer(os.path.join(folder, "byte_bpe_50k.tiktoken")).encode(pa.array(texts))
    starts = [0, *ends[:-1]]
    assert [ids[a:b].tolist() for a, b in zip(starts, ends)] == [coder.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing_plan_uses_up_the_histogram():
    import numpy as np

    counts = np.random.default_rng(0).integers(0, 40, 513)
    counts[0] = 0
    plan, used = plan_packing(counts, 512), np.zeros(513, int)
    for pattern, times in plan:
        assert sum(pattern) <= 512
        np.add.at(used, list(pattern), times)
    assert (used == counts).all()
    assert sum(t for _, t in plan) <= (counts * np.arange(513)).sum() / 512 * 1.01 + 1


def test_mix_meets_the_targets(docs, rows, empty):
    got = mix_sizes(docs).collect()
    sizes = {k: len(words(t)) for k, t, _ in rows}
    assert {r["doc_id"]: r["size"] for r in got} == sizes
    taken = {}
    for r in got:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"], r["target"]] = taken.get((r["source"], r["target"]), 0) + r["taken"]
    assert all(n == round(target) for (_, target), n in taken.items())
    assert {r["doc_id"]: r["taken"] for r in mix_sizes(docs.repartition(3)).collect()} == {r["doc_id"]: r["taken"] for r in got}
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(words(r["text"])) for r in mixed.collect()) == sum(taken.values())
    assert mix_sizes(empty).count() == 0


def test_targets_stop_at_three_times_a_source():
    targets = source_targets({"b": 10, "a": 600, None: 30, "c": 0})
    assert targets == {"a": 520.0, "b": 30.0, "c": 0.0, None: 90.0} or sum(targets.values()) == pytest.approx(640)
    assert targets["b"] == 30 and targets[None] == 90 and targets["c"] == 0


def test_quality_is_learnt(spark, empty):
    """Made-up labels: good texts are plain words, bad ones carry marks."""
    rng = random.Random(1)
    syllables = ["th", "er", "in", "on", "at", "es", "ou", "re"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    data = []
    for i in range(600):
        good = i % 3 > 0
        data.append((i, " ".join(word() if good else word() + "###" for _ in range(rng.randint(8, 150))), int(good)))
    frame = spark.createDataFrame(data, "doc_id long, text string, quality int")
    model = fit_quality(frame.where("doc_id < 400"), frame.select("doc_id", "quality").where("doc_id < 400"))
    scored = frame.where("doc_id >= 400").select("quality", model.score(F.col("text")).alias("score")).collect()
    assert sum((r["score"] >= 0.5) == (r["quality"] == 1) for r in scored) >= 0.95 * len(scored)
    assert all(0 <= s <= 1 for s in model.scores([None, "", "a", "x" * 50_000]))
    assert fit_quality(empty, frame.where("false")).scores(["a", None]).tolist() == [0.5, 0.5]


def test_lattice_sums_over_all_segmentations():
    pieces = Pieces({b"\xe2": None, b"\xe2\x96": None, b"\xe2\x96\x81": -1.0, b"t": -2.0, b"th": -1.0, b"h": -2.0}, [-4.0] * 256)
    assert 10 ** pieces.word(b"th") == pytest.approx(0.1 * (0.1 + 0.01 * 0.01))
    assert pieces.word(b"z") == pytest.approx(-5)


def test_likelihoods_count_all_tokens(docs, rows, empty):
    import math
    from collections import Counter

    learn = F.col("doc_id") % 3 != 0
    lower = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(t)]
    counts = Counter(w for k, t, _ in rows if k % 3 for w in [*lower(t), None])
    total = sum(counts.values())
    got = {r["doc_id"]: r for r in score_documents(docs, learn, "piece_bpe_32k.model").collect()}
    assert len(got) == len(rows)
    for key, text, _ in rows:
        tokens = [*lower(text), None]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        assert got[key]["base_score"] == pytest.approx(base)
        assert (got[key]["n_tokens"], got[key]["n_known"]) == (len(tokens), sum(counts[w] > 0 for w in tokens))
        assert got[key]["score"] < 0
    assert score_documents(empty, learn, "piece_bpe_32k.model").count() == 0


def test_fingerprints_follow_the_order_of_words(spark, docs, rows, empty):
    got = {r[0]: r[1] for r in docs.select("doc_id", fingerprint(F.col("text"))).collect()}
    texts = {}
    for key, text, _ in rows:
        assert texts.setdefault(text or "", got[key]) == got[key]
    long = " ".join(f"w{i}" for i in range(400))
    turned = " ".join(reversed(long.split()))
    part = long[:len(long) * 9 // 10]
    prints = (spark.createDataFrame(enumerate([long, turned, part]), "i int, text string")
              .select("i", fingerprint(F.col("text"))).orderBy("i").collect())
    near = [spark.range(1).select(likeness(F.lit(prints[0][1]), F.lit(p[1]))).first()[0] for p in prints]
    assert near[0] == 1 and near[1] < 0.1 and near[2] > 0.6
    assert empty.select(fingerprint(F.col("text"))).collect() == []


def test_repeated_words_count_in_fingerprints(spark):
    texts = ["a b " * n for n in (1, 5, 60)] + ["", None, " \n ", "one"]
    got = [r[0] for r in spark.createDataFrame(enumerate(texts), "i int, text string").orderBy("i").select(fingerprint(F.col("text"))).collect()]
    entries = [{i for i in range(ENTRIES) if p[i * 4:i * 4 + 4] != "...."} for p in got]
    assert entries[0] < entries[1] < entries[2] and len(entries[2]) > ENTRIES // 2
    assert not entries[3] and got[3] == got[4] == got[5] and len(entries[6]) == 1


@pytest.mark.parametrize("k", [1, 5, 50])
def test_nearest_codes_equal_brute_force(spark, k):
    rng = random.Random(k)
    centre = rng.getrandbits(63)
    codes = {i: rng.getrandbits(63) if i % 3 else centre ^ (1 << rng.randrange(63)) for i in range(40)} | {i: centre for i in range(40, 60)}
    frame = spark.createDataFrame([*codes.items(), (99, None), (None, 5), (3, codes[3])], "id long, code long")
    got = {}
    for r in nearest_codes(frame.where("id % 10 = 0"), frame, k).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["distance"], r["id"]))
    for q in range(0, 60, 10):
        want = sorted(((codes[q] ^ c).bit_count(), i) for i, c in codes.items())[:k]
        assert sorted(got[q]) == [(n, *x) for n, x in enumerate(want, 1)]
    assert nearest_codes(frame.where("false"), frame, k).count() == 0


def test_long_vectors_are_compared_in_all_components(spark, tmp_path):
    rng = random.Random(3)
    # 100 components, of which the first 64 are the same in all.
    vectors = {i * 50: [1.0] * 64 + [rng.choice([-1.0, 1.0]) for _ in range(36)] for i in range(30)}
    spark.createDataFrame([*vectors.items(), (7, None)], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {}
    for r in nearest_vectors(spark, str(tmp_path)).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["distance"], r["id"]))
    assert sorted(got) == [i for i in vectors if i % 100 == 0]
    for q, found in got.items():
        want = sorted((sum(a != b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items())[:10]
        assert sorted(found) == [(n, *x) for n, x in enumerate(want, 1)]


def test_hashing_many_texts_takes_little_memory():
    texts = pa.array([" ".join(f"w{i * j % 997}" for j in range(250)) for i in range(4000)])  # 5 MB
    tracemalloc.start()
    try:
        for _ in shingle_sets(texts):
            pass
        assert tracemalloc.get_traced_memory()[1] < 30e6
    finally:
        tracemalloc.stop()
