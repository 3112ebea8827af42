"""The filter audit against plain Python on small, made-up documents."""

from __future__ import annotations

import random
import re
from itertools import permutations

from fareline.llm.filter_audit import Trie, audit_filters, failed_filters, shared

#: Made-up texts, some of which fail each filter.
WORDS = [f"w{i}" for i in range(300)]


def made_up():
    rng = random.Random(8)
    text = lambda n, words=WORDS: " ".join(rng.choices(words, k=n))
    start, out = text(60), []
    for i in range(300):
        own = rng.choice([text(rng.randint(1, 90)), f"{start} {text(30)}", f"{start} {rng.randint(1, 5)}", text(80, WORDS[:9]), f"{text(55)} A{'B' * rng.randint(0, 60)}", f"{text(55)} #", start])
        out.append((i * 7 % 1009, rng.choice(["a", "b", "", None]), own))
    long = "\t".join(WORDS * 900)  # over a megabyte
    return out + [(2000, "a", None), (2001, "b", ""), (2002, "a", "é É"), (2003, "a", start), (2003, "b", start), (None, "a", start), (None, "b", "no other"), (2004, "b", long), (2005, "b", long)]


def plain_failures(rows):
    order = lambda doc_id: float("inf") if doc_id is None else doc_id
    least = {}
    for doc_id, _, text in rows:
        least[text or ""] = min(least.get(text or "", float("inf")), order(doc_id))
    for doc_id, source, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield doc_id, source or "", {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                                     "D": bool(re.search(r"[#$%&*|]", text)), "E": least[text] < order(doc_id)}


def test_every_order_equals_running_the_filters(spark):
    rows = made_up()
    labels = {i * 7 % 1009: (i % 2, i % 3 == 0) for i in range(0, 300, 2)}
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(7).selectExpr("*", "1 AS part", "2 AS quality", "3 AS failed")
    marked = spark.createDataFrame([(k, a, int(b)) for k, (a, b) in labels.items()], "doc_id long, quality int, toxic int")
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in audit_filters(docs, marked, noted_bytes=2000).collect()}
    assert len(got) == 3 * 120 * 5
    fails = list(plain_failures(rows))
    assert all(sum(f[name] for *_, f in fails) > 2 for name in "ABCDE")
    for part in ("a", "b", ""):
        own, removals, rest = [(labels.get(d, (0, 0)), f) for d, s, f in fails if s == part], dict.fromkeys("ABCDE", 0), {}
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [x for x in left if x[1][name]]
                before = sum(f[name] for _, f in own) - len(gone)
                left = [x for x in left if not x[1][name]]
                removals[name] += len(gone)
                rest[part, order, step] = (len(left), len(gone), before, sum(f[name] and sum(f.values()) == 1 for _, f in own), sum(q == 1 for (q, _), _ in gone), sum(bool(t) for (_, t), _ in gone))
        assert all(got[k] == (*v, removals[k[1][k[2] - 1]]) for k, v in rest.items())


def test_ranges_do_not_change_what_is_a_copy(spark):
    rows = made_up()
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    few, many = (sorted(map(str, failed_filters(docs.repartition(n), noted).collect())) for n, noted in ((1, 1 << 30), (9, 100)))
    assert few == many
    assert failed_filters(docs.where("false")).count() == 0


def test_tries_store_what_texts_share_once():
    rng, trie, ends = random.Random(1), Trie(), {}
    texts = [bytes(rng.choices(b"ab", k=rng.randint(0, 40))) + b"x" * rng.choice([0, 500]) for _ in range(400)]
    for text in texts + texts:
        assert ends.setdefault(text, trie.insert(text)) is trie.insert(text)
    assert len(set(map(id, ends.values()))) == len(set(texts))
    assert all(shared(a, b) == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))) for a, b in zip(texts, texts[1:]))
