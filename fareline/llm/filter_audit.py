"""How filters interact: what each removes, depending on those that ran before it.

Four filters look at a document alone. The fifth finds exact copies: documents are dealt
out by ranges of their beginnings, as long as it takes to tell them apart, and each task
puts its texts into a compressed trie. The end of a text holds the smallest id that has
it, so all others are copies. What each document fails is a mask of five bits; once the
masks of a source are counted, any order of the filters can be worked out from 32 numbers.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import pairwise, permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .steps import store_step

FILTERS = "ABCDE"  # in order of their bits
FEWEST_WORDS = 50
COPY = 1 << 4
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
#: One beginning is noted for so many bytes of text, to find ranges of even size.
NOTED_BYTES = 1 << 16
#: Longer beginnings are not told apart when texts are dealt out.
LONGEST = 1 << 16
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _parts(raw: bytes, most: int = 1 << 20) -> Iterator[bytes]:
    """``raw`` in parts of whole words, so that a long text isn't split into words at once."""
    low = 0
    while len(raw) - low > most:
        space = _SPACE.search(raw, low + most)
        high = space.start() if space else len(raw)
        yield raw[low:high]
        low = high
    yield raw[low:]


def failures(raw: bytes, chars: int) -> int:
    """The filters that a text of ``chars`` characters fails by itself: fewer than 50 words,
    less than 65 % distinct words, more than 5 % capitals, or one of the symbols."""
    words, distinct = 0, set()
    for part in _parts(raw):
        found = part.split()
        words += len(found)
        distinct.update(found)
    return ((words < FEWEST_WORDS) | (100 * len(distinct) < 65 * words) << 1
            | (100 * (len(raw) - len(raw.translate(None, CAPITALS))) > 5 * chars) << 2 | (len(raw.translate(None, SYMBOLS)) < len(raw)) << 3)


def shared(a: bytes, b: bytes) -> int:
    """Length of the common beginning."""
    most, step = min(len(a), len(b)), 16
    low = 0
    while low < most and a[low:low + step] == b[low:low + step]:
        low, step = low + step, 2 * step
    while step > 1:  # they differ within the next ``step`` bytes, or end there
        step = -(-step // 2)
        if a[low:low + step] == b[low:low + step]:
            low += step
    return min(low, most)


class Trie:
    """Texts by their beginnings; what texts have in common is stored once."""

    __slots__ = ("label", "below", "least")

    def __init__(self, label: bytes = b"", below: dict | None = None, least: int | None = None):
        self.label, self.below, self.least = label, below or {}, least

    def insert(self, text: bytes) -> Trie:
        """The node at which ``text`` ends."""
        node, at = self, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                child = node.below[text[at]] = Trie(text[at:])
                return child
            if not text.startswith(child.label, at):
                same = shared(child.label, text[at:at + len(child.label)])
                upper = node.below[text[at]] = Trie(child.label[:same], {child.label[same]: child})
                child.label = child.label[same:]
                child = upper
            node, at = child, at + len(child.label)
        return node


def _beginnings(docs: DataFrame, noted_bytes: int) -> DataFrame:
    """Beginnings of texts, one every so many bytes, each just long enough to tell its text
    from the one before it in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = 0
        for batch in batches:
            found, texts = [], sorted(pc.unique(batch["text"].cast(pa.binary())).to_pylist())
            for before, text in pairwise([b"", *texts]):
                held += len(text)
                if held > noted_bytes:
                    held = 0
                    found.append(text[:min(shared(before, text) + 1, LONGEST)])
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["beginning"])

    return docs.select("text").mapInArrow(run, "beginning binary").distinct()


def _ranges(docs: DataFrame, parts: int, noted_bytes: int) -> list[bytes]:
    """Where each of at most ``parts`` ranges of texts begins."""
    noted = store_step(_beginnings(docs, noted_bytes)).repartitionByRange(parts, "beginning")
    firsts = noted.groupBy(F.spark_partition_id()).agg(F.min("beginning").alias("first")).collect()  # one per range
    return sorted(bytes(r["first"]) for r in firsts)[1:]


def failed_filters(docs: DataFrame, noted_bytes: int = NOTED_BYTES) -> DataFrame:
    """``doc_id``, ``part`` and ``failed`` (a bit per filter) of every document."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = _ranges(docs, parts, noted_bytes)
    last = (1 << 63) - 1  # rows without an id come after all others

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[bytes, int] = {}
        for batch in batches:
            batch = batch.sort_by("doc_id")
            ids, failed, homes, texts = batch["doc_id"].fill_null(last).to_pylist(), [], [], []
            chars = pc.utf8_length(batch["text"]).to_pylist()
            for doc_id, n, text in zip(ids, chars, batch["text"].cast(pa.binary()), strict=True):
                raw = text.as_py()
                failed.append(failures(raw, n))
                key = hashlib.blake2b(raw, digest_size=16).digest()
                # A text that this task has seen with a smaller id need not travel again.
                copy = least.get(key, last) < doc_id
                if copy:
                    failed[-1] |= COPY
                elif key in least or len(least) < 1_000_000:
                    least[key] = doc_id
                texts.append(None if copy else raw)
                homes.append(doc_id % parts if copy else bisect_right(ranges, raw))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], pa.array(failed, pa.int32()), pa.array(homes, pa.int32()), pa.array(texts, pa.binary())],
                                             ["doc_id", "part", "failed", "home", "text"])

    def find_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, waiting = Trie(), []
        for batch in batches:
            ids, ends = batch["doc_id"].fill_null(last).to_pylist(), []
            for doc_id, text in zip(ids, batch["text"], strict=True):
                if text.is_valid:
                    node = trie.insert(text.as_py())
                    node.least = doc_id if node.least is None else min(node.least, doc_id)
                ends.append(node if text.is_valid else None)
            waiting.append((batch.select(["doc_id", "part", "failed"]), ids, ends))
        for batch, ids, ends in waiting:
            copies = np.array([COPY if end and end.least < doc_id else 0 for doc_id, end in zip(ids, ends, strict=True)], np.int32)
            yield batch.set_column(2, "failed", pa.array(batch["failed"].to_numpy() | copies))

    kind = docs.schema["doc_id"].dataType.simpleString()
    judged = docs.mapInArrow(judge, f"doc_id {kind}, part string, failed int, home int, text binary")
    return judged.repartitionById(parts, F.col("home")).mapInArrow(find_copies, f"doc_id {kind}, part string, failed int")


def _outcomes() -> tuple[list[tuple[str, int]], np.ndarray]:
    """Every order and step, and for each the documents it counts: a row of 32 masks for
    kept, removed, redundant, unique_fails and, summed over all orders, shapley."""
    masks, steps, counted = np.arange(32), [], []
    bits = {name: 1 << i for i, name in enumerate(FILTERS)}
    for order in map("".join, permutations(FILTERS)):
        before = 0
        for step, name in enumerate(order, 1):
            passed, fails = masks & before == 0, masks & bits[name] > 0
            steps.append((order, step))
            counted.append([passed & ~fails, passed & fails, ~passed & fails, masks == bits[name], masks < 0])
            before |= bits[name]
    counted = np.array(counted, np.int64)
    for name in FILTERS:
        same = [order[step - 1] == name for order, step in steps]
        counted[same, 4] = counted[same, 1].sum(0)
    return steps, counted


def audit_filters(docs: DataFrame, labels: DataFrame, noted_bytes: int = NOTED_BYTES) -> DataFrame:
    """What five filters remove from each source of ``docs`` (``doc_id``, ``source``,
    ``text``) in every order, a row per source (``part``), ``filter_order`` and ``step``.

    ``kept`` documents are left after the step, which has ``removed`` some. ``redundant``
    ones fail its filter but were gone before, ``unique_fails`` fail no other. ``good_lost``
    and ``toxic_lost`` are removed ones of which ``labels`` says so. ``shapley`` is what the
    filter removes in all orders together.

    A text is a copy if a smaller ``doc_id`` has it, in any source; rows without an id come
    last, and rows that share an id aren't copies of each other. NULL texts are empty, a NULL
    source counts as one without a name, and an empty table has no rows. A task holds the
    distinct texts of its range, so ``spark.sql.shuffle.partitions`` sets its memory.
    """
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(*[F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(c) for c in ("quality", "toxic")])
    counts = failed_filters(docs, noted_bytes).join(known, "doc_id", "left").groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("quality"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("bad"))
    sources = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "bad")).alias("masks"))  # 32 at most
    steps, counted = _outcomes()
    names = ["kept", "removed", "redundant", "unique_fails", "shapley", "good_lost", "toxic_lost"]

    def work_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, masks in zip(batch["part"], batch["masks"].to_pylist(), strict=True):
                n, good, bad = np.zeros((3, 32), np.int64)
                for m in masks:
                    n[m["failed"]], good[m["failed"]], bad[m["failed"]] = m["n"], m["good"], m["bad"]
                columns = [*(counted @ n).T, counted[:, 1] @ good, counted[:, 1] @ bad]
                yield pa.RecordBatch.from_arrays([pa.repeat(part, len(steps)), pa.array([o for o, _ in steps]), pa.array([s for _, s in steps], pa.int32()),
                                                  *map(pa.array, columns)], ["part", "filter_order", "step", *names])

    table = sources.mapInArrow(work_out, "part string, filter_order string, step int, " + ", ".join(f"{n} long" for n in names))
    return table.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
