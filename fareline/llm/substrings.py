"""Repeated passages: finding every window of words that occurred before.

Windows that follow each other mostly share their minimiser, the run of a few words
with the smallest hash. Such a stretch travels as one packed string to the bucket of
that minimiser, and so does any equal window of another document; there, in document
order, each window is looked up among those already seen. Minimisers are counted
first, and only stretches whose minimiser occurs again travel at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .words import hash_words, mix, text_slices

#: Words in the run that a minimiser is made of.
RUN = 6
#: Parts in which the stretches of a minimiser are counted first.
PARTS = 64
_STEP = np.uint64(0x9E3779B97F4A7C15)


def stretches(texts: pa.Array, window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]]:
    """Runs of consecutive windows that share a minimiser, for slices of the texts:
    number of the text, first window, number of windows, minimiser, first byte, end byte;
    and the bytes these refer to."""
    run = min(RUN, window)
    for low, raw, offsets in text_slices(texts):
        words, starts, ends = hash_words(raw, offsets)
        total = len(words) - window + 1
        if total < 1:
            continue
        runs = np.zeros(len(words) - run + 1, np.uint64)
        for k in range(run):
            runs = runs * _STEP + words[k:len(words) - run + 1 + k]
        runs = mix(runs)
        best, at = runs[:total].copy(), np.arange(total)
        for k in range(1, window - run + 1):
            less = runs[k:k + total] < best
            best[less] = runs[k:k + total][less]
            at[less] = np.flatnonzero(less) + k
        edges = np.searchsorted(starts, offsets)
        text = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        inside = np.flatnonzero(text[:total] == text[window - 1:])
        if not len(inside):
            continue
        new = np.append(True, (np.diff(at[inside]) != 0) | (np.diff(text[inside]) != 0))
        first = inside[new]
        count = np.diff(np.append(np.flatnonzero(new), len(inside)))
        yield (low + text[first], first - edges[text[first]], count, best[first].view(np.int64),
               starts[first], ends[first + count + window - 2], raw.tobytes())


def _minimisers(docs: DataFrame, window: int) -> DataFrame:
    """``row_key`` and the ``minimiser`` of each of its stretches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["row_key"].to_numpy()
            for text, _, _, minimiser, *_ in stretches(batch["text"], window):
                yield pa.RecordBatch.from_arrays([pa.array(keys[text]), pa.array(minimiser)], ["row_key", "minimiser"])

    return docs.select("row_key", "text").mapInArrow(run, "row_key long, minimiser long")


def _repeated(minimisers: DataFrame) -> DataFrame:
    """The rows of ``minimisers`` whose minimiser has others.

    A minimiser may have a large share of all rows. They are counted in parts, after which
    only the first row of each part can still be alone and has to meet those of other parts.
    """
    part = Window.partitionBy("minimiser", F.pmod("row_key", F.lit(PARTS)))
    place = F.row_number().over(part.orderBy("row_key"))
    counted = minimisers.select("row_key", "minimiser", (F.count(F.lit(1)).over(part) > 1).alias("again"),
                                F.when(place > 1, F.col("row_key")).alias("later"))
    firsts = Window.partitionBy("minimiser", "later")
    return counted.withColumn("parts", F.count(F.lit(1)).over(firsts)).where("again OR parts > 1").select("row_key", "minimiser")


def _packed(docs: DataFrame, window: int) -> DataFrame:
    """The stretches whose minimiser is among the document's ``repeated`` ones.

    Of equal stretches in a batch only the first by document carries its words; the
    others are known to be repeats, so a passage that very many documents share
    arrives once a batch.
    """
    names = ["bucket", "doc_id", "row_key", "start", "windows", "words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.select(["doc_id", "row_key", "text", "repeated"]).sort_by([("doc_id", "ascending"), ("row_key", "ascending")])
            keys, wanted = batch["row_key"].to_numpy(), batch["repeated"]
            first: dict[bytes, tuple[int, int]] = {}
            lists = np.repeat(np.arange(len(wanted)), wanted.value_lengths().fill_null(0).to_numpy())
            pairs = np.unique(mix(lists.astype(np.uint64)) ^ wanted.flatten().to_numpy().view(np.uint64))
            for text, start, count, minimiser, low, high, raw in stretches(batch["text"], window):
                hit = np.isin(mix(text.astype(np.uint64)) ^ minimiser.view(np.uint64), pairs)
                rows, packed = [x[hit] for x in (text, start, count, minimiser)], []
                for t, s, a, b in zip(rows[0].tolist(), rows[1].tolist(), low[hit].tolist(), high[hit].tolist(), strict=True):
                    words, here = b" ".join(raw[a:b].split()), (int(keys[t]), s)
                    packed.append(words if first.setdefault(words, here) == here else None)
                known = np.array([p is None for p in packed], bool)
                bucket = np.where(known, mix(keys[rows[0]].view(np.uint64)).view(np.int64), rows[3])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket, pa.int64()), batch["doc_id"].take(pa.array(rows[0])), pa.array(keys[rows[0]], pa.int64()),
                     pa.array(rows[1], pa.int64()), pa.array(rows[2], pa.int64()), pa.array(packed, pa.binary())], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"bucket long, doc_id {kind}, row_key long, start long, windows long, words binary")


def _repeats(packed: DataFrame, window: int) -> DataFrame:
    """``row_key`` and the words (``low`` up to ``high``) that repeated windows cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, seen = None, {}
        for batch in batches:
            out = []
            for b, key, start, windows, words in zip(*(batch[n].to_pylist() for n in ("bucket", "row_key", "start", "windows", "words")), strict=True):
                if words is None:
                    out.append((key, start, start + windows + window - 1))
                    continue
                if b != bucket:
                    bucket, seen = b, {}
                words = words.split(b" ")
                for i in range(windows):
                    if seen.setdefault(b" ".join(words[i:i + window]), (key, start + i)) != (key, start + i):
                        if out and out[-1][0] == key and out[-1][1] <= start + i <= out[-1][2]:
                            out[-1] = (key, out[-1][1], max(out[-1][2], start + i + window))
                        else:
                            out.append((key, start + i, start + i + window))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], ["row_key", "low", "high"])

    in_order = packed.repartition("bucket").sortWithinPartitions("bucket", F.col("doc_id").asc_nulls_last(), "row_key", "start")
    return in_order.mapInArrow(run, "row_key long, low long, high long")


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """``docs`` without the words that repeat an earlier passage.

    A word goes if any window of ``window`` words that covers it also starts earlier: in a
    document with a smaller ``doc_id`` or before it in the same one. Windows are judged on
    the texts as they come in. Adds ``n_words``, ``n_removed`` and ``kept``, the remaining
    words joined by one space.

    NULL texts have no words. Documents without an id come after all others. Rows equal in
    id and text are one document, so they do not count as repeats of each other.
    """
    docs = docs.withColumnsRenamed({c: f"given {c}" for c in docs.columns if c not in ("doc_id", "text")})
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    repeated = _repeated(_minimisers(keyed, window)).groupBy("row_key").agg(F.collect_set("minimiser").alias("repeated"))
    # Both joins take the same columns of the documents, so one shuffle of the texts serves both.
    covered = (_repeats(_packed(keyed.join(repeated, "row_key"), window), window)
               .groupBy("row_key").agg(F.collect_list(F.struct("low", "high")).alias("covered")))

    def cut(texts: pa.Array, covered: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(texts, covered, strict=True):
            words = (text.as_py() or "").encode().split()
            gone = np.zeros(len(words) + 1, np.int64)
            for span in spans.as_py() or ():
                gone[span["low"]] += 1
                gone[span["high"]] -= 1
            gone = np.cumsum(gone)[:-1] > 0
            kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g] if gone.any() else words
            rows.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept": b" ".join(kept).decode()})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))

    cut = F.arrow_udf(cut, "n_words long, n_removed long, kept string")
    return (keyed.join(covered, "row_key", "left").withColumn("cut", cut("text", "covered"))
            .select(*[F.col(f"`{c}`").alias(c.removeprefix("given ")) for c in docs.columns], "cut.*"))
