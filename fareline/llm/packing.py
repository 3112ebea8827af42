"""Packing tokenised documents into training sequences of fixed length.

The plan is made from the histogram of piece lengths alone, so it costs the same
for a thousand documents and for a trillion. Patterns of a few lengths that fill a
sequence are enumerated, non-negative least squares finds how often to use each so
that together they use up the histogram, and what rounding leaves over is packed
best-fit. Spark then numbers the pieces of each length and looks their places up.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Distinct words whose ids a task remembers between batches.
REMEMBERED = 200_000
#: Texts are tokenised in slices of about so many bytes, to bound a task's memory.
SLICE_BYTES = 2 << 20
SALTS = 4096
#: How the vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


# Tokens ------------------------------------------------------------------


class WordTokenizer:
    """Token ids of texts by a byte-level BPE vocabulary, tokenising each distinct
    word once.

    The vocabulary's split pattern never joins a space to what precedes it, so a text
    cut before every space that follows a visible character has the same ids as the
    whole. Line ends and runs of spaces stay with the word after or before them.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        self.coder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self.separator = ranks[b"\r"]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]

    def _encode(self, text: str) -> np.ndarray:
        return self.coder.encode_to_numpy(text, allowed_special="all")

    def _learn(self, words: list[str]) -> None:
        """Tokenise words in long runs with a carriage return between them, which
        is always a token of its own there; words that have one or end in white
        space go one by one."""
        alone = [w for w in words if "\r" in w or w[-1:].isspace()]
        joined = [w for w in words if not ("\r" in w or w[-1:].isspace())]
        ids = [np.zeros(0, np.uint32), *map(self._encode, alone)]
        lengths = [np.array([len(x) for x in ids[1:]], np.int64)]
        for at in range(0, len(joined), 50_000):
            run = self._encode("\r".join(joined[at:at + 50_000]) + "\r")
            stops = np.flatnonzero(run == self.separator)
            ids.append(run[run != self.separator])
            lengths.append(np.diff(stops, prepend=-1) - 1)
        for word in alone + joined:
            self.known[word] = len(self.known)
        self.ids.append(np.concatenate(ids))
        self.ends.append(self.ends[-1][-1] + np.cumsum(np.concatenate(lengths)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids end."""
        words, per_text = _cut_at_spaces(texts)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) + len(distinct) > REMEMBERED:
            self._forget()
        self._learn([w for w in distinct if w not in self.known])
        self.ids, self.ends = [np.concatenate(self.ids)], [np.concatenate(self.ends)]
        at = np.fromiter((self.known[w] for w in distinct), np.int64, len(distinct))
        at = at[coded.indices.to_numpy()] if len(distinct) else at
        starts, lengths = self.ends[0][at], self.ends[0][at + 1] - self.ends[0][at]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[0][np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]
        return ids, np.concatenate([[0], ends])[np.cumsum(per_text)]


def _cut_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Texts cut before each space that follows a visible character of ASCII or a
    Latin letter of two bytes, and the number of parts of each text."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[:offsets[-1]] if data else np.zeros(0, np.uint8)
    before, lead = np.zeros_like(raw), np.zeros_like(raw)
    before[1:], lead[2:] = raw[:-1], raw[:-2]
    cut = (raw == 0x20) & (((before > 0x20) & (before < 0x7F)) | ((before >= 0x80) & (lead == 0xC3)))
    cut[:offsets[0]] = False
    starts = offsets[:-1][np.diff(offsets) > 0]
    cut[starts] = True
    at = np.flatnonzero(cut)
    parts = np.searchsorted(at, offsets[1:]) - np.searchsorted(at, offsets[:-1])
    edges = np.append(at, offsets[-1]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(edges), data or pa.py_buffer(b"")])
    return words, parts


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pieces of every document's ids: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    A document is its ids and then ``end_id``. One longer than ``capacity`` is cut into
    pieces of that length, of which the first takes the remainder. ``tokenizer`` is the
    path of a file of byte-pair ranks that every executor can open, or its name in the
    folder of the environment variable TOKENIZER_DIR. The end-of-text mark in a text is
    the id after the last rank.
    """
    id_field = docs.schema["doc_id"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordTokenizer(tokenizer if os.path.exists(tokenizer) else os.path.join(os.environ["TOKENIZER_DIR"], tokenizer))
        for batch in batches:
            texts = pc.fill_null(batch["text"].cast(pa.large_string()), "")
            sizes = np.cumsum(pc.binary_length(texts).to_numpy())
            slices = np.flatnonzero(np.diff(sizes // SLICE_BYTES, prepend=0)) + 1
            for low, high in zip([0, *slices], [*slices, len(texts)], strict=True):
                if low == high:
                    continue
                ids, ends = coder.encode(texts[low:high])
                rows, begin = [], 0
                for doc, end in enumerate(ends.tolist(), low):
                    own = np.append(ids[begin:end], np.uint32(end_id)).astype("<u4")
                    begin, start, stop = end, 0, len(own) % capacity or capacity
                    for piece in range(-(-len(own) // capacity)):
                        rows.append((doc, piece, start, stop - start, zlib.crc32(own[start:stop].data)))
                        start, stop = stop, stop + capacity
                doc, *columns = (pa.array(c, pa.int64()) for c in zip(*rows, strict=True))
                columns[0] = columns[0].cast(pa.int32())
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(doc), *columns],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32"])

    schema = f"doc_id {id_field.dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


# Plan --------------------------------------------------------------------


def enumerate_patterns(counts: np.ndarray, capacity: int, anchors: int = 4) -> np.ndarray:
    """Patterns of up to four lengths that fill a sequence to the last token, zeros
    for places not used. Each occurring length is combined with none, one or two
    of the ``anchors`` (quantiles of the lengths) and with the length that is then missing."""
    lengths = np.flatnonzero(counts)
    lengths = lengths[lengths < capacity]
    if not len(lengths):
        return np.zeros((0, 4), np.int64)
    share = np.cumsum(counts[lengths]) / counts[lengths].sum()
    marks = lengths[np.searchsorted(share, (np.arange(anchors) + 0.5) / anchors - 1e-9)]
    extra = [(0, 0), *((m, 0) for m in marks), *((m, n) for i, m in enumerate(marks) for n in marks[i:])]
    patterns = np.array([(a, b, c, capacity - a - b - c) for b, c in extra for a in lengths.tolist()], np.int64)
    patterns = patterns[patterns[:, 3] > 0]
    patterns = patterns[counts[patterns[:, 3]] > 0]
    return np.unique(np.sort(patterns, axis=1)[:, ::-1], axis=0)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 600) -> np.ndarray:
    """Non-negative least squares: how often to use each pattern so that the lengths
    used come closest to ``counts``. Solved by accelerated projected gradients."""
    use = patterns > 0
    size = len(counts)
    total = lambda x: np.bincount(patterns.ravel(), (use * x[:, None]).ravel(), size)
    back = lambda r: (r[patterns] * use).sum(1)
    x = np.ones(len(patterns))
    for _ in range(20):  # the largest eigenvalue bounds the step
        x = back(total(x))
        bound = np.linalg.norm(x)
        x /= bound
    x = np.zeros(len(patterns))
    ahead, pace = x, 1.0
    for _ in range(steps):
        new = np.maximum(0, ahead - back(total(ahead) - counts) / bound)
        faster = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead, x, pace = new + (pace - 1) / faster * (new - x), new, faster
    return x


def _best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest first, for all pieces of a length at a time."""
    room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            space = min((s for s in room if s >= length), default=None)
            if space is None:
                each = min(left, capacity // length)
                pattern, used = (length,) * each, left // each
                left -= used * each
            else:
                pattern, there = room[space].pop()
                used = min(there, left)
                if there > used:
                    room[space].append((pattern, there - used))
                if not room[space]:
                    del room[space]
                pattern, left = (*pattern, length), left - used
            room.setdefault(capacity - sum(pattern), []).append((pattern, used))
    return [x for groups in room.values() for x in groups]


def plan_packing(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns and how many sequences follow each; together they place exactly
    ``counts[n]`` pieces of each length ``n``."""
    left = counts.astype(np.int64).copy()
    patterns = enumerate_patterns(left, capacity)
    plan = []
    if len(patterns):
        repeats = np.floor(fit_repeats(patterns, left.astype(float)) + 1e-6).astype(np.int64)
        for i in np.argsort(-repeats, kind="stable"):
            if not repeats[i]:
                break
            pattern = tuple(int(n) for n in patterns[i] if n)
            times = min(int(repeats[i]), *(int(left[n]) // pattern.count(n) for n in pattern))
            if times:
                plan.append((pattern, times))
                for n in pattern:
                    left[n] -= times
    return plan + _best_fit(left, capacity)


# Placement ---------------------------------------------------------------


def place_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    The pieces of a length are numbered in parallel: they are dealt over salts,
    numbered within each, and start where the earlier salts of their length end.
    Equal rows are separate pieces, each with a place of its own.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[row["length"]] = row["count"]
    slots, sequence = [], 0
    taken = np.zeros(capacity + 1, np.int64)
    for pattern, times in plan_packing(counts, capacity):
        offset = 0
        for length in pattern:
            slots.append((length, taken[length], sequence - taken[length], offset))
            taken[length] += times
            offset += length
        sequence += times
    slots.sort()
    length_of, first, shift, offsets = (np.array(c, np.int64) for c in zip(*slots, strict=True)) if slots else [np.zeros(0)] * 4
    begins = np.searchsorted(length_of, np.arange(capacity + 2))

    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        n, at = length.to_numpy(), np.empty(len(length), np.int64)
        number = number.to_numpy()
        for value in np.unique(n):
            own, low, high = n == value, begins[value], begins[value + 1]
            at[own] = low + np.searchsorted(first[low:high], number[own], side="right") - 1
        return pd.DataFrame({"sequence_id": shift[at] + number, "offset": offsets[at]})

    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(SALTS)))
    starts = (salted.groupBy("length", "salt").agg(F.count(F.lit(1)).alias("n"))
              .select("length", "salt", (F.sum("n").over(Window.partitionBy("length").orderBy("salt")) - F.col("n")).alias("before")))
    order = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "start", "ids_crc32")
    numbered = (salted.withColumn("number", F.row_number().over(order) - 1).join(starts, ["length", "salt"])
                .withColumn("number", F.col("number") + F.col("before")))
    placed = F.pandas_udf(place, "sequence_id long, offset long")
    return (numbered.withColumn("placed", placed("length", "number"))
            .select(*[F.col(c) for c in pieces.columns], "placed.*"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``) into sequences of ``capacity`` tokens.

    One row per piece: its ``doc_id``, ``piece`` number from 0, ``start`` in the
    document, ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset``. Sequences are filled without gaps from 0. NULL and
    empty texts are the end token alone; repeated rows are packed once each.
    """
    return place_pieces(token_pieces(docs, tokenizer, capacity, end_id).checkpoint(), capacity)
