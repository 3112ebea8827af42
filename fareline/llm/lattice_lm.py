"""Likelihood of texts under a subword lattice.

A word can be cut into pieces of an existing vocabulary in many ways; its probability
is the sum over all of them, found by one forward pass. How likely the pieces are is
counted in the training texts, and every word seen there is one more path through the
lattice. Words are scored once each, not once per occurrence: the scores of the most
frequent ones travel to the texts, the others meet their words in a join.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import hash_words, text_slices

START = "▁".encode()  # marks the beginning of a word in the vocabulary
#: Words whose scores are sent to every task, at 24 bytes each.
FREQUENT = 200_000
#: Words are counted in runs of texts of about so many bytes, since each run gives a row per word.
COUNTED_BYTES = 15 << 17


class Pieces(NamedTuple):
    """Log probabilities (base 10) of pieces by their bytes, None for mere beginnings of
    pieces; ``single`` has those of any one byte."""

    known: dict[bytes, float | None]
    single: list[float]

    def word(self, word: bytes) -> float:
        """The sum over all segmentations, by forward recursion in log space."""
        text = START + word
        size = len(text)
        ahead = [-math.inf] * (size + 1)
        ahead[0] = 0.0
        known, single = self.known, self.single
        for low in range(size):
            here, high = ahead[low], low + 1
            if here == -math.inf:
                continue
            while high <= size:
                piece = text[low:high]
                score = known[piece] if piece in known else None
                if high == low + 1 and score is None:
                    score = single[text[low]]
                if score is not None:
                    score += here
                    gap = ahead[high] - score
                    ahead[high] = max(ahead[high], score) + (math.log10(1 + 10 ** -abs(gap)) if abs(gap) < 12 else 0)
                if piece not in known:
                    break
                high += 1
        return ahead[-1]


def _processor(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path if os.path.exists(path) else os.path.join(os.environ["TOKENIZER_DIR"], path))


def _lower(raw: np.ndarray) -> np.ndarray:
    return np.where((raw >= 65) & (raw <= 90), raw + np.uint8(32), raw)


def _count_words(docs: DataFrame) -> DataFrame:
    """``code`` (64-bit hash), ``word`` and ``n``, its occurrences in rows to ``learn``
    from, for every word of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learn = batch["learn"].to_numpy(zero_copy_only=False)
            for low, raw, offsets in text_slices(batch["text"], COUNTED_BYTES):
                raw = _lower(raw)
                codes, starts, ends = hash_words(raw, offsets)
                used = np.repeat(learn[low:low + len(offsets) - 1], np.diff(np.searchsorted(starts, offsets)))
                codes, first, at = np.unique(codes, return_index=True, return_inverse=True)
                data = raw.tobytes()
                words = [data[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(words, pa.binary()),
                                                  pa.array(np.bincount(at, used, len(codes)).astype(np.int64))], ["code", "word", "n"])

    counted = docs.select("learn", "text").mapInArrow(run, "code long, word binary, n long")
    return counted.groupBy("code").agg(F.any_value("word").alias("word"), F.sum("n").alias("n"))


def _learn_pieces(words: DataFrame, vocabulary: str) -> Pieces:
    """Piece probabilities: how often the vocabulary's own segmentation uses each in the
    distinct training words, plus one. Each word counts once, since the lattice is there
    for words not seen before, which are made like the rare ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _processor(vocabulary)
        counts = np.zeros(coder.get_piece_size(), np.int64)
        for batch in batches:
            texts = [w.decode("utf-8", "replace") for w in batch["word"].to_pylist()]
            lists = coder.encode(texts, num_threads=1)
            ids = np.fromiter((i for x in lists for i in x), np.int64)
            counts += np.bincount(ids, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["piece", "n"])

    coder = _processor(vocabulary)
    counts = np.ones(coder.get_piece_size())
    for row in words.where("n > 0").select("word").mapInArrow(run, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect():
        counts[row["piece"]] += row["n"]  # a row per piece of the vocabulary
    special = [i for i in range(len(counts)) if coder.is_control(i) or coder.is_unknown(i)]
    counts[special] = 0
    with np.errstate(divide="ignore"):
        scores = np.log10(counts / counts.sum())
    known, single = {}, np.full(256, scores[np.isfinite(scores)].min())
    for i in range(len(counts)):
        if coder.is_byte(i):
            single[int(coder.id_to_piece(i)[1:-1], 16)] = scores[i]
        elif i not in special:
            known[coder.id_to_piece(i).encode()] = float(scores[i])
    for piece in list(known):
        for end in range(1, len(piece)):
            known.setdefault(piece[:end], None)
    return Pieces(known, single.tolist())


def score_documents(docs: DataFrame, learn: Column, vocabulary: str) -> DataFrame:
    """Score every document of ``docs`` (``doc_id``, ``text``), learning from the rows
    where ``learn`` is true.

    Tokens are the words, A-Z in lower case, and one end per document. Columns:
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability with word counts plus one) and ``score`` (log10 probability under
    the lattice). A seen word has its share of the training tokens, less the share of
    those seen once, which is what new words can expect; that goes to the lattice of
    pieces. NULL and blank texts are the end alone. Repeated rows are scored alike.
    ``vocabulary`` is a SentencePiece file on every executor or in TOKENIZER_DIR.
    """
    docs = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    words = _count_words(docs).checkpoint()
    ends = docs.where("learn").count()
    total, distinct, once = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1)).first()
    total, distinct = total + ends, distinct + (ends > 0)
    new = max(once, 1) / (max(total, 1) + 1)
    pieces = _learn_pieces(words, vocabulary)
    base = lambda n: np.log10((n + 1) / (total + distinct + 1))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch["n"].to_numpy()
            lattice = np.array([pieces.word(w) for w in batch["word"].to_pylist()], float) + np.log10(new)
            with np.errstate(divide="ignore"):
                seen = np.log10((1 - new) * n / max(total, 1))
            score = np.logaddexp(lattice * np.log(10), seen * np.log(10)) / np.log(10)
            yield pa.RecordBatch.from_arrays([batch["code"], batch["n"], pa.array(base(n)), pa.array(score)], ["code", "n", "base", "score"])

    scored = words.mapInArrow(weigh, "code long, n long, base double, score double").checkpoint()
    sizes = scored.groupBy(F.floor(F.log2(F.col("n") + 1) * 4).alias("level")).count().orderBy(F.desc("level")).collect()
    held, level = 0, 10_000
    for row in sizes:
        held += row["count"]
        if held > FREQUENT:
            break
        level = row["level"]
    often = F.floor(F.log2(F.col("n") + 1) * 4) >= level
    table = scored.where(often).toPandas().sort_values("code")  # at most FREQUENT rows
    codes, values = table["code"].to_numpy(np.int64), table[["base", "score"]].to_numpy(float)
    known = (table["n"] > 0).to_numpy()

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, raw, offsets in text_slices(batch["text"]):
                found, starts, _ = hash_words(_lower(raw), offsets)
                found = found.view(np.int64)
                edges = np.searchsorted(starts, offsets)
                at = np.minimum(np.searchsorted(codes, found), max(len(codes) - 1, 0))
                hit = codes[at] == found if len(codes) else np.zeros(len(found), bool)
                sums = np.zeros((len(found) + 1, 3))
                if len(codes):
                    sums[1:][hit] = np.column_stack([values[at[hit]], known[at[hit]]])
                # Sums start anew with each text, so that its score doesn't depend on what comes before it.
                sums = np.array([sums[a + 1:b + 1].sum(0) for a, b in zip(edges[:-1], edges[1:], strict=True)]).reshape(-1, 3)
                miss, cuts = found[~hit], np.concatenate([[0], np.cumsum(~hit)])[edges]
                yield pa.RecordBatch.from_arrays(
                    [batch["row_id"][low:low + len(edges) - 1], pa.array(np.diff(edges) + 1), *map(pa.array, sums.T),
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(miss))], ["row_id", "n_tokens", "base", "score", "known", "rest"])

    keyed = docs.withColumn("row_id", F.xxhash64("doc_id", "text"))
    once_each = (keyed.select("row_id", "text").mapInArrow(
        look_up, "row_id long, n_tokens long, base double, score double, known double, rest array<long>"))
    parts = once_each.checkpoint()
    rest = (parts.select("row_id", F.explode("rest").alias("code")).join(scored.where(~often), "code")
            .groupBy("row_id").agg(F.sum("base").alias("b"), F.sum("score").alias("s"), F.count_if(F.col("n") > 0).alias("k")))
    copies = parts.groupBy("row_id").agg(F.count(F.lit(1)).alias("copies"), *[F.any_value(c).alias(c) for c in ("n_tokens", "base", "score", "known")])
    end = float(np.log10((1 - new) * ends / total)) if ends else float(np.log10(1 / (total + 1)))
    share = lambda c: F.coalesce(F.col(c) / F.col("copies"), F.lit(0.0))
    sums = copies.join(rest, "row_id", "left").select(
        "row_id", "n_tokens", (F.round(F.col("known") + share("k")) + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + share("b") + float(base(ends))).alias("base_score"),
        (F.col("score") + share("s") + end).alias("score"))
    return keyed.select("doc_id", "learn", "row_id").join(sums, "row_id").drop("row_id")
