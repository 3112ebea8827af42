"""Quality scores from compression.

A text compresses better with a dictionary made from texts like it. Two Zstandard
dictionaries, one built from texts labelled good and one from texts labelled bad,
give every text two compressed sizes; their normalised difference, set against the
labels by a logistic curve, is the probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts are compressed in pieces of this many bytes: beyond it the compressor has
#: seen enough of the text itself for the dictionaries to make no difference.
PIECE_BYTES = 512
DICTIONARY_BYTES = 64 << 10
LEVEL = 3


def _pieces(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "replace")
    return [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


@dataclass(frozen=True)
class CompressionClassifier:
    """``good`` and ``bad`` are dictionaries; ``weights`` the logistic curve over
    the size difference, the share of a piece that the text leaves empty, and 1."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """A row per text: the size difference, averaged over its pieces by their
        length (positive: more like the good ones), shortness and 1."""
        coders = []
        for data in (self.bad, self.good):
            words = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_FULLDICT)
            words.precompute_compress(level=LEVEL)
            coders.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False,
                                                   write_checksum=False, write_dict_id=False).compress)
        bad, good = coders
        out = np.ones((len(texts), 3))
        for i, text in enumerate(texts):
            total = length = 0.0
            for piece in _pieces(text):
                b, g = len(bad(piece)), len(good(piece))
                total += (b - g) / (b + g) * len(piece)
                length += len(piece)
            out[i, :2] = total / max(length, 1), max(0.0, 1 - length / PIECE_BYTES)
        return out

    def scores(self, texts: list[str | None]) -> np.ndarray:
        if not self.good:
            return np.full(len(texts), self.weights[0])
        return 1 / (1 + np.exp(-np.clip(self.evidence(texts) @ np.array(self.weights), -30, 30)))

    def score(self, text: Column) -> Column:
        """The score of a text column, from 0 to 1; NULL is scored as empty."""

        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                yield pd.Series(self.scores([x if isinstance(x, str) else None for x in batch]))

        return F.pandas_udf(run, "double")(text)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def _sample_pieces(rows: DataFrame, most: int) -> list[bytes]:
    """At most ``most`` pieces of the texts in ``rows``, chosen by their hashes. Each task
    already leaves out all but its own first ones."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["text"]:
                yield pa.RecordBatch.from_arrays([pa.array(_pieces(text.as_py()), pa.binary())], ["piece"])

    pieces = rows.select("text").mapInArrow(cut, "piece binary")
    return [bytes(r["piece"]) for r in pieces.orderBy(F.xxhash64("piece"), "piece").limit(most).collect()]


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 6000, label: str = "quality", pieces: int = 20_000) -> CompressionClassifier:
    """Learn from the documents that ``labels`` (``doc_id`` and a 0/1 column) marks.

    At most ``per_label`` documents of each label are read, chosen by a hash of
    their id. About half of them go into the dictionaries and the others set the
    curve, since texts inside a dictionary compress better than new ones. A dictionary
    is made from at most ``pieces`` pieces of 512 bytes, so what reaches the driver is
    bounded, however long the texts. Labels that are NULL or whose document is missing
    are ignored. Without enough texts of both kinds for the dictionaries, every score is
    the share of good labels (0.5 if there are none).
    """
    marked = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
              .select("doc_id", F.col(label).cast("int").alias("good")).distinct()
              .withColumn("pick", F.xxhash64(F.lit("quality"), "doc_id")))
    chosen = marked.where("good = 0").orderBy("pick", "doc_id").limit(per_label).union(
        marked.where("good = 1").orderBy("pick", "doc_id").limit(per_label))
    # At most 2 * per_label ids travel to the scan of the documents, and their texts are stored once.
    rows = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "good", (F.col("pick") % 2 == 0).alias("read")).checkpoint()
    dictionaries = []
    for kind in (1, 0):
        try:
            dictionaries.append(zstandard.train_dictionary(DICTIONARY_BYTES, _sample_pieces(rows.where("read").where(F.col("good") == kind), pieces)).as_bytes())
        except (zstandard.ZstdError, ValueError):  # too little text to build one
            share = rows.agg(F.avg("good")).first()[0]
            share = share if share is not None else labels.where(F.col(label).isin(0, 1)).agg(F.avg(label)).first()[0]
            return CompressionClassifier(b"", b"", (0.5 if share is None else float(share),))
    model = CompressionClassifier(*dictionaries, (0.0, 0.0, 0.0))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.evidence(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["good"], pa.array(found[:, 0]), pa.array(found[:, 1])], ["good", "difference", "shortness"])

    others = rows.where("NOT read").mapInArrow(weigh, "good int, difference double, shortness double").toPandas()  # 2 * per_label rows at most
    others = others.sort_values(list(others.columns))
    evidence = np.column_stack([others["difference"], others["shortness"], np.ones(len(others))])
    return CompressionClassifier(*dictionaries, tuple(map(float, _logistic(evidence, others["good"].to_numpy(float)))))
