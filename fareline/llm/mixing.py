"""Mixing sources to target weights.

Each source gets a word budget. Its documents are put in the order of a random
key made from the row itself, and the mix takes them in that order, over and
over, until the budget is spent. Whole rounds need no order at all; for the last
one, sums per slice of the key range find the slice in which the budget ends, and
only the rows of that slice are sorted. The outcome per source is one cut key, so
taking the mix is a pass over the documents without a shuffle of their texts.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .words import SPACES, word_count

#: Slices of the key range per source; each holds 1 / 4096 of a source's rows.
SLICE_BITS = 12


def order_key(*columns: str, seed: int = 0) -> Column:
    """A random-looking 64-bit key, the same in every run."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = (1, 2, 3), most: float = 3
                   ) -> dict[str | None, float]:
    """Words wanted from each source.

    Sources in code point order, NULL last, take the weights in turn and share the
    total of all sizes by them. No source gives more than ``most`` times its size:
    the excess is shared out again by weight until no target is above that.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    open_, targets, left = [s for s in names if sizes[s]], {s: 0.0 for s in names}, float(sum(sizes.values()))
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if share * weight[s] > most * sizes[s]]
        for s in full or open_:
            targets[s] = float(most * sizes[s]) if full else share * weight[s]
            left -= targets[s]
        open_ = [s for s in open_ if s not in full] if full else []
    return targets


def plan_mix(sized: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3) -> DataFrame:
    """One row per source: ``mix_source``, ``source_size``, ``target``, ``rounds``
    (times every document is taken whole), ``cut_key`` (documents with a smaller
    key are taken once more) and ``cut_words`` (taken from one with that very key).

    ``sized`` has ``source``, ``size`` and ``key``. Rows that share a key are
    copies of each other; those at the cut share what is left evenly.
    """
    spark = sized.sparkSession
    totals = {r["source"]: r["n"] for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    targets = source_targets(totals, weights, most)
    plan = pd.DataFrame({"mix_source": pd.Series(list(totals), dtype=object), "source_size": list(totals.values())})
    plan["target"] = [targets[s] for s in totals]
    budget = [round(targets[s]) for s in totals]
    plan["rounds"] = [b // n if n else 0 for b, n in zip(budget, totals.values(), strict=True)]
    plan["rest"] = [b % n if n else 0 for b, n in zip(budget, totals.values(), strict=True)]
    schema = pa.schema([("mix_source", pa.string()), ("source_size", pa.int64()), ("target", pa.float64()),
                        ("rounds", pa.int64()), ("rest", pa.int64())])
    planned = spark.createDataFrame(pa.Table.from_pandas(plan, schema, preserve_index=False))

    sliced = sized.where("size > 0").withColumn("slice", F.shiftright("key", 64 - SLICE_BITS))
    running = Window.partitionBy("source").orderBy("slice")
    sums = (sliced.groupBy("source", "slice").agg(F.sum("size").alias("n"))
            .withColumn("before", F.sum("n").over(running) - F.col("n")))
    ends = (sums.join(planned, F.col("source").eqNullSafe(F.col("mix_source")))
            .where("before <= rest AND rest < before + n")
            .select("mix_source", F.col("slice").alias("cut_slice"), F.expr("rest - before").alias("rest")))
    keys = (sliced.join(ends, F.col("source").eqNullSafe(F.col("mix_source")) & (F.col("slice") == F.col("cut_slice")))
            .groupBy("mix_source", "key", "rest").agg(F.sum("size").alias("n"), F.count(F.lit(1)).alias("copies")))
    in_slice = Window.partitionBy("mix_source").orderBy("key")
    cuts = (keys.withColumn("before", F.sum("n").over(in_slice) - F.col("n"))
            .where("before <= rest AND rest < before + n")
            .select("mix_source", F.col("key").alias("cut_key"), F.expr("(rest - before) div copies").alias("cut_words")))
    found = {r["mix_source"]: (r["cut_key"], r["cut_words"]) for r in cuts.collect()}  # a row per source
    plan["cut_key"] = [found.get(s, (None, 0))[0] for s in totals]
    plan["cut_key"] = plan["cut_key"].astype("Int64")
    plan["cut_words"] = [found.get(s, (None, 0))[1] for s in totals]
    for name in ("cut_key", "cut_words"):
        schema = schema.append(pa.field(name, pa.int64()))
    return spark.createDataFrame(pa.Table.from_pandas(plan, schema, preserve_index=False)).drop("rest")


def taken_words(size: str = "size", key: str = "key") -> Column:
    """Words the mix takes from a document, once it is joined with its source's plan."""
    last = (F.when(F.col(key) < F.col("cut_key"), F.col(size))
            .when(F.col(key) == F.col("cut_key"), F.col("cut_words")).otherwise(F.lit(0)))
    return (F.col("rounds") * F.col(size) + last).cast("long")


def size_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words) and ``key`` of every document."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"))


def mix_sizes(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3, seed: int = 0) -> DataFrame:
    """What the mix takes from each document: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target``, ``taken``.

    Every row of ``docs`` gives one row. The words taken from a source add up to its
    target rounded to a whole word (short of it by less than the number of copies of
    one row, when the cut falls on repeated rows). Documents without words give 0, and
    NULL is a source like any other.
    """
    sized = size_documents(docs, seed).checkpoint()  # small rows; spares further passes over the texts
    plan = plan_mix(sized, weights, most)
    joined = sized.join(plan, F.col("source").eqNullSafe(F.col("mix_source")))
    return joined.select("doc_id", "source", "size", "source_size", "target", taken_words().alias("taken"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3, seed: int = 0) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``.

    A document comes once for each time it is taken whole, and the one at the cut
    also with its first words alone. ``n_chars``, where there is one, counts the
    characters of the text as it now is. Documents the mix takes nothing of are left out.
    """
    plan = plan_mix(size_documents(docs, seed).checkpoint(), weights, most)
    names = docs.columns
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col("source").alias("source_"),
                      word_count(F.col("text")).alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"))
    taken = (row.join(plan, F.col("source_").eqNullSafe(F.col("mix_source")))
             .withColumn("taken", taken_words()).where("taken > 0"))
    # A copy takes all words but the last one, which takes the rest.
    copies = taken.withColumn("words", F.explode(F.transform(
        F.sequence(F.lit(1), F.expr("CAST(ceil(taken / size) AS INT)")),
        lambda i: F.least(F.col("size"), F.col("taken") - (i - 1) * F.col("size")))))
    text = F.when(F.col("words") == F.col("size"), F.col("row.text")).otherwise(first_words(F.col("row.text"), F.col("words")))
    out = copies.withColumn("cut_text", text)
    changed = {"text": F.col("cut_text"), "n_chars": F.length("cut_text").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return out.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in names])


def first_words(text: Column, n: Column) -> Column:
    """The first ``n`` words of a text, joined by single spaces."""
    words = F.filter(F.split(text, rf"{SPACES}+"), lambda w: w != "")
    return F.array_join(F.slice(words, F.lit(1), F.greatest(n, F.lit(1)).cast("int")), " ")
