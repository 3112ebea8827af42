"""From raw documents to packed training sequences.

``STAGES`` run in order, each on what the one before has kept. Every stage takes
``(spark, docs, source_dir)`` and returns documents with the columns it was given; the
last one returns the packed pieces. ``run`` stores each stage's result as a table, so a
lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.cells import among_marked
from fareline.llm.mixing import mix_documents
from fareline.llm.ngram_join import link_documents
from fareline.llm.packing import pack_documents
from fareline.llm.quality import fit_quality
from fareline.llm.queries import GOOD_SCORE, TOKENIZER
from fareline.llm.steps import store_step
from fareline.llm.substrings import remove_repeats
from fareline.session import checkpoint_dir, prepare


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose quality score is below ``GOOD_SCORE``. A NULL text is scored as
    an empty one."""
    labels = prepare(spark).read.parquet(f"{source_dir.rstrip('/')}/labels.parquet")
    return docs.where(fit_quality(docs, labels).score(F.col("text")) >= GOOD_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates: the one with the
    smallest id. Rows equal in id and text are one document; those without an id stay
    unless their text is a near-duplicate of another's, and so do NULL and blank texts."""
    prepare(spark)
    # The row's own hash tells rows apart that share an id, and orders those without one.
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("hash"))
    linked = link_documents(docs.select(key.alias("key"), "text"), key="key")
    shared = store_step(linked.groupBy("key").agg(F.count(F.lit(1)).alias("rows"), F.bool_or(F.expr("key = component_id")).alias("first"))
                        .where("rows > 1 OR NOT first"))
    # Most documents are the first of their group and come once. They stay where they are; only the others' texts are shuffled.
    in_question = among_marked(shared.select(F.xxhash64("key").alias("hash")), "hash")(F.xxhash64("key"))
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key.alias("key"))
    later = shared.where("NOT first").select(F.col("key").alias("later"))
    chosen = keyed.where(in_question).join(later, F.col("key") == F.col("later"), "left_anti").dropDuplicates(["key"])
    return keyed.where(~in_question).union(chosen).select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of 20 words that an earlier document or place has. Texts without any
    stay as they are, also NULL and empty ones; documents of which nothing is left go.
    ``n_chars``, where there is one, is that of the new text."""
    prepare(spark)
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    given = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.lit(None)
    cut = remove_repeats(docs.select("doc_id", "text", given.alias("given")))
    when_cut = lambda new, old: F.when(F.col("n_removed") > 0, new).otherwise(old)
    columns = {c: F.col(f"given.`{c}`") for c in others} | {"doc_id": F.col("doc_id"), "text": when_cut(F.col("kept"), F.col("text"))}
    if "n_chars" in others:
        columns["n_chars"] = when_cut(F.length("kept").cast(docs.schema["n_chars"].dataType), columns["n_chars"])
    return cut.where("n_removed = 0 OR n_removed < n_words").select(*[columns[c].alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take documents so that the sources' words are as 1 : 2 : 3; some come up to three
    times. Texts without a word have no share and go."""
    prepare(spark)
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens. A NULL text is an empty one."""
    prepare(spark)
    return pack_documents(docs, TOKENIZER)


STAGES = [("quality", keep_good), ("near_duplicates", keep_one_of_each), ("repeats", cut_repeats), ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a source folder."""
    prepare(spark)
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
