"""The stages of the corpus pipeline on made-up documents with odd rows and columns."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

CLASHING = ["row_key", "key", "kept", "covered", "n_removed", "n_words", "cut", "given", "repeated", "first", "row", "size", "taken", "component_id"]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Made-up documents: good ones of long words, bad ones of digits, copies, a shared passage."""
    rng, folder = random.Random(4), tmp_path_factory.mktemp("corpus")
    good, bad = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(600)], [str(rng.randrange(900)) for _ in range(300)]
    text = lambda words, n: " ".join(rng.choices(words, k=n))
    passage, rows = text(good, 60), []
    for i in range(400):
        rows.append((i, text(good if i % 2 else bad, rng.randint(30, 200)), i % 2))
    rows += [(1000 + i, rows[1][1], None) for i in range(30)] + [(2000 + i, f"{text(good, 50)} {passage} {text(good, 20)}", None) for i in range(5)]
    rows += [(3000, None, None), (3001, "", None), (3002, " \n", None), (None, text(good, 40), None), (3003, rows[3][1], None), (3003, rows[3][1], None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    docs = frame.drop("quality").withColumns({"source": F.concat(F.lit("s"), F.col("doc_id") % 3), "n_chars": F.length("text").cast("long")})
    docs.write.parquet(str(folder / "documents.parquet"))
    frame.where("quality IS NOT NULL").select("doc_id", "quality", F.lit(0).alias("toxic")).write.parquet(str(folder / "labels.parquet"))
    return str(folder), passage


def test_stages_keep_columns_and_do_their_work(spark, source):
    folder, passage = source
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({c: F.lit(c) for c in CLASHING})
    kept = {}
    for name, stage in pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder).checkpoint()
        assert out.dtypes == docs.dtypes, name
        assert all(out.where(F.col(c).isNull() | (F.col(c) != c)).isEmpty() for c in CLASHING), name
        assert stage(spark, docs.where("false"), folder).count() == 0
        docs = kept[name] = out
    ids = {name: {r[0] for r in df.select("doc_id").collect()} for name, df in kept.items()}
    bad = {i for i in range(0, 400, 2)}
    assert len(ids["quality"] & bad) < 20 and len(ids["quality"] - bad) > 220
    assert len(ids["near_duplicates"] & ({1} | set(range(1000, 1030)))) == 1
    texts = [r[0] or "" for r in kept["repeats"].select("text").collect()]
    assert sum(passage in t for t in texts) == 1
    assert kept["repeats"].where("n_chars != length(text)").isEmpty()
    packed = pipeline.pack(spark, docs, folder)
    assert packed.where("length > 2048").isEmpty() and not packed.isEmpty()


def test_all_stages_run_one_after_the_other(spark, source):
    assert pipeline.run(spark, source[0]).where("sequence_id IS NULL").isEmpty()


def test_documents_without_copies_are_not_shuffled(spark, tmp_path):
    """Made-up documents of random words, of which one in twenty has a copy. Only rows that
    come straight from a scan know the file they are from."""
    rng = random.Random(5)
    rows = [(i, " ".join("".join(rng.choices("abcdefghij", k=9)) for _ in range(40))) for i in range(400)]
    copies = [(1000 + i, rows[i][1]) for i in range(0, 400, 20)] + [rows[7], (None, rows[8][1])]
    spark.createDataFrame(rows + copies, "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    out = pipeline.keep_one_of_each(spark, spark.read.parquet(str(tmp_path / "docs")), "").withColumn("file", F.input_file_name()).collect()
    assert sorted((r["doc_id"], r["text"]) for r in out) == rows
    assert sum(r["file"] != "" for r in out) > 390
