"""The corpus operations applied to the tables of a source folder.

Each function takes ``(spark, source_dir)`` and works on the whole table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir, prepare
from .filter_audit import audit_filters
from .hamming import nearest_codes, sign_code
from .lattice_lm import score_documents
from .mixing import mix_sizes
from .packing import pack_documents
from .quality import fit_quality
from .substrings import remove_repeats
from .url_rules import UrlRule, judge_urls
from .warc import read_archives, write_archives

TOKENIZER = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"
#: A score from which on a text counts as good.
GOOD_SCORE = 0.3

URL_RULES = (
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text. Rows without an id are in none."""
    return F.crc32(doc_id.cast("string")) % folds


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probabilities of all documents, learnt from six of seven folds. Documents
    without an id are neither learnt from nor in the held-out fold."""
    docs, fold = _table(spark, source_dir, "documents"), _fold(F.col("doc_id"), 7)
    held_out = F.coalesce(_fold(F.col("doc_id"), 7) == 2, F.lit(False)).alias("held_out")
    scored = score_documents(docs, fold != 2, PIECES)
    return scored.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest sign codes for every hundredth vector, among all vectors."""
    vectors = _table(spark, source_dir, "embeddings")
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    bits = 64 * max(1, -(-longest // 64))
    codes = vectors.select(F.col("vec_id").alias("id"), F.when(F.col("embedding").isNotNull(), sign_code(F.col("embedding"), bits)).alias("code"))
    return nearest_codes(codes.where("id % 100 = 0"), codes, bits=bits, segments=bits // 16)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document once passages of 20 words seen before are cut."""
    return (remove_repeats(_table(spark, source_dir, "documents").select("doc_id", "text"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is of good quality, learnt from four of five folds
    of the labels. Documents without an id count as held out."""
    docs = _table(spark, source_dir, "documents")
    labels = _table(spark, source_dir, "labels").where(_fold(F.col("doc_id"), 5) != 0)
    model = fit_quality(docs, labels)
    return (docs.select("doc_id", F.coalesce(_fold(F.col("doc_id"), 5) == 0, F.lit(True)).alias("held_out"),
                        model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int")))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages written as web archives and read back, with the digest, size and
    kind of each record."""
    pages = _table(spark, source_dir, "pages")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    read = read_archives(write_archives(pages, folder), folder, pages.schema["page_id"].dataType.simpleString())
    return read.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(_table(spark, source_dir, "documents"), TOKENIZER)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words taken from each document when the sources are mixed 1 : 2 : 3."""
    return mix_sizes(_table(spark, source_dir, "documents"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rule and verdict for every page's URL."""
    return judge_urls(_table(spark, source_dir, "pages"), URL_RULES)


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each document filter removes from each source, in every order of the filters."""
    return audit_filters(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))
