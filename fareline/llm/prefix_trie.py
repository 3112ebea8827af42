"""The trie of all beginnings that conversations share, with totals for each.

A node is a distinct sequence of first turns. Sequences are cut at half their depth, and
the halves again, down to single turns. Every cut prefix has a name, so the trie above a
cut and the forest below it are built without each other, and so are all the others of
their size. Totals then go up: two levels of half the depth become one when the sums
of each lower tree are grafted onto the prefix it hangs from, and from there onto the
prefixes above it. So depth costs its logarithm in steps, and no step follows a path
turn by turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .steps import store_step

_NAME = ["depth", "name"]


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row per conversation and depth, from the empty prefix on: its ``name`` (a 128-bit
    hash of its turns), that of the prefix above, the ``bytes`` of its last text, and whether
    the conversation ``ends`` there."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.lit(1).alias("level"), "turn", F.xxhash64(role, text).alias("one"), F.xxhash64(F.lit(1), role, text).alias("two"),
                        F.octet_length(text).cast("long").alias("bytes"))
    tops = conversations.select("conv_id").distinct().select("conv_id", F.lit(0), F.lit(None).cast("long"), F.lit(0).cast("long"), F.lit(0).cast("long"), F.lit(0).cast("long"))
    in_order = Window.partitionBy("conv_id").orderBy("level", F.col("turn").asc_nulls_first(), "one", "two")
    placed = rows.union(tops).where("conv_id IS NOT NULL").withColumns({
        "depth": (F.row_number().over(in_order) - 1).cast("long"), "ends": F.lead("level").over(in_order).isNull()})
    # Hashes that depend on the place can be put together in any way, so Spark keeps a running one.
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    named = placed.withColumn("name", F.struct(F.bit_xor(F.xxhash64("depth", "one")).over(so_far).alias("one"),
                                               F.bit_xor(F.xxhash64("depth", "two")).over(so_far).alias("two")))
    return named.withColumn("above", F.lag("name").over(in_order)).select("conv_id", "depth", "name", "above", "bytes", "ends")


def _graft(nodes: DataFrame, prefixes: DataFrame, half: int) -> DataFrame:
    """Totals within blocks of ``2 * half`` levels, from those within blocks of ``half``."""
    tops = nodes.where(F.col("depth") % (2 * half) == half)
    # One conversation of each cut prefix stands for it: its own prefixes are all that are above.
    trees = tops.groupBy("depth", "above").agg(F.min("conv_id").alias("conv_id"), F.sum("saved_tokens").alias("saved"), F.sum("n_leaves").alias("leaves"))
    levels = trees.select("conv_id", F.expr(f"depth - {half}").alias("low"), F.col("depth").alias("cut"), "saved", "leaves")
    grafted = (prefixes.select("conv_id", *_NAME).where(F.col("depth") % (2 * half) < half)
               .join(levels, "conv_id").where("low <= depth AND depth < cut")
               .groupBy(*_NAME).agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves")))
    more = lambda total, part: (F.col(total) + F.coalesce(part, F.lit(0))).alias(total)
    return nodes.join(grafted, _NAME, "left").select(*[c for c in nodes.columns if c not in ("saved_tokens", "n_leaves")],
                                                     more("saved_tokens", "saved"), more("n_leaves", "leaves"))


def _ends(prefixes: DataFrame) -> DataFrame:
    """A digest of the conversations that end at each prefix, in order of their ids. A digest
    is made in one go, so the ids of one prefix pass through one task, a few at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, hashlib.sha256()
        row = lambda: pa.RecordBatch.from_pylist([{"depth": last[0], "one": last[1], "two": last[2], "ends_sha256": digest.hexdigest()}])
        for batch in batches:
            for *key, conv_id in zip(*(batch[c].to_pylist() for c in ("depth", "one", "two", "conv_id")), strict=True):
                if key != last:
                    if last:
                        yield row()
                    last, digest = key, hashlib.sha256(str(conv_id).encode())
                else:
                    digest.update(b",%d" % conv_id)
        if last:
            yield row()

    ends = prefixes.where("ends").select("depth", "name.*", "conv_id").repartition("depth", "one", "two")
    found = ends.sortWithinPartitions("depth", "one", "two", "conv_id").mapInArrow(run, "depth long, one long, two long, ends_sha256 string")
    return found.select("depth", F.struct("one", "two").alias("name"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row per distinct beginning of the conversations in ``turns`` (``conv_id``, a whole
    number, ``turn``, ``role``, ``text``), the empty one included.

    ``conv_id``: the smallest that begins so; with ``depth``, the number of turns, it tells
    nodes apart. ``parent_conv_id``: that of the node above. ``n_convs``: conversations that
    begin so; ``n_children``: nodes right below; ``n_leaves``: nodes in the subtree without
    any below; ``saved_tokens``: bytes of text that need not be read again in the subtree
    when each node is read once; ``ends_sha256``: digest of the ids that end here.

    ``conversations`` may name more ids, which have no turns. Turns without a number come
    first; those with the same one are in an order that depends on their role and text alone.
    A NULL role or text is empty. Repeated rows are turns of their own, and rows without a
    ``conv_id`` are left out. Turns are compared by 128-bit hashes.
    """
    prefixes = store_step(_prefixes(turns, turns if conversations is None else conversations.select("conv_id").union(turns.select("conv_id"))))
    nodes = prefixes.groupBy(*_NAME).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                                         F.any_value("above").alias("above"), F.any_value("bytes").alias("bytes"))
    below = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("above").alias("name")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = store_step(nodes.join(below, _NAME, "left").select(
        *_NAME, "above", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.expr("(n_convs - 1) * bytes").alias("saved_tokens"), F.col("n_children").isNull().cast("long").alias("n_leaves")))
    deepest, half = nodes.agg(F.max("depth")).first()[0] or 0, 1
    while half <= deepest:
        nodes = store_step(_graft(nodes, prefixes, half))
        half *= 2
    parents = nodes.where("n_children > 0").select((F.col("depth") + 1).alias("depth"), F.col("name").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, ["depth", "above"], "left").join(_ends(prefixes), _NAME, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
