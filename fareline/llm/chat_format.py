"""Conversations as training text: one string each, with the turns marked.

Turns of a conversation are collected, put in order and written one after the other.
Neighbours of the same role share one head::

    <|im_start|>user
    first text<|im_next|>second text<|im_end|>

A text that holds such a mark itself would break the template, so ``<|`` gets a backslash
between its two characters, and ``<\\|`` one more. That can be undone exactly, and leaves
all other texts as they are. Everything here is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END, LINE = "<|im_start|>", "<|im_next|>", "<|im_end|>\n", "<|nl|>"
#: The role whose texts are learnt from.
LEARNT = "assistant"


def escape(text: Column) -> Column:
    """``text`` without anything that could be taken for a mark; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*\|)", "<$1")


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit(LINE))  # a role ends with its line


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit(LINE), F.lit("\n")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``mask`` of each conversation in ``turns``
    (``conv_id``, ``turn``, ``role``, ``text``).

    ``mask`` has an entry per turn: after ``skip`` characters that are not learnt come
    ``chars`` of its text, which are if ``learn`` is true. What follows the last entry isn't.

    Turns without a number come first; those with the same one are in an order that
    depends on nothing but their role and text. Repeated rows are turns of their own. A NULL role or text is empty, and rows
    without a ``conv_id`` are one conversation. Its text is a value of one row, so a
    conversation has to fit into memory.
    """
    rows = turns.select("conv_id", F.struct("turn", _escape_role(F.col("role")).alias("role"), escape(F.col("text")).alias("text")).alias("row"))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    role = lambda i: F.get("rows", i)["role"]
    # The places where a run of one role begins, and one behind the last turn.
    heads = F.filter(F.sequence(F.lit(0), F.size("rows")), lambda i: ~F.coalesce(role(i) == role(i - 1), F.lit(False)))
    runs = ordered.withColumn("heads", heads)
    merged = runs.withColumn("runs", F.transform(F.slice("heads", F.lit(1), F.size("heads") - 1), lambda low, k: F.struct(
        role(low).alias("role"),
        F.transform(F.slice("rows", low + 1, F.get("heads", k + 1) - low), lambda t: t["text"]).alias("texts"))))
    head = lambda run: F.concat(F.lit(START), run["role"], F.lit("\n"))
    formatted = F.array_join(F.transform("runs", lambda run: F.concat(head(run), F.array_join(run["texts"], NEXT), F.lit(END))), "")
    mask = F.flatten(F.transform("runs", lambda run, k: F.transform(run["texts"], lambda text, j: F.struct(
        F.when(j > 0, len(NEXT)).otherwise(F.length(head(run)) + F.when(k > 0, len(END)).otherwise(0)).alias("skip"),
        F.length(text).alias("chars"), (run["role"] == LEARNT).alias("learn")))))
    return merged.select("conv_id", formatted.alias("formatted"), mask.alias("mask"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``turns`` of formatted conversations: the roles and
    texts as they were before, and whether each is learnt from."""
    runs = F.split("formatted", r"<\|im_end\|>\n", -1)

    def turns(run: Column) -> Column:
        parts = F.split(F.substring(run, F.lit(len(START) + 1), F.length(run)), "\n", 2)
        role = _unescape_role(parts[0])
        return F.transform(F.split(parts[1], r"<\|im_next\|>", -1), lambda text: F.struct(role.alias("role"), text.alias("text")))

    split = formatted.withColumn("runs", runs)
    read = split.withColumn("read", F.flatten(F.transform(F.slice("runs", F.lit(1), F.size("runs") - 1), turns)))
    # Text that the mask does not measure exactly is not learnt from.
    return read.select("conv_id", "formatted", F.zip_with("read", "mask", lambda t, m: F.struct(
        t["role"].alias("role"), unescape(t["text"]).alias("text"), (m["learn"] & (m["chars"] == F.length(t["text"]))).alias("learn"))).alias("turns"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and say what each holds: the number of turns,
    a digest of them, the characters learnt from, their digest, and the length of the
    formatted text."""
    read = read_conversations(format_conversations(turns))
    learnt = read.withColumn("learnt", F.array_join(F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: t["text"]), ""))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return learnt.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
