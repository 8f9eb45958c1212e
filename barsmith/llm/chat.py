"""Formatting reply trees as conversations.

Messages point to the message that they answer, so a discussion is a tree and
each of its root-to-leaf paths is one conversation.  Paths are enumerated by
joining the tree with itself: every round doubles the distance that a pointer
spans, so a path of n messages takes about log2(n) joins of narrow rows.
Branches are ranked by the scores that the pointers add up; only the chosen ones'
messages are listed and put into a template.  Everything is SQL functions: no
Python runs on the data.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barsmith.llm.lineage import checkpointed

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: Start of a control string of this or another common template, and the backslashes that escape it.
_CONTROL = r"([<\[])(\\*)(?=\||/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """The text with one more backslash inside every control string, so that none of them remains."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def _pointers(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Per level i, ``tree, node, ancestor, total``: who is 2**i messages above whom; then who is so without end.

    ``total`` is the score of all messages from the node up to the one below the
    ancestor.  Each level is the previous one joined with itself.  Checkpoints keep
    later joins from repeating earlier ones.  More steps up than there are messages
    are possible only below messages that answer each other in a circle.
    """
    parents = messages.select("tree", F.col("node").alias("ancestor"))
    level = messages.where("parent <> node").select("tree", "node", F.col("parent").alias("ancestor"), F.col("score").alias("total"))
    level = checkpointed(level.join(parents, ["tree", "ancestor"], "left_semi").select("tree", "node", "ancestor", "total"))
    levels, most = [], messages.count()
    while 1 << len(levels) <= most and not level.isEmpty():
        levels.append(level)
        further = level.select("tree", F.col("node").alias("ancestor"), F.col("ancestor").alias("further"), F.col("total").alias("more"))
        joined = level.join(further, ["tree", "ancestor"])
        level = checkpointed(joined.select("tree", "node", F.col("further").alias("ancestor"), (F.col("total") + F.col("more")).alias("total")))
    return levels, level


def score_paths(messages: DataFrame, levels: list[DataFrame], endless: DataFrame) -> DataFrame:
    """``tree, leaf, score``: the mean score of the messages on every root-to-leaf path.

    Each leaf climbs to its root in the longest steps possible and adds up what
    they carry, so it stays one row however long its path is.
    """
    answered = messages.where("parent <> node").select("tree", F.col("parent").alias("node"))
    leaves = messages.join(answered, ["tree", "node"], "left_anti").join(endless, ["tree", "node"], "left_anti")
    climbing = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0.0).alias("sum"), F.lit(0).cast("long").alias("above"))
    for i, level in reversed(list(enumerate(levels))):
        climbing = climbing.join(level, ["tree", "node"], "left").select(
            "tree", "leaf", F.coalesce("ancestor", "node").alias("node"), (F.col("sum") + F.coalesce("total", F.lit(0.0))).alias("sum"),
            (F.col("above") + F.when(F.col("ancestor").isNotNull(), 1 << i).otherwise(0)).alias("above"),
        )
    at_root = climbing.join(messages.select("tree", "node", "score"), ["tree", "node"])
    return at_root.select("tree", "leaf", ((F.col("sum") + F.col("score")) / (F.col("above") + 1)).alias("score"))


def enumerate_paths(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``tree, leaf, node, above``: every message on the paths from the given leaves to their roots, and its distance from the leaf.

    A distance is a sum of different powers of two, so joining the levels one by
    one finds each ancestor once.
    """
    paths = checkpointed(leaves.select("tree", "leaf", F.col("leaf").alias("node"), F.lit(0).cast("long").alias("above")))
    for i, level in reversed(list(enumerate(levels))):
        higher = paths.join(level, ["tree", "node"]).select(
            "tree", "leaf", F.col("ancestor").alias("node"), (F.col("above") + (1 << i)).alias("above")
        )
        paths = checkpointed(paths.unionByName(higher))
    return paths


def format_reply_trees(messages: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """Format the best ``branches`` root-to-leaf paths of every reply tree.

    ``messages`` has ``tree, node, parent`` (integers), ``role, text, score``.  A
    path's score is the mean of its messages' scores; ties go to the larger leaf.
    Returns ``tree, leaf, n_turns, formatted, loss_spans``: the spans give start
    (from 0) and length, in code points, of the texts to train on.

    A null role or text is an empty one, a null score is 0, and null trees are
    one tree.  A message whose parent is null, missing or itself is a root.  Of
    rows that repeat a node, the one with the smallest parent, role, text and
    score counts; rows without a node are left out.  Messages below a circle of
    answers have no root and so no path.
    """
    tree = F.struct(F.col("tree").isNull().alias("none"), F.coalesce("tree", F.lit(0)).alias("id"))
    said = F.struct(
        "parent",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
    named = messages.where("node IS NOT NULL").groupBy(tree.alias("tree"), "node").agg(F.min(said).alias("said"))
    nodes = checkpointed(named.select("tree", "node", "said.*"))
    messages = nodes.select("tree", "node", "parent", "score")
    levels, endless = _pointers(messages)
    best = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("leaf"))
    chosen = score_paths(messages, levels, endless).withColumn("place", F.row_number().over(best)).where(F.col("place") <= branches)
    paths = enumerate_paths(chosen, levels)

    escaped = nodes.select("tree", "node", escape(F.col("role")).alias("role"), escape(F.col("text")).alias("text"))
    turn = F.concat(F.lit(TURN), "role", F.lit(TEXT), "text", F.lit(END))
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("above")).rowsBetween(Window.unboundedPreceding, -1)
    length = F.char_length("text").cast("long")
    start = F.coalesce(F.sum(F.char_length("turn")).over(before), F.lit(0)) + len(TURN) + F.char_length("role") + len(TEXT)
    turns = paths.join(escaped, ["tree", "node"]).withColumn("turn", turn)
    placed = turns.select(
        "tree", "leaf", (-F.col("above")).alias("at"), "turn",
        F.when(F.col("role") == escape(F.lit(trained_role)), F.struct(start.alias("start"), length.alias("length"))).alias("span"),
    )
    gathered = placed.groupBy("tree", "leaf").agg(F.sort_array(F.collect_list(F.struct("at", "turn", "span"))).alias("turns"))
    return gathered.select(
        F.when(~F.col("tree.none"), F.col("tree.id")).alias("tree"),
        "leaf",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.turn", "").alias("formatted"),
        F.array_compact("turns.span").alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """``role, text`` of every turn of a formatted conversation."""
    turns = F.split(formatted, re.escape(END) + "|" + re.escape(TURN))
    return F.transform(
        F.filter(turns, lambda turn: turn != ""),
        lambda turn: F.struct(
            unescape(F.substring_index(turn, TEXT, 1)).alias("role"), unescape(F.substring_index(turn, TEXT, -1)).alias("text")
        ),
    )


def trained_texts(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, in order."""
    return F.transform(spans, lambda span: unescape(F.substr(formatted, (span["start"] + 1).cast("int"), span["length"].cast("int"))))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format every reply tree's best path and read it back: counts and digests per conversation.

    Returns ``conv_id, n_turns, turns_sha256`` (role and text of every turn, each
    ended by a line break), ``loss_chars, loss_sha256`` (all text under the loss
    mask) and ``formatted_chars``.
    """
    read = format_reply_trees(messages).select(
        F.col("tree").alias("conv_id"), "formatted", F.explode(F.array(F.struct(
            read_turns(F.col("formatted")).alias("turns"),
            F.array_join(trained_texts(F.col("formatted"), F.col("loss_spans")), "").alias("trained"),
        ))).alias("read"),
    )
    lines = F.transform("read.turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("read.turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("read.trained").cast("long").alias("loss_chars"),
        F.sha2("read.trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
