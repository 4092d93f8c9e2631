"""Turn trees of replies into formatted conversations.

Self-joins that double their reach each round find every message's
ancestors, so a tree of depth d takes log2(d) rounds. Branches are ranked by
the mean score of their messages; the best of each tree are formatted, one
conversation a branch, with a mark for what counts in the training loss.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.scratch import Scratch


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn, and all strings that have a meaning to some chat model.

    Those strings are escaped where they stand in a role or text: a backslash
    goes behind their first character, and a backslash of the text itself is
    doubled.
    """

    open: str = "<|start_header_id|>"
    text: str = "<|end_header_id|>\n\n"
    close: str = "<|eot_id|>"
    others: tuple[str, ...] = ("<|begin_of_text|>", "<|end_of_text|>", "<|endoftext|>", "<|im_start|>", "<|im_end|>",
                               "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    trained_role: str = "assistant"

    def escape(self, text: Column) -> Column:
        controls = {x.strip() for x in (self.open, self.text, self.close, *self.others)}
        found = "|".join(f"(?<={re.escape(x[0])})(?={re.escape(x[1:])})" for x in sorted(controls))
        return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), found, r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _ancestors(messages: DataFrame, scratch: Scratch) -> tuple[DataFrame, list[DataFrame]]:
    """Every message's root, depth and summed score, and the tables of ancestors 1, 2, 4, ... steps up.

    Messages whose replies run in a circle have no root and are left out.
    """
    step = messages.alias("a").join(
        messages.select("tree_id", F.col("message_id").alias("parent_id")).alias("b"), ["tree_id", "parent_id"], "left_semi"
    ).select("tree_id", "message_id", F.col("parent_id").alias("up"))
    jumps = [scratch.save(step, "up-0")]
    # ``up`` is NULL once a message's whole way to the root is summed.
    way = scratch.save(messages.select("tree_id", "message_id", "score").join(
        jumps[0], ["tree_id", "message_id"], "left").select(
        "tree_id", "message_id", "up", F.coalesce("up", "message_id").alias("root"), "score",
        F.lit(1).cast("long").alias("depth")), "way-0")
    done, open_ = way.where(F.col("up").isNull()), way.where(F.col("up").isNotNull())
    left = open_.count()
    while left:
        k = len(jumps)
        above = done.unionByName(open_).select(
            "tree_id", F.col("message_id").alias("up"), F.col("up").alias("up2"), F.col("root").alias("root2"),
            F.col("score").alias("score2"), F.col("depth").alias("depth2"))
        # Only messages whose way goes on are joined again.
        way = scratch.save(open_.join(above, ["tree_id", "up"]).select(
            "tree_id", "message_id", F.col("up2").alias("up"), F.col("root2").alias("root"),
            (F.col("score") + F.col("score2")).alias("score"), (F.col("depth") + F.col("depth2")).alias("depth")),
            f"way-{k}")
        last = jumps[-1]
        jumps.append(scratch.save(last.join(
            last.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("up2")), ["tree_id", "up"]).select(
            "tree_id", "message_id", F.col("up2").alias("up")), f"up-{k}"))
        done, open_ = done.unionByName(way.where(F.col("up").isNull())), way.where(F.col("up").isNotNull())
        before, left = left, open_.count()
        if left == before:  # only circles are left
            break
    return done, jumps


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages of each tree's best branches: tree_id, branch (1 is the best), place, role, text.

    ``messages`` has tree_id, message_id, parent_id (NULL or unknown for a
    root), role, text and score. A branch runs from a root to a message without
    replies. Branches rank by mean score, then length, then the id of their
    last message. NULL scores count 0; of rows with the same ids one is used.
    """
    scratch = Scratch(messages.sparkSession, "replies")
    one = Window.partitionBy("tree_id", "message_id").orderBy(F.desc_nulls_last("score"), "parent_id", "role", "text")
    messages = scratch.save(messages.withColumn("copy", F.row_number().over(one)).where("copy = 1").select(
        "tree_id", "message_id", "parent_id", "role", "text",
        F.coalesce("score", F.lit(0.0)).cast("double").alias("score")), "messages")
    way, jumps = _ancestors(messages.select("tree_id", "message_id", "parent_id", "score"), scratch)
    leaves = way.join(messages.select("tree_id", F.col("parent_id").alias("message_id")), ["tree_id", "message_id"],
                      "left_anti")
    rank = Window.partitionBy("tree_id").orderBy(F.desc(F.col("score") / F.col("depth")), F.desc("depth"), "message_id")
    chosen = leaves.withColumn("branch", F.row_number().over(rank)).where(F.col("branch") <= branches)
    path = chosen.select("tree_id", "branch", "message_id", F.col("depth").alias("place"))
    for k, jump in enumerate(jumps):
        # Each round adds the ancestors that lie 2**k steps above those found so far.
        path = path.unionByName(path.join(jump, ["tree_id", "message_id"]).select(
            "tree_id", "branch", F.col("up").alias("message_id"), (F.col("place") - 2**k).alias("place")))
        path = scratch.save(path, f"path-{k}")
    return path.join(messages, ["tree_id", "message_id"]).select("tree_id", "branch", "place", "role", "text")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per branch: tree_id, branch, formatted, loss_spans.

    ``loss_spans`` has the start and length, in code points, of each text of
    the trained role. NULL roles and texts are formatted as empty.
    """
    role, text = (template.escape(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    pieces = turns.select("tree_id", "branch", "place", "role", F.concat(
        F.lit(template.open), role, F.lit(template.text)).alias("head"), text.alias("body"))
    before = Window.partitionBy("tree_id", "branch").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(template.close)
    placed = pieces.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head"))
    span = F.when(F.col("role") == template.trained_role, F.struct("start", F.length("body").cast("long").alias("size")))
    parts = F.sort_array(F.collect_list(F.struct("place", F.concat("head", "body", F.lit(template.close)).alias("piece"))))
    return placed.groupBy("tree_id", "branch").agg(
        F.array_join(parts["piece"], "").alias("formatted"), F.sort_array(F.collect_list(span)).alias("loss_spans"))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before formatting."""
    pieces = F.split(formatted, re.escape(template.close))
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.struct(
        template.unescape(F.substring_index(F.substring(p, len(template.open) + 1, 1 << 30), template.text, 1)).alias("role"),
        template.unescape(F.substring(p, F.instr(p, template.text) + len(template.text), 1 << 30)).alias("text")))


def loss_text(formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss mask, in order, as it was before formatting."""
    return F.array_join(F.transform(spans, lambda s: template.unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["size"].cast("int")))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format whole conversations and sum up what can be read back from the result.

    ``turns`` has conv_id, turn, role and text, each turn answering the one
    before it; turns without a number come last. Returns conv_id, n_turns,
    turns_sha256, loss_chars, loss_sha256 and formatted_chars.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    messages = turns.select("conv_id", "role", "text", F.row_number().over(order).alias("n")).select(
        F.col("conv_id").alias("tree_id"), F.col("n").alias("message_id"), (F.col("n") - 1).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"))
    out = format_conversations(best_branches(messages)).withColumn("turns", read_turns(F.col("formatted"))).withColumn(
        "loss", loss_text(F.col("formatted"), F.col("loss_spans")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
