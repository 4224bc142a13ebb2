"""Training text of conversations that branch: reply trees to formatted turns.

A conversation is a tree of messages, each naming the one it answers. Every
path from the first message to a last reply is a possible conversation. Paths
are found by joins of the replies with themselves that double the distance each
time, so a path of n messages takes about log2(n) of them; the texts are not
part of these joins. The best paths are formatted:

    <|im_start|>role
    text<|im_end|>

Control strings inside texts are escaped: in ``<|``, ``<\\|``, ``<\\\\|`` and so
on, one more backslash goes before the bar. Roles also have line breaks and
percent signs written as %0A and %25. Both can be undone exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollwise.llm.tables import stored

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _role_out(role: Column) -> Column:
    return escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_in(role: Column) -> Column:
    return F.replace(F.replace(unescaped(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def as_replies(turns: DataFrame) -> DataFrame:
    """Conversations given as rows by turn, as reply trees with one branch.

    ``turns`` has conv_id, turn, role and text. Rows of the same turn follow
    each other by role and text, null turns come first. Adds message_id,
    parent_id (null for the first) and score.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.select("conv_id", "role", "text", F.row_number().over(order).cast("bigint").alias("message_id"))
    return placed.withColumn("parent_id", F.nullif(F.col("message_id") - 1, F.lit(0))).withColumn("score", F.lit(0.0))


def branches(messages: DataFrame) -> DataFrame:
    """All paths from a first message to a last reply, as rows: conv_id, leaf_id, message_id, height (0 at the leaf).

    A message that answers an unknown one begins a conversation of its own;
    messages that answer each other in a circle have no first one and are left out.
    """
    links = stored(messages.select("conv_id", "message_id", "parent_id"), "replies")
    known = links.select("conv_id", F.col("message_id").alias("parent_id"))
    parents = links.join(known, ["conv_id", "parent_id"])
    leaves = links.join(parents.select("conv_id", F.col("parent_id").alias("message_id")), ["conv_id", "message_id"], "left_anti")
    # jumps[k]: each message with the one 2^k replies above it.
    jumps = [stored(parents.select("conv_id", "message_id", F.col("parent_id").alias("above")), "jumps")]
    most = links.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    while 1 << len(jumps) < most and not jumps[-1].isEmpty():
        further = jumps[-1].select("conv_id", F.col("message_id").alias("above"), F.col("above").alias("higher"))
        jumps.append(stored(jumps[-1].join(further, ["conv_id", "above"]).select("conv_id", "message_id", F.col("higher").alias("above")), "jumps"))
    paths = leaves.select("conv_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("bigint").alias("height"))
    for power in range(len(jumps) - 1, -1, -1):
        higher = paths.join(jumps[power], ["conv_id", "message_id"])
        higher = higher.select("conv_id", "leaf_id", F.col("above").alias("message_id"), F.col("height") + (1 << power))
        paths = stored(paths.union(higher), "paths")  # else each turn would double the plan
    return paths


def formatted_chats(messages: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` branches of each conversation as one text each: conv_id, branch (from 1), chat, mask.

    ``messages`` has conv_id, message_id, parent_id, role, text and score; ids
    are unique within a conversation. Branches are ranked by their mean score,
    then by the smaller leaf. Null texts and roles are empty. ``mask`` lists the
    parts a model is trained on, the assistant's texts, as (start, length) in
    characters of ``chat``.
    """
    paths = branches(messages).join(messages.select("conv_id", "message_id", "score"), ["conv_id", "message_id"])
    scores = paths.groupBy("conv_id", "leaf_id").agg(F.avg("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf_id"))
    chosen = scores.withColumn("branch", rank).where(F.col("branch") <= best).drop("score")
    text = escaped(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(START), _role_out(F.coalesce("role", F.lit(""))), F.lit("\n"))
    turn = F.struct((-F.col("height")).alias("at"), head.alias("head"), text.alias("text"), F.col("role").eqNullSafe(TRAINED_ROLE).alias("trained"))
    turns = (
        paths.drop("score")
        .join(chosen, ["conv_id", "leaf_id"])
        .join(messages.select("conv_id", "message_id", "role", "text"), ["conv_id", "message_id"])
        .groupBy("conv_id", "branch")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    )
    chat = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(END + "\n"))), "")
    begin = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,length:int>>").alias("mask"))

    def add(done: Column, t: Column) -> Column:
        start, length = done["end"] + F.length(t["head"]), F.length(t["text"])
        part = F.array(F.struct(start.alias("start"), length.alias("length")))
        mask = F.when(t["trained"], F.concat(done["mask"], part)).otherwise(done["mask"])
        return F.struct((start + length + len(END) + 1).alias("end"), mask.alias("mask"))

    return turns.select("conv_id", "branch", chat.alias("chat"), F.aggregate("turns", begin, add)["mask"].alias("mask"))


def parsed_turns(chat: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    parts = F.slice(F.split(chat, F.lit(r"<\|im_start\|>")), 2, F.length(chat) + 1)

    def turn(part: Column) -> Column:
        role, rest = F.substring_index(part, "\n", 1), F.length(part)
        text = F.substring(part, F.length(role) + 2, rest - F.length(role) - 2 - len(END))
        return F.struct(_role_in(role).alias("role"), unescaped(text).alias("text"))

    return F.transform(parts, turn)


def chat_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from the formatted conversations of ``turns`` (conv_id, turn, role, text).

    Per conversation: conv_id, n_turns, turns_sha256 (role, line break, text and
    line break of each turn), loss_chars and loss_sha256 (the trained texts, in
    order), formatted_chars.
    """
    chats = formatted_chats(as_replies(turns))
    found = chats.select("conv_id", "chat", parsed_turns(F.col("chat")).alias("turns"), "mask")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    masked = F.transform("mask", lambda part: unescaped(F.substring("chat", part["start"] + 1, part["length"])))
    loss = F.array_join(masked, "")
    return found.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length(loss).cast("bigint").alias("loss_chars"),
        F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        F.length("chat").cast("bigint").alias("formatted_chars"),
    )
