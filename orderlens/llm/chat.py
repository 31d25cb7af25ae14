"""Turn conversations into training examples, one for each assistant reply.

A turn is written as ``[role]text</s>``.  Inside roles and texts every ``[``,
``]``, ``<`` and backslash is followed by a backslash, so that no text can
imitate a marker and all of it can be read back.  An example has all turns
before the reply as context; only the text of the reply is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\]\\])", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\]\\])\\", "$1")


def role_of(turn: Column) -> Column:
    """The role of a formatted turn."""
    return unescape(F.regexp_extract(turn, r"(?s)^\[((?:[^\]\\\[<]|[<\[\]\\]\\)*)\]", 1))


def text_of(turn: Column) -> Column:
    """The text of a formatted turn: what the loss covers if the turn is a reply."""
    return unescape(F.regexp_extract(turn, r"(?s)^\[(?:[^\]\\\[<]|[<\[\]\\]\\)*\](.*)</s>$", 1))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with ``turns``, its formatted turns in order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Null roles and
    texts are empty, a null ``turn`` comes first, ties are ordered by role and
    text, repeated rows stay, and the rows without ``conv_id`` are one conversation.
    """
    part = lambda name: F.coalesce(F.col(name), F.lit(""))
    said = F.concat(F.lit("["), escape(part("role")), F.lit("]"), escape(part("text")), F.lit(END))
    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", part("role").alias("role"), said.alias("said")))).alias("turns"))
        .withColumn("turns", F.col("turns.said"))
    )


def training_examples(conversations: DataFrame) -> DataFrame:
    """One row for each assistant turn: ``conv_id``, ``position``, ``context`` and ``reply``.

    ``context`` holds all formatted turns before the reply.
    """
    return (
        conversations.select("conv_id", "turns", F.posexplode("turns").alias("position", "reply"))
        .where(F.startswith("reply", F.lit("[assistant]")))
        .select("conv_id", "position", F.array_join(F.expr("slice(turns, 1, position)"), "").alias("context"), "reply")
    )


def turns_of(formatted: Column) -> Column:
    """The formatted turns that a text holds; ``END`` stands nowhere else, as ``<`` is escaped."""
    return F.transform(F.filter(F.split(formatted, END), lambda t: t != ""), lambda t: F.concat(t, F.lit(END)))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from the training examples of each conversation, as counts and digests.

    The turns are those of the last example, context and reply, and the ones
    after it.  ``formatted_chars`` counts the characters of all examples and of
    the turns after the last.
    """
    formatted = format_conversations(turns)
    example = F.concat("context", "reply")
    examples = (
        training_examples(formatted)
        .groupBy(F.col("conv_id").alias("__id"))
        .agg(
            F.sort_array(F.collect_list(F.struct("position", text_of(F.col("reply")).alias("text")))).alias("replies"),
            F.max_by(example, "position").alias("longest"),
            F.sum(F.length(example)).alias("chars"),
            (F.max("position") + 1).alias("covered"),
        )
        .select("__id", "longest", "chars", "covered", F.array_join("replies.text", "").alias("learned"))
    )
    rest = F.filter("turns", lambda _, i: i >= F.coalesce("covered", F.lit(0)))
    read = F.transform("said", lambda t: F.concat(role_of(t), F.lit("\n"), text_of(t), F.lit("\n")))
    learned = F.coalesce("learned", F.lit(""))
    return (
        formatted.join(examples, F.col("conv_id").eqNullSafe(F.col("__id")), "left")
        .withColumn("rest", rest)
        .withColumn("said", F.concat(turns_of(F.coalesce("longest", F.lit(""))), "rest"))
        .select(
            "conv_id",
            F.size("said").cast("long").alias("n_turns"),
            F.sha2(F.encode(F.array_join(read, ""), "utf-8"), 256).alias("turns_sha256"),
            F.length(learned).cast("long").alias("loss_chars"),
            F.sha2(F.encode(learned, "utf-8"), 256).alias("loss_sha256"),
            (F.coalesce("chars", F.lit(0)) + F.length(F.array_join("rest", ""))).cast("long").alias("formatted_chars"),
        )
    )
