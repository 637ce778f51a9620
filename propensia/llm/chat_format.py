"""Chat formatting: conversations as one training text each, provably readable back.

A turn is rendered as ``[INST] role [/INST]text</s>``. A deterministic parser
reads rendered text back into turns. Each turn is first rendered as it is; if the
parser doesn't return exactly that turn, because its text holds a control string or
something that looks escaped, its control strings are escaped by a backslash after
their first character (``<\\/s>``), which the parser takes out again. The whole
conversation is then parsed once more and compared with its source.

Everything is a Spark SQL expression; a conversation becomes one row, so a
rendered conversation must fit into one string value (2 GB).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "[INST] ", " [/INST]", "</s>"

#: <s>, </s>, [INST] and [/INST], with any number of backslashes after the first character.
_CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]))"
_ESCAPED = r"([<\[])\\(\\*)(/?(?:s>|INST\]))"
_TURN = r"(?s)^\[INST\] (.*?) \[/INST\](.*)$"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(CLOSE), text, F.lit(END))


def parse(formatted: Column) -> Column:
    """The turns of a rendered text: array of (role, text)."""
    pieces = F.split(formatted, END, -1)
    return F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1),
        lambda p: F.struct(unescape(F.regexp_extract(p, _TURN, 1)).alias("role"),
                           unescape(F.regexp_extract(p, _TURN, 2)).alias("text")))


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``segments``.

    ``segments`` cuts ``formatted`` into pieces (text, loss); ``loss`` marks the
    texts of ``trained_role``, the only ones a model should be trained to produce.

    Turns are ordered by turn number, NULL first; turns that share a number, copies
    included, are all kept, ordered by role and text. NULL roles and texts count as
    empty. Rows without a conversation id form one conversation. An empty table
    gives an empty result. Other columns are ignored.
    """
    source = turns.select(F.col(conversation).alias("id"), F.col(turn).alias("turn"),
                          F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
                          F.coalesce(F.col(text), F.lit("")).alias("text"))
    same = parse(render(F.col("role"), F.col("text"))) == F.array(F.struct("role", "text"))
    shown = source.select("id", F.struct(
        "turn", "role", "text",
        F.when(same, F.col("role")).otherwise(escape(F.col("role"))).alias("shown_role"),
        F.when(same, F.col("text")).otherwise(escape(F.col("text"))).alias("shown_text")).alias("t"))
    whole = shown.groupBy("id").agg(F.sort_array(F.collect_list("t")).alias("turns")).select(
        "id", "turns",
        F.array_join(F.transform("turns", lambda t: render(t["shown_role"], t["shown_text"])), "").alias("formatted"))
    recovered = parse(F.col("formatted")) == F.transform("turns", lambda t: F.struct(t["role"], t["text"]))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(OPEN), t["shown_role"], F.lit(CLOSE)).alias("text"), F.lit(False).alias("loss")),
        F.struct(t["shown_text"].alias("text"), (t["role"] == trained_role).alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))))
    return whole.select(
        F.col("id").alias(conversation),
        F.when(recovered, F.col("formatted")).otherwise(
            F.raise_error(F.lit("a formatted conversation can't be read back"))).alias("formatted"),
        segments.alias("segments"))


def formatted_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: its turns and the text under the loss mask, as digests."""
    done = format_conversations(turns).withColumn("turns", parse(F.col("formatted"))).withColumn(
        "trained", F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), ""))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2(F.col("trained"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
