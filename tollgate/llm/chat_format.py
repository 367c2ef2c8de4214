"""Chat conversations as training text with a loss mask, in Spark expressions only.

A formatted conversation is a run of messages

    <|role|>ROLE<|text|>TEXT<|next|>TEXT...<|end|>

where neighbouring turns of one role share a message and ``<|next|>`` keeps their border.
Control strings inside roles and texts (``<|``, ``<s>``, ``</s>``, ``[INST]``,
``[/INST]``) get a backslash after their bracket, one more than they had, so no text can
end its turn or open another, and reading takes exactly that backslash away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>"
CONTROL = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def format_conversations(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, segments.

    ``segments`` is the formatted text cut into (text, loss) pieces: joined they are
    ``formatted``, and loss marks what a model is trained on, the texts of ``loss_role``.
    Turns go by their number, those without one first; equal numbers by role, then text;
    repeated rows stay.  Null roles and texts are empty.  Further columns are ignored, and
    rows without a conversation id form one conversation.  A conversation is one row and so
    must fit into one task.
    """
    rows = turns.select(F.col(conv).alias("conv_id"), F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text")).alias("row"))
    sorted_turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns"))
    opening = sorted_turns.withColumn("opening", F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"])))
    messages = opening.select("conv_id", F.transform("opening", lambda at, k: F.struct(
        F.get("turns", at)["role"].alias("role"),
        F.slice("turns", at + 1, F.coalesce(F.get("opening", k + 1), F.size("turns")) - at)["text"].alias("texts")
    )).alias("messages"))
    segments = messages.select("conv_id", F.flatten(F.transform("messages", lambda m: F.concat(
        F.array(_segment(F.concat(F.lit(ROLE), escape(m["role"]), F.lit(TEXT)), F.lit(False))),
        F.flatten(F.transform(m["texts"], lambda t, k: F.array(
            _segment(F.when(k > 0, F.lit(NEXT)).otherwise(""), F.lit(False)),
            _segment(escape(t), m["role"] == loss_role)))),
        F.array(_segment(F.lit(END), F.lit(False)))))).alias("segments"))
    return segments.select("conv_id", F.array_join(F.col("segments")["text"], "").alias("formatted"), "segments")


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, as they were before formatting."""
    messages = F.filter(F.split(formatted, r"<\|end\|>"), lambda m: m != "")
    return F.flatten(F.transform(messages, lambda m: F.transform(
        F.split(F.get(F.split(m, r"<\|text\|>"), F.lit(1)), r"<\|next\|>"),
        lambda t: F.struct(
            unescape(F.substring(F.get(F.split(m, r"<\|text\|>"), F.lit(0)), len(ROLE) + 1, 1 << 30)).alias("role"),
            unescape(t).alias("text")))))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped and joined without separators."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
