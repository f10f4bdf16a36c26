"""Chat formatting from an event log: fold the events of each message, then render the turns.

A log row is ``(conv_id, seq, message, role, kind, text)``. A ``message`` event opens a message or
states it anew, ``edit`` and ``regenerate`` replace all its text so far, ``delta`` appends to it.
Rows are partitioned by conversation once; messages and conversations are folded in that layout.

A rendered turn is ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break.
Control strings of common templates inside texts and roles are broken by a word joiner (U+2060)
after their first character; where a text already holds joiners there, one more is added, so
``unescape`` restores every text. Only the texts of assistant turns bear loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
JOINER, LINE_SEPARATOR = "\u2060", "\u2028"
# What follows the first character of the control strings <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST], [/INST].
_REST = r"(\|[^|<>\[\]]*\|>|/?s>|/?SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])({JOINER}*)(?={_REST})", f"$1{JOINER}$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]){JOINER}({JOINER}*)(?={_REST})", "$1$2")


def fold_events(log: DataFrame) -> DataFrame:
    """``(conv_id, turns)``: the final messages in the order in which they were opened.

    Events of a message are taken by ``seq``; a NULL text counts as empty, a NULL role as an empty
    role. A message's role is that of its first event. Equal ``seq`` values are ordered by kind,
    text and role, so repeated rows have a defined result. Rows with a NULL ``conv_id`` form one
    conversation. A conversation becomes one row, whose text has to fit into one value.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role"))
    messages = log.repartition("conv_id").groupBy("conv_id", "message").agg(
        F.sort_array(F.collect_list(event)).alias("events"))
    last_reset = F.array_max(F.transform("events", lambda e, i: F.when(e["kind"] == "delta", 0).otherwise(i)))
    live = F.slice("events", last_reset + 1, F.size("events"))
    turn = F.struct(
        F.col("events")[0]["seq"].alias("seq"), F.col("events")[0]["role"].alias("role"),
        F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"))
    return messages.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"))


def render(conversations: DataFrame) -> DataFrame:
    """``(conv_id, segments)`` from ``(conv_id, turns)``.

    The formatted text is the segments' texts in a row; each segment says whether it bears loss.
    A line break in a role is written as a line separator (U+2028).
    """
    header = lambda t: F.concat(F.lit(START), escape(F.translate(t["role"], "\n", LINE_SEPARATOR)), F.lit("\n"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return conversations.select("conv_id", F.flatten(F.transform("turns", lambda t: F.array(
        segment(header(t), F.lit(False)),
        segment(escape(t["text"]), t["role"] == "assistant"),
        segment(F.lit(END + "\n"), F.lit(False)),
    ))).alias("segments"))


def formatted(segments: str = "segments") -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: str = "segments") -> Column:
    """What a model is trained to write, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def parse(text: Column) -> Column:
    """The turns ``(role, text)`` of a formatted conversation, read back from its text."""
    bodies = F.split(text, r"<\|im_start\|>")
    return F.transform(F.slice(bodies, 2, F.size(bodies)), lambda body: F.struct(
        F.translate(unescape(F.substring_index(body, "\n", 1)), LINE_SEPARATOR, "\n").alias("role"),
        unescape(F.regexp_extract(body, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text")))


def turn_log(turns: DataFrame) -> DataFrame:
    """A log of whole messages from ``(conv_id, turn, role, text)`` rows; every row is a message."""
    return turns.select(
        "conv_id", F.col("turn").alias("seq"), F.monotonically_increasing_id().alias("message"),
        "role", F.lit("message").alias("kind"), "text")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe each by what can be read back from its formatted text.

    Digests of all turns and of the text that bears loss show that nothing is lost on the way.
    """
    rendered = render(fold_events(turn_log(turns))).select(
        "conv_id", formatted().alias("formatted"), loss_text().alias("loss_text"))
    back = rendered.withColumn("turns", parse(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
