"""Chat formatting with a verified grammar round trip.

A conversation is rendered turn by turn under this grammar:

    user         [INST]text[/INST]
    assistant    text</s>
    other roles  [ROLE]role[/ROLE]text</s>

The rendered string is parsed again with the same grammar.  Where the
recovered turns differ from the source, some text contains a control string;
its control strings are then escaped (``[INST]`` becomes ``[\\INST]``, and
``[\\INST]`` becomes ``[\\\\INST]``), and the parse is repeated.  The escape adds
one backslash and the parser takes one away, so one pass restores any text;
a conversation that still differed would stop the job instead of being written.

Null roles and texts count as empty.  Turns with equal numbers are ordered by
role and text, repeated rows are repeated turns, and rows without a
conversation id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One turn of the grammar; the parser takes consecutive matches.
TURN = r"(?s)\[INST\].*?\[/INST\]|\[ROLE\].*?\[/ROLE\].*?</s>|.*?</s>"
# A control string with any number of escaping backslashes.
CONTROL = r"([\[<])(\\*)(/?INST\]|/?ROLE\]|/s>)"
ESCAPED = r"([\[<])\\(\\*)(/?INST\]|/?ROLE\]|/s>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def _render(turns: Column, body) -> Column:
    """Segments of the rendered conversation; ``body`` maps a role or text to what is written."""
    def turn(t: Column) -> Column:
        user, assistant = t.role == "user", t.role == "assistant"
        opening = F.when(user, F.lit("[INST]")).when(assistant, F.lit("")).otherwise(
            F.concat(F.lit("[ROLE]"), body(t.role), F.lit("[/ROLE]")))
        closing = F.when(user, F.lit("[/INST]")).otherwise(F.lit("</s>"))
        return F.array(_segment(opening, F.lit(False)), _segment(body(t.text), assistant),
                       _segment(closing, F.lit(False)))
    return F.flatten(F.transform(turns, turn))


def _joined(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def parse_chat(formatted: Column) -> Column:
    """The turns, ``array<struct<role, text>>``, that a rendered conversation holds."""
    def turn(m: Column) -> Column:
        user, other = m.startswith("[INST]"), m.startswith("[ROLE]")
        role = F.substring_index(F.substr(m, F.lit(7)), "[/ROLE]", 1)
        start = F.when(user, 7).when(other, F.length(role) + 14).otherwise(1)
        end = F.length(m) - F.when(user, 7).otherwise(4)
        return F.struct(
            F.when(user, "user").when(other, unescape(role)).otherwise("assistant").alias("role"),
            unescape(F.substr(m, start, end - start + 1)).alias("text"))
    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)), turn)


def format_chats(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``segments``, ``escaped``.

    ``segments`` cuts ``formatted`` into consecutive pieces; ``loss`` marks the
    pieces a trainer learns from, the assistant's texts.  ``escaped`` tells
    whether control strings had to be escaped.
    """
    blank = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    turns = (conversations.select("conv_id", "turn", blank("role"), blank("text"))
             .groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("rows"))
             .select("conv_id", F.transform("rows", lambda t: F.struct(t.role.alias("role"),
                                                                      t.text.alias("text")))
                     .alias("turns")))
    plain = turns.select("*", _render(F.col("turns"), lambda text: text).alias("plain"))
    tried = plain.select("*", (parse_chat(_joined(F.col("plain"))) != F.col("turns"))
                         .alias("escaped"))
    rendered = tried.select("conv_id", "turns", "escaped", F.when(
        F.col("escaped"), _render(F.col("turns"), escape)).otherwise(F.col("plain"))
        .alias("segments")).withColumn("formatted", _joined(F.col("segments")))
    identical = ~F.col("escaped") | (parse_chat(F.col("formatted")) == F.col("turns"))
    return rendered.select(
        "conv_id",
        F.when(identical, F.col("formatted")).otherwise(
            F.raise_error(F.lit("a conversation differs after its round trip")))
        .alias("formatted"), "segments", "escaped")


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what can be read back from ``format_chats``' output.

    ``turns_sha256`` covers role, newline, text, newline of every parsed turn;
    ``loss_sha256`` covers the unescaped texts under the loss mask.
    """
    read = formatted.select(
        "conv_id", "escaped", F.length("formatted").cast("long").alias("formatted_chars"),
        parse_chat(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s.loss),
                                 lambda s: unescape(s.text)), "").alias("learned"))
    line = lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars", "escaped")
