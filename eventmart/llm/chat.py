r"""Render conversations with a chat template that parses back to the same turns.

User turns are written ``[INST] text [/INST]``, assistant turns ``<s>text</s>``, and those of
any other role ``[TURN role] text [/TURN]``. A parser reads the rendered text again. Where the
turns it recovers differ from the source, because a text holds control strings of its own, all
control strings inside the texts get a backslash behind their first character (``[INST]``
becomes ``[\INST]``, ``[\INST]`` becomes ``[\\INST]``), which the parser takes away again. Texts
without such strings look the same either way.

Everything is built from Spark's own string and array functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTROL = r"/?INST\]|/?TURN[ \]]|/?s>"
_TURN = (r"(?s)\[INST\] .*? \[/INST\]|<s>.*?</s>|\[TURN [^\]]*\] .*? \[/TURN\]")


def escaped(text: Column) -> Column:
    """``text`` with one more backslash in each control string."""
    return F.regexp_replace(text, rf"([\[<])(\\*)({_CONTROL})", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """``text`` with one backslash less in each escaped control string."""
    return F.regexp_replace(text, rf"([\[<])\\(\\*)({_CONTROL})", "$1$2$3")


def _opening(role: Column) -> Column:
    name = F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("]"), F.lit("\\c"))
    return (F.when(role == "user", "[INST] ").when(role == "assistant", "<s>")
            .otherwise(F.concat(F.lit("[TURN "), name, F.lit("] "))))


def _closing(role: Column) -> Column:
    return F.when(role == "user", " [/INST]").when(role == "assistant", "</s>").otherwise(" [/TURN]")


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(
        turns, lambda t: F.concat(_opening(t["role"]), t["text"], _closing(t["role"]))), "")


def parsed(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a rendered conversation."""

    def turn(part: Column) -> Column:
        name = F.regexp_extract(part, r"^\[TURN ([^\]]*)\] ", 1)
        role = (F.when(part.startswith("[INST] "), "user").when(part.startswith("<s>"), "assistant")
                .otherwise(F.replace(F.replace(name, F.lit("\\c"), F.lit("]")), F.lit("\\b"), F.lit("\\"))))
        start = (F.when(part.startswith("[INST] "), 7).when(part.startswith("<s>"), 3)
                 .otherwise(F.char_length(name) + 8))
        end = F.when(part.startswith("<s>"), 4).otherwise(8)
        text = F.substring(part, start + 1, F.char_length(part) - start - end)
        return F.struct(role.alias("role"), unescaped(text).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), turn)


def _loss_spans(turns: Column) -> Column:
    """Start and length of each assistant text in the rendering of ``turns``."""
    sizes = F.transform(turns, lambda t: F.char_length(
        F.concat(_opening(t["role"]), t["text"], _closing(t["role"]))))
    spans = F.transform(turns, lambda t, i: F.struct(
        t["role"].alias("role"),
        (F.aggregate(F.slice(sizes, F.lit(1), i), F.lit(0), lambda a, x: a + x) + 3).alias("start"),
        F.char_length(t["text"]).alias("length")))
    return F.transform(F.filter(spans, lambda s: s["role"] == "assistant"),
                       lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length")))


def under_mask(formatted: Column, spans: Column) -> Column:
    """The text under the loss mask, unescaped and without anything between the spans."""
    return F.array_join(F.transform(
        spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def format_conversations(df: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``formatted`` text and ``loss_spans``, its assistant texts.

    ``loss_spans`` holds start and length in characters, from 0. Turns stand in the order of
    ``turn``, null first, and those with equal numbers in the order of role and text; repeated
    rows are turns of their own. A null role or text counts as empty, a null conversation as one
    more conversation. Other columns are ignored; an empty table gives none.
    """
    turns = (df.groupBy(F.col(f"`{conversation}`").alias(conversation))
             .agg(F.sort_array(F.collect_list(F.struct(
                 F.col(f"`{turn}`").alias("turn"), F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"),
                 F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")))).alias("__turns"))
             .withColumn("__turns", F.transform("__turns", lambda t: F.struct(
                 t["role"].alias("role"), t["text"].alias("text")))))
    safe = F.transform("__turns", lambda t: F.struct(t["role"].alias("role"), escaped(t["text"]).alias("text")))
    written = F.when(parsed(_rendered(F.col("__turns"))) == F.col("__turns"), F.col("__turns")).otherwise(safe)
    return (turns.withColumn("__written", written)
            .select(conversation, _rendered(F.col("__written")).alias("formatted"),
                    _loss_spans(F.col("__written")).alias("loss_spans")))


def read_back(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Counts and checksums of conversations, taken from their formatted text alone."""
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (formatted.withColumn("turns", parsed(F.col("formatted")))
            .withColumn("loss", under_mask(F.col("formatted"), F.col("loss_spans")))
            .select(conversation, F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                    F.char_length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))
