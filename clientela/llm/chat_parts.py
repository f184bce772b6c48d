"""Conversations with typed content parts, as training text with a loss mask.

A visitor turns each part of a message into text: words are escaped, and an
image, a recording or a document leaves a placeholder, a reference to the
attachment and the number of tokens that it expands to. Control strings start
with ``<|``. Every ``|`` of words and roles is escaped, so none can arise where
parts meet, and every conversation can be read back from its text alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>\n"
PART = (
    "struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
)
LEARNED_ROLE = "assistant"
LINE_IN_ROLE = "<|line|>"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


class PartVisitor:
    """One method per part type, each giving ``(text, tokens)`` of a part as columns."""

    IMAGE_PATCH = 28
    AUDIO_TOKENS_A_SECOND = 12.5
    DOCUMENT_TOKENS_A_PAGE = 1_024

    def text(self, part: Column) -> tuple[Column, Column]:
        return escaped(F.coalesce(part["text"], F.lit(""))), F.lit(0)

    def image(self, part: Column) -> tuple[Column, Column]:
        side = lambda pixels: F.ceil(F.coalesce(pixels, F.lit(0)) / self.IMAGE_PATCH)
        return F.lit("<|image|>"), side(part["width"]) * side(part["height"])

    def audio(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|audio|>"), F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * self.AUDIO_TOKENS_A_SECOND)

    def document(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|document|>"), F.coalesce(part["pages"], F.lit(0)) * self.DOCUMENT_TOKENS_A_PAGE

    def visit(self, part: Column) -> Column:
        """``struct<text, type, ref, tokens>``; a part of another or no type counts as text."""
        text, tokens = self.text(part)
        for kind in ("image", "audio", "document"):
            shown, size = getattr(self, kind)(part)
            text, tokens = F.when(part["type"] == kind, shown).otherwise(text), F.when(part["type"] == kind, size).otherwise(tokens)
        known = part["type"].isin("image", "audio", "document")
        return F.struct(text.alias("text"), F.when(known, part["type"]).alias("type"), part["ref"].alias("ref"), tokens.cast("long").alias("tokens"))


def text_parts(text: Column) -> Column:
    """A message of one text part."""
    fields = {"type": F.lit("text"), "text": text}
    names = ["type", "text", "ref", "width", "height", "seconds", "pages"]
    return F.array(F.struct(*(fields.get(n, F.lit(None)).alias(n) for n in names)).cast(PART))


def format_conversations(messages: DataFrame, visitor: PartVisitor | None = None) -> DataFrame:
    """One row per conversation: ``(conv_id, formatted, loss, attachments, attachment_tokens)``.

    ``messages`` has ``conv_id, turn, role, parts``, with parts as in ``PART``.
    Messages follow ``turn`` (NULL last), then role and text; repeated rows are repeated
    messages. ``loss`` lists ``(start, length)`` in code points of what a model
    learns, the assistant's messages. ``attachments`` lists ``(ref, type,
    tokens)`` in the order of their placeholders. NULL texts, roles and parts
    are empty; rows with a NULL ``conv_id`` form one conversation.
    """
    visitor = visitor or PartVisitor()
    visited = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.transform(F.coalesce("parts", F.array().cast(f"array<{PART}>")), visitor.visit).alias("parts"),
    )
    role = F.replace(escaped(F.col("role")), F.lit("\n"), F.lit(LINE_IN_ROLE))
    lines = visited.select(
        "conv_id", "turn", "role", F.concat(F.lit(TURN), role, F.lit("\n")).alias("head"),
        F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("body"),
        F.filter("parts", lambda p: p["type"].isNotNull()).alias("attached"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "body")
    size = F.length("head") + F.length("body") + len(END)
    placed = lines.select(
        "conv_id", F.row_number().over(order).alias("at"), "role", "head", "body", "attached",
        (F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - len(END) - F.length("body")).alias("start"),
    )
    turns = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "role", "head", "body", "attached", "start"))).alias("turns"))
    attached = F.flatten(F.transform("turns", lambda t: t["attached"]))
    return turns.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        F.transform(
            F.filter("turns", lambda t: t["role"] == LEARNED_ROLE),
            lambda t: F.struct(t["start"].alias("start"), F.length(t["body"]).alias("length")),
        ).alias("loss"),
        F.transform(attached, lambda p: F.struct(p["ref"].alias("ref"), p["type"].alias("type"), p["tokens"].alias("tokens"))).alias("attachments"),
        F.aggregate(attached, F.lit(0).cast("long"), lambda a, p: a + p["tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """``array<struct<role, text>>`` of a formatted conversation."""
    def turn(piece: Column) -> Column:
        line = F.instr(piece, "\n")
        role = F.replace(F.substring(piece, F.lit(1), line - 1), F.lit(LINE_IN_ROLE), F.lit("\n"))
        text = F.substring(piece, line + 1, F.length(piece) - line - len(END))
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"))

    pieces = F.split(formatted, r"<\|turn\|>")
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was written."""
    pieces = F.transform(loss, lambda s: unescaped(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return F.array_join(pieces, "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text ``conversations`` (conv_id, turn, role, text) and read them back.

    ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars)``: digests of all turns and of the learned text, both as
    recovered from the formatted text.
    """
    formatted = format_conversations(conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss")).alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
