"""Formatting conversations for training, in built-in functions only.

A turn is a list of typed parts. It is written between the marks of its role, with a placeholder for each
attachment:

    <s>[SYSTEM]Be brief.[/SYSTEM][INST]What is this? [IMAGE][/INST][REPLY]A payslip.</s>

Every mark begins with '<' or '['. Texts carry those two characters, and '&', as entities, so no text can
forge a mark and `unescape` restores it exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.columns import column, null_to_empty
from riskloom.operators.ordering import with_row_numbers
from riskloom.operators.rows import join_groups
from riskloom.runtime import materialize_lookup, materialize

PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
BOS_TOKEN = "<s>"
TRAINED_ROLE = "assistant"
ROLE_DELIMITERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    TRAINED_ROLE: ("[REPLY]", "</s>"),
}
# Any other role is spelled out between the first two of these marks.
NAME_BEGIN = "[ROLE]"
NAME_END = "[TEXT]"
NAMED_TURN_END = "[/ROLE]"
ESCAPE_ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}
SEGMENT = ("conv_id", "segment")
TURN_ORDER = ("turn", "role", "parts")


def escape(text: Column) -> Column:
    """The text in a form that holds no mark."""
    for character, entity in ESCAPE_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def unescape(text: Column) -> Column:
    """The inverse of `escape`."""
    for character, entity in reversed(ESCAPE_ENTITIES.items()):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def _build_piece(
    kind: str, content: Column, uri: Column | None = None, tokens: Column | None = None
) -> Column:
    uri = F.lit(uri).cast("string")
    tokens = F.lit(tokens).cast("long")
    return F.struct(
        F.lit(kind).alias("type"),
        content.alias("content"),
        uri.alias("uri"),
        tokens.alias("tokens"),
    )


def _build_placeholder(kind: str, part: Column, tokens: Column) -> Column:
    return _build_piece(
        kind, F.lit(f"[{kind.upper()}]"), part["uri"], F.greatest(tokens, F.lit(1))
    )


@dataclass(frozen=True)
class PartVisitor:
    """Renders each type of part, and tells to how many tokens a model expands an attachment: one at least."""

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. A part of null or unknown type is read as text."""
        return (
            F.when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.text(part))
        )

    def text(self, part: Column) -> Column:
        return _build_piece("text", escape(null_to_empty(part["text"])))

    def image(self, part: Column) -> Column:
        across, down = (
            F.ceil(F.greatest(part[side], F.lit(0)) / self.patch_pixels)
            for side in ("width", "height")
        )
        return _build_placeholder("image", part, across * down)

    def audio(self, part: Column) -> Column:
        return _build_placeholder(
            "audio",
            part,
            F.ceil(part["seconds"] * self.tokens_per_second).try_cast("int"),
        )

    def document(self, part: Column) -> Column:
        return _build_placeholder(
            "document", part, part["pages"].cast("long") * self.tokens_per_page
        )


def with_text_parts(turns: DataFrame, text: str = "text") -> DataFrame:
    """Give turns of plain text the column `parts`, with that text as the only part."""
    part = F.struct(F.lit("text"), column(text), *(F.lit(None) for _ in range(5))).cast(
        PART_SCHEMA
    )
    return turns.withColumn("parts", F.array(part))


def _render_turn(role: Column, parts: Column, visitor: PartVisitor) -> Column:
    opening = F.concat(F.lit(NAME_BEGIN), escape(role), F.lit(NAME_END))
    closing = F.lit(NAMED_TURN_END)
    for name, (begin, end) in ROLE_DELIMITERS.items():
        opening = F.when(role == name, begin).otherwise(opening)
        closing = F.when(role == name, end).otherwise(closing)
    body = F.transform(F.coalesce(parts, F.array()), lambda part: visitor.visit(part))
    return F.concat(
        F.array(_build_piece("mark", opening)),
        body,
        F.array(_build_piece("mark", closing)),
    )


def _with_sections(keyed: DataFrame, size: int) -> DataFrame:
    """Number each `size` consecutive turns of a segment from 0. Those of a crowded one are ranked by many tasks."""
    crowded = materialize_lookup(
        keyed.groupBy(*SEGMENT).count().filter(F.col("count") > size).drop("count")
    )
    first = keyed.withColumn("section", F.lit(0).cast("long"))
    if crowded.isEmpty():
        return first
    told_apart = join_groups(keyed, crowded, SEGMENT, "left_semi").withColumn(
        "copy", F.monotonically_increasing_id()
    )
    ranked = with_row_numbers(materialize(told_apart), SEGMENT, [*TURN_ORDER, "copy"])
    cut = ranked.selectExpr(*keyed.columns, f"(row_no - 1) DIV {size}")
    return join_groups(first, crowded, SEGMENT, "left_anti").union(cut)


def format_conversations(
    turns: DataFrame, visitor: PartVisitor = PartVisitor(), segment_turns: int = 1024
) -> DataFrame:
    """Flatten turns (conv_id, turn, role, parts) into one row per `conv_id`, `segment` and `section`, in that order.

    A segment spans `segment_turns` turn numbers, so that an endless conversation is spread over many rows and
    tasks. Where null, negative or equal numbers crowd more turns than that into one, it is cut into sections of so
    many. Most conversations have segment 0 and section 0 only. A row holds the formatted `text`, its `loss_spans`
    (start, length), which cover the assistant's text parts, its `attachments` (start, turn, type, uri, tokens) in the
    order of their placeholders, and their total `attachment_tokens`. Starts count code points from 0.

    Every row is a turn, repeated or not. Null turn numbers come first, and ties are ordered by role and content.
    A null role, text or list of parts is empty, and the null ids form one conversation. Other columns are ignored,
    and an empty table gives no rows.
    """
    segment = F.greatest(F.floor(F.col("turn") / segment_turns), F.lit(0))
    keyed = turns.select(
        "conv_id",
        segment.alias("segment"),
        "turn",
        null_to_empty(F.col("role")).alias("role"),
        "parts",
    )
    within = Window.partitionBy(*SEGMENT, "section")
    ordered = _with_sections(keyed, segment_turns).withColumn(
        "place", F.row_number().over(within.orderBy(*TURN_ORDER))
    )
    pieces = F.posexplode(_render_turn(F.col("role"), F.col("parts"), visitor)).alias(
        "step", "piece"
    )
    flat = ordered.select("*", pieces).select(
        *SEGMENT, "section", "turn", "role", "place", "step", "piece.*"
    )
    flat = flat.withColumn("length", F.length("content"))
    end = F.sum("length").over(
        within.orderBy("place", "step").rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = flat.withColumn("start", end - F.col("length") + len(BOS_TOKEN))

    def in_order(condition: Column, *fields: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition, F.struct("start", *fields)))
        )

    is_written = F.col("length") > 0
    is_trained = (
        is_written & (F.col("type") == "text") & (F.col("role") == TRAINED_ROLE)
    )
    return placed.groupBy(*SEGMENT, "section").agg(
        F.concat_ws(
            "", F.lit(BOS_TOKEN), in_order(is_written, "content")["content"]
        ).alias("text"),
        in_order(is_trained, "length").alias("loss_spans"),
        in_order(F.col("tokens").isNotNull(), "turn", "type", "uri", "tokens").alias(
            "attachments"
        ),
        F.coalesce(F.sum("tokens"), F.lit(0)).alias("attachment_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted text; attachments appear as their placeholders."""
    openings, closings = (
        "|".join(map(re.escape, marks))
        for marks in zip(*ROLE_DELIMITERS.values(), strict=True)
    )
    named = rf"{re.escape(NAME_BEGIN)}([^\[]*){re.escape(NAME_END)}"
    pattern = F.lit(
        f"(?s)({openings}|{named})(.*?)(?:{closings}|{re.escape(NAMED_TURN_END)})"
    )

    def turn(opening: Column, content: Column) -> Column:
        role = unescape(F.regexp_extract(opening, named, 1))
        for name, (begin, _) in ROLE_DELIMITERS.items():
            role = F.when(opening == begin, name).otherwise(role)
        return F.struct(role.alias("role"), unescape(content).alias("text"))

    return F.zip_with(
        F.regexp_extract_all(formatted, pattern, 1),
        F.regexp_extract_all(formatted, pattern, 3),
        turn,
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and with nothing between the spans."""
    spans = F.transform(
        loss_spans,
        lambda span: formatted.substr((span["start"] + 1).cast("int"), span["length"]),
    )
    return unescape(F.array_join(spans, ""))
