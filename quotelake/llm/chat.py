"""Format conversations as training text using only built-in Spark expressions.

A message is a list of typed parts: text, image, audio or document. A visitor renders each part as
text, or as a placeholder with the attachment's URI and token count. A chat template then wraps each
turn in control strings, which are escaped in message content to prevent injection.

All offsets are UTF-8 byte offsets, so a span can be sliced in constant time.
"""

import re
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.columns import ColumnOrName, as_column, prevent_inlining, let

PART_SCHEMA = (
    "struct<type: string, text: string, uri: string, "
    "width: int, height: int, seconds: double, pages: int>"
)

_SPANS_SCHEMA = "array<struct<start: int, length: int>>"
_ATTACHMENTS_SCHEMA = (
    "array<struct<start: int, type: string, uri: string, n_tokens: bigint>>"
)
# Allow brackets only at the ends, so control strings cannot overlap or form across a boundary.
_CONTROL_STRING = re.compile(r"[<\[][^<>\[\]\\]+[>\]]")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that lays out a turn as `turn_start`, role, `role_end`, content and `turn_end`.

    `reserved` lists additional strings that the tokenizer treats as special tokens.
    """

    turn_start: str = "<s>"
    role_end: str = "[SEP]"
    turn_end: str = "</s>"
    image: str = "[IMAGE]"
    audio: str = "[AUDIO]"
    document: str = "[DOCUMENT]"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        controls = self._controls()
        if len(set(controls)) < len(controls) or not all(
            map(_CONTROL_STRING.fullmatch, controls)
        ):
            raise ValueError(
                "control strings must differ, and look like <this> or [this]"
            )

    def escape(self, text: Column) -> Column:
        r"""Backslash-escape control strings: `</s>` becomes `<\/s>`, which becomes `<\\/s>`."""
        return F.regexp_replace(text, self._opening(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Remove one level of escaping; the inverse of `escape`."""
        return F.regexp_replace(text, self._opening() + r"\\", "$1")

    def read_turns(self, formatted: ColumnOrName) -> Column:
        """Parse a formatted conversation into the `role` and `text` of each turn."""

        def parse_turn(turn: Column) -> Column:
            role, text = (
                F.substring_index(turn, self.role_end, side) for side in (1, -1)
            )
            role = F.substring_index(role, self.turn_start, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = F.split(formatted, rf"\Q{self.turn_end}\E")
        return F.transform(F.array_remove(turns, ""), parse_turn)

    def read_spans(self, formatted: ColumnOrName, spans: ColumnOrName) -> Column:
        """Extract the unescaped text of each span in `spans`."""

        def extract_spans(data: Column) -> Column:
            slices = F.transform(
                spans, lambda span: data.substr(span["start"] + 1, span["length"])
            )
            return F.transform(
                slices, lambda span_bytes: self.unescape(span_bytes.cast("string"))
            )

        return let(as_column(formatted).cast("binary"), extract_spans)

    def _controls(self) -> list[str]:
        delimiters = self.turn_start, self.role_end, self.turn_end
        return sorted(
            [*delimiters, self.image, self.audio, self.document, *self.reserved]
        )

    def _opening(self) -> str:
        """Build a regex matching the first character of a control string at any escape level."""
        alternatives = []
        for first_char, controls in groupby(
            self._controls(), lambda control: control[0]
        ):
            suffixes = "|".join(rf"\Q{control[1:]}\E" for control in controls)
            alternatives.append(rf"\{first_char}(?=\\*+(?:{suffixes}))")
        return f"({'|'.join(alternatives)})"


@dataclass(frozen=True)
class PartVisitor:
    """Renders each type of message part. Subclasses may override any `visit_` method.

    Attachments with a null, non-positive or implausibly large size fall back to `default_tokens`.
    """

    template: ChatTemplate = ChatTemplate()
    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 768
    default_tokens: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on `type`, treating a null type as text and an unknown type as a document."""
        part_type = F.coalesce(part["type"], F.lit("text"))
        return (
            F.when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .otherwise(self.visit_document(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Render a text part as is."""
        return _flat_part(part, F.coalesce(part["text"], F.lit("")), F.lit(None))

    def visit_image(self, part: Column) -> Column:
        """Render an image placeholder, counting one token per full or partial square patch."""
        n_cols, n_rows = (
            F.when(part[dim] > 0, F.ceil(part[dim] / self.patch_pixels))
            for dim in ("width", "height")
        )
        return self._attachment(part, self.template.image, n_cols * n_rows)

    def visit_audio(self, part: Column) -> Column:
        """Render an audio placeholder, counting a fixed number of tokens per second."""
        return self._attachment(
            part, self.template.audio, part["seconds"] * self.tokens_per_second
        )

    def visit_document(self, part: Column) -> Column:
        """Render a document placeholder, counting a fixed number of tokens per page."""
        n_tokens = part["pages"].cast("bigint") * self.tokens_per_page
        return self._attachment(part, self.template.document, n_tokens)

    def _attachment(self, part: Column, placeholder: str, n_tokens: Column) -> Column:
        is_valid = (n_tokens > 0) & (n_tokens < 2**31)
        resolved_tokens = F.when(is_valid, F.ceil(n_tokens)).otherwise(
            self.default_tokens
        )
        return _flat_part(part, F.lit(placeholder), resolved_tokens)


def text_parts(text: ColumnOrName) -> Column:
    """Wrap plain text in an array containing a single text part."""
    null_fields = [F.lit(None)] * 5
    return F.array(F.struct(F.lit("text"), text, *null_fields).cast(PART_SCHEMA))


def format_conversations(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    turns_per_row: int | None = 4096,
) -> DataFrame:
    """Format `messages` (`conv_id`, `turn`, `role`, `parts` of `PART_SCHEMA`) as training text.

    Each output row has `conv_id`, `segment`, the ordered `formatted` turns, `loss_spans` covering
    the trained roles' text, the ordered `attachments` and their total `attachment_tokens`.
    Delimiters and placeholders are excluded from the loss. A segment covers `turns_per_row`
    consecutive turn numbers, which spreads very long conversations across tasks to limit skew.
    Pass `None` for one row per conversation.

    Null roles, texts, parts and part arrays are treated as empty. Null turns sort last in segment
    0, ties on `turn` are broken by formatted text, and duplicate rows remain separate turns.
    Messages with a null `conv_id` form one conversation. Text is never truncated, extra columns are
    ignored, and empty input produces empty output.
    """
    segment = F.floor(F.col("turn") / turns_per_row) if turns_per_row else F.lit(0)
    turns = messages.select(
        "conv_id",
        F.zeroifnull(segment).cast("bigint").alias("segment"),
        "turn",
        prevent_inlining(_format_turn(visitor)).alias("formatted"),
    ).select("conv_id", "segment", "turn", "formatted.*")

    sort_keys = F.asc_nulls_last("turn"), "text", "attachments"
    window = Window.partitionBy("conv_id", "segment").orderBy(*sort_keys)
    offset = F.sum(F.octet_length("text")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    turn = F.struct(
        "offset", "text", _shift_offsets("loss_spans"), _shift_offsets("attachments")
    )
    zero = F.lit(0).cast("bigint")
    n_tokens = F.aggregate("attachments.n_tokens", zero, lambda acc, x: acc + x)
    return (
        turns.withColumn("offset", F.zeroifnull(offset).cast("int"))
        .groupBy("conv_id", "segment")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            "segment",
            F.array_join("turns.text", "").alias("formatted"),
            F.flatten("turns.loss_spans").alias("loss_spans"),
            F.flatten("turns.attachments").alias("attachments"),
        )
        .withColumn("attachment_tokens", n_tokens)
    )


def _flat_part(part: Column, text: Column, n_tokens: Column) -> Column:
    """Build the struct for a rendered part. `n_tokens` is non-null only for attachments."""
    return F.struct(
        text.alias("text"),
        part["type"].alias("type"),
        part["uri"].alias("uri"),
        n_tokens.cast("bigint").alias("n_tokens"),
    )


def _format_turn(visitor: PartVisitor) -> Column:
    """Render a message as templated `text` with its `loss_spans` and `attachments`.

    Consecutive text parts are buffered in `pending` and escaped together, because a control string
    may be split across parts.
    """
    template = visitor.template
    role = F.coalesce("role", F.lit(""))
    is_trained = role.isin(*template.trained_roles)

    def flush_pending(turn: Column, control: Column) -> Column:
        """Append the escaped pending text to `turn`, followed by the `control` string."""

        def append_text(escaped: Column) -> Column:
            span = F.array(
                F.struct(F.octet_length(turn["text"]), F.octet_length(escaped))
            )
            spans = F.filter(
                span.cast(_SPANS_SCHEMA), lambda span: is_trained & (span["length"] > 0)
            )
            return F.struct(
                F.concat(turn["text"], escaped, control).alias("text"),
                F.lit("").alias("pending"),
                F.concat(turn["loss_spans"], spans).alias("loss_spans"),
                turn["attachments"].alias("attachments"),
            )

        return let(template.escape(turn["pending"]), append_text)

    def append_part(turn: Column, part: Column) -> Column:
        def record_attachment(flushed: Column) -> Column:
            start = F.octet_length(flushed["text"]) - F.octet_length(part["text"])
            entry = F.array(
                F.struct(start, part["type"], part["uri"], part["n_tokens"])
            )
            attachments = F.concat(turn["attachments"], entry.cast(_ATTACHMENTS_SCHEMA))
            return flushed.withField("attachments", attachments)

        buffered = turn.withField("pending", F.concat(turn["pending"], part["text"]))
        with_attachment = let(flush_pending(turn, part["text"]), record_attachment)
        return F.when(part["n_tokens"].isNull(), buffered).otherwise(with_attachment)

    header = F.concat(
        F.lit(template.turn_start), template.escape(role), F.lit(template.role_end)
    )
    initial = F.struct(
        header.alias("text"),
        F.lit("").alias("pending"),
        F.array().cast(_SPANS_SCHEMA).alias("loss_spans"),
        F.array().cast(_ATTACHMENTS_SCHEMA).alias("attachments"),
    )
    parts = F.transform(F.coalesce("parts", F.array()), visitor.visit)
    turn_end = F.lit(template.turn_end)
    return F.aggregate(
        parts, initial, append_part, lambda turn: flush_pending(turn, turn_end)
    )


def _shift_offsets(column: str) -> Column:
    """Convert each `start` in an array column from a turn-relative to a row-relative offset."""
    shifted = F.transform(
        column, lambda x: x.withField("start", x["start"] + F.col("offset"))
    )
    return shifted.alias(column)
