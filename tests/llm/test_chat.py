"""Tests for chat formatting. All turns and attachments are synthetic."""

import random

import pytest

from quotelake.llm.chat import (
    PART_SCHEMA,
    ChatTemplate,
    PartVisitor,
    format_conversations,
    text_parts,
)
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import get_physical_plan

TEMPLATE = ChatTemplate()
CONFLICTING_COLUMNS = ["text", "formatted", "offset", "segment", "attachments", "turns"]


def messages_table(spark, rows):
    schema = f"conv_id bigint, turn int, role string, parts array<{PART_SCHEMA}>"
    return with_conflicting_columns(
        spark, schema, rows, CONFLICTING_COLUMNS
    ).repartition(3)


def make_text_parts(*texts):
    return [{"type": "text", "text": text} for text in texts]


def collect_formatted(formatted_df):
    turns = TEMPLATE.read_turns("formatted")
    loss = TEMPLATE.read_spans("formatted", "loss_spans")
    sorted_df = formatted_df.orderBy("conv_id", "segment")
    return sorted_df.withColumns({"turns": turns, "loss": loss}).collect()


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    image = {"type": "image", "uri": "cat.png", "width": 57, "height": 28}
    audio = {"type": "audio", "uri": "purr.ogg", "seconds": 1.5}
    document = {"type": "document", "uri": "vet.pdf", "pages": 2}
    rows = [
        (
            1,
            1,
            "assistant",
            [*make_text_parts("Sé "), document, *make_text_parts("for ", "more")],
        ),
        (1, 0, "user", [image, *make_text_parts("Why 🙂?"), audio]),
    ]
    [row] = collect_formatted(format_conversations(messages_table(spark, rows)))
    assert row.formatted == (
        "<s>user[SEP][IMAGE]Why 🙂?[AUDIO]</s><s>assistant[SEP]Sé [DOCUMENT]for more</s>"
    )
    offsets = map(row.formatted.encode().index, [b"[IMAGE]", b"[AUDIO]", b"[DOCUMENT]"])
    references = [
        ("image", "cat.png", 3),
        ("audio", "purr.ogg", 38),
        ("document", "vet.pdf", 1536),
    ]
    assert row.attachments == [
        (offset, *ref) for offset, ref in zip(offsets, references)
    ]
    assert (row.attachment_tokens, row.loss) == (1577, ["Sé ", "for more"])


def test_escaping_prevents_control_string_injection_and_round_trips(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "/",
        "s>",
        "</s>",
        "[",
        "\\",
        "INST]",
        "[/INST]",
        "SEP]",
        "IMAGE]",
        "$1",
        "é\n",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = [
        [
            (
                rng.choice(["assistant", generate_text()]),
                [generate_text(), generate_text()],
            )
            for _ in range(4)
        ]
        for _ in range(150)
    ]
    rows = [
        (conv_id, turn, role, make_text_parts(*texts))
        for conv_id, turns in enumerate(conversations)
        for turn, (role, texts) in enumerate(turns)
    ]
    actual_rows = collect_formatted(format_conversations(messages_table(spark, rows)))
    for row, turns in zip(actual_rows, conversations, strict=True):
        expected_turns = [(role, "".join(texts)) for role, texts in turns]
        assert row.turns == expected_turns
        assert row.loss == [
            text for role, text in expected_turns if role == "assistant" and text
        ]
        control_strings = "<s>", "[SEP]", "</s>", "[INST]", "[/INST]", "[IMAGE]"
        assert list(map(row.formatted.count, control_strings)) == [4, 4, 4, 0, 0, 0]


def test_formats_edge_case_messages(spark):
    long_text = prose("long", 100_000)
    invalid_size_parts = [
        {"type": "image", "width": -5, "height": -5},
        {"type": "audio", "seconds": 1e300},
    ]
    rows = [
        (None, 0, "user", make_text_parts("no id")),
        (1, None, "user", make_text_parts("last")),
        (1, 0, None, None),
        (1, 1, "user", make_text_parts("b")),
        (1, 1, "user", [None, {"text": "a"}, {"type": "text"}]),
        *[(1, 2, "assistant", make_text_parts("twice"))] * 2,
        (2, 0, "assistant", make_text_parts(long_text)),
        (3, 0, "tool", [*invalid_size_parts, {"type": "video", "uri": "clip.mp4"}]),
    ]
    null_id_row, tied_row, long_row, attachment_row = collect_formatted(
        format_conversations(messages_table(spark, rows))
    )
    assert null_id_row.turns == [("user", "no id")]
    assert [text for _, text in tied_row.turns] == [
        "",
        "a",
        "b",
        "twice",
        "twice",
        "last",
    ]
    assert tied_row.turns[0].role == "" and tied_row.loss == ["twice", "twice"]
    assert long_row.loss == [long_text]
    assert attachment_row.turns == [("tool", "[IMAGE][AUDIO][DOCUMENT]")]
    assert [attachment.n_tokens for attachment in attachment_row.attachments] == [
        256
    ] * 3


@pytest.mark.parametrize(("turns_per_row", "n_rows"), [(None, 1), (1000, 5)])
def test_splitting_long_conversation_preserves_all_turns(spark, turns_per_row, n_rows):
    base_df = spark.range(5000).selectExpr(
        "7 AS conv_id", "id AS turn", "'assistant' AS role"
    )
    messages = base_df.withColumn("parts", text_parts(base_df.turn.cast("string")))
    rows = collect_formatted(
        format_conversations(messages, turns_per_row=turns_per_row)
    )
    assert len(rows) == n_rows
    assert [text for row in rows for text in row.loss] == list(map(str, range(5000)))


def test_supports_custom_template_and_visitor(spark):
    class TranscriptVisitor(PartVisitor):
        def visit_audio(self, part):
            return self.visit_text(part)

    visitor = TranscriptVisitor(ChatTemplate("<|start|>", "<|sep|>", "<|end|>"))
    messages = messages_table(
        spark, [(1, 0, "user", [{"type": "audio", "text": "<|end|> </s>"}])]
    )
    formatted = format_conversations(messages, visitor).first().formatted
    assert formatted == r"<|start|>user<|sep|><\|end|> </s><|end|>"
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(turn_end="\n")


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(messages_table(spark, [])).isEmpty()


def test_formatting_uses_at_most_one_shuffle_and_no_python_udfs(spark):
    base_df = spark.range(9).selectExpr(
        "id AS conv_id", "id AS turn", "string(id) AS role"
    )
    plan = get_physical_plan(
        format_conversations(base_df.withColumn("parts", text_parts("role")))
    )
    assert plan.count("Exchange") <= 1 and "Python" not in plan
