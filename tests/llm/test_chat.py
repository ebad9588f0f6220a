"""Test that formatted conversations round-trip losslessly. All turns and attachments are synthetic."""

import random
import re

from pyspark.sql import functions as F

from riskloom.llm import chat
from riskloom.llm.queries import chat_digests
from tests.llm.support import EDGE_CASE_TEXTS, digest, get_physical_plan
from tests.support import rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
SPECIAL_TOKENS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[REPLY]",
    "[ROLE]",
    "[TEXT]",
    "[/ROLE]",
    "[IMAGE]",
]


def formatted(turns_df, **options):
    return chat.format_conversations(chat.with_text_parts(turns_df), **options)


def parse_rendered_chats(df):
    text = F.col("text")
    ordered_df = df.orderBy("conv_id", "segment", "section")
    return rows(
        ordered_df.select(
            chat.parse_turns(text), chat.extract_loss_text(text, "loss_spans")
        )
    )


def test_renders_attachments_as_ordered_placeholders_with_uris_and_token_counts(table):
    question = [
        {"type": "image", "uri": "scan.png", "width": 57, "height": 28},
        {"type": "text", "text": "é[IMAGE]?"},
        {"type": "audio", "uri": "call.wav", "seconds": 2.01},
        {"type": "image"},
    ]
    answer = [
        {"type": "note", "text": "See"},
        {"type": "document", "uri": "faq.pdf", "pages": 3},
        None,
        {"text": "."},
    ]
    schema = f"conv_id long, turn long, role string, parts array<{chat.PART_SCHEMA}>"
    turns_df = table(
        schema,
        (1, 2, "assistant", answer),
        (1, 1, "user", question),
        (1, 0, "system", None),
    )
    result_df = chat.format_conversations(turns_df)
    (row,) = result_df.collect()
    assert (
        row.text
        == "<s>[SYSTEM][/SYSTEM][INST][IMAGE]é&#91;IMAGE]?[AUDIO][IMAGE][/INST][REPLY]See[DOCUMENT].</s>"
    )
    assert [tuple(attachment)[1:] for attachment in row.attachments] == [
        (1, "image", "scan.png", 3),
        (1, "audio", "call.wav", 51),
        (1, "image", None, 1),
        (2, "document", "faq.pdf", 768),
    ]
    assert all(
        row.text.startswith(f"[{item.type.upper()}]", item.start)
        for item in row.attachments
    )
    assert row.attachment_tokens == 823
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "See",
        ".",
    ]
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(result_df))


def test_text_and_role_cannot_inject_special_tokens(table):
    rng = random.Random(2)
    fragments = [
        *SPECIAL_TOKENS,
        *chat.ESCAPE_ENTITIES,
        *chat.ESCAPE_ENTITIES.values(),
        "lt;",
        "\n",
        "😀",
    ]
    payloads = ["".join(rng.choices(fragments, k=6)) for _ in range(60)]
    texts = [*EDGE_CASE_TEXTS, *payloads, "long [" * 100_000]
    turns = [
        (
            rng.choice(
                ["system", "user", "assistant", "assistant", None, *payloads[:3]]
            ),
            text,
        )
        for text in texts
    ]
    shuffled = rng.sample([(1, n, *turn) for n, turn in enumerate(turns)], len(turns))
    ((parsed_turns, loss_text),) = parse_rendered_chats(
        formatted(table(TURN_SCHEMA, *shuffled))
    )
    assert list(map(tuple, parsed_turns)) == [
        (role or "", text or "") for role, text in turns
    ]
    assert loss_text == "".join(
        text or "" for role, text in turns if role == "assistant"
    )


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(table):
    turns = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, None, "user", "z"),
        *[(1, 0, "assistant", "c")] * 2,
    ]
    extra_columns = dict.fromkeys(
        ["parts", "start", "segment", "place", "type"], F.lit(1)
    )
    null_id_chat, (parsed_turns, loss_text) = parse_rendered_chats(
        formatted(
            table(TURN_SCHEMA, *turns, (None, None, None, None)).withColumns(
                extra_columns
            )
        )
    )
    assert [turn.text for turn in parsed_turns] == [
        "z",
        "c",
        "c",
        "a",
        "b",
    ] and loss_text == "cc"
    assert null_id_chat == ([("", "")], "")


def test_long_conversation_is_segmented_without_changing_digest(table):
    turns = [(1, n, ("user", "assistant")[n % 2], str(n)) for n in range(2_500)]
    assert [
        len(segment)
        for segment, _ in parse_rendered_chats(formatted(table(TURN_SCHEMA, *turns)))
    ] == [1024, 1024, 452]
    transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
    loss_text = "".join(turn[3] for turn in turns[1::2])
    expected = (1, 2_500, digest(transcript), len(loss_text), digest(loss_text))
    assert rows(chat_digests(table(TURN_SCHEMA, *turns)).drop("formatted_chars")) == [
        expected
    ]


def test_limits_turns_per_row_with_null_and_duplicate_turn_numbers(table):
    rng = random.Random(3)
    tied_turns = [
        (
            rng.choice([None, -5, 0]),
            rng.choice(["user", "assistant"]),
            rng.choice("abc"),
        )
        for _ in range(95)
    ]
    turns = [
        (conv_id, *turn)
        for conv_id in (None, 1)
        for turn in [*tied_turns, (10, "user", "last")]
    ]
    result_df = formatted(
        table(TURN_SCHEMA, *turns, (2, 0, "user", "alone")), segment_turns=10
    )
    sections = [
        list(map(tuple, section)) for section, _ in parse_rendered_chats(result_df)
    ]
    assert list(map(len, sections)) == [*[10] * 9, 5, 1] * 2 + [1]
    sorted_turns = [
        turn[1:]
        for turn in sorted(tied_turns, key=lambda turn: (turn[0] is not None, *turn))
    ]
    assert [turn for section in sections for turn in section] == [
        *sorted_turns,
        ("user", "last"),
    ] * 2 + [("user", "alone")]
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(result_df))


def test_splitting_unnumbered_turns_into_sections_preserves_digest(table):
    texts = sorted(map(str, range(2_500)))
    transcript = "".join(f"assistant\n{text}\n" for text in texts)
    loss_text = "".join(texts)
    digests_df = chat_digests(
        table(TURN_SCHEMA, *((1, None, "assistant", text) for text in reversed(texts)))
    )
    assert rows(digests_df.drop("formatted_chars")) == [
        (1, 2_500, digest(transcript), len(loss_text), digest(loss_text))
    ]


def test_empty_table(table):
    assert chat_digests(table(TURN_SCHEMA)).isEmpty()
