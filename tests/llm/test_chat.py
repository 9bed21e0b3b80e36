"""Tests for chat formatting: span detection from rendered text alone and exact round trips. All turns are synthetic."""

from __future__ import annotations

import json
import re
from hashlib import sha256

import pyarrow as pa

from orderloom.llm.chat import format_conversations
from orderloom.llm.chat_audit import audit_conversations
from orderloom.llm.chat_templates import (
    Turn,
    escape,
    marked_turns,
    parse_marked_turns,
    render_incrementally,
    unescape,
)
from tests.llm.corpus import collect_sorted_by_id, generate_fuzz_texts, table
from tests.support import assert_same_rows

ADVERSARIAL_TEXTS = generate_fuzz_texts(
    [*"\\#<\n:ab\U0001f600", "###", " Assistant: ", "</turn>", "/turn>"], 900, 8
)
DIALOGUE = [
    Turn("user", "a"),
    Turn("assistant", "<think>hm</think> b"),
    Turn("user", ""),
    Turn("assistant", "b\n"),
]


def format_tagged_turns(turns):
    return "".join(f"<{role}>{text}</{role}>" for role, text in turns)


def extract_span_texts(samples):
    return [
        sample.text[span.text_start : span.text_end]
        for sample in samples
        for span in sample.spans
    ]


def create_conversations_df(spark, rows, **extra_columns):
    types = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(types.items())
    }
    return table(spark, **columns, **extra_columns)


def compute_expected_digests(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def test_escaping_prevents_turn_injection_via_text_or_role():
    for offset in range(0, len(ADVERSARIAL_TEXTS), 6):
        turns = [
            Turn(*ADVERSARIAL_TEXTS[i : i + 2]) for i in range(offset, offset + 6, 2)
        ]

        (sample,) = render_incrementally(turns, marked_turns)

        assert parse_marked_turns(sample.text) == turns
        assert list(map(unescape, extract_span_texts([sample]))) == [
            turn.text for turn in turns
        ]
        assert [sample.text[span.start : span.end] for span in sample.spans] == [
            marked_turns([t]) for t in turns
        ]
    assert not any(re.search("###|</turn>", escape(text)) for text in ADVERSARIAL_TEXTS)


def test_template_prefix_and_suffix_are_not_flagged_as_rewrites():
    (sample,) = render_incrementally(
        DIALOGUE, lambda turns: f"BEGIN{format_tagged_turns(turns)}END"
    )

    assert not sample.rewritten and extract_span_texts([sample]) == [
        turn.text for turn in DIALOGUE
    ]
    assert sample.text[
        sample.spans[1].start : sample.spans[1].end
    ] == format_tagged_turns(DIALOGUE[1:2])


def test_spans_cover_text_as_rendered_by_template():
    as_json = list(
        render_incrementally(
            DIALOGUE, lambda turns: json.dumps([turn._asdict() for turn in turns])
        )
    )
    trimmed = list(
        render_incrementally(
            DIALOGUE,
            lambda turns: format_tagged_turns(
                (role, text.strip()) for role, text in turns
            ),
        )
    )

    assert (
        len(as_json),
        extract_span_texts(as_json)[-1],
        extract_span_texts(trimmed)[-1],
    ) == (1, "b\\n", "b")


def test_splits_sample_when_template_drops_earlier_reasoning():
    def render_without_prior_reasoning(turns):
        return format_tagged_turns(
            [
                *(
                    (role, re.sub("<think>.*</think> ", "", text))
                    for role, text in turns[:-1]
                ),
                turns[-1],
            ]
        )

    samples = list(render_incrementally(DIALOGUE, render_without_prior_reasoning))

    assert [(sample.text, sample.rewritten) for sample in samples] == [
        (format_tagged_turns(DIALOGUE[:2]), True),
        (render_without_prior_reasoning(DIALOGUE), False),
    ]
    assert extract_span_texts(samples) == [turn.text for turn in DIALOGUE]


def test_template_with_turn_count_rewrites_on_every_turn(spark):
    def render_with_turn_count(turns):
        return f"{len(turns)}:" + "|".join(turn.text for turn in turns)

    turns_df = create_conversations_df(
        spark, [(1, i, *turn) for i, turn in enumerate(DIALOGUE)]
    )

    samples = collect_sorted_by_id(
        format_conversations(turns_df, render_with_turn_count), "sample"
    )

    assert [sample["rewritten"] for sample in samples] == [True, True, True, False]
    loss_texts = [
        sample["text"][span["start"] : span["end"]]
        for sample in samples
        for span in sample["loss_spans"]
    ]
    assert loss_texts == [DIALOGUE[1].text, DIALOGUE[3].text]


def test_handles_nulls_ties_duplicates_long_texts_and_column_collisions(spark):
    long_text = "</turn>\n### x: " * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, -300, None, None),
    ]
    rows += [(1, 5, "assistant", "twice")] * 2 + [
        (None, 1, "assistant", "é"),
        (None, 0, "assistant", long_text),
    ]

    audit_df = audit_conversations(
        format_conversations(
            create_conversations_df(spark, rows, section=[0] * 8, spans=[0] * 8)
        )
    )

    ordered_turns = [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        *[("assistant", "twice")] * 2,
        ("user", "last"),
    ]
    expected = [
        compute_expected_digests(1, ordered_turns),
        compute_expected_digests(None, [("assistant", long_text), ("assistant", "é")]),
    ]
    assert_same_rows(audit_df.drop("formatted_chars", "rewritten"), expected)


def test_long_conversation_is_split_into_sections_and_round_trips(spark):
    turns = [
        Turn(("user", "assistant")[i % 2], text)
        for i, text in enumerate(ADVERSARIAL_TEXTS)
    ]
    rows = [(1, i, *turn) for i, turn in enumerate(turns)] + [
        (2, 0, "assistant", "same")
    ] * 500

    samples_df = format_conversations(
        create_conversations_df(spark, rows), section_turns=50
    )

    assert_same_rows(samples_df.groupBy("conv_id").count(), [(1, 18), (2, 10)])
    duplicate_turns = [Turn("assistant", "same")] * 500
    expected = [
        (
            *compute_expected_digests(conv_id, conv_turns),
            len(marked_turns(conv_turns)),
            False,
        )
        for conv_id, conv_turns in ((1, turns), (2, duplicate_turns))
    ]
    assert_same_rows(audit_conversations(samples_df), expected)


def test_empty_input_returns_no_samples(spark):
    assert (
        audit_conversations(
            format_conversations(create_conversations_df(spark, []))
        ).collect()
        == []
    )
