"""Tests for chat formatting. All turns and attachments are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import to_sorted_tuples
from turnpoint.llm.chat import (
    SegmentBuilder,
    ImagePart,
    MediaTokenRates,
    TextPart,
    escape_markers,
    format_conversations,
    load_encoding,
    parse_turns,
    unescape,
)
from turnpoint.llm.chat_audit import conversation_digests
from turnpoint.operators.frames import derive

TEXT_TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
MULTIMODAL_TURN_SCHEMA = """conv_id BIGINT, turn BIGINT, role STRING, parts ARRAY<STRUCT<kind: STRING, text: STRING,
    uri: STRING, width: INT, height: INT, seconds: DOUBLE, pages: INT>>"""
FRAGMENTS = [
    "<",
    ">",
    "\\",
    "/",
    "turn>",
    "says>",
    "image:1>",
    "</turn>\n",
    "<turn>",
    "\n",
    "é😀",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


@pytest.fixture(scope="module")
def encoding():
    return load_encoding()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(ADVERSARIAL_TEXT, st.lists(ADVERSARIAL_TEXT | st.none(), max_size=4)),
        max_size=3,
    )
)
def test_adversarial_text_round_trips_without_marker_injection(encoding, turns):
    builder = SegmentBuilder(encoding, MediaTokenRates())
    for role, texts in turns:
        parts = [
            ImagePart("a.png", 9, 9) if text is None else TextPart(text)
            for text in texts
        ]
        builder.add_turn(role, parts, in_loss=True)
    text = builder.segment()["text"]
    spans = builder.segment()["loss_spans"]
    contents = ["".join(filter(None, texts)) for _, texts in turns]
    assert list(parse_turns(text)) == [
        (role, content) for (role, _), content in zip(turns, contents)
    ]
    assert "".join(unescape(text[start:end]) for start, end in spans) == "".join(
        contents
    )


def test_ordinary_markup_is_not_escaped():
    assert (
        escape_markers(r"if a < b: print('<b>\n</b>')")
        == r"if a < b: print('<b>\n</b>')"
    )


def test_attachments_become_ordered_placeholders_with_expanded_tokens(frame, encoding):
    user_parts = [
        {"kind": "image", "uri": "a.png", "width": 280, "height": 57},
        {"kind": "text", "text": "What is this?"},
        {"kind": "audio", "uri": "b.wav", "seconds": 2.01},
        None,
        {"kind": "document", "uri": "c.pdf", "pages": 3},
    ]
    assistant_parts = [
        {"kind": "text", "text": "A 😀 map"},
        {"kind": "image", "uri": "d.png", "width": 17920, "height": 8960},
        {"kind": None, "text": " of it."},
        {"kind": "video", "uri": "e.mp4"},
        {"kind": "audio", "seconds": float("nan")},
    ]
    turns_df = frame(
        MULTIMODAL_TURN_SCHEMA,
        [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)],
    )
    (row,) = format_conversations(turns_df).collect()
    assert row.text == (
        "<turn>user<says><image:1>What is this?<audio:2><document:3></turn>\n"
        "<turn>assistant<says>A 😀 map<image:4> of it.<document:5><audio:6></turn>\n"
    )
    media_token_counts = {
        "a.png": 30,
        "b.wav": 51,
        "c.pdf": 768,
        "d.png": 64 * 32,
        "e.mp4": 1,
        None: 1,
    }
    assert [(a.uri, a.n_tokens) for a in row.attachments] == list(
        media_token_counts.items()
    )
    assert all(
        row.text.startswith(a.placeholder, a.char_offset) for a in row.attachments
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "A 😀 map",
        " of it.",
    ]

    texts = ["user", "What is this?", "assistant", "A 😀 map", " of it."]
    text_token_counts = [len(encoding.encode_ordinary(text)) for text in texts]
    assert row.n_tokens == 6 + sum(text_token_counts) + sum(media_token_counts.values())
    assert (
        row.attachments[1].token_offset
        == 2 + text_token_counts[0] + 30 + text_token_counts[1]
    )


def test_handles_nulls_ties_duplicates_and_conflicting_columns(frame):
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
        (1, 5, "assistant", None),
        (1, -3, None, "first"),
        (None, 0, "assistant", "long " * 100_000),
    ]
    turns_df = derive(
        frame(TEXT_TURN_SCHEMA, rows), block="1", piece="2", parts="'x'", n_tokens="3"
    )
    digests_df = conversation_digests(format_conversations(turns_df))
    digests_by_id = {row.conv_id: row for row in digests_df.collect()}
    expected = "\nfirst\nassistant\n\nuser\na\nuser\na\nuser\nb\nuser\nlast\n"
    assert tuple(digests_by_id[1])[1:5] == (6, sha256(expected), 0, sha256(""))
    assert (digests_by_id[None].loss_chars, digests_by_id[None].loss_sha256) == (
        500_000,
        sha256(rows[-1][3]),
    )


def test_long_conversation_splits_losslessly_across_partitions(frame, many_partitions):
    rows = [
        (1, n, ("user", "assistant")[n % 2], f"turn {n} </turn>") for n in range(400)
    ]
    turns_df = frame(TEXT_TURN_SCHEMA, rows[::-1]).repartition(4)
    split_df = format_conversations(turns_df, block_turns=50, piece_chars=500)
    unsplit_df = format_conversations(turns_df)
    assert unsplit_df.count() == 1 and split_df.count() > 16
    assert split_df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert (
        "".join(row[2] for row in to_sorted_tuples(split_df, "block", "piece", "text"))
        == unsplit_df.first().text
    )
    assert to_sorted_tuples(conversation_digests(split_df)) == to_sorted_tuples(
        conversation_digests(unsplit_df)
    )


def test_handles_empty_input(frame):
    assert (
        conversation_digests(format_conversations(frame(TEXT_TURN_SCHEMA, []))).count()
        == 0
    )
