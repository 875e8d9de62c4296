"""Tests for chat formatting. All conversation turns are synthetic."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings, strategies
from pyspark.errors import PythonException

from laketrail.llm.chat import (
    format_conversations,
    local_template,
    locate_turns,
    marked_turns,
    parse_marked_turns,
    unescape,
)
from laketrail.llm.queries import compute_chat_digests
from tests.helpers import assert_rows, physical_plan, collect_rows
from tests.llm.corpora import sample_rows, with_clashing_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EDGE_CASE_FRAGMENTS = strategies.lists(
    strategies.sampled_from(["\\", "#", "### ", ": ", "</turn>", "\n", "a", "é😀"])
)
TURNS = strategies.lists(
    strategies.tuples(
        EDGE_CASE_FRAGMENTS.map("".join), EDGE_CASE_FRAGMENTS.map("".join)
    ),
    min_size=1,
    max_size=5,
)


@local_template
def bracketed(turns):
    """Render turns with a preamble and markers that depend on the current and previous roles."""
    lines = ["<s>"]
    for (role, text), (previous_role, _) in zip(turns, [(None, None), *turns]):
        marker = "[+]" if role == previous_role else f"[{role}]"
        lines.append(f"{marker} {text.strip()}{'</s>' * (role == 'assistant')}")
    return "".join(lines)


def forgetful(turns):
    """Render turns, stripping the reasoning from all but the last."""
    texts = [text.split("</think>")[-1] for _, text in turns[:-1]] + [turns[-1][1]]
    return "".join(f"<{role}>{text}\n" for (role, _), text in zip(turns, texts))


def numbered(turns):
    """Render each turn prefixed with its index."""
    return "".join(f"{i}. {role}: {text}\n" for i, (role, text) in enumerate(turns))


def sliding(turns):
    """Render only the last 135 turns."""
    return "".join(f"<{role}>{text}\n" for role, text in turns[-135:])


@given(TURNS)
@settings(deadline=None, database=None)
def test_control_strings_round_trip(turns):
    text, spans, rewrites = locate_turns(marked_turns, turns)
    assert parse_marked_turns(text) == turns and not rewrites
    assert text.count("###") == text.count("</turn>") == len(turns)
    assert [unescape(text[start:end]) for *_, start, end in spans] == [
        content for _, content in turns
    ]
    assert "".join(text[start:end] for start, end, *_ in spans) == text


def test_locates_spans_in_custom_template():
    text, spans, rewrites = locate_turns(
        bracketed, [("user", " a "), ("assistant", "[user] b"), ("assistant", "")]
    )
    assert [text[start:end] for start, end, *_ in spans] == [
        "<s>[user] a",
        "[assistant] [user] b</s>",
        "[+] </s>",
    ]
    assert [text[start:end] for *_, start, end in spans] == ["a", "[user] b", ""]
    assert not rewrites


def test_flags_template_that_rewrites_history(frame):
    rows = [
        (1, 0, "assistant", "hm</think>yes"),
        (1, 1, "user", "why"),
        (2, 0, "assistant", "so</think>no"),
    ]
    first, second = (
        format_conversations(frame(SCHEMA, rows), forgetful)
        .orderBy("conv_id")
        .collect()
    )
    assert (first.rewrites_history, second.rewrites_history) == (True, False)
    assert [
        (first.text[turn.text_start : turn.text_end], turn.loss) for turn in first.turns
    ] == [
        ("yes", True),
        ("why", False),
    ]


def test_concatenated_parts_match_full_conversation(frame, any_size):
    rows = [
        (1, 7 * (n // 2) - 50, "assistant" if n % 3 else "user", f"line {n}")
        for n in range(100)
    ]
    turns = [(role, text) for *_, role, text in sorted(rows)]
    parts = (
        format_conversations(frame(SCHEMA, rows[::-1]), bracketed, turns_per_part=9)
        .orderBy("part")
        .collect()
    )
    assert "".join(part.text for part in parts) == bracketed(turns)
    assert max(len(part.turns) for part in parts) == 9
    assert [
        (t.role, part.text[t.text_start : t.text_end])
        for part in parts
        for t in part.turns
    ] == turns


@pytest.mark.parametrize(
    ("template", "rewrites"), [(forgetful, True), (numbered, False), (sliding, True)]
)
def test_non_local_template_receives_full_conversation(frame, template, rewrites):
    turns = [
        ("assistant" if n % 2 else "user", f"hm {n}</think>line {n}")
        for n in range(140)
    ]
    parts = format_conversations(
        frame(SCHEMA, [(1, n, *turn) for n, turn in enumerate(turns)]), template
    ).collect()
    assert [(part.text, part.rewrites_history) for part in parts] == [
        (template(turns), rewrites)
    ]
    assert [turn[1:5] for turn in parts[0].turns] == locate_turns(template, turns)[1]


def test_rejects_local_template_that_rewrites_history(frame):
    rows = [(1, n, "assistant", "hm</think>yes") for n in range(140)]
    with pytest.raises(PythonException, match="rewrites history"):
        format_conversations(frame(SCHEMA, rows), local_template(forgetful)).collect()


def test_part_size_is_bounded_when_sort_keys_tie(frame, any_size):
    texts = (
        ["same"] * 40
        + [f"{'x' * size}{n % 5}" for size in (0, 127, 128, 300) for n in range(10)]
        + ["x" * 128]
    )
    rows = [(None, None, "user", text) for text in texts] + [(1, 0, "user", "short")]
    parts = (
        format_conversations(frame(SCHEMA, rows), bracketed, turns_per_part=9)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [(len(part.turns), part.is_whole) for part in parts] == [(9, False)] * 9 + [
        (1, True)
    ]
    assert "".join(part.text for part in parts[:-1]) == bracketed(
        [("user", text) for text in sorted(texts)]
    )


def test_digests_render_short_and_long_conversations_once(frame):
    rows = [(1, n, "assistant", f"line {n}") for n in range(300)] + [
        (2, 0, "assistant", "short")
    ]
    digests = compute_chat_digests(frame(SCHEMA, rows[::-1]))
    loss_texts = {
        conv_id: "".join(row[3] for row in rows if row[0] == conv_id)
        for conv_id in (1, 2)
    }
    expected = [
        (conv_id, hashlib.sha256(text.encode()).hexdigest())
        for conv_id, text in loss_texts.items()
    ]
    assert physical_plan(digests).count("- ArrowEvalPython") == 2
    assert_rows(digests.select("conv_id", "loss_sha256"), expected)


def test_handles_nulls_ties_and_duplicates(frame):
    long_text = "x" * 3_000_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [(None, 0, None, None), (None, 1, "assistant", long_text)]
    texts = dict(
        collect_rows(
            format_conversations(with_clashing_columns(frame(SCHEMA, rows))),
            "conv_id",
            "text",
        )
    )
    assert parse_marked_turns(texts[1]) == [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert parse_marked_turns(texts[None]) == [("", ""), ("assistant", long_text)]


def test_empty_input(frame):
    assert compute_chat_digests(frame(SCHEMA, [])).isEmpty()


def test_sample_conversation_digests_match_reference(frame, sample_dir):
    rows = sample_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    turns_by_id = defaultdict(list)
    for conv_id, _, role, text in sorted(rows):
        turns_by_id[conv_id].append((role, text))
    expected = []
    for conv_id, turns in turns_by_id.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        expected.append(
            (
                conv_id,
                len(turns),
                digests[0],
                len(loss_text),
                digests[1],
                len(marked_turns(turns)),
                False,
            )
        )
    assert_rows(compute_chat_digests(frame(SCHEMA, rows)), expected)
