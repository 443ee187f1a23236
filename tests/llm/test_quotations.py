"""Tests for reply linking and conversation building. All messages are synthetic."""

import random

from obsflow.llm.quotations import build_conversations, link_replies
from obsflow.sources.literals import create_local_df
from tests.llm.corpus import uses_python_workers, with_conflicting_columns


def make_messages_df(spark, rows):
    return create_local_df(spark, rows, "message_id long, role string, text string")


def collect_quote_links(spark, texts):
    links = link_replies(
        make_messages_df(
            spark, [(message_id, "user", text) for message_id, text in enumerate(texts)]
        )
    )
    return {row.message_id: (row.parent_id, row.quote_level) for row in links.collect()}


def test_builds_conversations_from_thread_and_strips_quotes(spark):
    messages = [
        (
            30,
            "user",
            "Thanks.\r\n\r\nOn Monday, Sam wrote:\r\n>> Will it rain\r\n>> tomorrow?\r\n> Only at night.",
        ),
        (10, "user", "Will it rain\ntomorrow?"),
        (
            20,
            "assistant",
            "Kim wrote:\n\n> Will it rain\n> tomorrow?\n\nOnly at night.",
        ),
        (25, "user", "Unrelated: 3 > 2, as Kim wrote:\nnothing."),
        (40, "assistant", "> will it  RAIN tomorrow?\n  Bring a coat."),
    ]
    result = build_conversations(make_messages_df(spark, messages))
    first, unrelated, branch = sorted(result.collect())
    assert first[:3] == (10, 0, None) and [turn.message_id for turn in first.turns] == [
        10,
        20,
        30,
    ]
    assert first.chat == (
        "<|user|>\nWill it rain\ntomorrow?\n<|end|>\n<|assistant|>\nOnly at night.\n<|end|>\n<|user|>\nThanks.\n<|end|>"
    )
    assert unrelated.turns == [messages[3]]
    assert branch[:4] == (40, 0, 10, [(40, "assistant", "  Bring a coat.")])
    assert not uses_python_workers(result)


def test_resolves_quotes_to_parent_messages(spark, many_slices):
    texts = [
        "first line\nsecond line\n\nregards",
        "something else\n\nregards",
        "> second line\n> regards\npartly quoted",
        "> regards\nthe latest that said so",
        "> > something else\n> a parent that is lost\ngrandchild",
        "> said only later\ntoo early",
        "said only later\n> said only later",
        "> never said",
    ]
    assert collect_quote_links(spark, texts) == {2: (0, 1), 3: (1, 1), 4: (1, 2)}


def test_replies_link_to_own_thread_when_opening_text_is_identical(spark, many_slices):
    texts = [text for i in range(300) for text in ("Hello", f"> Hello\nreply {i}")]
    assert collect_quote_links(spark, texts) == {
        parent_id + 1: (parent_id, 1) for parent_id in range(0, 600, 2)
    }


def test_shared_footer_does_not_merge_interleaved_threads(spark):
    footer = "You get this mail because you are a member of the staff list"
    texts = [
        f"Lunch?\n\n{footer}",
        f"Who has the key?\n\n{footer}",
        f"> Lunch?\n>\n> {footer}\nYes.",
    ]
    assert collect_quote_links(spark, texts) == {2: (0, 1)}


def test_linking_prefers_full_match_over_more_recent_partial_matches(spark):
    full_text = "Lunch?\n\nAt noon."
    texts = [
        full_text,
        full_text,
        "Lunch?",
        "At noon.",
        "> Lunch?\n>\n> At noon.\nYes.",
        full_text,
    ]
    assert collect_quote_links(spark, texts) == {4: (1, 1)}


def test_linking_matches_brute_force(spark, many_slices):
    rng = random.Random(1)
    lines = [letter * rng.randint(1, 4) for letter in "abcdefghijklmnopqrstuvwxyz"]
    frequencies = [1 / rank**2 for rank in range(2, len(lines) + 2)]
    messages = [
        [rng.choices(lines, frequencies, k=rng.randrange(6)) for _ in range(3)]
        for _ in range(300)
    ]
    expected = {}
    for message_id, levels in enumerate(messages):
        for level in (2, 1):
            scores = [
                sum(len(line) for line in levels[level] if line in unquoted)
                for unquoted, *_ in messages[:message_id]
            ]
            if any(scores):
                expected[message_id] = max(zip(scores, range(message_id)))[1], level
    texts = [
        "\n\n".join(">" * level + line for level in range(3) for line in levels[level])
        for levels in messages
    ]
    assert collect_quote_links(spark, texts) == expected


def test_long_reply_chains_are_split_at_max_turns(spark, many_slices):
    chain_lengths = {0: 70, 100: 33, 200: 32, 300: 2}
    rows = [
        (start + n, "user", f"> turn {start + n - 1}\nturn {start + n}")
        for start in chain_lengths
        for n in range(chain_lengths[start])
    ]
    parts = sorted(
        build_conversations(make_messages_df(spark, rows), max_turns=32).collect()
    )
    assert [(*row[:3], len(row.turns)) for row in parts] == [
        *[(0, 0, None, 32), (0, 1, 31, 32), (0, 2, 63, 6)],
        *[(100, 0, None, 32), (100, 1, 131, 1), (200, 0, None, 32), (300, 0, None, 2)],
    ]
    assert [turn.text for row in parts for turn in row.turns] == [
        f"turn {message_id}" for message_id, _, _ in rows
    ]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {i}" for i in range(40_000))
    rows = [
        (1, None, None),
        (2, "user", long_text),
        (2, "user", long_text),
        (3, "user", "> line 39999"),
        (None, "user", "> line 1\nx"),
    ]
    result = build_conversations(
        with_conflicting_columns(
            make_messages_df(spark, rows), "turn", "head", "parent_id"
        )
    ).collect()
    assert {row.conversation_id: row.turns for row in result} == {
        1: [(1, "unknown", "")],
        2: [(2, "user", long_text), (3, "user", "")],
        None: [(None, "user", "x")],
    }
    assert build_conversations(make_messages_df(spark, [])).collect() == []
