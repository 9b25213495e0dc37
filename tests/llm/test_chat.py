"""Test that chat formatting and parsing round-trip losslessly on synthetic conversations."""

import hashlib
import random
from itertools import product

import pytest

from nearframe.llm.chat import (
    CHATML,
    ROLE_TRANSITIONS,
    ChatTemplate,
    format_chats,
    parse_chats,
)
from nearframe.llm.jobs import summarize_chats
from nearframe.sources.tables import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_tuples, add_extra_columns
from tests.support import group_rows, create_session_with_sizes, values


def create_turns_df(spark, rows):
    records = [dict(zip(["conv_id", "turn", "role", "text"], row)) for row in rows]
    return create_local_df(
        spark, records, "conv_id long, turn long, role string, text string"
    )


def conversations(spark, chats):
    rows = [
        (n, turn, *message)
        for n, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    random.Random(0).shuffle(rows)
    return create_turns_df(spark, rows)


def test_segments_delimit_turns_and_apply_loss_only_to_assistant(spark):
    chat = [("user", "Hi </turn>"), ("assistant", "é😀\\")]
    (row,) = format_chats(conversations(spark, [chat])).collect()
    assert row.text == "<turn>user\nHi \\2</turn>\n<turn>assistant\né😀\\0</turn>\n"
    assert [segment.loss for segment in row.segments] == [False] * 4 + [True, False]
    assert all(row.text[s.start : s.start + s.length] == s.text for s in row.segments)
    assert (row.part, row.n_parts, row.verdict, row.first_fault) == (
        0,
        1,
        "valid",
        None,
    )


@pytest.mark.parametrize("turns_per_part", [256, 2])
def test_validation_matches_state_machine_for_all_role_sequences(spark, turns_per_part):
    def run_state_machine(roles):
        state = "start"
        for position, role in enumerate(roles):
            if not (state := ROLE_TRANSITIONS[state].get(role)):
                return "out_of_order", [position]
        return "valid" if state == "answered" else "unfinished", []

    all_roles = ["system", "user", "assistant", "tool"]
    role_sequences = [
        roles for size in range(1, 6) for roles in product(all_roles, repeat=size)
    ]
    turns = conversations(
        spark, [[(role, "") for role in roles] for roles in role_sequences]
    )
    parts = group_rows(
        format_chats(turns, turns_per_part=turns_per_part).collect(), "conv_id"
    )
    for n, roles in enumerate(role_sequences):
        (verdict,) = {part.verdict for part in parts[n]}
        invalid_parts = (part for part in parts[n] if part.first_fault is not None)
        assert (
            verdict,
            [p.part * turns_per_part + p.first_fault for p in invalid_parts],
        ) == run_state_machine(roles)


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        CHATML,
        ChatTemplate("### ", ":", "[end.*]", "", [f"<{n}>" for n in range(12)]),
    ],
)
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(1)
    markers = [
        template.opening,
        template.separator,
        template.closing,
        *template.reserved,
    ]
    fragments = [
        *markers,
        template.closing[:3],
        template.closing[3:],
        *"\\\\0123\n😀",
        "assistant",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(1 + n % 5)
        ]
        for n in range(400)
    ] + [[("assistant", text) for text in EDGE_CASE_TEXTS[1:]]]
    parsed_df = parse_chats(
        format_chats(conversations(spark, chats), template), template
    )
    rows = sorted(parsed_df.collect())
    assert [list(map(tuple, row.turns)) for row in rows] == chats
    suffix = (template.closing + template.gap) * template.learn_closing
    for row, chat in zip(rows, chats):
        assert row.text.count(template.closing) == len(chat)
        assert not any(token in row.text for token in template.reserved)
        assert "".join(row.learnt) == "".join(
            t + suffix for role, t in chat if role == "assistant"
        )


def test_splits_long_conversation_into_bounded_parts(spark):
    chat = [(["user", "assistant"][n % 2], f"é{n}") for n in range(5000)]
    turns = conversations(
        create_session_with_sizes(spark, broadcastBytes=0), [chat, chat[:2]]
    )
    assert values(format_chats(turns), "max(n_turns)", "count(*)") == [(256, 21)]

    def expected_summary(messages):
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for _, text in messages[1::2])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        marker_chars = len(messages) * len("<turn></turn>")
        return (
            len(messages),
            digests[0],
            len(loss_text),
            digests[1],
            len(transcript) + marker_chars,
            "valid",
        )

    report = summarize_chats(turns)
    assert values(report, *report.columns) == [
        (0, *expected_summary(chat)),
        (1, *expected_summary(chat[:2])),
    ]


@pytest.mark.parametrize("conv_id", [1, None])
def test_handles_nulls_ties_duplicates_and_extra_columns(spark, conv_id):
    messages = [
        (None, "user", "last"),
        (0, "user", "b"),
        (0, "user", "a"),
        (-300, None, None),
    ]
    turns = create_turns_df(
        spark, [(conv_id, *row) for row in (*messages, messages[1])]
    )
    parts = parse_chats(
        format_chats(add_extra_columns(turns, "part", "turns", "place", "run"))
    )
    assert [
        [tuple(turn) for turn in part_turns]
        for _, part_turns in collect_sorted_tuples(parts, "part", "turns")
    ] == [
        [("", "")],
        [("user", "a"), ("user", "b"), ("user", "b")],
        [("user", "last")],
    ]
    assert set(collect_sorted_tuples(parts, "conv_id", "n_parts", "verdict")) == {
        (conv_id, 3, "out_of_order")
    }


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_parts_stay_bounded_with_duplicate_and_null_turn_numbers(
    spark, broadcast_bytes
):
    cyclic_transitions = {"a": {"user": "b"}, "b": {"user": "c"}, "c": {"user": "a"}}
    cyclic_template = ChatTemplate(transitions=cyclic_transitions, final_states=["a"])
    chats = {
        None: [(n % 3, "user", f"é{n}") for n in range(300)],
        1: [(0, "user", "first"), *((None, "user", str(n)) for n in range(100))],
        2: [(5, "user", "again")] * 200 + [(900, "user", "last")],
        3: [(0, "user", str(n)) for n in range(70)]
        + [(1, "tool", ""), (2, "user", "")],
        4: [(n, "user", "short") for n in range(3)],
    }
    rows = [(conv_id, *turn) for conv_id, chat in chats.items() for turn in chat]
    turns = create_turns_df(
        create_session_with_sizes(spark, broadcastBytes=broadcast_bytes), rows[::-1]
    )
    parsed_df = parse_chats(
        format_chats(turns, cyclic_template, turns_per_part=4), cyclic_template
    )
    results = {}
    for conv_id, parts in group_rows(parsed_df.collect(), "conv_id", by="part").items():
        expected = sorted(chats[conv_id], key=lambda turn: (turn[0] is None, *turn))
        assert [tuple(turn) for part in parts for turn in part.turns] == [
            t[1:] for t in expected
        ]
        assert [(p.part, p.n_parts) for p in parts] == [
            (n, len(parts)) for n in range(len(parts))
        ]
        assert max(part.n_turns for part in parts) <= 4
        invalid_roles = [
            p.turns[p.first_fault].role for p in parts if p.first_fault is not None
        ]
        results[conv_id] = (*{part.verdict for part in parts}, *invalid_roles)
    expected_valid = dict.fromkeys([None, 2, 4], ("valid",))
    assert results == {
        **expected_valid,
        1: ("unfinished",),
        3: ("out_of_order", "tool"),
    }


def test_template_supports_custom_state_machine(spark):
    transitions = {"ask": {"q": "reply"}, "reply": {"a": "ask"}}
    qa_template = ChatTemplate(
        learnt_roles=["a"], transitions=transitions, final_states=["ask"]
    )
    turns = conversations(
        spark, [[("q", "1"), ("a", "2")], [("user", "1"), ("assistant", "2")]]
    )
    parsed_df = parse_chats(format_chats(turns, qa_template), qa_template)
    assert values(parsed_df, "verdict", "learnt") == [
        ("out_of_order", []),
        ("valid", ["2"]),
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {"closing": "##"},
        {"closing": "\n<end>"},
        {"opening": "1>"},
        {"final_states": ["nowhere"]},
    ],
)
def test_rejects_invalid_templates(settings):
    with pytest.raises(ValueError):
        ChatTemplate(**settings)


def test_empty_input_returns_no_conversations(spark):
    assert summarize_chats(create_turns_df(spark, [])).isEmpty()
