"""All chat turns in these tests are synthetic."""

import random
from collections import defaultdict
from dataclasses import replace

import pytest

from footfall.llm import queries
from footfall.llm.chat_formatting import format_conversations, audit_conversations
from footfall.llm.chat_template import INSTRUCT_TEMPLATE, ChatTemplate, RoleFormat
from footfall.session import temporary_settings
from tests.llm.support import (
    generate_text,
    sha256,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support.compare import assert_rows
from tests.support.plans import measure_shuffle_sizes

DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def make_turns_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(
            rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def compute_expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


def test_stored_conversations_round_trip(spark, sample_tables):
    rows = read_stored_rows(
        sample_tables, "conversations", "conv_id", "turn", "role", "text"
    )
    assert_rows(
        audit_conversations(queries.formatted_chats(spark, sample_tables)).select(
            DIGEST_COLUMNS
        ),
        compute_expected_digests(rows),
    )


def test_segments_and_loss_flags(spark):
    [row] = format_conversations(
        make_turns_df(
            spark, [(1, 1, "assistant", "a\\</s>"), (1, 0, "user", "[INST]?")]
        )
    ).collect()
    assert row.text == "[INST][\\INST]?[/INST][REPLY]a\\\\<\\/s></s>"
    assert [segment.text for segment in row.segments if segment.loss] == ["a\\\\<\\/s>"]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *INSTRUCT_TEMPLATE.controls,
        "\\",
        "\\\\",
        "[",
        "<",
        "/s>",
        "INST]",
        "[\\INST]",
        "\n",
        "😀",
        "$0",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conv_ids = [None, *range(-2, 20)]
    turn_numbers = [None, *range(-9, 30)]
    rows = [
        (
            rng.choice(conv_ids),
            rng.choice(turn_numbers),
            rng.choice([*ROLES.values(), None, generate_adversarial_text()]),
            generate_adversarial_text() or None,
        )
        for _ in range(800)
    ]
    rows += [*rows[:20], (50, 0, "assistant", generate_text(1, 100_000))]
    formatted_df = format_conversations(make_turns_df(spark, rows), turns_per_part=4)
    assert_rows(
        audit_conversations(formatted_df).select(DIGEST_COLUMNS),
        compute_expected_digests(rows),
    )


@pytest.mark.parametrize("turns_per_part", [1, 3, 256])
def test_state_machine_validates_role_order_across_parts(spark, turns_per_part):
    expected_flags = {"suaua": (True, True), "uau": (True, False), "s": (True, False)}
    expected_flags |= dict.fromkeys(
        ["a", "uaaua", "uasua", "utua", "uauuaua"], (False, False)
    )
    rows = [
        (n, turn, ROLES[role], "x")
        for n, roles in enumerate(expected_flags)
        for turn, role in enumerate(roles)
    ]
    audit_df = audit_conversations(
        format_conversations(make_turns_df(spark, rows), turns_per_part=turns_per_part)
    )
    assert_rows(
        audit_df.select("conv_id", "in_order", "complete"),
        [(n, *flags) for n, flags in enumerate(expected_flags.values())],
    )


def test_splits_long_conversation_and_propagates_state(spark):
    counter_template = ChatTemplate(
        formats={
            "user": RoleFormat("<|user|>", "<|end|>", loss=True, closing_loss=True)
        },
        transitions={str(n): {"user": str((n + 1) % 7)} for n in range(7)},
        final_states=frozenset("0"),
    )
    parts = format_conversations(
        make_turns_df(spark, [(1, n, "user", "x") for n in range(3_000)]),
        counter_template,
    ).collect()
    assert max(len(part.segments) for part in parts) == 3 * 256
    assert {part.part: part.state for part in parts} == {
        n: str(min(256 * (n + 1), 3_000) % 7) for n in range(12)
    }
    assert [segment.loss for segment in parts[0].segments[:3]] == [False, True, True]


def test_part_size_is_bounded_with_duplicate_turn_numbers(spark):
    rows = [(None, None, ROLES["ua"[n % 2]], str(n % 700)) for n in range(2_000)] + [
        (1, 5, "user", "again")
    ] * 900
    rows += [
        (1, 4, "system", "before"),
        (1, 300, "assistant", "after"),
        (2, 0, "user", "alone"),
    ]
    formatted_df = format_conversations(make_turns_df(spark, rows))
    parts = formatted_df.collect()
    assert max(len(part.segments) for part in parts) == 3 * 256
    assert {part.conv_id: part.n_parts for part in parts} == {None: 8, 1: 5, 2: 1}
    assert_rows(
        audit_conversations(formatted_df).select(DIGEST_COLUMNS),
        compute_expected_digests(rows),
    )


def test_state_propagates_across_many_parts_and_arrow_batches(spark):
    role_expr = (
        "CASE WHEN id % 2 = 0 OR id = 99001 THEN 'user' ELSE 'assistant' END AS role"
    )
    turns_df = spark.range(100_000).selectExpr(
        "1L AS conv_id", "id AS turn", role_expr, "'x' AS text"
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "999"}
    ):
        state_counts_df = (
            format_conversations(turns_df, turns_per_part=1).groupBy("state").count()
        )
        assert_rows(
            state_counts_df, [("asked", 49_501), ("answered", 49_500), ("broken", 999)]
        )


def test_texts_are_shuffled_only_once(spark):
    turns_df = make_turns_df(
        spark, [(n, 0, "user", generate_text(n, 1_000)) for n in range(50)]
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            sum(
                sum(sizes) > 100_000
                for sizes in measure_shuffle_sizes(format_conversations(turns_df))
            )
            == 1
        )


@pytest.mark.parametrize("marker", ["###", "\\n", "[INST] ", "s>x", "|"])
def test_rejects_markers_vulnerable_to_injection(marker):
    with pytest.raises(ValueError, match="markers"):
        replace(INSTRUCT_TEMPLATE, reserved=(marker,))


def test_empty_table(spark):
    assert (
        audit_conversations(format_conversations(make_turns_df(spark, []))).collect()
        == []
    )
