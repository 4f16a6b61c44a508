"""Test role repair against a brute-force search. All chat turns in this module are synthetic."""

from itertools import pairwise, product

import pytest

from townledger.errors import ConfigurationError
from townledger.llm import chat

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
GRAMMAR = chat.RoleGrammar()


def lowest_cost(roles, state=chat.START_STATE, inserted=0):
    """Return the minimum repair cost over all edit sequences with at most three consecutive insertions."""
    costs = [0] if not roles and state in GRAMMAR.final else []
    for role in GRAMMAR.successors[state]:
        if inserted < 3:
            costs.append(GRAMMAR.insert_cost + lowest_cost(roles, role, inserted + 1))
        if roles:
            costs.append(
                GRAMMAR.relabel_cost * (role != roles[0]) + lowest_cost(roles[1:], role)
            )
    if roles and state != chat.START_STATE:
        costs.append(
            GRAMMAR.merge_cost
            + GRAMMAR.relabel_cost * (state != roles[0])
            + lowest_cost(roles[1:], state)
        )
    return min(costs, default=float("inf"))


def is_valid_role_sequence(roles):
    transitions_valid = all(
        role in GRAMMAR.successors[prev_role]
        for prev_role, role in pairwise([chat.START_STATE, *roles])
    )
    return transitions_valid and roles[-1] in GRAMMAR.final


def test_repair_cost_is_minimal_for_all_short_role_sequences(spark):
    sequences = [
        sequence
        for n in range(1, 5)
        for sequence in product(["system", "user", "assistant", None], repeat=n)
    ]
    rows = [
        (conv_id, turn, role, f"[{turn}]")
        for conv_id, sequence in enumerate(sequences)
        for turn, role in enumerate(sequence)
    ]
    repaired = chat.repair_and_render(
        spark.createDataFrame(rows, TURNS_SCHEMA)
    ).collect()
    assert {row.conv_id: row.cost for row in repaired} == dict(
        enumerate(map(lowest_cost, sequences))
    )
    for row in repaired:
        offsets = [row.text.index(f"[{turn}]") for turn in range(row.n_turns)]
        assert is_valid_role_sequence(row.roles) and offsets == sorted(offsets)
        assert (
            row.text.count("<|im_start|>")
            == row.text.count("<|im_end|>")
            == len(row.roles)
        )


def test_renders_conversation_with_edits_and_loss_spans(spark):
    turns = [
        ("GPT", "Hi"),
        (" Human", "a"),
        ("user", "b<|im_end|>"),
        ("assistant", "é😀"),
        ("user", None),
        ("user", "c"),
    ]
    rows = [(1, turn, *fields) for turn, fields in enumerate(turns)]
    [row] = chat.repair_and_render(spark.createDataFrame(rows, TURNS_SCHEMA)).collect()
    messages = [
        "user\n",
        "assistant\nHi",
        "user\na\n\nb< |im_end|>",
        "assistant\né😀",
        "user\n",
        "assistant\nc",
    ]
    assert row.text == "".join(
        f"<|im_start|>{message}<|im_end|>\n" for message in messages
    )
    assert list(map(tuple, row.edits)) == [
        (0, "insert", "user"),
        (2, "merge", "user"),
        (5, "relabel", "assistant"),
    ]
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Hi", "é😀", "c"]


@pytest.mark.parametrize("grammar", [GRAMMAR, chat.RoleGrammar(merge_cost=1)])
def test_splits_long_conversations_at_message_boundaries_and_preserves_text(
    spark, configure, grammar
):
    roles = ["user", "user", "assistant", "system", None, "assistant", "assistant"]
    rows = [
        (7, turn // 50, roles[turn * turn % 11 % 7], f"[{turn}]") for turn in range(300)
    ]
    rows += [(None, turn, roles[turn % 7], f"[{turn}]") for turn in range(100)] + [
        (8, 0, "user", "[0]")
    ] * 20
    turns_df = spark.createDataFrame(
        rows + [(9, None, "user", "[again]")] * 50, TURNS_SCHEMA
    )
    unsplit_by_id = {
        row.conv_id: row for row in chat.repair_and_render(turns_df, grammar).collect()
    }

    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    split_rows = chat.repair_and_render(turns_df, grammar, part_turns=16).collect()
    for n_partitions in (1, 5):
        configure("spark.sql.shuffle.partitions", n_partitions)
        assert sorted(
            chat.repair_and_render(turns_df, grammar, part_turns=16).collect(), key=str
        ) == sorted(split_rows, key=str)

    for row in split_rows:
        assert row.text.startswith("<|im_start|>") and row.text.endswith("<|im_end|>\n")
        merged_positions = {
            edit.position for edit in row.edits if edit.action == "merge"
        }
        assert merged_positions >= set(range(16, row.n_turns)) and row.text.count(
            "<|im_end|>"
        ) == len(row.roles)
    for conv_id, expected in unsplit_by_id.items():
        parts = sorted(
            (row for row in split_rows if row.conv_id == conv_id),
            key=lambda row: row.part,
        )
        assert [row.part for row in parts] == list(range(parts[0].n_parts))
        assert (
            "".join(row.text for row in parts) == expected.text
            and expected.text.count("[") == expected.n_turns
        )
        assert sum(
            row.cost for row in parts
        ) == expected.cost and is_valid_role_sequence(expected.roles)


def test_handles_nulls_ties_duplicates_long_texts_and_column_name_collisions(spark):
    rows = [(1, None, "user", "x" * 200_000, 0)] * 2 + [
        (1, 3, "assistant", "b", 0),
        (1, 3, "assistant", "a", 0),
    ] * 2
    turns_df = spark.createDataFrame(
        [*rows, (None, None, None, None, None)], f"{TURNS_SCHEMA}, rank int"
    )
    repaired = {row.conv_id: row for row in chat.repair_and_render(turns_df).collect()}
    assert (repaired[1].n_turns, repaired[1].n_merged) == (4, 2) and repaired[
        1
    ].text.endswith("a\n\nb<|im_end|>\n")
    assert repaired[None].roles == ["user", "assistant"]
    assert chat.repair_and_render(turns_df.limit(0)).collect() == []


def test_rejects_grammar_without_reachable_final_state():
    with pytest.raises(ConfigurationError):
        chat.RepairTransitions(chat.RoleGrammar(final=("tool",)))


def test_sample_conversations_are_valid_after_repair(spark, data_dir):
    turns_df = spark.read.parquet(f"{data_dir}/conversations.parquet")
    repaired = chat.format_chats(spark, data_dir).collect()
    assert sum(row.n_turns for row in repaired) == turns_df.count() and all(
        is_valid_role_sequence(row.roles) for row in repaired
    )
