"""Tests for chat formatting. All conversations are synthetic."""

import math
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from meterlake.llm.__main__ import main
from meterlake.llm.chat_template import extract_spans, parse_turns
from meterlake.llm.queries import conversation_digests
from meterlake.llm.reply_trees import format_conversations, format_reply_trees
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    collect_records,
    read_sample_rows,
    table,
    with_clashing_columns,
)

TREES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def read_back(conversations_df):
    formatted = F.col("formatted")
    parsed_columns = {
        "turns": parse_turns(formatted),
        "masked": extract_spans(formatted, F.col("loss_spans")),
    }
    return collect_records(
        conversations_df.withColumns(parsed_columns), "conv_id", "branch"
    )


def get_turn_texts(row):
    return [turn["text"] for turn in row["turns"]]


@pytest.mark.parametrize(("branches", "part"), [(2, 4096), (None, 4096), (None, 3)])
def test_branch_ranking_matches_tree_traversal(spark, assert_no_python, branches, part):
    rng, messages, expected = random.Random(3), [], []
    for conv_id in range(4):
        paths, scores = {0: [0]}, [float(rng.randint(-1, 2)) for _ in range(25)]
        for message_id in range(1, 25):
            paths[message_id] = [
                *paths[rng.randint(max(0, message_id - 4), message_id - 1)],
                message_id,
            ]
        parents = {message_id: [None, *path][-2] for message_id, path in paths.items()}
        messages += [(conv_id, n, parents[n], "user", str(n), scores[n]) for n in paths]
        leaf_paths = [
            path for leaf, path in paths.items() if leaf not in parents.values()
        ]
        leaf_paths.sort(
            key=lambda path: (-sum(scores[n] for n in path), -len(path), path[-1])
        )
        expected += [
            (sum(scores[n] for n in path), path) for path in leaf_paths[:branches]
        ]
    rng.shuffle(messages)
    result_df = format_reply_trees(
        table(spark, messages, TREES_SCHEMA), branches=branches, part_messages=part
    )
    assert [
        (row["score"], list(map(int, get_turn_texts(row))))
        for row in read_back(result_df)
    ] == expected
    assert_no_python(result_df)


def test_handles_orphans_cycles_nulls_and_duplicate_message_ids(spark):
    messages = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "b", math.nan),
        (1, 2, 1, "assistant", "a", 1.0),
        (2, 1, 2, "user", "cycle", 1.0),
        (2, 2, 1, "user", "cycle", 1.0),
        (2, 3, 2, "user", "below the cycle", 1.0),
        (2, 4, 4, "user", "its own parent", 1.0),
        (None, None, None, None, None, None),
    ]
    rows = read_back(
        format_reply_trees(with_clashing_columns(table(spark, messages, TREES_SCHEMA)))
    )
    assert [(row["conv_id"], row["score"], get_turn_texts(row)) for row in rows] == [
        (1, 1.0, ["orphan", "a", "b"]),
        (None, 0.0, [""]),
    ]


def test_renders_chat_template_and_computes_digests(spark):
    turns = [(1, 0, "user", "é </s>"), (1, 1, "assistant", "[INST] 1 < 2")]
    formatted_df = format_conversations(table(spark, turns, TURNS_SCHEMA))
    (row,), (digests,) = collect_records(formatted_df), collect_records(
        conversation_digests(formatted_df)
    )
    assert (
        row["formatted"]
        == r"<s>[INST]é <\/s>[/INST]<role>assistant</role>[\INST] 1 < 2</s>"
    )
    assert row["loss_spans"] == [{"start": 46, "length": 13}]
    assert digests == {
        "conv_id": 1,
        "n_turns": 2,
        "turns_sha256": sha256(
            "user\né </s>\nassistant\n[INST] 1 < 2\n".encode()
        ).hexdigest(),
        "loss_chars": 12,
        "loss_sha256": sha256(b"[INST] 1 < 2").hexdigest(),
        "formatted_chars": 62,
    }


def test_arbitrary_roles_and_texts_round_trip(
    spark, several_partitions, assert_no_python
):
    rng = random.Random(4)
    fragments = (
        r"< [ \ / s> INST] role> <s> </s> [INST] [/INST] <role> </role> $1 😀".split()
        + ["\n"]
    )
    texts = [*EDGE_CASE_TEXTS, prose(1, 200_000), "<" + "\\" * 50_000]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 7))) for _ in range(400)]
    roles = ["user", "assistant", "assistant", "system", "</role>\n", None]
    turns = [(n % 30, n * 3, rng.choice(roles), text) for n, text in enumerate(texts)]
    result_df = format_conversations(table(spark, turns, TURNS_SCHEMA))
    for conv_id, row in zip(range(30), read_back(result_df), strict=True):
        expected_turns = [
            (role or "", text or "")
            for turn_conv_id, _, role, text in turns
            if turn_conv_id == conv_id
        ]
        assert [(turn["role"], turn["text"]) for turn in row["turns"]] == expected_turns
        assert row["masked"] == [
            text for role, text in expected_turns if role == "assistant"
        ]
    assert_no_python(result_df)


def test_preserves_rows_with_duplicate_or_null_turn_numbers(spark):
    rows = [
        (None, "user", "last"),
        (5, "user", "b"),
        (5, "user", "a"),
        *[(-1, "user", "x")] * 2,
    ]
    turns_df = table(
        spark, [(conv_id, *row) for conv_id in (7, None) for row in rows], TURNS_SCHEMA
    )
    actual = read_back(format_conversations(with_clashing_columns(turns_df)))
    assert [get_turn_texts(row) for row in actual] == [["x", "x", "a", "b", "last"]] * 2


def test_large_conversation_parts_concatenate_to_unsplit_output(
    spark, several_partitions
):
    roles = ["user", "assistant"]
    rows = [
        (conv_id, n, roles[n % 2], f"é </s> {n}")
        for conv_id, length in ((1, 7), (2, 3), (None, 4))
        for n in range(length)
    ]
    turns_df = table(spark, rows, TURNS_SCHEMA)
    unsplit_rows = read_back(format_conversations(turns_df))
    assert read_back(format_conversations(turns_df, part_messages=3)) == unsplit_rows

    parts = read_back(format_conversations(turns_df, part_messages=3, whole=False))
    parts.sort(key=lambda row: row["part"])
    for row, sizes in zip(unsplit_rows, ([3, 3, 1], [3], [3, 1]), strict=True):
        conv_parts = [part for part in parts if part["conv_id"] == row["conv_id"]]
        assert [len(part["turns"]) for part in conv_parts] == sizes
        assert "".join(part["formatted"] for part in conv_parts) == row["formatted"]
        assert [text for part in conv_parts for text in part["masked"]] == row["masked"]


def test_cli_formats_sample_conversations(spark, sample_dir, tmp_path):
    main(["formatted_conversations", sample_dir, f"{tmp_path}/chats"])
    rows = read_back(spark.read.parquet(f"{tmp_path}/chats"))
    turns = sorted(
        tuple(row.values()) for row in read_sample_rows(sample_dir, "conversations")
    )
    assert [text for row in rows for text in get_turn_texts(row)] == [
        text for *_, text in turns
    ]


def test_empty_input_returns_no_conversations(spark):
    assert collect_records(format_conversations(table(spark, [], TURNS_SCHEMA))) == []
    assert collect_records(format_reply_trees(table(spark, [], TREES_SCHEMA))) == []
