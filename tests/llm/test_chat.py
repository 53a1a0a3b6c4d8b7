"""Tests for building prefix-target training examples from conversations. All turns are synthetic."""

import random
from hashlib import sha256
from itertools import groupby

from shelflens.llm.chat import (
    conversation_digests,
    expand_replies,
    parse_turns,
    extract_target_text,
)
from shelflens.llm.documents import read_corpus_table
from tests.builders import as_frame
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    count_python_plan_nodes,
    read_sample_rows,
    with_conflicting_columns,
)

CONVERSATION_TURNS = [
    (1, 3, "assistant", "Bye"),
    (1, 0, "user", "Hi"),
    (1, 1, "assistant", "😀 ###"),
    (1, 2, "user", "</turn>"),
]


def create_turns_df(spark, rows):
    return as_frame(
        spark, "conv_id long, turn long, role string, text string", rows
    ).repartition(3)


def compute_conversation_digests(ordered_rows):
    for conv_id, rows in groupby(ordered_rows, lambda row: row[0]):
        turns = [(role or "", text or "") for *_, role, text in rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        target_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(transcript.encode()).hexdigest(), len(
            target_text
        ), sha256(target_text.encode()).hexdigest()


def test_each_reply_yields_one_example_with_all_preceding_turns(spark):
    first_text = "### user: Hi</turn>\n### assistant: 😀 ##\\#</turn>\n"
    second_text = f"{first_text}### user: <\\/turn></turn>\n### assistant: Bye</turn>\n"
    examples_df = expand_replies(create_turns_df(spark, CONVERSATION_TURNS))
    assert count_python_plan_nodes(examples_df) == 0
    assert_rows(
        examples_df.select(
            "n_turns",
            "text",
            "loss_start",
            "loss_length",
            "is_whole",
            extract_target_text(),
        ),
        [
            (2, first_text, 35, 6, False, "😀 ###"),
            (4, second_text, second_text.index("Bye"), 3, True, "Bye"),
        ],
    )


def test_keep_unanswered_retains_turns_as_non_trainable(spark):
    turns_df = create_turns_df(
        spark, [(1, 0, "assistant", "A"), (1, 1, "user", "B"), (2, 0, "user", "C")]
    )
    columns = ("conv_id", "n_turns", "trainable", "loss_length")
    assert_rows(expand_replies(turns_df).select(*columns), [(1, 1, True, 1)])
    examples_df = expand_replies(turns_df, keep_unanswered=True)
    assert_rows(
        examples_df.select(*columns),
        [(1, 1, True, 1), (1, 2, False, 0), (2, 1, False, 0)],
    )


def test_escaping_prevents_turn_delimiter_injection(spark):
    rng, fragments = random.Random(0), [
        "\\",
        "#",
        "### ",
        "</turn>",
        "</turn>\n",
        "<",
        "/",
        ": ",
        ":",
        " ",
        "\n",
        "$1",
    ]
    turns = [
        tuple("".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(2))
        for _ in range(400)
    ]
    examples_df = expand_replies(
        create_turns_df(
            spark, [(1, turn_index, *turn) for turn_index, turn in enumerate(turns)]
        ),
        keep_unanswered=True,
    )
    text, parsed_turns = examples_df.select("text", parse_turns("text")).first()
    assert parsed_turns == turns
    assert text.count("###") == text.count("</turn>") == len(turns)


def test_handles_edge_cases_and_long_conversation_split_across_tasks(spark):
    rows = [
        (1, turn_index, ("user", "assistant")[turn_index % 2], text)
        for turn_index, text in enumerate(EDGE_CASE_TEXTS * 40)
    ]
    rows += [
        (2, 0, None, "no role"),
        (2, 1, "assistant", "a"),
        (2, 1, "assistant", "a"),
        (2, 1, "assistant", "b"),
    ]
    rows += [
        (2, 1, "user", "tie"),
        (2, None, "assistant", None),
        (3, 0, "assistant", generate_text(0, 100_000)),
    ]
    rows += [(None, 0, "user", "no id"), (4, None, None, None)]
    turns_df = with_conflicting_columns(create_turns_df(spark, rows[::-1]))
    examples_df = expand_replies(turns_df, keep_unanswered=True, bytes_per_task=9000)
    assert_rows(
        conversation_digests(examples_df).drop("formatted_chars"),
        compute_conversation_digests(rows),
    )


def test_empty_input_yields_no_examples(spark):
    assert_rows(
        conversation_digests(
            expand_replies(create_turns_df(spark, []), keep_unanswered=True)
        ),
        [],
    )


def test_sample_conversations_round_trip(spark, sample_dir):
    examples_df = expand_replies(
        read_corpus_table(spark, sample_dir, "conversations"), keep_unanswered=True
    )
    rows = sorted(
        read_sample_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    )
    assert_rows(
        conversation_digests(examples_df).drop("formatted_chars"),
        compute_conversation_digests(rows),
    )
