"""Test transcript parsing and the blockwise Viterbi decoder. All chat turns are synthetic."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from smeltery.llm import transcripts, viterbi
from smeltery.session import create_local_dataframe
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_same_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PARTS_SCHEMA = "conv_id bigint, part bigint, text string"
SPEAKER_MARKERS = [
    ("User: ", "Assistant: "),
    ("[customer] ", "[agent] "),
    ("<ana> ", "<kim> "),
    ("", ""),
]


def make_dialogue(conv_id: int) -> list[tuple]:
    """Build a synthetic dialogue as (role, marker, content) turns.

    Questions are short. Answers are long and include a line that resembles a speaker marker.
    """
    (user_marker, assistant_marker), turns = (
        SPEAKER_MARKERS[conv_id % len(SPEAKER_MARKERS)],
        [],
    )
    for seed in range(10 * conv_id, 10 * conv_id + 1 + conv_id % 3):
        answer = f"{generate_text(seed, 20)}.\nNote: {generate_text(seed, 15)}.\n- {generate_text(seed, 3)}"
        turns += [
            ("user", user_marker, f"{generate_text(seed, 5)}?"),
            ("assistant", assistant_marker, answer),
        ]
    return turns


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (conv_id, turn, role, marker + content)
        for conv_id in range(80)
        for turn, (role, marker, content) in enumerate(make_dialogue(conv_id))
    ]
    rows += [
        rows[0],
        (None, None, "user", None),
        (90, 0, None, "x"),
        (90, 1, "tool", "y"),
    ]
    return transcripts.train(
        with_conflicting_columns(
            create_local_dataframe(spark, rows, TURNS_SCHEMA), "line", "state"
        )
    )


@pytest.fixture(scope="module")
def untrained(spark):
    return transcripts.train(create_local_dataframe(spark, [], TURNS_SCHEMA))


def parse_transcript_rows(spark, rows, model, **options):
    parts_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, PARTS_SCHEMA),
        "role",
        "turn",
        "line",
        "block",
    )
    return transcripts.parse(parts_df, model, **options)


def test_parses_unseen_dialogues_whole_or_split_into_blocks(spark, model):
    rows, expected = [], []
    for conv_id in range(100, 124):
        text = "\n".join(
            marker + content for _, marker, content in make_dialogue(conv_id)
        )
        rows += [
            (conv_id, 0, text),
            *((-conv_id, part, line) for part, line in enumerate(text.split("\n"))),
        ]
        for turn, (role, _, content) in enumerate(make_dialogue(conv_id)):
            expected += [
                (conv_id, turn, role, content),
                (-conv_id, turn, role, content),
            ]
    assert_same_rows(
        parse_transcript_rows(spark, rows, model, parts_per_block=3).drop("rendered"),
        expected,
    )


def test_untrained_model_handles_edge_case_rows_and_all_marker_styles(spark, untrained):
    mixed_marker_text = "\n<|system|>\nbe brief\n\n### Human\nhi\r\n**Bot:** one\n\ntwo\n[09:15] <me> <|im_end|>"
    long_text = generate_text(1, 40_000).replace(" of ", "\n")
    rows = [
        (1, 0, mixed_marker_text),
        (1, 0, mixed_marker_text),
        (2, 7, "AI: second"),
        (2, None, "User: first"),
        (2, 3, None),
    ]
    rows += [
        (3, 0, None),
        (4, 0, " \n"),
        (None, 0, "User: lost"),
        (5, 0, f"User: {long_text}"),
    ]
    rows += [(6, 0, "User: same"), (6, 0, "Human: same")]
    actual = parse_transcript_rows(spark, rows, untrained).collect()
    expected = [
        (1, 0, "system", "be brief"),
        (1, 1, "user", "hi"),
        (1, 2, "assistant", "one\n\ntwo"),
    ]
    expected += [
        (1, 3, "user", "<|im_end|>"),
        (2, 0, "user", "first"),
        (2, 1, "assistant", "second"),
    ]
    expected += [
        (5, 0, "user", long_text),
        (6, 0, "user", "same"),
        (6, 1, "user", "same"),
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert sorted(actual)[3].rendered == "<|im_start|>user\n< |im_end|><|im_end|>\n"


def test_empty_input_returns_no_turns(spark, untrained):
    assert parse_transcript_rows(spark, [], untrained).collect() == []


@pytest.mark.parametrize("summaries_per_block", [3, viterbi.SUMMARIES_PER_BLOCK])
def test_blockwise_viterbi_matches_brute_force(spark, summaries_per_block):
    rng = np.random.default_rng(3)
    blocks = []
    expected = []
    model = viterbi.HiddenMarkovModel(
        rng.normal(size=(3, 3)), rng.normal(size=(99, 3)), np.arange(3) == 1
    )
    for sequence_id in range(20):
        symbols = rng.choice(99, 1 + sequence_id % 7, replace=False).tolist()
        paths = np.array(list(product([viterbi.START], *[range(3)] * len(symbols))))
        scores = (
            model.transitions[paths[:, :-1], paths[:, 1:]]
            + model.emissions[symbols, paths[:, 1:]]
        )
        best_path = paths[scores.sum(axis=1).argmax(), 1:].tolist()
        expected += [
            (sequence_id, i, state, best_path[: i + 1].count(1))
            for i, state in enumerate(best_path)
        ]
        blocks += [
            (sequence_id, start, symbols[start : start + 2])
            for start in range(0, len(symbols), 2)
        ]
    blocks = create_local_dataframe(
        spark, blocks, "id bigint, block bigint, symbols array<int>"
    )
    decoded_df = viterbi.decode(blocks, "id", model, summaries_per_block)
    labels_df = decoded_df.select("id", "block", F.posexplode("labels")).selectExpr(
        "id", "block + pos", "col.*"
    )
    assert_same_rows(labels_df, expected)
