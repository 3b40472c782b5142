"""Branch selection and formatting for reply trees. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, lit, posexplode

from linkrank.llm.chat_template import ChatTemplate
from linkrank.llm.reply_trees import best_paths, format_conversations, format_threads
from tests.comparison import assert_rows_equal, collect_tuples

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()


def brute_force_conversations(messages, branches):
    for tree_id in {row[0] for row in messages}:
        rows = {row[1]: row for row in messages if row[0] == tree_id}
        paths = []
        for leaf in rows.keys() - {row[2] for row in rows.values()}:
            path = [leaf]
            while rows[path[0]][2] in rows:
                path.insert(0, rows[path[0]][2])
            score = sum(rows[message_id][5] or 0.0 for message_id in path)
            paths.append((-score, -len(path), leaf, path))
        for branch, (neg_score, _, _, path) in enumerate(sorted(paths)[:branches], 1):
            yield from (
                (tree_id, branch, abs(neg_score), pos, message_id)
                for pos, message_id in enumerate(path, 1)
            )


def collect_conversations(formatted_df):
    text = col("text")
    parsed_cols = TEMPLATE.read_turns(text), TEMPLATE.read_spans(
        text, col("loss_spans")
    )
    return {
        tree_id: ([(turn["role"], turn["text"]) for turn in turns], loss_texts)
        for tree_id, turns, loss_texts in collect_tuples(
            formatted_df.select("tree_id", *parsed_cols)
        )
    }


def test_best_paths_match_brute_force_across_tree_shapes(spark):
    rng = random.Random(0)
    parent_fns = [rng.randrange, lambda n: max(0, n - rng.randint(1, 2)), lambda n: 0]
    messages = [
        (
            tree_id,
            n,
            parent_fn(n) if n else None,
            "user",
            "",
            rng.choice([None, 0.0, 1.0, 2.0]),
        )
        for tree_id, parent_fn in enumerate(parent_fns * 2)
        for n in range(40)
    ]
    paths_df = best_paths(spark.createDataFrame(messages, MESSAGES_SCHEMA), branches=3)
    assert_rows_equal(paths_df, brute_force_conversations(messages, 3))


def test_highest_scoring_reply_is_first_branch(spark):
    messages = [
        (1, 1, None, "user", "Hé <s>?", 0.0),
        (1, 2, 1, "assistant", "No.", 0.25),
        (1, 3, 1, "assistant", "Yes 😀", 0.75),
    ]
    messages_df = spark.createDataFrame(messages, MESSAGES_SCHEMA)
    messages_df = messages_df.withColumns(
        dict.fromkeys(["branch", "depth", "position", "said"], lit("x"))
    )
    prompt = (
        "<|im_start|>user<|im_sep|>Hé <\\s>?<|im_end|><|im_start|>assistant<|im_sep|>"
    )
    expected = [
        (
            1,
            1,
            3,
            0.75,
            2,
            f"{prompt}Yes 😀<|im_end|>",
            [{"start": len(prompt), "length": 5}],
        ),
        (
            1,
            2,
            2,
            0.25,
            2,
            f"{prompt}No.<|im_end|>",
            [{"start": len(prompt), "length": 3}],
        ),
    ]
    assert_rows_equal(format_conversations(messages_df, branches=5), expected)


def test_handles_orphans_cycles_nulls_and_duplicates(spark, salting):
    messages = [
        (1, 1, 99, None, None, float("nan")),
        (1, 2, 1, "assistant", "twice", 1.0),
        (1, 2, 1, "assistant", "twice", 1.0),
        *((1, n, 1, "assistant", "worse", -1.0) for n in range(10, 20)),
        (1, 3, 4, "user", "cycle", 9.0),
        (1, 4, 3, "user", "cycle", 9.0),
        (1, 5, 4, "user", "below a cycle", 9.0),
        (2, 1, 1, "user", "own parent", 0.0),
        (None, 1, None, "user", "no tree", 0.0),
        (3, None, None, "user", "no id", 0.0),
    ]
    formatted_df = format_conversations(
        spark.createDataFrame(messages, MESSAGES_SCHEMA)
    )
    assert collect_conversations(formatted_df) == {
        1: ([("", ""), ("assistant", "twice")], ["twice"])
    }


def test_adversarial_text_round_trips_without_injecting_turns(spark):
    rng = random.Random(1)
    control_tokens = [
        TEMPLATE.opening,
        TEMPLATE.separator,
        TEMPLATE.closing,
        *TEMPLATE.reserved,
    ]
    fragments = [
        *control_tokens,
        *(token[1:] for token in control_tokens),
        "<",
        "[",
        "\\",
        "\\",
        "$1",
        "\n",
        "😀",
    ]

    def make_adversarial_text(length):
        return "".join(rng.choices(fragments, k=length))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", make_adversarial_text(2)]),
                make_adversarial_text(n),
            )
            for n in (9, 0, 30, 3)
        ]
        for conv_id in range(60)
    }
    conversations[60] = [
        ("assistant", make_adversarial_text(100_000)),
        ("assistant", "<" + "\\" * 50_000),
    ]
    turns = [
        (conv_id, n, *turn)
        for conv_id, rows in conversations.items()
        for n, turn in enumerate(rows)
    ]
    formatted_df = format_threads(spark.createDataFrame(turns, TURNS_SCHEMA))
    assert collect_conversations(formatted_df) == {
        conv_id: (rows, [text for role, text in rows if role == "assistant"])
        for conv_id, rows in conversations.items()
    }
    for n_turns, text in collect_tuples(formatted_df.select("n_turns", "text")):
        assert [text.count(token) for token in control_tokens] == [n_turns] * 3 + [
            0
        ] * 5


def test_long_conversation_round_trips(spark):
    prefixes = ["\ufeff", "\ufffe", "\x00", "😀", "é", "</s>", ""]
    conversation = [
        ("assistant", f"{prefixes[n % len(prefixes)]}{n}" * (n % 9))
        for n in range(4000)
    ]
    turns = [(1, n, *turn) for n, turn in enumerate(conversation)]
    formatted_df = format_threads(spark.createDataFrame(turns, TURNS_SCHEMA))
    assert collect_conversations(formatted_df) == {
        1: (conversation, [text for _, text in conversation])
    }


def test_keeps_all_turns_in_deterministic_order(spark, plan_of):
    turns = [(1, None, "user", "d"), (1, 7, "user", "c"), (1, 7, "user", "b")]
    turns += [(1, -1, "x", None)] * 2
    formatted_df = format_threads(spark.createDataFrame(turns, TURNS_SCHEMA))
    expected = [("x", ""), ("x", ""), ("user", "b"), ("user", "c"), ("user", "d")]
    assert collect_conversations(formatted_df) == {1: (expected, [])}
    assert "Python" not in plan_of(formatted_df)


def test_texts_and_paths_are_each_shuffled_once(spark, plan_of):
    turns_df = spark.createDataFrame(
        [(1, 0, "user", "a"), (None, 0, "user", "b")], TURNS_SCHEMA
    )
    messages_df = spark.createDataFrame(
        [(1, 1, None, "user", "a", 0.0)], MESSAGES_SCHEMA
    )
    for formatted_df in (format_threads(turns_df), format_conversations(messages_df)):
        assert plan_of(formatted_df).count("Exchange") == 2
        assert collect_conversations(formatted_df) == {1: ([("user", "a")], [])}


def test_formatting_is_consistent_across_tree_sizes(spark, salting):
    messages = [
        (
            tree_id,
            n,
            (n - 1) // 3 if n else None,
            "assistant",
            f"{tree_id}.{n}",
            float(n % 4),
        )
        for tree_id, size in enumerate([1, 3, 13])
        for n in range(size)
    ]
    formatted_df = format_conversations(
        spark.createDataFrame(messages, MESSAGES_SCHEMA), branches=2
    )
    loss_texts = posexplode(TEMPLATE.read_spans(col("text"), col("loss_spans")))
    expected = [
        (tree_id, branch, position - 1, f"{tree_id}.{message_id}")
        for tree_id, branch, _, position, message_id in brute_force_conversations(
            messages, 2
        )
    ]
    assert_rows_equal(formatted_df.select("tree_id", "branch", loss_texts), expected)


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(spark.createDataFrame([], MESSAGES_SCHEMA)).isEmpty()
    assert format_threads(spark.createDataFrame([], TURNS_SCHEMA)).isEmpty()


def test_rejects_markers_that_cannot_be_escaped():
    for closing in ("\n", "<<end>>", TEMPLATE.opening):
        with pytest.raises(ValueError):
            ChatTemplate(closing=closing)
