"""Tests for chat templates and reply trees. All conversations are synthetic."""

import hashlib
import random
from itertools import product

import pytest
from pyspark.sql.functions import col

from shelfkin.llm.chat_template import (
    conversation_digests,
    format_conversations,
    parse_turns,
    extract_trained_text,
)
from shelfkin.llm.corpus import SCHEMAS
from shelfkin.llm.reply_trees import (
    LARGE_TREE_THRESHOLD,
    to_reply_chains,
    select_best_paths,
    format_reply_trees,
)
from shelfkin.session import configured
from tests.llm.corpora import make_df
from tests.support import get_shuffle_bytes, to_tuples

MESSAGES_SCHEMA = "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"


def brute_force_paths(messages: list[tuple], paths_per_tree: int) -> list[tuple]:
    turns = []
    for tree_id in {message[0] for message in messages}:
        tree = {message[1]: message for message in messages if message[0] == tree_id}
        paths = []
        for leaf in tree.keys() - {message[2] for message in tree.values()}:
            path = [tree[leaf]]
            while path[0][2] in tree and len(path) <= len(tree):
                path.insert(0, tree[path[0][2]])
            if len(path) <= len(tree):
                paths.append(
                    (
                        -sum(message[5] or 0 for message in path) / len(path),
                        -len(path),
                        leaf,
                        path,
                    )
                )
        for rank, (score, _, leaf, path) in enumerate(
            sorted(paths)[:paths_per_tree], 1
        ):
            turns += [
                (tree_id, leaf, rank, -score, position, *message[3:5])
                for position, message in enumerate(path)
            ]
    return sorted(turns)


@pytest.mark.parametrize("large_tree", [LARGE_TREE_THRESHOLD, 20])
def test_best_paths_match_brute_force_with_ties_orphans_and_cycles(spark, large_tree):
    rng = random.Random(4)
    messages = [
        (
            tree_id,
            n,
            rng.randrange(max(n - 4, 0), n) if n else None,
            "user",
            f"{tree_id}/{n}",
            rng.choice([None, 1.0, 2.0]),
        )
        for tree_id in range(12)
        for n in range(1 + 3 * tree_id)
    ]
    messages += [
        (20, n, n - 1, "user", "the first of these has lost its parent", 1.0)
        for n in range(1, 9)
    ]
    messages += [
        (21, n, parent_id, "user", "around a cycle", 1.0)
        for n, parent_id in [(1, 2), (2, 1), (3, 2), (4, 4)]
    ]
    messages += [(21, 5, None, None, None, None)]
    messages += [
        (22, n, 0 if n else None, "user", "one of many replies", float(n % 7))
        for n in range(300)
    ]
    edge_case_rows = [
        messages[5],
        (None, 1, None, "user", "no tree", 9.0),
        (1, None, 0, "user", "no id", 9.0),
    ]
    actual = select_best_paths(
        make_df(spark, messages + edge_case_rows, MESSAGES_SCHEMA),
        paths_per_tree=3,
        large_tree=large_tree,
    )
    assert sorted(to_tuples(actual)) == brute_force_paths(messages, 3)


def test_template_round_trips_arbitrary_roles_and_texts(spark):
    fragments = [
        "",
        "\\",
        "b",
        "o",
        "c",
        "n",
        "\n",
        "<turn>",
        "</turn>",
        "</turn",
        ">",
        "😀",
    ]
    texts = ["".join(combination) for combination in product(fragments, repeat=3)] + [
        "long </turn>\n" * 50_000
    ]
    conversations = [
        [(text, text), ("assistant", text), ("user", "x"), ("assistant", text[::-1])]
        for text in texts
    ]
    turns = [
        (key, n, *turn)
        for key, conversation in enumerate(conversations)
        for n, turn in enumerate(conversation)
    ]
    turns_df = make_df(
        spark, turns[::-1], "key int, position int, role string, text string"
    )

    formatted = col("formatted")
    actual = format_conversations(turns_df, ["key"]).select(
        "key",
        formatted,
        parse_turns(formatted),
        extract_trained_text(formatted, col("loss_spans")),
    )
    for (_, text, parsed_turns, trained_text), conversation in zip(
        sorted(actual.collect()), conversations, strict=True
    ):
        assert list(map(tuple, parsed_turns)) == conversation
        assert trained_text == conversation[1][1] + conversation[3][1]
        assert text.count("<turn>") == text.count("</turn>") == 4


def test_groups_turns_into_one_row_per_conversation(spark):
    rows = [
        (1, None, "assistant", "Bye"),
        (1, 7, None, None),
        (1, 3, "assistant", "Héllo"),
        (1, 0, "user", "Hi"),
        (1, 0, "user", "Hi"),
        (2, 5, "user", "Anyone?"),
        (None, 0, "user", "Nowhere"),
    ]
    formatted = format_reply_trees(
        to_reply_chains(make_df(spark, rows, SCHEMAS["conversations"]))
    )

    def compute_digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert sorted(to_tuples(conversation_digests(formatted, ["tree_id"]))) == [
        (
            1,
            5,
            compute_digest(
                "user\nHi\nuser\nHi\nassistant\nHéllo\n\n\nassistant\nBye\n"
            ),
            8,
            compute_digest("HélloBye"),
            113,
        ),
        (
            2,
            1,
            compute_digest("user\nAnyone?\n"),
            0,
            compute_digest(""),
            len("<turn>user\nAnyone?</turn>\n"),
        ),
    ]


def test_texts_are_shuffled_once_and_preserved_when_partitions_are_coalesced(spark):
    rng = random.Random(5)
    texts = {
        conv_id: [rng.randbytes(5000).hex() for _ in range(4)] for conv_id in range(100)
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id in texts
        for turn, text in enumerate(texts[conv_id])
    ]
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "500k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with configured(spark, settings):
        shuffle_bytes_before = get_shuffle_bytes(spark)
        formatted = format_reply_trees(
            to_reply_chains(make_df(spark, rows, SCHEMAS["conversations"]))
        )
        assert (
            dict(
                formatted.select(
                    "tree_id", parse_turns(col("formatted"))["text"]
                ).collect()
            )
            == texts
        )
        assert get_shuffle_bytes(spark) - shuffle_bytes_before < 1.3 * sum(
            len(text) for *_, text in rows
        )
