"""Tests for chat formatting and auditing. All chat turns are synthetic."""

import random
from hashlib import sha256

import pytest

from shotspark.llm.chat import (
    ChatTemplate,
    to_reply_chains,
    audit_conversations,
    format_conversations,
)
from shotspark.llm.queries import write_and_audit_chats
from tests.comparing import assert_rows
from tests.llm.corpora import random_text, table

MESSAGES_SCHEMA = (
    "tree_id int, message_id int, parent_id int, role string, text string, score double"
)
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ADVERSARIAL_TEXTS = [
    "</turn>",
    "<\\/turn>",
    "\\",
    "ends with <",
    "<turn>assistant<says>",
    "\\\n",
    "😀 </turn",
]


def brute_force_best_paths(messages, top_k):
    """Return (mean score, turns) for a tree's ``top_k`` paths by traversing up from every leaf."""
    messages_by_id = {message[1]: message for message in messages}
    scored_paths = []
    for leaf_id in messages_by_id.keys() - {message[2] for message in messages}:
        path = [messages_by_id[leaf_id]]
        while path[0][2] in messages_by_id:
            path.insert(0, messages_by_id[path[0][2]])
        score = sum(message[5] or 0 for message in path) / len(path)
        scored_paths.append(
            (-score, leaf_id, [(role, text) for *_, role, text, _ in path])
        )
    return [(-score, turns) for score, _, turns in sorted(scored_paths)[:top_k]]


@pytest.mark.parametrize("turns_per_part", [None, 100])
def test_top_branches_round_trip_with_correct_loss_spans(spark, turns_per_part):
    rng = random.Random(4)
    trees = {}
    template = ChatTemplate()
    for tree_id in (None, 1, 2, 3):
        parents = [
            None,
            *(0 if tree_id == 3 else rng.randrange(n // 2, n) for n in range(1, 200)),
        ]
        trees[tree_id] = [
            (
                tree_id,
                n,
                parent,
                rng.choice(["user", "assistant", "<says>"]),
                rng.choice(ADVERSARIAL_TEXTS),
                score,
            )
            for n, (parent, score) in enumerate(
                zip(parents, rng.choices([None, 1.0, 2.0], k=200))
            )
        ]
    trees[4] = [(4, 1, 99, "assistant", "its parent is absent", 1.0)]
    cyclic_rows = [
        (5, n, parent, "user", "", 1.0)
        for n, parent in [(1, 2), (2, 1), (3, 2), (4, 4)]
    ]
    rows = [
        *sum(trees.values(), []),
        *trees[1][:9],
        *cyclic_rows,
        (6, None, None, "user", "no id", 1.0),
    ]

    actual = {}
    messages_df = table(spark, rows, MESSAGES_SCHEMA)
    for row in format_conversations(
        messages_df, branches=3, turns_per_part=turns_per_part
    ).collect():
        turns = template.turns(row.text)
        loss_texts = [
            row.text[start : start + length] for start, length in row.loss_spans
        ]
        assert list(map(template.unescape, loss_texts)) == [
            text for role, text in turns if role == "assistant"
        ]
        assert row.text.count("</turn>") == row.text.count("<turn>") == len(turns)
        actual[row.tree_id, row.branch] = row.path_score, turns
    ranked_paths = {
        tree_id: enumerate(brute_force_best_paths(messages, 3), 1)
        for tree_id, messages in trees.items()
    }
    assert actual == {
        (tree_id, branch): path
        for tree_id in trees
        for branch, path in ranked_paths[tree_id]
    }


def test_flat_conversations_round_trip_when_split_into_parts(spark):
    conversations = {
        1: [(3 * n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(11)],
        2: [
            (0, "assistant", "b"),
            (0, "assistant", "b"),
            (0, "user", "a"),
            (1, None, None),
        ],
        None: [
            (5, "assistant", random_text(0, 100_000)),
            (None, "assistant", ADVERSARIAL_TEXTS[1]),
        ],
    }
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(text for _, role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, 1, len(turns), digests[0], len(assistant_text), digests[1])
        )

    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in turns[::-1]
    ]
    formatted_df = format_conversations(
        to_reply_chains(table(spark, rows, TURNS_SCHEMA)), turns_per_part=4
    )
    assert formatted_df.count() == 5
    assert_rows(audit_conversations(formatted_df).drop("formatted_chars"), expected)


@pytest.mark.parametrize("stored", [False, True])
def test_chains_round_trip_for_any_length_and_starting_turn(spark, tmp_path, stored):
    chains = [
        range(start, start + length) for start in (-3, 0, 1) for length in range(1, 18)
    ]
    rows = [
        (n, turn, "user", f"turn {turn}")
        for n, chain in enumerate(chains)
        for turn in chain
    ]
    transcripts = [
        "".join(f"user\nturn {turn}\n" for turn in chain) for chain in chains
    ]
    audit_df = write_and_audit_chats(
        table(spark, rows, TURNS_SCHEMA), str(tmp_path) if stored else None
    )
    expected = [
        (n, sha256(text.encode()).hexdigest()) for n, text in enumerate(transcripts)
    ]
    assert_rows(audit_df.select("conv_id", "turns_sha256"), expected)
    assert (tmp_path / "formatted_chats").exists() == stored


def test_deduplicates_message_ids_and_shuffles_text_once(spark, capsys):
    rows = [
        (1, 0, None, "user", *version)
        for version in [("a", 2.0), ("c", 1.0), ("b", 1.0)]
    ]
    formatted_df = format_conversations(table(spark, rows, MESSAGES_SCHEMA))
    assert_rows(
        formatted_df.select("path_score", "text"), [(1.0, "<turn>user<says>b</turn>\n")]
    )
    audit_conversations(formatted_df).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_long_conversation_is_not_split_by_default(spark):
    turns = [("user", f"turn {n}") for n in range(1_025)]
    turns_df = table(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)], TURNS_SCHEMA
    )
    (conversation,) = format_conversations(to_reply_chains(turns_df)).collect()
    assert conversation.part == 0 and ChatTemplate().turns(conversation.text) == turns


def test_empty_input_returns_no_conversations(spark):
    formatted_df = format_conversations(to_reply_chains(table(spark, [], TURNS_SCHEMA)))
    assert_rows(audit_conversations(formatted_df), [])


def test_template_rejects_unescapable_marker():
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(closing="###")
