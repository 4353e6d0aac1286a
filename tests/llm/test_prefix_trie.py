"""Test the prefix trie against a brute-force reference implementation. All conversation turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from tests.llm.corpora import table
from timegrid.llm import prefix_trie
from timegrid.llm.prefix_trie import build_prefix_trie, with_last_turns
from timegrid.llm.queries import trie_nodes


def brute_force(chats):
    ids_by_prefix = defaultdict(list)
    for conv_id, chat in sorted(chats.items()):
        for depth in range(len(chat) + 1):
            ids_by_prefix[tuple(chat[:depth])].append(conv_id)
    children = {
        node: [other for other in ids_by_prefix if other and other[:-1] == node]
        for node in ids_by_prefix
    }
    for node, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(chats[conv_id]) == len(node)
        )
        yield (
            *(
                ids[0],
                len(node),
                ids_by_prefix[node[:-1]][0] if node else None,
                len(ids),
                len(children[node]),
            ),
            sum(not children[other] for other in subtree),
            sum(
                (len(ids_by_prefix[other]) - 1) * len(other[-1][1])
                for other in subtree
                if other
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )


def create_turns_df(spark, rows):
    conv_ids, turns, roles, texts = zip(*rows, strict=True)
    conflicting_columns = dict.fromkeys(
        ("depth", "node", "parent", "weight"), ["extra"] * len(rows)
    )
    return table(
        spark,
        conv_id=conv_ids,
        turn=turns,
        role=roles,
        text=texts,
        **conflicting_columns,
    )


@pytest.mark.usefixtures("many_partitions")
def test_trie_nodes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_PART_BITS", 5)
    rng = random.Random(5)
    turns = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("user", ""),
        ("", "user"),
        ("us", "er"),
        ("user", "😀é"),
    ]
    chats = {
        conv_id: rng.choices(turns, k=rng.randrange(5))
        for conv_id in rng.sample(range(-900, 900), 400)
    }
    chats |= dict.fromkeys(range(-100, 100), turns[:3])
    chats |= {
        2**62: turns * 20,
        2**62 + 1: turns * 21,
        **dict.fromkeys((1000, 1001), [("user", "long " * 400_000)]),
    }
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, chat in chats.items()
        for i, turn in enumerate(chat)
    ]
    actual = trie_nodes(
        create_turns_df(spark, rng.sample(rows, len(rows))),
        table(spark, conv_id=[*chats, *chats, None]),
    )
    assert sorted(map(tuple, actual.collect())) == sorted(brute_force(chats))


def test_trie_handles_nulls_ties_and_duplicate_rows(spark):
    tied_rows = [(1, 0, "b", "x"), (1, 0, "a", "y"), (1, 0, "a", "y")]
    turns = create_turns_df(
        spark, [*tied_rows, (1, None, None, None), (2, 5, "", ""), (None, 0, "", "")]
    )
    trie = build_prefix_trie(turns)
    nodes = with_last_turns(trie, turns).join(trie.ends, "node", "left")
    assert sorted(
        nodes.select("depth", "role", "text", "n_convs", "conv_ids").collect()
    ) == [
        (0, None, None, 2, None),
        (1, "", "", 2, [2]),
        (2, "a", "y", 1, None),
        (3, "a", "y", 1, None),
        (4, "b", "x", 1, [1]),
    ]


def test_empty_input_yields_no_nodes_and_empty_conversations_yield_only_root(spark):
    empty_df = create_turns_df(spark, [(1, 0, "user", "hi")]).limit(0)
    assert trie_nodes(empty_df).collect() == []
    assert trie_nodes(empty_df, table(spark, conv_id=[4, 3])).collect() == list(
        brute_force({3: [], 4: []})
    )
