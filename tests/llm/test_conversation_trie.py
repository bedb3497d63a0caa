"""The trie of conversations equals one built turn by turn in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from jobsift.llm.conversation_trie import build_trie, id_list_digests

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def _plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    """(smallest member, depth) -> (parent, members, children, leaves, saved words, ids that end here)."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))

    def below(node):
        leaves = int(not children[node])
        saved = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    result = {}
    for node, own in list(members.items()):
        ends = sorted(c for c in own if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        result[min(own), len(node)] = (parent, len(own), len(children[node]), *below(node), ends)
    return result


def _check(spark, conversations, block, rows=None):
    if rows is None:
        rows = [(c, i, role, text, "x") for c, turns in conversations.items()
                for i, (role, text) in enumerate(turns)]
        random.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    trie = build_trie(spark.createDataFrame(rows, SCHEMA), ids, block)
    digests = {r.key: r.ids_sha256 for r in id_list_digests(trie.ends).collect()}
    wanted = _plain_trie(conversations)
    found = trie.nodes.collect()
    assert len(found) == len(wanted)
    for n in found:
        *numbers, ends = wanted[n.conv_id, n.depth]
        assert [n.parent_conv_id, n.n_convs, n.n_children, n.n_leaves, n.saved_tokens] == numbers
        text = ",".join(map(str, ends))
        assert digests.get(n.key) == (hashlib.sha256(text.encode()).hexdigest() if ends else None)


@pytest.mark.parametrize("block", [1, 3, 4])
def test_equals_a_trie_built_turn_by_turn(spark, block):
    # Chat turns made up for the test; few different ones, so that many openings are shared.
    random.seed(block)
    say = [("user", "hello there"), ("assistant", "how can I help"), ("user", ""), ("", "one two  three\n")]
    conversations = {c: random.choices(say, [6, 2, 1, 1], k=random.randint(0, 9)) for c in range(150)}
    conversations |= {c: conversations[7] + [say[0]] for c in range(1000, 1040)}
    conversations |= {c: [say[1]] * 70 + [say[c % 4]] for c in range(2000, 2009)}
    _check(spark, conversations, block)


def test_odd_rows(spark):
    # Null turns come first, null texts are empty, repeated rows are repeated turns, rows without id are none.
    rows = [(1, None, "user", "a b", "x"), (1, 2, None, None, "x"), (1, 2, None, None, "x"),
            (2, 5, "user", "a b", "x"), (2, 6, "", "", "x"), (None, 1, "user", "lost", "x")]
    _check(spark, {1: [("user", "a b"), ("", ""), ("", "")], 2: [("user", "a b"), ("", "")], 3: []}, 2, rows)


def test_no_conversations_give_no_nodes(spark):
    trie = build_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.count() == 0 and trie.ends.count() == 0
    assert id_list_digests(trie.ends).count() == 0
