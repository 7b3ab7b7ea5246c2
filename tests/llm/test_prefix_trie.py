"""The conversation trie against one built from Python dictionaries."""

import hashlib
import random

import numpy as np

from libvault.llm.prefix_trie import SlotTable, conversation_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string"


def brute_force(conversations):
    """Nodes of {conv_id: [(role, text), ...]} as rows in the operator's column order."""
    nodes = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(conv)
    out = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        ends = sorted(c for c in members if len(conversations[c]) == len(path))
        out.append((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members),
                    sum(len(p) == len(path) + 1 for p in below),
                    sum(not any(q[:-1] == p for q in nodes if q) for p in below),
                    sum((len(nodes[p]) - 1) * len(p[-1][1].split()) for p in below if p),
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=str)


def rows_of(df):
    return sorted((tuple(r) for r in df.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                                               "n_leaves", "saved_tokens", "ends_sha256").collect()), key=str)


def test_equals_brute_force_however_conversations_are_cut(spark):
    # Chat turns made up for this test.
    rng = random.Random(4)
    said = ["hello there", "yes", "", "a longer answer with words", "no\tno  no"]
    talks = {c: [("user" if d % 2 else "", rng.choice(said[:2 + d % 3])) for d in range(rng.choice([1, 2, 5, 9]))]
             for c in range(-5, 60)}
    talks |= {c: talks[3] for c in range(100, 140)}
    rows = [(c, d if d else None, role or None, text or None, "x")
            for c, turns in talks.items() for d, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA)
    talks[999] = []
    silent = spark.createDataFrame([(999,), (3,), (None,)], "conv_id bigint")
    want = brute_force(talks)
    assert rows_of(conversation_trie(table, silent)) == want
    # Short stretches and many shards must change nothing.
    assert rows_of(conversation_trie(table, silent, chunk_turns=2, shard_rows=20)) == want


def test_empty_table_and_turnless_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(empty).count() == 0
    alone = conversation_trie(empty, spark.createDataFrame([(7,), (8,)], "conv_id bigint"))
    assert rows_of(alone) == brute_force({7: [], 8: []})


def test_repeated_and_tied_turns_are_turns_of_their_own(spark):
    rows = [(1, 0, "user", "b", ""), (1, 0, "user", "a", ""), (1, 0, "user", "a", ""), (None, 0, "user", "a", "")]
    got = rows_of(conversation_trie(spark.createDataFrame(rows, SCHEMA)))
    assert got == brute_force({1: [("user", "a"), ("user", "a"), ("user", "b")]})


def test_slots_are_minimal_and_verified():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    keys[:2500, 0] = 7
    table = SlotTable(keys)
    assert sorted(table.find(keys)) == list(range(5000))
    assert (table.find(keys + np.uint64(1)) == -1).all()
    assert (SlotTable(keys[:0]).find(keys) == -1).all()
