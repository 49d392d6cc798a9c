"""The trie against plain prefix counting."""

import random
from collections import defaultdict

import pytest

from tickforge.llm import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, note string"


def _expected(rows):
    """Nodes by brute force: (smallest member, depth) to parent, members, children, leaves and savings."""
    talks = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            talks[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv_id, turns in talks.items():
        path = tuple(t[2:] for t in sorted(turns))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    children, found = defaultdict(list), {}
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[c] for c in below) or 1
        saved[path] = sum(saved[c] for c in below) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        found[min(members[path]), len(path)] = (min(members[path[:-1]]) if path else None, len(members[path]), len(below),
                                                leaves[path], saved[path])
    return found


def _found(spark, rows):
    nodes, ends = conversation_trie.prefix_trie(conversation_trie.conversations(spark.createDataFrame(rows, TURNS)))
    nodes = nodes.collect()
    at = {n.node: (n.conv_id, n.depth) for n in nodes}
    assert len(at) == len(nodes)
    return ({(n.conv_id, n.depth): (n.parent_conv_id, n.n_convs, n.n_children, n.n_leaves, n.saved) for n in nodes},
            {e.conv_id: at[e.node] for e in ends.collect()})


# Made-up turns: few different ones, so that beginnings are shared.
def _talks(count, seed):
    draw = random.Random(seed)
    rows = []
    for conv_id in range(count):
        if conv_id % 3 == 0:
            rows += [(conv_id, i, "user", f"common {i}", "") for i in range(3)]
        else:
            rows += [(conv_id, draw.choice([None, i, i, i, 1]), draw.choice(["user", None]), draw.choice(["é", "", None, "yes", "no" * 40]), "")
                     for i in range(draw.randrange(1, 7))]
    draw.shuffle(rows)
    return rows + rows[:5] + [(None, 1, "user", "belongs to none", "")]


@pytest.mark.parametrize("turns_per_range, merged_per_task", [(200_000, 2_000), (20, 2_000), (20, 20)])
def test_nodes_match_prefix_counting(spark, monkeypatch, turns_per_range, merged_per_task):
    monkeypatch.setattr(conversation_trie, "MERGED_PER_TASK", merged_per_task)
    before = conversation_trie._ranges

    def smaller(last):
        """The same work with small ranges; workers take the size along with the function."""
        work = before(last)

        def run(batches):
            conversation_trie.TURNS_PER_RANGE = turns_per_range
            yield from work(batches)
        return run
    monkeypatch.setattr(conversation_trie, "_ranges", smaller)
    rows = _talks(400, turns_per_range)
    nodes, ends = _found(spark, rows)
    assert nodes == _expected(rows)
    assert ends.keys() == {r[0] for r in rows if r[0] is not None}


def test_a_long_conversation_and_one_without_turns(spark):
    rows = [(7, i, "user", "again", "") for i in range(5_000)] + [(3, i, "user", "again", "") for i in range(4_000)]
    nodes, ends = _found(spark, rows)
    assert nodes == _expected(rows)
    assert ends == {7: (7, 5_000), 3: (3, 4_000)}
    talks = spark.createDataFrame([(5, []), (2, [])], "conv_id long, turns array<struct<key string, length int>>")
    found, ends = conversation_trie.prefix_trie(talks)
    assert [tuple(n)[:7] for n in found.collect()] == [(2, 0, None, 2, 0, 1, 0)] and ends.count() == 2


def test_no_conversations_give_no_nodes(spark):
    assert _found(spark, [(None, 0, "user", "x", "")]) == ({}, {})
