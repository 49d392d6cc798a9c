"""The prefix trie of all conversations: which share their first turns, and what reusing those would save.

Conversations are sorted by their turns and cut into ranges. Each range builds
a ternary search tree over its own numbering of turns and works out the nodes
that lie inside it. Nodes on its first and last conversation may go on in the
neighbouring ranges; these are passed on, as two rows a range, and merged in
the same way until none is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.tables import stored, text_or_empty

# Characters that stand for a turn in a path.
TURN_WIDTH = 32
# A range ends once it holds this many turns, and enough conversations for merging to come to an end.
TURNS_PER_RANGE = 200_000
LEAST_PER_RANGE = 8
# Rows of open nodes that one task merges.
MERGED_PER_TASK = 2_000
NONE = (1 << 63) - 1
RESULT = ("kind string, conv_id long, depth long, node string, parent string, parent_conv_id long, n_convs long, "
          "n_children long, n_leaves long, saved long, path string, open array<array<long>>")


def conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` in order, each as a digest of role and text and the text's length.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. A null turn number comes first, equal ones go by role and text, and repeated
    rows are turns of their own. A null role or text is an empty one. Turns
    without ``conv_id`` belong to no conversation. A conversation is one row, at about 50 bytes a turn.
    """
    role, text = text_or_empty("role"), text_or_empty("text")
    key = F.substring(F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256), 1, TURN_WIDTH)
    # Only texts with the same turn number need an order, and their first characters hardly ever leave it open.
    turn = F.struct("turn", role.alias("role"), F.substring(text, 1, 64).alias("start"), key.alias("key"),
                    F.char_length(text).alias("length"))
    return (turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.expr("transform(turns, t -> struct(t.key, t.length))").alias("turns")))


def _medians(size: int) -> Iterator[int]:
    """All places of a sorted list, the middle of each part before its halves, so that search trees stay balanced."""
    parts = [(0, size)]
    for start, stop in parts:
        if start < stop:
            middle = (start + stop) // 2
            yield middle
            parts += [(start, middle), (middle + 1, stop)]


class RangeTree:
    """A ternary search tree over the conversations of one range; node 0 is the root of the trie."""

    def __init__(self):
        self.turn, self.low, self.equal, self.high, self.parent = [-1], [0], [0], [0], [0]
        self.names, self.depth = ["root"], [0]
        # Per node: length of its last text, smallest member, members, children, leaves and savings so far.
        self.values = [[0, NONE, 0, 0, 0, 0]]

    def _new(self, turn: int, key: str, above: int) -> int:
        for links in (self.low, self.equal, self.high):
            links.append(0)
        self.turn.append(turn)
        self.parent.append(above)
        self.depth.append(self.depth[above] + 1)
        self.names.append(hashlib.blake2b((self.names[above] + key).encode(), digest_size=16).hexdigest())
        self.values.append([0, NONE, 0, 0, 0, 0])
        return len(self.turn) - 1

    def insert(self, keys: list[str], numbers: dict[str, int]) -> list[int]:
        """The nodes along a path from the root on; missing ones are made."""
        nodes = [0]
        for key in keys:
            turn, links, at = numbers[key], self.equal, nodes[-1]
            while links[at] and self.turn[links[at]] != turn:
                at, links = links[at], self.low if turn < self.turn[links[at]] else self.high
            if not links[at]:
                links[at] = self._new(turn, key, nodes[-1])
            nodes.append(links[at])
        return nodes

    def close(self, still_open: set[int]) -> list[int]:
        """Finish all nodes but those ``still_open``, each after its children, which were made after it."""
        closed = []
        for node in range(len(self.turn) - 1, -1, -1):
            if node in still_open:
                continue
            values = self.values[node]
            length, least, members, children, leaves, saved = values
            values[4] = leaves if children else 1
            values[5] = saved + (members - 1) * length if members else 0
            if node:
                above = self.values[self.parent[node]]
                above[1] = min(above[1], least)
                above[2] += members
                above[3] += 1
                above[4] += values[4]
                above[5] += values[5]
            closed.append(node)
        return closed


def _range_rows(rows: list[tuple], last: bool) -> Iterator[tuple]:
    """Finished nodes of one range, the ends of its conversations, and its open nodes unless it is the ``last``.

    A row is a conversation (id, path, lengths of its texts) or passed on by a range (no id, path, values along it).
    """
    split = [[path[i:i + TURN_WIDTH] for i in range(0, len(path), TURN_WIDTH)] for _, path, _ in rows]
    numbers = {key: number for number, key in enumerate(sorted({key for keys in split for key in keys}))}
    tree, paths = RangeTree(), {}
    for place in _medians(len(rows)):
        conv_id, _, content = rows[place]
        nodes = tree.insert(split[place], numbers)
        if place in (0, len(rows) - 1):
            paths[place] = nodes
        if conv_id is None:
            for node, (length, least, *counts) in zip(nodes, content):
                held = tree.values[node]
                held[:2] = max(held[0], length), min(held[1], least)
                held[2:] = map(int.__add__, held[2:], counts)
        else:
            for node, length in zip(nodes[1:], content):
                tree.values[node][0] = length
            end = tree.values[nodes[-1]]
            end[1:3] = min(end[1], conv_id), end[2] + 1
            yield "end", conv_id, None, tree.names[nodes[-1]], *[None] * 8
    still_open = set() if last else {node for nodes in paths.values() for node in nodes}
    for node in tree.close(still_open):
        _, least, *counts = tree.values[node]
        above = tree.parent[node]
        known = node and above not in still_open
        yield ("node", least, tree.depth[node], tree.names[node], tree.names[above] if node else None,
               tree.values[above][1] if known else None, *counts, None, None)
    for place, nodes in paths.items():
        if not last and not still_open.isdisjoint(nodes):
            values = [tree.values[node] if node in still_open else [tree.values[node][0], NONE, 0, 0, 0, 0] for node in nodes]
            still_open.difference_update(nodes)
            yield "open", *[None] * 9, "".join(split[place]), values


def _ranges(last: bool):
    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [part.split()[0] for part in RESULT.split(", ")]

        def results(rows: list[tuple]) -> pd.DataFrame:
            if last:
                rows.sort(key=lambda row: row[1])
            return pd.DataFrame(list(_range_rows(rows, last)), columns=columns, dtype=object)

        held, turns = [], 0
        for frame in batches:
            for conv_id, path, content in zip(frame.conv_id, frame.path, frame.content):
                merged = pd.isna(conv_id)
                held.append((None if merged else int(conv_id), path, [list(map(int, c)) if merged else int(c[0]) for c in content]))
                turns += len(content)
                if not last and turns >= TURNS_PER_RANGE and len(held) >= LEAST_PER_RANGE:
                    yield results(held)
                    held, turns = [], 0
        if held:
            yield results(held)
    return work


def prefix_trie(talks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All nodes of the trie, and the node at which each conversation ends.

    ``talks`` has ``conv_id`` and ``turns`` as ``conversations`` gives them; the
    list may be empty. Each different sequence of first turns is a node, down
    from the root, which has none. Nodes have ``conv_id`` (their smallest
    member), ``depth``, ``parent_conv_id`` (the parent's smallest member),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without children in the subtree), ``saved``
    (characters that members after the first need not read again, in the subtree)
    and ``node``, a digest of the path. Ends have ``conv_id`` and ``node``. No conversations give no nodes.
    """
    rows = talks.select("conv_id", F.array_join("turns.key", "").alias("path"),
                        F.expr("transform(turns, t -> array(CAST(t.length AS LONG)))").alias("content"))
    # By id within equal paths, so that a conversation held very often is cut into several ranges.
    ordered = rows.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    levels = [stored(ordered.mapInPandas(_ranges(last=False), RESULT), "trie_ranges")]
    while True:
        passed_on = levels[-1].where("kind = 'open'").select("conv_id", "path", F.col("open").alias("content"))
        count = passed_on.count()
        last = count <= MERGED_PER_TASK
        if last:
            merged = passed_on.coalesce(1)
        else:
            merged = passed_on.repartitionByRange(-(-count // MERGED_PER_TASK), "path").sortWithinPartitions("path")
        levels.append(stored(merged.mapInPandas(_ranges(last), RESULT), "trie_merges"))
        if last:
            break
    nodes, upper = levels[0], levels[1]
    for level in levels[2:]:
        upper = upper.unionByName(level)
    nodes = nodes.unionByName(upper).where("kind = 'node'")
    # The parent of a node at a range's edge was finished by a later merge.
    unknown = F.expr("parent IS NOT NULL AND parent_conv_id IS NULL")
    parents = upper.where("kind = 'node'").select(F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    found = nodes.where(unknown).join(parents, "parent", "left").withColumn("parent_conv_id", F.col("found"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "node"]
    return (nodes.where(~unknown).select(*columns).unionByName(found.select(*columns)),
            levels[0].where("kind = 'end'").select("conv_id", "node"))
