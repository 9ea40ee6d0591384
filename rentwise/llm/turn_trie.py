"""A trie of conversations: which beginnings they share, and what storing each beginning once saves.

Conversations are sorted by their turns and dealt out as ranges. Each range builds its own
tree; what two neighbouring ranges share, the turns on the border between them, is merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate, groupby

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwise.llm.tables import saved
from rentwise.operators.lookup import broadcast_if_small

#: Hexadecimal digits that stand for a turn.
DIGITS = 32
NODE = """path string, parent_path string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long,
    n_leaves long, saved_tokens long, ends_sha256 string, ends string, shard int, first string, last string, last_sizes array<long>"""
OUTPUT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


class TurnTree:
    """A ternary search tree: each node has a turn, smaller and larger turns beside it, and the turns that follow it.

    Node 0 is the root, before any turn.
    """

    def __init__(self):
        self.turn, self.low, self.high, self.next = [-1], [0], [0], [0]
        self.ends: list[list[int]] = [[]]

    def insert(self, turns: tuple[int, ...], members: list[int]) -> None:
        at = 0
        for turn in turns:
            links, here = self.next, at
            while links[here]:
                here = links[here]
                if turn == self.turn[here]:
                    break
                links = self.low if turn < self.turn[here] else self.high
            else:
                links[here] = len(self.turn)
                here = len(self.turn)
                self.turn.append(turn)
                for column in (self.low, self.high, self.next):
                    column.append(0)
                self.ends.append([])
            at = here
        self.ends[at] = members

    def walk(self) -> list[tuple[int, int, int]]:
        """Every node with the node of the turn before it and its depth; nodes come after those before them."""
        found, waiting = [(0, -1, 0)], [(self.next[0], 0, 1)]
        while waiting:
            node, before, depth = waiting.pop()
            if node:
                found.append((node, before, depth))
                waiting += [(self.low[node], before, depth), (self.high[node], before, depth), (self.next[node], node, depth + 1)]
        return found


def grow_tree(sequences: dict[tuple[int, ...], list[int]]) -> TurnTree:
    """The tree of all sequences; the middle one of each stretch comes first, so no branch gets long."""
    tree, ordered = TurnTree(), sorted(sequences)
    stretches = [(0, len(ordered))]
    while stretches:
        start, end = stretches.pop()
        if start < end:
            middle = (start + end) // 2
            tree.insert(ordered[middle], sequences[ordered[middle]])
            stretches += [(start, middle), (middle + 1, end)]
    return tree


def joined(members: list[int]) -> str:
    return ",".join(map(str, members))


def shard_nodes(rows: list[tuple[int, str, list[int]]], shard: int) -> list[tuple]:
    """The nodes of one range of conversations, each an id, its turns in hexadecimal and their sizes.

    Nodes on the way to the first or last conversation may go on in the next range: they carry their ``path`` and
    the ids that end there. The root also carries both conversations. All other nodes are complete.
    """
    sizes: dict[str, int] = {}
    for _, turns, chars in rows:
        sizes.update((turns[DIGITS * k : DIGITS * (k + 1)], n) for k, n in enumerate(chars))
    names = sorted(sizes)
    numbers = {name: k for k, name in enumerate(names)}
    sequences: dict[tuple[int, ...], list[int]] = {}
    for conv_id, turns, chars in rows:
        sequences.setdefault(tuple(numbers[turns[DIGITS * k : DIGITS * (k + 1)]] for k in range(len(chars))), []).append(conv_id)
    for members in sequences.values():
        members.sort()
    tree = grow_tree(sequences)
    nodes = tree.walk()

    count = len(tree.turn)
    members, leaves, children, savings = [0] * count, [0] * count, [0] * count, [0] * count
    smallest: list[int | None] = [None] * count
    for node, before, _ in reversed(nodes):
        ends = tree.ends[node]
        members[node] += len(ends)
        smallest[node] = min((m for m in (smallest[node], *ends[:1]) if m is not None), default=None)
        leaves[node] = leaves[node] or 1
        if node:
            savings[node] += (members[node] - 1) * sizes[names[tree.turn[node]]]
            members[before] += members[node]
            leaves[before] += leaves[node]
            children[before] += 1
            savings[before] += savings[node]
            smallest[before] = smallest[node] if smallest[before] is None else min(smallest[before], smallest[node])

    first, last = min(rows, key=lambda r: r[1]), max(rows, key=lambda r: r[1])
    edge = {*path_names(first[1]), *path_names(last[1])}
    paths: dict[int, str] = {0: ""}
    out = []
    for node, before, depth in nodes:
        path_before = paths.get(before)
        if path_before is not None and (path := path_name(path_before, names[tree.turn[node]])) in edge:
            paths[node] = path
        path, ends = paths.get(node), joined(tree.ends[node])
        out.append((
            path, path_before, smallest[node], depth, smallest[before] if node and path_before is None else None,
            members[node], children[node], leaves[node], savings[node],
            hashlib.sha256(ends.encode()).hexdigest() if path is None else None, ends if path is not None else None, shard,
            *((first[1], last[1], last[2]) if not node else (None, None, None)),
        ))
    return out


def path_name(before: str, turn: str) -> str:
    """A short name for the turns called ``before`` and one more."""
    return hashlib.sha256((before + turn).encode()).hexdigest()[:DIGITS]


def path_names(turns: str) -> list[str]:
    """The names of the beginnings of a conversation, from none of its turns (an empty name) to all of them."""
    return list(accumulate((turns[k : k + DIGITS] for k in range(0, len(turns), DIGITS)), path_name, initial=""))


def border_corrections(first: str, last: str, last_sizes: list[int]) -> Iterator[tuple[str, int, int, int]]:
    """What neighbouring ranges count twice, when one ends with ``last`` and the next begins with ``first``.

    Per shared node: its path, and what to add to its children, leaves and savings.
    """
    shared = 0
    while shared < len(last_sizes) and last[DIGITS * shared : DIGITS * (shared + 1)] == first[DIGITS * shared : DIGITS * (shared + 1)]:
        shared += 1
    goes_on, savings, names = shared == len(last_sizes), 0, path_names(last)
    for depth in range(shared, -1, -1):
        savings += last_sizes[depth - 1] if depth else 0
        yield names[depth], -int(depth < shared), -int(goes_on), savings


def hash_ends(rows: DataFrame) -> DataFrame:
    """Per ``path`` the SHA-256 of its ``ends``, which are read range by range and never held together."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (pair for batch in batches for pair in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
        for path, group in groupby(parts, key=lambda pair: pair[0]):
            found, separator = hashlib.sha256(), ""
            for _, ends in group:
                if ends:
                    found.update(f"{separator}{ends}".encode())
                    separator = ","
            yield pa.RecordBatch.from_pydict({"path": [path], "ends_sha256": [found.hexdigest()]})

    in_order = rows.select("path", "ends", "shard").repartition("path").sortWithinPartitions("path", "shard")
    return in_order.select("path", "ends").mapInArrow(digest, "path string, ends_sha256 string")


def conversation_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """The trie of all conversations, whose turns are an array of ``role`` and ``text``; one row per distinct beginning.

    Two conversations share a node of depth d if their first d turns have equal roles and texts; NULL in either counts as
    empty. A NULL or empty array is a conversation without turns, which ends at the root. Repeated rows are members of
    their own, and an empty table has no nodes. A node is named by the smallest id among its members and its depth.

    Returns ``conv_id``, ``depth``, ``parent_conv_id`` (NULL for the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (below it or
    itself), ``saved_tokens`` (code points that all but one member need not store again, in its whole subtree) and
    ``ends_sha256`` (of the ids of the members that end there, ascending, joined by commas). Only hashes of turns are shuffled;
    equal conversations may fall into several ranges, so a popular one doesn't fill a task.
    """
    filled = lambda c: F.coalesce(c, F.lit(""))
    turns = F.coalesce(F.col(turns_col), F.array().cast(conversations.schema[turns_col].dataType))
    name = lambda t: F.left(F.sha2(F.concat(F.length(filled(t["role"])), F.lit(":"), filled(t["role"]), filled(t["text"])), 256), F.lit(DIGITS))
    rows = conversations.select(
        F.col(id_col).cast("long").alias("conv_id"),
        F.array_join(F.transform(turns, name), "").alias("turns"),
        F.transform(turns, lambda t: F.length(filled(t["text"])).cast("long")).alias("sizes"),
    )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
        nodes = shard_nodes(rows, TaskContext.get().partitionId()) if rows else []
        for start in range(0, len(nodes), 10_000):
            cells = zip(*nodes[start : start + 10_000], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(cells, ARROW_NODE, strict=True)], schema=ARROW_NODE)

    nodes = saved(rows.repartitionByRange("turns", "conv_id").mapInArrow(build, NODE))

    in_order = Window.orderBy("shard")
    borders = nodes.where("depth = 0").select("first", F.lag("last").over(in_order).alias("last"), F.lag("last_sizes").over(in_order).alias("last_sizes"))

    def correct(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [c for row in frame.itertuples() for c in border_corrections(row.first, row.last, list(row.last_sizes))]
            yield pd.DataFrame(found, columns=["path", "n_children", "n_leaves", "saved_tokens"])

    twice = borders.where("last IS NOT NULL").mapInPandas(correct, "path string, n_children long, n_leaves long, saved_tokens long")
    open_nodes = nodes.where("path IS NOT NULL")
    merged = open_nodes.unionByName(twice, allowMissingColumns=True).groupBy("path").agg(
        F.max("parent_path").alias("parent_path"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    )
    merged = saved(merged.join(hash_ends(open_nodes), "path"))
    parents = broadcast_if_small(merged.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("open_parent")))
    found = nodes.where("path IS NULL").unionByName(merged, allowMissingColumns=True).join(parents, "parent_path", "left")
    return found.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "open_parent")).select(*OUTPUT)


ARROW_NODE = pa.schema([
    ("path", pa.string()), ("parent_path", pa.string()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()),
    ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
    ("ends", pa.string()), ("shard", pa.int32()), ("first", pa.string()), ("last", pa.string()), ("last_sizes", pa.list_(pa.int64())),
])
