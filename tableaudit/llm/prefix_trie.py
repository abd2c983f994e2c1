"""A trie of conversations: which openings they share, and what storing each opening once saves.

A conversation becomes a string of fixed-size turn codes, so texts are read once
and never shuffled.  The strings are sorted into ranges, a ternary search tree is
built for each, and only the few nodes that lie on the edge of a range are merged
afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.sources import materialize, read_table

#: Bytes of a turn's code: a digest of role and text, then the size of the text.
DIGEST, CODE = 16, 20

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: A node on the edge of a range also has names for itself and its parent, and the conversations that end there.
SHARD_NODE = f"{NODE}, node binary, parent binary, size long, ends string"


def turn_code(role: Column, text: Column) -> Column:
    """The code of a turn as hexadecimal digits; NULL counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.concat(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")), F.lpad(F.hex(F.octet_length(text)), 8, "0"))


def as_sequences(turns: DataFrame) -> DataFrame:
    """``(conv_id, turns)``: each conversation as its turn codes, ordered by turn, NULL first, then by code.

    Only codes are gathered, 20 bytes a turn however long its text.
    """
    coded = turns.select("conv_id", "turn", turn_code(F.col("role"), F.col("text")).alias("code"))
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("turn", "code"))), lambda t: t["code"])
    return coded.groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("turns"))


def rebuilt(sequences: DataFrame) -> DataFrame:
    """``sequences`` with each conversation's opening taken from the one that begins its block of five.

    The number of turns replaced, up to 8, comes from a checksum of the id.  Turns beyond
    those stay; a conversation whose block has no beginning loses its opening.
    """
    openings = sequences.where("conv_id % 5 = 0").select(F.col("conv_id").alias("_first"), F.substring("turns", 1, 8 * CODE).alias("_opening"))
    taken = f"int(crc32(cast(cast(conv_id as string) as binary)) % 9) * {CODE}"
    own = sequences.withColumns({"_first": F.expr("conv_id - conv_id % 5"), "_taken": F.expr(taken)})
    turns = F.expr("concat(coalesce(substring(_opening, 1, _taken), x''), substring(turns, _taken + 1))")
    return own.join(openings, "_first", "left").select("conv_id", turns.alias("turns"))


class SearchTree:
    """A ternary search tree over rows of dictionary numbers, rows inserted from the middle outwards.

    ``below`` leads to the tree of the next turn; ``less`` and ``more`` to other
    turns at the same place.  ``above`` is the node of the turn before.
    """

    def __init__(self, rows: list[list[int]]):
        self.turn, self.less, self.more, self.below, self.above, self.depth = [-1], [0], [0], [0], [-1], [0]
        self.ends = [0] * len(rows)
        spans = [(0, len(rows))]
        while spans:
            first, last = spans.pop()
            if first < last:
                middle = (first + last) // 2
                self.ends[middle] = self._insert(rows[middle])
                spans += [(middle + 1, last), (first, middle)]

    def _insert(self, row: list[int]) -> int:
        node = 0
        for turn in row:
            side, at = self.below, node
            while next_ := side[at]:
                at = next_
                if turn == self.turn[at]:
                    break
                side = self.less if turn < self.turn[at] else self.more
            else:
                side[at] = at = len(self.turn)
                for links in (self.less, self.more, self.below):
                    links.append(0)
                self.turn.append(turn)
                self.above.append(node)
                self.depth.append(self.depth[node] + 1)
            node = at
        return node


def range_nodes(turns: list[bytes], ids: np.ndarray) -> pd.DataFrame:
    """The nodes of one range of conversations, sorted by turns, then id.

    Nodes that begin the first or the last conversation may go on in another
    range.  They come with names, and with what the finished nodes below them
    add up to.
    """
    starts = [i for i in range(len(turns)) if not i or turns[i] != turns[i - 1]]
    distinct = [turns[i] for i in starts]
    stops = [*starts[1:], len(turns)]
    codes, numbers = np.unique(np.frombuffer(b"".join(distinct), f"S{CODE}"), return_inverse=True)
    # A size that ends in zero bytes loses them in a numpy string; the dictionary keeps them.
    codes = [code.ljust(CODE, b"\0") for code in codes.tolist()]
    cuts = np.cumsum([len(t) // CODE for t in distinct])[:-1]
    tree = SearchTree([row.tolist() for row in np.split(numbers, cuts)])
    count = len(tree.turn)

    members, least, edge = [0] * count, [2**63 - 1] * count, [False] * count
    ends: list[str | None] = [None] * count
    for node, start, stop in zip(tree.ends, starts, stops):
        members[node], least[node] = stop - start, int(ids[start])
        ends[node] = ",".join(map(str, ids[start:stop].tolist()))
    for node in (tree.ends[0], tree.ends[-1]):
        while node >= 0 and not edge[node]:
            edge[node], node = True, tree.above[node]

    # Nodes were made after the one above them, so going backwards finishes each before it counts.
    children, leaves, saved = [0] * count, [0] * count, [0] * count
    sizes = [int.from_bytes(codes[turn][DIGEST:]) if turn >= 0 else 0 for turn in tree.turn]
    for node in range(count - 1, 0, -1):
        up = tree.above[node]
        members[up] += members[node]
        least[up] = min(least[up], least[node])
        if not edge[node]:
            children[up] += 1
            leaves[up] += leaves[node] + (not children[node])
            saved[up] += saved[node] + (members[node] - 1) * sizes[node]

    names: dict[int, bytes] = {-1: b""}
    for node in range(count):
        if edge[node]:
            names[node] = hashlib.md5(names[tree.above[node]] + (codes[tree.turn[node]] if node else b"")).digest()
    inner = [node for node in range(count) if not edge[node]]
    for node in inner:
        leaves[node] += not children[node]
        saved[node] += (members[node] - 1) * sizes[node]
    empty = hashlib.sha256(b"").hexdigest()
    order = [*inner, *(node for node in range(count) if edge[node])]
    return pd.DataFrame(
        {
            "conv_id": [least[n] for n in order],
            "depth": [tree.depth[n] for n in order],
            "parent_conv_id": pd.array([None if edge[n] or edge[tree.above[n]] else least[tree.above[n]] for n in order], "Int64"),
            "n_convs": [members[n] for n in order],
            "n_children": [children[n] for n in order],
            "n_leaves": [leaves[n] for n in order],
            "saved_tokens": [saved[n] for n in order],
            "ends_sha256": [None if edge[n] else hashlib.sha256(ends[n].encode()).hexdigest() if ends[n] else empty for n in order],
            "node": [names.get(n) for n in order],
            "parent": [names.get(tree.above[n]) if n else None for n in order],
            "size": [sizes[n] for n in order],
            "ends": [ends[n] if edge[n] else None for n in order],
        }
    )


def merged_edges(edges: pd.DataFrame) -> pd.DataFrame:
    """Nodes of many ranges, summed by name, with their subtrees completed from the deepest up."""
    edges = edges.drop(columns="all").sort_values("depth", ascending=False)
    rows = {bytes(row.node): row._asdict() for row in edges.itertuples(index=False)}
    for row in rows.values():
        row["n_leaves"] += not row["n_children"]
        row["saved_tokens"] += (row["n_convs"] - 1) * row["size"]
        if (up := rows.get(row["parent"] and bytes(row["parent"]))) is not None:
            row["parent_conv_id"] = up["conv_id"]
            for total in ("n_leaves", "saved_tokens"):
                up[total] += row[total]
            up["n_children"] += 1
    return pd.DataFrame(list(rows.values())).drop(columns=["parent", "size"]).astype({"parent_conv_id": "Int64"})


def _end_digests(edges: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: the digest of each edge node's list of ended conversations, piece by piece in order."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = total = None
        for batch in batches:
            for name, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
                if name != node:
                    if node is not None:
                        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [total.hexdigest()]})
                    node, total = name, hashlib.sha256()
                else:
                    total.update(b",")
                total.update(ends.encode())
        if node is not None:
            yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [total.hexdigest()]})

    pieces = edges.where("ends is not null").select("node", F.expr("cast(substring_index(ends, ',', 1) as long)").alias("from"), "ends")
    return pieces.repartition("node").sortWithinPartitions("node", "from").mapInArrow(digest, "node binary, ends_sha256 string")


def shared_openings(sequences: DataFrame) -> DataFrame:
    """Every distinct opening of ``sequences(conv_id, turns)`` as a node of a trie, from the empty one (depth 0) on.

    A node is named by its smallest conversation and its depth.  It has that
    conversation of its parent, the numbers of conversations that begin with
    it, of openings one turn longer, and of those in its subtree that nothing
    follows, the bytes that its subtree saves when every opening is stored
    once, and a digest of the conversations that end there.

    Conversations without turns count in the empty opening.  Any number may
    be alike: they spread over several ranges.  A range and one conversation's
    codes must fit a task.  No conversations give no rows.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not sum(batch.num_rows for batch in held):
            return
        turns = [t for batch in held for t in batch.column("turns").to_pylist()]
        nodes = range_nodes(turns, np.concatenate([batch.column("conv_id").to_numpy() for batch in held]))
        fields = [pa.field(name, pa.int64()) for name in nodes.columns]
        binary = {"node": pa.binary(), "parent": pa.binary(), "ends": pa.string(), "ends_sha256": pa.string()}
        schema = pa.schema([pa.field(f.name, binary.get(f.name, pa.int64())) for f in fields])
        yield from pa.Table.from_pandas(nodes, schema, preserve_index=False).to_batches(max_chunksize=10_000)

    stored = materialize(sequences.select("conv_id", "turns"), "conversations")
    ranges = stored.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    nodes = materialize(ranges.mapInArrow(build, SHARD_NODE), "range-nodes")

    edges = nodes.where("node is not null")
    totals = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    summed = edges.groupBy("node", "parent", "depth", "size").agg(F.min("conv_id").alias("conv_id"), *totals)
    # At most two conversations' openings for each range, so one task can complete them.
    kinds = "node binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, parent_conv_id long"
    complete = summed.withColumn("all", F.lit(0)).groupBy("all").applyInPandas(merged_edges, kinds)
    complete = materialize(complete.join(_end_digests(edges), "node", "left"), "edge-nodes")

    columns = [c.split()[0] for c in NODE.split(", ")]
    inner = nodes.where("node is null")
    below = inner.where("parent is not null").drop("parent_conv_id")
    below = below.join(complete.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    ended = F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))
    return inner.where("parent is null").select(columns).union(below.select(columns)).union(complete.withColumn("ends_sha256", ended).select(columns))


def conversation_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared openings of all conversations, each begun like the first of its block of five."""
    return shared_openings(rebuilt(as_sequences(read_table(spark, data_dir, "conversations"))))
