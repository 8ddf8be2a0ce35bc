"""Prefix trie of conversations, built as a burst trie.

A node is a distinct beginning of conversations.  Suffixes of conversations lie in containers.  A
container with too many turns bursts: it becomes a head of the trie, with one container for each
next turn.  Turn ids are chained to prefix ids, so all levels burst in one aggregation.  The
remaining containers are small; shards of them are sorted and swept into nodes.

Figures of a subtree are sums over its nodes.  Each node is booked to its smallest conversation.
A conversation's running total, from its end up to a head, holds what is booked to it below that
head, and the totals of all conversations through the head add up to the head's subtree.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocast.llm.storage import stored
from velocast.operators.broadcast import bounded_broadcast

# Turns from which a container bursts, and about as many as twice that are swept together.
CONTAINER_TURNS = 1000
_NODE = (
    "node struct<a: long, b: long>, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_bytes long"
)


class Trie(NamedTuple):
    """``nodes``, one row each, and ``ends``: the ``node`` at which each ``conv_id`` ends."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    container_turns: int = CONTAINER_TURNS,
) -> Trie:
    """The trie of all conversations, whose turns are equal if role and text are.

    Nodes have ``node``, ``conv_id`` (the smallest through the node), ``depth``,
    ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_bytes``: the UTF-8 bytes of text that the subtree stores once instead of once for each
    conversation.  The root has depth 0, and without conversations there is no node.

    Turns are ordered by ``turn_col``, null first, ties by content; null roles and texts are
    empty.  Rows without a conversation are left out.  ``conversations`` lists all ids, also those
    without turns; by default they are taken from ``turns``.  Ids are integers.
    """
    rows = stored(_prefixes(turns, conversations, id_col, turn_col, role_col, text_col), "prefixes")
    ends = rows.where("remaining = 1").select("node", "conv_id")
    heads = (
        rows.groupBy("node")
        .agg(
            F.count("*").alias("n_convs"),
            F.min("conv_id").alias("smallest"),
            F.sum("remaining").alias("turns_below"),
            F.count(F.when(F.col("remaining") > 1, 1)).alias("longer"),
        )
        .where(F.col("turns_below") > container_turns)
        .drop("turns_below")
    )
    heads = stored(heads, "heads")
    own = Window.partitionBy("conv_id")
    marked = rows.join(bounded_broadcast(heads), "node", "left")
    container = F.min(F.when(F.col("smallest").isNull(), F.struct("depth", "node"))).over(own)
    marked = stored(marked.withColumn("container", container["node"]), "marked")

    suffixes = marked.where("smallest is null").select("container", "conv_id", "depth", "node", "bytes")
    n_shards = max(1, -(-suffixes.count() // (2 * container_turns)))
    swept = suffixes.groupBy(F.pmod(F.xxhash64("container"), F.lit(n_shards)).alias("shard")).applyInArrow(_sweep, _NODE)
    swept = stored(swept, "containers")

    # Containers hang below heads: their first nodes join the heads on the path of their conversation.
    tops = swept.where("parent_conv_id is null")
    booked = F.col("smallest") == F.col("conv_id")
    path = marked.where("smallest is not null").select(
        "node",
        "conv_id",
        "depth",
        "smallest",
        "n_convs",
        F.lit(None).cast("long").alias("n_children"),
        F.when(booked & (F.col("longer") == 0), 1).otherwise(0).cast("long").alias("n_leaves"),
        F.when(booked, (F.col("n_convs") - 1) * F.col("bytes")).otherwise(0).alias("saved_bytes"),
    )
    path = path.unionByName(tops.withColumn("smallest", F.col("conv_id")).drop("parent_conv_id"))
    down = own.orderBy("depth")
    below = own.orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    path = stored(
        path.select(
            "*",
            F.lag("smallest").over(down).alias("parent_conv_id"),
            (F.lead("smallest").over(down) == F.col("conv_id")).alias("next_booked"),
            F.sum("n_leaves").over(below).alias("leaves_below"),
            F.sum("saved_bytes").over(below).alias("saved_below"),
        ),
        "paths",
    )
    head_nodes = (
        path.where("n_children is null")
        .groupBy("node")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.min("depth").alias("depth"),
            F.min("parent_conv_id").alias("parent_conv_id"),
            F.count("*").alias("n_convs"),
            F.count(F.when(F.col("next_booked"), 1)).alias("n_children"),
            F.sum("leaves_below").alias("n_leaves"),
            F.sum("saved_below").alias("saved_bytes"),
        )
    )
    top_nodes = path.where("n_children is not null").select(*swept.columns)
    inner = swept.where("parent_conv_id is not null")
    return Trie(inner.unionByName(top_nodes).unionByName(head_nodes), ends)


def _prefixes(
    turns: DataFrame, conversations: DataFrame | None, id_col: str, turn_col: str, role_col: str, text_col: str
) -> DataFrame:
    """``(conv_id, depth, node, remaining, bytes)``: every beginning of every conversation.

    A node's id is the exclusive or of two hashes over its turns with their places.
    """
    conv_id = F.col(id_col).cast("long").alias("conv_id")
    content = [F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))]
    told = turns.select(
        conv_id,
        F.lit(1).alias("told"),
        F.col(turn_col).alias("turn"),
        F.xxhash64(*content).alias("a"),
        F.xxhash64(F.lit("second"), *content).alias("b"),
        F.octet_length(content[1]).cast("long").alias("bytes"),
    )
    # The empty beginning of every conversation.
    ids = (turns if conversations is None else conversations).select(conv_id).distinct()
    rows = told.unionByName(ids.withColumns({"told": F.lit(0), "bytes": F.lit(0).cast("long")}), allowMissingColumns=True)
    own = Window.partitionBy("conv_id")
    order = own.orderBy("told", F.asc_nulls_first("turn"), "a", "b")
    rows = rows.where("conv_id is not null").withColumn("depth", F.row_number().over(order).cast("long") - 1)
    so_far = own.orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def chained(*parts: str):
        return F.bit_xor(F.when(F.col("told") == 1, F.xxhash64(*parts)).otherwise(0)).over(so_far)

    return rows.select(
        "conv_id",
        "depth",
        F.struct(chained("depth", "a", "b").alias("a"), chained("b", "a", "depth").alias("b")).alias("node"),
        (F.count("*").over(own) - F.col("depth")).alias("remaining"),
        "bytes",
    )


def _sweep(table: pa.Table) -> pa.Table:
    """The nodes of a shard of containers.

    Conversations are sorted by their suffixes, which puts those with a common beginning side by
    side.  The stack holds the nodes from a container's first one down to the current one.
    """
    table = table.sort_by([("conv_id", "ascending"), ("depth", "ascending")])
    conv, depth, size = (table[c].to_numpy() for c in ("conv_id", "depth", "bytes"))
    ids = np.stack([table["node"].combine_chunks().field(f).to_numpy() for f in ("a", "b")], axis=1)
    first = np.flatnonzero(np.diff(conv, prepend=conv[0] - 1))
    last = np.append(first[1:], len(conv))
    raw, width = ids.tobytes(), ids.strides[0]
    suffixes = sorted((raw[a * width : b * width], int(conv[a]), int(a)) for a, b in zip(first, last))

    nodes: list[_Node] = []
    stack: list[_Node] = []
    before = b""
    for suffix, name, row in suffixes:
        shared = 0
        while shared < len(before) and before[shared : shared + width] == suffix[shared : shared + width]:
            shared += width
        _close(stack, shared // width, nodes)
        for at in range(row + shared // width, row + len(suffix) // width):
            stack.append(_Node(at, int(size[at])))
        stack[-1].add(name)
        before = suffix
    _close(stack, 0, nodes)

    rows = np.array([n.row for n in nodes])
    node = pa.StructArray.from_arrays([pa.array(ids[rows, i]) for i in (0, 1)], names=["a", "b"])
    figures = {
        "conv_id": [n.conv_id for n in nodes],
        "depth": depth[rows],
        "parent_conv_id": [n.parent.conv_id if n.parent else None for n in nodes],
        "n_convs": [n.n_convs for n in nodes],
        "n_children": [n.n_children for n in nodes],
        "n_leaves": [n.n_leaves for n in nodes],
        "saved_bytes": [n.saved_bytes for n in nodes],
    }
    return pa.table({"node": node} | {name: pa.array(values, pa.int64()) for name, values in figures.items()})


class _Node:
    """A node of a container while its conversations are counted."""

    def __init__(self, row: int, size: int) -> None:
        self.row, self.size = row, size
        self.parent: _Node | None = None
        self.conv_id: int | None = None
        self.n_convs = self.n_children = self.n_leaves = self.saved_bytes = 0

    def add(self, conv_id: int, n_convs: int = 1) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs


def _close(stack: list[_Node], depth: int, nodes: list[_Node]) -> None:
    """Finish the nodes below ``depth`` and add their figures to their parents."""
    while len(stack) > depth:
        node = stack.pop()
        node.n_leaves = node.n_leaves or 1
        node.saved_bytes += (node.n_convs - 1) * node.size
        nodes.append(node)
        if stack:
            node.parent = parent = stack[-1]
            parent.add(node.conv_id, node.n_convs)
            parent.n_children += 1
            parent.n_leaves += node.n_leaves
            parent.saved_bytes += node.saved_bytes
