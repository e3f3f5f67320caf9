"""The tree of shared beginnings of conversations, with totals per subtree.

A node stands for all conversations that begin with the same turns. Subtrees are
summed up by centroid decomposition: a component is cut at its centroid, the parts
below are summed up first, their total goes to every node on the path from the
centroid to the component's top, and the part above is cut in turn. Every cut
halves a component, so a long chain costs no more levels than a bushy tree.

A node's weight is the number of turns at or below it, counted in every
conversation. It is known before any subtree is summed up, as a turn knows how many
follow it. With N turns in all, nodes of the same connected part whose weights have
the same multiple of the square root of N form a component. Below the first
multiple these are whole subtrees, above it chains, and none has more than about the
square root of N nodes. There are few chains, so the tree of chains is again one
small component. So no task ever holds a large part of the tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.conversation_repair import SPACE
from txnrisk.llm.digests import EMPTY, digests_in_order
from txnrisk.llm.ranking import ranked, with_running
from txnrisk.session import materialize

WORD = f"[^{SPACE}]+"
#: Conversation ids that are joined into one text before they are hashed.
IDS_PER_PIECE_BITS = 12


def centroid_totals(parent: list[int], weight: list[int], value: np.ndarray) -> np.ndarray:
    """Sums of ``value`` over the subtree of every node, by centroid decomposition.

    ``parent`` has the position of each node's parent, or -1 at the top of a tree.
    ``weight`` is the weight of a node's whole subtree, above that of any child.
    """
    children: list[list[int]] = [[] for _ in parent]
    for node, above in enumerate(parent):
        if above >= 0:
            children[above].append(node)
    weight, total = list(weight), np.zeros_like(value)

    def solve(top: int) -> np.ndarray:
        """Fill in the totals of the component below ``top``; returns its sum."""
        whole = np.zeros_like(value[0])
        while True:
            path, centroid = [], top
            while heavy := [c for c in children[centroid] if 2 * weight[c] > weight[top]]:
                path.append(centroid)
                centroid = heavy[0]
            below = value[centroid] + sum(solve(c) for c in children[centroid])
            total[[*path, centroid]] += below
            whole = whole + below
            if centroid == top:
                return whole
            children[path[-1]].remove(centroid)
            for node in path:
                weight[node] -= weight[centroid]

    for node, above in enumerate(parent):
        if above < 0:
            solve(node)
    return total


def _whole_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows ordered by component as tables that hold whole components."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        tops = batch.column("top")
        start = tops.index(tops[-1]).as_py()
        if held and held[-1].column("top")[-1] != tops[0]:
            yield pa.Table.from_batches(held)
            held = []
        if start:
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def component_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``nodes`` with each of ``values`` summed over the node's subtree inside its component.

    Reads ``top`` (the component), ``node``, ``parent``, ``weight`` and ``values``
    (whole numbers), and returns ``node`` and ``values``. Spark deals components out
    over the tasks, and a task solves them one after another.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_components(batches):
            names = table["node"].to_pylist()
            place = {name: i for i, name in enumerate(names)}
            tops = table["top"].to_pylist()
            above = [place.get(p, -1) for p in table["parent"].to_pylist()]
            above = [p if p >= 0 and tops[p] == tops[i] else -1 for i, p in enumerate(above)]
            own = np.column_stack([table[v].to_numpy() for v in values])
            total = centroid_totals(above, table["weight"].to_pylist(), own)
            yield pa.RecordBatch.from_arrays([pa.array(names), *map(pa.array, total.T)], names=["node", *values])

    dealt = nodes.select("top", "node", "parent", "weight", *values).repartition("top").sortWithinPartitions("top")
    return dealt.mapInArrow(run, "node string, " + ", ".join(f"{v} long" for v in values))


def paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every conversation's way through the tree: ``conv_id``, ``node``, ``parent``, ``words``, ``below``.

    A node's name is its depth and a hash of all turns up to it: the exclusive or of
    128 bits per turn and place, which can be summed up block by block. ``below``
    counts the turns of the conversation from this one on, plus 1 for the root.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    small = turns.select("conv_id", "turn", role.alias("role"), F.md5(text).alias("digest"),
                         F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    placed = ranked(small, ["conv_id", F.asc_nulls_first("turn"), "role", "digest"])
    size = math.isqrt(placed.count()) + 1
    placed = with_running(placed, "conv_id", "rank", size, F.lit(1).cast("long"), "depth", F.sum, lambda a, b: a + b)
    for i in (1, 2):
        own = F.xxhash64(F.lit(i), "depth", "role", "digest")
        placed = with_running(placed, "conv_id", "rank", size, own, f"hash{i}", F.bit_xor, lambda a, b: a.bitwiseXOR(b))
        placed = placed.withColumn(f"before{i}", F.col(f"hash{i}").bitwiseXOR(own))

    def name(depth, *hashes):
        return F.concat(F.lpad(depth.cast("string"), 12, "0"), *[F.lpad(F.hex(h), 16, "0") for h in hashes])

    below = F.col("depth_all") - F.col("depth") + 1
    steps = placed.select("conv_id", name(F.col("depth"), F.col("hash1"), F.col("hash2")).alias("node"),
                          name(F.col("depth") - 1, F.col("before1"), F.col("before2")).alias("parent"), "words", below.alias("below"))
    zero = F.lit(0).cast("long")
    lengths = placed.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n"))
    roots = conversations.select("conv_id").distinct().join(lengths, "conv_id", "left").select(
        "conv_id", name(zero, zero, zero).alias("node"), F.lit(None).cast("string").alias("parent"), zero.alias("words"),
        (F.coalesce("n", zero) + 1).alias("below"))
    return steps.unionByName(roots)


def subtree_totals(nodes: DataFrame, ways: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and each of ``values`` summed over its subtree.

    ``nodes`` has ``node``, ``parent``, ``weight``, ``conv_id`` (one conversation
    through it) and ``values``; ``ways`` has ``conv_id`` and ``node``.
    """
    root = nodes.where("parent is null").select("weight").first()
    if root is None:
        return nodes.select("node", *values)
    unit = math.isqrt(root["weight"]) + 1
    level = F.expr(f"weight div {unit}").alias("level")
    # A component's top is the first node of its level on the way of any conversation through it.
    tops = ways.select("conv_id", "node").join(nodes.select("node", level), "node").groupBy("conv_id", "level").agg(F.min("node").alias("top"))
    nodes = materialize(nodes.withColumn("level", level).join(tops, ["conv_id", "level"]), "tree-components")
    sums = [F.sum(v).alias(v) for v in values]

    def hung_on(parts: DataFrame, chains: DataFrame) -> DataFrame:
        """The chains' nodes with the totals of the parts below them added to their own values."""
        extra = parts.groupBy("parent").agg(*sums).select(F.col("parent").alias("node"), *[F.col(v).alias(f"_{v}") for v in values])
        return chains.join(extra, "node", "left").withColumns({v: F.col(v) + F.coalesce(f"_{v}", F.lit(0)) for v in values}).drop(
            *[f"_{v}" for v in values])

    above = F.max(F.when(F.col("node") == F.col("top"), F.col("parent"))).alias("parent")
    small, chains = nodes.where("level = 0"), nodes.where("level > 0")
    chains = materialize(hung_on(small.groupBy("top").agg(above, *sums), chains), "tree-chains")
    links = chains.groupBy("top").agg(above, F.max("weight").alias("weight"), *sums)
    owner = chains.select(F.col("node").alias("parent"), F.col("top").alias("upper"))
    tree = links.join(owner, "parent", "left").select(
        F.lit("chains").alias("top"), F.col("top").alias("node"), F.col("upper").alias("parent"), "weight", *values)
    whole = component_totals(tree, values).join(links.select(F.col("top").alias("node"), "parent"), "node")
    return component_totals(small.unionByName(hung_on(whole, chains)), values)


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    Reads ``conv_id`` (a whole number), ``turn``, ``role`` and ``text`` of ``turns``
    and ``conv_id`` of ``conversations``, which also names those without a turn;
    other columns are ignored. Turns without a number come first, and turns of equal
    number are ordered by role and a hash of the text. A null role or text counts as
    empty. Without conversations the result is empty.

    ``conv_id`` is the smallest conversation with this beginning of ``depth`` turns,
    and ``parent_conv_id`` that of the beginning without the last turn. ``n_convs``
    counts the conversations, ``n_children`` the beginnings one turn longer,
    ``n_leaves`` the complete ones at or below. ``saved_tokens`` adds up, at and
    below, the words of the last turn that need no second reading when beginnings are
    read once. ``ends_sha256`` is the digest of the ids that end here, in order.
    """
    ways = materialize(paths(turns, conversations), "conversation-paths")
    nodes = ways.groupBy("node").agg(F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                                     F.max("words").alias("words"), F.sum("below").alias("weight"))
    nodes = materialize(nodes, "tree-nodes")
    children = nodes.where("parent is not null").groupBy("parent").agg(F.count(F.lit(1)).alias("n_children")).withColumnRenamed("parent", "node")
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    values = {"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}
    totals = subtree_totals(nodes.withColumns(values), ways, list(values))

    # Ids are joined into texts by many tasks; only the hash of these is one sequence.
    piece = F.shiftright("conv_id", IDS_PER_PIECE_BITS).alias("piece")
    ends = ways.where("below = 1").groupBy("node", piece).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = digests_in_order(ends.repartition("node").sortWithinPartitions("node", "piece"), "node", "ids", ",", "ends_sha256")

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(totals, "node").join(ends, "node", "left").join(parents, "parent", "left")
    return found.select("conv_id", F.substring("node", 1, 12).cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(EMPTY)).alias("ends_sha256"))
