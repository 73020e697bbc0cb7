"""Merkle manifest of a dataset: one digest that changes with any row, and a short proof for every row.

Rows are the leaves of one tree per group, and the groups' roots are the leaves of a last tree. Every run of WAYS
neighbouring nodes becomes their digest, level by level, until one is left.

Trees are cut into blocks: aligned subtrees of a fixed height, each built by one task from a bounded number of nodes. The
roots of blocks are the leaves of the next blocks, so a tree of any size takes few steps. A block is stored in van Emde
Boas order: its upper half first, then each subtree below it, all cut in half again in the same way. So the nodes on a
path lie close together at every scale.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.llm.columns import with_computed
from mercato.llm.ordering import numbered
from mercato.llm.scratch import Scratch

WAYS = 3
HEIGHT = 7  # of a full block; it has WAYS**HEIGHT leaves
OWN = "*"  # where in a step of a proof the node's own digest goes


# ------------------------------------------------------------------ digests

def digest(text: Column) -> Column:
    """SHA-256 as lower-case hexadecimal text."""
    return F.sha2(text, 256)


def record_digest(*columns: str | Column) -> Column:
    """Digest of a row's values: each is its length in bytes, a colon and the value as text, or ``-`` for null."""
    def told(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(F.concat(*map(told, columns)))


def siblings(proof: str) -> Column:
    """The digests in a proof, in order, without the places of the row's own."""
    return F.translate(F.array_join(proof, ""), OWN, "")


def fold(leaf: Column, proof: str) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: digest(F.replace(step, F.lit(OWN), node)))


# ------------------------------------------------------------------ blocks

@lru_cache(maxsize=16)
def layout(levels: int) -> list[np.ndarray]:
    """Addresses of the nodes of a full subtree, one array per level from its root down."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    upper, lower = layout(levels // 2), layout(levels - levels // 2)
    size, below = sum(map(len, upper)), sum(map(len, lower))
    starts = size + below * np.arange(WAYS ** len(upper))
    return upper + [np.add.outer(starts, places).ravel() for places in lower]


def height(size: int, highest: int) -> int:
    """Levels above the leaves of a block, in a tree that has ``size`` nodes on their level."""
    return next((h for h in range(highest) if WAYS**h >= size), highest)


def build(leaves: str, size: int, highest: int) -> bytes:
    """A block over these digests (hexadecimal, in a row), 32 bytes per address; nodes that don't exist are zeros."""
    level = [leaves[i : i + 64] for i in range(0, len(leaves), 64)]
    places = layout(height(size, highest) + 1)
    block = np.zeros((sum(map(len, places)), 32), np.uint8)
    for at in reversed(places):
        block[at[: len(level)]] = np.frombuffer(bytes.fromhex("".join(level)), np.uint8).reshape(-1, 32)
        level = [hashlib.sha256("".join(level[i : i + WAYS]).encode()).hexdigest() for i in range(0, len(level), WAYS)]
    return block.tobytes()


def steps(block: bytes, size: int, n: int, highest: int) -> list[list[str]]:
    """For each of the block's ``n`` leaves the way to its root: on every level, the run with OWN in place of the node."""
    nodes, places = block.hex(), layout(height(size, highest) + 1)
    found: list[list[str]] = [[]]
    for depth in range(1, len(places)):
        count = -(-n // WAYS ** (len(places) - 1 - depth))
        level = [nodes[64 * a : 64 * a + 64] for a in places[depth][:count].tolist()]
        runs = range(0, count, WAYS)
        found = [["".join([*level[run:i], OWN, *level[i + 1 : run + WAYS]]), *above]
                 for run, above in zip(runs, found) for i in range(run, min(run + WAYS, count))]
    return found


# ------------------------------------------------------------------ trees

def _root(block: str) -> Column:
    return F.lower(F.hex(F.substring(block, 1, 32)))


def climb(nodes: DataFrame, largest: int, scratch: Scratch, name: str, highest: int) -> list[DataFrame]:
    """Stored blocks of all trees, one table per step, lowest first: tree, size, position, held and block.

    ``nodes`` has tree, size (the tree's number of nodes), position (from 0 in the tree), node (digest) and row.
    """
    tables, span = [], WAYS**highest
    while True:
        held = F.array_sort(F.collect_list(F.struct("position", "node", "row")), lambda a, b: F.signum(a.position - b.position).cast("int"))
        blocks = (nodes.groupBy("tree", "size", F.expr(f"position div {span}").alias("_block")).agg(held.alias("held"))
                  .withColumn("leaves", F.array_join(F.transform("held", lambda x: x.node), ""))
                  .withColumnRenamed("_block", "position"))
        built = with_computed(blocks, "block", T.BinaryType(), lambda leaves, sizes: [build(*x, highest) for x in zip(leaves, sizes)], "leaves", "size")
        tables.append(scratch.keep(built.drop("leaves"), f"{name}{len(tables)}"))
        if largest <= span:
            return tables
        largest = -(-largest // span)
        nodes = tables[-1].where(F.col("size") > span).select(
            "tree", F.ceil(F.col("size") / span).alias("size"), "position", _root("block").alias("node"), F.lit(None).alias("row"))


def roots(tables: list[DataFrame], highest: int) -> DataFrame:
    """(tree, node): the root of every tree."""
    tops = [t.where(F.col("size") <= WAYS**highest).select("tree", _root("block").alias("node")) for t in tables]
    for more in tops[1:]:
        tops[0] = tops[0].union(more)
    return tops[0]


def descend(tables: list[DataFrame], tops: DataFrame, highest: int) -> DataFrame:
    """(row, proof, top) of all leaves. ``tops`` has each tree's root: tree, proof (of that root) and top (anything)."""
    entries, span = None, WAYS**highest
    for table in reversed(tables):
        found = table.where(F.col("size") <= span).join(tops, "tree")
        if entries is not None:
            found = found.unionByName(table.where(F.col("size") > span).join(entries.drop("row"), ["tree", "position"]))
        found = found.withColumn("n", F.size("held"))
        found = with_computed(found, "steps", T.ArrayType(T.ArrayType(T.StringType())),
                              lambda *values: [steps(*x, highest) for x in zip(*values)], "block", "size", "n")
        entries = found.select("tree", "proof", "top", F.explode(F.arrays_zip("held", "steps")).alias("own")).select(
            "tree", F.col("own.held.position").alias("position"), F.col("own.held.row").alias("row"),
            F.concat("own.steps", "proof").alias("proof"), "top")
    return entries.select("row", "proof", "top")


def prove(rows: DataFrame, group: str, order: str, leaf: str, highest: int = HEIGHT) -> DataFrame:
    """``rows`` with ``subroot`` (of its group), ``root`` (of all) and ``proof``, the way from its leaf to the root.

    ``leaf`` names the column with each row's digest (see :func:`record_digest`). Leaves of a group stand by ``order``,
    null first, and rows that are equal there by their digest; groups by their name's bytes, null first. Repeated rows
    are leaves of their own. An empty table gives no rows. Columns named subroot, root or proof are replaced. ``highest`` is
    the height of the blocks that tasks build; the result doesn't depend on it.
    """
    spark = rows.sparkSession
    with Scratch(spark) as scratch:
        own = rows.drop("subroot", "root", "proof")
        tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
        leaves = scratch.keep(own.select(F.struct(*own.columns).alias("row"), tree.alias("tree"), F.col(order).alias("at"),
                                         F.col(leaf).alias("node")), "leaves")
        placed = numbered(leaves, [F.col("tree"), F.col("at").asc_nulls_first(), F.col("node")], scratch, "places")
        sizes = scratch.keep(placed.groupBy("tree").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("size")), "sizes")
        largest, count = sizes.agg(F.coalesce(F.max("size"), F.lit(0)), F.count(F.lit(1))).first()
        nodes = placed.join(sizes, "tree").select("tree", "size", (F.col("number") - F.col("first")).alias("position"), "node", "row")
        tables = climb(nodes, largest, scratch, "group", highest)

        groups = numbered(roots(tables, highest), [F.col("tree")], scratch, "groups").select(
            F.lit("").alias("tree"), F.lit(count).cast("long").alias("size"), F.col("number").alias("position"), "node",
            F.struct("tree", "node").alias("row"))
        upper = climb(groups, count, scratch, "all", highest)
        top = roots(upper, highest).select("tree", F.array().cast("array<string>").alias("proof"), F.col("node").alias("top"))
        tops = scratch.keep(descend(upper, top, highest).select(
            F.col("row.tree").alias("tree"), "proof", F.struct(F.col("row.node").alias("subroot"), F.col("top").alias("root")).alias("top")), "tops")
        return descend(tables, tops, highest).select("row.*", "top.subroot", "top.root", "proof").checkpoint()
