"""A Merkle tree over the records of a dataset, and a proof for each record.

Each group of records (say, one source) has a tree of its own over its leaves in order
of id; the roots of all groups are the leaves of a last tree. Every node is the hash of
up to `FAN_OUT` neighbours below it.

The trees are worked through by time-forward processing. Nodes are labelled by level and
place, so that children come before parents, and a priority queue ordered by label hands
each digest to the parent that waits for it. What outgrows a task is left to Spark's sorted
shuffles: nodes are dealt into blocks of a few levels, whose tops make up the next, much
smaller floor. A second sweep goes back down and hands every node the digests beside
its path to the root.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordweave.llm.blocks import schema_with, with_columns

#: Neighbours hashed into one parent.
FAN_OUT = 16
#: Characters of a digest.
_DIGEST = 64
#: The way up: a node's place among its neighbours, and how many others there are, per level.
STEPS = "array<struct<slot:int,others:int>>"
_STEPS = pa.list_(pa.struct([("slot", pa.int32()), ("others", pa.int32())]))
_NODE = ["_tree", "_index", "_size", "_digest"]


def record_digest(*columns: Column) -> Column:
    """SHA-256 of a record's values, each with its length, so that no two records read alike.

    A value counts as its number of UTF-8 bytes, ``:`` and its text; a NULL as ``-``.
    """
    texts = [column.cast("string") for column in columns]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def folded_root(digest: str, proof: str = "proof", steps: str = "steps") -> Column:
    """The root to which a record's digest and its proof lead."""

    def climb(reached: Column, step: Column) -> Column:
        left, right = step["slot"] * _DIGEST, (step["others"] - step["slot"]) * _DIGEST
        at, rest = reached["at"], F.col(proof)
        run = F.concat(rest.substr(at, left), reached["digest"], rest.substr(at + left, right))
        return F.struct(F.sha2(run, 256).alias("digest"), (at + left + right).alias("at"))

    start = F.struct(F.col(digest).alias("digest"), F.lit(1).alias("at"))
    return F.aggregate(steps, start, climb)["digest"]


def with_proofs(records: DataFrame, id_col: str, group_col: str, leaf_col: str, block_levels: int = 3) -> DataFrame:
    """``records`` with ``subroot`` (of the group), ``root``, ``proof`` and ``steps``.

    A proof holds the digests beside the path from leaf to root, from below and from left
    to right; `folded_root` reads it. Leaves are ordered by id, a NULL id first; rows that
    repeat an id are ordered by their leaf. Groups are ordered by name, a NULL group first.
    A node without neighbours at the end of a level is hashed alone; a tree of
    one node is that node. Input columns named like an added column are replaced. Each row is
    shuffled a few times, so ``records`` should hold digests, not texts. A task works
    through ``block_levels`` levels of a tree at once, 4096 leaves for three.
    """
    # a name for each group that keeps the order and is never NULL
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    named = records.drop("subroot", "root", "proof", "steps").withColumns({"_tree": tree, "_digest": F.col(leaf_col)})
    leaves = _numbered(named.checkpoint(), [id_col, leaf_col])
    return _proven(leaves, lambda tops: _joined_trees(tops, block_levels), block_levels).drop(*_NODE)


def _joined_trees(tops: DataFrame, levels: int) -> DataFrame:
    """The roots of all trees with their proofs in the tree above them."""
    named = tops.select(F.lit("").alias("_tree"), F.col("_tree").alias("_name"), "_digest")
    proven = _proven(_numbered(named, ["_name"]), _finished, levels)
    return proven.select(
        F.col("_name").alias("_tree"), F.lit(0).cast("bigint").alias("_index"), F.col("_digest").alias("subroot"),
        "root", "proof", "steps",
    )


def _finished(top: DataFrame) -> DataFrame:
    """A root, which needs no proof."""
    nothing = {"subroot": F.col("_digest"), "root": F.col("_digest"), "proof": F.lit(""), "steps": F.array().cast(STEPS)}
    return top.withColumns(nothing)


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Stored ``nodes`` with their ``_index`` in their ``_tree``, from 0, and its ``_size``.

    Nodes are sorted into ranges, so that a large tree is numbered by many tasks.
    """
    ranged = nodes.repartitionByRange("_tree", *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("_tree", "_range").agg(F.count("*").alias("_n"))
    tree = Window.partitionBy("_tree")
    before = F.sum("_n").over(tree.orderBy("_range")) - F.col("_n")
    places = counts.select("_tree", "_range", before.alias("_before"), F.sum("_n").over(tree).alias("_size"))
    place = F.row_number().over(Window.partitionBy("_tree", "_range").orderBy(*order)) - 1
    numbered = ranged.withColumn("_place", place).join(places, ["_tree", "_range"])
    return numbered.withColumn("_index", F.col("_before") + F.col("_place")).drop("_range", "_place", "_before").checkpoint()


def _proven(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame], levels: int) -> DataFrame:
    """``nodes`` with their proofs; ``finish`` proves the roots of their trees."""
    tops = _raised(nodes.select(*_NODE), levels).checkpoint()
    tallest = tops.agg(F.max("_size")).first()[0] or 0
    return _lowered(nodes, _proven(tops, finish, levels) if tallest > 1 else finish(tops), levels)


def _climbed(digests: list[str], size: int, height: int) -> list[list[str]]:
    """The digests of a block on each level, from its nodes to its top.

    A tree of ``size`` nodes that fits into one block ends at its root; the blocks of a
    larger one all end ``height`` levels above.
    """
    widths = [len(digests)]
    while widths[-1] > 1 if size <= FAN_OUT**height else len(widths) <= height:
        widths.append(-(-widths[-1] // FAN_OUT))
    levels: list[list[str]] = [[] for _ in widths]
    queue = [(0, place, digest) for place, digest in enumerate(digests)]
    run: list[str] = []
    while queue:
        level, place, digest = heapq.heappop(queue)
        levels[level].append(digest)
        if level + 1 == len(widths):
            break
        run.append(digest)
        if len(run) == FAN_OUT or place + 1 == widths[level]:
            parent = hashlib.sha256("".join(run).encode()).hexdigest()
            heapq.heappush(queue, (level + 1, place // FAN_OUT, parent))
            run = []
    return levels


def _raised(nodes: DataFrame, height: int) -> DataFrame:
    """The tops of all blocks: the nodes of the next floor."""
    block = FAN_OUT**height

    def climb(key: tuple, rows: pa.Table) -> pa.Table:
        size = rows.column("_size")[0].as_py()
        top = _climbed(rows.sort_by("_index").column("_digest").to_pylist(), size, height)[-1]
        tree, place = (value.as_py() for value in key)
        return pa.table({"_tree": [tree], "_index": [place], "_size": [-(-size // block)], "_digest": top})

    return nodes.groupBy("_tree", F.expr(f"_index div {block}")).applyInArrow(climb, "_tree string, _index bigint, _size bigint, _digest string")


def _lowered(nodes: DataFrame, tops: DataFrame, height: int) -> DataFrame:
    """``nodes`` with their proofs, from those of their blocks' tops."""

    def descend(_key: tuple, rows: pa.Table, top: pa.Table) -> pa.Table:
        rows = rows.sort_by("_index")
        levels = _climbed(rows.column("_digest").to_pylist(), rows.column("_size")[0].as_py(), height)
        above = top.select(["subroot", "root", "proof", "steps"]).to_pylist()[0]
        proofs, steps = [above["proof"]], [above["steps"]]
        for level in reversed(levels[:-1]):
            lower_proofs, lower_steps = [], []
            for first in range(0, len(level), FAN_OUT):
                run, parent = level[first : first + FAN_OUT], first // FAN_OUT
                for slot in range(len(run)):
                    lower_proofs.append("".join(run[:slot] + run[slot + 1 :]) + proofs[parent])
                    lower_steps.append([{"slot": slot, "others": len(run) - 1}, *steps[parent]])
            proofs, steps = lower_proofs, lower_steps
        return with_columns(
            rows,
            [],
            subroot=pa.array([above["subroot"]] * len(proofs), pa.string()),
            root=pa.array([above["root"]] * len(proofs), pa.string()),
            proof=pa.array(proofs, pa.string()),
            steps=pa.array(steps, _STEPS),
        )

    added = {"subroot": "string", "root": "string", "proof": "string", "steps": STEPS}
    above = tops.select("_tree", "_index", *added)
    grouped = nodes.groupBy("_tree", F.expr(f"_index div {FAN_OUT**height}"))
    return grouped.cogroup(above.groupBy("_tree", "_index")).applyInArrow(descend, schema_with(nodes, [], **added))
