"""Merkle trees and proofs against a plain version that hashes one list after the other."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from recordweave.llm.manifest import folded_root, record_digest, with_proofs
from tests.llm.odd_texts import odd_texts, table


def hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The root, and each leaf's siblings on all levels as one text."""
    proofs, owners = [""] * len(leaves), [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(at, min(at + 16, len(leaves))) for at in range(0, len(leaves), 16)]
        for run in runs:
            for node in run:
                for leaf in owners[node]:
                    proofs[leaf] += "".join(leaves[other] for other in run if other != node)
        owners = [sum((owners[node] for node in run), []) for run in runs]
        leaves = [hashed("".join(leaves[node] for node in run)) for run in runs]
    return leaves[0], proofs


def plain_manifest(rows: list[tuple]) -> dict[str, list]:
    """``(subroot, root, proof)`` by leaf, from rows of id, group and leaf."""
    groups = sorted({group for _, group, _ in rows}, key=lambda group: (group is not None, (group or "").encode()))
    trees = {}
    for group in groups:
        own = sorted((name is not None, name or 0, leaf) for name, other, leaf in rows if other == group)
        trees[group] = ([leaf for _, _, leaf in own], *plain_tree([leaf for _, _, leaf in own]))
    root, above = plain_tree([trees[group][1] for group in groups])
    found: dict[str, list] = {}
    for group, upper in zip(groups, above):
        leaves, subroot, proofs = trees[group]
        for leaf, proof in zip(leaves, proofs):
            found.setdefault(leaf, []).append((subroot, root, proof + upper))
    return {leaf: sorted(proofs) for leaf, proofs in found.items()}


@pytest.mark.parametrize("levels", [1, 3])
def test_proofs_equal_a_plain_tree(spark, levels):
    group = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 41 == 1, F.concat(F.lit("g"), F.col("id"))).when(
        F.col("id") % 5 > 0, "é"
    )
    rows = spark.range(1297).select(
        F.when(F.col("id") % 50 > 0, F.col("id")).alias("doc_id"), group.alias("source"),
        F.sha2(F.col("id").cast("string"), 256).alias("leaf"), F.lit(1).alias("Root"),
    )
    rows = rows.unionByName(rows.where("doc_id in (3, 7)")).repartition(5)
    proven = with_proofs(rows, "doc_id", "source", "leaf", levels).withColumn("folded", folded_root("leaf")).collect()
    found: dict[str, list] = {}
    for row in proven:
        assert row.folded == row.root
        found.setdefault(row.leaf, []).append((row.subroot, row.root, row.proof))
    want = plain_manifest([(row.doc_id, row.source, row.leaf) for row in rows.collect()])
    assert {leaf: sorted(proofs) for leaf, proofs in found.items()} == want


def test_single_records_and_empty_tables(spark):
    one = spark.createDataFrame([(None, None, hashed("x"))], "doc_id bigint, source string, leaf string")
    (row,) = with_proofs(one, "doc_id", "source", "leaf").collect()
    assert (row.subroot, row.root, row.proof, row.steps) == (row.leaf, row.leaf, "", [])
    assert with_proofs(one.limit(0), "doc_id", "source", "leaf").collect() == []


def test_changed_records_are_noticed(spark):
    docs = table(spark, odd_texts(3))
    digests = {name: record_digest(F.col("doc_id"), F.col(name)) for name in ("text", "changed")}
    changed = docs.withColumn("changed", F.when(F.col("doc_id") == 9, "other").otherwise(F.col("text")))
    rows = with_proofs(changed.select("doc_id", "source", *[d.alias(n) for n, d in digests.items()]), "doc_id", "source", "text")
    assert [row.doc_id for row in rows.where(folded_root("changed") != F.col("root")).collect()] == [9]


def test_record_digests_count_bytes_and_know_null(spark):
    rows = spark.createDataFrame([(1, "aé"), (None, None), (12, "")], "a int, b string").select(
        record_digest(F.col("a"), F.col("b"))
    )
    assert [row[0] for row in rows.collect()] == [hashed("1:13:aé"), hashed("--"), hashed("2:120:")]
