"""Stable assignment of records to weighted shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts of each shard that are numbered on their own; a part holds about one row in 4096 of it.
PARTS = 4096


def shard_of(key: str, weights: Mapping[int, float]) -> Column:
    """The shard that draws the highest score for a record key.

    Each shard draws ``-weight / ln(u)`` with ``u`` from a hash of key and shard.
    Scores do not depend on the other shards, so a shard that is added takes records
    only into itself, one that is removed gives up only its own, and shares follow the
    weights. Keys compare as text; all NULL keys go to one shard.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("at least one shard, and positive weights, are needed")
    draws = []
    for shard, weight in weights.items():
        bits = F.shiftrightunsigned(F.xxhash64(F.col(key).cast("string"), F.lit(shard)), 11)
        score = F.lit(-float(weight)) / F.ln((bits + 0.5) / F.lit(2.0**53))
        draws.append(F.struct(score.alias("score"), F.lit(shard).alias("shard")))
    return F.array_max(F.array(*draws))["shard"]


def with_slots(rows: DataFrame, shard_col: str, order: list[str], slot_col: str = "slot") -> DataFrame:
    """``rows`` with a gapless number from 0 inside each shard.

    Rows are dealt into parts by a hash of the ``order`` columns. Parts are counted
    first, so each numbers its rows on its own and no task sorts a whole shard. Rows
    equal in ``order`` get neighbouring numbers in any order.
    """
    part = "_part"
    dealt = rows.drop(slot_col).withColumn(part, F.pmod(F.xxhash64(*order), F.lit(PARTS)).cast("int"))
    counts = dealt.groupBy(shard_col, part).agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(shard_col).orderBy(part)) - F.col("_rows")
    place = F.row_number().over(Window.partitionBy(shard_col, part).orderBy(*order)) - 1
    numbered = dealt.withColumn("_place", place).join(counts.withColumn("_before", before), [shard_col, part])
    return numbered.select(*rows.drop(slot_col).columns, (F.col("_before") + F.col("_place")).alias(slot_col))
