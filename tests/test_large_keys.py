"""The pairs of a key with many rows are made in several tasks, and none is lost or doubled."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from recordweave.operators import joins, keyed

CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture()
def sides(spark, monkeypatch):
    monkeypatch.setattr(keyed, "PIECE_ROWS", 10, raising=False)
    previous = {k: spark.conf.get(k, None) for k in CONF}
    for k, v in CONF.items():
        spark.conf.set(k, v)
    # 'copies' holds equal rows only, so all of them lie in one piece and the others are empty
    left = [("large", i) for i in range(60)] + [("copies", 0)] * 30 + [("left", i) for i in range(25)]
    right = [("large", i) for i in range(45)] + [("copies", 0)] * 25 + [("right", 1)]
    nulls = [(None, i) for i in range(15)]
    yield (
        spark.createDataFrame(left + nulls + [("one", 1)], "k string, a int"),
        spark.createDataFrame(right + nulls + [("one", 2)], "k string, b int"),
    )
    for k, v in previous.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def tasks_with_pairs(df) -> int:
    return df.where("k = 'large'").select(F.spark_partition_id().alias("task")).distinct().count()


def found(df) -> Counter:
    return Counter(tuple(r) for r in df.select("k", "a", "b").collect())


def test_outer_merge_spreads_a_large_key(sides):
    left, right = sides
    merged = joins.outer_merge(left, right, "k")
    assert found(merged) == found(left.join(right, "k", "full"))
    assert tasks_with_pairs(merged) > 1


def test_joined_feeds_spread_a_large_key(sides):
    left, right = sides
    joined = joins.join_feeds(left, right, "k")
    assert found(joined) == found(left.join(right, "k", "inner"))
    assert tasks_with_pairs(joined) > 1
