"""An append store for ``foreachBatch`` sinks that tolerates replayed micro-batches.

Structured Streaming may hand the same micro-batch to ``foreachBatch`` again
after a failure. Each call writes its rows to a new folder and then appends a
commit record ``(epoch, path)``; readers take one committed folder per epoch,
the newest, so a replayed batch replaces its earlier attempt instead of adding
to it. Nothing is deleted.

``compact`` folds every committed epoch up to some epoch E into one folder
and records it in ``_compactions``; readers then take the newest compaction
plus the epochs after E, so the number of folders a batch reads stays
bounded. Compacted rows are exactly the rows they replace.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"
COMPACTIONS = "_compactions"


def write_epoch(df: DataFrame, root: str, epoch_id: int) -> str:
    """Write one micro-batch's rows for ``epoch_id`` and commit them."""
    path = f"{root.rstrip('/')}/e-{epoch_id:012d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    record = df.sparkSession.createDataFrame(
        [(int(epoch_id), path, datetime.now(timezone.utc).replace(tzinfo=None))],
        "epoch BIGINT, path STRING, committed_at TIMESTAMP_NTZ",
    )
    record.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{COMMITS}")
    return path


def _epoch_paths(spark: SparkSession, root: str, after: int | None, before: int | None) -> list[str]:
    try:
        commits = spark.read.parquet(f"{root.rstrip('/')}/{COMMITS}")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    if before is not None:
        commits = commits.where(F.col("epoch") < before)
    if after is not None:
        commits = commits.where(F.col("epoch") > after)
    latest = commits.groupBy("epoch").agg(F.max(F.struct("committed_at", "path")).alias("c"))
    return [r["path"] for r in latest.select(F.col("c")["path"].alias("path")).orderBy("path").collect()]


def latest_compaction(spark: SparkSession, root: str, before: int | None = None):
    """``(upto, path)`` of the newest compaction covering only epochs before ``before``, or None."""
    try:
        done = spark.read.parquet(f"{root.rstrip('/')}/{COMPACTIONS}")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if before is not None:
        done = done.where(F.col("upto") < before)
    row = done.orderBy(F.col("upto").desc(), F.col("committed_at").desc()).first()
    return None if row is None else (row["upto"], row["path"])


def committed_paths(spark: SparkSession, root: str, before: int | None = None) -> list[str]:
    """Folders holding every committed row before ``before``: the newest compaction, then newer epochs."""
    compaction = latest_compaction(spark, root, before)
    if compaction is None:
        return _epoch_paths(spark, root, None, before)
    upto, path = compaction
    return [path] + _epoch_paths(spark, root, upto, before)


def read_epochs(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """All committed rows (one attempt per epoch), or an empty frame of ``schema``."""
    paths = committed_paths(spark, root, before)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def compact(spark: SparkSession, root: str, schema: str, upto: int) -> str:
    """Fold every committed epoch up to ``upto`` into one folder and record it."""
    path = f"{root.rstrip('/')}/c-{upto:012d}-{uuid.uuid4().hex[:8]}"
    read_epochs(spark, root, schema, before=upto + 1).write.parquet(path)
    record = spark.createDataFrame(
        [(int(upto), path, datetime.now(timezone.utc).replace(tzinfo=None))],
        "upto BIGINT, path STRING, committed_at TIMESTAMP_NTZ",
    )
    record.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{COMPACTIONS}")
    return path


def compact_every(spark: SparkSession, root: str, schema: str, epoch_id: int, every: int) -> None:
    """Compact after every ``every``-th epoch."""
    if every and epoch_id > 0 and epoch_id % every == 0:
        compact(spark, root, schema, epoch_id)
