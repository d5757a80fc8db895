"""Stored tables as versioned snapshots, plus append-only logs.

Parquet and CSV folders cannot be updated in place, and overwriting a folder
that the same plan reads deletes the data before the job can fail. So every
write goes to a new version folder below the table's root, and only after it
succeeded is a commit record appended to ``<root>/_commits``. Readers take the
newest committed version. A failed run therefore leaves the previous version
current, and nothing a caller named is ever deleted; pruning old versions is
left to the storage's retention policy. One writer per table is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


def _root(path: str) -> str:
    return path.rstrip("/")


def new_version(root: str) -> str:
    """A fresh version folder below ``root``; names sort by creation time."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{_root(root)}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, root: str, version_path: str) -> None:
    """Record ``version_path`` as the current version of the table at ``root``."""
    record = spark.createDataFrame(
        [(version_path, datetime.now(timezone.utc).replace(tzinfo=None))],
        "path STRING, committed_at TIMESTAMP_NTZ",
    )
    record.coalesce(1).write.mode("append").parquet(f"{_root(root)}/{COMMITS}")


def replace_folder(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Run ``write(version_path)`` into a new version and commit it only if it succeeds."""
    version = new_version(root)
    write(version)
    commit(spark, root, version)
    return version


def current_path(spark: SparkSession, root: str) -> str:
    """The newest committed version folder of the table at ``root``."""
    try:
        commits = spark.read.parquet(f"{_root(root)}/{COMMITS}")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no committed version under {root}") from err
    latest = (
        commits
        .orderBy(F.col("committed_at").desc(), F.col("path").desc())
        .select("path")
        .first()
    )
    if latest is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return latest["path"]


def publish(df: DataFrame, root: str, fmt: str = "parquet", partition_by: Sequence[str] = (), **options) -> str:
    """Write ``df`` as a new version of the table at ``root`` and make it current."""

    def write(path: str) -> None:
        writer = df.write.format(fmt).options(**options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)

    return replace_folder(df.sparkSession, root, write)


def read_current(spark: SparkSession, root: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read the current version of the table at ``root``."""
    return spark.read.format(fmt).options(**options).load(current_path(spark, root))


def materialize(df: DataFrame, root: str, unique_keys: Sequence[str]) -> str:
    """Store ``df``'s distinct rows for reuse, refusing them when the unique key repeats.

    The rows are staged as a version first and checked there, so the query
    runs once. Repeated keys (NULL parts comparing equal) fail the job and the
    staged version is never committed. All of them are stored with their row
    counts; the error gives their number, the table's path and the first few. Refresh is explicit: the stored table changes only when this
    runs again.
    """
    spark = df.sparkSession
    version = new_version(root)
    df.distinct().write.parquet(version)
    staged = spark.read.parquet(version)
    found = f"{version}-repeated-keys"
    staged.groupBy(*unique_keys).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").write.parquet(found)
    repeated = spark.read.parquet(found)
    if count := repeated.count():
        keys = "; ".join(", ".join(f"{k}={r[k]!r}" for k in unique_keys) for r in repeated.take(5))
        raise ValueError(f"unique key ({', '.join(unique_keys)}) repeats for {count} keys, listed in {found}: {keys}")
    commit(spark, root, version)
    return version


def with_defaults(df: DataFrame, columns: Sequence[str], defaults: Mapping[str, Column | object]) -> DataFrame:
    """``df`` shaped to ``columns``: given columns kept, omitted ones filled from ``defaults``."""
    out = []
    for c in columns:
        if c in df.columns:
            out.append(F.col(c))
        elif c in defaults:
            d = defaults[c]
            out.append((d if isinstance(d, Column) else F.lit(d)).alias(c))
        else:
            out.append(F.lit(None).alias(c))
    return df.select(*out)


def append_run(df: DataFrame, root: str, run_id: int) -> str:
    """Add one run's rows to the log at ``root``.

    Every run has a versioned table of its own there. A run that is repeated after a
    failure therefore replaces what it logged before, and runs may log at the same time.
    """
    return publish(df, f"{_root(root)}/run-{run_id}")


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """The rows that each run logged at ``root`` when it last succeeded."""
    commits = spark.read.parquet(f"{_root(root)}/run-*/{COMMITS}")
    newest = F.max_by("path", F.struct("committed_at", "path")).alias("path")
    versions = commits.groupBy(F.regexp_extract("path", "^(.*)/v-", 1)).agg(newest).collect()
    return spark.read.parquet(*[row["path"] for row in versions])


def append_rows(
    df: DataFrame, root: str, run_id: int, columns: Sequence[str], defaults: Mapping[str, Column | object]
) -> str:
    """``INSERT ... SELECT`` by column list, as one run: omitted columns come from ``defaults``."""
    return append_run(with_defaults(df, columns, defaults), root, run_id)


def export_report(df: DataFrame, root: str, partition_by: Sequence[str] = (), fmt: str = "csv") -> str:
    """Publish a result with its header, optionally one folder per value of ``partition_by``.

    CSV output uses the exact round-trip options of ``sources.csv``. Rows are brought
    together by folder first, so that a folder gets a few files and not one per task;
    a folder with very many rows is split.
    """
    from recordweave.sources.csv import WRITE_OPTIONS

    options = dict(WRITE_OPTIONS) if fmt == "csv" else {}
    gathered = df.hint("rebalance", *partition_by) if partition_by else df
    return publish(gathered, root, fmt, partition_by, **options)
