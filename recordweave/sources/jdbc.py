"""Database tables: parallel scans and staged, all-or-nothing upserts.

``jdbc_scan`` splits a read into ranges of a numeric column so every task
reads its own slice. ``jdbc_upsert`` writes the batch in parallel to a
staging table, then applies it to the target with one set-based ``MERGE``
inside a single database transaction, so the target sees all of the batch or
none of it.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Load a table, view or query (``(SELECT ...) AS q``), split by ranges of one column.

    Column names come from the result set's metadata. Without a partition
    column the read runs as one task.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
    reader = reader.option("fetchsize", str(fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism))
        )
    return reader.load()


def merge_statement(target: str, staging: str, keys: Sequence[str], columns: Sequence[str]) -> str:
    """A standard SQL ``MERGE`` applying ``staging`` to ``target`` on ``keys``."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    updates = ", ".join(f"{c} = s.{c}" for c in columns if c not in keys)
    names = ", ".join(columns)
    values = ", ".join(f"s.{c}" for c in columns)
    return (
        f"MERGE INTO {target} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {updates} "
        f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({values})"
    )


def jdbc_upsert(
    df: DataFrame,
    url: str,
    table: str,
    keys: Sequence[str],
    properties: Mapping[str, str] | None = None,
    staging_table: str | None = None,
    batch_size: int = 10_000,
) -> None:
    """Insert new keys and update matched rows of ``table`` from ``df``, all together.

    ``df`` must hold one row per key. The staging write is parallel; the
    ``MERGE`` runs in the database as one statement in one transaction. Unless
    ``staging_table`` names a table to reuse, each run stages into its own and drops it.
    """
    props = dict(properties or {})
    staging = staging_table or f"{table}_staging_{uuid.uuid4().hex[:12]}"
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", staging)
        .option("batchsize", str(batch_size))
        .options(**props)
        .mode("overwrite")
        .save()
    )
    statement = merge_statement(table, staging, keys, df.columns)
    jvm = df.sparkSession.sparkContext._jvm
    info = jvm.java.util.Properties()
    for key, value in props.items():
        info.setProperty(key, value)
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            stmt.executeUpdate(statement)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            if staging_table is None:
                stmt.executeUpdate(f"DROP TABLE {staging}")
                conn.commit()
            stmt.close()
    finally:
        conn.close()
