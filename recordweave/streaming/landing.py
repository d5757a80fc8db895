"""Continuous landing of feed pages with Structured Streaming.

A landed page arrives as one row: its envelope plus ``records``, the list of
``(pos, field)`` inside it. The landing stream flattens pages to one row per
record (a page without records keeps one row with NULL ``pos``) and writes
them with Spark's file sink. The file sink commits each micro-batch exactly
once through its metadata log and the checkpoint records the progress, so a
stopped job restarted on the same checkpoint goes on where it stopped,
without losing or doubling a page. Batch reads of the store only see
committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.operators import records as rec_ops
from recordweave.session import fresh_dir

FIELD_TYPE = "ARRAY<STRUCT<name: STRING, value: STRING, number: BIGINT>>"

#: One landed response page, as the landing folder holds it.
LANDED_PAGE_SCHEMA = (
    "page_id BIGINT, batch_id BIGINT, appid STRING, pagenumber STRING, pagesize STRING, "
    "totalrecordcount STRING, status STRING, landed_at TIMESTAMP_NTZ, "
    f"records ARRAY<STRUCT<pos: INT, field: {FIELD_TYPE}>>"
)

PAGE_COLUMNS = ["page_id", "batch_id", "appid", "pagenumber", "pagesize", "totalrecordcount", "status", "landed_at"]


def read_landed_pages(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of landed pages."""
    reader = spark.readStream.schema(LANDED_PAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per record with its page envelope; a page without records keeps one row."""
    return pages.select(*PAGE_COLUMNS, F.explode_outer("records").alias("r")).select(
        *PAGE_COLUMNS, F.col("r")["pos"].alias("pos"), F.col("r")["field"].alias("field")
    )


def pages_of(flat: DataFrame) -> DataFrame:
    """The page table of flattened landed rows."""
    return flat.select(*PAGE_COLUMNS).distinct()


def records_of(flat: DataFrame) -> DataFrame:
    """The record table of flattened landed rows."""
    return flat.where(F.col("pos").isNotNull()).select("page_id", "pos", "field")


def land_pages(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Land every page now in the landing folder into the store, then stop.

    Runs with ``availableNow``; calling it again on the same checkpoint after
    more pages arrive lands only the new ones.
    """
    query = (
        flatten_pages(read_landed_pages(spark, landing_dir, max_files_per_trigger))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(store_dir)
    )
    query.awaitTermination()


def staged_from_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Records of complete runs over everything landed so far (as ``land_feeds`` stages them).

    The pages to take are stored first. Their size is then known when the records
    are joined to them, and the records stay in place while it is small.
    """
    flat = spark.read.parquet(store_dir)
    staged = fresh_dir(spark, "staged_pages")
    rec_ops.staged_pages(pages_of(flat)).write.parquet(staged)
    return rec_ops.records_on(spark.read.parquet(staged), records_of(flat))


def read_stream_files(spark: SparkSession, folder: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of parquet files as a stream, optionally a few files per batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
