"""Continuous feed integration: keep the people table current as pages land.

Each micro-batch of landed pages is appended to the landed store, and only its
own rows are read again: once for the usable records of the two feeds, kept as
small picks with their run and page number, and once for bad pages. A bad page
that lands late takes back the picks of later pages of its run, so picks are
compared with the runs' cuts each time and not before they are stored. What
is left is reduced to one pick per feed and PERN, joined and upserted into the
base people table, and the result is published as a new snapshot version.
Records are ordered by their page's landing time, page id and place, so the
result does not depend on how pages were split into batches or in which order
they arrived: after the whole stream it equals the batch integration over the
same pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.operators import merge, records
from recordweave.plans.feeds import feed_picks, record_picks, rows_from_picks
from recordweave.sources import snapshots
from recordweave.streaming import epochs
from recordweave.streaming.landing import FIELD_TYPE, flatten_pages, pages_of, read_landed_pages, records_of

FLAT_SCHEMA = (
    "page_id BIGINT, batch_id BIGINT, appid STRING, pagenumber STRING, pagesize STRING, "
    f"totalrecordcount STRING, status STRING, landed_at TIMESTAMP_NTZ, pos INT, field {FIELD_TYPE}"
)
PICK_TYPE = "STRUCT<landed_at: TIMESTAMP_NTZ, page_id: BIGINT, pos: INT, value: STRING, last_update: TIMESTAMP_NTZ>"
PICKS_SCHEMA = f"appid STRING, batch_id BIGINT, pagenumber STRING, pern STRING, pick {PICK_TYPE}"
CUTS_SCHEMA = "batch_id BIGINT, appid STRING, cut INT"


def integrate_landed(people: DataFrame, flat: DataFrame) -> DataFrame:
    """The people table after integrating every landed row in ``flat`` at once."""
    return merge.upsert(people, rows_from_picks(record_picks(pages_of(flat), records_of(flat))), "pern")


def landed_picks(flat: DataFrame) -> DataFrame:
    """The usable records in landed rows, before any run is cut at a bad page."""
    known = flat.where(F.col("page_id").isNotNull() & F.col("pos").isNotNull())
    return feed_picks(lambda appid: known.where(F.col("appid") == appid), "pagenumber").where("usable").drop("usable")


def stream_integrate_feeds(
    spark: SparkSession,
    landing_dir: str,
    people: DataFrame,
    work_root: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = 16,
) -> DataFrame:
    """Integrate the pages now in ``landing_dir`` batch by batch, then stop; returns the people table.

    ``work_root`` holds the checkpoint (stream progress), the landed store,
    the picks, the runs' cuts and the people snapshots. Calling again with the same
    ``work_root`` resumes after the last processed batch. Picks and cuts are
    compacted every ``compact_every`` batches; landed rows are written once.
    """
    store, picks_root = f"{work_root}/landed", f"{work_root}/picks"
    cuts_root, people_root = f"{work_root}/cuts", f"{work_root}/people"

    def apply(batch: DataFrame, epoch_id: int) -> None:
        landed = spark.read.schema(FLAT_SCHEMA).parquet(epochs.write_epoch(batch, store, epoch_id))
        epochs.write_epoch(landed_picks(landed), picks_root, epoch_id)
        epochs.write_epoch(records.bad_page_runs(landed), cuts_root, epoch_id)
        picks = records.before_cuts(
            epochs.read_epochs(spark, picks_root, PICKS_SCHEMA), epochs.read_epochs(spark, cuts_root, CUTS_SCHEMA)
        )
        snapshots.publish(merge.upsert(people, rows_from_picks(picks), "pern"), people_root)
        epochs.compact_every(spark, picks_root, PICKS_SCHEMA, epoch_id, compact_every)
        epochs.compact_every(spark, cuts_root, CUTS_SCHEMA, epoch_id, compact_every)

    query = (
        flatten_pages(read_landed_pages(spark, landing_dir, max_files_per_trigger))
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{work_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return snapshots.read_current(spark, people_root)
