"""Landing feed records from the endpoint's raw answers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from recordweave.operators import answers
from recordweave.session import fresh_dir, read_table
from recordweave.sources import snapshots

log = logging.getLogger(__name__)


def land_answers(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Land the records of every page that got a usable answer; failed requests stop nothing.

    Bodies are decoded once. Below ``out_root`` lie the landed ``records``, the
    ``unusable_answers`` with their reasons, and the ``unanswered_pages`` to ask for
    again. Returns the landed records.
    """
    root = out_root or fresh_dir(spark, "answers")
    snapshots.publish(answers.read_answers(read_table(spark, tables_dir, "feed_answers")), f"{root}/decoded")
    decoded = snapshots.read_current(spark, f"{root}/decoded")
    unusable = decoded.where("reason IS NOT NULL").drop("records")
    snapshots.publish(unusable, f"{root}/unusable_answers")
    snapshots.publish(answers.unanswered_pages(decoded), f"{root}/unanswered_pages")
    missing = snapshots.read_current(spark, f"{root}/unanswered_pages").count()
    if missing:
        log.warning("%d pages never got a usable answer; %s/unanswered_pages lists them", missing, root)
    snapshots.publish(answers.landed_records(decoded), f"{root}/records")
    return snapshots.read_current(spark, f"{root}/records")


def fetch_feed_pages(spark: SparkSession, tables_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Every fetched page of every run and feed with its envelope, written to a landing folder.

    Reads recorded answers; `recordweave.sources.paged_http` asks a live endpoint. The
    streaming jobs take the landing folder as their input.
    """
    folder = landing_dir or fresh_dir(spark, "fetched_pages")
    read = answers.read_answers(read_table(spark, tables_dir, "feed_answers"))
    snapshots.publish(read, f"{folder}-decoded")
    answers.landed_pages(snapshots.read_current(spark, f"{folder}-decoded")).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)
