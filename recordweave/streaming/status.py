"""Continuous status sync: apply request status updates as they arrive.

Per micro-batch of ``request_updates`` rows:

* the batch's resolved updates are reduced to the mergeable per-request state
  of ``operators.merge.latest_update_state`` and combined with the state after
  the previous batch, so each batch costs the size of the state, not of all
  updates so far. Once the available updates are in, the requests table is derived
  from that state and published, whatever order they arrived in;
* update rows not seen before are logged as in ``operators.merge.audit_log``. Spark's
  state store remembers the rows, so a batch looks up its own rows only and never
  reads the log. On a cluster set ``spark.sql.streaming.stateStore.providerClass`` to
  the RocksDB provider, which keeps them on disk.

The two are streams of their own over the same files. Every write goes through the
epoch store, so a replayed batch replaces its earlier attempt and the checkpoints let
a stopped job resume.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.operators import joins, merge
from recordweave.sources import snapshots
from recordweave.streaming import epochs
from recordweave.streaming.landing import read_stream_files

UPDATE_SCHEMA = "request_id STRING, request_status STRING, column1 STRING, column2 STRING, received_at TIMESTAMP_NTZ"
STATE_SCHEMA = (
    "request_id STRING, hi STRUCT<t: TIMESTAMP_NTZ, v: INT>, lo STRUCT<t: TIMESTAMP_NTZ, v: INT>"
)
SEEN_COLUMNS = ["request_id", "request_status", "column1", "column2"]
LOG_SCHEMA = (
    "run_id BIGINT, request_id STRING, request_status STRING, operation STRING, column1 STRING, "
    "column2 STRING, run_ts TIMESTAMP_NTZ"
)


def _state(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The state after the newest batch, or after the newest one before ``before``."""
    paths = epochs.committed_paths(spark, root, before=before)
    if not paths:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(paths[-1])


def _run(stream: DataFrame, batch_job: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand every batch that is available now to ``batch_job``."""
    writer = stream.writeStream.foreachBatch(batch_job).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def stream_status_sync(
    spark: SparkSession,
    updates_dir: str,
    requests: DataFrame,
    codes: DataFrame,
    work_root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process the update files now in ``updates_dir``, then stop; returns the requests table.

    ``work_root`` holds the checkpoints, the state, the log (``<work_root>/log``,
    read with ``read_log``) and the requests snapshots. Calling again with the
    same ``work_root`` resumes after the last processed batch.

    Conflicting updates with one time stay in the state, where a later update can
    settle them. The job fails, and publishes nothing, if a request's latest updates
    still conflict at the end; a later call that brings the settling update succeeds.
    """
    state_root = f"{work_root}/state"
    log_root, requests_root = f"{work_root}/log", f"{work_root}/requests"

    def apply(batch: DataFrame, epoch_id: int) -> None:
        resolved = joins.resolve_lookup(batch, codes)
        batch_state = merge.latest_update_state(resolved, "request_id", "request_status_id", "received_at")
        state = merge.combine_update_states(_state(spark, state_root, epoch_id), batch_state)
        epochs.write_epoch(state, state_root, epoch_id)

    def log(unseen: DataFrame, epoch_id: int) -> None:
        log_rows = merge.audit_log(unseen, requests, codes, int(epoch_id), datetime.now())
        epochs.write_epoch(log_rows, log_root, epoch_id)

    updates = read_stream_files(spark, updates_dir, UPDATE_SCHEMA, max_files_per_trigger)
    _run(updates, apply, f"{work_root}/checkpoint")
    _run(updates.select(*SEEN_COLUMNS).dropDuplicates(), log, f"{work_root}/log-checkpoint")
    updated = merge.apply_update_state(requests, _state(spark, state_root), "request_id", "request_status_id")
    snapshots.publish(updated, requests_root)
    return snapshots.read_current(spark, requests_root)


def read_log(spark: SparkSession, work_root: str) -> DataFrame:
    """Every log row appended by the stream so far."""
    return epochs.read_epochs(spark, f"{work_root}/log", LOG_SCHEMA)
