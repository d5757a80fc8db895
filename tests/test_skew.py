"""Jobs stay exact when one key holds a third of the rows and many keys are NULL.

The tables are built here. Adaptive skew handling is switched to tiny
thresholds so that the split join paths actually run on this small data.
"""

from __future__ import annotations

import datetime as dt

import pytest

from recordweave.plans import identities, status, sync
from tests.helpers import assert_same

SKEW_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def skewed_tables(spark, tmp_path_factory):
    previous = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    folder = str(tmp_path_factory.mktemp("skewed"))
    copies = ["current1", "current2", "history1", "history2"]
    rows = []
    # A hot identity in every copy with a few versions each; a third of all rows.
    for i, c in enumerate(copies):
        rows += [(c, 7, "Hot Name", f"v{j}", None, "x", None) for j in range(30 + 5 * i)]
    # Ordinary identities, some missing from some copies, some with changed eins.
    for n in range(1, 120):
        for i, c in enumerate(copies):
            if (n + i) % 5 == 0:
                continue
            ein = f"name {n}" if (n * (i + 1)) % 7 else f"NAME {n} "
            rows.append((c, n + 100, ein, str(n), None, None, str(i)))
    # Many NULL keys, which never match.
    rows += [(c, None, "nobody", "n", None, None, None) for c in copies for _ in range(10)]
    rows += [(c, 5, None, "n", None, None, None) for c in copies for _ in range(10)]
    spark.createDataFrame(rows, "copy string, id bigint, ein string, col1 string, col2 string, col3 string, col4 string") \
        .write.parquet(f"{folder}/identity_copies.parquet")

    target = [(1, "HOT", "a", "b")] * 60 + [(i, f"E{i}", "a", "b") for i in range(2, 80)] + [(0, None, "n", "n")] * 40
    source = [(9, "HOT", "z", "b")] * 3 + [(i, f"E{i}", "a" if i % 3 else "c", "b") for i in range(2, 100)]
    source += [(0, None, "n", "n")] * 40
    schema = "id bigint, ein string, column1 string, column2 string"
    spark.createDataFrame(target, schema).write.parquet(f"{folder}/sync_target.parquet")
    spark.createDataFrame(source, schema).write.parquet(f"{folder}/sync_source.parquet")

    t = dt.datetime(2024, 7, 1)
    updates = [("RQ-hot", "Closed" if j % 2 else "Open", "c", "c", t + dt.timedelta(minutes=j)) for j in range(150)]
    updates += [(None, "Open", "c", "c", t)] * 60 + [(f"RQ-{i}", "Open", "c", "c", t) for i in range(100)]
    requests = [("RQ-hot", 1, "x", "y")] + [(f"RQ-{i}", 2, "x", "y") for i in range(0, 100, 2)]
    spark.createDataFrame(updates, "request_id string, request_status string, column1 string, column2 string, received_at timestamp_ntz") \
        .write.parquet(f"{folder}/request_updates.parquet")
    spark.createDataFrame(requests, "request_id string, request_status_id int, column1 string, column2 string") \
        .write.parquet(f"{folder}/requests.parquet")
    spark.createDataFrame([(1, "Open"), (2, "Closed"), (None, "Pending")], "request_status_id int, request_status string") \
        .write.parquet(f"{folder}/request_status_codes.parquet")
    yield folder
    for k, v in previous.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


SKEWED_JOBS = [
    (identities.reconcile_all, identities.MISSING_IDENTITIES_SQL),
    (identities.reconcile_rows, identities.MISSING_IDENTITY_ROWS_SQL),
    (identities.reconcile_collated, identities.MISSING_IDENTITIES_COLLATED_SQL),
    (identities.reconcile_ein_mismatch, identities.ID_AND_EIN_MISMATCHES_SQL),
    (identities.compare_attributes, identities.ATTRIBUTE_COMPARISON_SQL),
    (identities.compare_attribute_differences, identities.ATTRIBUTE_DIFFERENCES_SQL),
    (sync.merge_changed, sync.MERGED_TARGET_SQL),
    (sync.merge_changes, sync.MERGE_CHANGE_ROWS_SQL),
    (sync.new_rows, sync.NEW_SOURCE_ROWS_SQL),
    (sync.side_by_side, sync.TARGET_BESIDE_SOURCE_SQL),
    (status.update_from, status.UPDATED_REQUESTS_SQL),
    (status.audit_log, status.RUN_LOG_SQL),
    (status.validate_load, status.UNREFLECTED_UPDATES_SQL),
    (status.lookup_misses, status.UNRESOLVED_UPDATES_SQL),
]


@pytest.mark.parametrize("job", SKEWED_JOBS, ids=lambda j: j[0].__name__)
def test_skewed_tables(spark, skewed_tables, job):
    fn, sql = job
    assert_same(fn(spark, skewed_tables), skewed_tables, sql)
