"""Keyed merges: each is a pure function from a target and a source to the next target.

No merge deletes: target rows without a source partner always survive.
Matching is exact and a NULL key never matches. The result is a DataFrame;
``sources.snapshots`` stores it as a new snapshot, so a failed run never
touches the previous one.

Skew: every merge first reduces the source to one row per key with partial
aggregates, so the join against the target is many-to-one and adaptive
execution can split a target key that holds many rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordweave.operators import keyed
from recordweave.operators.aggregates import one_per_key
from recordweave.operators.joins import lookup_misses


def ntz_literal(ts: datetime) -> Column:
    """A wall-clock time as a ``TIMESTAMP_NTZ`` literal, independent of the session zone."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _list(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _differs(old: Column, new: Column, null_safe: bool) -> Column:
    """Plain inequality treats a comparison with NULL as equal; null-safe does not."""
    if null_safe:
        return ~old.eqNullSafe(new)
    return F.coalesce(old != new, F.lit(False))


def _any(conds: Sequence[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


# --- upsert --------------------------------------------------------------------


def upsert(target: DataFrame, source: DataFrame, keys, order_by: Sequence[str] | None = None) -> DataFrame:
    """Insert new keys and overwrite matched rows unconditionally, NULLs included.

    With ``order_by`` the source is first reduced to its greatest row per key
    (the last one when ordering by arrival). Target columns missing from the
    source are kept for matched rows and NULL for inserted ones. Both sides are
    one row per key, so the full join cannot fan out.
    """
    keys = _list(keys)
    if order_by:
        source = one_per_key(source, keys, order_by)
    t = target.select(*[F.col(c).alias("t_" + c) for c in target.columns], F.lit(True).alias("__in_t"))
    s = source.select(*[F.col(c).alias("s_" + c) for c in source.columns], F.lit(True).alias("__in_s"))
    cond = None
    for k in keys:
        c = t["t_" + k] == s["s_" + k]
        cond = c if cond is None else cond & c
    joined = t.join(s, cond, "full")
    in_s = F.coalesce(F.col("__in_s"), F.lit(False))
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.when(in_s, F.col("s_" + c)).otherwise(F.col("t_" + c)).alias(c))
        elif c in source.columns:
            out.append(F.when(in_s, F.col("s_" + c)).otherwise(F.col("t_" + c)).alias(c))
        else:
            out.append(F.col("t_" + c).alias(c))
    return joined.select(*out)


# --- merge on a business key ---------------------------------------------------


def _classified(target: DataFrame, source: DataFrame, keys: list[str], columns: list[str], null_safe: bool):
    """Target rows classified against a distinct source, plus the rows to insert.

    Returns ``(targets, inserts)``. ``targets`` holds every target row with
    ``__changed`` and the source values ``s_<column>``; ``inserts`` the
    distinct source rows whose key is not in the target, NULL keys included.
    Two distinct source rows on a key that the target holds fail the job.
    """
    src = source.distinct()
    src_keyed, src_null = keyed.split_null_keys(src, keys)
    per_key = src_keyed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"),
        F.max(F.struct(*[F.col(c) for c in columns])).alias("__s"),
    )
    per_key = per_key.select(
        *[F.col(k).alias("__k_" + k) for k in keys],
        "__n",
        *[F.col("__s")[c].alias("s_" + c) for c in columns],
    )
    joined = keyed.left_outer(target, per_key, keys, ["__k_" + k for k in keys])
    matched = F.col("__n").isNotNull()
    conflict = F.raise_error(
        F.concat(
            F.lit("two distinct source rows match one target key: "),
            F.concat_ws("|", *[F.col(k).cast("string") for k in keys]),
        )
    ).cast("boolean")
    changed = _any([_differs(F.col(c), F.col("s_" + c), null_safe) for c in columns])
    targets = joined.withColumn(
        "__changed",
        F.when(~matched, F.lit(False)).when(F.col("__n") > 1, conflict).otherwise(changed),
    )
    target_keys, _ = keyed.split_null_keys(target.select(*keys), keys)
    inserts = src_keyed.join(target_keys, keys, "left_anti").unionByName(src_null)
    return targets, inserts


def classify_merge(
    target: DataFrame,
    source: DataFrame,
    keys=("ein",),
    columns: Sequence[str] = ("id", "column1", "column2"),
    null_safe: bool = False,
) -> DataFrame:
    """Every target row and every row to insert, classified once.

    Columns: the target's, ``s_<column>`` (the matched source values),
    ``__changed`` (the row is updated) and ``__insert`` (a source row to
    insert, carrying its values in the target's columns). ``merged_from`` and
    ``changes_from`` read the next target and the change rows off it, so a
    job that needs both can stage it once instead of classifying twice.
    """
    keys, columns = _list(keys), list(columns)
    targets, inserts = _classified(target, source, keys, columns, null_safe)
    types = dict(target.dtypes)
    classified_targets = targets.select(
        *target.columns, *[F.col("s_" + c) for c in columns], "__changed", F.lit(False).alias("__insert")
    )
    classified_inserts = inserts.select(
        *target.columns,
        *[F.lit(None).cast(types[c]).alias("s_" + c) for c in columns],
        F.lit(False).alias("__changed"),
        F.lit(True).alias("__insert"),
    )
    return classified_targets.unionByName(classified_inserts)


def merged_from(classified: DataFrame, target_columns: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The next target from a classification: changed rows take the source values."""
    return classified.select(
        *[
            F.when(F.col("__changed"), F.col("s_" + c)).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
            for c in target_columns
        ]
    )


def changes_from(classified: DataFrame, target_columns: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Change rows from a classification: action, after-image ``new_*``, before-image ``old_*``."""
    updates = classified.where("__changed").select(
        F.lit("UPDATE").alias("action"),
        *[(F.col("s_" + c) if c in columns else F.col(c)).alias("new_" + c) for c in target_columns],
        *[F.col(c).alias("old_" + c) for c in target_columns],
    )
    types = dict(classified.dtypes)
    added = classified.where("__insert").select(
        F.lit("INSERT").alias("action"),
        *[F.col(c).alias("new_" + c) for c in target_columns],
        *[F.lit(None).cast(types[c]).alias("old_" + c) for c in target_columns],
    )
    return updates.unionByName(added)


def merge_changed(
    target: DataFrame,
    source: DataFrame,
    keys=("ein",),
    columns: Sequence[str] = ("id", "column1", "column2"),
    null_safe: bool = False,
) -> DataFrame:
    """The next target after a change-only merge on a business key.

    Whole-row source repeats count once. A matched target row whose
    ``columns`` differ (plain inequality, or null-safe with ``null_safe``)
    takes all of them from the source; all target rows of that key update
    alike. Unmatched source rows, NULL keys included, are inserted once each.
    Two distinct source rows on one target key fail the job.
    """
    classified = classify_merge(target, source, keys, columns, null_safe)
    return merged_from(classified, target.columns, list(columns))


def merge_changes(
    target: DataFrame,
    source: DataFrame,
    keys=("ein",),
    columns: Sequence[str] = ("id", "column1", "column2"),
    null_safe: bool = False,
) -> DataFrame:
    """One row per update and per insert of ``merge_changed``: action, after- and before-images.

    ``new_*`` are the values after the merge, ``old_*`` those before (all NULL
    for an insert). Replaying these rows on the old target gives the merge.
    """
    classified = classify_merge(target, source, keys, columns, null_safe)
    return changes_from(classified, target.columns, list(columns))


# --- gap filling ---------------------------------------------------------------


def merge_fill(
    target: DataFrame,
    source: DataFrame,
    on: tuple[str, str] = ("sn", "id"),
    fills: Mapping[str, str] | None = None,
    flag: tuple[str, str] | None = ("rs", "rs"),
    insert: bool = True,
    null_safe: bool = False,
) -> DataFrame:
    """Fill only NULL target cells from a one-row-per-key source; a set flag overrides.

    ``fills`` maps target columns to source columns; ``flag`` is (target
    column, source column). A matched row changes only when some fill finds a
    NULL target cell and a non-NULL source value, or when the source flag is
    set and the target flag differs from it (a NULL target flag counts only
    with ``null_safe``). Then fills take the source value where the target is
    NULL, and the flag takes the source flag when set. With ``insert``,
    unmatched source keys are added. Nothing is deleted.
    """
    fills = dict(fills or {"in_nr": "nr", "ps": "d2", "ad": "dt"})
    tkey, skey = on
    t = target.select(*[F.col(c).alias("t_" + c) for c in target.columns])
    s = source.select(*[F.col(c).alias("s_" + c) for c in source.columns], F.lit(True).alias("__in_s"))
    how = "full" if insert else "left"
    joined = t.join(s, t["t_" + tkey] == s["s_" + skey], how)
    in_s = F.coalesce(F.col("__in_s"), F.lit(False))
    in_t = F.col("t_" + tkey).isNotNull()
    conds = [F.col("t_" + tc).isNull() & F.col("s_" + sc).isNotNull() for tc, sc in fills.items()]
    if flag is not None:
        tflag, sflag = flag
        flag_differs = (
            ~F.col("t_" + tflag).eqNullSafe(F.col("s_" + sflag))
            if null_safe
            else F.coalesce(F.col("t_" + tflag) != F.col("s_" + sflag), F.lit(False))
        )
        conds.append(F.col("s_" + sflag).isNotNull() & flag_differs)
    changed = in_s & in_t & _any(conds)
    out = []
    for c in target.columns:
        if c == tkey:
            value = F.when(in_t, F.col("t_" + c)).otherwise(F.col("s_" + skey))
        elif c in fills:
            sc = fills[c]
            value = (
                F.when(~in_t, F.col("s_" + sc))
                .when(changed, F.coalesce(F.col("t_" + c), F.col("s_" + sc)))
                .otherwise(F.col("t_" + c))
            )
        elif flag is not None and c == flag[0]:
            sc = flag[1]
            value = (
                F.when(~in_t, F.col("s_" + sc))
                .when(changed, F.coalesce(F.col("s_" + sc), F.col("t_" + c)))
                .otherwise(F.col("t_" + c))
            )
        else:
            value = F.col("t_" + c)
        out.append(value.alias(c))
    return joined.select(*out)


# --- status updates --------------------------------------------------------------


def latest_update_state(updates: DataFrame, key: str, column: str, order_by: str) -> DataFrame:
    """Per key, the mergeable state of its latest update: ``(key, hi, lo)``.

    ``hi`` is the greatest ``(order_by, value)`` and ``lo`` the greatest
    ``(order_by, -value)``: both carry the latest time, and their values
    differ exactly when two updates tie on that time with different values.
    Both are maxima, so states of separate batches combine with
    ``combine_update_states`` to the state of all updates together. One partial
    aggregate: a key with many updates still ships one row per partition.
    """
    return updates.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max(F.struct(F.col(order_by).alias("t"), F.col(column).alias("v"))).alias("hi"),
        F.max(F.struct(F.col(order_by).alias("t"), (-F.col(column)).alias("v"))).alias("lo"),
    )


def combine_update_states(*states: DataFrame, key: str = "request_id") -> DataFrame:
    """The state of all updates behind several states."""
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    return union.groupBy(key).agg(F.max("hi").alias("hi"), F.max("lo").alias("lo"))


def apply_update_state(
    target: DataFrame, state: DataFrame, key: str, column: str, on_conflict: str = "fail"
) -> DataFrame:
    """Set ``column`` on existing target rows from the state; never inserts."""
    if on_conflict not in ("fail", "max"):
        raise ValueError(f"on_conflict must be 'fail' or 'max', not {on_conflict!r}")
    latest = state.select(
        F.col(key).alias("__key"),
        F.col("hi")["v"].alias("__value"),
        (F.col("hi")["v"] != -F.col("lo")["v"]).alias("__tie"),
    )
    joined = keyed.left_outer(target, latest, key, "__key")
    matched = F.col("__key").isNotNull()
    value = F.col("__value")
    if on_conflict == "fail":
        value = F.when(
            F.col("__tie"),
            F.raise_error(F.concat(F.lit("conflicting latest updates for key "), F.col(key).cast("string"))).cast(
                target.schema[column].dataType
            ),
        ).otherwise(value)
    return joined.select(
        *[F.when(matched, value).otherwise(F.col(c)).alias(c) if c == column else F.col(c) for c in target.columns]
    )


def update_from(
    target: DataFrame,
    updates: DataFrame,
    key: str = "request_id",
    column: str = "request_status_id",
    order_by: str = "received_at",
    on_conflict: str = "fail",
) -> DataFrame:
    """Set ``column`` on existing target rows from their latest update; never inserts.

    ``updates`` must carry resolved (non-NULL) values. Two updates of one
    existing key tied on the latest time with different values fail the job
    (``on_conflict="fail"``) or resolve to the greatest value (``"max"``).
    """
    state = latest_update_state(updates, key, column, order_by)
    return apply_update_state(target, state, key, column, on_conflict)


# --- audit log -----------------------------------------------------------------------

#: Operations written to the audit log.
OP_UPDATE = "UPDATE"
OP_NO_CHANGE = "NO CHANGE"
OP_NOT_FOUND = "RequestStatusID not found"

LOG_COLUMNS = ("run_id", "request_id", "request_status", "operation", "column1", "column2", "run_ts")


def audit_log(
    updates: DataFrame,
    target: DataFrame,
    lookup: DataFrame,
    run_id: int,
    run_ts: datetime,
    key: str = "request_id",
    status: str = "request_status",
    id_col: str = "request_status_id",
    columns: Sequence[str] = ("request_id", "request_status", "column1", "column2"),
) -> DataFrame:
    """Log rows of one status-sync run.

    Each distinct update gives ``UPDATE`` when its key is in the target, else
    ``NO CHANGE`` (whatever its status); each distinct update whose status
    misses the lookup also gives a ``RequestStatusID not found`` row. Every
    row carries ``run_id`` and ``run_ts``.
    """
    distinct_updates = updates.select(*columns).distinct()
    known = target.select(F.col(key).alias("__known")).distinct().withColumn("__present", F.lit(True))
    logged = keyed.left_outer(distinct_updates, known, key, "__known").withColumn(
        "operation",
        F.when(F.col("__present"), F.lit(OP_UPDATE)).otherwise(F.lit(OP_NO_CHANGE)),
    )
    misses = lookup_misses(distinct_updates, lookup, status, id_col).withColumn("operation", F.lit(OP_NOT_FOUND))
    stamp = [F.lit(run_id).cast("bigint").alias("run_id"), ntz_literal(run_ts).alias("run_ts")]
    rows = logged.select(*columns, "operation").unionByName(misses.select(*columns, "operation"))
    return rows.select(*stamp, *columns, "operation").select(*LOG_COLUMNS)
