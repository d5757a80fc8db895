"""Deduplication, counts, per-key picks and the log ordering.

Per-key picks use aggregates, not windows: ``max`` of a struct is combined
inside each partition before the shuffle, so a key that holds a third of the
rows still sends one row per partition, while a window would sort all of that
key's rows in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _list(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Project and drop whole-row repeats; NULLs compare equal for this."""
    return (df if columns is None else df.select(*columns)).distinct()


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name``, ``row_count`` (repeats counted), ``column_count``."""
    rows = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count").cast("bigint"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def one_per_key(df: DataFrame, keys, order_by: Sequence[str]) -> DataFrame:
    """Per key, the row greatest by ``order_by`` (NULL lowest); other columns follow it.

    Ties on every ``order_by`` column fall to the remaining columns, so the
    pick is deterministic and whole-row repeats are one candidate. Computed as
    ``max(struct(order_by..., rest...))`` per key, a partial aggregate.
    """
    keys = _list(keys)
    order_by = list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    ranked = F.struct(*[F.col(c) for c in order_by + rest])
    picked = df.groupBy(*keys).agg(F.max(ranked).alias("__pick"))
    return picked.select(*keys, *[F.col("__pick")[c].alias(c) for c in order_by + rest]).select(*df.columns)


def latest_date(df: DataFrame, group, date_col: str, out: str = "latest_date") -> DataFrame:
    """Every row plus the greatest ``date_col`` of its group.

    An aggregate joined back on the group rather than a window: the
    aggregate combines before its shuffle, and the join back is one that
    adaptive execution can split when a group is skewed.
    """
    group = _list(group)
    latest = df.groupBy(*group).agg(F.max(date_col).alias(out))
    # groupBy keeps NULL groups together, so join them null-safely.
    renamed = latest.select(*[F.col(g).alias(f"__g_{g}") for g in group], out)
    cond = None
    for g in group:
        c = df[g].eqNullSafe(renamed[f"__g_{g}"])
        cond = c if cond is None else cond & c
    return df.join(renamed, cond, "inner").select(*df.columns, out)


def duplicate_keys(df: DataFrame, keys, out: str = "rows") -> DataFrame:
    """Keys in more than one row, with the row count; NULL parts group together."""
    keys = _list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out)).where(F.col(out) > 1)


def review_log(log: DataFrame, ts_col: str = "run_ts") -> DataFrame:
    """The log newest first."""
    return log.orderBy(F.col(ts_col).desc())


def daily_standing(updates: DataFrame, requests: DataFrame, codes: DataFrame) -> DataFrame:
    """``day``, ``request_status`` and ``standing``: the requests in each status at each day's end.

    Only updates of known requests to a status with an id count. A request stands in
    the status of its latest one; among equal times the greatest text wins. Every day
    with such an update lists every status, 0 included.

    A request's day is one row after the first aggregation, and all later steps work
    on changes per day and status.
    """
    texts = codes.where("request_status_id IS NOT NULL").select("request_status").distinct()
    counted = updates.join(texts, "request_status", "left_semi").join(requests, "request_id", "left_semi")
    latest = counted.groupBy("request_id", F.to_date("received_at").alias("day")).agg(
        F.max(F.struct("received_at", "request_status"))["request_status"].alias("now")
    )
    before = F.lag("now").over(Window.partitionBy("request_id").orderBy("day"))
    moves = F.array(F.struct(F.col("now").alias("s"), F.lit(1).alias("n")), F.struct(F.col("old").alias("s"), F.lit(-1).alias("n")))
    changes = latest.withColumn("old", before).select("day", F.inline(moves)).where("s IS NOT NULL")
    per_day = changes.groupBy("day", "s").agg(F.sum("n").alias("n"))
    per_day = per_day.groupBy("day").agg(F.map_from_entries(F.collect_list(F.struct("s", "n"))).alias("changes"))
    listed = per_day.withColumn("all", texts.agg(F.collect_set("request_status")).scalar())
    listed = listed.select("day", "changes", F.explode("all").alias("request_status"))
    change = F.coalesce(F.try_element_at("changes", F.col("request_status")), F.lit(0))
    standing = F.sum(change).over(Window.partitionBy("request_status").orderBy("day"))
    return listed.select("day", "request_status", standing.alias("standing"))
