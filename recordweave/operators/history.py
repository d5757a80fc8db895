"""Periods in which the attributes of a key stayed the same."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_periods(moments: DataFrame, key: str, time: str, attributes: Sequence[str]) -> DataFrame:
    """``key``, ``valid_from``, ``valid_to`` and the attributes, one row per longest unchanged period.

    ``moments`` has one row per key and time. An attribute is a struct with a
    ``value``, or NULL where that moment did not set it; before it is first set, it
    is NULL. The last period of a key has no end.

    What held before each day is carried over a table of one row per key and day, so
    a key with most of the rows is spread over its days.
    """
    dated = moments.withColumn("_day", F.to_date(time))
    set_at = [F.max_by(a, F.when(F.col(a).isNotNull(), F.col(time))).alias(a) for a in attributes]
    days = Window.partitionBy(key).orderBy("_day")
    before = days.rowsBetween(Window.unboundedPreceding, -1)
    carried = dated.groupBy(key, "_day").agg(*set_at).select(
        key,
        "_day",
        F.when(
            F.row_number().over(days) > 1,
            F.struct(*[F.last(a, ignorenulls=True).over(before)["value"].alias(a) for a in attributes]),
        ).alias("_carried"),
    )
    in_day = Window.partitionBy(key, "_day").orderBy(time)
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def held(a: str):
        own = F.last(a, ignorenulls=True).over(so_far)
        return F.when(own.isNotNull(), own["value"]).otherwise(F.col("_carried")[a]).alias(a)

    states = dated.join(carried, [key, "_day"]).select(
        key, "_day", time, "_carried", F.struct(*[held(a) for a in attributes]).alias("_state")
    )
    previous = F.coalesce(F.lag("_state").over(in_day), F.col("_carried"))
    starts = states.withColumn("_previous", previous).where("_previous IS NULL OR NOT (_previous <=> _state)")
    next_day = F.lead("_first").over(days)
    later = starts.groupBy(key, "_day").agg(F.min(time).alias("_first")).select(key, "_day", next_day.alias("_later"))
    return starts.join(later, [key, "_day"]).select(
        key,
        F.col(time).alias("valid_from"),
        F.coalesce(F.lead(time).over(in_day), "_later").alias("valid_to"),
        *[F.col("_state")[a].alias(a) for a in attributes],
    )
