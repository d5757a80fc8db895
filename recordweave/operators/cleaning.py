"""Cleaned views: apply a chosen cleaner and alias to each column of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordweave.functions import text

#: The postal cleaning view: (output alias, cleaner, source column).
POSTAL_VIEW_SPEC = (
    ("COLUMN1", text.clean_general, "column1"),
    ("COLUMN2", text.clean_general, "column2"),
    ("DATE_ONLY", text.date_prefix, "datetime_column"),
    ("COLUMN3", text.clean_address, "column3"),
    ("COLUMN4", text.clean_city, "column4"),
    ("COLUMN5", text.clean_state, "column5"),
    ("ZIP5", text.clean_zip5, "column6"),
    ("ZIP4", text.clean_zip4, "column7"),
)


def clean_table(df: DataFrame, spec, view_name: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """One ``select`` applying each cleaner under its alias; optionally registered as a view.

    ``spec`` is a sequence of ``(alias, cleaner, column)``; ``keep`` columns
    pass through first. A projection only: no shuffle.
    """
    cleaned = df.select(*[F.col(k) for k in keep], *[fn(c).alias(alias) for alias, fn, c in spec])
    if view_name:
        cleaned.createOrReplaceTempView(view_name)
    return cleaned
