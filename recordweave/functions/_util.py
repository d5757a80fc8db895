"""Small helpers shared by the column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(col) -> Column:
    """Accept a column name or a ``Column``."""
    return F.col(col) if isinstance(col, str) else col


def named(name: str) -> Column:
    """The column called exactly ``name``, which may hold dots and other marks."""
    return F.col("`" + name.replace("`", "``") + "`")
