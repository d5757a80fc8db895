"""Reading name/value field lists.

A feed record is ``ARRAY<STRUCT<name, value, number>>`` in wire order. A JSON
string arrives in ``value``, a JSON integer in ``number``; both NULL means the
field came without a value. Names can repeat, and the last copy is the newest,
so the list is read with higher-order functions rather than turned into a map
(``map_from_entries`` would fail on a repeat). All of this is a projection:
no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordweave.functions._util import as_col


def last_field(fields, name: str) -> Column:
    """The last entry called ``name``, or NULL when the name is absent."""
    matches = F.filter(as_col(fields), lambda f: f["name"] == F.lit(name))
    return F.try_element_at(matches, F.lit(-1))


def entry_text(entry) -> Column:
    """Text of one entry: its string arm, else its integer arm as decimal text."""
    e = as_col(entry)
    return F.coalesce(e["value"], e["number"].cast("string"))


def field_text(fields, name: str, valueless: str = "null") -> Column:
    """Text of the last field called ``name``.

    An absent name gives NULL. A field present without a value gives NULL by
    default, or '' with ``valueless="empty"``.
    """
    entry = last_field(fields, name)
    text = entry_text(entry)
    if valueless == "null":
        return text
    if valueless == "empty":
        return F.when(entry.isNotNull(), F.coalesce(text, F.lit("")))
    raise ValueError(f"valueless must be 'null' or 'empty', not {valueless!r}")


def value_kind(entry) -> Column:
    """'string', 'integer' or 'null': which arm of an entry arrived."""
    e = as_col(entry)
    return (
        F.when(e["value"].isNotNull(), F.lit("string"))
        .when(e["number"].isNotNull(), F.lit("integer"))
        .otherwise(F.lit("null"))
    )
