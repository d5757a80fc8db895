"""Contacts entered more than once under different spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordweave.functions.text import ADDRESS_REPLACEMENTS, clean_general
from recordweave.operators.components import smallest_reachable

_SPELLING = ["_name", "_city", "_address"]


def full_address(col: str) -> Column:
    """A cleaned address with abbreviated street words written out; words are separated by spaces."""
    address = clean_general(col)
    for short, long in ADDRESS_REPLACEMENTS:
        address = F.regexp_replace(address, f"(?<![^ ]){short}(?![^ ])", long)
    return address


def match_contacts(entries: DataFrame, max_edits: int = 2) -> DataFrame:
    """Each entry's ``contact_id``, the smallest entry id of its contact, and the contact's ``entries``.

    Two entries match when their cleaned names and cities are equal, their addresses
    hold the same digits, and at most ``max_edits`` single-character edits lead from
    one address to the other; matches chain. An entry without name, address or city
    is a contact of its own.

    Equal spellings are one row before any comparison, so a contact entered very
    often costs no more than one entered once; only different addresses of
    one name, city and house number are compared.
    """
    cleaned = entries.select(
        "entry_id",
        clean_general("full_name").alias("_name"),
        clean_general("city").alias("_city"),
        full_address("address").alias("_address"),
    )
    complete = (F.col("_name") != "") & (F.col("_city") != "") & (F.col("_address") != "")
    spellings = (
        cleaned.where(complete)
        .groupBy(*_SPELLING)
        .agg(F.min("entry_id").alias("node"), F.count("*").alias("n"))
        .withColumn("_digits", F.regexp_replace("_address", "[^0-9]", ""))
        .checkpoint()
    )
    other = spellings.select("_name", "_city", "_digits", F.col("_address").alias("_other"), F.col("node").alias("b"))
    edits = F.levenshtein("_address", "_other", max_edits)
    links = spellings.join(other, ["_name", "_city", "_digits"]).where((F.col("node") > F.col("b")) & (edits >= 0))
    roots = smallest_reachable(links.select(F.col("node").alias("a"), "b"))
    named = spellings.join(roots, "node", "left").withColumn("contact_id", F.coalesce("root", "node"))
    sizes = named.groupBy("contact_id").agg(F.sum("n").alias("entries"))
    labels = named.join(sizes, "contact_id").select(*_SPELLING, "contact_id", "entries")
    matched = cleaned.where(complete).join(labels, _SPELLING).select("entry_id", "contact_id", "entries")
    alone = cleaned.where(~complete).select(
        "entry_id", F.col("entry_id").alias("contact_id"), F.lit(1).cast("bigint").alias("entries")
    )
    return matched.unionByName(alone)
