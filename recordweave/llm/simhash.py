"""Near-duplicate groups by SimHash, found through multi-index hashing.

A fingerprint is the bitwise majority of a text's word-shingle hashes. To link
fingerprints that differ in at most two bits, each of the two 32-bit segments is
varied by up to one bit, at most one bit in all. Two fingerprints are within two
bits of each other exactly when they share one of these 65 lookup keys. A key holds
at most 65 distinct fingerprints, so no bucket grows with the data, and chaining
each to the smallest one of its key keeps every group connected without listing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordweave.llm.blocks import schema_with, small_tables, with_columns
from recordweave.operators.components import smallest_reachable

_SEED = 42
#: Shingle hashes are summed in pieces of so many, which bounds memory for very long texts.
_PIECE = 1 << 16


def simhash(text: str, shingle_words: int) -> int:
    """64-bit SimHash of a text, as a signed integer.

    ASCII letters are lower-cased and words are split at ASCII white space. Shingles
    count as often as they occur; a text with fewer words is one shingle; a text
    without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate(([0], ends[:-1])).tolist()
    stops = (ends[shingle_words - 1 :] - 1).tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], _SEED) for a, b in zip(starts, stops)), np.uint64, len(stops))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _PIECE):
        piece = hashes[at : at + _PIECE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(piece, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_simhash(docs: DataFrame, text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` with ``fingerprint`` (long) in place of the text. A NULL text counts as empty."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in small_tables(batches):
            prints = [simhash(text or "", shingle_words) for text in rows.column(text_col).to_pylist()]
            yield from with_columns(rows, [text_col], fingerprint=pa.array(prints, pa.int64())).to_batches()

    return docs.mapInArrow(add, schema_with(docs, [text_col], fingerprint="bigint"))


def _lookup_keys(fingerprint: Column) -> Column:
    """The fingerprint with no bit, or one bit of either 32-bit segment, changed."""
    return F.array(fingerprint, *[fingerprint.bitwiseXOR(F.lit(1 << i if i < 63 else -(2**63))) for i in range(64)])


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints at most two bits apart.

    Not every such pair is listed, but any two are connected through the links.
    """
    keys = prints.select("fingerprint", F.explode(_lookup_keys(F.col("fingerprint"))).alias("lookup"))
    pairs = keys.withColumn("b", F.min("fingerprint").over(Window.partitionBy("lookup"))).where("fingerprint > b")
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("b"))) <= 2
    return pairs.where(near).select(F.col("fingerprint").alias("a"), "b").distinct()


def near_duplicate_groups(
    docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", shingle_words: int = 3
) -> DataFrame:
    """Each document's ``fingerprint`` and ``component_id``, the smallest id of its group.

    Documents are in one group when a chain of fingerprints with at most two
    differing bits joins them. Texts without words share fingerprint 0 and link like
    any other. Other columns than id and text are left out. A NULL id is never a
    group's id unless the group has no other.
    """
    prints = with_simhash(docs.select(id_col, text_col), text_col, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    groups = smallest_reachable(linked_fingerprints(distinct.select("fingerprint")))
    named = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        distinct["fingerprint"], "first_id", F.coalesce("root", distinct["fingerprint"]).alias("root")
    )
    firsts = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = named.join(firsts, "root").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(id_col, "fingerprint", "component_id")
