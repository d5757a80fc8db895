"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur. For every sample, each
word draws two gamma variates and a uniform one from hashes of the word, which turn
its weight into a level and a score; the lowest score picks the word. Two texts pick
the same word at the same level with the probability of their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space, which separates words.
BLANKS = " \t\n\x0b\x0c\r"
#: Samples in a fingerprint; a likeness is off by up to 0.09 (standard deviation).
SAMPLES = 32
#: Bits of a sample that are kept in the fingerprint; unequal samples agree by chance once in 65,536.
_KEPT_BITS = 16


def _uniform(bits: Column, shift: int) -> Column:
    """A number between 0 and 1 from 32 bits of a hash."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND(0xFFFFFFFF) + 0.5) / F.lit(2.0**32)


def _draw(term: Column, log_weight: Column, sample: int) -> Column:
    """The score of a weighted term, with a hash of term and level in the low bits.

    The smallest value over all terms is the text's sample.
    """
    first, second = F.xxhash64(term, F.lit(2 * sample)), F.xxhash64(term, F.lit(2 * sample + 1))
    step = -F.ln(_uniform(first, 0) * _uniform(first, 32))
    chance = -F.ln(_uniform(second, 0) * ((F.shiftrightunsigned(second, 48) + 0.5) / F.lit(2.0**16)))
    shift = F.shiftrightunsigned(second, 32).bitwiseAND(0xFFFF) / F.lit(2.0**16)
    level = F.floor(log_weight / step + shift)
    score = F.ln(chance) - step * (level - shift + 1)
    mark = F.xxhash64(term, level).bitwiseAND((1 << _KEPT_BITS) - 1)
    return (score * F.lit(2.0**38)).cast("bigint") * (1 << _KEPT_BITS) + mark


def weighted_fingerprints(texts: DataFrame, ids: list[str], text_col: str = "text") -> DataFrame:
    """The ``ids`` and the ``fingerprint`` (hexadecimal text) of each text.

    Equal texts have equal fingerprints. A NULL or blank text is one empty word. Texts
    that share their ids count as one text with the words of all. The result is
    partitioned by ``ids``; texts that already are need no shuffle.
    """
    words = F.split(F.btrim(F.coalesce(text_col, F.lit("")), F.lit(BLANKS)), f"[{BLANKS}]+")
    terms = texts.select(*ids, F.explode(words).alias("_word")).groupBy(*ids, "_word").agg(F.count("*").alias("_n"))
    terms = terms.select(*ids, F.xxhash64("_word").alias("_term"), F.ln("_n").alias("_log_weight"))
    draws = [F.min(_draw(F.col("_term"), F.col("_log_weight"), i)).alias(f"_{i}") for i in range(SAMPLES)]
    kept = [F.lpad(F.hex(F.col(f"_{i}").bitwiseAND((1 << _KEPT_BITS) - 1)), 4, "0") for i in range(SAMPLES)]
    return terms.groupBy(*ids).agg(*draws).select(*ids, F.lower(F.concat(*kept)).alias("fingerprint"))


def likeness(left: str, right: str) -> Column:
    """Share of equal samples in two fingerprint columns: an estimate of the texts' similarity."""
    same = [F.substring(left, i, 4) == F.substring(right, i, 4) for i in range(1, 4 * SAMPLES, 4)]
    total = same[0].cast("int")
    for equal in same[1:]:
        total = total + equal.cast("int")
    return total / F.lit(float(SAMPLES))
