"""Spelling variants: words that differ by one letter, and the usual form of each.

A word is a binary vector of its letters, with a place for the first, second and later
use of each. One letter inserted, deleted or replaced changes at most two places. The
places are dealt into `PARTS` parts, so any two near words agree in all but two of them;
every choice of the other parts is a signature. One edit also leaves one half of a word as
it was, and each signature holds the first or the last half. Words are joined by equal
signatures and then compared in full.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts of the letter vectors. More parts give more signatures with fewer words each.
PARTS = 4
#: Letters are added up by so many bits of their hash, which no word is long enough to exceed.
_BITS = (1 << 40) - 1


def common_words(words: DataFrame, word_col: str = "word", min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """Distinct ``word`` values that occur often enough, with their count ``n``. NULL is no word."""
    long_enough = words.where(F.length(word_col) >= min_letters).groupBy(F.col(word_col).alias("word"))
    return long_enough.agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _part_sum(letters: Column, part: int) -> Column:
    """The hashes of a word's letters that fall into one part, added up."""
    own = F.filter(letters, lambda letter: F.pmod(letter, F.lit(PARTS)) == part)
    return F.aggregate(own, F.lit(0).cast("bigint"), lambda total, letter: total + letter.bitwiseAND(_BITS))


def with_signatures(words: DataFrame) -> DataFrame:
    """``words`` with a row for each ``signature``; words one edit apart share at least one."""
    hashes = F.transform(F.split("word", ""), lambda letter: F.xxhash64(letter))
    summed = words.withColumn("_sums", F.array(*[_part_sum(hashes, part) for part in range(PARTS)]))
    # half of the shorter word: this one or one with a letter less
    halves = [
        half
        for shorter in (F.length("word"), F.length("word") - 1)
        for size in [F.floor(shorter / 2).cast("int")]
        for half in (F.concat(F.lit("<"), F.substr("word", F.lit(1), size)), F.concat(F.lit(">"), F.right("word", size)))
    ]
    kept = combinations(range(PARTS), PARTS - 2)
    keys = [
        F.xxhash64(half, F.lit(number), *[F.col("_sums")[part] for part in parts])
        for number, parts in enumerate(kept)
        for half in halves
    ]
    return summed.withColumn("signature", F.explode(F.array_distinct(F.array(*keys)))).drop("_sums")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of distinct ``word`` values one inserted, deleted or replaced letter apart, each pair once.

    The pairs are ``word`` and ``other`` with their counts ``n`` and ``other_n``.
    """
    signed = with_signatures(words.select("word", "n"))
    others = signed.select("signature", F.col("word").alias("other"), F.col("n").alias("other_n"))
    one_edit = (F.col("word") < F.col("other")) & (F.levenshtein("word", "other", 1) == 1)
    return signed.join(others, "signature").where(one_edit).drop("signature").distinct()


def with_usual_forms(words: DataFrame) -> DataFrame:
    """Each ``word`` with its near words' number ``n_near``, its ``form``, ``form_n`` and ``root``.

    ``words`` has distinct words with their counts ``n``; NULL is left out. A word's form is its
    most frequent near word (of equals the first in code-point order), if that one is at
    least twice as frequent, else NULL. The root is the last form reached by following forms.
    """
    known = words.where("word is not null").select("word", "n").checkpoint()
    pairs = near_words(known)
    sides = F.array(
        F.struct("word", F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("word")).alias("near")),
        F.struct(F.col("other").alias("word"), F.struct((-F.col("n")).alias("rank"), F.col("word")).alias("near")),
    )
    best = pairs.select(F.inline(sides)).groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    found = known.join(best, "word", "left")
    usual = -F.col("near.rank") >= 2 * F.col("n")
    formed = found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, F.col("near.word")).alias("form"), F.when(usual, -F.col("near.rank")).alias("form_n"),
    ).checkpoint()
    roots = _last_forms(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` with every chain of forms followed to its end.

    Each turn doubles the steps taken. Forms grow in frequency, so chains are short and
    have no cycles.
    """
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = forms.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further")
        moved = moved.checkpoint()
        forms = moved.select("word", "root")
        if moved.where("further is not null").isEmpty():
            return forms
