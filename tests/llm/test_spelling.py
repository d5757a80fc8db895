"""Near words and usual forms against a plain comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

from recordweave.llm.spelling import common_words, with_usual_forms


def cut(word: str) -> set[str]:
    return {word[:i] + word[i + 1 :] for i in range(len(word))}


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return a in cut(b) or b in cut(a)


def plain_forms(counts: dict[str, int]) -> set[tuple]:
    near = {word: [other for other in counts if one_edit_apart(word, other)] for word in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best is not None and counts[best] >= 2 * counts[word] else None
    rows = set()
    for word, form in forms.items():
        root = word
        while forms[root] is not None:
            root = forms[root]
        rows.add((word, form, root, counts[word], len(near[word]), counts.get(form)))
    return rows


def test_usual_forms_equal_a_plain_comparison(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abé😀", k=rng.randint(1, 7))) for _ in range(400)]
    words += ["color", "colour", "colours", "coluor", "letter", "leter", "lettre", "a", "b", ""]
    counts = {word: rng.choice([1, 1, 2, 3, 5, 8, 20, 20, 100, 1000]) for word in words}
    table = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n bigint").repartition(3)
    assert {tuple(row) for row in with_usual_forms(table).collect()} == plain_forms(counts)


def test_common_words_are_counted_and_short_or_rare_ones_left_out(spark):
    rows = ["apple"] * 3 + ["apples"] * 2 + ["pear"] * 9 + ["été__"] * 4 + [None] * 5
    found = common_words(spark.createDataFrame([(row, 1) for row in rows], "word string, n int"))
    assert Counter({row.word: row.n for row in found.collect()}) == Counter({"apple": 3, "été__": 4})


def test_no_words(spark):
    assert with_usual_forms(spark.createDataFrame([], "word string, n bigint")).collect() == []
