"""Small tables of texts that the tests make up, with every odd case in them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, kept string, N_Lines int"


def odd_texts(seed: int = 7) -> list[str | None]:
    """Prose from few words, copies, near copies, shared passages, repeats, and odd texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(120)]

    def prose(words: int) -> str:
        return "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", ", ", "\n"]) for _ in range(words))

    shared, line = prose(150), "  This Line stands in many of the texts, " + "x" * 20
    texts: list[str | None] = [prose(rng.randint(5, 400)) for _ in range(30)]
    texts += [prose(40) + shared + prose(30) for _ in range(6)]
    texts += [prose(10) + "\n" + (line if i % 2 else line.upper() + "\t") + "\n" + prose(10) for i in range(7)]
    texts += [texts[3]] * 3 + [texts[4] + " more", texts[5].replace("a", "b", 1)]
    texts += [None, None, "", "", " ", "\n\n", "one", "ab " * 300, "a" * 1500, "🎉" * 250, prose(9000)]
    texts += ["nul\x00 \x1c odd\x85blanks  ΟΔΟΣ", "<|endoftext|> and <s> in a text", "$$$ ### | | |"]
    return texts


def table(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """A documents table with NULLs everywhere and columns named like results."""
    rows = [
        (i, text, [None, "en", "fr", "xx"][i % 4], ["hot", "hot", None, f"s{i % 5}"][i % 4], None if i % 3 else "old", i)
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
