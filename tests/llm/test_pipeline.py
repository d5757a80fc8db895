"""The corpus pipeline over the small documents table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from recordweave.session import read_table


def test_stages_keep_the_columns_and_act_on_the_texts(spark, small_tables):
    docs = read_table(spark, small_tables, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_tables).checkpoint()
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] == counts[2] > counts[3] == counts[4] > 0.5 * counts[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_tables)
    assert packed.select("doc_id").distinct().count() == counts[-1]
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_repeated_and_null_ids_keep_one_copy_of_each_text(spark, small_tables):
    rng = np.random.default_rng(3)
    # made-up words, so that no two texts are alike
    texts = [" ".join("".join(rng.choice([*"abcdefghij"], 6)) for _ in range(200)) for _ in range(5)]
    a, b, c, d, e = texts
    rows = [(1, a), (1, a), (None, b), (None, c), (None, c), (None, d), (2, d), (3, e)]
    docs = spark.createDataFrame([(*row, "en", "web") for row in rows], "doc_id bigint, text string, lang string, source string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_tables).checkpoint()
    left = [(row.text, row.doc_id) for row in docs.collect()]
    assert sorted(left, key=str) == sorted([(a, 1), (b, None), (c, None), (d, 2), (e, 3)], key=str)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_tables)
    assert {row.doc_id for row in packed.collect()} == {1, 2, 3, None}


def test_passages_of_over_fifty_words_do_not_stay_twice(spark, small_tables):
    rng = np.random.default_rng(8)

    def prose(words: int) -> str:
        """Made-up words, so that only planted passages repeat."""
        return " ".join("".join(rng.choice([*"aeinorst"], rng.integers(3, 8))) for _ in range(words))

    passages = [prose(51) for _ in range(6)]
    assert all(250 < len(passage) < 400 for passage in passages)
    texts = [f"{prose(90)} {passages[i % 6]} {prose(90)}" for i in range(24)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    left = {row.doc_id: row.text for row in corpus_pipeline.drop_repeated_passages(spark, docs, small_tables).collect()}
    for i, text in enumerate(texts):
        assert passages[i % 6][10:-10] not in left[i]
        assert left[i][:400] == text[:400] and left[i][-400:] == text[-400:]


def test_empty_tables_pass_through_all_stages(spark, small_tables):
    docs = read_table(spark, small_tables, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_tables).checkpoint()
        assert docs.count() == 0
