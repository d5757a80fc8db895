"""From raw documents to packed training sequences, one stored table per stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. `run` writes
each result as Parquet below the shared checkpoint folder and reads it back for the
next stage, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.llm.common_lines import drop_common_lines
from recordweave.llm.packing import pack
from recordweave.llm.quality import with_quality
from recordweave.llm.queries import CONTEXT, WORD_TOKENIZER, tokenizer_path
from recordweave.llm.repeats import remove_repeats
from recordweave.llm.simhash import near_duplicate_groups
from recordweave.session import fresh_dir, read_table


#: A passage of over 50 words has at least about so many bytes in the languages at hand; 400 would spare many.
PASSAGE_BYTES = 250


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the character count of the changed text where there is one."""
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.length("text").cast(kind))
    return changed.select(docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules. Each row is judged on its own; one with a NULL text goes."""
    return with_quality(docs).where("kept").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that many documents share from all but one of them; a NULL text becomes empty."""
    return _with_text(docs, drop_common_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id, a NULL id last.

    Ids may be NULL or repeated. Rows are therefore numbered, and stored with their
    numbers, so that every later read of them sees the same ones.
    """
    path = fresh_dir(spark, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col("_row").alias("row"))
    groups = near_duplicate_groups(numbered.select(rank.alias("rank"), "text"), id_col="rank")
    first = groups.where("rank.row = component_id.row").select(F.col("rank.row").alias("_row"))
    return numbered.join(first, "_row", "left_semi").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of `PASSAGE_BYTES` that occur more than once, from every text.

    A character cut in half becomes U+FFFD; a NULL text becomes empty.
    """
    left = remove_repeats(docs, width=PASSAGE_BYTES)
    return _with_text(docs, left.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining texts into training sequences. Rows that repeat an id are packed each on their own."""
    return pack(docs, tokenizer_path(WORD_TOKENIZER), window=CONTEXT)


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order, from the ``documents`` table to packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = fresh_dir(spark, f"corpus-{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
