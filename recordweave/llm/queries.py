"""The operators applied to the whole ``documents`` table.

Each function takes the session and the folder of tables. Tokenizer files are read
from the folder that the environment variable TOKENIZER_DIR names, on every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.llm.common_lines import drop_common_lines
from recordweave.llm.license_scan import license_notices
from recordweave.llm.packing import pack
from recordweave.llm.quality import COUNTS, with_quality
from recordweave.llm.repeats import remove_repeats
from recordweave.llm.sentencepiece_codec import with_piece_ids
from recordweave.llm.sharding import shard_of, with_slots
from recordweave.llm.simhash import near_duplicate_groups
from recordweave.llm.token_counts import with_token_counts
from recordweave.llm.token_files import read_documents, write_token_files
from recordweave.session import fresh_dir, read_table

SHARDS = 8
#: Longest text, in tokens, that fits one training sequence.
CONTEXT = 2048
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _texts(spark: SparkSession, tables_dir: str, *more: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text", *more)


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, whether decoding restores its text, and parity."""
    ids = with_piece_ids(_texts(spark, tables_dir), tokenizer_path(PIECE_MODEL))
    restored = F.col("decoded") == F.coalesce("text", F.lit(""))
    return ids.select("doc_id", F.size("ids").alias("n_ids"), "ids", restored.alias("restored"), "parity")


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard of eight, its place there, and its shard of nine."""
    rows = _texts(spark, tables_dir).select(
        "doc_id",
        (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("bigint").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    dealt = rows.withColumn("shard", shard_of("doc_id", dict.fromkeys(range(SHARDS), 1.0)))
    placed = with_slots(dealt, "shard", ["doc_id", "size", "text_crc32"])
    return placed.withColumn("grown_shard", shard_of("doc_id", dict.fromkeys(range(SHARDS + 1), 1.0)))


def common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the lines that many documents share."""
    left = drop_common_lines(_texts(spark, tables_dir))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed one training sequence."""
    counted = with_token_counts(_texts(spark, tables_dir), tokenizer_path(WORD_TOKENIZER))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license notice in the documents, with its place."""
    return license_notices(_texts(spark, tables_dir))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash and the smallest document id of its near-duplicate group."""
    groups = near_duplicate_groups(_texts(spark, tables_dir))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur more than once."""
    left = remove_repeats(_texts(spark, tables_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences, with a checksum of their ids."""
    pieces = pack(_texts(spark, tables_dir, "source"), tokenizer_path(WORD_TOKENIZER), window=CONTEXT)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source"
    )


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's ids stand in compressed token files, and a checksum of the ids read back."""
    path = fresh_dir(spark, "token-files")
    write_token_files(_texts(spark, tables_dir), path, tokenizer_path(WORD_TOKENIZER))
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts, distances from the language, and the verdict on each document."""
    judged = with_quality(_texts(spark, tables_dir, "lang"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "class_distance", "word_distance")
