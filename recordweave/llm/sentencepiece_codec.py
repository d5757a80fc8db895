"""SentencePiece encoding and decoding through the tokenizers library.

The model file is parsed and rebuilt as a tokenizers pipeline: normaliser, metaspace
marker, pieces with their scores, and byte fallback.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from recordweave.llm.blocks import schema_with, small_tables, with_columns

#: Stands for a space inside pieces.
MARK = "▁"
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6


def rebuilt_tokenizer(path: str):
    """A `tokenizers.Tokenizer` with the pieces and rules of a SentencePiece model file."""
    from sentencepiece.sentencepiece_model_pb2 import ModelProto
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers

    model = ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    pieces, rules = [(p.piece, p.score, p.type) for p in model.pieces], model.normalizer_spec
    unknown = next(i for i, (_, _, kind) in enumerate(pieces) if kind == UNKNOWN)
    fallback = model.trainer_spec.byte_fallback
    if model.trainer_spec.model_type == model.trainer_spec.BPE:
        ids = {piece: i for i, (piece, _, _) in enumerate(pieces)}
        text = {piece: score for piece, score, kind in pieces if kind in (NORMAL, USER_DEFINED)}
        merges = [
            (-score, ids[piece[:i]], ids[piece[i:]], piece[:i], piece[i:])
            for piece, score in text.items()
            for i in range(1, len(piece))
            if piece[:i] in text and piece[i:] in text
        ]
        core = models.BPE(
            ids,
            [(left, right) for *_, left, right in sorted(merges)],
            unk_token=pieces[unknown][0],
            fuse_unk=True,
            byte_fallback=fallback,
        )
    else:
        core = models.Unigram([(piece, score) for piece, score, _ in pieces], unknown, fallback)
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if rules.add_dummy_prefix:
        steps.append(normalizers.Prepend(MARK))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()]
        + ([decoders.Strip(" ", 1, 0)] if rules.add_dummy_prefix else [])
    )
    return tokenizer


@functools.cache
def _codec(path: str, threads: int):
    os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
    from sentencepiece import SentencePieceProcessor

    return rebuilt_tokenizer(path), SentencePieceProcessor(model_file=path)


def with_piece_ids(docs: DataFrame, model: str, text_col: str = "text", threads: int = 2) -> DataFrame:
    """``docs`` with ``ids``, the ``decoded`` text and ``parity``.

    ``ids`` has no begin or end marks. ``parity`` tells whether the SentencePiece
    library itself gives the same ids; it is checked for every text. A NULL text counts
    as empty and has no ids. ``model`` is a path that every executor can read.
    """

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, original = _codec(model, threads)
        for rows in small_tables(batches):
            texts = [text or "" for text in rows.column(text_col).to_pylist()]
            ids = [found.ids for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            same = [own == theirs for own, theirs in zip(ids, original.encode(texts, num_threads=threads))]
            yield from with_columns(
                rows,
                [],
                ids=pa.array(ids, pa.list_(pa.int32())),
                decoded=pa.array(tokenizer.decode_batch(ids), pa.string()),
                parity=pa.array(same, pa.bool_()),
            ).to_batches()

    return docs.mapInArrow(add, schema_with(docs, [], ids="array<int>", decoded="string", parity="boolean"))
