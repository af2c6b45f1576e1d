"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

A rank file lists byte strings with their merge rank (base64, one pair a line). The
model is serialised from it directly, without training: each byte string becomes a
piece with one character per byte, scored by its negative rank, under the identity
normaliser. Sentencepiece then merges the best-scored adjacent pair first, the leftmost
on ties, which is the rank file's own merge order. Pre-tokens (matches of the split
pattern) are encoded separately and never merge with each other.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import regex
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# How texts are split into pre-tokens: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Encoded pre-tokens that a worker remembers; beyond it the memory starts anew.
REMEMBERED = 400_000
# Longer pre-tokens are encoded each time, so that the memory stays small.
REMEMBERED_BYTES = 64

# A byte is written as the character of the same code; pieces can't hold the null character.
NULL, WRITTEN_NULL = "\x00", "\u0100"


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte strings of a rank file with their ranks."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


def written(raw: bytes) -> str:
    """Bytes in the model's alphabet."""
    return raw.decode("latin-1").replace(NULL, WRITTEN_NULL)


def build_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the positions in rank order.

    The unknown piece, which every model must have, comes last; byte-level pieces
    leave it unused.
    """
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()
    for token, rank in sorted(ranks.items(), key=lambda pair: pair[1]):
        model.pieces.add(piece=written(token), score=-float(rank), type=pb.ModelProto.SentencePiece.NORMAL)
    model.pieces.add(piece="<unk>", score=0.0, type=pb.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = pb.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class Codec(dict):
    """Encodes and decodes texts; as a dict it remembers short pre-tokens' packed ids."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        if missing := [b for b in range(256) if bytes([b]) not in ranks]:
            raise ValueError(f"the vocabulary lacks single bytes: {missing[:5]}")
        self._packed = [rank.to_bytes(4, "little") for rank in sorted(ranks.values())]
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._model = sentencepiece.SentencePieceProcessor(model_proto=build_model(ranks))
        self._split = regex.compile(SPLIT_PATTERN)
        # A pre-token that is itself in the vocabulary is one token, also where merging
        # its bytes would stop short of it.
        self._whole = ranks

    def __missing__(self, pretoken: str) -> bytes:
        raw = pretoken.encode("utf-8")
        if (rank := self._whole.get(raw)) is not None:
            packed = rank.to_bytes(4, "little")
        else:
            packed = b"".join(map(self._packed.__getitem__, self._model.encode(written(raw))))
        if len(raw) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED:
                self.clear()
            self[pretoken] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self._split.findall(text or "")))

    def decode(self, ids: bytes | None) -> bytes:
        """The bytes that packed ``ids`` stand for."""
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids or b"", dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(name: str) -> Codec:
    return Codec(read_ranks(SparkFiles.get(name)))


def _ship(spark: SparkSession, ranks_path: str) -> str:
    """Sends the rank file to every executor, late joiners included; returns its name there."""
    spark.sparkContext.addFile(ranks_path)
    return os.path.basename(ranks_path)


def encoded(spark: SparkSession, text: Column, ranks_path: str) -> Column:
    """The token ids of ``text`` as binary: little-endian unsigned 32-bit integers.

    Whole texts are encoded, without special tokens: their strings are ordinary text.
    NULL and empty texts give no ids (an empty binary).
    """
    name = _ship(spark, ranks_path)
    return F.udf(lambda value: _codec(name).encode(value), "binary")(text)


def decoded(spark: SparkSession, ids: Column, ranks_path: str) -> Column:
    """The UTF-8 bytes that packed token ids stand for; NULL ids give an empty binary."""
    name = _ship(spark, ranks_path)
    return F.udf(lambda value: _codec(name).decode(value), "binary")(ids)
