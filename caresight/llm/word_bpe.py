"""Token ids of a tokenizer file whose tokens never span white space.

The file is one of the tokenizers library, which does all the encoding: its normaliser,
its splitter and its merges. What it finds for a word is remembered, so that a frequent
word costs one look-up, and new words are encoded together.
"""

from __future__ import annotations

import os
from functools import lru_cache
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Characters of words that a worker remembers; beyond it the memory starts anew.
REMEMBERED = 8_000_000
# Characters of text that are split together, or one text if it is longer.
TOGETHER = 4_000_000


def _simplified(text: str) -> str:
    """A text with the same ids whose words repeat more often: in lower case, on one line.

    Lower case is left to the tokenizer where Python's could differ from it: with a final
    sigma, or with marks that combine only with small letters.
    """
    text = text.replace("\n", " ")
    lower = text.lower()
    same = "\u03a3" not in text and is_normalized("NFC", text) and is_normalized("NFC", lower)
    return lower if same else text


class Encoder:
    """Encodes texts and remembers the packed ids of words, which blanks end."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.encode_special_tokens = True
        self._tokenizer = tokenizer
        vocabulary, suffix = tokenizer.get_vocab(), tokenizer.model.end_of_word_suffix
        self._ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._known: dict[str, bytes] = {}
        self._size = 0

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _learn_letters(self, words: list[str]) -> None:
        """Encodes words of letters alone in one call; each is one run of merged tokens."""
        ids = self._ids(" ".join(words))
        edges = [0, *(4 * np.flatnonzero(self._ends[ids]) + 4).tolist()]
        raw = ids.tobytes()
        if len(edges) == len(words) + 1:
            self._known.update((w, raw[a:b]) for w, a, b in zip(words, edges, edges[1:]))
        else:  # the tokenizer splits one of them after all
            self._known.update((w, self._ids(w).tobytes()) for w in words)

    def _learn(self, words: list[str]) -> None:
        letters = [w for w in words if w.isalpha()]
        self._learn_letters(letters)
        self._known.update((w, self._ids(w).tobytes()) for w in set(words).difference(letters))
        self._size += sum(map(len, words))

    def _found(self, words: list[str]) -> list[bytes]:
        """The ids of different words. Marks at the end of a word are a run of tokens of
        their own, so that the word is remembered without them."""
        if self._size > REMEMBERED:
            self._known, self._size = {}, 0
        known = self._known
        cores = [w if w in known or not (core := w.rstrip(punctuation)).isalpha() else core for w in words]
        marks = [w[len(core):] for w, core in zip(words, cores)]
        self._learn([part for part in {*cores, *marks} if part not in known])
        return [known[core] + known[end] if end else known[core] for core, end in zip(cores, marks)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = pc.split_pattern(pa.array([_simplified(text or "") for text in texts], pa.large_string()), " ")
        words = split.flatten().dictionary_encode()
        # The ids of all different words stand in one row, from which each text takes its own.
        packed = self._found(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids = np.frombuffer(b"".join(packed), dtype="<u4")
        sizes = np.fromiter(map(len, packed), dtype=np.int64, count=len(packed)) // 4
        places, taken = words.indices.to_numpy(), np.cumsum(sizes) - sizes
        ends = np.concatenate([[0], np.cumsum(sizes[places])])
        found = ids[np.arange(ends[-1]) + np.repeat(taken[places] - ends[:-1], sizes[places])].tobytes()
        edges = (4 * ends[split.offsets.to_numpy()]).tolist()
        return [found[a:b] for a, b in zip(edges, edges[1:])]


@lru_cache(maxsize=2)
def _encoder(name: str) -> Encoder:
    return Encoder(Tokenizer.from_file(SparkFiles.get(name)))


def encoded(spark: SparkSession, text: Column, path: str, end: int | None = None) -> Column:
    """The token ids of each whole text as binary: little-endian unsigned 32-bit integers.

    The strings of special tokens are ordinary text. ``end`` is appended to every text's
    ids. NULL and empty texts have no ids but that.
    """
    spark.sparkContext.addFile(path)
    name = os.path.basename(path)
    last = b"" if end is None else end.to_bytes(4, "little")

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        encoder, found = _encoder(name), []
        groups = texts.str.len().fillna(0).cumsum() // TOGETHER
        for _, some in texts.groupby(groups.to_numpy()):
            found += [ids + last for ids in encoder.encode(some.tolist())]
        return pd.Series(found, dtype=object)

    return encode(text)
