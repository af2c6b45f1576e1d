"""Toxic spans and document scores from a linear-chain conditional random field.

Only documents carry labels, so the labelled tokens are derived first: a word part
(the whole word, a beginning or an ending) that occurs in toxic documents far more
often than chance allows marks the words that have it, in toxic documents only. The
field learns from those tokens which word parts and which neighbours make a word
toxic. Its forward-backward marginals give every word of a text a probability; the
largest is the document's score, and words at or above one half form the spans.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Words of a text are tagged in chains of this many.
CHAIN = 64
# Chains that training works on at a time.
CHAINS = 2048
# Word scores that a worker remembers; beyond it the memory starts anew.
REMEMBERED = 400_000
# Characters of text that are tagged together, or one text if it is longer.
TOGETHER = 2_000_000
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")


@dataclass(frozen=True)
class Settings:
    """``toxic_texts``, ``clean_texts`` and ``longest`` (characters a text) bound the training sample."""

    toxic_texts: int = 500
    clean_texts: int = 2000
    longest: int = 20_000
    rounds: int = 40
    step: float = 0.3
    decay: float = 1e-4
    seed: int = 11


def words(text: str | None) -> list[str]:
    return (text or "").lower().split()


def parts(word: str) -> list[str]:
    """What the field sees of a word: itself, its beginnings of 3 to 6 letters, its ending."""
    core = _EDGES.sub("", word)
    if not core:
        return []
    return [f"={core}", f"{core[-3:]}$", *(f"^{core[:n]}" for n in range(3, 1 + min(6, len(core))))]


def in_chains(values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the tokens in a (CHAIN, chains) matrix read row by row, and each text's first chain."""
    chains = np.maximum(1, -(-lengths // CHAIN))
    first = np.concatenate([[0], np.cumsum(chains)])
    within = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    column = np.repeat(first[:-1], lengths) + within // CHAIN
    return (within % CHAIN) * first[-1] + column, first


class _Remembered(dict):
    """Word scores of a field, computed when first asked for."""

    def __init__(self, field: Field):
        super().__init__()
        self._field = field

    def __missing__(self, word: str) -> float:
        return self._field.word_score(word)


class Field:
    """Two tags, clean and toxic. ``links`` holds the log weights of clean-toxic,
    toxic-clean and toxic-toxic neighbours against clean-clean ones."""

    def __init__(self, weights: dict[str, float], bias: float, links: np.ndarray):
        self.weights, self.bias, self.links = weights, bias, links
        self._known = _Remembered(self)

    def __reduce__(self):
        return Field, (self.weights, self.bias, self.links)

    def word_score(self, word: str) -> float:
        """The log odds that a word has by itself."""
        if len(self._known) > REMEMBERED:
            self._known.clear()
        score = self._known[word] = self.bias + sum(self.weights.get(p, 0.0) for p in parts(word))
        return score

    def marginals(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The probability of being toxic for every word of every text."""
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        scores = np.fromiter(map(self._known.__getitem__, chain.from_iterable(texts)), np.float64, int(lengths.sum()))
        places, first = in_chains(scores, lengths)
        matrix = np.full(CHAIN * first[-1], -30.0)
        matrix[places] = scores
        tagged = forward_backward(matrix.reshape(CHAIN, -1), self.links)[0].ravel()[places]
        return np.split(tagged, np.cumsum(lengths)[:-1]) if len(texts) else []


def forward_backward(scores: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of the toxic tag for chains in columns, and each neighbour pair's
    probabilities of clean-toxic, toxic-clean and toxic-toxic.

    Messages are kept as odds (toxic against clean), which needs no scaling.
    """
    up, down, stay = np.exp(links)
    odds = np.exp(np.clip(scores, -30, 30))
    forward, backward = np.empty_like(odds), np.empty_like(odds)
    forward[0], backward[-1] = odds[0], 1.0
    for t in range(1, len(odds)):
        before = forward[t - 1]
        forward[t] = odds[t] * (up + before * stay) / (1 + before * down)
    for t in range(len(odds) - 2, -1, -1):
        after = odds[t + 1] * backward[t + 1]
        backward[t] = (down + stay * after) / (1 + up * after)
    both = forward * backward
    left, right = forward[:-1], odds[1:] * backward[1:]
    pairs = np.stack([up * right, down * left, stay * left * right])
    return both / (1 + both), pairs / (1 + pairs.sum(axis=0))


def _spread(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The places from ``starts[row]`` up to ``starts[row + 1]`` of all ``rows``."""
    n = starts[rows + 1] - starts[rows]
    return np.arange(n.sum()) + np.repeat(starts[rows] - np.cumsum(n) + n, n)


def _new_places(ids: np.ndarray, edges: np.ndarray, n_words: int) -> np.ndarray:
    """Whether each token stands between two neighbours for the first time, so that copies
    of a text don't count again."""
    before, after = np.roll(ids, 1) + 1, np.roll(ids, -1) + 1
    inner = edges[:-1][np.diff(edges) > 0]
    before[inner], after[inner - 1] = 0, 0
    placed = (before * (n_words + 1) + ids) * (n_words + 1) + after
    fresh = np.zeros(len(ids), dtype=bool)
    fresh[np.unique(placed, return_index=True)[1]] = True
    return fresh


def _marks(toxic: np.ndarray, clean: np.ndarray, base: float) -> np.ndarray:
    """Word parts whose share of toxic documents is beyond chance, by a Chernoff bound over
    all parts tried, given the number of documents of both kinds that each part is in."""
    total = np.maximum(toxic + clean, 1)
    share = toxic / total
    tried = (toxic >= 2) & (share > max(0.8, base))
    rest = np.where(share < 1, (1 - share) * np.log(np.maximum(1 - share, 1e-12) / (1 - base)), 0.0)
    surprise = total * (share * np.log(np.maximum(share, 1e-12) / base) + rest)
    return tried & (surprise >= np.log(max(1, tried.sum())))


def fit(toxic: list[list[str]], clean: list[list[str]], settings: Settings = Settings()) -> Field:
    """Trains the field on the tokens derived from two lists of documents.

    Word parts that only one document has can't tell it from others and get no weight.
    """
    texts = toxic + clean
    vocabulary: dict[str, int] = {}
    ids = np.array([vocabulary.setdefault(w, len(vocabulary)) for t in texts for w in t], dtype=np.int64)
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    edges = np.concatenate([[0], np.cumsum(lengths)])
    n_words, turn = len(vocabulary), int(edges[len(toxic)])
    names: dict[str, int] = {}
    owned = [[names.setdefault(p, len(names)) for p in parts(word)] for word in vocabulary]
    starts = np.concatenate([[0], np.cumsum([len(own) for own in owned])]).astype(np.int64)
    feature = np.fromiter(chain.from_iterable(owned), np.int64, int(starts[-1]))
    del owned, vocabulary

    fresh = np.concatenate([
        _new_places(ids[:turn], edges[: len(toxic) + 1], n_words),
        _new_places(ids[turn:], edges[len(toxic) :] - turn, n_words),
    ])
    within, placed = np.zeros(len(names), dtype=np.int64), np.zeros((2, len(names)), dtype=np.int64)
    for text, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        within[np.unique(feature[_spread(np.unique(ids[a:b]), starts)])] += 1
        placed[int(text >= len(toxic)), np.unique(feature[_spread(np.unique(ids[a:b][fresh[a:b]]), starts)])] += 1
    marks = _marks(placed[0], placed[1], len(toxic) / len(texts))

    word = np.repeat(np.arange(n_words), np.diff(starts))
    marked = np.bincount(word, marks[feature], minlength=n_words) > 0
    shared = within[feature] > 1
    feature, word = feature[shared], word[shared]
    truth = marked[ids] & (np.arange(len(ids)) < turn)
    seen = np.bincount(ids, minlength=n_words)
    places, first = in_chains(ids, lengths)
    shape = CHAIN, int(first[-1])
    tags, real = np.zeros(shape, dtype=bool), np.zeros(shape, dtype=bool)
    tags.ravel()[places], real.ravel()[places] = truth, True
    joined = real[1:]
    before, after = tags[:-1][joined], tags[1:][joined]
    wanted = np.array([(~before & after).sum(), (before & ~after).sum(), (before & after).sum()])

    weights, bias, links = np.zeros(len(names)), -3.0, np.zeros(3)
    squares = [np.full(len(names), 1e-8), 1e-8, np.full(3, 1e-8)]
    matrix = np.full(shape, -30.0)
    # Adaptive steps on the whole log-likelihood; each weight's step shrinks with its own gradients.
    for _ in range(settings.rounds):
        matrix.ravel()[places] = (bias + np.bincount(word, weights[feature], minlength=n_words))[ids]
        expected = np.zeros(3)
        for a in range(0, shape[1], CHAINS):
            some = slice(a, a + CHAINS)
            marginal, linked = forward_backward(matrix[:, some], links)
            expected += linked[:, joined[:, some]].sum(axis=1)
            matrix[:, some] = marginal
        error = np.bincount(ids, matrix.ravel()[places] - truth, minlength=n_words)
        matrix.fill(-30.0)
        slopes = [
            np.bincount(feature, error[word], minlength=len(names)) + settings.decay * seen.sum() * 1e-2 * weights,
            error.sum(),
            expected - wanted,
        ]
        squares = [s + g * g for s, g in zip(squares, slopes)]
        weights, bias, links = (
            p - settings.step * g / np.sqrt(s) for p, g, s in zip((weights, bias, links), slopes, squares)
        )
    kept = {name: float(weights[i]) for name, i in names.items() if abs(weights[i]) > 1e-3}
    return Field(kept, float(bias), links)


def sampled(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """The texts to learn from (toxic, draw, text): of each label, the different ones with the
    smallest hash among those of at most ``longest`` characters, whole.

    They are drawn by hashes, so that no other text is moved.
    """
    draw = F.xxhash64("text", F.lit(settings.seed))
    usable = docs.where((F.length("text") > 0) & (F.length("text") <= settings.longest)).select("doc_id", draw.alias("draw"))
    most = {1: settings.toxic_texts, 0: settings.clean_texts}
    place = F.row_number().over(Window.partitionBy("toxic").orderBy("draw"))
    drawn = (
        usable.join(labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic"), "doc_id")
        .groupBy("toxic", "draw").agg(F.min("doc_id").alias("doc_id"))
        .withColumn("place", place)
        .where(F.col("place") <= max(most.values()))
        .where(F.col("place") <= F.when(F.col("toxic") == 1, most[1]).otherwise(most[0]))
    )
    found = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").where(draw == F.col("draw"))
    return found.select("toxic", "draw", "text").distinct()


def train(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> Field | None:
    """A field learned from ``docs`` (doc_id, text) by their ``labels`` (doc_id, toxic); None
    unless there are both toxic and clean texts.

    One task fits it on the bounded sample, so the driver holds no texts, only the field.
    """

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        same: dict[str, str] = {}  # one object for all places of a word
        rows = sorted((row for batch in batches for row in batch.itertuples(index=False)), key=lambda r: (r.draw, r.text))
        toxic, clean = (
            [[same.setdefault(w, w) for w in words(row.text)] for row in rows if row.toxic == label] for label in (1, 0)
        )
        del rows, same
        if toxic and clean:
            yield pd.DataFrame({"field": [pickle.dumps(fit(toxic, clean, settings))]})

    found = sampled(docs, labels, settings).repartition(1).mapInPandas(learn, "field binary").collect()
    return pickle.loads(found[0].field) if found else None


def tagged(text: Column, field: Field | None) -> Column:
    """A struct of ``score`` (0 to 1) and ``spans`` for each whole text.

    Spans are the character offsets (start, end, from 0) of toxic words. NULL and empty
    texts, and all texts if there was nothing to learn from, score 0 and have none.
    """
    if field is None:
        return F.struct(F.lit(0.0).alias("score"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def marginals_by_text(texts: pd.Series) -> Iterator[tuple[str, np.ndarray]]:
        # Words take far more memory than text, so a few texts are split at a time.
        ends = texts.str.len().fillna(0).cumsum() // TOGETHER
        for _, some in texts.groupby(ends.to_numpy()):
            yield from zip(some, field.marginals([words(t) for t in some]))

    @F.pandas_udf("score double, starts array<int>, ends array<int>")
    def tag(texts: pd.Series) -> pd.DataFrame:
        scores, starts, ends = [], [], []
        for text, marginal in marginals_by_text(texts):
            scores.append(float(marginal.max()) if len(marginal) else 0.0)
            hits = set(np.flatnonzero(marginal >= 0.5).tolist())
            places = [m.span() for i, m in enumerate(re.finditer(r"\S+", text)) if i in hits] if hits else []
            starts.append([start for start, _ in places])
            ends.append([end for _, end in places])
        return pd.DataFrame({"score": scores, "starts": starts, "ends": ends})

    found = tag(text)
    spans = F.arrays_zip(found["starts"].alias("start"), found["ends"].alias("end"))
    return F.struct(found["score"].alias("score"), spans.cast("array<struct<start:int,end:int>>").alias("spans"))
