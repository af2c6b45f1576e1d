"""Language identification with a small convolutional network over bytes.

The network reads fixed-length windows of UTF-8 bytes. Filters of several widths slide
over a window, each keeps its strongest response (max pooling), and a softmax layer
turns those into one probability per language. It is trained in numpy on a bounded
sample of labelled texts, then applied to every window of every text; a document's
probabilities are the means over its windows.

The probabilities only compare the learned languages: a text in another one, or none at
all, can score as high as a clean text. So the network also remembers which runs of
three letters are common in each language; a text is in a known language if most of its
own are common in the language found.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"


@dataclass(frozen=True)
class Settings:
    """``texts_per_language`` bounds the training sample; the rest shapes the network."""

    texts_per_language: int = 1500
    window: int = 192
    widths: tuple[int, ...] = (2, 3, 4)
    filters: int = 8
    epochs: int = 6
    batch: int = 64
    step: float = 0.02
    seed: int = 7


# Windows that are scored together; bounds the memory that a very long text takes.
BLOCK = 2048
# Texts of a language that are ranked together for the training sample. Spark trims such
# rankings before the shuffle up to 1,000 rows.
PART_TEXTS = 500
# Capital letters A-Z count as small ones.
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# A run of three letters is common in a language if this share of its learned texts have it.
COMMON = 0.005
# Texts with a smaller share of common runs are in no known language. Of held-out labelled
# documents over 99% have more; of documents in a language left out of training, under 1%.
LEAST_COMMON = 0.6
# Texts with a smaller share of letters among their visible bytes are in no language.
LEAST_LETTERS = 0.25
# Bytes as 7-bit symbols: 0 for blanks, _MARK for other ASCII characters that are no letters.
_MARK = 31
_SYMBOLS = bytes(
    0 if b <= 32 else (b & 31 if chr(b).isalpha() else _MARK) if b < 128 else b - 96 if b < 192 else 96 + (b & 31)
    for b in range(256)
)


def to_windows(text: str, window: int) -> np.ndarray:
    """The text's bytes as rows of ``window`` bytes, the last one padded with zeros."""
    raw = np.frombuffer(text.encode("utf-8", "replace").translate(_LOWER), dtype=np.uint8)
    rows = max(1, -(-len(raw) // window))
    padded = np.zeros(rows * window, dtype=np.uint8)
    padded[: len(raw)] = raw
    return padded.reshape(rows, window)


def letter_runs(symbols: np.ndarray) -> np.ndarray:
    """A number for every run of three symbols; all between two words counts as one blank."""
    symbols = np.concatenate([[0], np.where(symbols == _MARK, 0, symbols), [0]]).astype(np.int32)
    symbols = symbols[np.append(True, (symbols[1:] > 0) | (symbols[:-1] > 0))]
    return symbols[:-2] << 14 | symbols[1:-1] << 7 | symbols[2:]


def to_symbols(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "replace").translate(_SYMBOLS), dtype=np.uint8)


class Network:
    """Byte filters, max pooling and softmax. ``fit`` trains, ``probabilities`` predicts.

    ``remember`` notes the languages' common runs of letters, ``knows`` looks a text's up.
    """

    def __init__(self, languages: list[str], settings: Settings):
        rng = np.random.default_rng(settings.seed)
        self.languages, self.settings = languages, settings
        # kernels[w][k][b] is what byte b adds to the filters of width w at offset k.
        self.kernels = [
            rng.normal(0, 0.3, (w, 256, settings.filters)).astype(np.float32) for w in settings.widths
        ]
        features = len(settings.widths) * settings.filters
        self.dense = rng.normal(0, 0.1, (features, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), dtype=np.float32)
        # One bit for each run of three symbols and language.
        self.common = np.zeros((len(languages), 1 << 18), dtype=np.uint8)

    def _responses(self, windows: np.ndarray, kernel: np.ndarray) -> np.ndarray:
        """Filter responses of one width: (windows, positions, filters)."""
        places = windows.shape[1] - len(kernel) + 1
        total = kernel[0].take(windows[:, :places], axis=0)
        for k in range(1, len(kernel)):
            total += kernel[k].take(windows[:, k : k + places], axis=0)
        return total

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.dense + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def probabilities(self, text: str) -> np.ndarray:
        """One probability per language, the mean over all windows of the text."""
        windows = to_windows(text, self.settings.window)
        total = np.zeros(len(self.languages))
        for start in range(0, len(windows), BLOCK):
            block = windows[start : start + BLOCK]
            pooled = [self._responses(block, kernel).max(axis=1) for kernel in self.kernels]
            total += self._softmax(np.concatenate(pooled, axis=1)).sum(axis=0)
        return total / len(windows)

    def remember(self, texts: list[str], labels: np.ndarray) -> Network:
        for i in range(len(self.languages)):
            own = [np.unique(letter_runs(to_symbols(texts[j]))) for j in np.flatnonzero(labels == i)]
            counts = np.bincount(np.concatenate(own), minlength=1 << 21)
            self.common[i] = np.packbits(counts >= max(1, COMMON * len(own)))
        return self

    def common_share(self, text: str, language: int) -> float:
        """The share of the text's runs of three letters that are common in a language; 0
        for texts with hardly any letters."""
        symbols = to_symbols(text)
        visible = np.count_nonzero(symbols)
        if visible - np.count_nonzero(symbols == _MARK) < max(1, LEAST_LETTERS * visible):
            return 0.0
        hits = total = 0
        for start in range(0, len(symbols), BLOCK * self.settings.window):
            runs = letter_runs(symbols[start : start + BLOCK * self.settings.window])
            hits += int((self.common[language][runs >> 3] >> (7 - (runs & 7)) & 1).sum())
            total += len(runs)
        return hits / total

    def knows(self, text: str) -> bool:
        """Whether the text is in one of the languages."""
        return self.common_share(text, int(self.probabilities(text).argmax())) >= LEAST_COMMON

    def fit(self, windows: np.ndarray, labels: np.ndarray) -> Network:
        """Adam on the cross-entropy, languages weighted to count alike."""
        rng = np.random.default_rng(self.settings.seed)
        weights = 1 / np.maximum(1, np.bincount(labels, minlength=len(self.languages)))
        weights = (weights / weights[labels].mean()).astype(np.float32)
        params = [*self.kernels, self.dense, self.bias]
        first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        turn = 0
        for _ in range(self.settings.epochs):
            order = rng.permutation(len(windows))
            for start in range(0, len(order), self.settings.batch):
                rows = order[start : start + self.settings.batch]
                turn += 1
                for p, g, m, v in zip(
                    params, self._gradients(windows[rows], labels[rows], weights), first, second
                ):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    rate = self.settings.step * np.sqrt(1 - 0.99**turn) / (1 - 0.9**turn)
                    p -= rate * m / (np.sqrt(v) + 1e-7)
        return self

    def _gradients(self, windows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        pooled, peaks = [], []
        for kernel in self.kernels:
            responses = self._responses(windows, kernel)
            peaks.append(responses.argmax(axis=1))
            pooled.append(np.take_along_axis(responses, peaks[-1][:, None], axis=1)[:, 0])
        pooled = np.concatenate(pooled, axis=1)
        error = self._softmax(pooled)
        error[np.arange(len(labels)), labels] -= 1
        error *= weights[labels][:, None] / len(labels)
        back = (error @ self.dense.T) * (pooled > 0)
        found = []
        for i, (kernel, peak) in enumerate(zip(self.kernels, peaks)):
            # Only the byte sequence at a filter's peak shaped the output.
            share = back[:, i * self.settings.filters : (i + 1) * self.settings.filters]
            gradient, columns = np.zeros_like(kernel), np.arange(self.settings.filters)
            for k in range(len(kernel)):
                here = np.take_along_axis(windows, peak + k, axis=1)
                np.add.at(gradient[k], (here, np.broadcast_to(columns, here.shape)), share)
            found.append(gradient)
        return [*found, np.maximum(pooled, 0).T @ error, error.sum(axis=0)]


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", settings: Settings = Settings()) -> Network | None:
    """A network for the languages in ``labelled``; None if no row has both text and language.

    Trains on at most ``texts_per_language`` different texts of each language, those with the
    smallest hash in each of a few parts, and on one window of each, at a place that the
    hash draws. Parts are small enough for every task to send on only the texts that may
    be among them, however many a language has.
    """
    parts = -(-settings.texts_per_language // PART_TEXTS)
    draw = F.xxhash64(text, F.lit(settings.seed))
    room = F.greatest(F.length(text) - settings.window + 1, F.lit(1))
    by_language = Window.partitionBy("lang", F.pmod("draw", F.lit(parts))).orderBy("draw", "piece")
    sample = (
        labelled.where(F.col(text).rlike(r"\p{L}") & F.col(lang).isNotNull())
        .select(
            F.col(lang).alias("lang"),
            draw.alias("draw"),
            F.substring(F.col(text), (F.pmod(draw, room) + 1).cast("int"), F.lit(settings.window)).alias("piece"),
        )
        # Copies of a text have its hash too, and would take the places of other texts.
        .distinct()
        .withColumn("place", F.row_number().over(by_language))
        .where(F.col("place") <= settings.texts_per_language // parts)
        .select("lang", "piece")
        .toPandas()
        .sort_values(["lang", "piece"])
    )
    if sample.empty:
        return None
    languages = sorted(sample["lang"].unique())
    labels = sample["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy()
    windows = np.concatenate([to_windows(piece, settings.window)[:1] for piece in sample["piece"]])
    return Network(languages, settings).fit(windows, labels).remember(list(sample["piece"]), labels)


def language(text: Column, network: Network | None) -> Column:
    """A struct of ``lang_pred`` and ``score`` (its probability) for each whole text.

    Texts that are NULL or have no letter, and all texts if there was nothing to learn
    from, are ``und`` with score 0.
    """
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if network is None:
        return unknown

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = np.array([network.probabilities(t or "") for t in texts]).reshape(len(texts), -1)
        best = found.argmax(axis=1)
        return pd.DataFrame(
            {"lang_pred": [network.languages[i] for i in best], "score": np.minimum(found.max(axis=1), 1.0)}
        )

    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(unknown)


def in_known_language(text: Column, network: Network | None) -> Column:
    """Whether each whole text is in a language that the network has learned.

    False for texts that are NULL or have no letter, and for all if there was nothing to
    learn from.
    """
    if network is None:
        return F.lit(False)

    @F.pandas_udf("boolean")
    def known(texts: pd.Series) -> pd.Series:
        return pd.Series([network.knows(t or "") for t in texts], dtype=bool)

    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False)) & known(text)
