"""Language of a text by a small convolutional network over its bytes.

Filters of several widths slide over fixed windows of bytes; the highest
response of each filter in a window feeds a softmax over the languages. As
bytes are one-hot, a filter is a table with one weight per byte and place, and
a convolution is a sum of table rows. The network is trained in numpy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .labelled import excerpts

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Windows per numpy step; small enough for the arrays to stay in a processor's cache.
BATCH = 64
PAD = 256
UNDETERMINED = "und"

_LETTER = re.compile(r"[^\W\d_]")  # with number signs such as one half, which are no letters
#: Windows of neighbouring texts that are judged together, at least.
TOGETHER = 4096
_LOWER = np.arange(256, dtype="i2")
_LOWER[65:91] += 32


def has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in _LETTER.finditer(text))


def windows(text: str) -> np.ndarray:
    """All bytes of a text as rows of ``WINDOW``, ASCII letters in lower case; the last row is padded."""
    data = np.frombuffer(text.encode(), "u1")
    rows = np.full(max(1, -(-len(data) // WINDOW)) * WINDOW, PAD, "i2")
    rows[:len(data)] = _LOWER[data]
    return rows.reshape(-1, WINDOW)


@dataclass
class ByteConvNet:
    """Languages, filter tables by width (place, byte, filter), and biases and weights of the output."""

    languages: list[str]
    tables: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], rng: np.random.Generator) -> ByteConvNet:
        tables = [rng.normal(0, 0.3, (w, PAD + 1, FILTERS)).astype("f4") for w in WIDTHS]
        for t in tables:
            t[:, PAD] = 0
        hidden = len(WIDTHS) * FILTERS
        return cls(languages, tables, np.zeros(hidden, "f4"), rng.normal(0, 0.3, (hidden, len(languages))).astype("f4"),
                   np.zeros(len(languages), "f4"))

    def _pool(self, rows: np.ndarray) -> list[np.ndarray]:
        """Responses of each width's filters at every place."""
        out = []
        for table in self.tables:
            places = WINDOW - len(table) + 1
            total = table[0].take(rows[:, :places], 0)
            for k in range(1, len(table)):
                total += table[k].take(rows[:, k:k + places], 0)
            out.append(total)
        return out

    def _chances(self, hidden: np.ndarray) -> np.ndarray:
        logits = hidden @ self.output + self.output_bias
        chances = np.exp(logits - logits.max(1, keepdims=True))
        return chances / chances.sum(1, keepdims=True)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Chance of each language for every window."""
        return np.concatenate([
            self._chances(np.maximum(np.concatenate([r.max(1) for r in self._pool(rows[i:i + BATCH])], 1) + self.bias, 0))
            for i in range(0, len(rows), BATCH)])

    def train(self, rows: np.ndarray, label: np.ndarray, epochs: int, rate: float, rng: np.random.Generator) -> None:
        """Minimises the cross-entropy with Adam, in batches drawn anew in each epoch."""
        weights = [*self.tables, self.bias, self.output, self.output_bias]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(rows))
            for i in range(0, len(rows), BATCH):
                chosen = rows[order[i:i + BATCH]]
                answer = label[order[i:i + BATCH]]
                pooled = self._pool(chosen)
                peaks = [r.argmax(1) for r in pooled]
                high = np.concatenate([np.take_along_axis(r, p[:, None], 1)[:, 0] for r, p in zip(pooled, peaks)], 1)
                hidden = np.maximum(high + self.bias, 0)
                error = self._chances(hidden)
                error[np.arange(len(chosen)), answer] -= 1
                error /= len(chosen)
                back = (error @ self.output.T) * (hidden > 0)
                slopes = []
                for w, (table, peak) in enumerate(zip(self.tables, peaks)):
                    slope = np.zeros_like(table)
                    for k in range(len(table)):
                        at = np.take_along_axis(chosen, peak + k, 1)
                        np.add.at(slope[k], (at, np.arange(FILTERS)), back[:, w * FILTERS:(w + 1) * FILTERS])
                    slope[:, PAD] = 0
                    slopes.append(slope)
                step += 1
                for weight, slope, mean, square in zip(weights, [*slopes, back.sum(0), hidden.T @ error, error.sum(0)], means, squares):
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope * slope - square)
                    weight -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)


def learn_languages(documents: DataFrame, per_language: int = 1500, passages: int = 2, epochs: int = 6) -> ByteConvNet:
    """Trains the network on the non-null ``lang`` of documents, on about ``per_language`` documents of each.

    Documents are drawn by the hash of their text. Each gives ``passages``
    windows spread over its length; passages without a letter teach nothing.
    A table without labelled text gives a network without languages.
    """
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}  # one row per language
    if not counts:
        return ByteConvNet.new([], np.random.default_rng(0))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, int(min(1, per_language / n) * (1 << 30)))])
    drawn = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("lang")]).distinct()
    rows = (drawn.select("lang", F.explode(excerpts(F.col("text"), passages, WINDOW)).alias("text"))
            .limit(2 * per_language * passages * len(counts)).toPandas())
    rows = rows[rows["text"].map(has_letter).astype(bool)].sort_values(["lang", "text"])
    languages = sorted(counts)
    rng = np.random.default_rng(0)
    network = ByteConvNet.new(languages, rng)
    if len(rows):
        network.train(np.concatenate([windows(t)[:1] for t in rows["text"]]),
                      rows["lang"].map(languages.index).to_numpy(), epochs, 0.01, rng)
    return network


def language(text: Column, network: ByteConvNet) -> Column:
    """Language of a whole text and its chance: a struct of ``lang`` and ``score``.

    The chance is the mean over all windows of the text. A null text, one
    without a letter, and any text where no language was learnt are ``und``
    with score 0.
    """

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            lang, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            waiting: list[tuple[int, np.ndarray]] = []

            def judge() -> None:
                sizes = np.array([len(rows) for _, rows in waiting])
                chances = network.predict(np.concatenate([rows for _, rows in waiting]))
                means = np.add.reduceat(chances, np.cumsum(sizes) - sizes) / sizes[:, None]
                places = [place for place, _ in waiting]
                lang[places] = np.array(network.languages, object)[means.argmax(1)]
                score[places] = np.minimum(1.0, means.max(1))
                waiting.clear()

            held = 0
            for place, text in enumerate(texts):
                if network.languages and text and has_letter(text):
                    waiting.append((place, windows(text)))
                    held += len(waiting[-1][1])
                    if held >= TOGETHER:
                        judge()
                        held = 0
            if waiting:
                judge()
            yield pd.DataFrame({"lang": lang, "score": score})

    return predict(text)
