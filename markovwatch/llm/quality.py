"""Text quality by compression.

One zstandard dictionary is built from good and one from bad text. A text that
compresses better with the good one resembles good text; the difference of the
two sizes, relative to their sum, becomes a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .labelled import excerpts, fit_logistic

#: Bytes compressed at a time, so a dictionary matters to the end of a long text.
BLOCK = 512
LEVEL = 3


@dataclass(frozen=True)
class CompressionClassifier:
    """Dictionaries of good and bad text, and the slope and intercept of the probability."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    intercept: float = 0.0

    def measure(self) -> Callable[[str], float]:
        """A function from a text to its normalised size difference; above 0 for text like the good."""
        import zstandard

        sizes = []
        for data in (self.good, self.bad):
            dictionary = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_AUTO)
            dictionary.precompute_compress(level=LEVEL)
            sizes.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False).compress)

        def difference(text: str) -> float:
            data = text.encode()
            good, bad = (sum(len(f(data[i:i + BLOCK])) for i in range(0, len(data), BLOCK)) for f in sizes)
            return (bad - good) / max(1, bad + good)
        return difference


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    import zstandard

    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b" " * 8 + b" ".join(samples)[-size:]


def learn_quality(sample: DataFrame, dictionary_size: int = 1 << 19, passages: int = 4) -> CompressionClassifier:
    """Builds the dictionaries and the probability scale from texts with a 0/1 ``label`` (1: good).

    Dictionaries come from ``passages`` evenly spaced passages of two thirds of
    the texts; the whole other texts set the scale, which must not be fitted on
    text that the dictionaries hold. Without texts of both labels every score
    is the share of good texts.
    """
    first = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) > 0
    rows = sample.where(first).select("label", F.explode(excerpts(F.col("text"), passages, BLOCK)).alias("text")).where("text != ''").toPandas()
    texts = {c: [t.encode() for t in rows["text"][rows["label"] == c]] for c in (0, 1)}
    classifier = CompressionClassifier(*(_dictionary(texts[c], dictionary_size) for c in (1, 0)))
    scored = sample.where(~first).select("label", _difference(F.col("text"), classifier, lambda x: x).alias("x")).toPandas()
    x = scored["x"].to_numpy() if all(texts.values()) else np.zeros(len(scored))
    return CompressionClassifier(classifier.good, classifier.bad, *fit_logistic(100 * x, scored["label"].to_numpy()))


def _difference(text: Column, classifier: CompressionClassifier, scale: Callable[[np.ndarray], np.ndarray]) -> Column:
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        difference = classifier.measure()
        for texts in batches:
            yield pd.Series(scale(np.array([difference(t or "") for t in texts], "f8")))

    return score(text)


def quality(text: Column, classifier: CompressionClassifier) -> Column:
    """Probability that a whole text is of good quality. Null and empty texts have no difference and get the middle score."""
    slope, intercept = 100 * classifier.slope, classifier.intercept
    return _difference(text, classifier, lambda x: 1 / (1 + np.exp(-np.clip(slope * x + intercept, -30, 30))))
