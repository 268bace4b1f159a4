"""Secrets in text: known credential shapes, and random strings that look like none.

Character Markov models give the likelihood of a string as an ordinary
identifier and as random characters; a string whose log-likelihood ratio favours
the random model clearly is reported too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Credential shapes in the order that breaks ties, with the characters that the last group needs.
SHAPES = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 6),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
#: The kind of spans that the Markov models add.
RANDOM = "random"
KINDS = (*SHAPES, RANDOM)

#: Random strings are looked for from this length.
LEAST = 8
#: Whatever stands beside a run of these characters, a secret may lie in it.
_RUN = re.compile(r"[A-Za-z0-9+/_=.-]{%d,}" % LEAST)
#: A secret ends at these signs; other signs may lie inside it.
_SECTION = re.compile(r"[^.=]+")
_PIECE = re.compile(r"[A-Za-z0-9]+")
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
_INDEX = np.zeros(256, "i8")
_INDEX[list(_ALPHABET.encode())] = np.arange(len(_ALPHABET))
#: A piece that scores less is an ordinary word, which no secret goes across.
_ORDINARY = -5.0
#: A piece at either end of a random string scores more than this for each of its character pairs.
_LIKELY = 0.7
#: Runs whose random strings a model remembers, and the longest of them.
_SEEN, _SEEN_CHARS = 1 << 17, 64


#: What a text must hold for a shape to be worth looking for; found much faster than the shape.
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_HEX_RUN = bytes(120 if chr(b) in "0123456789abcdef" else 32 for b in range(256))


def _shapes_in(text: str) -> list[int]:
    """The shapes that a text can have at all."""
    lowered = text.lower()
    return [order for order, there in enumerate((any(k in lowered for k in _KEYWORDS), "AKIA" in text,
                                                 b"x" * 24 in text.encode().translate(_HEX_RUN))) if there]


def shaped_spans(text: str) -> list[tuple[int, int, str]]:
    """Matches of the credential shapes: start, order of the kind, end."""
    shapes = list(SHAPES.values())
    return sorted((m.start(), order, m.end()) for order in _shapes_in(text)
                  for m in shapes[order][0].finditer(text) if len(m[1]) >= shapes[order][1])


def transition_counts(strings: list[str], sharing: int = 1) -> np.ndarray:
    """How often each character follows another in strings of ASCII letters and digits.

    Pairs that fewer than ``sharing`` of the strings hold count as never seen.
    """
    size = len(_ALPHABET)
    at = _INDEX[np.frombuffer("".join(strings).encode(), "u1")]
    owner = np.repeat(np.arange(len(strings)), [len(s) for s in strings])
    inside = owner[1:] == owner[:-1]
    pair, owner = (at[:-1] * size + at[1:])[inside], owner[1:][inside]
    counts = np.bincount(pair, minlength=size * size).astype("f8")
    if sharing > 1:
        counts[np.bincount(np.unique(owner * size * size + pair) % (size * size), minlength=size * size) < sharing] = 0
    return counts.reshape(size, size)


def _chances(strings: list[str], sharing: int = 1, weight: float = 1.0) -> np.ndarray:
    """The chance of each character after another.

    How common a character is by itself counts like ``weight`` further pairs, so it stands in where the first one is rare.
    """
    counts = transition_counts(strings, sharing)
    single = (counts.sum(0) + 1 / len(_ALPHABET)) / (counts.sum() + 1)
    return (counts + weight * single) / (counts.sum(1, keepdims=True) + weight)


@dataclass(frozen=True)
class RandomStringModel:
    """Log-likelihood ratio of each character pair, random against ordinary, and the least ratio of a finding.

    Half of the random model is uniform, so random strings of an unseen make
    keep most of their likelihood. A hundredth of the ordinary model is uniform,
    so no single unusual pair makes a word a secret.
    """

    ratio: np.ndarray
    threshold: float = 10.0
    seen: dict[str, list[tuple[int, int]]] = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def fit(cls, random: list[str], others: list[str], usual: list[str] | None = None, threshold: float = 10.0) -> RandomStringModel:
        """Fits on pieces of known credentials and on all other pieces, which may hold unknown credentials.

        The ordinary model starts from the ``usual`` pieces, then learns from
        all that the model before finds nowhere near random. Only character pairs that
        several different pieces hold are ordinary, so no credential vouches for itself.
        """
        uniform = 1 / len(_ALPHABET)
        if not others:
            return cls(np.zeros((len(_ALPHABET),) * 2), threshold)
        chances, ordinary = np.log((_chances(random) + uniform) / 2), usual or others
        for _ in range(3):
            model = cls(chances - np.log(0.99 * _chances(ordinary, sharing=2, weight=20) + 0.01 * uniform), threshold)
            ordinary = [s for s in others if model.score(s) < threshold / 2]
        return model

    def score(self, piece: str) -> float:
        """How much likelier a piece is as random characters; words in capitals are judged as if in small letters."""
        if piece.isupper() and piece.isalpha():
            piece = piece.lower()
        at = _INDEX[np.frombuffer(piece.encode(), "u1")]
        return float(self.ratio[at[:-1], at[1:]].sum())

    def random_strings(self, run: str) -> list[tuple[int, int]]:
        """Where random strings lie in a run of credential characters.

        Pieces beside each other are one string, as in base64 with its slashes,
        until one is an ordinary word; unlikely pieces at either end are left out.
        """
        found = []
        for section in _SECTION.finditer(run):
            pieces = [(m.start(), m.end(), self.score(m[0])) for m in _PIECE.finditer(run, *section.span())]
            for ordinary, group in groupby(pieces, lambda p: p[2] < _ORDINARY):
                joined = list(group)
                likely = [i for i, p in enumerate(joined) if p[2] > _LIKELY * (p[1] - p[0] - 1)]
                if ordinary or not likely:
                    continue
                joined = joined[likely[0]:likely[-1] + 1]
                start, end = joined[0][0], joined[-1][1]
                if end - start >= LEAST and sum(p[2] for p in joined) >= self.threshold:
                    found.append((start, end))
        return found

    def spans(self, text: str) -> list[tuple[int, int, str]]:
        """Spans of all kinds; a random string inside a known shape is not told twice."""
        shaped, added = shaped_spans(text), []
        at, reach = 0, 0  # shapes that begin before a random string, and how far they go
        for m in _RUN.finditer(text):
            run = m[0]
            places = self.seen.get(run)
            if places is None:
                places = self.random_strings(run)
                if len(run) <= _SEEN_CHARS:
                    if len(self.seen) >= _SEEN:
                        self.seen.clear()
                    self.seen[run] = places
            for start, end in places:
                start, end = m.start() + start, m.start() + end
                while at < len(shaped) and shaped[at][0] <= start:
                    at, reach = at + 1, max(reach, shaped[at][2])
                if end > reach:
                    added.append((start, len(SHAPES), end))
        return sorted(shaped + added) if added else shaped


def learn_random_strings(documents: DataFrame, sample_rows: int = 5000) -> RandomStringModel:
    """Fits the models on strings of about ``sample_rows`` documents, drawn by the hash of their text.

    The characters of credentials with a known shape are random strings. Other
    strings that several documents share are ordinary words to start with, as
    a credential seldom occurs twice. A corpus without known credentials leaves the
    random model uniform; without other strings nothing is reported as random.
    """

    @F.pandas_udf("array<array<string>>")
    def labelled(texts: pd.Series) -> pd.Series:
        def strings(text: str) -> list[list[str]]:
            found, rest, end = [], [], 0
            for start, order, stop in shaped_spans(text):
                found.append(list(SHAPES.values())[order][0].match(text, start)[1])
                rest.append(text[end:start])
                end = max(end, stop)
            return [sorted(set(_PIECE.findall(" ".join(part)))) for part in (found, _RUN.findall("\n".join([*rest, text[end:]])))]
        return texts.map(strings)

    total = max(1, documents.count())
    drawn = documents.where(F.col("text").isNotNull() & (F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(min(1, sample_rows / total) * (1 << 30))))
    both = drawn.select("text").distinct().limit(2 * sample_rows).select(labelled("text").alias("s"))
    kinds = both.select(F.posexplode("s").alias("kind", "strings")).select("kind", F.explode("strings").alias("string"))
    rows = kinds.groupBy("kind", "string").agg(F.count("*").alias("texts")).toPandas()
    random, others = (rows[rows["kind"] == k] for k in (0, 1))
    return RandomStringModel.fit(random["string"].tolist(), others["string"].tolist(), others["string"][others["texts"] > 1].tolist())


def secret_spans(text: Column, model: RandomStringModel) -> Column:
    """All secrets of a whole text: an array of ``start``, ``end`` (in characters) and ``kind``, in order.

    Null and empty texts have none.
    """

    @F.pandas_udf("array<struct<start: long, end: long, kind: string>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: [{"start": s, "end": e, "kind": KINDS[k]} for s, k, e in model.spans(t or "")])

    return find(text)


def redact_secrets(text: Column, model: RandomStringModel, mask: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mask``; overlapping ones by one mask. Null stays null."""

    @F.pandas_udf("string")
    def redact(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        def clean(text: str | None) -> str | None:
            spans = model.spans(text) if text else []
            if not spans:
                return text
            kept, end = [], 0
            for start, _, stop in spans:
                if start >= end:
                    kept += [text[end:start], mask]
                end = max(end, stop)
            return "".join([*kept, text[end:]])

        for texts in batches:
            yield texts.map(clean)

    return redact(text)
