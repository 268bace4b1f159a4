"""Toxicity of text by a weighted lexicon.

Texts are folded first, so look-alike letters and digits in place of letters
do not hide a word. An Aho-Corasick automaton finds all terms in one pass;
terms inside an exception phrase do not count. The sum of weights, relative to
the text's length, becomes a probability.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .labelled import fit_logistic

#: Digits and signs written for letters, then Cyrillic and Greek letters that look like Latin ones.
SUBSTITUTES = dict(zip("013457@$", "oieastas")) | dict(zip("авекмнорстухіѕј", "abekmhopctyxisj")) | dict(zip("αεικνορτυχ", "aeikvoptux"))
_TABLE = str.maketrans({c: " " for c in map(chr, range(128)) if not c.isalnum()} | SUBSTITUTES)
_BEYOND = re.compile(r"[^\x00-\x7F]")


def _plain(text: str) -> str:
    """Letters without accents, width or style; invisible characters are left out and other signs are blanks."""
    out = []
    for c in unicodedata.normalize("NFKD", text):
        kind = "L" if c < "\x80" else unicodedata.category(c)
        if kind[0] != "M" and kind != "Cf":
            out.append(c if kind[0] in "LN" else " ")
    return "".join(out)


@lru_cache(maxsize=1 << 16)
def _plain_word(word: str) -> str:
    return _plain(word).lower()


_NUMBER = re.compile(r"\b\d+\b")
#: Shortest and longest word beginning that can be a term by itself.
STEM = range(3, 9)


def fold(text: str) -> str:
    """The words of a text in lower case, each after one space, and a space at the end; without plain numbers."""
    text = text.lower()
    if _BEYOND.search(text):
        text = " ".join(map(_plain_word, text.split()))
    words = _NUMBER.sub(" ", text).translate(_TABLE).split()
    return f" {' '.join(words)} " if words else " "


@dataclass(frozen=True)
class Lexicon:
    """Terms with weights, exception phrases, and the slope and intercept that turn density into a probability.

    Terms and phrases are folded and begin with a space. A term that also ends
    with one is a whole word; others match every word that begins so.
    """

    terms: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    slope: float = 1.0
    intercept: float = -3.0

    def matcher(self) -> Callable[[str], tuple[list[tuple[int, str]], int]]:
        """A function from folded text to the counted terms with their ends, and the number of words."""
        from ahocorasick import Automaton

        automaton = Automaton()
        for term in {*self.terms, *self.exceptions}:
            automaton.add_word(term, term)
        automaton.make_automaton()

        def match(folded: str) -> tuple[list[tuple[int, str]], int]:
            found = list(automaton.iter(folded)) if len(automaton) else []
            spared = sorted((end - len(t) + 1, end) for end, t in found if t in self.exceptions)
            terms, at, reach = [], 0, -1
            for start, end, t in sorted((end - len(t) + 1, end, t) for end, t in found if t in self.terms):
                while at < len(spared) and spared[at][0] <= start:
                    at, reach = at + 1, max(reach, spared[at][1])
                if end > reach:
                    terms.append((end, t))
            return terms, folded.count(" ") - 1
        return match

    def density(self, matched: tuple[list[tuple[int, str]], int]) -> float:
        """Weights per hundred words, on a logarithmic scale."""
        terms, words = matched
        return math.log1p(100 * sum(self.terms[t] for _, t in terms) / max(1, words))


def _term_features(folded: str) -> list[str]:
    words = set(folded.split())
    return list({f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEM if n < len(w)})


def _found(sample: DataFrame, features: Callable[[str], list[str]]) -> DataFrame:
    """One row for each feature of each text."""

    @F.pandas_udf("array<string>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(fold(t)))

    return sample.select("label", F.explode(of("text")).alias("feature"))


def _counts(found: DataFrame, least: int = 3) -> DataFrame:
    """How often a feature was found with each label, for features found ``least`` times with either."""
    return (found.groupBy("feature").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
            .where(F.greatest("toxic", "clean") >= least))


def learn_lexicon(sample: DataFrame, evidence: float = 30.0) -> Lexicon:
    """Learns terms, exception phrases and the probability scale from texts with a 0/1 ``label``.

    A term is a word or word beginning that toxic documents have far more
    often: its log-likelihood ratio against equal shares is at least
    ``evidence``, which chance rarely reaches among all words of a sample.
    Copies of a document are no evidence: a term counts once for each pair of
    neighbours that it first appears with. Of terms that begin alike, the one
    with most evidence stays. An exception is
    a term with the word before or after it that clean documents have as often.
    Without labelled texts the lexicon is empty. The sample is bounded by its
    caller, and with it the lexicon.
    """
    sizes = sample.groupBy("label").count().toPandas().set_index("label")["count"]
    toxic, clean = int(sizes.get(1, 0)), int(sizes.get(0, 0))
    if not toxic or not clean:
        return Lexicon({})
    n_toxic, n_clean = F.col("toxic"), F.col("clean")
    both = n_toxic + n_clean

    def against(n: Column, share: float) -> Column:
        return F.when(n > 0, n * F.log(n / (both * share))).otherwise(0.0)

    proof = 2 * (against(n_toxic, toxic / (toxic + clean)) + against(n_clean, clean / (toxic + clean)))

    def telling(counts: DataFrame) -> pd.DataFrame:
        return (counts.withColumn("proof", proof).where((n_toxic * clean > 4 * n_clean * toxic) & (F.col("proof") >= evidence))
                .orderBy(F.desc("proof"), F.desc(F.length("feature")), "feature").toPandas())

    def first_places(folded: str) -> list[str]:
        seen = {}
        for end, term in candidates(folded)[0]:
            if term not in seen:
                start = folded.rfind(" ", 0, end - len(term) + 1) + 1
                stop = folded.find(" ", folded.find(" ", end + (term[-1] != " ")) + 1)
                seen[term] = f"{term}\t{folded[start:stop]}"
        return list(seen.values())

    candidates = Lexicon(dict.fromkeys(telling(_counts(_found(sample, _term_features)))["feature"], 1.0)).matcher()
    found = telling(_counts(_found(sample, first_places).distinct().select(
        "label", F.substring_index("feature", "\t", 1).alias("feature"))))
    terms: dict[str, float] = {}
    for row in found.itertuples():
        if not any(t.startswith(row.feature) or row.feature.startswith(t) for t in terms):
            terms[row.feature] = math.log((row.toxic + 0.5) / (toxic + 1)) - math.log((row.clean + 0.5) / (clean + 1))
    lexicon = Lexicon(terms)

    def phrases(folded: str) -> list[str]:
        out = set()
        for end, term in match(folded)[0]:
            start = end - len(term) + 1
            stop = folded.index(" ", start + 1)
            out.add(folded[folded.rfind(" ", 0, start):stop + 1] if start else "")
            out.add(folded[start:folded.find(" ", stop + 1) + 1])
        return [p for p in out if len(p.split()) == 2]

    match = lexicon.matcher()
    spared = _counts(_found(sample, phrases)).where(n_clean * toxic >= n_toxic * clean)
    lexicon = replace(lexicon, exceptions=frozenset(spared.toPandas()["feature"]))
    scored = sample.select("label", _score(F.col("text"), lexicon, lambda density: density).alias("density")).toPandas()
    slope, intercept = fit_logistic(scored["density"].to_numpy(), scored["label"].to_numpy())
    return replace(lexicon, slope=slope, intercept=intercept)


def _score(text: Column, lexicon: Lexicon, scale: Callable[[np.ndarray], np.ndarray]) -> Column:
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        match = lexicon.matcher()
        for texts in batches:
            yield pd.Series(scale(np.array([lexicon.density(match(fold(t or ""))) for t in texts], "f8")))

    return score(text)


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Probability that a whole text is toxic. Null and empty texts score like texts without a term."""
    slope, intercept = lexicon.slope, lexicon.intercept
    return _score(text, lexicon, lambda density: 1 / (1 + np.exp(-np.clip(slope * density + intercept, -30, 30))))
