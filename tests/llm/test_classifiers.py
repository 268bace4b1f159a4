"""Language, quality and toxicity on held-out documents, and on odd rows and empty tables."""

from __future__ import annotations

import random

import pytest
from corpus_rows import documents, odd_texts, sentence
from pyspark.sql import functions as F

from markovwatch.llm.labelled import held_out, labelled_texts
from markovwatch.llm.language_id import language, learn_languages
from markovwatch.llm.quality import learn_quality, quality
from markovwatch.llm.toxicity import Lexicon, fold, learn_lexicon, toxicity

LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def labelled(spark):
    """600 made-up texts: a third holds made-up insults, another third repeats signs."""
    rng = random.Random(8)
    texts, labels = [], []
    for i in range(600):
        words = sentence(rng, 80).split()
        if i % 3 == 0:
            words[rng.randrange(80)] = words[rng.randrange(80)] = rng.choice(["zorgling", "zorglings", "Vlutz"])
        if i % 3 == 1:
            words = [w + rng.choice(["$$$", "%%%"]) for w in words]
        texts.append((i, " ".join(words)))
        labels.append((i, int(i % 3 != 1), int(i % 3 == 0)))
    odd = [(None, 1, 1), (4, None, None), (5, 7, 7), (6, 1, 1), (6, 1, 1)]
    return documents(spark, texts), spark.createDataFrame(labels + odd, LABELS)


def test_held_out_rows_are_never_sampled(labelled):
    sample = labelled_texts(*labelled, "toxic", 4, 2, 300)
    assert sample.count() == 300 and sample.where(held_out(F.col("doc_id"), 4, 2)).count() == 0


def test_toxicity(spark, labelled):
    table, labels = labelled
    lexicon = learn_lexicon(labelled_texts(table, labels, "toxic", 4, 2, 10_000))
    scored = table.where(held_out(F.col("doc_id"), 4, 2)).select("doc_id", toxicity(F.col("text"), lexicon).alias("score")).collect()
    assert sum((r.score >= 0.3) == (r.doc_id % 3 == 0) for r in scored) >= 0.98 * len(scored)
    tricky = documents(spark, [(1, "a Z0RGL1NG b"), (2, "a zоrgling b"), (3, "calm words only"), *odd_texts()])  # 2: Cyrillic o
    scores = {r[0]: r[1] for r in tricky.select("doc_id", toxicity(F.col("text"), lexicon)).collect()}
    assert scores[3] < 0.3
    assert all(0 <= s <= 1 for s in scores.values())
    assert learn_lexicon(labelled_texts(table.limit(0), labels, "toxic", 4, 2, 10)).terms == {}


def test_folding_and_exceptions():
    assert fold("Z0RGL1NG, in 2024!") == " zorgling in "
    for hidden in ("“Zorgling”", "Ｚｏｒｇｌｉｎｇ", "zörgl\u200bing", "zo\u0301rgling…", "«ZORGLING»"):
        assert fold(f"a {hidden} b") == " a zorgling b "
    match = Lexicon({" vlutz ": 1.0, " zorg": 2.0}, frozenset({" vlutz tree "})).matcher()
    assert [t for _, t in match(fold("A vlutz tree, a vlutz; zorglings"))[0]] == [" vlutz ", " zorg"]
    assert match(fold(""))[0] == []


def test_quality(spark, labelled):
    table, labels = labelled
    classifier = learn_quality(labelled_texts(table, labels, "quality", 3, 1, 10_000))
    scored = table.where(held_out(F.col("doc_id"), 3, 1)).select("doc_id", quality(F.col("text"), classifier).alias("score")).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 3 != 1) for r in scored) >= 0.95 * len(scored)
    untaught = learn_quality(labelled_texts(table.limit(0), labels, "quality", 3, 1, 10))
    for model in (classifier, untaught):
        assert all(0 <= r[0] <= 1 for r in documents(spark, odd_texts()).select(quality(F.col("text"), model)).collect())


def test_language(spark):
    rng = random.Random(9)
    letters = {"xa": "abcdefgh", "xb": "éèàùçabc", "xc": "klmnopqr"}  # made-up languages
    tables = [documents(spark, [(1000 * n + i, sentence(rng, 50, s)) for i in range(120)], lang)
              for n, (lang, s) in enumerate(letters.items())]
    table = tables[0].union(tables[1]).union(tables[2])
    network = learn_languages(table.where(~held_out(F.col("doc_id"), 4, 2)))
    found = table.where(held_out(F.col("doc_id"), 4, 2)).select("lang", language(F.col("text"), network).alias("f")).collect()
    assert sum(r.lang == r.f.lang for r in found) >= 0.98 * len(found)
    odd = {r.doc_id: r.f for r in documents(spark, odd_texts()).select("doc_id", language(F.col("text"), network).alias("f")).collect()}
    assert {odd[i].lang for i in (1, 2, 3, 6)} == {"und"} and odd[5].lang in letters and 0 < odd[5].score <= 1
    signs = documents(spark, [(1, "½ ② Ⅷ ²"), (2, "½ ab")]).select("doc_id", language(F.col("text"), network).alias("f"))
    assert {r.doc_id: r.f.lang == "und" for r in signs.collect()} == {1: True, 2: False}
    untaught = learn_languages(documents(spark, odd_texts(), None))
    assert {r[0].lang for r in tables[0].select(language(F.col("text"), untaught)).collect()} == {"und"}
