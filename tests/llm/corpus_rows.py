"""Small document tables for the corpus operators; every text here is made up for the tests."""

from __future__ import annotations

import os
import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, label string"


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]], lang: str | None = "en") -> DataFrame:
    """Documents with columns named like the operators' own, which must pass through unharmed."""
    rows = [(i, t, lang, "made up", None if t is None else len(t), 7, "kept") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def sentence(rng: random.Random, words: int, letters: str = "abcdefghijklmnop") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Null and empty texts and ids, repeated rows and ids, one long text, signs only, several scripts."""
    rng = random.Random(5)
    plain = sentence(rng, 60)
    return [(1, None), (2, ""), (3, "   \n\t "), (None, plain), (None, None), (4, plain), (4, plain), (4, "another text"),
            (5, sentence(rng, 30_000)), (6, "?!… --- ***"), (7, "Ünï çödé 中文 текст   x  y 12.5"), (8, "one"), (9, "one two")]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
