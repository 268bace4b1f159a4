"""Phrase mining against plain counting."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from markovwatch.llm import phrases

SCHEMA = "doc_id long, text string, lang string, words int, f int"


def plainly(rows, least, inside):
    """All phrases, counted and scored one by one."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = {}
    for lang in {lang or "und" for _, _, lang, *_ in rows}:
        counts, n = Counter(), 0
        for _, text, own, *_ in rows:
            if (own or "und") != lang:
                continue
            for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(lower)):
                words = re.findall(r"[^ \t]+", piece)
                n += len(words)
                counts.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
        common = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        for phrase, a in common.items():
            if any(100 * b >= inside * a for p, b in common.items() if len(p) > len(phrase) and phrase in (p[:-1], p[1:])):
                continue
            score, _, l, r = min((10 ** 6 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k, counts[phrase[:k]], counts[phrase[k:]])
                                 for k in range(1, len(phrase)))
            found[lang, " ".join(phrase)] = (a, l, r, n, score)
    return found


def test_phrases_match_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK", 4000)  # several blocks, and tiles that fill
    monkeypatch.setattr(phrases, "TILE", 4)
    rng = random.Random(3)
    words = ["New", "york", "City", "of", "the", "ñandú", "\x00", "CAFÉ", "end\u00a0mark", *(f"w{i}" for i in range(40))]
    rows = []
    for i in range(400):
        text = "".join(w + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n"]) for w in rng.choices(words, weights=[9] * 9 + [1] * 40, k=rng.randint(0, 60)))
        rows.append((i, text, rng.choice(["en", "en", "xx", None]), 1, 2))
    rows += [(900, None, "en", 1, 2), (901, "", None, 1, 2), (902, "new york " * 3000, "en", 1, 2), (None, "the same", "en", 1, 2), (902, "x" * 50_000, "en", 1, 2)]
    got = phrases.mine_phrases(spark.createDataFrame(rows, SCHEMA), 10, 50)
    assert {(r.lang, r.phrase): tuple(r)[2:] for r in got.collect()} == plainly(rows, 10, 50)
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pair_counts_are_the_same_in_full_and_thin_tiles(monkeypatch):
    rng = np.random.default_rng(1)
    left, right = (rng.zipf(1.3, 5000) % 900 + 1 for _ in range(2))
    want = Counter(zip(left.tolist(), right.tolist()))
    for tile in (1, 8, 4096):
        monkeypatch.setattr(phrases, "TILE", tile)
        a, b, n = phrases.count_pairs(left.astype("i8"), right.astype("i8"))
        assert dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == want


def test_counted_pairs_leave_a_block_in_small_batches():
    ids = np.arange(1, 3 * phrases.ROWS, dtype="<i4")  # every pair of neighbours is a new one
    block = pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array([ids.tobytes()], pa.binary())], ["lang", "ids"])
    batches = list(phrases._counted(iter([block]), phrases._neighbours))
    assert max(map(len, batches)) <= phrases.ROWS and sum(map(len, batches)) == len(ids) - 1


def test_a_full_block_takes_little_memory():
    draws = np.random.default_rng(0).integers(0, 20_000, phrases.BLOCK // 5)
    text = " ".join(map("w{}".format, draws.tolist()))[:phrases.BLOCK]
    tracemalloc.start()
    codes, _, _ = phrases.encode_words(pa.array([text]))
    phrases._neighbours((codes + 1).astype("i8"))
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 100e6
