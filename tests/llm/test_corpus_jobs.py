"""Every corpus job over a folder of small tables, against a plain version written from its definition."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from corpus_rows import documents, odd_texts, sentence, tokenizer
from test_phrases import plainly as plain_phrases

from markovwatch.llm import queries

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PASSAGE = sentence(random.Random(8), 20)
ITEMS = [(0, PASSAGE), (1, None), (2, "short item"), (10, PASSAGE + " and more"), (11, "?!")]


def corpus() -> list[tuple[int, str | None, str | None]]:
    """Id, text and language of every document."""
    rng = random.Random(9)
    long = sentence(rng, 700)
    # Credentials made up for the tests.
    made = ['é api_key = "abc_DEF-12" and PASSWORD: short', "Token:abcdef1 AKIA" + "Q7" * 9, "é" + "0a" * 13 + " " + "f" * 23,
            "secret=AKIA" + "Z9" * 10, f"before {PASSAGE.upper()}, after", "x " * 900 + PASSAGE, "one short-ITEM here", long, long.upper() + " ",
            long + " end", "New York City. " * 15, "½ ² ①", "<|endoftext|> by name"]
    texts = [text for _, text in odd_texts()] + made
    rows = [(i, text, "en" if i % 9 else None) for i, text in enumerate(texts)]
    for i in range(400):
        first = i % 2 == 0
        words = sentence(rng, 40, "abcdefghijk" if first else "lmnopqrstuv").split()
        if i % 4 < 2:
            words[rng.randrange(40)] = "zorgling"
        rows.append((1000 + i, " ".join(words), "aa" if first else "bb"))
    return rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = corpus()
    by_lang = [documents(spark, [(i, t) for i, t, own in rows if own == lang], lang) for lang in ("en", "aa", "bb", None)]
    tables = {
        "documents": by_lang[0].union(by_lang[1]).union(by_lang[2]).union(by_lang[3]),
        "benchmark": spark.createDataFrame(ITEMS, "item_id long, text string"),
        "labels": spark.createDataFrame([(i, int(lang == "aa"), int("zorgling" in t)) for i, t, lang in rows if i >= 1000],
                                        "doc_id long, quality int, toxic int"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def test_secrets(spark, folder):
    shapes = [("assign", r"""(?ai:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 6),
              ("access", r"(AKIA[A-Z0-9]+)", 20), ("hex", r"([0-9a-f]+)", 24)]
    found = queries.find_secrets(spark, folder)
    assert found.dtypes[:6] == [("doc_id", "bigint"), ("n_assign", "bigint"), ("n_access", "bigint"), ("n_hex", "bigint"),
                                ("base_sha256", "string"), ("spans", "string")]
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(corpus())
    for doc_id, text, _ in corpus():
        spans = sorted((m.start(), order, m.end()) for order, (_, shape, least) in enumerate(shapes)
                       for m in re.finditer(shape, text or "") if len(m[1]) >= least)
        base = [f"{shapes[order][0]}:{start}:{end}" for start, order, end in spans]
        r = rows[doc_id]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(b.startswith(kind) for b in base) for kind in ("assign", "access", "hex")]
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("random")] == base
    assert sum(r.n_assign for r in rows.values()) == 3 and sum(r.n_access for r in rows.values()) == 2


def test_languages(spark, folder):
    found = queries.identify_languages(spark, folder)
    assert found.dtypes[:4] == [("doc_id", "bigint"), ("held_out", "boolean"), ("lang_pred", "string"), ("score", "double")]
    rows, right = {r.doc_id: r for r in found.collect()}, []
    assert len(rows) == len(corpus())
    for doc_id, text, lang in corpus():
        r = rows[doc_id]
        assert r.held_out == (fold(doc_id, 4) == 2) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in text or "")) and r.lang_pred in ("und", "en", "aa", "bb")
        if r.held_out and doc_id >= 1000:
            right.append(r.lang_pred == lang)
    assert np.mean(right) > 0.9


def test_stored_tokens(spark, folder):
    from tokenizers import Tokenizer

    plain, at, expected = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), 0, []
    for doc_id, text, _ in sorted(corpus(), key=lambda row: row[0]):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        expected.append((doc_id, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    found = queries.store_tokens(spark, folder)
    assert found.dtypes[:4] == [("doc_id", "bigint"), ("start", "bigint"), ("n_tokens", "bigint"), ("ids_crc32", "bigint")]
    assert sorted(tuple(r)[:4] for r in found.collect()) == expected


def test_packed_sequences(spark, folder):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    found = queries.pack_sequences(spark, folder)
    assert found.columns[:7] == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert {kind for _, kind in found.dtypes[:7]} == {"bigint"}
    by_document, by_sequence = {}, {}
    for r in found.collect():
        by_document.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert len(by_document) == len(corpus())
    for doc_id, text, _ in corpus():
        ids, at = np.array(plain.encode(text or "", add_special_tokens=False).ids + [1], "<u4"), 0
        for r in sorted(by_document[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids)) and r.length > 0
            at += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start:at].tobytes())
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048


def test_near_duplicate_groups(spark, folder):
    prints = {}
    for doc_id, text, _ in corpus():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
        prints[doc_id] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group, changed = {i: i for i in prints}, True
    while changed:
        changed = False
        for a in prints:
            least = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
            changed, group[a] = changed or least < group[a], least
    found = queries.group_near_duplicates(spark, folder)
    assert found.dtypes[:3] == [("doc_id", "bigint"), ("fingerprint", "string"), ("component_id", "bigint")]
    assert sorted(tuple(r)[:3] for r in found.collect()) == sorted((i, f"{prints[i]:016x}", group[i]) for i in prints)


def test_benchmark_overlap(spark, folder):
    def words_of(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = {}
    for item_id, text in ITEMS:
        words = words_of(text)
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(str(item_id))
    expected = []
    for doc_id, text, _ in corpus():
        words, hit, items = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if (own := windows.get(tuple(words[i:i + size]))):
                    hit.update(range(i, i + size))
                    items |= own
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected.append((doc_id, len(words), len(hit), len(items), digest, 0 < len(words) <= 20 * len(hit)))
    found = queries.find_benchmark_overlap(spark, folder)
    assert found.dtypes[:6] == [("doc_id", "bigint"), ("n_words", "bigint"), ("n_hit", "bigint"), ("n_items", "bigint"),
                                ("items_sha256", "string"), ("contaminated", "boolean")]
    assert sorted(tuple(r)[:6] for r in found.collect()) == sorted(expected)
    assert sum(row[2] > 0 for row in expected) == 3


@pytest.mark.parametrize("job, folds, unseen, least", [(queries.score_quality, 3, 1, 0.5), (queries.score_toxicity, 4, 2, 0.3)])
def test_classifiers(spark, folder, job, folds, unseen, least):
    found = job(spark, folder)
    assert found.dtypes[:4] == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    rows, right = {r.doc_id: r for r in found.collect()}, []
    assert len(rows) == len(corpus())
    for doc_id, text, lang in corpus():
        r = rows[doc_id]
        assert r.held_out == (fold(doc_id, folds) == unseen) and 0 <= r.score <= 1 and r.predicted == (r.score >= least)
        if r.held_out and doc_id >= 1000:
            right.append(r.predicted == (lang == "aa" if job is queries.score_quality else "zorgling" in text))
    assert np.mean(right) > 0.9


def test_phrases(spark, folder):
    by_lang = {}
    for (lang, phrase), values in plain_phrases(corpus(), 10, 50).items():
        by_lang.setdefault(lang, []).append((phrase, *values))
    expected = []
    for lang, found in by_lang.items():
        found.sort(key=lambda p: (-p[5], -p[1], p[0].encode()))
        expected += [(lang, rank, *p) for rank, p in enumerate(found[:2000], 1)]
    found = queries.list_phrases(spark, folder)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert expected and sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_nearest_vectors(spark, tmp_path):
    vectors = np.random.default_rng(3).normal(0, 1, (301, 12)).astype("f4")
    vectors[40:60] = vectors[40]  # ties
    spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(400, None, 1)],
                          "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = np.floor(1024 * vectors.astype("f8")).astype("i8")
    expected = []
    for q in range(0, 301, 100):
        best = sorted((-s, i) for i, s in enumerate((whole @ whole[q]).tolist()) if i != q)[:10]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    found = queries.search_vectors(spark, str(tmp_path))
    assert found.dtypes[:4] == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "bigint")]
    assert sorted(tuple(r)[:4] for r in found.collect()) == expected


def test_archived_pages(spark, tmp_path):
    pages = [(5, "a" * 100), (3, "a" * 100), (9, "a" * 100), (1, "a" * 99), (2, "a" * 99), (4, None), (6, ""), (7, "é" * 50), (8, "é" * 50)]
    spark.createDataFrame([(i, f"https://host.example/{i}", html) for i, html in pages],
                          "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for page_id, html in pages:
        payload = (html or "").encode()
        first = min(i for i, other in pages if (other or "").encode() == payload)
        again = len(payload) >= 100 and first != page_id
        expected.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", first if again else None))
    found = queries.archive_pages(spark, str(tmp_path))
    assert found.dtypes[:5] == [("page_id", "bigint"), ("payload_bytes", "bigint"), ("payload_digest", "string"), ("record_type", "string"),
                                ("refers_to", "bigint")]
    assert sorted((tuple(r)[:5] for r in found.collect()), key=lambda r: r[0]) == sorted(expected, key=lambda r: r[0])
