"""Tokenisation, the token store, packing and length totals against the plain tokenizer."""

from __future__ import annotations

import numpy as np
import pytest
from corpus_rows import documents, odd_texts, tokenizer
from hypothesis import given, settings
from hypothesis import strategies as st

from markovwatch.llm.packing import balance, pack_documents, sequence_sizes
from markovwatch.llm.token_counts import context_totals, length_histogram, length_quantile, tokens_within
from markovwatch.llm.token_store import WaveletMatrix, find_token, read_token_store, write_token_store
from markovwatch.llm.tokens import TextEncoder, text_encoder

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def plain_ids(name: str, text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
@given(text=st.text(alphabet="ab's t1\n\t!éœ́Σİ  \x1c中—,.-~×", max_size=16))
@settings(max_examples=300, deadline=None)
def test_pieces_give_the_ids_of_the_whole_text(name, text):
    encoder = text_encoder(tokenizer(name))
    assert list(encoder.encode([text, None])) == [*encoder.whole([text]), b""]


@pytest.mark.parametrize("name", FILES)
def test_names_of_special_tokens_are_these_tokens(name):
    texts = ["x <|endoftext|> y", "<|endoftext|>", "a<|endof text|>", "×a÷b é×ü, naïve— x", "", "one more, and<|startoftext|>"]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in text_encoder(tokenizer(name)).encode(texts)] == [plain_ids(name, t) for t in texts]


def test_a_full_cache_starts_anew():
    encoder = TextEncoder(tokenizer(FILES[0]), cache_size=5)
    for text in ("one two three four", "five six seven one", "one two three four"):
        assert list(encoder.encode([text])) == encoder.whole([text]) and len(encoder._cache) <= 5 + 4


def test_rare_pieces_do_not_fill_a_worker():
    encoder = TextEncoder(tokenizer(FILES[0]))
    for start in (0, 110_000, 220_000):
        list(encoder.encode([" ".join(map("w{}".format, range(start, start + 110_000)))]))
    assert len(encoder._cache) < 250_000


@given(ids=st.lists(st.integers(0, 70_000), max_size=1200))
@settings(max_examples=40, deadline=None)
def test_wavelet_matrix_answers_like_the_list(ids):
    matrix = WaveletMatrix.build(np.array(ids, "u4"))
    assert matrix.decode().tolist() == ids
    for token in {*ids[:3], 5}:
        places = [i for i, x in enumerate(ids) if x == token]
        assert matrix.rank(token) == len(places)
        assert matrix.rank(token, len(ids) // 2) == sum(p < len(ids) // 2 for p in places)
        assert [matrix.select(token, k) for k in range(len(places))] == places
        with pytest.raises(IndexError):
            matrix.select(token, len(places))
    assert [matrix.access(i) for i in range(0, len(ids), 97)] == ids[::97]


def test_token_store_round_trip(spark, tmp_path):
    path = str(tmp_path / "store")
    texts = odd_texts()
    write_token_store(documents(spark, texts), path, tokenizer(FILES[0]), end_id=0, shard_tokens=500)
    rows = read_token_store(spark, path).collect()
    expected = sorted((-1 if i is None else i, *plain_ids(FILES[0], t), 0) for i, t in texts)
    assert sorted((-1 if r.doc_id is None else r.doc_id, *np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == expected
    in_order = sorted(rows, key=lambda r: r.start)
    assert [r.start for r in in_order] == np.cumsum([0] + [r.n_tokens for r in in_order])[:-1].tolist()
    ids = [-1 if r.doc_id is None else r.doc_id for r in in_order]
    assert ids == sorted(ids)
    ends = {(r.doc_id, r.position) for r in find_token(spark, path, 0).collect()}
    assert ends >= {(r.doc_id, r.n_tokens - 1) for r in rows}


def test_empty_tables(spark, tmp_path):
    none = documents(spark, [])
    write_token_store(none, str(tmp_path / "none"), tokenizer(FILES[0]), end_id=0)
    assert read_token_store(spark, str(tmp_path / "none")).count() == 0
    assert pack_documents(none, tokenizer(FILES[1]), end_id=1).count() == 0
    histogram = length_histogram(none, tokenizer(FILES[0]))
    assert context_totals(histogram).count() == 0
    assert tuple(tokens_within(histogram, 10).first()) == (0, 0, 0)


def test_packing_keeps_every_token_once(spark):
    texts = odd_texts()
    pieces = pack_documents(documents(spark, texts), tokenizer(FILES[1]), end_id=1, capacity=64, group_tokens=4096).collect()
    packed = {}
    for p in pieces:
        packed.setdefault(p.sequence_id, []).append((p.offset, len(p.ids) // 4))
    for parts in packed.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64 and ends[-1] & (ends[-1] - 1) == 0
    long_text = b"".join(p.ids for p in sorted((p for p in pieces if p.doc_id == 5), key=lambda p: p.start))
    assert np.frombuffer(long_text, "<u4").tolist() == plain_ids(FILES[1], dict(texts[5:])[5]) + [1]
    assert sum(len(p.ids) // 4 for p in pieces) == sum(len(plain_ids(FILES[1], t)) + 1 for _, t in texts)


def test_sequences_have_even_cost():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 2048, 600).tolist()
    cost = {}
    for _, _, n, sequence in balance(lengths, 2048, 1, 1 / 1024):
        cost[sequence] = cost.get(sequence, 0) + n + n * n / 1024
    full = len([s for s in sequence_sizes(sum(lengths), 2048) if s == 2048])
    in_order = np.zeros(full + 1)
    at = 0
    for n in lengths:
        in_order[min(full, at // 2048)] += n + n * n / 1024
        at += n
    assert np.std([cost[s] for s in range(full)]) < 0.8 * np.std(in_order[:full])


def test_length_totals(spark):
    lengths = [len(plain_ids(FILES[0], t)) for _, t in odd_texts()]
    histogram = length_histogram(documents(spark, odd_texts()), tokenizer(FILES[0]))
    totals = context_totals(histogram)
    for r in totals.collect():
        longer = [n for n in lengths if n >= r.n_tokens]
        assert (r.docs_at_least, r.tokens_at_least) == (len(longer), sum(longer))
        assert r.tokens_within == sum(min(n, r.n_tokens) for n in lengths)
        assert r.docs_cut == sum(n > r.n_tokens for n in lengths)
    assert tokens_within(histogram, 100).first().tokens_within == sum(min(n, 100) for n in lengths)
    assert length_quantile(totals, 0.5).first().n_tokens == sorted(lengths)[(len(lengths) - 1) // 2]
