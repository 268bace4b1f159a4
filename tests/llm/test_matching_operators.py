"""Near duplicates, benchmark passages, vector search and secrets against brute force."""

from __future__ import annotations

import random
import string

import numpy as np
from corpus_rows import documents, odd_texts, sentence
from pyspark.sql import functions as F

from markovwatch.llm.components import connected_components
from markovwatch.llm.decontamination import benchmark_overlap, drop_contaminated
from markovwatch.llm.secret_scan import RandomStringModel, learn_random_strings, redact_secrets, secret_spans
from markovwatch.llm.simhash import close_fingerprints, drop_near_duplicates, simhash_groups, text_fingerprint
from markovwatch.llm.top_k_search import exact_top_k, integer_vectors, promising


def test_pigeonring_filter_loses_no_pair(spark):
    rng = random.Random(1)
    values = {0, -1, 1 << 62}
    for _ in range(60):
        base = rng.getrandbits(64)
        for flips in range(5):
            value = base
            for bit in rng.sample(range(64), flips):
                value ^= 1 << bit
            values.add(value - (1 << 64) if value >> 63 else value)
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    near = {(a, b) for a in values for b in values if a < b and (a ^ b & (1 << 64) - 1 if a >= 0 <= b else (a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    for segments in (4, 8, 16):
        assert {tuple(r) for r in close_fingerprints(prints, 2, segments).collect()} == near


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 500 for i in range(501, 560)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicate_groups(spark):
    rng = random.Random(2)
    long = sentence(rng, 900)
    texts = [*odd_texts(), (20, long), (19, long.upper()), (21, long + " end"), (22, sentence(rng, 900))]
    rows = simhash_groups(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    by_id = {r.doc_id: r for r in rows}
    assert by_id[20].component_id == by_id[19].component_id == 19
    assert by_id[22].component_id == 22
    assert {by_id[i].component_id for i in (1, 2, 3)} == {1} and by_id[1].fingerprint == 0
    assert text_fingerprint("One  two", 3) == text_fingerprint("one two", 3) != text_fingerprint("two one", 3)
    kept = drop_near_duplicates(documents(spark, texts))
    assert kept.columns == documents(spark, texts).columns
    groups = {r.group for r in rows}
    assert kept.count() == len(groups)
    assert {r.doc_id for r in kept.collect()} >= {1, 19, 22}
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_benchmark_overlap(spark):
    words = [f"w{i}" for i in range(40)]
    passage = " ".join(words[:15])
    items = [(1, passage), (2, "short ITEM"), (3, None), (4, "..."), (10, passage), (None, "no id here")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [(1, f"before {passage.upper()}, after"), (1, f"before {passage.upper()}, after"), (2, " ".join(words[1:13])),
             (3, "a short-item; short item"), (4, None), (5, ""), (6, "x " * 5000 + " ".join(words[2:15])), (None, "No ID here!"),
             (7, "É short ÉITEM")]
    rows = {r.doc_id: r for r in benchmark_overlap(documents(spark, texts), benchmark).collect()}
    assert (rows[1].n_words, rows[1].n_hit, rows[1]["items"], rows[1].contaminated) == (17, 15, ["1", "10"], True)
    assert rows[2].n_hit == 0
    assert (rows[3].n_words, rows[3].n_hit, rows[3]["items"]) == (5, 4, ["2"])
    assert (rows[4].n_words, rows[5].n_words, rows[4].contaminated) == (0, 0, False)
    assert (rows[6].n_hit, rows[6].contaminated) == (13, False)
    assert (rows[None].n_hit, rows[None]["items"]) == (3, [])
    assert rows[7].n_hit == 0
    kept = drop_contaminated(documents(spark, texts), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 6, 7] and kept.columns == documents(spark, []).columns
    assert drop_contaminated(documents(spark, texts), benchmark.limit(0)).count() == len(texts)


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 1, (700, 10))
    vectors[100:400] = vectors[100]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 10), (903, [float("inf")] * 10), (904, []), (None, [9.0] * 10)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(5)
    whole = np.floor(1024 * vectors).astype("i8")
    scores = whole @ whole.T
    expected = []
    for q in range(0, 700, 50):
        best = sorted((-s, i) for i, s in enumerate(scores[q].tolist()) if i != q)[:10]
        expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    for block in (4096, 5):
        found = exact_top_k(integer_vectors(table, "embedding"), F.col("vec_id") % 50 == 0, k=10, query_block=block)
        assert sorted(tuple(r) for r in found.collect()) == expected
    few = exact_top_k(integer_vectors(table.where("vec_id < 3"), "embedding"), F.col("vec_id") == 0, k=10)
    assert [r.vec_id for r in few.orderBy("rank").collect()] == [i for _, i in sorted((-scores[0, i], i) for i in (1, 2))]
    assert exact_top_k(integer_vectors(table.limit(0), "embedding"), F.lit(True), k=10).count() == 0


def test_an_empty_vector_scores_zero(spark):
    table = spark.createDataFrame([(0, []), (1, [1.0, 0.0]), (2, [-1.0, 0.0]), (3, None)], "vec_id long, embedding array<double>")
    found = exact_top_k(integer_vectors(table, "embedding"), F.lit(True), k=5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [
        (0, 1, 0), (0, 2, 0), (1, 0, 0), (1, 2, -1024 ** 2), (2, 0, 0), (2, 1, -1024 ** 2)]


def test_cutoffs_save_local_scores_and_lose_no_entry():
    rng = np.random.default_rng(5)
    strength = np.repeat([8.0, 4.0, 2.0, 1.0], 4)
    vectors = np.floor(1024 * rng.normal(0, 1, (3000, 16)) * strength)
    queries = vectors[:30]
    scores = queries @ vectors.T
    cutoffs = np.sort(scores, axis=1)[:, -10]
    cutoffs[3] = -np.inf
    segments = [np.arange(i, i + 4) for i in range(0, 16, 4)]
    query, row, work = promising([queries[:, s] for s in segments], [vectors[:, s] for s in segments], cutoffs)
    assert {*zip(query.tolist(), row.tolist())} == {*zip(*(x.tolist() for x in np.nonzero(scores >= cutoffs[:, None])))}
    assert work < 0.5 * scores.size * len(segments)


def test_secrets(spark):
    rng = random.Random(6)
    # Credentials made up for the test.
    hidden = "".join(rng.choices(string.ascii_letters + string.digits, k=40))
    texts = [(1, 'é api_key = "abcdef12" and Token: ab'), (2, "key AKIA" + "Q7" * 8 + " end"), (3, "0a" * 12), (4, "0a" * 11),
             (5, f"saw {hidden} there"), (6, "password: AKIA" + "Z9" * 8), (7, None), (8, "")]
    prose = [(100 + i, sentence(rng, 200)) for i in range(60)]
    table = documents(spark, texts + prose + [(i + 200, t) for i, t in odd_texts()[-3:]])
    model = learn_random_strings(table)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.s]
             for r in table.select("doc_id", secret_spans(F.col("text"), model).alias("s")).collect()}
    assert found[1] == [("assign", 2, 21)]
    assert found[2] == [("access", 4, 24)] and found[3] == [("hex", 0, 24)] and "hex" not in str(found[4])
    assert found[5] == [("random", 4, 44)]
    assert found[6] == [("assign", 0, 30), ("access", 10, 30)]
    assert found[7] == found[8] == [] and not any(found[i] for i, _ in prose)
    clean = {r.doc_id: r.text for r in table.select("doc_id", redact_secrets(F.col("text"), model).alias("text")).collect()}
    assert clean[5] == "saw [secret] there" and clean[6] == "[secret]" and clean[7] is None and clean[100] == prose[0][1]
    assert RandomStringModel.fit([], []).spans(f"saw {hidden} there") == []


def test_a_repeated_key_does_not_vouch_for_itself(spark):
    rng = random.Random(16)
    # Credentials made up for the test; each stands in one, two or five documents of a small corpus.
    keys = {n: "".join(rng.choices(string.ascii_letters + string.digits, k=40)) for n in (1, 2, 5)}
    texts = [(10 * n + i, f"saw {key} there") for n, key in keys.items() for i in range(n)]
    prose = [(100 + i, sentence(rng, 200)) for i in range(60)]
    table = documents(spark, texts + prose)
    found = table.select("doc_id", secret_spans(F.col("text"), learn_random_strings(table)).alias("s")).collect()
    assert {r.doc_id for r in found if [tuple(s) for s in r.s] == [(4, 44, "random")]} == {i for i, _ in texts}
    assert not any(r.s for r in found if r.doc_id >= 100)


def test_random_strings_beside_any_sign(spark):
    rng = random.Random(7)

    def key(length: int) -> str:
        return "".join(rng.choices(string.ascii_letters + string.digits, k=length))

    # Credentials, users and hosts made up for the test; {} is where a credential stands.
    forms = ["Authorization: Bearer {}.{}.{}", "postgres://reader:{}@host.example/main", "https://files.example/report?sig={}&page=two",
             "https://hooks.example.com/services/{}", "é{}ü", "the key {}!", "mail/{}/inbox"]
    words = """according across although another authorization because before between children company country different
        example experience financial following government important including information international language management
        members national network nothing official organization particular performance perhaps possible president private
        probably problem production programme provide question quickly remember research security services several
        situation software something sometimes standard students support technology themselves through together
        understand university various whatever whether without working yesterday""".split()
    prose = [(100 + i, " ".join(rng.choices(words, k=200)) + f" then {key(16)} and {key(30)}") for i in range(60)]
    texts, hidden = [], {}
    for i, (form, length) in enumerate((f, n) for f in forms for n in (16, 32)):
        hidden[i] = [key(length) for _ in range(form.count("{}"))]
        texts.append((i, form.format(*hidden[i])))
    texts += [(50, "https://hooks.example.com/services/report?page=two"), (51, "saw " + "/".join(key(n) for n in (3, 20, 2, 15)) + "= there")]
    table = documents(spark, texts + prose)
    model = learn_random_strings(table)
    clean = {r.doc_id: r.text for r in table.select("doc_id", redact_secrets(F.col("text"), model).alias("text")).collect()}
    for i, (form, _) in enumerate((f, n) for f in forms for n in (16, 32)):
        assert clean[i] == form.replace("{}", "[secret]")
    assert clean[50] == texts[-2][1] and clean[51] == "saw [secret]= there"
    assert all(clean[i].endswith(" then [secret] and [secret]") and clean[i].count("[secret]") == 2 for i, _ in prose)
