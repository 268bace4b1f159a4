"""The whole pipeline on a small corpus with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
from corpus_rows import documents, odd_texts, sentence


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(11)
    passage = sentence(rng, 40)
    copied = sentence(rng, 300)
    # The insult and the credential are made up for the test.
    texts = [(i, sentence(rng, 60) + (" zorgling" if i % 3 == 0 else "")) for i in range(100, 400)]
    texts += [(500, copied), (501, copied), (502, passage), (503, "token = abcdef123456 " + sentence(rng, 50)), *odd_texts()]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(100, 400)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, rows, str(tmp_path))
        assert after.columns == rows.columns
        after.write.parquet(str(tmp_path / name))
        rows = spark.read.parquet(str(tmp_path / name))
    kept = {r.doc_id: r for r in rows.collect()}
    clean = {i for i, _ in texts[:300] if i % 3}
    assert clean <= kept.keys() and not {i for i, _ in texts[:300] if i % 3 == 0} & kept.keys()
    assert 500 in kept and 501 not in kept and 502 not in kept
    assert kept[503].text.startswith("[secret] ") and kept[503].n_chars == len(kept[503].text)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == kept.keys()


def test_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
