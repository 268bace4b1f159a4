"""Stored outputs read back exactly: model tables, label splits, replay chunks, key-values."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import rows_of, tx_line, tx_row
from markovwatch.config import TX_FIELDS
from markovwatch.plans import catalog, prepare, training
from markovwatch.plans.batch import FraudJob
from markovwatch.runtime import store_version, stored_path
from markovwatch.sources import lines
from markovwatch.sources.tables import read_table


def test_model_tables_round_trip_and_rewrite_replaces(spark, sf0001):
    model = FraudJob(spark, sf0001).model
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    counts = {r.table_name: r.rows for r in training.write_model(model, path).collect()}
    back = training.read_model(spark, path)
    for name, df in model.tables().items():
        assert counts[name] == df.count()
        assert rows_of(getattr(back, name)) == rows_of(df)
    smaller = training.train(read_table(spark, sf0001, "card_tx").filter(F.col("cc_num") < "4")).model
    training.write_model(smaller, path)
    assert rows_of(training.read_model(spark, path).transition_counts) == rows_of(smaller.transition_counts)


def test_training_twice_leaves_one_current_model(spark, sf0001):
    first = rows_of(catalog.train_model(spark, sf0001))
    again = catalog.train_model(spark, sf0001)
    path = stored_path(spark, "model")
    assert rows_of(again) == first == rows_of(training.read_model(spark, path).transition_counts)
    broken = {"transition_counts": spark.range(1), "amount_bounds": spark.range(1).select(F.raise_error(F.lit("made up for the test")))}
    with pytest.raises(Exception, match="made up"):
        store_version(spark, path, broken)
    assert rows_of(training.read_model(spark, path).transition_counts) == first


def test_empty_segment_keeps_labels_apart(spark):
    when = dt.datetime(2024, 1, 7)
    rows = [tx_line(tx_row("4000000000000001", f"{i:032x}", when, 5.0, is_fraud=i % 2, profile="")) for i in range(4)]
    table = spark.createDataFrame([(r,) for r in rows], "line string")
    out = prepare.split_segments_by_label(table, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/splits")
    assert {(r.name, r.n_rows) for r in out.collect()} == {("l_.csv", 2), ("f_.csv", 2)}


def test_label_splits_keep_every_row_in_time_order(spark, sf0001):
    tx = read_table(spark, sf0001, "card_tx")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/splits"
    out = prepare.write_label_splits(tx, path)
    assert out.count() == tx.count()
    stored = spark.read.parquet(path)
    assert rows_of(stored.select(*TX_FIELDS)) == rows_of(tx)
    # Within each stored file, rows follow time then transaction number.
    files = stored.select(F.input_file_name().alias("f"), F.monotonically_increasing_id().alias("i"), "unix_time", "trans_num")
    for f in [r.f for r in files.select("f").distinct().collect()]:
        keys = [(r.unix_time, r.trans_num) for r in files.filter(F.col("f") == f).orderBy("i").collect()]
        assert keys == sorted(keys)


def test_replay_chunks_hold_the_lines_in_order(spark, sf001):
    tx_lines = read_table(spark, sf001, "tx_lines")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/chunks"
    limit = 60_000
    seg = "adults_50up_female_urban"
    out = prepare.prepare_stream_chunks(tx_lines, seg, path, limit)
    expected = [r.trans_num for r in out.orderBy("seq").collect()]
    got = []
    for chunk in sorted(os.listdir(path), key=lambda d: int(d.split("=")[1]) if "=" in d else -1):
        if not chunk.startswith("chunk_id="):
            continue
        text = spark.read.text(f"{path}/{chunk}").select(
            F.input_file_name().alias("f"), F.monotonically_increasing_id().alias("i"), "value"
        )
        rows = text.orderBy("f", "i").collect()
        assert sum(len(r.value.encode()) + 1 for r in rows) <= limit
        got += [r.value.split("|")[16] for r in rows]
    assert len(os.listdir(path)) > 2 and got == expected
    valid = lines.scan_transactions(tx_lines.filter(F.col("file_name").endswith(f"/{seg}.csv")))
    assert len(expected) == valid.count()


def test_model_key_values_read_back_to_the_model(spark, sf0001):
    kv = {r.key: r.value for r in catalog.model_key_values(spark, sf0001).collect()}
    model = FraudJob(spark, sf0001).model
    for r in model.velocity_bounds.collect():
        low, high = kv[f"velocity_{r.cc_num}"].split(",")
        assert (float(low), float(high)) == (r.low, r.high)
    for r in model.amount_bounds.collect():
        value = kv[f"{r.category}_{r.cc_num}"]
        assert value is None if r.low is None else tuple(map(float, value.split(","))) == (r.low, r.high)
    for r in model.card_summary.collect():
        assert int(kv[f"count_{r.cc_num}"]) == r.tx_count and int(kv[f"timestamp_{r.cc_num}"]) == r.last_unix_time
