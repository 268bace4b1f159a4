"""Micro-batches of a live stream go on from the card states that the ones before left."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import live_frame, rows_of, tx_frame, tx_row
from markovwatch.plans.training import train
from markovwatch.streaming import jobs, state

DAY = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def model(spark):
    history = [tx_row(card, f"h{card}{i}", DAY + dt.timedelta(hours=7 * i), 10.0 + i % 3) for card in "ab" for i in range(12)]
    return train(tx_frame(spark, history)).model


@pytest.fixture(scope="module")
def messages(spark):
    """Twelve made-up messages of three cards, one of them without history; two are fraud and one comes late."""
    rows = [tx_row("abc"[i % 3], f"t{i}", DAY + dt.timedelta(days=7, hours=3 * i if i != 9 else 1), 900.0 if i in (3, 4) else 11.0,
                   is_fraud=int(i in (3, 4))) for i in range(12)]
    return jobs.typed_messages(live_frame(spark, rows)).select(*jobs.SCORED_FIELDS)


def _evaluated(spark, model, batches):
    cards, found = spark.createDataFrame([], state.CARDS_SCHEMA), []
    for number, batch in enumerate(batches):
        rows = jobs.evaluate_batch(batch.withColumn("batch", F.lit(number).cast("bigint")), cards, model)
        cards = state.cards_after(cards, rows)
        found += rows_of(rows.select("offset", "rn", "gap", "is_late", "window", "recent_ids", "fraud_ids", "alert_ids", "score",
                                     "alert", "truth", "detected", "carried", "outcome"))
    return sorted(found, key=repr), rows_of(cards.select("cc_num", "rn", "newest", "fraud_ids", "alert_ids"))


def test_results_do_not_depend_on_where_batches_end(spark, model, messages):
    whole = _evaluated(spark, model, [messages])
    assert len(whole[0]) == 12
    assert _evaluated(spark, model, [messages.filter("offset < 150"), messages.filter("offset >= 150")]) == whole


def test_cards_are_scored_together(spark, model, messages):
    """No step runs once per card, so a micro-batch's cost does not follow its number of cards."""
    rows = jobs.evaluate_batch(messages.withColumn("batch", F.lit(0).cast("bigint")), spark.createDataFrame([], state.CARDS_SCHEMA), model)
    assert "Pandas" not in rows._jdf.queryExecution().executedPlan().toString()


def test_a_repeated_batch_is_added_once(spark, tmp_path):
    path = f"{tmp_path}/batch=0"
    jobs._add_once(spark.range(5), path)
    files = spark.read.parquet(path).inputFiles()
    jobs._add_once(spark.range(5), path)
    assert spark.read.parquet(path).inputFiles() == files
