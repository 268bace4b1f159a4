"""Training shuffles the history no more often, and no wider, than its steps need."""

from __future__ import annotations

import re

import pytest

from helpers import rows_of
from markovwatch.operators import features, model


@pytest.fixture
def no_broadcast(spark):
    """Joins as they are on tables too large to broadcast."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    yield
    spark.conf.set(setting, before)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_is_shuffled_once_for_all_bands(spark, no_broadcast):
    rows = spark.createDataFrame(
        [("c1", "food", 5.0, "10:00:00", 50), ("c1", None, 5.0, "10:00:00", 5), ("c2", "food", 9.0, "23:00:00", None)],
        "cc_num string, category string, amt double, trans_time string, gap bigint",
    )
    amounts = spark.createDataFrame([("c1", "food", 1.0, 4.0), ("c1", "fuel", 1.0, 9.0)], "cc_num string, category string, low double, high double")
    gaps = spark.createDataFrame([("c1", 10.0, 20.0)], "cc_num string, low double, high double")
    lettered = features.apply_letters(rows, amounts, gaps)
    assert not re.search(r"hashpartitioning\(cc_num#\d+, category#\d+", _plan(lettered))
    found = {(r.cc_num, r.category): (r.amt_low, r.amt_high, r.vel_low, r.vel_high) for r in lettered.collect()}
    assert found == {
        ("c1", "food"): (1.0, 4.0, 10.0, 20.0), ("c1", None): (None, None, 10.0, 20.0), ("c2", "food"): (None,) * 4,
    }


def test_card_sequences_leave_transaction_numbers_behind(spark):
    rows = [("c1", None, i, f"t{i}", i, "NNN") for i in range(1, 4)]
    states = spark.createDataFrame(rows, "cc_num string, profile string, unix_time bigint, trans_num string, seq bigint, state_code string")
    cards = model.level_sequences(states).filter("level = 'card'")
    assert "trans_num" not in re.sub(r"Scan ExistingRDD\[.*", "", _plan(cards))
    assert sorted((r.seq, r.n_states, r.prev_state) for r in cards.collect()) == [(1, 3, None), (2, 3, "NNN"), (3, 3, "NNN")]


def test_sequences_are_counted_before_they_are_stored(spark):
    codes = ["NNN", "HNN", "NNN", "LNN"]
    rows = [("c1", "p", i, f"t{i}", i, codes[i % 4]) for i in range(1, 201)]
    states = spark.createDataFrame(rows, "cc_num string, profile string, unix_time bigint, trans_num string, seq bigint, state_code string")
    sequences = model.level_sequences(states)
    steps = model.step_counts(sequences)
    assert sequences.count() == 400 and steps.count() < 30
    assert rows_of(model.last_states(steps)) == rows_of(model.last_states(sequences))
    counted = model.transition_counts(model.state_transitions(steps))
    assert rows_of(counted) == rows_of(model.transition_counts(model.state_transitions(sequences)))
    assert {r.n for r in counted.collect()} == {49, 50}
