"""Golden cases worked out by hand in exact fractions."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from helpers import live_frame, tx_frame, tx_row
from markovwatch.functions.letters import window_miss
from markovwatch.operators import evaluation, features, model as mdl, scoring
from markovwatch.plans.batch import FraudJob


def _sequence(spark, codes):
    """The codes as one card's training states, a second apart, without a segment."""
    rows = [("c1", None, i, f"t{i}", i, code) for i, code in enumerate(codes, start=1)]
    states = spark.createDataFrame(
        rows, "cc_num string, profile string, unix_time bigint, trans_num string, seq bigint, state_code string"
    )
    return mdl.level_sequences(states)


def test_matrix_counts_replace_uniform_prior(spark):
    seq = _sequence(spark, ["NNN", "NNN", "NNN", "HNN", "NNN"])
    counts = mdl.transition_counts(mdl.state_transitions(seq))
    m = {(r.from_state, r.to_state): r.prob for r in mdl.transition_matrix(counts, "card").collect()}
    assert m[("NNN", "NNN")] == pytest.approx(18 / 35)
    assert m[("NNN", "HNN")] == pytest.approx(9 / 35)
    assert m[("NNN", "LAL")] == pytest.approx(1 / 70)
    assert m[("HNN", "NNN")] == pytest.approx(18 / 35)
    assert m[("HNN", "HAH")] == pytest.approx(1 / 35)
    assert ("NAN", "NNN") not in m  # a from-state never left is uniform and not listed
    for f in ("NNN", "HNN"):
        assert sum(p for (a, _), p in m.items() if a == f) == pytest.approx(1.0)


def test_window_scored_against_its_own_matrix(spark):
    seq = _sequence(spark, ["NNN", "NNN", "NNN", "HNN", "NNN"])
    counts = mdl.transition_counts(mdl.state_transitions(seq))
    window = F.array(*[F.lit(s) for s in ["NNN", "NNN", "NNN", "HNN", "NNN"]])
    miss = mdl.step_probs(counts).select(window_miss(window, F.col("probs"), 4)).first()[0]
    assert miss == pytest.approx(11 / 20)
    packed = mdl.packed_matrices(counts, mdl.last_states(seq)).first()
    assert len(packed.probs) == 324 and sum(packed.probs) == pytest.approx(18.0)


def test_last_states_and_segment_order(spark):
    assert mdl.last_states(_sequence(spark, ["NNN", "HNN", "LNN", "NNL", "NNH"])).first().states == [
        "HNN", "LNN", "NNL", "NNH"
    ]
    # Two cards of one segment take turns, so its transitions cross cards.
    rows = [("c1", "p", 1, "a", 1, "NNN"), ("c2", "p", 2, "b", 1, "HNN"), ("c1", "p", 3, "c", 2, "LNN")]
    states = spark.createDataFrame(
        rows, "cc_num string, profile string, unix_time bigint, trans_num string, seq bigint, state_code string"
    )
    steps = mdl.state_transitions(mdl.level_sequences(states)).collect()
    assert sorted((r.level, r.entity, r.from_state, r.to_state) for r in steps) == [
        ("card", "c1", "NNN", "LNN"), ("profile", "p", "HNN", "LNN"), ("profile", "p", "NNN", "HNN"),
    ]


def test_velocity_bounds_take_exact_ranks(spark):
    # Gaps of 10, 20, ..., 100 seconds: ranks 1 and 9 of 10.
    times = [sum(range(10, 10 * k + 1, 10)) for k in range(11)]
    rows = spark.createDataFrame([("c1", f"t{i:02d}", t) for i, t in enumerate(times)],
                                 "cc_num string, trans_num string, unix_time bigint")
    assert tuple(features.velocity_bounds(features.with_gaps(rows)).first()) == ("c1", 55.0, 10.0, 90.0)


# One card, alone in its segment: six purchases of 10.00 at noon on January 1..6,
# then ten live rows with a burst of four night-time frauds.
TRAIN = [dt.datetime(2024, 1, d, 12, 0) for d in range(1, 7)]
LIVE = [
    (dt.datetime(2024, 1, 7, 12, 0), 10.0, 0),
    (dt.datetime(2024, 1, 7, 23, 0), 900.0, 1),
    (dt.datetime(2024, 1, 7, 23, 5), 900.0, 1),
    (dt.datetime(2024, 1, 7, 23, 10), 900.0, 1),
    (dt.datetime(2024, 1, 7, 23, 15), 900.0, 1),
    (dt.datetime(2024, 1, 9, 12, 0), 10.0, 0),
    (dt.datetime(2024, 1, 10, 12, 0), 10.0, 0),
    (dt.datetime(2024, 1, 11, 12, 0), 10.0, 0),
    (dt.datetime(2024, 1, 12, 12, 0), 10.0, 0),
    (dt.datetime(2024, 1, 13, 12, 0), 10.0, 0),
]
STATES = ["NNN", "HAH", "HAH", "HAH", "HAH", "NNL", "NNN", "NNN", "NNN", "NNN"]
SCORES = [
    Fraction(17, 107), Fraction(157, 428), Fraction(4339, 7704), Fraction(1463, 1926), Fraction(2455, 2568),
    Fraction(17, 18), Fraction(17, 18), Fraction(1921, 2568), Fraction(2125, 3852), Fraction(2737, 7704),
]
TRUTH = [0, 1, 1, 1, 1, 1, 1, 1, 1, 0]
DETECTED = [0, 0, 0, 0, 1, 1, 1, 1, 1, 0]


@pytest.fixture(scope="module")
def trace_job(spark):
    card = "4000000000000001"
    train = [tx_row(card, f"t{i:03d}", t, 10.0) for i, t in enumerate(TRAIN)]
    live = [tx_row(card, f"l{i:03d}", t, a, is_fraud=f) for i, (t, a, f) in enumerate(LIVE)]
    return FraudJob(spark, None, tables={"card_tx": tx_frame(spark, train), "live_feed": live_frame(spark, live)})


def test_scoring_trace(trace_job):
    rows = sorted(trace_job.scored.collect(), key=lambda r: r.rn)
    assert [r.state_code for r in rows] == STATES
    for r, expected in zip(rows, SCORES):
        assert r.score == pytest.approx(float(expected), abs=1e-12)
    assert [r.alert for r in rows] == [False] * 4 + [True] + [False] * 5


def test_evaluation_trace(trace_job):
    rows = sorted(trace_job.evaluated.collect(), key=lambda r: r.rn)
    assert [int(r.truth) for r in rows] == TRUTH
    assert [r.detected for r in rows] == DETECTED
    assert [r.carried for r in rows] == [0, 0, 0, 0, 0, 1, 1, 1, 1, 0]
    c = evaluation.confusion_counts(trace_job.evaluated).first()
    assert (c.tn, c.fn, c.fp, c.tp) == (2, 3, 0, 5)
    rates = evaluation.detection_rates(trace_job.evaluated).first()
    assert rates.tpr == pytest.approx(5 / 8) and rates.fnr == pytest.approx(3 / 8)
    assert rates.tnr == pytest.approx(1.0) and rates.fpr == pytest.approx(0.0)


def test_running_metrics_end_at_totals(trace_job):
    rows = sorted(evaluation.running_metrics(trace_job.evaluated).collect(), key=lambda r: r.n_tx)
    assert [r.n_tx for r in rows] == list(range(1, 11))
    last = rows[-1]
    assert (last.tn, last.fn, last.fp, last.tp, last.n_fraud) == (2, 3, 0, 5, 4)


def test_transition_probabilities_of_the_trace(trace_job):
    # Training counted NNN to NNN five times: 90/107, and 1/107 for each other pair.
    rows = sorted(scoring.transition_probs(trace_job.scored).collect(), key=lambda r: r.offset)
    assert [(r.from_state, r.to_state) for r in rows[:3]] == [("NNN", "NNN"), ("NNN", "HAH"), ("HAH", "HAH")]
    for r, p in zip(rows, [90 / 107, 1 / 107, 1 / 18]):
        assert r.p_card == pytest.approx(p) and r.p_profile == pytest.approx(p)


def test_threshold_sweep_of_the_trace(trace_job):
    rows = evaluation.threshold_sweep(trace_job.scored_windows, [0.7, 0.9, 0.95, 0.99]).collect()
    assert [(r.threshold, r.alerts, r.tn, r.fn, r.fp, r.tp) for r in rows] == [
        (0.7, 5, 2, 2, 0, 6), (0.9, 3, 2, 3, 0, 5), (0.95, 1, 2, 3, 0, 5), (0.99, 0, 2, 8, 0, 0),
    ]


def test_fraud_ids_are_carried_to_later_rows(trace_job):
    rows = sorted(evaluation.with_fraud_ids(trace_job.live_windows).collect(), key=lambda r: r.rn)
    assert rows[0].fraud_ids is None
    assert rows[2].fraud_ids == ["l001", "l002"]
    assert rows[9].fraud_ids == ["l001", "l002", "l003", "l004"]


def test_rows_older_than_earlier_ones_are_late(spark):
    card, day = "4000000000000002", dt.datetime(2024, 1, 7)
    train = [tx_row(card, "t0", day, 10.0)]
    hours = [5, 3, 6, -1]
    live = [tx_row(card, f"l{i}", day + dt.timedelta(hours=h), 10.0) for i, h in enumerate(hours)]
    job = FraudJob(spark, None, tables={"card_tx": tx_frame(spark, train), "live_feed": live_frame(spark, live)})
    late = sorted(scoring.late_arrivals(job.enriched).collect(), key=lambda r: r.offset)
    assert [(r.offset, r.lateness) for r in late] == [(110, 2 * 3600), (130, 7 * 3600)]
