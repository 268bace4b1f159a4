"""Scoring stays compiled code, and needs no shuffle by segment."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from helpers import live_frame, rows_of, tx_frame, tx_row
from markovwatch.operators import evaluation
from markovwatch.operators.model import ServedModel
from markovwatch.operators.scoring import live_sequence, score_live
from markovwatch.plans.training import train
from markovwatch.sources import lines
from markovwatch.streaming import jobs

DAY = dt.datetime(2024, 1, 1)
#: Java interprets methods with more bytes of code than this.
COMPILED_BYTES = 8000


@pytest.fixture(scope="module")
def model(spark):
    history = [tx_row(card, f"h{card}{i}", DAY + dt.timedelta(hours=7 * i), 10.0 + i % 3) for card in "ab" for i in range(12)]
    return train(tx_frame(spark, history)).model


@pytest.fixture(scope="module")
def sequenced(spark):
    """Made-up messages of three cards, one of them without history."""
    rows = [tx_row("abc"[i % 3], f"t{i}", DAY + dt.timedelta(days=7, hours=3 * i), 900.0 if i == 4 else 11.0, is_fraud=int(i == 4))
            for i in range(12)]
    return live_sequence(jobs.typed_messages(live_frame(spark, rows)).select(*jobs.SCORED_FIELDS))


@pytest.fixture
def static_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def _largest_method(df):
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        df.explain("codegen")
    return max(int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", printed.getvalue()))


def test_generated_scoring_methods_are_small_enough_to_be_compiled(model, sequenced, static_plans):
    assert _largest_method(evaluation.recent_windows(score_live(sequenced, model))) < COMPILED_BYTES


def test_generated_reject_methods_are_small_enough_to_be_compiled(spark, static_plans):
    assert _largest_method(lines.reject_messages(live_frame(spark, [tx_row("a", "t", DAY, 1.0)]))) < COMPILED_BYTES


def test_live_rows_are_not_shuffled_by_segment(model, sequenced, static_plans):
    plan = score_live(sequenced, model)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(profile#", plan)


def test_a_served_model_scores_alike(model, sequenced):
    columns = ["offset", "state_code", "window", "card_miss", "profile_miss", "p_card", "p_profile", "score", "alert"]
    expected = rows_of(score_live(sequenced, model).select(*columns))
    assert len(expected) == 12
    assert rows_of(score_live(sequenced, ServedModel(model)).select(*columns)) == expected


def test_probabilities_are_found_by_place(model):
    """A map would be searched entry by entry for each transition."""
    assert dict(model.card_probs().dtypes)["card_probs"] == "array<array<double>>"
    assert dict(model.profile_probs().dtypes)["profile_probs"] == "array<array<double>>"


def test_one_scan_gives_the_fraud_and_alert_history(model, sequenced):
    rows = evaluation.recent_windows(score_live(sequenced, model)).withColumn("alert", F.col("rn") % 2 == 0)
    columns = ["offset", "fraud_ids", "caught", "alert_ids"]
    expected = rows_of(evaluation.alert_history(evaluation.with_fraud_ids(rows)).select(*columns))
    assert rows_of(evaluation.card_history(rows).select(*columns)) == expected


def _rows_shuffled(plan):
    written = plan.metrics().get("shuffleRecordsWritten")
    own = written.get().value() if written.isDefined() else 0
    return own + sum(_rows_shuffled(plan.children().apply(i)) for i in range(plan.children().size()))


@pytest.mark.parametrize("history", [evaluation.alert_history, evaluation.card_history])
def test_rows_of_quiet_cards_are_shuffled_once(spark, static_plans, history):
    rows = spark.range(1000).selectExpr(
        "string(id % 2) AS cc_num", "id div 2 + 1 AS rn", "id % 7 = 0 AS alert", "id AS last_fraud", "array(string(id)) AS recent_ids",
        "string(id) AS trans_num", "0 AS is_fraud",
    )
    found = history(rows)
    assert len(found.collect()) == 1000
    assert _rows_shuffled(found._jdf.queryExecution().executedPlan()) < 1100
