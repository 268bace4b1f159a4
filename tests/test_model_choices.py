"""Jobs that compare, replace or restart models keep their promises."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from markovwatch.operators import evaluation
from markovwatch.plans import card_state, catalog, rescoring, training
from markovwatch.plans.batch import FraudJob


@pytest.fixture(scope="module")
def job(spark, sf001):
    made = FraudJob(spark, sf001)
    made.training  # learnt once for all tests here
    return made


def test_stored_model_serves_only_its_own_history(spark, sf0001, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr("markovwatch.plans.batch.stored_path", lambda _spark, name: f"{tmp_path}/{name}")
    other = FraudJob(spark, sf0001)
    assert "training" not in other.__dict__ and other.model is other.training.model  # none stored yet
    training.store_model(other.model, f"{tmp_path}/model", other.history_source)
    again = FraudJob(spark, sf0001)
    assert rows_of(again.score_columns()) == rows_of(other.score_columns()) and "training" not in again.__dict__
    plan = training.lookup_model(again.model, again.live)._jdf.queryExecution().executedPlan().toString()
    assert "card_tx" not in plan
    assert training.model_of(spark, f"{tmp_path}/model", FraudJob(spark, sf001).history_source) is None


def test_tuned_settings_agree_with_the_general_detector(spark, sf001, job):
    tuned = catalog.tune_detector(spark, sf001).collect()
    assert len(tuned) == 55 and sum(r.chosen for r in tuned) == 1
    general = next(r for r in tuned if (r.window, r.card_percent) == (5, 70))
    rows = evaluation.detect(job.scored_windows.withColumn("alert", F.col("score") >= general.threshold - 1e-9))
    split = dt.datetime.combine(catalog.JUDGED_SINCE, dt.time(), dt.timezone.utc).timestamp()
    for part, rates in ((F.col("unix_time") < split, (general.tpr, general.fpr)), (F.col("unix_time") >= split, (general.test_tpr, general.test_fpr))):
        found = evaluation.detection_rates(rows.filter(part)).first()
        assert (found.tpr, found.fpr) == pytest.approx(rates)


def test_card_states_restart_from_any_day(spark, sf001, job, tmp_path):
    path = f"{tmp_path}/history"
    first, last = dt.date(2025, 7, 1), dt.date(2025, 12, 31)
    trained = card_state.initial_state(job.model).withColumn("run_date", F.lit(None).cast("date"))
    card_state.store_runs(spark, path, trained, None, None)
    card_state.advance_history(spark, path, job.live, job.model, first, last)
    whole = rows_of(card_state.read_runs(spark, path))
    assert whole == rows_of(catalog.card_state_history(spark, sf001))
    card_state.advance_history(spark, path, job.live, job.model, dt.date(2025, 7, 6), dt.date(2025, 7, 9))
    card_state.advance_history(spark, path, job.live, job.model, dt.date(2025, 7, 10), last)
    assert rows_of(card_state.read_runs(spark, path)) == whole
    end = card_state.state_before(card_state.read_runs(spark, path), dt.date(2026, 1, 1))
    assert rows_of(end) == rows_of(card_state.merge(card_state.initial_state(job.model), card_state.live_updates(job.scored)))


def test_reissued_cards_take_their_owners_history(spark, sf001, job):
    rows = catalog.score_reissued_cards(spark, sf001).collect()
    assert rows and all(r.old_cards == sorted(set(r.old_cards)) and r.cc_num not in r.old_cards for r in rows)
    # A card whose history is filed under another number scores as if the number had never changed.
    history = job.table("card_tx")
    single = history.groupBy("ssn").agg(F.min("cc_num").alias("cc_num"), F.max("cc_num").alias("most"), F.count("*").alias("n"))
    card = single.filter("cc_num = most AND n > 20").join(job.live.select("cc_num").distinct(), "cc_num").orderBy("cc_num").first().cc_num
    renamed = history.withColumn("cc_num", F.when(F.col("cc_num") == card, "old").otherwise(F.col("cc_num")))
    moved = FraudJob(spark, sf001, tables={"card_tx": renamed}, live=job.live.filter(F.col("cc_num") == card))
    again = {(r.partition, r.offset): r for r in rescoring.score_reissued_cards(moved).collect()}
    want = {(r.partition, r.offset): r.score for r in job.scored.filter(F.col("cc_num") == card).collect()}
    assert all(r.old_cards == ["old"] for r in again.values())
    assert {place: r.score for place, r in again.items()} == pytest.approx(want)
