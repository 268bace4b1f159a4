"""Named batch jobs: each takes a Spark session and the folder of input tables.

These are the entry points a data team schedules. Each returns a DataFrame
with the columns its docstring names; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import (
    CANDIDATE_THRESHOLDS, DEFAULT_MODEL, SWEEP_THRESHOLDS, TUNED_CARD_PERCENTS, TUNED_WINDOWS, TX_FIELDS,
)
from ..functions.letters import amount_ratio_letter, card_present_letter, hour_letter
from ..operators import evaluation, features, model as mdl, scoring
from ..operators.ordering import ordered_positions
from ..runtime import materialize, output_path, stored_path
from ..sources import alerts as alert_src
from ..sources import lines
from ..sources.tables import read_table
from . import alerts, card_state, customers, investigation, model_tests, prepare, rescoring, training
from .batch import FraudJob

# Segment whose lines are cut into replay chunks.
REPLAY_SEGMENT = "adults_2550_male_rural"

# Months of history that the detector is tested on.
BACKTEST_MONTHS = tuple(dt.date(2025, month, 1) for month in range(2, 7))

# Live rows before this day (UTC) teach a challenger or choose settings; the rows after it judge them.
JUDGED_SINCE = dt.date(2025, 7, 8)

# The first Monday on which the model is trained again.
FIRST_RETRAINING = dt.date(2025, 7, 7)

# ---------------------------------------------------------------- training side


def train_model(spark: SparkSession, folder: str) -> DataFrame:
    """Learns the model from legitimate history, stores it in place of the one before, and returns its transition counts.

    Columns: level, entity, from_state, to_state, n.
    """
    job = FraudJob(spark, folder)
    return training.store_model(job.training.model, stored_path(spark, "model"), job.history_source).transition_counts


def _train_rows(spark: SparkSession, folder: str) -> DataFrame:
    return features.training_rows(read_table(spark, folder, "card_tx"))


def _gaps(spark: SparkSession, folder: str) -> DataFrame:
    return features.with_gaps(_train_rows(spark, folder).select("cc_num", "trans_num", "unix_time"))


def previous_tx_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each training row with the time of the card's previous training row."""
    return _gaps(spark, folder).select("cc_num", "trans_num", "unix_time", "lag_time")


def time_since_previous(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds since the card's previous training row; 100000 for its first."""
    return _gaps(spark, folder).select(
        "cc_num", "trans_num",
        F.coalesce(F.col("gap"), F.lit(DEFAULT_MODEL.first_gap_placeholder).cast("bigint")).alias("time_since"),
    )


def amount_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Mean amount and two-deviation band per card and category."""
    return features.amount_bounds(_train_rows(spark, folder))


def velocity_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Mean gap and exact 10th/90th percentile gaps per card."""
    return features.velocity_bounds(materialize(_gaps(spark, folder), "gaps"))


def velocity_bounds_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Mean gap and approximate 10th/90th percentile gaps per card (mergeable sketch)."""
    return features.velocity_bounds_approx(_gaps(spark, folder))


def _states(spark: SparkSession, folder: str) -> DataFrame:
    return FraudJob(spark, folder).training.states


def amount_class(spark: SparkSession, folder: str) -> DataFrame:
    """Amount letter of each training row against its card-and-category band."""
    return _states(spark, folder).select("cc_num", "trans_num", "amt_letter")


def hour_class(spark: SparkSession, folder: str) -> DataFrame:
    """Hour letter of every transaction: 'A' from 22:00 to 04:59, else 'N'."""
    tx = read_table(spark, folder, "card_tx")
    return tx.select("trans_num", "trans_time", hour_letter(F.col("trans_time")).alias("hour_letter"))


def velocity_class(spark: SparkSession, folder: str) -> DataFrame:
    """Velocity letter of each training row from its gap and the card's band."""
    return _states(spark, folder).select("cc_num", "trans_num", "gap", "vel_letter")


def encode_states(spark: SparkSession, folder: str) -> DataFrame:
    """Three-letter Markov state of each training row."""
    return _states(spark, folder).select("cc_num", "profile", "trans_num", "unix_time", "state_code")


def state_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index 0..17 of each state code seen, with its number of training rows."""
    return mdl.state_index_counts(_states(spark, folder))


def join_amount_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows joined to their card-and-category amount band."""
    rows = _train_rows(spark, folder)
    b = features.amount_bounds(rows)
    return rows.join(b, ["cc_num", "category"], "inner").select(
        "cc_num", "trans_num", "category", "amt", "low", "high"
    )


def join_velocity_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows with their card's velocity band (null when the card has none)."""
    rows = _train_rows(spark, folder)
    b = features.velocity_bounds(materialize(_gaps(spark, folder), "gaps"))
    return rows.join(b, "cc_num", "left").select("cc_num", "trans_num", "unix_time", "low", "high")


def card_tx_count(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows per card."""
    return mdl.card_summary(_train_rows(spark, folder)).select("cc_num", "tx_count")


def card_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Latest training time per card."""
    return mdl.card_summary(_train_rows(spark, folder)).select("cc_num", "last_unix_time")


def card_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Each card's training states in time order, one row per position."""
    return mdl.card_sequences(_states(spark, folder))


def profile_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Each segment's training states in time order across its cards."""
    return mdl.profile_sequences(FraudJob(spark, folder).training.sequences)


def state_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Each training state paired with the one before it, per card and per segment."""
    return mdl.state_transitions(FraudJob(spark, folder).training.sequences)


def transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive state pairs counted per card and per segment."""
    return FraudJob(spark, folder).model.transition_counts


def card_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed 18-state matrix of each card, long form."""
    m = mdl.transition_matrix(FraudJob(spark, folder).model.transition_counts, mdl.LEVEL_CARD)
    return m.withColumnRenamed("entity", "cc_num")


def profile_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed 18-state matrix of each segment, long form."""
    m = mdl.transition_matrix(FraudJob(spark, folder).model.transition_counts, mdl.LEVEL_PROFILE)
    return m.withColumnRenamed("entity", "profile")


def packed_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Each card's and segment's full matrix as 324 probabilities."""
    return FraudJob(spark, folder).model.packed()


def last_states(spark: SparkSession, folder: str) -> DataFrame:
    """Latest four training states of each card and segment, oldest first."""
    return FraudJob(spark, folder).model.last_states


def sliding_state_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every full window of five consecutive training states of each card."""
    return mdl.sliding_windows(mdl.card_sequences(FraudJob(spark, folder).training.coded), "cc_num")


def profile_sliding_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every full window of five consecutive states of each segment's sequence."""
    return mdl.sliding_windows(mdl.profile_sequences(FraudJob(spark, folder).training.sequences), "profile")


def model_key_values(spark: SparkSession, folder: str) -> DataFrame:
    """Card aggregates of the model as key-value pairs."""
    return mdl.model_key_values(FraudJob(spark, folder).model)


def amount_class_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Optional amount letter against twice and half the card's category mean."""
    rows = _train_rows(spark, folder)
    b = features.amount_bounds(rows)
    return rows.join(b, ["cc_num", "category"], "inner").select(
        "cc_num", "trans_num", amount_ratio_letter(F.col("amt"), F.col("mean")).alias("amt_letter")
    )


def card_present_class(spark: SparkSession, folder: str) -> DataFrame:
    """Optional middle letter: 'N' for online categories, 'P' for the rest."""
    tx = read_table(spark, folder, "card_tx")
    return tx.select("trans_num", "category", card_present_letter(F.col("category")).alias("cp_letter"))


def filter_fraud(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction labelled fraud, unchanged."""
    return features.filter_fraud(read_table(spark, folder, "card_tx"))


def filter_legitimate(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction labelled legitimate, unchanged."""
    return features.filter_legitimate(read_table(spark, folder, "card_tx"))


def sort_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Global position of every transaction by time, then transaction number."""
    tx = read_table(spark, folder, "card_tx").select("trans_num", "unix_time")
    return ordered_positions(tx, [], features.TIME_ORDER).select("seq", "trans_num", "unix_time")


def sort_by_key_time(spark: SparkSession, folder: str) -> DataFrame:
    """Position of every transaction within its card by time, then transaction number."""
    tx = read_table(spark, folder, "card_tx").select("cc_num", "trans_num", "unix_time")
    return ordered_positions(tx, ["cc_num"], features.TIME_ORDER).select("cc_num", "seq", "trans_num", "unix_time")


# ---------------------------------------------------------------- live side


def parse_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed transactions of the live messages that are valid data lines."""
    return lines.parse_transactions(read_table(spark, folder, "live_feed"))


def score_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every live transaction scored against the card and segment models.

    Columns: partition, offset, trans_num, cc_num, state_code, card_miss,
    profile_miss, score, alert.
    """
    return FraudJob(spark, folder).score_columns()


def enrich_live(spark: SparkSession, folder: str) -> DataFrame:
    """Each live row with its card's bands, last training time and seed states."""
    e = FraudJob(spark, folder).enriched
    return e.select(
        "partition", "offset", "cc_num", "category", "amt_low", "amt_high",
        "vel_low", "vel_high", "last_unix_time", "seed_states",
    )


def join_transition_probs(spark: SparkSession, folder: str) -> DataFrame:
    """Each live transition looked up in the card's and the segment's matrix."""
    return scoring.transition_probs(FraudJob(spark, folder).scored)


def card_miss_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Mean miss probability of each live row's window under its card's matrix."""
    return FraudJob(spark, folder).scored.select("partition", "offset", "window_complete", "card_miss")


def profile_miss_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Mean miss probability of each live row's window under its segment's matrix."""
    return FraudJob(spark, folder).scored.select("partition", "offset", "profile_miss")


def blend_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Card and segment miss blended 0.7 / 0.3."""
    return FraudJob(spark, folder).scored.select("partition", "offset", "card_miss", "profile_miss", "score")


def flag_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Live rows whose blended score reaches the alert threshold."""
    return FraudJob(spark, folder).scored.filter("alert").select("partition", "offset", "trans_num", "cc_num", "score")


def model_exceedances(spark: SparkSession, folder: str) -> DataFrame:
    """Live rows whose card or segment miss alone exceeds its threshold."""
    return scoring.model_exceedances(FraudJob(spark, folder).scored)


def score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Who, where, how much, when, label, recent ids, window and both scores per live row."""
    return FraudJob(spark, folder).scored.select(
        "partition", "offset", "first", "last", "merchant", "category", "amt", "unix_time", "is_fraud",
        "recent_ids", "window", "card_miss", "profile_miss",
    )


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Live rows older than a transaction of the same card seen before them."""
    return scoring.late_arrivals(FraudJob(spark, folder).enriched)


def format_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each live row's epoch time in ctime layout, UTC."""
    from ..functions.text import ctime

    live = lines.parse_transactions(read_table(spark, folder, "live_feed"))
    return live.select("partition", "offset", "unix_time", ctime(F.col("unix_time")).alias("event_time"))


def lookup_model(spark: SparkSession, folder: str) -> DataFrame:
    """Stored transition counts of the cards and segments present in the live topic."""
    from .training import lookup_model as lookup

    job = FraudJob(spark, folder)
    return lookup(job.model, job.live)


def cold_start_history(spark: SparkSession, folder: str) -> DataFrame:
    """Seed states for every live card: its own, or four normal states when untrained."""
    job = FraudJob(spark, folder)
    cards = job.live.filter(F.col("cc_num").isNotNull()).select("cc_num").distinct()
    seeds = job.model.last_states.filter(F.col("level") == mdl.LEVEL_CARD).select(
        F.col("entity").alias("cc_num"), F.col("states")
    )
    j = cards.join(seeds, "cc_num", "left")
    return j.select(
        "cc_num", F.col("states").isNull().alias("cold"),
        F.coalesce(F.col("states"), F.array_repeat(F.lit("NNN"), DEFAULT_MODEL.seed_states)).alias("seeds"),
    )


# ---------------------------------------------------------------- evaluation


def evaluate_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Window truth, detection (including carried detections) and outcome per live row."""
    return FraudJob(spark, folder).evaluated.select(
        "partition", "offset", "cc_num", "rn", F.col("truth").cast("int").alias("truth"), "detected", "outcome"
    )


def recent_tx_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the card's last five live rows up to each live row."""
    return FraudJob(spark, folder).live_windows.select("partition", "offset", "recent_ids")


def recent_fraud_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the card's last five fraud-labelled live rows up to each live row."""
    live = FraudJob(spark, folder).live_windows.select("partition", "offset", "cc_num", "rn", "trans_num", "is_fraud")
    return evaluation.with_fraud_ids(materialize(live, "live_windows")).select(
        "partition", "offset", F.coalesce(F.col("fraud_ids"), F.array().cast("array<string>")).alias("fraud_ids")
    )


def window_truth(spark: SparkSession, folder: str) -> DataFrame:
    """1 when the row's five-row card window holds a labelled fraud."""
    return FraudJob(spark, folder).live_windows.select("partition", "offset", F.col("truth").cast("int").alias("truth"))


def last_alert_window(spark: SparkSession, folder: str) -> DataFrame:
    """Recent ids of the card's latest alert up to each live row."""
    return FraudJob(spark, folder).evaluated.select("partition", "offset", "alert_ids")


def window_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Alert, detection and carried detection per live row."""
    return FraudJob(spark, folder).evaluated.select("partition", "offset", "alert", "detected", "carried")


def caught_fraud_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud ids in the current window that the card's last alert already covered."""
    e = evaluation.with_fraud_ids(materialize(FraudJob(spark, folder).evaluated, "evaluated"))
    return e.select("partition", "offset", evaluation.caught_ids(e).alias("caught_ids"))


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """True/false positives and negatives of window detection."""
    return evaluation.confusion_counts(FraudJob(spark, folder).evaluated)


def detection_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Detection rates with row and fraud totals."""
    return evaluation.detection_rates(FraudJob(spark, folder).evaluated)


def running_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and rates after each live row in arrival order across the topic."""
    outcomes = FraudJob(spark, folder).evaluated.select("partition", "offset", "arrival_ts", "is_fraud", "outcome")
    return evaluation.running_metrics(materialize(outcomes, "outcomes"))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Detection counts and rates at several alert thresholds."""
    return evaluation.threshold_sweep(FraudJob(spark, folder).scored_windows, SWEEP_THRESHOLDS)


# ---------------------------------------------------------------- raw lines


def scan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Valid data lines of the raw segment files, typed, with file name and line number."""
    return lines.scan_transactions(read_table(spark, folder, "tx_lines"))


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines that are neither headers nor valid, with the first broken rule.

    The rejects are also written to a table under the job's output folder.
    """
    rejects = lines.quarantine_bad_lines(read_table(spark, folder, "tx_lines"))
    path = output_path(spark, "rejected_lines")
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def drop_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line that is not a header, unchanged."""
    return lines.drop_header_lines(read_table(spark, folder, "tx_lines"))


def union_segments(spark: SparkSession, folder: str) -> DataFrame:
    """All segment files as one table, each row tagged with its segment."""
    return lines.union_segments(read_table(spark, folder, "tx_lines"))


def subtract_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines minus every line equal to one containing 'ssn|'; other repeats kept."""
    tx_lines = read_table(spark, folder, "tx_lines")
    return lines.subtract_lines(tx_lines, lines.header_like_lines(tx_lines))


def chunk_by_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """All valid lines in time order, cut into chunks of at most 200 MiB."""
    return prepare.chunk_by_bytes(read_table(spark, folder, "tx_lines"))


def prepare_stream_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """One segment's valid lines as time-ordered headerless chunks for replay."""
    return prepare.prepare_stream_chunks(
        read_table(spark, folder, "tx_lines"), REPLAY_SEGMENT, output_path(spark, "stream_chunks")
    )


def split_segments_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """One legitimate and one fraud dataset per segment, sorted by time."""
    return prepare.split_segments_by_label(read_table(spark, folder, "tx_lines"), output_path(spark, "label_splits"))


def write_label_splits(spark: SparkSession, folder: str) -> DataFrame:
    """The history stored per (label, segment), read back with positions."""
    return prepare.write_label_splits(read_table(spark, folder, "card_tx"), output_path(spark, "label_splits"))


def train_from_segment_files(spark: SparkSession, folder: str) -> DataFrame:
    """Model trained from raw segment files; bad lines go to a reject table."""
    tx_lines = read_table(spark, folder, "tx_lines")
    rejects = lines.quarantine_bad_lines(tx_lines)
    rejects.write.mode("overwrite").parquet(output_path(spark, "rejected_lines"))
    run = training.train(training.training_rows_from_lines(tx_lines))
    return training.store_model(run.model, stored_path(spark, "model")).transition_counts


def write_model(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the five model tables and reports their row counts."""
    job = FraudJob(spark, folder)
    return training.write_model(job.training.model, stored_path(spark, "model"), job.history_source)


def advance_card_state(spark: SparkSession, folder: str) -> DataFrame:
    """Stored card state after scoring the live topic: last time, last states, live rows."""
    job = FraudJob(spark, folder)
    return card_state.store_latest(spark, job.model, job.scored)


# ---------------------------------------------------------------- alerts


def parse_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert messages in either layout as 27 typed columns."""
    return alert_src.parse_alerts(read_table(spark, folder, "alert_feed"))


def _cleaned_alerts(spark: SparkSession, folder: str, keep_texts: bool = False) -> DataFrame:
    return alerts.clean_alerts(alert_src.parse_alerts(read_table(spark, folder, "alert_feed"), keep_texts=keep_texts))


def clean_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant and profile of each alert without the 'fraud_' marker."""
    return _cleaned_alerts(spark, folder).select("offset", "merchant", "profile")


def alert_markers(spark: SparkSession, folder: str) -> DataFrame:
    """One map marker per alert."""
    return alerts.alert_markers(_cleaned_alerts(spark, folder))


def marker_popup(spark: SparkSession, folder: str) -> DataFrame:
    """Popup label of each map marker."""
    return alerts.marker_popups(_cleaned_alerts(spark, folder, keep_texts=True))


def cluster_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Alert markers grouped in half-degree cells with count and centroid."""
    return alerts.cluster_markers(alerts.alert_markers(_cleaned_alerts(spark, folder)))


def format_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerted live rows as 27-field log lines."""
    job = FraudJob(spark, folder)
    return alerts.format_alerts(job.scored, job.table("live_feed"))


def write_alert_log(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned alert log with its header, written and read back."""
    return alerts.write_alert_log(read_table(spark, folder, "alert_feed"), output_path(spark, "alert_log"))


def record_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts parsed, cleaned, logged and mapped; returns the cleaned alerts.

    The number of messages that did not parse is stored beside the log.
    """
    log = output_path(spark, "alert_log")
    cleaned, skipped = alerts.record_alerts(read_table(spark, folder, "alert_feed"), log, output_path(spark, "markers"))
    spark.createDataFrame([(skipped,)], "skipped_messages bigint").write.parquet(f"{log}-skipped")
    return cleaned


# ---------------------------------------------------------------- additions


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Live messages that are header lines or malformed, with the first broken rule.

    Columns: partition, offset, value, reason. Together with parse_transactions
    every message is accounted for exactly once.
    """
    return lines.reject_messages(read_table(spark, folder, "live_feed"))


def segment_detection_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Window-detection counts and rates per customer segment of the live rows.

    Columns: profile, n_tx, n_fraud, alerts, tn, fn, fp, tp, tpr, tnr, fpr,
    fnr. Shows which segments' alerts find fraud; rows without a segment form
    their own group.
    """
    return evaluation.segment_rates(FraudJob(spark, folder).evaluated)


# ---------------------------------------------------------------- testing and choosing models


def backtest_model(spark: SparkSession, folder: str) -> DataFrame:
    """Detection in each month of history by a model trained on everything before it."""
    return model_tests.backtest(FraudJob(spark, folder), BACKTEST_MONTHS)


def challenge_model(spark: SparkSession, folder: str) -> DataFrame:
    """The stored model against one that learnt from a further week; the better one stays stored."""
    job = FraudJob(spark, folder)
    path = stored_path(spark, "model")
    training.store_model(job.model, path, job.history_source)
    return model_tests.challenge(job, path, JUDGED_SINCE)


def retrain_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Each live row scored by the model in force when it arrived; a new one is trained every Monday."""
    return model_tests.retrain_weekly(FraudJob(spark, folder), stored_path(spark, "weekly_models"), FIRST_RETRAINING)


def segment_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """The alert threshold that suits each customer segment best, with its detection counts and rates."""
    return evaluation.segment_thresholds(FraudJob(spark, folder).scored_windows, CANDIDATE_THRESHOLDS)


def tune_detector(spark: SparkSession, folder: str) -> DataFrame:
    """Window length, card weight and threshold chosen together on one week and tested on the days after."""
    split = int(dt.datetime.combine(JUDGED_SINCE, dt.time(), dt.timezone.utc).timestamp())
    return rescoring.tune(FraudJob(spark, folder), TUNED_WINDOWS, TUNED_CARD_PERCENTS, CANDIDATE_THRESHOLDS, split)


# ---------------------------------------------------------------- investigating


def correct_live_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Live transactions scored once each in event order, with the alerts that were missed or needless."""
    return rescoring.correct_live_scores(FraudJob(spark, folder))


def score_reissued_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Live rows of new card numbers scored by the history of their owner's earlier cards."""
    return rescoring.score_reissued_cards(FraudJob(spark, folder))


def fraud_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Each spree of fraud with the time to its first alert and the money gone by then."""
    return investigation.fraud_losses(FraudJob(spark, folder).scored_windows)


def alert_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of a card close to each other as one case, with the money in question and the oddest step."""
    return investigation.alert_cases(FraudJob(spark, folder).scored)


def compromised_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants and months whose customers were later defrauded more often than other cards."""
    needed = ["cc_num", "unix_time", "is_fraud", "merchant"]
    job = FraudJob(spark, folder)
    return investigation.compromised_merchants(job.table("card_tx").select(*needed).unionByName(job.live.select(*needed)))


def card_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """The card state after training and after each day's scoring, as dated versions."""
    job = FraudJob(spark, folder)
    path = output_path(spark, "card_state_history")
    trained = card_state.initial_state(job.model).withColumn("run_date", F.lit(None).cast("date"))
    card_state.store_runs(spark, path, trained, None, None)
    first, last = job.live.agg(F.min(F.unix_seconds("arrival_ts")), F.max(F.unix_seconds("arrival_ts"))).first()
    if first is not None:
        days = [dt.datetime.fromtimestamp(t, dt.timezone.utc).date() for t in (first, last)]
        card_state.advance_history(spark, path, job.live, job.model, *days)
    return card_state.read_runs(spark, path)


def check_customer_file(spark: SparkSession, folder: str) -> DataFrame:
    """Cards missing from the customer file, cards without history and rows with other customer data."""
    job = FraudJob(spark, folder)
    return customers.check_customer_file(job.table("cardholders"), job.table("card_tx"), job.live)


def extend_history(spark: SparkSession, folder: str) -> DataFrame:
    """History merged with landed files and live rows, each transaction once, stored for the next training.

    Lines and messages that do not parse go to a reject table beside it.
    """
    job = FraudJob(spark, folder)
    files = job.table("tx_lines")
    merged = customers.extend_history(
        job.table("card_tx").select(*TX_FIELDS), lines.scan_transactions(files), lines.parse_transactions(job.table("live_feed"))
    )
    path = output_path(spark, "extended_history")
    merged.write.parquet(f"{path}/transactions")
    lines.quarantine_bad_lines(files).write.parquet(f"{path}/rejected_lines")
    lines.reject_messages(job.table("live_feed")).write.parquet(f"{path}/rejected_messages")
    return spark.read.parquet(f"{path}/transactions")
