"""Window-based evaluation of alerts against fraud labels.

Each card's live rows are taken in offset order. A row is a true case (truth =
1) when it or one of the card's four previous live rows is labelled fraud. It
counts as detected when it alerts, or while a fraud that an earlier alert
covered is still within its window:

    last_fraud = place of the latest fraud up to the row
    caught     = latest last_fraud seen at an alerting row up to the row
    detected   = alert or caught is not before the window's first row
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_MODEL, DEFAULT_SCAN, ModelConfig, ScanConfig
from .ordering import SLICE, ScanAgg, latest, position_bucket, prefix_scan, sliced_scan, with_slices

#: Outcomes by number: true negative, false negative, false positive, true positive.
OUTCOMES = ("tn", "fn", "fp", "tp")


def recent_windows(sequenced: DataFrame, cfg: ModelConfig = DEFAULT_MODEL) -> DataFrame:
    """Replaces ``recent`` by ``recent_ids`` (ids of the card's last five live rows, oldest
    first), ``truth`` and ``window_start`` (place of the oldest of them)."""
    return sequenced.withColumn("recent", latest(F.col("recent"), cfg.window)).withColumns({
        "recent_ids": F.col("recent.trans_num"),
        "truth": F.array_max(F.col("recent.is_fraud")),
        "window_start": F.get("recent", F.lit(0))["place"],
    }).drop("recent")


def _with_listed(rows: DataFrame, cfg: ModelConfig) -> DataFrame:
    """Adds ``_listed`` to fraud-labelled rows: ids of the card's last five of them."""
    is_fraud = F.coalesce(F.col("is_fraud"), F.lit(0)) == 1
    frauds = prefix_scan(
        rows.filter(is_fraud), ["cc_num"], ["rn"], position_bucket(F.col("rn")),
        [ScanAgg("_listed", F.struct("trans_num"), "tail", size=cfg.window)],
    ).withColumn("_listed", F.col("_listed.trans_num"))
    others = rows.filter(~is_fraud).withColumn("_listed", F.lit(None).cast("array<string>"))
    return frauds.unionByName(others)


def _carried_ids() -> ScanAgg:
    return ScanAgg("fraud_ids", F.col("_listed"), "last")


def with_fraud_ids(rows: DataFrame, cfg: ModelConfig = DEFAULT_MODEL) -> DataFrame:
    """Adds ``fraud_ids``: ids of the card's last five fraud-labelled rows up to each row.

    The lists are made over fraud rows alone and then carried to the rows after them.
    """
    return prefix_scan(
        _with_listed(rows, cfg), ["cc_num"], ["rn"], position_bucket(F.col("rn")), [_carried_ids()]
    ).drop("_listed")


def _detected(alert: Column, caught: Column) -> Column:
    return alert | F.coalesce(caught >= F.col("window_start"), F.lit(False))


def _outcome(detected: Column) -> Column:
    """0 true negative, 1 false negative, 2 false positive, 3 true positive."""
    return (F.col("truth") + F.lit(2) * detected.cast("int")).cast("int")


def _alert_aggs() -> list[ScanAgg]:
    alert = F.col("alert")
    return [
        ScanAgg("caught", F.when(alert, F.col("last_fraud")), "max"),
        ScanAgg("alert_ids", F.when(alert, F.col("recent_ids")), "last"),
    ]


def alert_history(rows: DataFrame) -> DataFrame:
    """Adds caught (latest last_fraud at an alert up to the row) and alert_ids (recent ids of the card's latest alert)."""
    return sliced_scan(rows, ["cc_num"], ["rn"], _alert_aggs())


def card_history(rows: DataFrame, cfg: ModelConfig = DEFAULT_MODEL) -> DataFrame:
    """What ``with_fraud_ids`` and ``alert_history`` add, by a single scan of all rows."""
    sliced = with_slices(rows, ["cc_num"], F.col("rn"))
    return prefix_scan(
        _with_listed(sliced, cfg), ["cc_num"], ["rn"], F.col(SLICE), [_carried_ids(), *_alert_aggs()]
    ).drop("_listed", SLICE)


def with_outcomes(rows: DataFrame) -> DataFrame:
    """Adds detected, carried and outcome to rows of ``alert_history``."""
    alert = F.col("alert")
    detected = _detected(alert, F.col("caught"))
    return rows.withColumns({
        "detected": detected.cast("int"), "carried": (detected & ~alert).cast("int"), "outcome": _outcome(detected),
    })


def detect(rows: DataFrame) -> DataFrame:
    """Adds alert_ids (recent ids of the card's latest alert), detected, carried and outcome.

    ``rows`` must carry rn, alert, last_fraud, window_start, recent_ids and truth.
    """
    return with_outcomes(alert_history(rows))


def caught_ids(evaluated: DataFrame) -> Column:
    """Ids in the current window that are labelled fraud and were in the last alerted window."""
    alert_ids = F.coalesce(F.col("alert_ids"), F.array().cast("array<string>"))
    fraud_ids = F.coalesce(F.col("fraud_ids"), F.array().cast("array<string>"))
    recent = F.coalesce(F.col("recent_ids"), F.array().cast("array<string>"))
    return F.array_distinct(
        F.filter(recent, lambda x: F.array_contains(fraud_ids, x) & F.array_contains(alert_ids, x))
    )


def _rate(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def rates(tn: Column, fn: Column, fp: Column, tp: Column) -> list[Column]:
    """tpr, tnr, fpr, fnr; each 0 when its denominator is 0."""
    return [
        _rate(tp, tp + fn).alias("tpr"),
        _rate(tn, tn + fp).alias("tnr"),
        _rate(fp, tn + fp).alias("fpr"),
        _rate(fn, tp + fn).alias("fnr"),
    ]


def _count_outcome(k: int) -> Column:
    return F.count_if(F.col("outcome") == k).cast("bigint")


def confusion_counts(outcomes: DataFrame) -> DataFrame:
    return outcomes.agg(
        _count_outcome(0).alias("tn"), _count_outcome(1).alias("fn"),
        _count_outcome(2).alias("fp"), _count_outcome(3).alias("tp"),
    )


def detection_rates(outcomes: DataFrame) -> DataFrame:
    c = outcomes.agg(
        _count_outcome(0).alias("tn"), _count_outcome(1).alias("fn"),
        _count_outcome(2).alias("fp"), _count_outcome(3).alias("tp"),
        F.count(F.lit(1)).alias("n_tx"),
        F.count_if(F.col("is_fraud") == 1).cast("bigint").alias("n_fraud"),
    )
    return c.select(*rates(F.col("tn"), F.col("fn"), F.col("fp"), F.col("tp")), "n_tx", "n_fraud")


def running_metrics(outcomes: DataFrame, scan: ScanConfig = DEFAULT_SCAN) -> DataFrame:
    """Counts and rates after each live row, in arrival order across the whole topic.

    A running sum over the whole topic: each slice of the order starts from the
    sums of those before.
    """
    def flag(cond: Column) -> Column:
        return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("bigint")

    aggs = [
        ScanAgg("n_tx", F.lit(1).cast("bigint"), "sum"),
        ScanAgg("n_fraud", flag(F.col("is_fraud") == 1), "sum"),
        ScanAgg("tn", flag(F.col("outcome") == 0), "sum"),
        ScanAgg("fn", flag(F.col("outcome") == 1), "sum"),
        ScanAgg("fp", flag(F.col("outcome") == 2), "sum"),
        ScanAgg("tp", flag(F.col("outcome") == 3), "sum"),
    ]
    scanned = sliced_scan(
        outcomes, [], ["arrival_ts", "partition", "offset"], aggs, F.unix_micros(F.col("arrival_ts")), scan
    )
    return scanned.select(
        "partition", "offset", "n_tx", "n_fraud", "tn", "fn", "fp", "tp",
        *rates(F.col("tn"), F.col("fn"), F.col("fp"), F.col("tp")),
    )


def covering_rows(recent: Column, window: int) -> Column:
    """The rows of a window whose alert detects its last row: those from the first ``fraud`` on, or that row alone."""
    first = F.array_position(recent["fraud"], True).cast("int")
    return F.slice(recent, F.when(first > 0, first).otherwise(F.size(recent)), window)


def detection_scores(rows: DataFrame, scores: Sequence[str], cfg: ModelConfig = DEFAULT_MODEL) -> DataFrame:
    """Replaces each score by the highest threshold at which its row counts as detected.

    An alert detects the frauds of its own window for as long as they stay within
    the card's window. So a row is detected exactly when one of its window's rows
    from the first fraud on scores enough, or the row itself. One scan of the last
    few rows thus answers every threshold at once. ``rows`` must carry rn and is_fraud.
    """
    is_fraud = F.coalesce(F.col("is_fraud"), F.lit(0)) == 1
    scanned = sliced_scan(
        rows, ["cc_num"], ["rn"],
        [ScanAgg("_recent", F.struct(is_fraud.alias("fraud"), *scores), "tail", size=cfg.window)],
    )
    return scanned.withColumn("_covering", covering_rows(F.col("_recent"), cfg.window)).withColumns({
        name: F.array_max(F.col("_covering")[name]) for name in scores
    }).drop("_recent", "_covering")


def _sweep_counts(scored: DataFrame, thresholds: Sequence[float], by: Sequence[str]) -> DataFrame:
    """Alerts and outcomes at each threshold, per value of ``by``; ``scored`` must carry truth."""
    rows = detection_scores(scored.withColumn("detection", F.col("score")), ["detection"])
    counts = [F.struct(
        F.lit(float(t)).alias("threshold"), F.count_if(F.col("score") >= F.lit(t)).alias("alerts"),
        *[F.count_if(_outcome(F.col("detection") >= F.lit(t)) == k).alias(name) for k, name in enumerate(OUTCOMES)],
    ) for t in thresholds]
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n_tx"), F.array(*counts).alias("_counts")).select(
        *by, "n_tx", F.inline("_counts")
    )


def threshold_sweep(rows: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Detection counts and rates at each threshold."""
    return _sweep_counts(rows, thresholds, []).select(
        "threshold", "alerts", *OUTCOMES, *rates(*[F.col(name) for name in OUTCOMES])
    )


def rate_gain(tn: Column, fn: Column, fp: Column, tp: Column) -> Column:
    """tpr - fpr times the number of true and of false cases: whole numbers, so equal choices compare as equal.

    Only compares counts over the same rows, as these have the same truth.
    """
    def whole(c: Column) -> Column:
        return c.cast("decimal(19,0)")

    return whole(tp) * whole(F.greatest(tn + fp, F.lit(1))) - whole(fp) * whole(F.greatest(tp + fn, F.lit(1)))


def segment_thresholds(
    rows: DataFrame, thresholds: Sequence[float], cfg: ModelConfig = DEFAULT_MODEL
) -> DataFrame:
    """The best of some thresholds for each segment, with its counts and rates over the segment's rows.

    Best is the greatest tpr - fpr, then the highest threshold. A segment without a
    true case keeps the general threshold. Rows without a segment are left out.
    """
    counts = [F.col(name) for name in OUTCOMES]
    swept = _sweep_counts(rows, sorted({*thresholds, cfg.alert_threshold}), ["profile"]).filter(F.col("profile").isNotNull())
    general = (F.col("tp") + F.col("fn") == 0) & (F.col("threshold") == cfg.alert_threshold)
    best = F.max_by(F.struct(*swept.columns), F.struct(general, rate_gain(*counts), "threshold"))
    return swept.groupBy("profile").agg(best.alias("_best")).select("_best.*").select(
        "profile", "threshold", "n_tx", "alerts", *OUTCOMES, *rates(*counts)[::2]
    )


def segment_rates(outcomes: DataFrame) -> DataFrame:
    """Counts and rates of window detection per segment (profile)."""
    c = outcomes.groupBy("profile").agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.count_if(F.col("is_fraud") == 1).cast("bigint").alias("n_fraud"),
        F.count_if(F.col("alert")).cast("bigint").alias("alerts"),
        _count_outcome(0).alias("tn"), _count_outcome(1).alias("fn"),
        _count_outcome(2).alias("fp"), _count_outcome(3).alias("tp"),
    )
    return c.select(
        "profile", "n_tx", "n_fraud", "alerts", "tn", "fn", "fp", "tp",
        *rates(F.col("tn"), F.col("fn"), F.col("fp"), F.col("tp")),
    )
