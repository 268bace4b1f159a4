"""What fraud cost and where it came from: sprees of fraud, alert cases and leaking merchants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_MODEL, ModelConfig
from ..functions.text import remove_marker
from ..operators.ordering import ScanAgg, position_bucket, prefix_scan
from ..runtime import materialize


def in_runs(rows: DataFrame, hit: Column, distance: int, *aggs: ScanAgg) -> DataFrame:
    """Adds ``first_rn``: where the run of hits began that each row belongs to or follows.

    Successive hits of a card are in one run when their ``rn`` differ by at most
    ``distance``. ``aggs`` are further running values of the same scan.
    """
    place = position_bucket(F.col("rn"))
    marked = prefix_scan(rows, ["cc_num"], ["rn"], place, [ScanAgg("_last_hit", F.when(hit, F.col("rn")), "max", before=True)])
    begins = hit & F.coalesce(F.col("rn") - F.col("_last_hit") > distance, F.lit(True))
    stored = materialize(marked.withColumn("_begin", F.when(begins, F.col("rn"))).drop("_last_hit"), "marked_rows")
    return prefix_scan(stored, ["cc_num"], ["rn"], place, [ScanAgg("first_rn", F.col("_begin"), "max"), *aggs]).drop("_begin")


def fraud_losses(evaluated: DataFrame, cfg: ModelConfig = DEFAULT_MODEL) -> DataFrame:
    """Each spree of fraud on a card, how soon an alert came and how much was gone by then.

    A spree holds successive frauds that share a window. The rows with a fraud in
    their window are exactly those from a spree's first fraud to the last row
    whose window still holds one, so an alert on any of them is the spree's.
    A redelivered fraud counts once, where it came first.
    """
    alert_rn = F.when(F.col("alert"), F.col("rn"))
    rows = in_runs(
        evaluated.filter(F.col("truth") == 1).select("cc_num", "rn", "trans_num", "is_fraud", "amt", "unix_time", "alert"),
        F.col("is_fraud") == 1, cfg.window - 1, ScanAgg("_alerted", alert_rn, "max"),
    )
    fraud = F.col("is_fraud") == 1
    unseen = ~F.coalesce(F.col("_alerted") >= F.col("first_rn"), F.lit(False))
    once = rows.groupBy("cc_num", "first_rn", "trans_num").agg(
        F.min_by(F.struct(F.coalesce("amt", F.lit(0.0)).alias("amt"), unseen.alias("unseen")), F.when(fraud, F.col("rn"))).alias("_fraud"),
        F.max(F.when(fraud, F.col("rn"))).alias("_last"),
        F.min(F.when(F.col("alert"), F.struct("rn", "unix_time"))).alias("_alert"),
        F.min(F.struct("rn", "unix_time")).alias("_begin"),
    )
    amount = F.col("_fraud.amt")
    return once.groupBy("cc_num", "first_rn").agg(
        F.max("_last").alias("last_rn"), F.count("_last").alias("frauds"), F.sum(amount).alias("amount"),
        F.min("_alert").alias("_alert"), F.sum(F.when(F.col("_fraud.unseen"), amount).otherwise(0.0)).alias("lost"),
        F.min("_begin").alias("_begin"),
    ).select(
        "cc_num", "first_rn", "last_rn", "frauds", "amount", F.col("_alert.rn").alias("alert_rn"), "lost",
        (F.col("_alert.unix_time") - F.col("_begin.unix_time")).alias("seconds_to_alert"),
    )


def alert_cases(scored: DataFrame, cfg: ModelConfig = DEFAULT_MODEL) -> DataFrame:
    """Alerts of a card within a window of each other as one case, with the money in question.

    A case covers the windows of its alerts. ``from_state`` and ``to_state`` are its least
    likely transition, the later one if two are alike. ``scored`` must carry
    the rows' window and latest transition probabilities.
    """
    likely = cfg.card_weight * F.col("p_card") + cfg.profile_weight * F.col("p_profile")
    step = F.struct(
        "rn", "trans_num", "is_fraud", F.coalesce("amt", F.lit(0.0)).alias("amt"), likely.alias("likely"),
        F.try_element_at("window", F.lit(-2)).alias("from_state"), F.try_element_at("window", F.lit(-1)).alias("to_state"),
    )
    rows = materialize(scored.select("cc_num", "rn", "score", "alert", step.alias("step")), "scored_steps")
    windows = prefix_scan(rows, ["cc_num"], ["rn"], position_bucket(F.col("rn")), [ScanAgg("steps", F.col("step"), "tail", size=cfg.window)])
    alerts = in_runs(windows.filter("alert").drop("step"), F.lit(True), cfg.window - 1)
    case = ["cc_num", "first_rn"]
    summary = alerts.groupBy(*case).agg(
        F.max("rn").alias("last_rn"), F.count(F.lit(1)).alias("alerts"), F.max("score").alias("top_score")
    )
    covered = alerts.select(*case, F.explode("steps").alias("s")).select(*case, "s.*")
    money = covered.groupBy(*case, "trans_num").agg(F.min_by(F.struct("amt", "is_fraud"), "rn").alias("_first")).groupBy(*case).agg(
        F.sum("_first.amt").alias("amount"), F.count_if(F.col("_first.is_fraud") == 1).alias("frauds")
    )
    least = covered.groupBy(*case).agg(F.min("likely").alias("_least"))
    near = F.when(F.col("likely") <= F.col("_least") + 1e-9, F.col("rn"))
    odd = covered.join(least, case).groupBy(*case).agg(F.max_by(F.struct("from_state", "to_state"), near).alias("_odd"))
    return summary.join(money, case).join(odd, case).select(
        *case, "last_rn", "alerts", "top_score", "amount", "frauds", "_odd.from_state", "_odd.to_state"
    )


def compromised_merchants(rows: DataFrame) -> DataFrame:
    """How often a merchant's customers of a month were defrauded later, against all cards of that month.

    ``rows`` are transactions with cc_num, unix_time, is_fraud and merchant. Each
    card counts once per merchant and month, so repeated rows change nothing.
    """
    day = F.date_from_unix_date(F.floor(F.col("unix_time") / 86400).cast("int"))
    visits = materialize(rows.groupBy("cc_num", remove_marker(F.col("merchant")).alias("merchant"), F.trunc(day, "month").alias("month")).agg(
        F.min(F.when(F.col("is_fraud") == 0, F.col("unix_time"))).alias("bought"),
        F.min(F.when(F.col("is_fraud") == 1, F.col("unix_time"))).alias("defrauded"),
    ), "merchant_visits")
    first = visits.groupBy("cc_num").agg(F.min("defrauded").alias("first_fraud")).filter("first_fraud IS NOT NULL")
    bought = visits.drop("defrauded").filter("bought IS NOT NULL").join(first, "cc_num", "left").filter(
        F.col("first_fraud").isNull() | (F.col("bought") < F.col("first_fraud"))
    )
    hit = F.count("first_fraud")
    months = bought.groupBy("month", "cc_num").agg(F.first("first_fraud").alias("first_fraud")).groupBy("month").agg(
        (hit / F.count(F.lit(1))).alias("share")
    )
    merchants = bought.filter(F.col("merchant").isNotNull()).groupBy("merchant", "month").agg(
        F.count(F.lit(1)).alias("cards"), hit.alias("hit_cards")
    )
    return merchants.join(months, "month").select(
        "merchant", "month", "cards", "hit_cards", F.try_divide(F.col("hit_cards") / F.col("cards"), "share").alias("lift")
    )
