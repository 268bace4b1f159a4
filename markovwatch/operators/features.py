"""Training features: previous times, gaps, amount and velocity bounds, letters, states.

Training rows are legitimate transactions with a category; repeated rows count
each time. A card's rows are ordered by event time, then transaction number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_MODEL, DEFAULT_SCAN, ModelConfig, ScanConfig
from ..functions.letters import amount_letter, hour_letter, state_code, velocity_letter
from .ordering import ScanAgg, sliced_scan

TIME_ORDER = ["unix_time", "trans_num"]


def training_rows(tx: DataFrame) -> DataFrame:
    """Legitimate rows with a category: the rows the model learns from."""
    return tx.filter((F.col("is_fraud") == 0) & F.col("category").isNotNull())


def filter_fraud(tx: DataFrame) -> DataFrame:
    """Rows labelled fraud, all columns unchanged; the test is on is_fraud alone."""
    return tx.filter(F.col("is_fraud") == 1)


def filter_legitimate(tx: DataFrame) -> DataFrame:
    """Rows labelled legitimate, all columns unchanged."""
    return tx.filter(F.col("is_fraud") == 0)


def with_gaps(rows: DataFrame, scan: ScanConfig = DEFAULT_SCAN) -> DataFrame:
    """Adds the card's order to its rows: ``seq`` (position), ``card_rows`` (rows of
    the card), ``lag_time`` (time of the row before) and ``gap`` (seconds since then)."""
    scanned = sliced_scan(
        rows, ["cc_num"], TIME_ORDER,
        [
            ScanAgg("seq", F.lit(1).cast("bigint"), "sum", total=True),
            ScanAgg("_previous", F.struct("unix_time"), "last", before=True),
        ],
        scan=scan,
    )
    lag_time = F.col("_previous.unix_time")
    return scanned.withColumns({"lag_time": lag_time, "gap": F.col("unix_time") - lag_time}).withColumnRenamed(
        "seq_total", "card_rows"
    ).drop("_previous")


def amount_bounds(rows: DataFrame, cfg: ModelConfig = DEFAULT_MODEL) -> DataFrame:
    """Per (card, category): mean amount and mean -/+ two population deviations.

    When all amounts are equal the band is exactly that amount, so rounding in
    the mean cannot push every row outside a zero-width band.
    """
    g = rows.groupBy("cc_num", "category").agg(
        F.avg("amt").alias("_avg"),
        F.stddev_pop("amt").alias("_sd"),
        F.min("amt").alias("_min"),
        F.max("amt").alias("_max"),
    )
    flat = F.col("_min") == F.col("_max")
    mean = F.when(flat, F.col("_min")).otherwise(F.col("_avg"))
    width = F.lit(cfg.amount_sd_width) * F.col("_sd")
    return g.select(
        "cc_num", "category",
        mean.alias("mean"),
        F.when(flat, F.col("_min")).otherwise(mean - width).alias("low"),
        F.when(flat, F.col("_max")).otherwise(mean + width).alias("high"),
    )


def _exact_rank_value(counts: DataFrame, rank: str) -> F.Column:
    """The value at 1-based ``rank`` among counted values (cum is inclusive)."""
    hit = (F.col("cum") >= F.col(rank)) & ((F.col("cum") - F.col("c")) < F.col(rank))
    return F.max(F.when(hit, F.col("gap")))


def velocity_bounds(gaps: DataFrame, cfg: ModelConfig = DEFAULT_MODEL) -> DataFrame:
    """Per card: mean gap and the exact ceil(n/10)-th and ceil(9n/10)-th smallest gaps.

    Gaps are first counted per (card, value), so only distinct values move. A
    card's gaps add up to the time that its history covers, so it has few of them
    (under 25,000 in ten years), and a plain window can count them up.
    """
    g = gaps.filter(F.col("gap").isNotNull())
    counts = g.groupBy("cc_num", "gap").agg(F.count(F.lit(1)).alias("c"))
    card = Window.partitionBy("cc_num")
    cum = counts.withColumns({
        "cum": F.sum("c").over(card.orderBy("gap")), "cum_total": F.sum("c").over(card),
    })
    n = F.col("cum_total")
    ranked = cum.withColumn(
        "k_low", F.floor((n * F.lit(cfg.velocity_low_tenths) + F.lit(9)) / F.lit(10))
    ).withColumn("k_high", F.floor((n * F.lit(cfg.velocity_high_tenths) + F.lit(9)) / F.lit(10)))
    return ranked.groupBy("cc_num").agg(
        (F.sum(F.col("gap").cast("double") * F.col("c")) / F.sum("c")).alias("mean_gap"),
        _exact_rank_value(ranked, "k_low").cast("double").alias("low"),
        _exact_rank_value(ranked, "k_high").cast("double").alias("high"),
    )


def velocity_bounds_approx(gaps: DataFrame, cfg: ModelConfig = DEFAULT_MODEL) -> DataFrame:
    """Per card: mean gap and approximate 10th and 90th percentiles.

    ``percentile_approx`` merges fixed-size sketches, so partial aggregation
    keeps a busy card's state small; the rank error is at most n / accuracy.
    """
    g = gaps.filter(F.col("gap").isNotNull())
    pct = F.percentile_approx(
        "gap",
        [cfg.velocity_low_tenths / 10.0, cfg.velocity_high_tenths / 10.0],
        cfg.approx_accuracy,
    )
    return g.groupBy("cc_num").agg(F.avg("gap").cast("double").alias("mean_gap"), pct.alias("_p")).select(
        "cc_num", "mean_gap",
        F.get(F.col("_p"), 0).cast("double").alias("low"),
        F.get(F.col("_p"), 1).cast("double").alias("high"),
    )


def apply_letters(ordered: DataFrame, amt_b: DataFrame, vel_b: DataFrame, cfg: ModelConfig = DEFAULT_MODEL) -> DataFrame:
    """Joins the bands to ordered training rows and adds the three letters and the state."""
    # All bands of a card in one row, so that the history is shuffled for a single join.
    bands = amt_b.groupBy("cc_num").agg(
        F.map_from_entries(F.collect_list(F.struct("category", F.struct("low", "high")))).alias("_bands")
    )
    cards = vel_b.select("cc_num", F.col("low").alias("vel_low"), F.col("high").alias("vel_high")).join(bands, "cc_num", "full")
    band = F.when(F.col("category").isNotNull(), F.try_element_at("_bands", "category"))
    # The letter of the hour needs no band, so it is shuffled in place of the time.
    timed = ordered.withColumn("hour_letter", hour_letter(F.col("trans_time"), cfg))
    joined = timed.join(cards, "cc_num", "left").withColumn("_band", band).select(
        *timed.columns, F.col("_band.low").alias("amt_low"), F.col("_band.high").alias("amt_high"), "vel_low", "vel_high"
    )
    amt = amount_letter(F.col("amt"), F.col("amt_low"), F.col("amt_high"))
    vel = velocity_letter(F.col("gap"), F.col("vel_low"), F.col("vel_high"))
    return joined.withColumns({
        "amt_letter": amt, "vel_letter": vel, "state_code": state_code(amt, F.col("hour_letter"), vel),
    })


def ordered_training_rows(rows: DataFrame, scan: ScanConfig = DEFAULT_SCAN) -> DataFrame:
    """Training rows with card position, card size, previous time and gap."""
    return with_gaps(rows.select("cc_num", "profile", "trans_num", "unix_time", "trans_time", "category", "amt"), scan)
