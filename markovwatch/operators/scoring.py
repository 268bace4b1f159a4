"""Scoring live transactions against a trained model.

A card's live rows are taken in offset order. Each row is encoded with the
card's trained bands; its gap is measured from the card's previous live row,
or for the first one from the last training time. The card's sequence is its
seed states (last training states) followed by its live states, and a row's
window is its state and the four before it. The miss probability of a window
is the mean of 1 - P(from, to) over its four transitions, under the card's
matrix and under the matrix of the row's segment; the blend of the two raises
an alert at the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_MODEL, DEFAULT_SCAN, ModelConfig, ScanConfig
from ..functions.letters import amount_letter, blend, hour_letter, state_code, step_prob, velocity_letter, window_miss
from .model import MarkovModel
from .ordering import ScanAgg, latest, sliced_scan

LIVE_ORDER = ["offset", "partition"]


def live_sequence(
    live: DataFrame, cfg: ModelConfig = DEFAULT_MODEL, scan: ScanConfig = DEFAULT_SCAN, order: Sequence[str] = LIVE_ORDER
) -> DataFrame:
    """Each card's live rows in offset order, with what scoring and evaluation need of the rows before.

    Adds ``rn`` (1-based position), ``recent`` (the last rows up to this one, one
    more than a window, oldest first), ``last_fraud`` (place of the latest row
    labelled fraud) and ``prior_live_max`` (newest time of the rows before). ``order`` may put
    columns that are the same for all of ``live`` in front, to compare places with those of other rows.
    """
    is_fraud = F.coalesce(F.col("is_fraud"), F.lit(0))
    place = F.struct(*order)
    item = F.struct(
        place.alias("place"), "trans_num", is_fraud.alias("is_fraud"), "unix_time", "trans_time", "category", "amt"
    )
    return sliced_scan(
        live.filter(F.col("cc_num").isNotNull()), ["cc_num"], order,
        [
            ScanAgg("rn", F.lit(1).cast("bigint"), "sum"),
            ScanAgg("recent", item, "tail", size=cfg.window + 1),
            ScanAgg("last_fraud", F.when(is_fraud == 1, place), "max"),
            ScanAgg("prior_live_max", F.col("unix_time"), "max", before=True),
        ],
        F.col("offset"), scan,
    )


def enrich_live(live: DataFrame, model: MarkovModel) -> DataFrame:
    """Attaches the card's amount bands, the band for the row's category, velocity
    band, last training time and seed states (empty when the card is untrained)."""
    joined = live.join(model.card_features(), "cc_num", "left")
    band = F.when(F.col("category").isNotNull(), F.try_element_at(F.col("amount_bands"), F.col("category")))
    return joined.withColumn("_band", band).select(
        *live.columns,
        F.col("_band.low").alias("amt_low"),
        F.col("_band.high").alias("amt_high"),
        "amount_bands", "vel_low", "vel_high", "last_unix_time",
        F.coalesce(F.col("seed_states"), F.array().cast("array<string>")).alias("seed_states"),
    )


def state_windows(enriched: DataFrame, cfg: ModelConfig = DEFAULT_MODEL) -> DataFrame:
    """Adds ``state_code`` and ``window``: the row's state and up to four before it in
    the card's sequence of seed states then live states, oldest first.

    The states of the row and of the live rows before it are encoded from
    ``recent``. A gap is measured from the card's previous live row, or for its
    first one from the last training time. All rows share one lambda, as in ``window_miss``.
    """
    def code(back: Column) -> Column:
        row = F.get(F.col("recent"), F.size("recent") - F.lit(1) - back)
        before = F.get(F.col("recent"), F.size("recent") - F.lit(2) - back)
        band = F.when(row["category"].isNotNull(), F.try_element_at(F.col("amount_bands"), row["category"]))
        gap = row["unix_time"] - F.coalesce(before["unix_time"], F.col("last_unix_time"))
        return state_code(
            amount_letter(row["amt"], band["low"], band["high"]),
            hour_letter(row["trans_time"], cfg),
            velocity_letter(gap, F.col("vel_low"), F.col("vel_high")),
        )

    coded = enriched.withColumn("_codes", F.transform(F.array(*map(F.lit, reversed(range(cfg.window)))), code))
    live_states = latest(F.col("_codes"), F.least(F.col("rn"), F.lit(cfg.window)).cast("int"))
    return coded.withColumns({
        "state_code": F.get("_codes", F.lit(cfg.window - 1)),
        "window": latest(F.concat("seed_states", live_states), cfg.window),
    }).drop("_codes", "amount_bands")


def score_windows(rows: DataFrame, model: MarkovModel, cfg: ModelConfig = DEFAULT_MODEL) -> DataFrame:
    """Adds window_complete, card_miss, profile_miss, p_card, p_profile, score and alert.

    ``p_card`` and ``p_profile`` are the probabilities of the latest transition. The
    joined matrices are dropped again here.
    """
    joined = rows.join(model.card_probs(), "cc_num", "left").join(model.profile_probs(), "profile", "left")
    n = cfg.window
    window = F.col("window")
    complete = F.coalesce(F.size(window) == F.lit(n), F.lit(False))
    added = {"window_complete": complete}
    for level in ("card", "profile"):
        p = F.col(f"{level}_probs")
        added[f"{level}_miss"] = F.when(complete, window_miss(window, p, n - 1)).otherwise(F.lit(0.0))
        added[f"p_{level}"] = F.when(
            F.size(window) >= 2, step_prob(p, F.try_element_at(window, F.lit(-2)), F.try_element_at(window, F.lit(-1)))
        )
    scored = joined.withColumns(added).drop("card_probs", "profile_probs")
    score = blend(F.col("card_miss"), F.col("profile_miss"), cfg)
    return scored.withColumns({"score": score, "alert": score >= F.lit(cfg.alert_threshold)})


def score_live(sequenced: DataFrame, model: MarkovModel, cfg: ModelConfig = DEFAULT_MODEL) -> DataFrame:
    """Scores the rows of ``live_sequence`` against ``model``."""
    return score_windows(state_windows(enrich_live(sequenced, model), cfg), model, cfg)


SCORE_COLUMNS = [
    "partition", "offset", "trans_num", "cc_num", "state_code",
    "card_miss", "profile_miss", "score", "alert",
]


def transition_probs(scored: DataFrame) -> DataFrame:
    """For each live row with a state before it: that transition's probability
    under the card's and the segment's matrix."""
    return scored.filter(F.size("window") >= 2).select(
        "partition", "offset", F.element_at("window", -2).alias("from_state"),
        F.element_at("window", -1).alias("to_state"), "p_card", "p_profile",
    )


def model_exceedances(scored: DataFrame, cfg: ModelConfig = DEFAULT_MODEL) -> DataFrame:
    """Rows whose card or segment miss alone is strictly above its own threshold."""
    card = scored.filter(F.col("card_miss") > F.lit(cfg.card_threshold)).select(
        "partition", "offset", F.lit("card").alias("model"), F.col("card_miss").alias("miss")
    )
    prof = scored.filter(F.col("profile_miss") > F.lit(cfg.profile_threshold)).select(
        "partition", "offset", F.lit("profile").alias("model"), F.col("profile_miss").alias("miss")
    )
    return card.unionByName(prof)


def late_arrivals(enriched: DataFrame) -> DataFrame:
    """Live rows older than the card's newest earlier row (training or live)."""
    prior_max = F.greatest(F.col("prior_live_max"), F.col("last_unix_time"))
    return enriched.withColumn("prior_max", prior_max).filter(F.col("unix_time") < F.col("prior_max")).select(
        "partition", "offset", "cc_num", "unix_time", "prior_max",
        (F.col("prior_max") - F.col("unix_time")).alias("lateness"),
    )
