"""Column expressions for the three state letters, state codes and their scores.

All are built-in Spark expressions (no Python UDFs), so they run inside
whole-stage codegen on batch and streaming plans alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import DEFAULT_MODEL, N_STATES, STATE_CODES, ModelConfig


def amount_letter(amt: Column, low: Column, high: Column) -> Column:
    """'H' above the band, 'L' below it, 'N' on it or when anything is missing."""
    return F.when(amt > high, F.lit("H")).when(amt < low, F.lit("L")).otherwise(F.lit("N"))


def amount_ratio_letter(amt: Column, mean: Column) -> Column:
    """Optional amount letter: 'H' above twice the mean, 'L' below half of it."""
    return (
        F.when(amt > mean * F.lit(2.0), F.lit("H"))
        .when(amt < mean * F.lit(0.5), F.lit("L"))
        .otherwise(F.lit("N"))
    )


def hour_of(trans_time: Column) -> Column:
    """Integer value of the first two characters of the clock string, or null."""
    return F.substring(trans_time, 1, 2).try_cast("int")


def hour_letter(trans_time: Column, cfg: ModelConfig = DEFAULT_MODEL) -> Column:
    """'A' at night (hour after 21 or before 5), otherwise 'N'."""
    h = hour_of(trans_time)
    night = (h >= F.lit(cfg.night_start_hour)) | (h <= F.lit(cfg.night_end_hour))
    return F.when(night, F.lit("A")).otherwise(F.lit("N"))


def card_present_letter(category: Column) -> Column:
    """Optional middle letter: 'N' for online categories (containing '_net'), else 'P'."""
    return F.when(F.coalesce(category.contains("_net"), F.lit(False)), F.lit("N")).otherwise(F.lit("P"))


def velocity_letter(gap: Column, low: Column, high: Column) -> Column:
    """'H' for a gap shorter than the band (fast), 'L' for a longer one, else 'N'."""
    return F.when(gap < low, F.lit("H")).when(gap > high, F.lit("L")).otherwise(F.lit("N"))


def state_code(amount: Column, hour: Column, velocity: Column) -> Column:
    return F.concat(amount, hour, velocity)


def state_codes_array() -> Column:
    return F.array(*[F.lit(s) for s in STATE_CODES])


def state_index(code: Column) -> Column:
    """Index 0..17 of a state code; -1 for anything else."""
    return (F.array_position(state_codes_array(), code) - F.lit(1)).cast("int")


def step_prob(probs: Column, from_state: Column, to_state: Column) -> Column:
    """Probability of one transition, from the rows of a matrix in index order.

    A from-state without a row, or no matrix at all, is uniform.
    """
    row = F.get(probs, state_index(from_state))
    return F.coalesce(F.get(row, state_index(to_state)), F.lit(1.0 / N_STATES))


def window_miss(window: Column, probs: Column, n_transitions: int) -> Column:
    """Mean of 1 - P(from, to) over the transitions of a full state window.

    The step is one lambda for all transitions: written out for each of them, it would make
    generated methods of over 8,000 bytes, which Java only interprets.
    """
    steps = F.zip_with(
        F.slice(window, 1, n_transitions), F.slice(window, 2, n_transitions),
        lambda before, after: F.lit(1.0) - step_prob(probs, before, after),
    )
    return F.aggregate(steps, F.lit(0.0), lambda total, miss: total + miss) / F.lit(float(n_transitions))


def blend(card_miss: Column, profile_miss: Column, cfg: ModelConfig = DEFAULT_MODEL) -> Column:
    return F.lit(cfg.card_weight) * card_miss + F.lit(cfg.profile_weight) * profile_miss
