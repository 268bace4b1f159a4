"""Constants and tunables of the Markov fraud model.

The values that define the model (state alphabet, window length, weights,
threshold) live here once, so every batch and streaming job agrees on them.
"""

from __future__ import annotations

from dataclasses import dataclass

# The 18 Markov states in index order 0..17: amount letter (H/N/L), hour letter
# (A/N), velocity letter (H/N/L).
STATE_CODES: tuple[str, ...] = (
    "HAH", "HAN", "HAL", "HNH", "HNN", "HNL", "NAH", "NAN", "NAL",
    "NNH", "NNN", "NNL", "LAH", "LAN", "LAL", "LNH", "LNN", "LNL",
)
N_STATES = len(STATE_CODES)

# The 26 fields of a transaction line, in file order.
TX_FIELDS: tuple[str, ...] = (
    "ssn", "cc_num", "first", "last", "gender", "street", "city", "state", "zip",
    "lat", "long", "city_pop", "job", "dob", "acct_num", "profile", "trans_num",
    "trans_date", "trans_time", "unix_time", "category", "amt", "is_fraud",
    "merchant", "merch_lat", "merch_long",
)

# Header lines of segment files start with this text (both the 26-field header
# and the older 25-field header without is_fraud).
HEADER_PREFIX = "ssn|"

# The 27 fields of an alert log line, in order.
ALERT_FIELDS: tuple[str, ...] = (
    "trans_num", "amt", "first", "last", "merchant", "unix_time", "category",
    "three_letter", "cc_num", "merch_lat", "merch_long", "ssn", "gender", "street",
    "city", "state", "zip", "lat", "long", "city_pop", "job", "dob", "acct_num",
    "trans_date", "trans_time", "is_fraud", "profile",
)
# The sent alert repeats eight fields after is_fraud and puts profile last.
SENT_ALERT_FIELD_COUNT = 35
SENT_ALERT_PROFILE_POS = 34

# Marker text that the generator puts in front of every merchant name.
MERCHANT_MARKER = "fraud_"

# The nine columns of a map marker.
MARKER_FIELDS: tuple[str, ...] = (
    "tx_id", "fname", "lname", "merchant", "tx_amt", "tx_date", "tx_time",
    "merch_lat", "merch_long",
)


@dataclass(frozen=True)
class ModelConfig:
    """Parameters of training and scoring.

    window: states per scoring window (so window - 1 transitions are averaged).
    seed_states: training states kept per card and profile to seed scoring.
    first_gap_placeholder: gap shown for a card's first training row; never
        used by a letter or a bound.
    """

    window: int = 5
    seed_states: int = 4
    card_weight: float = 0.7
    profile_weight: float = 0.3
    alert_threshold: float = 0.945
    card_threshold: float = 0.945
    profile_threshold: float = 0.945
    night_start_hour: int = 22
    night_end_hour: int = 4
    amount_sd_width: float = 2.0
    first_gap_placeholder: int = 100000
    # Percentile ranks of the velocity band, as integer fractions of n.
    velocity_low_tenths: int = 1
    velocity_high_tenths: int = 9
    # Relative accuracy parameter of percentile_approx for the approximate band.
    approx_accuracy: int = 10000


@dataclass(frozen=True)
class ScanConfig:
    """How ordered work (positions, previous rows, running totals) is spread.

    A key's rows are cut into slices of about ``slice_rows``, so no task orders more
    than one slice of a key, however hot the key is.
    """

    slice_rows: int = 250_000


DEFAULT_MODEL = ModelConfig()
DEFAULT_SCAN = ScanConfig()

# Byte limit of one replay chunk (200 MiB).
CHUNK_MAX_BYTES = 209715200

# Thresholds compared when choosing an alert threshold.
SWEEP_THRESHOLDS: tuple[float, ...] = (0.8, 0.85, 0.9, 0.945, 0.95)

# Finer thresholds to choose from: 0.80 to 0.99 in steps of 0.01, and the general one.
CANDIDATE_THRESHOLDS: tuple[float, ...] = tuple(sorted([*(i / 100 for i in range(80, 100)), 0.945]))

# Window lengths and card weights (in per cent) that a detector can be tuned to.
TUNED_WINDOWS: tuple[int, ...] = (3, 4, 5, 6, 7)
TUNED_CARD_PERCENTS: tuple[int, ...] = tuple(range(0, 101, 10))

# Grid cell size, in degrees, for grouping alert markers.
MARKER_CELL_DEGREES = 0.5
