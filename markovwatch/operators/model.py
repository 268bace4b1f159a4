"""The Markov model: sequences, transitions, counts, matrices and seeds.

Transitions are counted per card and per customer segment ("profile"). A
segment's sequence merges the states of all its cards in time order, so its
transitions cross cards. Matrices are smoothed so that observed counts replace
a uniform prior: for a from-state with m transitions to k distinct states,
D = 18m + 18 - k, a pair seen c times has P = 18c/D and an unseen pair 1/D.
Only counts are stored; matrices are derived on request.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_MODEL, DEFAULT_SCAN, N_STATES, ScanConfig
from ..functions.letters import state_codes_array, state_index
from ..runtime import materialize
from .ordering import ScanAgg, position_bucket, prefix_scan, sliced_scan

LEVEL_CARD = "card"
LEVEL_PROFILE = "profile"


def card_sequences(states: DataFrame) -> DataFrame:
    """Each card's training states in time order, one row per position."""
    return states.select("cc_num", "seq", "state_code")


def level_sequences(states: DataFrame, scan: ScanConfig = DEFAULT_SCAN) -> DataFrame:
    """Card and segment sequences in one shape, one row per position.

    Columns: level, entity, seq, n_states, cc_num, state_code, prev_state. A
    segment's sequence merges the states of its cards in time order; rows
    without a segment belong to none. Copies of a repeated row keep the
    order that they have in the card.
    """
    def level(name: str, entity: str, order: list[str]) -> DataFrame:
        rows = states.filter(F.col(entity).isNotNull()).select(
            F.col(entity).alias("entity"), "cc_num", *order[:-1], F.col("seq").alias("card_seq"), "state_code"
        )
        scanned = sliced_scan(rows, ["entity"], order, [
            ScanAgg("seq", F.lit(1).cast("bigint"), "sum", total=True),
            ScanAgg("prev_state", F.col("state_code"), "last", before=True),
        ], scan=scan)
        return scanned.select(
            F.lit(name).alias("level"), "entity", "seq", F.col("seq_total").alias("n_states"), "cc_num", "state_code", "prev_state"
        )

    # A card's rows have their order already, so times and transaction numbers need not be shuffled for it.
    return level(LEVEL_CARD, "cc_num", ["card_seq"]).unionByName(
        level(LEVEL_PROFILE, "profile", ["unix_time", "trans_num", "card_seq"])
    )


def profile_sequences(sequences: DataFrame) -> DataFrame:
    """Each segment's states in time order across its cards, one row per position."""
    return sequences.filter(F.col("level") == LEVEL_PROFILE).select(
        F.col("entity").alias("profile"), "seq", "cc_num", "state_code"
    )


def state_transitions(sequences: DataFrame) -> DataFrame:
    """Each state paired with the one before it: level, entity, seq, from_state, to_state, and ``n`` of ``step_counts``."""
    counted = [name for name in ("n",) if name in sequences.columns]
    return sequences.filter(F.col("prev_state").isNotNull()).select(
        "level", "entity", "seq", F.col("prev_state").alias("from_state"), F.col("state_code").alias("to_state"), *counted
    )


def step_counts(sequences: DataFrame, k: int = DEFAULT_MODEL.seed_states) -> DataFrame:
    """How often each state follows another in each sequence; the latest ``k`` rows stay single, with their places.

    This is all that the model needs of the sequences, in far fewer rows.
    """
    latest = F.col("seq") > F.col("n_states") - F.lit(k)
    return sequences.groupBy(
        "level", "entity", "prev_state", "state_code",
        F.when(latest, F.col("seq")).alias("seq"), F.when(latest, F.col("n_states")).alias("n_states"),
    ).agg(F.count(F.lit(1)).alias("n"))


def transition_counts(transitions: DataFrame) -> DataFrame:
    """How often each state directly follows another, per level and entity; a row with ``n`` stands for so many."""
    times = F.sum("n") if "n" in transitions.columns else F.count(F.lit(1))
    return transitions.groupBy("level", "entity", "from_state", "to_state").agg(times.alias("n"))


def last_states(sequences: DataFrame, k: int = DEFAULT_MODEL.seed_states) -> DataFrame:
    """The latest ``k`` states of each card and segment, oldest first, from sequences or their ``step_counts``.

    Every row knows its entity's length, so the tail is a plain filter and each
    group collected holds at most ``k`` rows.
    """
    tail = sequences.filter(F.col("seq") > F.col("n_states") - F.lit(k))
    return tail.groupBy("level", "entity").agg(
        F.sort_array(F.collect_list(F.struct("seq", "state_code"))).alias("_items")
    ).select("level", "entity", F.transform("_items", lambda x: x["state_code"]).alias("states"))


def card_summary(rows: DataFrame) -> DataFrame:
    """Training transactions and latest training time per card."""
    return rows.groupBy("cc_num").agg(
        F.count(F.lit(1)).alias("tx_count"), F.max("unix_time").alias("last_unix_time")
    )


def _row_probs(counts: DataFrame) -> DataFrame:
    """One row per (level, entity, from_state) with its 18 smoothed probabilities."""
    rows = counts.groupBy("level", "entity", "from_state").agg(
        F.map_from_entries(F.collect_list(F.struct("to_state", "n"))).alias("_c"),
        F.sum("n").alias("_m"),
        F.count(F.lit(1)).alias("_k"),
    )
    d = F.lit(float(N_STATES)) * F.col("_m") + F.lit(float(N_STATES)) - F.col("_k")
    probs = F.transform(
        state_codes_array(),
        lambda s: F.coalesce(F.lit(float(N_STATES)) * F.try_element_at(F.col("_c"), s), F.lit(1.0)) / d,
    )
    return rows.select("level", "entity", "from_state", probs.alias("probs"))


def transition_matrix(counts: DataFrame, level: str) -> DataFrame:
    """Long form of the smoothed matrices of one level: entity, from_state, to_state, prob.

    Only from-states with at least one transition appear; the others are uniform.
    """
    rp = _row_probs(counts.filter(F.col("level") == level))
    return rp.select(
        "entity", "from_state",
        F.posexplode(F.arrays_zip(state_codes_array().alias("to_state"), F.col("probs"))).alias("_i", "_z"),
    ).select("entity", "from_state", F.col("_z.to_state").alias("to_state"), F.col("_z.probs").alias("prob"))


def step_probs(counts: DataFrame) -> DataFrame:
    """Every entity's smoothed probabilities: level, entity, probs.

    ``probs`` has one place for each from-state, in index order: its 18 probabilities, or
    null if it has no transitions and is uniform. Each group collected holds at most
    18 rows. A step is found by its place, however many were counted.
    """
    rows = _row_probs(counts).groupBy("level", "entity").agg(
        F.map_from_entries(F.collect_list(F.struct("from_state", "probs"))).alias("_rows")
    )
    return rows.select(
        "level", "entity", F.transform(state_codes_array(), lambda s: F.try_element_at(F.col("_rows"), s)).alias("probs")
    )


def packed_matrices(counts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Every entity's full matrix as 324 doubles, position 18*from + to.

    Entities with states but no transitions are uniform.
    """
    uniform_row = F.array_repeat(F.lit(1.0 / N_STATES), N_STATES)
    packed = F.flatten(F.transform("probs", lambda row: F.coalesce(row, uniform_row)))
    entities = seeds.select("level", "entity")
    return entities.join(step_probs(counts), ["level", "entity"], "left").select(
        "level", "entity",
        F.coalesce(packed, F.array_repeat(F.lit(1.0 / N_STATES), N_STATES * N_STATES)).alias("probs"),
    )


def sliding_windows(sequences: DataFrame, key: str, size: int = DEFAULT_MODEL.window) -> DataFrame:
    """Every full window of ``size`` consecutive states, stepping by one."""
    scanned = prefix_scan(
        sequences, [key], ["seq"], position_bucket(F.col("seq")), [ScanAgg("window", F.col("state_code"), "tail", size=size)]
    )
    return scanned.filter(F.size("window") == size).select(key, F.col("seq").alias("end_seq"), "window")


@dataclass
class MarkovModel:
    """The five stored tables of a trained model."""

    amount_bounds: DataFrame
    velocity_bounds: DataFrame
    card_summary: DataFrame
    last_states: DataFrame
    transition_counts: DataFrame

    TABLES = ("amount_bounds", "velocity_bounds", "card_summary", "last_states", "transition_counts")

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.TABLES}

    def packed(self) -> DataFrame:
        return packed_matrices(self.transition_counts, self.last_states)

    def card_features(self) -> DataFrame:
        """One row per trained card: velocity band, last time, seed states and amount bands.

        The amount bands ride along as a map from category, so live rows need a
        single join on the card number.
        """
        amt = self.amount_bounds.groupBy("cc_num").agg(
            F.map_from_entries(
                F.collect_list(F.struct("category", F.struct("low", "high")))
            ).alias("amount_bands")
        )
        vel = self.velocity_bounds.select("cc_num", F.col("low").alias("vel_low"), F.col("high").alias("vel_high"))
        seeds = self.last_states.filter(F.col("level") == LEVEL_CARD).select(
            F.col("entity").alias("cc_num"), F.col("states").alias("seed_states")
        )
        summary = self.card_summary.select("cc_num", "last_unix_time")
        return (
            summary.join(vel, "cc_num", "full")
            .join(seeds, "cc_num", "full")
            .join(amt, "cc_num", "full")
        )

    def _probs(self, level: str, key: str) -> DataFrame:
        probs = step_probs(self.transition_counts.filter(F.col("level") == level))
        return probs.select(F.col("entity").alias(key), F.col("probs").alias(f"{level}_probs"))

    def card_probs(self) -> DataFrame:
        """cc_num and card_probs, the card's ``step_probs``."""
        return self._probs(LEVEL_CARD, "cc_num")

    def profile_probs(self) -> DataFrame:
        """profile and profile_probs, the segment's ``step_probs``.

        Stored first: Spark then knows that this table is small and sends it to every task, where
        it would otherwise shuffle all rows to be scored by their segment.
        """
        return materialize(self._probs(LEVEL_PROFILE, "profile"), "profile_probs")


class ServedModel(MarkovModel):
    """A model whose tables are joined and stored once for scoring, not again for every micro-batch."""

    def __init__(self, model: MarkovModel):
        super().__init__(**model.tables())
        self._features = materialize(model.card_features(), "card_features")
        self._cards = materialize(model.card_probs(), "card_probs")
        self._profiles = model.profile_probs()

    def card_features(self) -> DataFrame:
        return self._features

    def card_probs(self) -> DataFrame:
        return self._cards

    def profile_probs(self) -> DataFrame:
        return self._profiles


def model_key_values(model: MarkovModel) -> DataFrame:
    """The card aggregates flattened to key-value pairs.

    Keys: <category>_<card> for the amount band, count_<card>, timestamp_<card>,
    velocity_<card> for the velocity band. Bands are written 'low,high'.
    """
    def band(low: Column, high: Column) -> Column:
        return F.when(low.isNotNull() & high.isNotNull(), F.concat_ws(",", low.cast("string"), high.cast("string")))

    amt = model.amount_bounds.select(
        F.concat(F.col("category"), F.lit("_"), F.col("cc_num")).alias("key"),
        band(F.col("low"), F.col("high")).alias("value"),
    )
    cnt = model.card_summary.select(
        F.concat(F.lit("count_"), F.col("cc_num")).alias("key"), F.col("tx_count").cast("string").alias("value")
    )
    ts = model.card_summary.select(
        F.concat(F.lit("timestamp_"), F.col("cc_num")).alias("key"),
        F.col("last_unix_time").cast("string").alias("value"),
    )
    vel = model.velocity_bounds.select(
        F.concat(F.lit("velocity_"), F.col("cc_num")).alias("key"),
        band(F.col("low"), F.col("high")).alias("value"),
    )
    return amt.unionByName(cnt).unionByName(ts).unionByName(vel)


def state_index_counts(states: DataFrame) -> DataFrame:
    """Rows per state code, with the code's fixed index."""
    return states.groupBy("state_code").agg(F.count(F.lit(1)).alias("n")).select(
        "state_code", state_index(F.col("state_code")).alias("state_idx"), "n"
    )

