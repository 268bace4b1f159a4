"""Training: from legitimate history to the five model tables.

Steps: keep legitimate rows with a category; order each card's rows and take
the gap to the previous one; derive amount bands per (card, category) and
velocity bands per card; encode each row as a three-letter state; order each
segment's states across its cards; count transitions; keep the last four
states of every card and segment as seeds; summarise each card. The state
codes are written once and feed every later step.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_MODEL, DEFAULT_SCAN, ModelConfig, ScanConfig
from ..operators import features, model as mdl
from ..sources import lines
from ..runtime import current_version, keep, latest_version, materialize, store_version


STATE_COLUMNS = [
    "cc_num", "profile", "trans_num", "unix_time", "trans_time", "category", "amt",
    "seq", "card_rows", "lag_time", "gap", "amt_low", "amt_high", "vel_low", "vel_high",
    "amt_letter", "hour_letter", "vel_letter", "state_code",
]


class TrainingRun:
    """A model and the tables that it is counted from, each made on first use.

    Only the ordered rows, their state codes and the counted steps are stored.
    """

    def __init__(self, ordered: DataFrame, cfg: ModelConfig, scan: ScanConfig, exact_percentiles: bool):
        self._ordered = ordered
        self._cfg = cfg
        self._scan = scan
        self._amounts = features.amount_bounds(ordered, cfg)
        self._velocities = keep((features.velocity_bounds if exact_percentiles else features.velocity_bounds_approx)(ordered, cfg))

    @cached_property
    def states(self) -> DataFrame:
        """Every training row with its bands, letters and state."""
        lettered = features.apply_letters(self._ordered, self._amounts, self._velocities, self._cfg)
        return lettered.withColumn("lag_time", F.col("unix_time") - F.col("gap")).select(*STATE_COLUMNS)

    @cached_property
    def coded(self) -> DataFrame:
        """The state code and order of every training row, stored once."""
        return materialize(
            self.states.select("cc_num", "profile", "trans_num", "unix_time", "seq", "state_code"), "training_states"
        )

    @cached_property
    def sequences(self) -> DataFrame:
        return mdl.level_sequences(self.coded, self._scan)

    @cached_property
    def model(self) -> mdl.MarkovModel:
        steps = materialize(mdl.step_counts(self.sequences, self._cfg.seed_states), "step_counts")
        return mdl.MarkovModel(
            amount_bounds=self._amounts,
            velocity_bounds=self._velocities,
            card_summary=mdl.card_summary(self.coded),
            last_states=mdl.last_states(steps, self._cfg.seed_states),
            transition_counts=keep(mdl.transition_counts(mdl.state_transitions(steps))),
        )


def train(
    tx: DataFrame, cfg: ModelConfig = DEFAULT_MODEL, scan: ScanConfig = DEFAULT_SCAN, exact_percentiles: bool = True
) -> TrainingRun:
    """Learns the model from a typed transaction table (all rows; fraud is filtered here).

    The ordered rows are stored first; everything else is counted from them, not from the history.
    """
    ordered = features.ordered_training_rows(features.training_rows(tx), scan).drop("lag_time")
    return TrainingRun(materialize(ordered, "ordered_training_rows"), cfg, scan, exact_percentiles)


def training_rows_from_lines(tx_lines: DataFrame) -> DataFrame:
    """Typed rows of the valid data lines of raw segment files (headers dropped)."""
    return lines.scan_transactions(lines.drop_header_lines(tx_lines))


def store_model(model: mdl.MarkovModel, path: str, source: str = "") -> mdl.MarkovModel:
    """Stores the five model tables under ``path`` in place of any earlier model and returns them read back.

    Readers switch to the new model as a whole once all its tables are
    written; a run that fails before leaves the old one in use. ``source`` names the
    history and settings that it was learnt from.
    """
    return _model_at(model.transition_counts.sparkSession, store_version(
        model.transition_counts.sparkSession, path, model.tables(), source
    ))


def write_model(model: mdl.MarkovModel, path: str, source: str = "") -> DataFrame:
    """Stores the model as ``store_model`` does; returns one row per table with the number of rows written."""
    counts = [(name, table.count()) for name, table in store_model(model, path, source).tables().items()]
    return model.transition_counts.sparkSession.createDataFrame(counts, "table_name string, rows bigint")


def read_model(spark: SparkSession, path: str) -> mdl.MarkovModel:
    """Loads the model that was stored last."""
    return _model_at(spark, current_version(spark, path))


def model_of(spark: SparkSession, path: str, source: str) -> mdl.MarkovModel | None:
    """The model stored last if it was learnt from ``source``, else None."""
    stored = latest_version(spark, path)
    return _model_at(spark, stored.folder) if stored and stored.source == source else None


def _model_at(spark: SparkSession, version: str) -> mdl.MarkovModel:
    return mdl.MarkovModel(**{name: spark.read.parquet(f"{version}/{name}") for name in mdl.MarkovModel.TABLES})


def lookup_model(model: mdl.MarkovModel, live: DataFrame) -> DataFrame:
    """Stored transition counts of the cards and segments that appear in ``live``."""
    cards = live.filter(F.col("cc_num").isNotNull()).select(
        F.lit(mdl.LEVEL_CARD).alias("level"), F.col("cc_num").alias("entity")
    )
    profiles = live.filter(F.col("profile").isNotNull()).select(
        F.lit(mdl.LEVEL_PROFILE).alias("level"), F.col("profile").alias("entity")
    )
    keys = cards.unionByName(profiles).distinct()
    return model.transition_counts.join(keys, ["level", "entity"], "left_semi")
