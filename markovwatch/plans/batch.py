"""Batch jobs over the transaction history and the live topic.

``FraudJob`` trains the model from the history once and scores the whole live
topic as one table: the same results the live listener gives message by
message, computed with joins, shuffles and scans instead of a loop.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT_MODEL, DEFAULT_SCAN, ModelConfig, ScanConfig
from ..operators import evaluation, scoring
from ..operators.model import MarkovModel
from ..runtime import materialize, stored_path
from ..sources import lines
from ..sources.tables import read_table, table_state
from .training import TrainingRun, model_of, train

EVALUATED_COLUMNS = [
    "partition", "offset", "arrival_ts", "cc_num", "profile", "rn", "trans_num", "is_fraud", "unix_time", "amt", "score", "alert",
    "recent_ids", "truth", "last_fraud", "window_start",
]


class FraudJob:
    """Training and scoring over one folder of input tables.

    Every step is built on first use and reused by later steps, so a query
    that needs evaluation trains and scores only once. The stored model is used
    if it was learnt from the same history with the same settings; otherwise the
    job trains. ``model``, ``tables`` and ``live`` (typed rows with their topic
    position and arrival time) stand in for what the job would read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cfg: ModelConfig = DEFAULT_MODEL,
        scan: ScanConfig = DEFAULT_SCAN,
        model: MarkovModel | None = None,
        tables: dict[str, DataFrame] | None = None,
        live: DataFrame | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.cfg = cfg
        self.scan = scan
        self._model = model
        self._tables = dict(tables or {})
        self._live = live

    def table(self, name: str) -> DataFrame:
        """An input table: one given to the job, else the one in the folder."""
        if name in self._tables:
            return self._tables[name]
        return read_table(self.spark, self.folder, name)

    @cached_property
    def training(self) -> TrainingRun:
        return train(self.table("card_tx"), self.cfg, self.scan)

    @property
    def history_source(self) -> str:
        """Names the history in the folder and the settings of this job, for a model learnt from them."""
        return f"{table_state(self.spark, self.folder, 'card_tx')} {self.cfg} {self.scan}"

    @cached_property
    def model(self) -> MarkovModel:
        if self._model is None and "card_tx" not in self._tables and "training" not in self.__dict__:
            self._model = model_of(self.spark, stored_path(self.spark, "model"), self.history_source)
        return self._model if self._model is not None else self.training.model

    @cached_property
    def live(self) -> DataFrame:
        """Typed live messages that parse, with their topic position and arrival time, stored once."""
        if self._live is not None:
            return self._live
        return materialize(lines.parse_transactions(self.table("live_feed"), keep_arrival=True), "live_rows")

    @cached_property
    def sequenced(self) -> DataFrame:
        return scoring.live_sequence(self.live, self.cfg, self.scan)

    @cached_property
    def enriched(self) -> DataFrame:
        return scoring.enrich_live(self.sequenced, self.model)

    @cached_property
    def scored(self) -> DataFrame:
        """Scored live rows with their recent ids, truth and latest fraud."""
        windowed = scoring.state_windows(self.enriched, self.cfg)
        return evaluation.recent_windows(scoring.score_windows(windowed, self.model, self.cfg), self.cfg)

    @cached_property
    def live_windows(self) -> DataFrame:
        """Recent ids and truth of the live rows; needs neither model nor history."""
        return evaluation.recent_windows(self.sequenced, self.cfg)

    @cached_property
    def scored_windows(self) -> DataFrame:
        """What evaluation reads of the scored rows, stored once."""
        return materialize(self.scored.select(*EVALUATED_COLUMNS), "scored_windows")

    @cached_property
    def evaluated(self) -> DataFrame:
        return evaluation.detect(self.scored_windows)

    def score_columns(self) -> DataFrame:
        return self.scored.select(*scoring.SCORE_COLUMNS)
