"""The stored per-card scoring state and its update after a scoring run.

The state of a card is its last transaction time and its latest states. It
starts from training (last training time, last four states) and, after live
rows are scored, takes the time of the card's last live row (even if that is
earlier) and the last five states of its sequence. Cards without live rows
keep their values; cards seen only live are inserted.

The history of card states keeps each daily run as a dated version. A rerun starts
from any earlier day and replaces the versions of its own days only.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.model import LEVEL_CARD, MarkovModel
from ..operators.scoring import enrich_live, live_sequence, state_windows
from ..runtime import materialize, store_version, stored_path


def initial_state(model: MarkovModel) -> DataFrame:
    """cc_num, last_unix_time, states, live_rows = 0 for every trained card."""
    seeds = model.last_states.filter(F.col("level") == LEVEL_CARD).select(
        F.col("entity").alias("cc_num"), "states"
    )
    return model.card_summary.select("cc_num", "last_unix_time").join(seeds, "cc_num", "left").select(
        "cc_num", "last_unix_time",
        F.coalesce(F.col("states"), F.array().cast("array<string>")).alias("states"),
        F.lit(0).cast("bigint").alias("live_rows"),
    )


def live_updates(scored: DataFrame) -> DataFrame:
    """Per card with live rows: the time and window of its last live row, and its live rows.

    A per-card aggregate (``max_by`` on the position), so a busy card is
    reduced by partial aggregation rather than collected in one place.
    """
    last = scored.groupBy("cc_num").agg(
        F.max_by(F.struct("unix_time", "window"), "rn").alias("_last"), F.max("rn").alias("live_rows")
    )
    return last.select(
        "cc_num", F.col("_last.unix_time").alias("last_unix_time"), F.col("_last.window").alias("states"),
        F.col("live_rows").cast("bigint"),
    )


def merge(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert by card: updated cards take the new values, others keep theirs."""
    s = stored.alias("s")
    u = updates.alias("u")
    j = s.join(u, F.col("s.cc_num") == F.col("u.cc_num"), "full")
    has_update = F.col("u.cc_num").isNotNull()
    return j.select(
        F.coalesce(F.col("u.cc_num"), F.col("s.cc_num")).alias("cc_num"),
        F.when(has_update, F.col("u.last_unix_time")).otherwise(F.col("s.last_unix_time")).alias("last_unix_time"),
        F.when(has_update, F.col("u.states")).otherwise(F.col("s.states")).alias("states"),
        F.when(has_update, F.col("u.live_rows")).otherwise(F.col("s.live_rows")).alias("live_rows"),
    )


def store_latest(spark: SparkSession, model: MarkovModel, scored: DataFrame) -> DataFrame:
    """Stores every card's state after the ``scored`` live rows, in place of the one before, and returns it."""
    path = stored_path(spark, "card_state")
    version = store_version(spark, path, {"cards": merge(initial_state(model), live_updates(scored))})
    return spark.read.parquet(f"{version}/cards")


#: Stands for the trained state in the order of run dates.
_TRAINED = "0001-01-01"


def _run_day() -> Column:
    return F.coalesce("run_date", F.lit(_TRAINED).cast("date"))


def store_runs(spark: SparkSession, path: str, rows: DataFrame, first: dt.date | None, last: dt.date | None) -> None:
    """Adds the card states of the runs from ``first`` to ``last`` (None: the trained state) to the history under ``path``.

    Nothing is overwritten: readers take each day from the batch that covered it last.
    """
    folder = f"{path.rstrip('/')}/batch-{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    trained = dt.date.fromisoformat(_TRAINED)
    entry = [(time.time_ns(), folder, first or trained, last or trained)]
    spark.createDataFrame(entry, "stored_at bigint, folder string, first date, last date").coalesce(1).write.parquet(
        f"{path.rstrip('/')}/batches/batch={uuid.uuid4().hex}"
    )


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """The history of card states: run (0 for the trained state, then by date), cc_num, run_date and the state."""
    batches = spark.read.parquet(f"{path.rstrip('/')}/batches")
    listed = batches.collect()
    stored = reduce(DataFrame.unionByName, [
        spark.read.parquet(b.folder).withColumn("_stored_at", F.lit(b.stored_at)) for b in listed
    ])
    replaced = (F.col("b.stored_at") > F.col("_stored_at")) & _run_day().between(F.col("b.first"), F.col("b.last"))
    rows = stored.join(F.broadcast(batches.alias("b")), replaced, "left_anti")
    # One row per run date, so a window over them all is small.
    runs = rows.filter("run_date IS NOT NULL").select("run_date").distinct().withColumn(
        "run", F.row_number().over(Window.orderBy("run_date")).cast("bigint")
    )
    return rows.join(F.broadcast(runs), "run_date", "left").select(
        F.coalesce("run", F.lit(0)).alias("run"), "cc_num", "run_date", "last_unix_time", "states", "live_rows"
    )


def state_before(history: DataFrame, day: dt.date) -> DataFrame:
    """Each card's state as it stood before the run of ``day``."""
    state = F.struct("last_unix_time", "states", "live_rows")
    return history.filter(_run_day() < F.lit(day)).groupBy("cc_num").agg(F.max_by(state, "run").alias("_s")).select("cc_num", "_s.*")


def run_days(live: DataFrame, model: MarkovModel, before: DataFrame) -> DataFrame:
    """Card states after each day's run over ``live``, which starts where the states ``before`` left off.

    One row per day (UTC date of arrival) and card with live rows on it.
    """
    seeds = before.select(F.lit(LEVEL_CARD).alias("level"), F.col("cc_num").alias("entity"), "states")
    start = replace(model, card_summary=before.select("cc_num", "last_unix_time"), last_states=seeds)
    rows = state_windows(enrich_live(live_sequence(live), start))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("arrival_ts") / 86400).cast("int"))
    last = rows.groupBy(day.alias("run_date"), "cc_num").agg(
        F.max_by(F.struct("unix_time", "window"), "rn").alias("_last"), F.max("rn").alias("_rn")
    )
    return last.join(before.select("cc_num", F.col("live_rows").alias("_before")), "cc_num", "left").select(
        "run_date", "cc_num", F.col("_last.unix_time").alias("last_unix_time"), F.col("_last.window").alias("states"),
        (F.col("_rn") + F.coalesce("_before", F.lit(0))).alias("live_rows"),
    )


def advance_history(spark: SparkSession, path: str, live: DataFrame, model: MarkovModel, first: dt.date, last: dt.date) -> None:
    """Runs the days from ``first`` to ``last`` again, from the state stored before them, and replaces their versions."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("arrival_ts") / 86400).cast("int"))
    before = materialize(state_before(read_runs(spark, path), first), "card_states")
    store_runs(spark, path, run_days(live.filter(day.between(F.lit(first), F.lit(last))), model, before), first, last)
