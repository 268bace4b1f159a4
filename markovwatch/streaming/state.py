"""What a stream keeps per card from one micro-batch to the next.

A micro-batch is scored as a table, with the same scans and joins as a whole
topic; this module adds what came before it. State per card is one row of
bounded size: a few short lists, a counter and some places. A row's place is its
micro-batch, then its offset and partition, so a message that comes late follows
those already scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_MODEL, ModelConfig
from ..operators.ordering import latest
from ..operators.scoring import LIVE_ORDER

#: Order of a card's live rows in a stream.
STREAM_ORDER = ["batch", *LIVE_ORDER]

_PLACE = "struct<batch: bigint, offset: bigint, partition: int>"
CARDS_SCHEMA = (
    "cc_num string, batch bigint, rn bigint, newest bigint, "
    f"recent array<struct<place: {_PLACE}, trans_num: string, is_fraud: int, unix_time: bigint, trans_time: string, "
    f"category: string, amt: double>>, last_fraud {_PLACE}, fraud_ids array<string>, caught {_PLACE}, alert_ids array<string>"
)


def continue_sequence(sequenced: DataFrame, cards: DataFrame, cfg: ModelConfig = DEFAULT_MODEL) -> DataFrame:
    """Rows of ``live_sequence`` over one micro-batch, counted on from the state of their ``cards``.

    ``before`` keeps what ``continue_detection`` needs of that state.
    """
    kept = cards.select(
        "cc_num", F.struct("rn", "newest", "recent", "last_fraud").alias("_card"),
        F.struct("fraud_ids", "caught", "alert_ids").alias("before"),
    )
    return sequenced.join(kept, "cc_num", "left").withColumns({
        "rn": F.col("rn") + F.coalesce("_card.rn", F.lit(0)),
        "recent": latest(F.when(F.col("_card").isNull(), F.col("recent")).otherwise(F.concat("_card.recent", "recent")), cfg.window + 1),
        "last_fraud": F.coalesce("last_fraud", "_card.last_fraud"),
        "prior_live_max": F.greatest("prior_live_max", "_card.newest"),
    }).drop("_card")


def continue_detection(rows: DataFrame, cfg: ModelConfig = DEFAULT_MODEL) -> DataFrame:
    """Adds to the fraud and alert history within a micro-batch what its cards had before."""
    none = F.array().cast("array<string>")
    return rows.withColumns({
        "fraud_ids": latest(F.concat(F.coalesce("before.fraud_ids", none), F.coalesce("fraud_ids", none)), cfg.window),
        "caught": F.greatest("caught", "before.caught"),
        "alert_ids": F.coalesce("alert_ids", "before.alert_ids"),
    }).drop("before")


def cards_after(cards: DataFrame, evaluated: DataFrame) -> DataFrame:
    """The state of all cards after a micro-batch; cards without rows in it keep theirs."""
    newest = F.greatest("prior_live_max", "unix_time").alias("newest")
    last = evaluated.groupBy("cc_num").agg(F.max_by(F.struct(
        "batch", "rn", newest, F.col("recent_rows").alias("recent"), "last_fraud", "fraud_ids", "caught", "alert_ids"
    ), "rn").alias("_last")).select("cc_num", "_last.*")
    return cards.join(last, "cc_num", "left_anti").unionByName(last)
