"""Streaming jobs: the live listener and the alert recorder as Structured Streaming queries.

Every query writes to a file sink (or an idempotent ``foreachBatch``) with its
own checkpoint, so a stop and restart neither loses nor repeats a message.

* ``start_scoring``: live messages -> typed rows -> per-card sequence, continued from
  the stored card states -> join of the card's bands and seeds -> join of the
  transition probabilities -> scores and alerts -> per-card detection. All of it is
  one query, so the source's own limit bounds every step. Rejected messages go to their own sink.
* ``start_publishing``: alerted rows of the scored sink -> alert records keyed
  by card number (a file sink here, or Kafka).
* ``start_metrics``: scored sink -> running totals and rates, the whole table
  rewritten each micro-batch.
* ``start_profile_windows``: scored sink -> latest five states per segment.
* ``start_alert_recording`` / ``start_alert_log``: alert messages -> parsed
  alerts and the pipe-delimited log.

``listen`` runs the whole listener over what has arrived.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import DEFAULT_MODEL, ModelConfig
from ..functions.text import alert_header, alert_line_from_message, alert_log_line
from ..operators import evaluation
from ..operators.model import LEVEL_PROFILE, MarkovModel
from ..operators.scoring import enrich_live, live_sequence, score_windows, state_windows
from ..plans import card_state
from ..runtime import materialize, scratch_path
from ..sources import alerts as alert_src
from ..sources import lines
from . import state

#: What scoring, evaluation and alerts read of a live message.
SCORED_FIELDS = [
    "partition", "offset", "arrival_ts", "cc_num", "profile", "trans_num", "unix_time", "trans_time", "category", "amt",
    "is_fraud", "value",
]


@dataclass(frozen=True)
class StreamLayout:
    """Where each query keeps its output and its checkpoint, under one root folder."""

    root: str

    def sink(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}/data"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}/checkpoint"


def _start(df: DataFrame, layout: StreamLayout, name: str, available_now: bool = True,
           fmt: str = "parquet") -> StreamingQuery:
    writer = df.writeStream.format(fmt).outputMode("append").option(
        "checkpointLocation", layout.checkpoint(name)
    ).option("path", layout.sink(name)).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def typed_messages(messages: DataFrame) -> DataFrame:
    """Valid live messages as typed rows, keeping position, arrival time and text."""
    return lines.parse_valid(messages, "value", ["partition", "offset", "arrival_ts", "value"])


def start_transactions(messages: DataFrame, layout: StreamLayout, available_now: bool = True) -> list[StreamingQuery]:
    """Typed transactions to sink 'transactions'; malformed messages to 'rejected_messages'."""
    typed = typed_messages(messages).drop("arrival_ts", "value")
    return [
        _start(typed, layout, "transactions", available_now),
        _start(lines.reject_messages(messages), layout, "rejected_messages", available_now),
    ]


def evaluate_batch(rows: DataFrame, cards: DataFrame, model: MarkovModel, cfg: ModelConfig = DEFAULT_MODEL) -> DataFrame:
    """Scores and evaluates the typed rows of one micro-batch, going on from the state of their ``cards``."""
    sequenced = state.continue_sequence(live_sequence(rows, cfg, order=state.STREAM_ORDER), cards, cfg)
    previous = F.get("recent", F.size("recent") - F.lit(2))["unix_time"]
    enriched = enrich_live(sequenced, model).withColumns({
        "gap": F.col("unix_time") - F.coalesce(previous, F.col("last_unix_time")),
        "is_late": F.coalesce(F.col("unix_time") < F.greatest("prior_live_max", "last_unix_time"), F.lit(False)),
        "recent_rows": F.col("recent"),
    })
    scored = evaluation.recent_windows(score_windows(state_windows(enriched, cfg), model, cfg), cfg).drop(
        "trans_time", "category", "amt", "amt_low", "amt_high", "vel_low", "vel_high", "last_unix_time", "seed_states"
    )
    history = evaluation.card_history(materialize(scored, "scored_batch"), cfg)
    return evaluation.with_outcomes(state.continue_detection(history, cfg))


def _cards_at(layout: StreamLayout, batch: int) -> str:
    """Where the cards' states after a micro-batch are; only the last two are kept."""
    return f"{layout.sink('scored_cards')}/turn={batch % 2}"


def _add_once(rows: DataFrame, path: str) -> None:
    """Writes ``rows`` unless an attempt before has done so, as others may have read them already."""
    try:
        if rows.sparkSession.read.schema(rows.schema).parquet(path).count() == rows.count():
            return
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    rows.write.mode("overwrite").parquet(path)


def start_scoring(messages: DataFrame, model: MarkovModel, layout: StreamLayout, cfg: ModelConfig = DEFAULT_MODEL,
                  available_now: bool = True) -> list[StreamingQuery]:
    """Scored and evaluated rows to sink 'scored'; malformed messages to 'rejected_messages'.

    Each micro-batch is scored as one table by joins and scans, so its cost follows its
    rows and not its number of cards, and a busy card is cut into slices. The states of all
    cards are written again after it, so micro-batches should be large. A ``ServedModel`` saves
    joining the model's tables again in each.
    """
    spark = messages.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        arrived = scratch_path(spark, "arrived")
        batch.withColumn("batch", F.lit(batch_id).cast("bigint")).write.parquet(arrived)
        rows = spark.read.parquet(arrived)
        stored = spark.read.schema(state.CARDS_SCHEMA)
        cards = stored.parquet(_cards_at(layout, batch_id - 1)) if batch_id else spark.createDataFrame([], state.CARDS_SCHEMA)
        evaluated = materialize(evaluate_batch(rows, cards, model, cfg), "evaluated_batch")
        _add_once(evaluated.drop("batch", "recent_rows", "caught", "window_start", "prior_live_max"),
                  f"{layout.sink('scored')}/batch={batch_id}")
        state.cards_after(cards, evaluated).write.mode("overwrite").parquet(_cards_at(layout, batch_id))

    typed = typed_messages(messages).select(*SCORED_FIELDS)
    writer = typed.writeStream.foreachBatch(write).option("checkpointLocation", layout.checkpoint("scored")).queryName("scored")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return [writer.start(), _start(lines.reject_messages(messages), layout, "rejected_messages", available_now)]


def sink_stream(spark: SparkSession, layout: StreamLayout, name: str, files_per_trigger: int = 1000) -> DataFrame:
    """A query's file sink read as a stream, for queries whose result does not depend on the order of rows."""
    schema = spark.read.parquet(layout.sink(name)).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(layout.sink(name))


def alert_records(scored: DataFrame) -> DataFrame:
    """One record per alerted row: key = card number, value = the 27-field log line."""
    return scored.filter("alert").select(
        "partition", "offset", F.col("cc_num").alias("msg_key"),
        alert_line_from_message(lines.split_fields(F.col("value")), F.col("state_code")).alias("value"),
    )


def start_publishing(scored: DataFrame, layout: StreamLayout, available_now: bool = True,
                     kafka_servers: str | None = None, topic: str = "card-fraud-alerts") -> StreamingQuery:
    """Publishes alerts: to Kafka when servers are given, else once each to sink 'alerts_published'.

    Kafka may get an alert again after a failure; the headers 'partition' and
    'offset' name its live message, so a consumer can drop repeats.
    """
    records = alert_records(scored)
    if kafka_servers is None:
        return _start(records, layout, "alerts_published", available_now)
    place = F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value"))
                      for c in ("partition", "offset")])
    writer = records.select(F.col("msg_key").alias("key"), "value", place.alias("headers")).writeStream.format("kafka").option(
        "kafka.bootstrap.servers", kafka_servers
    ).option("topic", topic).option("checkpointLocation", layout.checkpoint("alerts_published"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_metrics(scored: DataFrame, layout: StreamLayout, available_now: bool = True) -> StreamingQuery:
    """Running confusion counts and rates; the one-row table is rewritten each micro-batch."""
    counts = scored.agg(
        F.count_if(F.col("outcome") == 0).alias("tn"), F.count_if(F.col("outcome") == 1).alias("fn"),
        F.count_if(F.col("outcome") == 2).alias("fp"), F.count_if(F.col("outcome") == 3).alias("tp"),
        F.count(F.lit(1)).alias("n_tx"), F.count_if(F.col("is_fraud") == 1).alias("n_fraud"),
    )
    target = layout.sink("metrics")

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.select(
            F.col("tn").cast("bigint"), F.col("fn").cast("bigint"), F.col("fp").cast("bigint"),
            F.col("tp").cast("bigint"),
            *evaluation.rates(F.col("tn"), F.col("fn"), F.col("fp"), F.col("tp")),
            F.col("n_tx").cast("bigint"), F.col("n_fraud").cast("bigint"),
        ).write.mode("overwrite").parquet(target)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write).option(
        "checkpointLocation", layout.checkpoint("metrics")
    ).queryName("metrics")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _windows_at(layout: StreamLayout, batch: int) -> str:
    """Where the segments' states after a micro-batch are; only the last two are kept."""
    return f"{layout.sink('profile_windows')}/turn={batch % 2}"


#: A segment's latest states with their places; training seeds have no arrival time and come first.
WINDOWS_SCHEMA = (
    "profile string, live_rows bigint, batch bigint, "
    "latest array<struct<arrival_ts: timestamp, partition: int, offset: bigint, state_code: string>>"
)


def start_profile_windows(scored: DataFrame, model: MarkovModel, layout: StreamLayout, cfg: ModelConfig = DEFAULT_MODEL,
                          available_now: bool = True) -> StreamingQuery:
    """Latest states per segment in arrival order, seeded from training.

    Every task first reduces its rows to the latest few of each segment. These are
    merged by place with the states after the micro-batch before, so neither
    the spread of rows over micro-batches nor a repeated one changes the result.
    """
    spark = scored.sparkSession
    seed = F.transform("states", lambda code, i: F.struct(
        F.lit(None).cast("timestamp").alias("arrival_ts"), F.lit(0).alias("partition"), i.cast("bigint").alias("offset"),
        code.alias("state_code"),
    ))
    seeds = model.last_states.filter(F.col("level") == LEVEL_PROFILE).select(
        F.col("entity").alias("profile"), F.lit(0).cast("bigint").alias("live_rows"), F.lit(-1).cast("bigint").alias("batch"),
        seed.alias("latest"),
    )
    seeds.write.mode("ignore").parquet(_windows_at(layout, -1))
    place = ["arrival_ts", "partition", "offset"]
    newest = F.row_number().over(Window.partitionBy("profile").orderBy(*[F.desc(c) for c in place]))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("profile").isNotNull())
        before = batch.sparkSession.read.schema(WINDOWS_SCHEMA).parquet(_windows_at(layout, batch_id - 1))
        entries = before.select("profile", F.explode_outer("latest").alias("entry"), F.lit(0).cast("bigint").alias("live_rows"))
        arrived = rows.withColumn("_newest", newest).filter(F.col("_newest") <= cfg.window).select(
            "profile", F.struct(*place, "state_code").alias("entry"), F.lit(0).cast("bigint").alias("live_rows")
        )
        counts = before.select("profile", "live_rows").unionByName(rows.groupBy("profile").agg(F.count("*").alias("live_rows")))
        merged = entries.unionByName(arrived).unionByName(counts, allowMissingColumns=True).groupBy("profile").agg(
            F.sum("live_rows").alias("live_rows"), F.lit(batch_id).cast("bigint").alias("batch"),
            F.reverse(F.slice(F.sort_array(F.collect_list("entry"), asc=False), 1, cfg.window)).alias("latest"),
        )
        merged.write.mode("overwrite").parquet(_windows_at(layout, batch_id))

    writer = scored.select("profile", *place, "state_code").writeStream.foreachBatch(write).option(
        "checkpointLocation", layout.checkpoint("profile_windows")
    ).queryName("profile_windows")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def profile_windows(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """The segments' latest states, oldest first, and their live rows after the last micro-batch."""
    stored = spark.read.schema(WINDOWS_SCHEMA).parquet(layout.sink("profile_windows"))
    last = stored.agg(F.max("batch").alias("batch"))
    return stored.join(F.broadcast(last), "batch").select("profile", F.col("latest.state_code").alias("states"), "live_rows")


def listen(messages: DataFrame, model: MarkovModel, layout: StreamLayout, cfg: ModelConfig = DEFAULT_MODEL) -> DataFrame:
    """Runs the live listener over all messages that have arrived and returns the stored state of all cards.

    Scores and evaluates the messages, publishes alerts, brings metrics and
    segment windows up to date, and merges the cards' latest states into the stored
    ones. The next call goes on where this one, or one that failed, left off.
    """
    spark = messages.sparkSession
    run_to_end(start_scoring(messages, model, layout, cfg))
    scored = sink_stream(spark, layout, "scored")
    run_to_end([
        start_publishing(scored, layout), start_metrics(scored, layout), start_profile_windows(scored, model, layout, cfg),
    ])
    return card_state.store_latest(spark, model, spark.read.parquet(layout.sink("scored")))


def start_alert_recording(alert_messages: DataFrame, layout: StreamLayout, available_now: bool = True) -> list[StreamingQuery]:
    """Parsed alerts to sink 'alerts'; unparsable messages to 'rejected_alerts'."""
    parsed = alert_src.parse_alerts(alert_messages)
    return [
        _start(parsed, layout, "alerts", available_now),
        _start(alert_src.rejected_alerts(alert_messages), layout, "rejected_alerts", available_now),
    ]


def start_alert_log(alert_messages: DataFrame, layout: StreamLayout, available_now: bool = True) -> StreamingQuery:
    """Appends cleaned alert lines to the text log, once each, across restarts.

    The header is written once, before the first batch. Each micro-batch
    writes its lines to its own folder named after the batch id, replacing
    that folder if the batch is replayed after a failure, so no line is ever
    written twice. An index of (offset, line) is kept beside the text.
    """
    spark = alert_messages.sparkSession
    log = layout.sink("alert_log")
    header_dir = f"{log}/text/00-header"
    try:
        spark.read.text(header_dir).limit(1).collect()
    except Exception:
        spark.createDataFrame([(alert_header(),)], "value string").coalesce(1).write.mode("overwrite").text(header_dir)

    parsed = alert_src.parse_alerts(alert_messages, keep_texts=True)
    lines_df = parsed.select("offset", alert_log_line(F.col("texts")).alias("line"))

    def write(batch: DataFrame, batch_id: int) -> None:
        ordered = batch.repartitionByRange("offset").sortWithinPartitions("offset")
        ordered.select("line").write.mode("overwrite").text(f"{log}/text/10-batch-{batch_id:012d}")
        ordered.write.mode("overwrite").parquet(f"{log}/index/batch={batch_id:012d}")

    writer = lines_df.writeStream.foreachBatch(write).option(
        "checkpointLocation", layout.checkpoint("alert_log")
    ).queryName("alert_log")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_to_end(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Waits for available-now queries to finish, raising their errors."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
