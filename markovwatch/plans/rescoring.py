"""Scoring live rows again: in event order, by an owner's earlier cards, and under other settings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import TX_FIELDS
from ..functions.letters import step_prob
from ..operators import evaluation, features, scoring
from ..operators.model import LEVEL_CARD, LEVEL_PROFILE, step_probs
from ..operators.ordering import ScanAgg, latest, position_bucket, prefix_scan
from ..runtime import materialize
from .batch import FraudJob
from .replay import in_event_order
from .training import train


def correct_live_scores(job: FraudJob) -> DataFrame:
    """Each live transaction scored once more in event order, beside its live score.

    Of repeated messages the first counts. A card whose messages came once each
    and in order keeps all its scores.
    """
    first = F.min_by(F.struct(*job.live.columns), F.struct("offset", "partition"))
    kept = job.live.groupBy("cc_num", "trans_num").agg(first.alias("_row")).select("_row.*")
    again = FraudJob(job.spark, job.folder, job.cfg, job.scan, model=job.model, live=in_event_order(kept)).scored
    place = ["partition", "offset"]
    live = job.scored.select(*place, F.col("score").alias("live_score"), F.col("alert").alias("live_alert"))
    change = (F.when(F.col("alert") & ~F.col("live_alert"), "missed")
              .when(F.col("live_alert") & ~F.col("alert"), "needless").otherwise("same"))
    return again.select(
        F.col("topic_partition").alias("partition"), F.col("topic_offset").alias("offset"), "cc_num", "trans_num", "score", "alert"
    ).join(live, place).select(*place, "cc_num", "trans_num", "live_score", "live_alert", "score", "alert", change.alias("change"))


def score_reissued_cards(job: FraudJob) -> DataFrame:
    """Live rows of new cards scored by all history of the card's owner, beside their live score.

    A new card has live rows but no training rows. Its owner's training rows, of all
    their cards, stand in as its own. Cards whose owner has none are left out.
    """
    trained = job.model.card_summary.select("cc_num")
    new_live = materialize(job.live.join(trained, "cc_num", "left_anti"), "new_card_rows")
    known = F.when(F.col("ssn").isNotNull(), F.struct("offset", "partition"))
    owners = new_live.groupBy("cc_num").agg(F.min_by("ssn", known).alias("ssn")).filter("ssn IS NOT NULL")
    rows = features.training_rows(job.table("card_tx").select(*TX_FIELDS)).withColumnRenamed("cc_num", "old_card")
    inherited = materialize(rows.join(owners, "ssn"), "inherited_rows")
    own = train(inherited.withColumn("profile", F.lit(None).cast("string")), job.cfg, job.scan).model
    segments = job.model.transition_counts.filter(F.col("level") == LEVEL_PROFILE)
    model = replace(own, transition_counts=own.transition_counts.unionByName(segments))
    cards = inherited.groupBy("cc_num").agg(
        F.sort_array(F.collect_set("old_card")).alias("old_cards"),
        F.max_by(F.struct("profile"), F.struct("unix_time", "trans_num")).alias("_last"),
    )
    heirs = new_live.join(cards, "cc_num")
    again = FraudJob(job.spark, job.folder, job.cfg, job.scan, model=model, live=materialize(
        heirs.withColumn("profile", F.coalesce("profile", "_last.profile")).drop("_last"), "heir_rows"))
    before = FraudJob(job.spark, job.folder, job.cfg, job.scan, model=job.model, live=new_live)
    place = ["partition", "offset"]
    live = before.scored.select(*place, F.col("score").alias("live_score"), F.col("alert").alias("live_alert"))
    return again.scored.select(*place, "cc_num", "old_cards", "score", "alert").join(live, place).select(
        *place, "cc_num", "old_cards", "live_score", "live_alert", "score", "alert"
    )


def tune(job: FraudJob, windows: Sequence[int], percents: Sequence[int], thresholds: Sequence[float], split: int) -> DataFrame:
    """The best threshold for every window length and card weight, chosen before ``split`` and tested after.

    Every row is scored once with the longest window; the shorter ones are ends of
    it. Rows are then counted by the highest threshold at which they count as
    detected, so all settings come from one pass. Truth always follows the
    general window.
    """
    longest = replace(job.cfg, window=max(windows), seed_states=max(windows) - 1)
    deep = FraudJob(job.spark, job.folder, longest, job.scan, live=job.live)
    rows = scoring.state_windows(deep.enriched, longest)
    probs = step_probs(deep.model.transition_counts)
    for level, key in ((LEVEL_CARD, "cc_num"), (LEVEL_PROFILE, "profile")):
        own = probs.filter(F.col("level") == level).select(F.col("entity").alias(key), F.col("probs").alias(f"_{level}"))
        rows = rows.join(own, key, "left")

    def steps(level: str):
        """How unlikely each transition of the longest window is."""
        earlier = F.slice("window", F.lit(1), F.greatest(F.size("window") - 1, F.lit(0)))
        return F.transform(earlier, lambda state, i: F.lit(1.0) - step_prob(F.col(f"_{level}"), state, F.get("window", i + 1)))

    def misses(level: str):
        """The mean over each window length's transitions; 0 where the window is not full."""
        return F.array(*[
            F.when(F.size("window") >= n, F.aggregate(latest(F.col(f"{level}_steps"), n - 1), F.lit(0.0), lambda a, b: a + b) / F.lit(n - 1.0))
            .otherwise(0.0) for n in windows
        ])

    stepped = rows.withColumns({f"{level}_steps": steps(level) for level in (LEVEL_CARD, LEVEL_PROFILE)})
    scored = materialize(evaluation.recent_windows(stepped, job.cfg).select(
        "cc_num", "rn", F.coalesce("is_fraud", F.lit(0)).alias("is_fraud"), "truth", (F.col("unix_time") < split).alias("chooses"),
        misses(LEVEL_CARD).alias("card"), misses(LEVEL_PROFILE).alias("profile"),
    ), "window_misses")
    item = F.struct((F.col("is_fraud") == 1).alias("fraud"), "card", "profile")
    seen = prefix_scan(scored, ["cc_num"], ["rn"], position_bucket(F.col("rn")), [ScanAgg("_recent", item, "tail", size=job.cfg.window)])
    covering = seen.withColumn("_covering", evaluation.covering_rows(F.col("_recent"), job.cfg.window))
    settings = F.array(*[F.struct(F.lit(i).alias("at"), F.lit(n).alias("window"), F.lit(p).alias("card_percent"))
                         for i, n in enumerate(windows) for p in percents])
    weight = F.col("s.card_percent") / 100.0
    levels = F.array(*[F.lit(t - 1e-9) for t in sorted(thresholds)])
    best = F.array_max(F.transform("_covering", lambda r: weight * F.get(r["card"], F.col("s.at")) + (1 - weight) * F.get(r["profile"], F.col("s.at"))))
    counted = covering.select("_covering", "truth", "chooses", F.explode(settings).alias("s")).groupBy(
        "s.window", "s.card_percent", "chooses", "truth", F.size(F.filter(levels, lambda t: best >= t)).alias("reached")
    ).count()
    # From here on the table has one row per setting, label and threshold reached.
    at = F.explode(F.array(*[F.struct(F.lit(i + 1).alias("i"), F.lit(float(t)).alias("threshold")) for i, t in enumerate(sorted(thresholds))]))
    hit = F.col("reached") >= F.col("t.i")
    outcomes = [F.sum(F.when((F.col("chooses") == part) & (hit == found) & (F.col("truth") == truth), F.col("count")).otherwise(0)).alias(f"{name}_{part}")
                for part in (True, False) for name, found, truth in (("tn", False, 0), ("fn", False, 1), ("fp", True, 0), ("tp", True, 1))]
    counts = counted.select("*", at.alias("t")).groupBy("window", "card_percent", "t.threshold").agg(*outcomes)

    def rates(part: bool, prefix: str) -> list:
        tpr, _, fpr, _ = evaluation.rates(*[F.col(f"{name}_{part}") for name in evaluation.OUTCOMES])
        return [tpr.alias(f"{prefix}tpr"), fpr.alias(f"{prefix}fpr")]

    gain = evaluation.rate_gain(*[F.col(f"{name}_True") for name in evaluation.OUTCOMES])
    choices = materialize(counts.select("window", "card_percent", "threshold", *rates(True, ""), *rates(False, "test_"), gain.alias("gain"))
                          .groupBy("window", "card_percent").agg(F.max_by(F.struct("threshold", "tpr", "fpr", "test_tpr", "test_fpr", "gain"),
                                                                          F.struct("gain", "threshold")).alias("_best"))
                          .select("window", "card_percent", "_best.*"), "tuned_settings")
    chosen = choices.agg(F.max(F.struct("gain", "window", "card_percent")).alias("_top"))
    return choices.join(F.broadcast(chosen)).select(
        "window", "card_percent", "threshold", "tpr", "fpr", "test_tpr", "test_fpr",
        (F.struct("window", "card_percent") == F.struct("_top.window", "_top.card_percent")).alias("chosen"),
    )
