"""Token totals for every context limit from one histogram of document lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tokens import token_count

#: Lengths per block: suffix sums run inside blocks and over the blocks' totals, so no task reads the whole histogram.
BLOCK = 1024


def length_histogram(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Documents per encoded length: ``n_tokens``, ``n_docs``.

    A null or empty text has length 0, and repeated rows count each time. An
    empty table gives an empty histogram.
    """
    return (documents.select(token_count(F.col("text"), tokenizer_file).alias("n_tokens"))
            .groupBy("n_tokens").agg(F.count("*").alias("n_docs")))


def context_totals(histogram: DataFrame) -> DataFrame:
    """Adds suffix sums to a length histogram; one row per length L that occurs.

    ``docs_at_least`` and ``tokens_at_least`` cover documents of L tokens or
    more. ``tokens_within`` is the total left when every document is cut to L
    tokens, ``docs_cut`` the number of documents that lose tokens, and
    ``quantile`` the share of documents of at most L tokens.
    """
    rows = histogram.select("n_tokens", "n_docs", (F.col("n_tokens") * F.col("n_docs")).alias("tokens"),
                            F.floor(F.col("n_tokens") / BLOCK).alias("block"))
    blocks = rows.groupBy("block").agg(F.sum("n_docs").alias("d"), F.sum("tokens").alias("t"))
    later = Window.orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    after = blocks.select("block", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("docs_after"),
                          F.coalesce(F.sum("t").over(later), F.lit(0)).alias("tokens_after"),
                          F.sum("d").over(every).alias("all_docs"), F.sum("t").over(every).alias("all_tokens"))
    within = Window.partitionBy("block").orderBy(F.col("n_tokens").desc())
    sums = rows.join(after, "block").select(
        "n_tokens", "n_docs", "all_docs", "all_tokens",
        (F.sum("n_docs").over(within) + F.col("docs_after")).alias("docs_at_least"),
        (F.sum("tokens").over(within) + F.col("tokens_after")).alias("tokens_at_least"))
    longer = F.col("docs_at_least") - F.col("n_docs")
    return sums.select(
        "n_tokens", "n_docs", "docs_at_least", "tokens_at_least",
        (F.col("all_tokens") - F.col("tokens_at_least") + F.col("n_tokens") * F.col("docs_at_least")).alias("tokens_within"),
        longer.alias("docs_cut"), ((F.col("all_docs") - longer) / F.col("all_docs")).alias("quantile"))


def tokens_within(histogram: DataFrame, limit: int) -> DataFrame:
    """Documents, their tokens, and the tokens left when each is cut to ``limit``, for any limit; one row."""
    kept = F.least(F.col("n_tokens"), F.lit(limit))
    return histogram.agg(
        F.sum("n_docs").alias("n_docs"), F.sum(F.col("n_tokens") * F.col("n_docs")).alias("tokens"),
        F.sum(kept * F.col("n_docs")).alias("tokens_within")).na.fill(0)


def length_quantile(totals: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least ``share`` of all documents do not exceed; null for no documents."""
    return totals.where(F.col("quantile") >= share).agg(F.min("n_tokens").alias("n_tokens"))
