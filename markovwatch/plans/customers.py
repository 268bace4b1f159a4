"""Keeping tables in step: the customer file against all transactions, and history against what has landed since."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import TX_FIELDS

#: The customer columns of a transaction besides the card number.
CUSTOMER_FIELDS = tuple(name for name in TX_FIELDS[:16] if name != "cc_num")


def check_customer_file(holders: DataFrame, history: DataFrame, live: DataFrame) -> DataFrame:
    """Every card number of the customer file, the history or the live rows, with what does not fit.

    ``conflicts`` counts the card's rows whose customer data differ from the file.
    ``known_cards`` are, for a card missing from the file, the file's cards of the same person.
    """
    def rows(table: DataFrame, train: int, live_row: int) -> DataFrame:
        return table.select("cc_num", *CUSTOMER_FIELDS, F.lit(train).alias("train"), F.lit(live_row).alias("live"))

    versions = rows(history, 1, 0).unionByName(rows(live, 0, 1)).groupBy("cc_num", *CUSTOMER_FIELDS).agg(
        F.sum("train").alias("train"), F.sum("live").alias("live")
    ).select("cc_num", "ssn", "train", "live", F.struct(*CUSTOMER_FIELDS).alias("row"))
    file = holders.dropDuplicates(["cc_num"]).select("cc_num", F.struct(*CUSTOMER_FIELDS).alias("filed"))
    joined = versions.join(file, "cc_num", "full")
    differs = F.col("filed").isNotNull() & F.col("row").isNotNull() & ~F.col("row").eqNullSafe(F.col("filed"))
    cards = joined.groupBy("cc_num").agg(
        (F.count("filed") > 0).alias("in_file"), F.coalesce(F.sum("train"), F.lit(0)).alias("train_rows"),
        F.coalesce(F.sum("live"), F.lit(0)).alias("live_rows"),
        F.coalesce(F.sum(F.when(differs, F.col("train") + F.col("live"))), F.lit(0)).alias("conflicts"),
    )
    people = file.select("filed.ssn", F.col("cc_num").alias("known"))
    missing = joined.filter("filed IS NULL").select("cc_num", "ssn").distinct()
    known = missing.join(people, "ssn").groupBy("cc_num").agg(F.sort_array(F.collect_set("known")).alias("known_cards"))
    return cards.join(known, "cc_num", "left").withColumn(
        "known_cards", F.coalesce("known_cards", F.array().cast("array<string>"))
    )


def extend_history(history: DataFrame, landed: DataFrame, live: DataFrame) -> DataFrame:
    """History, valid lines of landed files and live rows as one table with each transaction once.

    A row of the history wins, then the first line by file and number, then the first message by
    partition and offset. ``copies`` counts a transaction's rows; ``conflict`` tells that
    they differ.
    """
    def rows(table: DataFrame, rank: int, name: str, place: tuple) -> DataFrame:
        text, *numbers = place
        return table.select(
            "trans_num", F.struct(*TX_FIELDS).alias("row"),
            F.struct(F.lit(rank).alias("rank"), F.lit(name).alias("source"), text.alias("text"),
                     *[n.cast("bigint").alias(f"n{i}") for i, n in enumerate(numbers)]).alias("place"),
        )

    none = F.lit(None)
    union = rows(history, 0, "history", (none.cast("string"), none, none)).unionByName(
        rows(landed, 1, "files", (F.col("file_name"), F.col("line_no"), none))
    ).unionByName(rows(live, 2, "live", (none.cast("string"), F.col("partition"), F.col("offset"))))
    merged = union.groupBy("trans_num").agg(
        F.min(F.struct("place", "row")).alias("kept"), F.count(F.lit(1)).alias("copies"),
        F.min("row").alias("least"), F.max("row").alias("most"),
    )
    return merged.select(
        "kept.row.*", "kept.place.source", "copies", (~F.col("least").eqNullSafe(F.col("most"))).alias("conflict")
    )
