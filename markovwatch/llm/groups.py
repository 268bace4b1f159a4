"""Facts about whole groups of rows for each of their rows, however large a group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_least(rows: DataFrame, key: Column, value: Column, name: str, parts: int = 64) -> DataFrame:
    """Adds ``name``: the least non-null ``value`` among all rows with the same ``key``.

    A group is dealt over ``parts`` by its values, so a hot key never meets in one
    task; only the parts' least values do. Keys must not be null.
    """
    dealt = rows.withColumns({"_key": key, "_value": value}).withColumn("_part", F.pmod(F.xxhash64("_value"), F.lit(parts)))
    least = dealt.groupBy("_key", "_part").agg(F.min("_value").alias("_least"))
    whole = least.select("_key", "_part", F.min("_least").over(Window.partitionBy("_key")).alias(name))
    return dealt.join(whole, ["_key", "_part"]).drop("_key", "_part", "_value")
