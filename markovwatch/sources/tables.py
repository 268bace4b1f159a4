"""Reading the input tables.

Every table is one Parquet dataset named ``<folder>/<name>.parquet``. Callers
pass the folder, so the same jobs run on any copy of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = ("cardholders", "card_tx", "tx_lines", "live_feed", "alert_feed")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads one input table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def table_state(spark: SparkSession, folder: str, name: str) -> str:
    """Tells two states of an input table apart by its files' paths, sizes and times; reads none of their content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(folder, name))
    found = files.agg(F.count(F.lit(1)), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{name} {found[0]} {found[1]} {found[2]}"
