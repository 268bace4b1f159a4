"""Intermediate tables of the corpus operators, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..runtime import scratch_path


def write_stage(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Writes ``df`` once to the shared folder; returns the table read back and its path.

    Lost executors then cost a re-read of files, not a rerun of the steps before.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def remove_stage(spark: SparkSession, path: str) -> None:
    """Removes a table that ``write_stage`` made in this run and nothing reads any more."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
