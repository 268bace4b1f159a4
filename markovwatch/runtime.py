"""Session-level helpers: where intermediate tables go and how lineage is cut.

Intermediate tables that several later steps read are written once as Parquet
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``) and read
back, so a lost executor re-reads files instead of replaying the whole plan.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; without that setting the
    session's SQL warehouse folder is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/markovwatch-scratch"
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark).rstrip('/')}/markovwatch-{uuid.uuid4().hex}/{name}"


def output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's stored output.

    Uses ``spark.markovwatch.output.dir`` when set, else the shared checkpoint
    folder; every call gets its own sub-folder, so runs never overwrite each
    other.
    """
    root = spark.conf.get("spark.markovwatch.output.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/markovwatch-out-{uuid.uuid4().hex}/{name}"


def stored_path(spark: SparkSession, name: str) -> str:
    """The lasting place of something that every run replaces, such as the model."""
    root = spark.conf.get("spark.markovwatch.output.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/markovwatch-stored/{name}"


def store_version(
    spark: SparkSession, path: str, tables: dict[str, DataFrame], source: str = "", by: str | None = None
) -> str:
    """Writes tables as a new version under ``path`` and makes it the current one; returns the version's folder.

    The last step adds one row to the list of versions, which either happens
    or does not, so readers never see a mix of two versions. Every run adds its
    row in a folder of its own, so runs at the same time do not disturb each other.
    ``source`` says what the version was made from; ``by`` is a column to split the files by.
    """
    version = f"{path.rstrip('/')}/version-{uuid.uuid4().hex}"
    for name, df in tables.items():
        df.write.parquet(f"{version}/{name}", partitionBy=by)
    row = spark.createDataFrame([(time.time_ns(), version, source)], "stored_at bigint, folder string, source string").coalesce(1)
    row.write.parquet(f"{path.rstrip('/')}/versions/run={uuid.uuid4().hex}")
    return version


def latest_version(spark: SparkSession, path: str) -> Row | None:
    """``folder`` and ``source`` of the version stored last under ``path``; None if there is none yet."""
    try:
        versions = spark.read.parquet(f"{path.rstrip('/')}/versions")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return versions.agg(F.max_by(F.struct("folder", "source"), "stored_at")).first()[0]


def current_version(spark: SparkSession, path: str) -> str:
    """Folder of the version stored last under ``path``."""
    return latest_version(spark, path).folder


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once under the checkpoint folder and returns the table read back.

    Later steps start from the stored files: their plans stay small, and a
    lost executor re-reads files instead of replaying the steps before.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def keep(df: DataFrame) -> DataFrame:
    """Caches a table that several later steps read within one job.

    Later plans then start from the cached rows instead of repeating the
    whole plan; lost blocks are recomputed from lineage.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)
