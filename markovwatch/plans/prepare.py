"""Preparing history for training and replay.

* Label splits: one time-ordered dataset per (label, segment).
* Chunks: time-ordered lines cut into numbered pieces of at most 200 MiB, for
  replaying a segment into the live topic. A line's chunk is decided by where
  it starts: with L the longest line and W = max_bytes - L + 1, the line that
  starts at byte s goes to chunk s div W. Every chunk then holds at most
  max_bytes, ids never skip, and the cut points come from one running sum
  instead of a sequential packing loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import CHUNK_MAX_BYTES, TX_FIELDS
from ..operators.ordering import ScanAgg, null_safe_keys, ordered_positions, sliced_scan
from ..runtime import materialize
from ..sources import lines

TIME_ORDER = ["unix_time", "trans_num"]


def write_label_splits(tx: DataFrame, path: str) -> DataFrame:
    """Stores every row under (is_fraud, profile), each dataset sorted by time.

    Rows are range-partitioned on (label, segment, time) so a large segment is
    spread over many ordered files, then sorted within each file. Returns the
    stored rows read back with their position in their dataset.
    """
    ordered = tx.repartitionByRange("is_fraud", "profile", *TIME_ORDER).sortWithinPartitions(
        "is_fraud", "profile", *TIME_ORDER
    )
    # Copies of the two partition columns keep the full 26 columns in the files.
    ordered.withColumn("label", F.col("is_fraud")).withColumn("segment", F.col("profile")).write.mode(
        "overwrite"
    ).partitionBy("label", "segment").parquet(path)
    back = tx.sparkSession.read.parquet(path).select(*TX_FIELDS)
    keyed, kcols = null_safe_keys(back, ["is_fraud", "profile"])
    return ordered_positions(keyed, kcols, TIME_ORDER).select("is_fraud", "profile", "seq", "trans_num")


def segment_name(profile: F.Column) -> F.Column:
    """Segment of a profile: the profile without its '.json' ending."""
    return F.regexp_replace(profile, r"\.json$", "")


def split_segments_by_label(tx_lines: DataFrame, path: str) -> DataFrame:
    """Writes one headerless, time-ordered text dataset per label and segment.

    Returns one row per dataset: name ('l_' or 'f_' + segment + '.csv'),
    n_rows, first_unix_time, last_unix_time.
    """
    valid = lines.parse_valid(tx_lines, "line", ["line"])
    named = valid.withColumn(
        "name",
        F.concat(F.when(F.col("is_fraud") == 1, F.lit("f_")).otherwise(F.lit("l_")),
                 segment_name(F.coalesce("profile", F.lit(""))), F.lit(".csv")),
    )
    ordered = named.repartitionByRange("name", *TIME_ORDER).sortWithinPartitions("name", *TIME_ORDER)
    ordered.select("name", "line").write.mode("overwrite").partitionBy("name").text(path)
    return named.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("unix_time").alias("first_unix_time"),
        F.max("unix_time").alias("last_unix_time"),
    )


def chunk_lines(valid: DataFrame, max_bytes: int = CHUNK_MAX_BYTES) -> DataFrame:
    """Numbers time-ordered lines and assigns chunk ids (needs line, unix_time, trans_num).

    Adds seq, bytes and chunk_id.
    """
    sized = materialize(valid.withColumn("bytes", (F.octet_length("line") + F.lit(1)).cast("bigint")), "sized_lines")
    longest = sized.agg(F.max("bytes")).first()[0] or 1
    width = max_bytes - longest + 1
    if width < longest:
        raise ValueError(f"a line of {longest} bytes cannot fit chunks of {max_bytes} bytes")
    scanned = sliced_scan(
        sized, [], TIME_ORDER,
        [ScanAgg("seq", F.lit(1).cast("bigint"), "sum"), ScanAgg("end", F.col("bytes"), "sum")],
    )
    return scanned.withColumn(
        "chunk_id", F.floor((F.col("end") - F.col("bytes")) / F.lit(width)).cast("int")
    ).drop("end")


def chunk_by_bytes(tx_lines: DataFrame, max_bytes: int = CHUNK_MAX_BYTES) -> DataFrame:
    """All valid lines, time-ordered, with their chunk: seq, trans_num, unix_time, bytes, chunk_id."""
    valid = lines.parse_valid(tx_lines, "line", ["line"])
    return chunk_lines(valid, max_bytes).select("seq", "trans_num", "unix_time", "bytes", "chunk_id")


def prepare_stream_chunks(
    tx_lines: DataFrame, segment: str, path: str, max_bytes: int = CHUNK_MAX_BYTES
) -> DataFrame:
    """Cuts one segment's valid lines into time-ordered headerless text chunks under ``path``.

    Each chunk is written to its own folder ``chunk_id=N``, lines in order.
    Returns seq, trans_num, unix_time, chunk_id per line.
    """
    seg = tx_lines.filter(F.col("file_name").endswith(f"/{segment}.csv"))
    chunks = chunk_lines(lines.parse_valid(seg, "line", ["line"]), max_bytes)
    chunks.repartitionByRange("chunk_id", "seq").sortWithinPartitions("chunk_id", "seq").select(
        "chunk_id", "line"
    ).write.mode("overwrite").partitionBy("chunk_id").text(path)
    return chunks.select("seq", "trans_num", "unix_time", "chunk_id")
