"""Recording alerts: the alert log, map markers and marker clusters.

Alerts arrive on their own topic in the sent (35-field) or log (27-field)
layout. Recording them removes the generator's 'fraud_' marker from merchant
and profile, appends each to a pipe-delimited log with a header line, and
turns each into one map marker. Markers accumulate; a later alert never
replaces an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import ALERT_FIELDS, MARKER_CELL_DEGREES
from ..functions.text import alert_header, alert_line_from_message, alert_log_line, popup, remove_marker
from ..operators.ordering import with_positions
from ..sources import alerts as alert_src
from ..sources.lines import split_fields

# Lines per log file, so each stays within one read split and keeps its order.
LOG_LINES_PER_FILE = 200000


def clean_alerts(parsed: DataFrame) -> DataFrame:
    """Merchant and profile without the 'fraud_' marker; everything else unchanged."""
    return parsed.withColumn("merchant", remove_marker(F.col("merchant"))).withColumn(
        "profile", remove_marker(F.col("profile"))
    )


def alert_markers(cleaned: DataFrame) -> DataFrame:
    """One map marker per alert: offset and the nine marker columns."""
    return cleaned.select(
        "offset",
        F.col("trans_num").alias("tx_id"), F.col("first").alias("fname"), F.col("last").alias("lname"),
        "merchant", F.col("amt").alias("tx_amt"), F.col("trans_date").alias("tx_date"),
        F.col("trans_time").alias("tx_time"), "merch_lat", "merch_long",
    )


def marker_popups(cleaned_with_texts: DataFrame) -> DataFrame:
    """Popup label per marker; the amount is shown as written in the message."""
    amount_text = F.nullif(F.get(F.col("texts"), ALERT_FIELDS.index("amt")), F.lit(""))
    return cleaned_with_texts.select(
        "offset",
        popup(F.col("trans_num"), F.col("trans_date"), F.col("trans_time"), amount_text,
              F.col("first"), F.col("last"), F.col("merchant")).alias("popup"),
    )


def cluster_markers(markers: DataFrame, cell_degrees: float = MARKER_CELL_DEGREES) -> DataFrame:
    """Markers grouped into grid cells by merchant location, with count and centroid."""
    located = markers.filter(F.col("merch_lat").isNotNull() & F.col("merch_long").isNotNull())
    return located.groupBy(
        F.floor(F.col("merch_lat") / F.lit(cell_degrees)).alias("cell_lat"),
        F.floor(F.col("merch_long") / F.lit(cell_degrees)).alias("cell_long"),
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("merch_lat").alias("centroid_lat"),
        F.avg("merch_long").alias("centroid_long"),
    )


def format_alerts(scored: DataFrame, live_feed: DataFrame) -> DataFrame:
    """27-field log lines of the alerted live rows, fields as written in the message."""
    alerts = scored.filter("alert").select("partition", "offset", "state_code")
    msgs = live_feed.select("partition", "offset", "value")
    return alerts.join(msgs, ["partition", "offset"]).select(
        "partition", "offset",
        alert_line_from_message(split_fields(F.col("value")), F.col("state_code")).alias("line"),
    )


def log_lines(alert_feed: DataFrame) -> DataFrame:
    """Log lines of every alert message that parses, with its offset."""
    parsed = alert_src.parse_alerts(alert_feed, keep_texts=True)
    return parsed.select("offset", alert_log_line(F.col("texts")).alias("line"))


def write_log(lines_with_offset: DataFrame, path: str) -> None:
    """Writes the header and the lines, in offset order, as ordered text files.

    The header sorts first; files are range-partitioned on offset and capped
    in length, so reading them in name order gives the log in order.
    """
    spark = lines_with_offset.sparkSession
    header = spark.createDataFrame([(-1, alert_header())], "offset long, line string")
    body = header.unionByName(lines_with_offset.select(F.col("offset").cast("long"), "line"))
    body.repartitionByRange("offset").sortWithinPartitions("offset").select("line").write.mode(
        "overwrite"
    ).option("maxRecordsPerFile", LOG_LINES_PER_FILE).text(path)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The log read back as (line_no, line), in file-name then in-file order.

    Only the file names are ranked in one place; lines are numbered by a
    running count that starts anew in each file, so no task holds more than one file.
    """
    raw = spark.read.text(path).select(
        F.input_file_name().alias("_file"), F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    files = raw.select("_file").distinct().withColumn("_frank", F.row_number().over(Window.orderBy("_file")))
    ranked = raw.join(files, "_file")
    return with_positions(ranked, [], ["_frank", "_row"], F.col("_frank"), "line_no").select("line_no", "line")


def write_alert_log(alert_feed: DataFrame, path: str) -> DataFrame:
    """Writes the cleaned alert log under ``path`` and returns it read back."""
    write_log(log_lines(alert_feed), path)
    return read_log(alert_feed.sparkSession, path)


def record_alerts(alert_feed: DataFrame, log_path: str, marker_path: str) -> tuple[DataFrame, int]:
    """Parses, cleans, logs and maps every alert message.

    Returns the cleaned alerts (offset plus the 27 log columns) and the number
    of messages that did not parse. The markers are stored under ``marker_path``.
    """
    parsed = alert_src.parse_alerts(alert_feed, keep_texts=True)
    cleaned = clean_alerts(parsed)
    write_log(parsed.select("offset", alert_log_line(F.col("texts")).alias("line")), log_path)
    alert_markers(cleaned).write.mode("overwrite").parquet(marker_path)
    skipped = alert_src.rejected_alerts(alert_feed).count()
    return cleaned.select("offset", *ALERT_FIELDS), skipped
