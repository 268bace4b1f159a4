"""Parsing of alert messages.

Alerts arrive in two layouts: the 35-field line the scorer sends (the first 26
log fields, eight repeated fields, then profile) and the 27-field log layout.
Both reduce to the 27 log columns. Any other field count is rejected, as is a
message with a non-empty field that does not parse as its type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import ALERT_FIELDS, SENT_ALERT_FIELD_COUNT, SENT_ALERT_PROFILE_POS

_INT_RE = r"^[+-]?[0-9]+$"
_DEC_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

ALERT_TYPES = {
    **{f: "string" for f in ALERT_FIELDS},
    "amt": "double", "lat": "double", "long": "double",
    "merch_lat": "double", "merch_long": "double",
    "unix_time": "bigint", "city_pop": "bigint",
    "is_fraud": "int",
    "dob": "date", "trans_date": "date",
}
LOG_FIELD_COUNT = len(ALERT_FIELDS)


def alert_field_texts(value: Column) -> Column:
    """The 27 log-layout field texts of an alert value, or null for another layout."""
    parts = F.split(value, r"\|", -1)
    n = F.size(parts)
    head = F.slice(parts, 1, LOG_FIELD_COUNT - 1)
    return (
        F.when(n == LOG_FIELD_COUNT, parts)
        .when(
            n == SENT_ALERT_FIELD_COUNT,
            F.concat(head, F.array(F.get(parts, SENT_ALERT_PROFILE_POS))),
        )
    )


def _bad(v: Column, t: str) -> Column:
    if t == "string":
        return F.lit(False)
    if t == "date":
        ok = v.rlike(_DATE_RE) & v.try_cast("date").isNotNull()
    elif t == "double":
        ok = v.rlike(_DEC_RE) & v.try_cast("double").isNotNull()
    else:
        ok = v.rlike(_INT_RE) & v.try_cast(t).isNotNull()
    return v.isNotNull() & ~ok


def parse_alert_texts(df: DataFrame, keep: list[str]) -> DataFrame:
    """Adds ``_texts`` (27 raw field texts) and ``_valid``."""
    # Exploding a one-element array splits each message once, however many
    # later expressions read the fields.
    with_texts = df.select(*keep, F.explode(F.array(alert_field_texts(F.col("value")))).alias("_texts"))
    fields = [F.nullif(F.get(F.col("_texts"), i), F.lit("")) for i in range(LOG_FIELD_COUNT)]
    bad = F.lit(False)
    for name, v in zip(ALERT_FIELDS, fields):
        bad = bad | _bad(v, ALERT_TYPES[name])
    return with_texts.withColumn("_valid", F.col("_texts").isNotNull() & ~bad)


def typed_alert_columns(texts: Column) -> list[Column]:
    cols = []
    for i, name in enumerate(ALERT_FIELDS):
        v = F.nullif(F.get(texts, i), F.lit(""))
        t = ALERT_TYPES[name]
        cols.append((v if t == "string" else v.try_cast(t)).alias(name))
    return cols


def parse_alerts(alert_feed: DataFrame, keep_texts: bool = False) -> DataFrame:
    """One row per alert message in the 35- or 27-field layout: offset and 27 typed columns."""
    parsed = parse_alert_texts(alert_feed, ["offset"]).filter("_valid")
    extra = [F.col("_texts").alias("texts")] if keep_texts else []
    return parsed.select("offset", *typed_alert_columns(F.col("_texts")), *extra)


def rejected_alerts(alert_feed: DataFrame) -> DataFrame:
    """Alert messages that do not parse."""
    return parse_alert_texts(alert_feed, ["offset", "value"]).filter(~F.col("_valid")).select(
        "offset", "value"
    )
