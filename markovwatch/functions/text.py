"""Text expressions: alert lines, merchant cleaning, map popups and clock layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import ALERT_FIELDS, MERCHANT_MARKER, TX_FIELDS

_TX_POS = {name: i for i, name in enumerate(TX_FIELDS)}
_ALERT_POS = {name: i for i, name in enumerate(ALERT_FIELDS)}


def remove_marker(c: Column) -> Column:
    """Removes every occurrence of the literal 'fraud_' marker; null stays null."""
    return F.replace(c, F.lit(MERCHANT_MARKER), F.lit(""))


def alert_line_from_message(parts: Column, state_code: Column) -> Column:
    """27-field log line of an alerted live message.

    ``parts`` is the message split at '|'; every field keeps its text as
    received (an empty field stays empty), three_letter is the state.
    """
    fields = []
    for name in ALERT_FIELDS:
        if name == "three_letter":
            fields.append(state_code)
        else:
            fields.append(F.coalesce(F.get(parts, _TX_POS[name]), F.lit("")))
    return F.concat_ws("|", *fields)


def alert_log_line(texts: Column) -> Column:
    """Log line of a parsed alert: its 27 texts with the marker removed from
    merchant and profile."""
    fields = []
    for i, name in enumerate(ALERT_FIELDS):
        v = F.coalesce(F.get(texts, i), F.lit(""))
        if name in ("merchant", "profile"):
            v = remove_marker(v)
        fields.append(v)
    return F.concat_ws("|", *fields)


def alert_header() -> str:
    return "|".join(ALERT_FIELDS)


def popup(tx_id: Column, tx_date: Column, tx_time: Column, amount_text: Column,
          fname: Column, lname: Column, merchant: Column) -> Column:
    """Popup label of a map marker; a null part is empty text, nothing is escaped."""
    def t(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit(""))

    return F.concat(
        F.lit("Trans Num: "), t(tx_id),
        F.lit("<br/>Trans Time: "), t(F.date_format(tx_date, "yyyy-MM-dd")), F.lit(" - "), t(tx_time),
        F.lit("<br/>Amount "), t(amount_text),
        F.lit("<br/>Customer: "), t(fname), F.lit(" "), t(lname),
        F.lit("<br/>Merchant: "), t(merchant), F.lit("<br/>"),
    )


def ctime(unix_time: Column) -> Column:
    """Epoch seconds in the classic ctime layout, UTC: 'Tue Jul  1 06:28:48 2025'.

    The time is built as a zone-less timestamp, so the session time zone
    plays no part.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    ts = F.timestamp_add("SECOND", unix_time, epoch)
    day = F.lpad(F.dayofmonth(ts).cast("string"), 2, " ")
    return F.concat(
        F.date_format(ts, "EEE MMM"), F.lit(" "), day, F.lit(" "), F.date_format(ts, "HH:mm:ss yyyy")
    )
