"""Builders of small transaction tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from markovwatch.config import TX_FIELDS

TX_SCHEMA = (
    "ssn string, cc_num string, first string, last string, gender string, street string, city string, "
    "state string, zip string, lat double, long double, city_pop bigint, job string, dob date, "
    "acct_num string, profile string, trans_num string, trans_date date, trans_time string, "
    "unix_time bigint, category string, amt double, is_fraud int, merchant string, merch_lat double, "
    "merch_long double"
)


def tx_row(cc: str, trans_num: str, when: dt.datetime, amt: float | None, category: str | None = "grocery_pos",
           is_fraud: int = 0, profile: str = "adults_2550_female_urban.json", merchant: str = "fraud_Test Shop"):
    """One transaction; customer fields are placeholders made up for the test."""
    when = when.replace(tzinfo=dt.timezone.utc)
    return {
        "ssn": "000-00-0001", "cc_num": cc, "first": "Test", "last": "Person", "gender": "F",
        "street": "1 Example St", "city": "Exampleton", "state": "MA", "zip": "01001",
        "lat": 42.06, "long": -72.62, "city_pop": 17000, "job": "Engineer", "dob": dt.date(1985, 3, 2),
        "acct_num": "000000000001", "profile": profile, "trans_num": trans_num,
        "trans_date": when.date(), "trans_time": when.strftime("%H:%M:%S"),
        "unix_time": int(when.timestamp()), "category": category, "amt": amt, "is_fraud": is_fraud,
        "merchant": merchant, "merch_lat": 42.10, "merch_long": -72.59,
    }


def tx_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[f] for f in TX_FIELDS) for r in rows], TX_SCHEMA)


def tx_line(row: dict) -> str:
    """A row as a pipe-delimited data line, empty fields for nulls."""
    out = []
    for f in TX_FIELDS:
        v = row[f]
        if v is None:
            out.append("")
        elif isinstance(v, float):
            out.append(f"{v:.2f}" if f == "amt" else f"{v}")
        else:
            out.append(str(v))
    return "|".join(out)


def live_frame(spark: SparkSession, rows: list[dict], start_offset: int = 100) -> DataFrame:
    """Rows as live messages in one partition, offsets and arrival times rising."""
    base = dt.datetime(2024, 1, 7, tzinfo=dt.timezone.utc)
    msgs = []
    for i, r in enumerate(rows):
        msgs.append(("card-tx-live", 0, start_offset + 10 * i, base + dt.timedelta(minutes=i), r["cc_num"], tx_line(r)))
    return spark.createDataFrame(
        msgs, "topic string, partition int, offset bigint, arrival_ts timestamp, msg_key string, value string"
    )


def rows_of(df, ndigits: int = 9):
    """Rows as sorted tuples with floats rounded, for order-free comparison."""
    def norm(v):
        if isinstance(v, float):
            return round(v, ndigits)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        return v

    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)
