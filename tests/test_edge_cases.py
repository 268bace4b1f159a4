"""Edge cases of letters, bands, parsing and alerts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import live_frame, tx_frame, tx_line, tx_row
from markovwatch.functions.letters import card_present_letter, hour_letter
from markovwatch.functions.text import ctime, remove_marker
from markovwatch.operators import features
from markovwatch.plans import prepare
from markovwatch.plans.batch import FraudJob
from markovwatch.sources import alerts as alert_src
from markovwatch.sources import lines

CARD = "4000000000000002"


def test_hour_boundaries(spark):
    df = spark.createDataFrame([("04:59:59",), ("05:00:00",), ("21:59:59",), ("22:00:00",), (None,), ("x1:00:00",)], "t string")
    got = [r[0] for r in df.select(hour_letter(F.col("t"))).collect()]
    assert got == ["A", "N", "N", "A", "N", "N"]


def test_card_present_letter(spark):
    df = spark.createDataFrame([("grocery_net",), ("planetarium_pos",), (None,), ("GROCERY_NET",)], "c string")
    assert [r[0] for r in df.select(card_present_letter(F.col("c"))).collect()] == ["N", "P", "P", "P"]


def _train(spark, amounts, category="shopping_pos"):
    base = dt.datetime(2024, 1, 1, 12)
    rows = [tx_row(CARD, f"t{i:03d}", base + dt.timedelta(days=i), a, category) for i, a in enumerate(amounts)]
    return tx_frame(spark, rows)


def test_amount_band_edges(spark):
    b = features.amount_bounds(features.training_rows(_train(spark, [90.0, 110.0]))).first()
    assert (b.low, b.high) == (pytest.approx(80.0), pytest.approx(120.0))


def test_equal_amounts_give_exact_zero_width_band(spark):
    b = features.amount_bounds(features.training_rows(_train(spark, [0.1, 0.1, 0.1]))).first()
    assert b.mean == 0.1 and b.low == 0.1 and b.high == 0.1


def test_live_letters_for_band_edges_and_new_category(spark):
    train = _train(spark, [90.0, 110.0])
    base = dt.datetime(2024, 1, 7, 12)
    live_rows = [
        tx_row(CARD, f"l{i}", base + dt.timedelta(hours=i), a, c)
        for i, (a, c) in enumerate([(79.0, "shopping_pos"), (80.0, "shopping_pos"), (120.0, "shopping_pos"),
                                    (121.0, "shopping_pos"), (5000.0, "travel_net")])
    ]
    job = FraudJob(spark, None, tables={"card_tx": train, "live_feed": live_frame(spark, live_rows)})
    got = [r.state_code[0] for r in sorted(job.scored.collect(), key=lambda r: r.rn)]
    assert got == ["L", "N", "N", "H", "N"]


def test_same_second_rows_and_unknown_card(spark):
    base = dt.datetime(2024, 1, 1, 12)
    rows = [tx_row(CARD, "a2", base, 10.0), tx_row(CARD, "a1", base, 10.0), tx_row(CARD, "a3", base + dt.timedelta(days=1), 10.0)]
    ordered = features.ordered_training_rows(features.training_rows(tx_frame(spark, rows)))
    got = [(r.trans_num, r.gap) for r in sorted(ordered.collect(), key=lambda r: r.seq)]
    assert got == [("a1", None), ("a2", 0), ("a3", 86400)]

    live = [tx_row("9999000000000000", "u1", dt.datetime(2024, 2, 1, 3), 50.0)]
    job = FraudJob(spark, None, tables={"card_tx": tx_frame(spark, rows), "live_feed": live_frame(spark, live)})
    r = job.scored.first()
    assert r.state_code == "NAN" and r.card_miss == 0.0 and r.window_complete is False


def test_short_history_scores_zero_then_full_window(spark):
    base = dt.datetime(2024, 1, 1, 12)
    train = tx_frame(spark, [tx_row(CARD, f"t{i}", base + dt.timedelta(days=i), 10.0) for i in range(3)])
    live = [tx_row(CARD, f"l{i}", base + dt.timedelta(days=5 + i), 10.0) for i in range(3)]
    job = FraudJob(spark, None, tables={"card_tx": train, "live_feed": live_frame(spark, live)})
    rows = sorted(job.scored.collect(), key=lambda r: r.rn)
    assert [r.window_complete for r in rows] == [False, True, True]
    assert rows[0].score == 0.0 and rows[1].score > 0.0


def test_line_validation_and_rejects(spark):
    good = tx_line(tx_row(CARD, "g1", dt.datetime(2024, 1, 1, 12), 12.5))
    fields = good.split("|")
    bad_amount = "|".join(fields[:21] + ["12,50"] + fields[22:])
    bad_date = "|".join(fields[:17] + ["01/05/2024"] + fields[18:])
    no_label = "|".join(fields[:22] + fields[23:])
    header = "ssn|cc_num|first|last"
    df = spark.createDataFrame(
        [("f", i + 1, line) for i, line in enumerate([good, bad_amount, bad_date, no_label, "", header, good[:40]])],
        "file_name string, line_no long, line string",
    )
    valid = lines.scan_transactions(df).collect()
    rejects = {r.line_no: r.reason for r in lines.quarantine_bad_lines(df).collect()}
    assert [r.line_no for r in valid] == [1] and valid[0].amt == 12.5
    assert set(rejects) == {2, 3, 4, 5, 7}
    assert rejects[2] == "bad amt" and rejects[3] == "bad trans_date" and rejects[4] == "wrong field count"
    assert [r.line_no for r in lines.drop_header_lines(df).collect()] == [1, 2, 3, 4, 5, 7]


def test_alert_layouts_and_marker_cleaning(spark):
    log27 = "t1|12.5|Ann|Lee|fraud_Kub and Howard|1704110400|shopping_pos|HAH|4000|42.1|-72.5|000-00-0001|F|1 St|Town|MA|01001|42.0|-72.6|17000|Engineer|1985-03-02|0001|2024-01-01|12:00:00|1|fraud_adults.json"
    f = log27.split("|")
    sent35 = "|".join(f[:26] + ["Lee", "fraud_Kub and Howard", "1704110400", "shopping_pos", "HAH", "4000", "42.1", "-72.5", "adults_x.json"])
    df = spark.createDataFrame([(1, log27), (2, sent35), (3, "a|b"), (4, "")], "offset long, value string")
    parsed = {r.offset: r for r in alert_src.parse_alerts(df).collect()}
    assert set(parsed) == {1, 2}
    assert parsed[2].profile == "adults_x.json" and parsed[1].profile == "fraud_adults.json"
    cleaned = df.sparkSession.createDataFrame([("fraud_Kub and Howard",), ("Howard",), (None,)], "m string")
    assert [r[0] for r in cleaned.select(remove_marker(F.col("m"))).collect()] == ["Kub and Howard", "Howard", None]


def test_ctime_layout(spark):
    df = spark.createDataFrame([(1751351328,), (1752537599,)], "u long")
    assert [r[0] for r in df.select(ctime(F.col("u"))).collect()] == ["Tue Jul  1 06:28:48 2025", "Mon Jul 14 23:59:59 2025"]


def test_chunk_laws_with_small_limit(spark):
    base = dt.datetime(2024, 1, 1, 12)
    rows = [tx_row(CARD, f"c{i:03d}", base + dt.timedelta(minutes=7 * i), 10.0 + i) for i in range(60)]
    df = spark.createDataFrame([(tx_line(r),) for r in rows], "line string")
    valid = lines.parse_valid(df, "line", ["line"])
    limit = 1500
    out = sorted(prepare.chunk_lines(valid, limit).collect(), key=lambda r: r.seq)
    ids = [r.chunk_id for r in out]
    assert ids[0] == 0 and all(b - a in (0, 1) for a, b in zip(ids, ids[1:]))
    sizes = {}
    for r in out:
        sizes[r.chunk_id] = sizes.get(r.chunk_id, 0) + r.bytes
    assert max(sizes.values()) <= limit and len(sizes) > 1


def test_messages_are_parsed_or_rejected_exactly_once(spark, sf001):
    from markovwatch.plans import catalog

    parsed = {(r.partition, r.offset) for r in catalog.parse_transactions(spark, sf001).collect()}
    rejected = {(r.partition, r.offset) for r in catalog.rejected_messages(spark, sf001).collect()}
    everything = {(r.partition, r.offset) for r in spark.read.parquet(f"{sf001}/live_feed.parquet").collect()}
    assert parsed.isdisjoint(rejected) and parsed | rejected == everything and rejected
