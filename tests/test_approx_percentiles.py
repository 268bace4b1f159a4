"""Approximate velocity bands stay within the stated rank error of the exact ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from markovwatch.plans import catalog


def test_ranks_within_tolerance(spark, sf001):
    approx = {r.cc_num: r for r in catalog.velocity_bounds_approx(spark, sf001).collect()}
    exact = {r.cc_num: r for r in catalog.velocity_bounds(spark, sf001).collect()}
    gaps = catalog._gaps(spark, sf001)
    per_card: dict[str, list[int]] = {}
    for r in gaps.filter(F.col("gap").isNotNull()).select("cc_num", "gap").collect():
        per_card.setdefault(r.cc_num, []).append(r.gap)
    assert set(per_card) == set(approx) == set(exact)
    for card, values in per_card.items():
        values.sort()
        n = len(values)
        for k, got in ((-(-n // 10), approx[card].low), (-(-9 * n // 10), approx[card].high)):
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - k) for p in positions) <= 0.001 * n + 1
        assert abs(approx[card].mean_gap - exact[card].mean_gap) <= 1e-9 * abs(exact[card].mean_gap) + 1e-9
