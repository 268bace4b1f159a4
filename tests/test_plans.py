"""Plan checks: batch jobs run without Python and never window whole tables or hot keys unsplit."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from markovwatch.plans import catalog

JOBS = ["train_model", "score_transactions", "evaluate_detection", "threshold_sweep", "velocity_bounds",
        "profile_sequences", "scan_transactions", "parse_alerts", "running_metrics", "time_since_previous"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans_of(spark, sf0001, monkeypatch):
    """Runs a job and gives the plans of all that it stores and returns."""
    plans = []
    write = DataFrameWriter.parquet

    def recorded(self, *args, **kwargs):
        plans.append(_plan(self._df))
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", recorded)
    return lambda job: [_plan(getattr(catalog, job)(spark, sf0001)), *plans]


@pytest.mark.parametrize("job", JOBS)
def test_no_python_and_no_window_over_a_whole_table_or_hot_key(plans_of, job):
    text = "\n".join(plans_of(job))
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text
    # A window node prints "Window [functions AS name#1], [partition keys], [order]" and leaves out an empty list.
    for rest in re.findall(r"Window \[.* AS \w+#\d+L?\], \[(.*)\]", text):
        keys, order = rest.split("], [") if "], [" in rest else ("", rest) if " ASC" in rest else (rest, "")
        names = [k.split("#")[0].strip() for k in keys.split(",")]
        # Row-level windows carry a slice next to the card or segment. A window over the key
        # alone, or the whole table, may only scan the slices' summaries or a card's distinct gaps.
        if order and names in ([""], ["cc_num"], ["profile"], ["level", "entity"]):
            assert re.match("_scan_bucket|gap", order), f"row window over the key alone: {keys} {order}"


def test_filters_and_columns_reach_the_scan(plans_of):
    plan = "\n".join(plans_of("time_since_previous"))
    assert "PushedFilters: [IsNotNull(is_fraud), EqualTo(is_fraud,0), IsNotNull(category)" in plan
    for scan in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        assert "merchant" not in scan and "street" not in scan
