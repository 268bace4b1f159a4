"""How finely a key's rows are sliced never changes a result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from markovwatch.config import ScanConfig
from markovwatch.plans.batch import FraudJob

# Slices so wide that each key has one, and so narrow that few hold more than two rows.
WIDE = ScanConfig(slice_rows=10 ** 9)
NARROW = ScanConfig(slice_rows=2)


@pytest.fixture(scope="module")
def jobs(spark, sf0001):
    return FraudJob(spark, sf0001, scan=WIDE), FraudJob(spark, sf0001, scan=NARROW)


def test_training_and_scoring_agree(jobs):
    wide, narrow = jobs
    assert rows_of(narrow.model.transition_counts) == rows_of(wide.model.transition_counts)
    assert rows_of(narrow.model.velocity_bounds) == rows_of(wide.model.velocity_bounds)
    assert rows_of(narrow.model.last_states) == rows_of(wide.model.last_states)
    assert rows_of(narrow.score_columns()) == rows_of(wide.score_columns())


def test_evaluation_agrees(jobs):
    cols = ["partition", "offset", "rn", "truth", "detected", "carried", "alert_ids"]
    wide, narrow = (job.evaluated.select(*cols) for job in jobs)
    assert rows_of(narrow) == rows_of(wide)
    assert wide.filter(F.col("truth") == 1).count() > 0
