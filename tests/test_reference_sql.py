"""Each job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from markovwatch.plans import catalog
from markovwatch.plans import reference_sql as ref

TABLES = ("cardholders", "card_tx", "live_feed", "tx_lines", "alert_feed")
JOBS = sorted(name[: -len("_SQL")].lower() for name in dir(ref) if name.endswith("_SQL"))


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, sf0001, job):
    df = getattr(catalog, job)(spark, sf0001)
    cols, expected = _duck(sf0001, getattr(ref, job.upper() + "_SQL"))
    assert df.columns == cols
    assert _rows(tuple(r) for r in df.collect()) == _rows(expected)


@pytest.mark.parametrize("job", ["score_transactions", "evaluate_detection", "train_model", "velocity_bounds"])
def test_dirty_tables_match_reference_sql(spark, data_dir, job):
    folder = str(data_dir / "odd")
    df = getattr(catalog, job)(spark, folder)
    _, expected = _duck(folder, getattr(ref, job.upper() + "_SQL"))
    assert _rows(tuple(r) for r in df.collect()) == _rows(expected)
