"""Ordered work over keys without a window partitioned by the key alone.

Per-card and per-segment sequences need positions, previous rows, running
totals and short trailing windows. A window partitioned only by the key would
put all rows of a hot key (one card can make a large share of all traffic, and
there are only a dozen segments) into one task. Each key is cut into ordered
slices instead:

* ``with_slices`` counts the rows of each key and gives it as many slices as it
  needs, so a quiet key has one and a hot key several. Rows that know their
  position can also be cut at fixed positions (``position_bucket``);
* ``prefix_scan`` brings a slice's rows together with one shuffle on (key, slice)
  and runs plain windows inside it, so no task orders more than one slice of a key;
* slices of a key that has several leave one summary row each (its sum, maximum,
  last value or last few rows), and a window over these few rows gives what came
  before each slice. Joining that back on (key, slice) completes every row.

The same plan serves keys of every size. A scan reads its input twice, once for
the summaries, so long chains of scans start from stored tables.

Keys must be non-null; callers drop or replace null keys first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_SCAN, ScanConfig

#: Column that ``with_slices`` adds.
SLICE = "slice"
_BUCKET = "_scan_bucket"
_POSITION = "_scan_position"
# Slice of rows without an order value; they sort first, as nulls do.
_FIRST_BUCKET = -(2 ** 63)


@dataclass(frozen=True)
class ScanAgg:
    """One running aggregate over the rows up to the current one.

    ``op`` is 'sum', 'max', 'last' (last non-null value) or 'tail' (the last
    ``size`` values, oldest first; values must not be null). ``before`` leaves the
    current row out.
    """

    name: str
    value: Column
    op: str
    total: bool = False  # sums only: also attach the sum over the whole key as <name>_total
    before: bool = False
    size: int = 1


def with_slices(rows: DataFrame, keys: Sequence[str], by: Column, scan: ScanConfig = DEFAULT_SCAN) -> DataFrame:
    """Adds ``slice``: equal spans of ``by`` for keys with more than ``scan.slice_rows`` rows, null for all others.

    ``by`` is the first thing that the rows are ordered by, as a whole number.
    There is at most one key to cut per ``slice_rows`` rows of the table, so
    the list of them is small enough to send to every task.
    """
    keyed = rows.withColumns({"_by": by, "_all": F.lit(0)})
    on = [*keys, "_all"]
    busy = keyed.groupBy(*on).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(scan.slice_rows)).alias("_slices"), F.min("_by").alias("_low"), F.max("_by").alias("_high")
    ).filter("_slices > 1")
    place = F.floor(F.col("_slices") * (F.col("_by") - F.col("_low")) / (F.col("_high") - F.col("_low") + 1))
    return keyed.join(F.broadcast(busy), on, "left").select(
        *rows.columns, F.when(F.col("_slices").isNotNull(), F.coalesce(place, F.lit(-1))).alias(SLICE)
    )


def latest(items: Column, n: int | Column) -> Column:
    """The last ``n`` elements of an array, or all if it has fewer."""
    return F.reverse(F.slice(F.reverse(items), 1, n))


def _running(agg: ScanAgg, value: Column, ordered, last_row: int) -> Column:
    """The aggregate over the slice's rows up to ``last_row`` rows from the current one."""
    if agg.op == "tail":
        return F.collect_list(value).over(ordered.rowsBetween(last_row - agg.size + 1, last_row))
    frame = ordered.rowsBetween(Window.unboundedPreceding, last_row)
    if agg.op == "last":
        return F.last(value, ignorenulls=True).over(frame)
    return {"sum": F.sum, "max": F.max}[agg.op](value).over(frame)


def _summary(agg: ScanAgg, value: Column, tail: Column) -> Column:
    """The aggregate over a whole slice."""
    if agg.op == "tail":
        return F.max_by(tail, _POSITION)
    if agg.op == "last":
        return F.max_by(value, F.when(value.isNotNull(), F.col(_POSITION)))
    return {"sum": F.sum, "max": F.max}[agg.op](value)


def _carried(agg: ScanAgg, summary: Column, slices) -> Column:
    """The aggregate over all slices before the current one."""
    if agg.op == "tail":  # every slice has a row, so ``size`` slices hold enough
        return latest(F.flatten(F.collect_list(summary).over(slices.rowsBetween(-agg.size, -1))), agg.size)
    frame = slices.rowsBetween(Window.unboundedPreceding, -1)
    if agg.op == "last":
        return F.last(summary, ignorenulls=True).over(frame)
    return {"sum": F.sum, "max": F.max}[agg.op](summary).over(frame)


def _combined(agg: ScanAgg, carried: Column, running: Column) -> Column:
    """What a row has from its own slice and from those before; only keys with several slices have the latter."""
    if agg.op == "tail":
        return F.when(carried.isNull(), running).otherwise(latest(F.concat(carried, running), agg.size))
    if agg.op == "last":
        return F.coalesce(running, carried)
    if agg.op == "max":
        return F.greatest(carried, running)
    return F.coalesce(carried, F.lit(0)) + F.coalesce(running, F.lit(0))


def prefix_scan(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, aggs: Sequence[ScanAgg]
) -> DataFrame:
    """Adds running aggregates within each key, in ``order``.

    ``bucket`` numbers the slices and must never decrease along ``order`` within
    a key; it is null where a key has a single slice.
    """
    place = [*keys, _BUCKET]
    ordered = Window.partitionBy(*place).orderBy(*order)
    rows = df.withColumns({
        _BUCKET: bucket.cast("bigint"),
        **{f"_scan_v_{a.name}": a.value for a in aggs},
    })
    local = rows.withColumns({
        _POSITION: F.row_number().over(ordered),
        **{f"_scan_r_{a.name}": _running(a, F.col(f"_scan_v_{a.name}"), ordered, -1 if a.before else 0) for a in aggs},
        **{f"_scan_e_{a.name}": _running(a, F.col(f"_scan_v_{a.name}"), ordered, 0) for a in aggs if a.op == "tail"},
        **{f"_scan_t_{a.name}": F.sum(f"_scan_v_{a.name}").over(Window.partitionBy(*place)) for a in aggs if a.total},
    })
    summaries = local.filter(F.col(_BUCKET).isNotNull()).groupBy(*place).agg(*[
        _summary(a, F.col(f"_scan_v_{a.name}"), F.col(f"_scan_e_{a.name}") if a.op == "tail" else None)
        .alias(f"_scan_s_{a.name}") for a in aggs
    ])
    per_key = Window.partitionBy(*keys)
    carried = summaries.select(
        *place,
        *[_carried(a, F.col(f"_scan_s_{a.name}"), per_key.orderBy(_BUCKET)).alias(f"_scan_c_{a.name}") for a in aggs],
        *[F.sum(f"_scan_s_{a.name}").over(per_key).alias(f"_scan_k_{a.name}") for a in aggs if a.total],
    )
    return local.join(carried, place, "left").select(
        *df.columns,
        *[_combined(a, F.col(f"_scan_c_{a.name}"), F.col(f"_scan_r_{a.name}")).alias(a.name) for a in aggs],
        *[F.coalesce(f"_scan_k_{a.name}", f"_scan_t_{a.name}").alias(f"{a.name}_total") for a in aggs if a.total],
    )


def time_bucket(seconds_col: Column, width_seconds: int) -> Column:
    """Slice of event time used to split a key's ordered rows."""
    return F.coalesce(F.floor(seconds_col / F.lit(width_seconds)), F.lit(_FIRST_BUCKET))


def position_bucket(pos_col: Column, rows_per_bucket: int = 65536) -> Column:
    """Block of positions or offsets used to split a key's ordered rows."""
    return F.floor(pos_col / F.lit(rows_per_bucket))


def with_positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    name: str = "seq",
    total_name: str | None = None,
) -> DataFrame:
    """Adds the 1-based position of each row within its key, in ``order``.

    Ties in ``order`` get distinct positions in arbitrary order, which only
    matters for rows that are copies of each other.
    """
    one = F.lit(1).cast("bigint")
    out = prefix_scan(df, keys, order, bucket, [ScanAgg(name, one, "sum", total=total_name is not None)])
    return out.withColumnRenamed(f"{name}_total", total_name) if total_name else out


def null_safe_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Replaces each key by a (is-null, value) pair of non-null columns, so a
    null key forms its own group in scans and equi-joins."""
    out = df
    names: list[str] = []
    for i, k in enumerate(keys):
        out = out.withColumn(f"_kn{i}", F.col(k).isNull()).withColumn(
            f"_kv{i}", F.coalesce(F.col(k).cast("string"), F.lit(""))
        )
        names += [f"_kn{i}", f"_kv{i}"]
    return out, names


def sliced_scan(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], aggs: Sequence[ScanAgg], by: Column | None = None,
    scan: ScanConfig = DEFAULT_SCAN,
) -> DataFrame:
    """``prefix_scan`` with as many slices as each key needs, along ``by`` or else the first column of ``order``."""
    rows = with_slices(df, keys, F.col(order[0]) if by is None else by, scan)
    return prefix_scan(rows, keys, order, F.col(SLICE), aggs).drop(SLICE)


def ordered_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "seq") -> DataFrame:
    """Adds the 1-based position of each row within its key; without keys, in the whole table."""
    return sliced_scan(df, keys, order, [ScanAgg(name, F.lit(1).cast("bigint"), "sum")])
