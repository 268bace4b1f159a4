"""Parsing and validation of pipe-delimited transaction lines.

Segment files and live messages carry the same 26-field line, unquoted and
separated by '|'. A line is a header when it starts with ``ssn|``. Any other
line is valid when it has exactly 26 fields and each field parses as its type;
everything else goes to a reject table with the first rule it broke. All of
this is plain column expressions, so it stays inside whole-stage codegen; the
valid path is one anchored regex per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import HEADER_PREFIX, TX_FIELDS

_INT_RE = r"^[+-]?[0-9]+$"
_DEC_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

DATE_FIELDS = ("dob", "trans_date")
DOUBLE_FIELDS = ("lat", "long", "amt", "merch_lat", "merch_long")
LONG_FIELDS = ("city_pop", "unix_time")
INT_FIELDS = ("is_fraud",)
TYPES = {
    **{f: "string" for f in TX_FIELDS},
    **{f: "date" for f in DATE_FIELDS},
    **{f: "double" for f in DOUBLE_FIELDS},
    **{f: "bigint" for f in LONG_FIELDS},
    **{f: "int" for f in INT_FIELDS},
}
_POS = {name: i for i, name in enumerate(TX_FIELDS)}


def _field_pattern(name: str) -> str:
    if name in ("cc_num", "trans_num"):
        return r"[^|]+"
    if name == "unix_time":
        return r"[+-]?[0-9]+"
    if name == "is_fraud":
        return r"[01]"
    t = TYPES[name]
    if t == "date":
        return r"([0-9]{4}-[0-9]{2}-[0-9]{2})?"
    if t == "bigint":
        return r"([+-]?[0-9]+)?"
    if t == "double":
        return r"([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))?"
    return r"[^|]*"


# One anchored pattern for the whole line: 26 fields, each shaped like its type.
# A single regex match keeps the per-row check small enough for the JIT; the
# rule-by-rule reason is only worked out for lines that fail it.
VALID_LINE_RE = "^" + r"\|".join(_field_pattern(f) for f in TX_FIELDS) + r"\z"


def is_header(line: Column) -> Column:
    """True for a header line: one that begins with ``ssn|`` (case-sensitive)."""
    return F.coalesce(line.startswith(HEADER_PREFIX), F.lit(False))


def split_fields(line: Column) -> Column:
    """Split at every '|', keeping empty fields (no quoting)."""
    return F.split(line, r"\|", -1)


def _raw(parts: Column, name: str) -> Column:
    return F.get(parts, _POS[name])


def _nonempty(parts: Column, name: str) -> Column:
    return F.nullif(_raw(parts, name), F.lit(""))


def _bad_number(parts: Column, name: str, regex: str, sql_type: str) -> Column:
    v = _nonempty(parts, name)
    return v.isNotNull() & (~v.rlike(regex) | v.try_cast(sql_type).isNull())


def _bad_date(parts: Column, name: str) -> Column:
    v = _nonempty(parts, name)
    return v.isNotNull() & (~v.rlike(_DATE_RE) | v.try_cast("date").isNull())


def reject_reason(parts: Column) -> Column:
    """Name of the first rule a split data line breaks, or null when valid."""
    n = F.size(parts)
    rules: list[tuple[Column, str]] = [
        (n != len(TX_FIELDS), "wrong field count"),
        (_nonempty(parts, "unix_time").isNull(), "empty unix_time"),
        (_nonempty(parts, "trans_num").isNull(), "empty trans_num"),
        (_nonempty(parts, "cc_num").isNull(), "empty cc_num"),
        (_bad_number(parts, "unix_time", _INT_RE, "bigint"), "bad unix_time"),
        (~F.coalesce(_raw(parts, "is_fraud").isin("0", "1"), F.lit(False)), "bad is_fraud"),
    ]
    rules += [(_bad_date(parts, f), f"bad {f}") for f in DATE_FIELDS]
    rules += [(_bad_number(parts, "city_pop", _INT_RE, "bigint"), "bad city_pop")]
    rules += [(_bad_number(parts, f, _DEC_RE, "double"), f"bad {f}") for f in DOUBLE_FIELDS]
    expr = None
    for cond, reason in rules:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def typed_fields(parts: Column) -> list[Column]:
    """The 26 typed columns of a valid split line; empty fields become null."""
    cols = []
    for name in TX_FIELDS:
        v = _nonempty(parts, name)
        t = TYPES[name]
        cols.append((v if t == "string" else v.try_cast(t)).alias(name))
    return cols


def _values_parse(parts: Column) -> Column:
    """Checks the regex cannot make: real calendar dates and integers in range."""
    ok = _raw(parts, "unix_time").try_cast("bigint").isNotNull()
    for f in DATE_FIELDS:
        v = _nonempty(parts, f)
        ok = ok & (v.isNull() | v.try_cast("date").isNotNull())
    v = _nonempty(parts, "city_pop")
    return ok & (v.isNull() | v.try_cast("bigint").isNotNull())


def valid_line(line: Column) -> Column:
    """True for a data line that parses under the 26-field schema."""
    return F.coalesce(line.rlike(VALID_LINE_RE), F.lit(False)) & ~is_header(line)


def is_valid(line: Column) -> Column:
    """True exactly for the lines ``parse_valid`` types."""
    parts = split_fields(line)
    return valid_line(line) & F.coalesce(_values_parse(parts), F.lit(False))


def classify_lines(df: DataFrame, line_col: str, keep: list[str]) -> DataFrame:
    """Adds ``_header`` and ``_reason``: null for valid data lines, else the first
    broken rule. Valid and rejected lines are exact complements."""
    line = F.col(line_col)
    # In a lambda, as the rules written out make a generated method too long for Java to compile.
    reason = F.get(F.transform(F.array("_parts"), reject_reason), F.lit(0))
    return df.select(*keep, F.col(line_col), split_once(line).alias("_parts")).select(
        *keep,
        F.col(line_col),
        is_header(line).alias("_header"),
        (valid_line(line) & F.coalesce(_values_parse(F.col("_parts")), F.lit(False))).alias("_valid"),
        "_parts",
    ).withColumn(
        "_reason",
        F.when(
            ~F.col("_header") & ~F.col("_valid"),
            F.coalesce(reason, F.lit("unparsable line")),
        ),
    )


def split_once(line: Column) -> Column:
    """The split fields as a generated column.

    A plain projection of the split would be inlined into every later filter
    and split again for each field read; exploding a one-element array makes
    Spark split each line exactly once.
    """
    return F.explode(F.array(split_fields(line)))


def parse_valid(df: DataFrame, line_col: str, keep: list[str]) -> DataFrame:
    """Typed rows of the valid data lines of ``df``, with the ``keep`` columns first."""
    shaped = df.filter(valid_line(F.col(line_col))).select(*keep, split_once(F.col(line_col)).alias("_parts"))
    return shaped.filter(_values_parse(F.col("_parts"))).select(*keep, *typed_fields(F.col("_parts")))


def reject_lines(df: DataFrame, line_col: str, keep: list[str]) -> DataFrame:
    """Lines that are neither headers nor valid, with the first broken rule."""
    c = classify_lines(df, line_col, keep)
    return c.filter(~F.col("_header") & F.col("_reason").isNotNull()).select(
        *keep, F.col(line_col), F.col("_reason").alias("reason")
    )


def scan_transactions(tx_lines: DataFrame) -> DataFrame:
    """Valid data lines of raw segment files, typed, with file name and line number."""
    return parse_valid(tx_lines, "line", ["file_name", "line_no"])


def quarantine_bad_lines(tx_lines: DataFrame) -> DataFrame:
    """Segment-file lines that are neither headers nor valid data lines, with a reason."""
    return reject_lines(tx_lines, "line", ["file_name", "line_no"])


def drop_header_lines(tx_lines: DataFrame) -> DataFrame:
    """Every line that is not a header, unchanged; bad and repeated lines stay."""
    return tx_lines.filter(~is_header(F.col("line"))).select("file_name", "line_no", "line")


def parse_transactions(live_feed: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Typed transactions of live messages whose value is a valid data line.

    The message position (partition, offset) is kept; msg_key plays no part.
    """
    keep = ["partition", "offset"] + (["arrival_ts"] if keep_arrival else [])
    return parse_valid(live_feed, "value", keep)


def reject_messages(live_feed: DataFrame) -> DataFrame:
    """Live messages that are header lines or malformed, with a reason."""
    c = classify_lines(live_feed, "value", ["partition", "offset"])
    return c.filter(F.col("_header") | F.col("_reason").isNotNull()).select(
        "partition", "offset", "value",
        F.coalesce(F.col("_reason"), F.lit("header line")).alias("reason"),
    )


def subtract_lines(lines: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Removes every line whose text equals any unwanted line; other repeats survive.

    A left anti-join on the line text: unlike ``subtract`` it keeps duplicates of
    the remaining lines, and unlike ``exceptAll`` it removes every copy.
    """
    return lines.join(unwanted.select(F.col("line")).distinct(), "line", "left_anti").select(
        "file_name", "line_no", "line"
    )


def header_like_lines(tx_lines: DataFrame) -> DataFrame:
    """Distinct lines that contain ``ssn|`` anywhere."""
    return tx_lines.filter(F.col("line").contains(HEADER_PREFIX)).select("line").distinct()


def segment_of(file_name: Column) -> Column:
    """Segment name: the file name after its last '/' without the '.csv' ending."""
    base = F.regexp_extract(file_name, r"([^/]*)$", 1)
    return F.regexp_replace(base, r"\.csv$", "")


def union_segments(tx_lines: DataFrame) -> DataFrame:
    """All valid rows of all segment files as one table, tagged with their segment."""
    return scan_transactions(tx_lines).select(
        "file_name", "line_no", segment_of(F.col("file_name")).alias("segment"),
        "trans_num", "cc_num", "profile", "unix_time", "amt", "is_fraud",
    )
