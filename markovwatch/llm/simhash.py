"""Near-duplicate documents by 64-bit fingerprints of their word shingles.

Two fingerprints within the distance are found by the pigeonring principle: on
the ring of their segments, some start exists from which every chain of
consecutive segments keeps within its proportional part of the distance. The
chains whose part is below one bit are equal, so they serve as join keys; the
longer chains then prune candidates before all bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .stages import write_stage

BITS = 64
#: Seed of the shingles' XXH64 hashes.
SEED = 42


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """A signed 64-bit fingerprint; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()  # both see ASCII letters and white space only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    width = min(shingle_words, len(words))
    places = zip(starts[:len(words) - width + 1].tolist(), (ends[width - 1:] - 1).tolist())
    hashes = np.array([xxh64_intdigest(line[s:e], SEED) for s, e in places], ">u8")
    set_bits = np.zeros(BITS, "i8")
    for i in range(0, len(hashes), 65536):
        set_bits += np.unpackbits(hashes[i:i + 65536].view("u1").reshape(-1, 8), axis=1).sum(0, dtype="i8")
    return int(np.packbits(2 * set_bits > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Fingerprint of a whole text: each bit is the majority among its shingles' hashes.

    Words are separated by ASCII white space and compared without ASCII case.
    A text with fewer words than a shingle is one shingle; one without words,
    or null, has fingerprint 0.
    """

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def close_fingerprints(prints: DataFrame, distance: int, segments: int = 8) -> DataFrame:
    """All pairs ``a < b`` of the distinct values in ``prints.fingerprint`` that differ in 1 to ``distance`` bits.

    ``segments`` must divide 64 and exceed ``distance``; more segments give
    longer keys and more rows.
    """
    size = BITS // segments
    within = {n: n * distance // segments for n in range(1, segments + 1)}
    equal = max(n for n, bits in within.items() if not bits)
    value = F.col("fingerprint")
    turned = F.array(*[value if not s else F.shiftleft(value, s).bitwiseOR(F.shiftrightunsigned(value, BITS - s))
                       for s in range(0, BITS, size)])
    rings = (prints.select("fingerprint").distinct().select("fingerprint", F.posexplode(turned).alias("start", "ring"))
             .withColumn("key", F.shiftrightunsigned("ring", BITS - size * equal)))
    a, b = rings.alias("a"), rings.alias("b")
    differ = F.col("a.ring").bitwiseXOR(F.col("b.ring"))
    near = F.col("a.fingerprint") < F.col("b.fingerprint")
    for n in range(equal + 1, segments + 1):
        if n == segments or within[n + 1] > within[n]:  # a budget is tightest for its longest chain
            near &= F.bit_count(F.shiftrightunsigned(differ, BITS - size * n) if n < segments else differ) <= within[n]
    same = (F.col("a.start") == F.col("b.start")) & (F.col("a.key") == F.col("b.key"))
    return a.join(b, same & near).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).distinct()


def near_duplicate_groups(rows: DataFrame, distance: int) -> DataFrame:
    """Groups rows whose fingerprints are linked, directly or over others, by at most ``distance`` bits.

    Adds ``group`` (a fingerprint that stands for the group) and
    ``component_id`` (its smallest ``doc_id``; null if it has none). Equal
    fingerprints are compared once, however many rows have them.
    """
    roots = connected_components(close_fingerprints(rows, distance))
    classes = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    classes = (classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("group")))
    smallest = classes.groupBy("group").agg(F.min("first").alias("component_id"))
    return rows.join(classes.select("fingerprint", "group").join(smallest, "group"), "fingerprint")


def simhash_groups(documents: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed), ``group`` and ``component_id`` of every document."""
    prints, _ = write_stage(documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")),
                            "fingerprints")
    return near_duplicate_groups(prints, distance)


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """Keeps one document of each group: the smallest ``doc_id``, then any one of its rows.

    All columns stay as they are, also if they are named like this module's
    own. A null id counts as larger than any other.
    """
    columns = documents.columns
    whole = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("document")
    rows, _ = write_stage(documents.select(whole, F.monotonically_increasing_id().alias("row"),
                                           fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "documents")
    keys = rows.select("row", "fingerprint", F.col("document.doc_id").alias("doc_id"))
    order = F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "row")
    kept = near_duplicate_groups(keys, distance).groupBy("group").agg(F.min(order).alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("document.*")
