"""Removal of training documents that repeat benchmark passages.

Built from DataFrame functions alone. The benchmark's word windows form a hash
set that every task holds; the documents' own windows are looked up in it as
they are read, and each hit is verified word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .stages import write_stage

#: Windows of the benchmark that are sent to every task at a time; a larger benchmark takes several scans.
SET_SIZE = 200_000
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Everything but digits, letters a to z and characters beyond ASCII separates words.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text, with ASCII capitals lower-cased; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _CAPITALS, _CAPITALS.lower())
    return F.array_remove(F.split(lowered, _BETWEEN), "")


def _hash(words: Column, start: Column | int, size: int) -> Column:
    return F.xxhash64(*[F.get(words, start + i) for i in range(size)])


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Distinct windows of ``window`` words with the items that hold them: ``size``, ``hash``, ``gram``, ``items``.

    An item with fewer words is one window; one without words has none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words"))
    size = F.least(F.size("words"), F.lit(window))
    grams = items.where(F.size("words") > 0).select("item", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda i: F.slice("words", i, size))).alias("gram"))
    return (grams.groupBy("gram").agg(F.collect_set("item").alias("items"))
            .select(F.size("gram").alias("size"), _hash(F.col("gram"), F.lit(0), window).alias("hash"), "gram", "items"))


def _hits(documents: DataFrame, windows: DataFrame, sizes: list[int]) -> DataFrame:
    """Every place where a document has one of the windows: first word, end and the items."""
    words = F.col("words")
    places = (documents.select("doc_id", "text_hash", words_of(F.col("text")).alias("words"))
              .where(F.size("words") >= min(sizes))
              .select("doc_id", "text_hash", "words", F.explode(F.sequence(F.lit(0), F.size("words") - min(sizes))).alias("at")))
    if len(sizes) == 1:
        looked_up = places.withColumns({"size": F.lit(sizes[0]), "hash": _hash(words, F.col("at"), sizes[0])})
    else:
        each = F.array(*[F.struct(F.lit(n).alias("size"), _hash(words, F.col("at"), n).alias("hash")) for n in sizes])
        looked_up = places.select("*", F.inline(each)).where(F.col("at") + F.col("size") <= F.size("words"))
    same = (F.slice(looked_up["words"], looked_up["at"] + 1, looked_up["size"]) == windows["gram"])
    found = looked_up.join(F.broadcast(windows), (looked_up["hash"] == windows["hash"]) & same)
    return found.select("doc_id", "text_hash", F.struct("at", (F.col("at") + looked_up["size"]).alias("end")).alias("span"), "items")


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = 13, share: int = 20) -> DataFrame:
    """How much of every document lies in benchmark windows; one row per document.

    ``doc_id``, ``text_hash``, ``n_words``, ``spans`` (first word and end of
    each hit, in order), ``n_hit`` (words inside any of them), ``items`` (ids
    as strings, in order) and ``contaminated``: at least one word in ``share``
    is hit. Null and empty texts have no words and are clean, and so is all
    with an empty benchmark. Rows that repeat get equal results.
    """
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    grams, _ = write_stage(benchmark_windows(benchmark, window), "windows")
    sizes = [r["size"] for r in grams.select("size").distinct().collect()]  # at most `window` values
    blocks = max(1, -(-grams.count() // SET_SIZE))
    hits = [_hits(documents, grams.where(F.pmod("hash", F.lit(blocks)) == b), sorted(sizes) or [window]) for b in range(blocks)]
    found = (reduce(DataFrame.union, hits).groupBy("doc_id", "text_hash")
             .agg(F.array_sort(F.collect_set("span")).alias("spans"), F.flatten(F.collect_set("items")).alias("items")))
    start = F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate("spans", start, lambda so_far, span: F.struct(
        F.greatest(so_far.reach, span.end).alias("reach"),
        (so_far.n + F.greatest(F.lit(0), span.end - F.greatest(span["at"], so_far.reach))).alias("n")), lambda so_far: so_far.n)
    found = found.select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), "spans",
                         covered.alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("items"))
    counted = documents.select("doc_id", "text_hash", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    joined = counted.join(found, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")), "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return joined.select("doc_id", "text_hash", "n_words", "spans", n_hit.alias("n_hit"),
                         F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                         ((n_hit > 0) & (share * n_hit >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 13, share: int = 20) -> DataFrame:
    """The documents that ``benchmark_overlap`` finds clean, with all their columns and whole texts."""
    found = benchmark_overlap(documents, benchmark, window, share).where("contaminated").select("doc_id", "text_hash").distinct()
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"))
    same = F.col("document.doc_id").eqNullSafe(found["doc_id"]) & (F.xxhash64("document.text") == found["text_hash"])
    return rows.join(found, same, "left_anti").select("document.*")
