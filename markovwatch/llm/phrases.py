"""Phrases that occur together more often than their parts would by chance.

Texts become sequences of word ids in order of frequency. Pairs of neighbouring
ids fall into tiles: full tiles are counted in a dense array that the ids
address directly, thin ones as sorted pairs. Frequent pairs are then ranked as
words of their own and counted with the word after them in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import ordered_positions
from .stages import remove_stage, write_stage

#: Bytes of one language's text that are encoded together; encoding and counting them takes about twenty times as much memory.
BLOCK = 1 << 22
#: Counted pairs that are handed to Spark at once; those of a whole block would fill much memory outside the heap.
ROWS = 1 << 16
#: Ids on each side of a tile.
TILE = 2048
#: Only ids of the first tiles are frequent enough to fill one.
TILES = 64
#: Bits of the filter that finds most infrequent pairs early; the counts that follow are exact at any size.
FILTER_BITS = 1 << 26

_WORD, _BLANK, _END = 0, 1, 2
_KIND = np.zeros(256, "u1")
_KIND[[0x20, 0x09]] = _BLANK
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _END


def encode_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Word codes of all texts in order with -1 between pieces, the words by code, and their counts."""
    lowered = pc.ascii_lower(texts)
    offsets = np.frombuffer(lowered.buffers()[1], "<i4", len(lowered) + 1, lowered.offset * 4)
    data = np.frombuffer(lowered.buffers()[2] or b"", "u1")[offsets[0]:offsets[-1]]
    if not len(data):
        return np.zeros(0, "<i4"), pa.array([], pa.string()), np.zeros(0, "i8")
    kind = _KIND[data]
    inside = kind == _WORD
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][np.diff(offsets) > 0] - offsets[0]  # where each text begins
    begins[first] = inside[first]
    at = np.flatnonzero(begins)
    piece = np.cumsum(kind == _END, dtype="i4")[at] + np.searchsorted(first, at, "right")
    ends = np.append(np.cumsum(inside, dtype="i4")[at] - 1, inside.sum()).astype("<i4")
    words = pa.StringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(data[inside])).dictionary_encode()
    codes = words.indices.to_numpy().astype("<i4")
    counts = np.bincount(codes, minlength=len(words.dictionary)) if len(codes) else np.zeros(0, "i8")
    return np.insert(codes, np.flatnonzero(np.diff(piece)) + 1, -1), words.dictionary, counts


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: dict[str, list] = {}
    size: dict[str, int] = {}
    made = 0

    def block(lang: str) -> pa.RecordBatch:
        nonlocal made
        codes, words, counts = encode_words(pa.concat_arrays(waiting.pop(lang)))
        size.pop(lang)
        made += 1
        return pa.RecordBatch.from_arrays([
            pa.array([f"{TaskContext.get().partitionId()}-{made}"]), pa.array([lang]), pa.array([codes.tobytes()], pa.binary()),
            pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words),
            pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), pa.array(counts, pa.int64()))],
            ["block", "lang", "codes", "words", "counts"])

    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for start in range(0, len(texts), 256):
                some = texts.slice(start, 256)
                waiting.setdefault(lang, []).append(some)
                size[lang] = size.get(lang, 0) + some.nbytes
                if size[lang] >= BLOCK:
                    yield block(lang)
    for lang in list(waiting):
        yield block(lang)


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ids (from 1 on) and how often each occurs."""
    found = []
    row, column = (left - 1) // TILE, (right - 1) // TILE
    tile = np.where((row < TILES) & (column < TILES), row * TILES + column, TILES * TILES)
    dense = np.flatnonzero(np.bincount(tile, minlength=TILES * TILES)[:TILES * TILES] >= TILE * TILE // 16)
    for t in dense:
        row, column = t // TILES * TILE + 1, t % TILES * TILE + 1
        own = tile == t
        counts = np.bincount((left[own] - row) * TILE + right[own] - column, minlength=TILE * TILE)
        at = np.flatnonzero(counts)
        found.append((at // TILE + row, at % TILE + column, counts[at]))
    sparse = ~np.isin(tile, dense) if len(dense) else slice(None)
    pairs = np.sort(left[sparse] << 32 | right[sparse])
    if len(pairs):
        at = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        found.append((pairs[at] >> 32, pairs[at] & 0xFFFFFFFF, np.diff(np.append(at, len(pairs)))))
    return tuple(np.concatenate(column) if found else np.zeros(0, "i8") for column in (zip(*found) if found else ([],) * 3))


def _slot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A pair's bit in the filter."""
    mixed = left.astype("u8") * np.uint64(0x9E3779B97F4A7C15) + right.astype("u8") * np.uint64(0xC2B2AE3D27D4EB4F)
    return ((mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)).astype("i8") % FILTER_BITS


def _pair_filter(pairs: DataFrame) -> np.ndarray:
    """Bits of all frequent pairs; at most ``FILTER_BITS`` of them reach the driver, whatever the corpus."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = _slot(batch["left"].to_numpy(), batch["right"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(slot >> 6), pa.array(np.left_shift(np.uint64(1), (slot & 63).astype("u8")).view("i8"))], ["at", "bits"])

    found = pairs.select("left", "right").mapInArrow(bits, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toPandas()
    filled = np.zeros(FILTER_BITS // 64, "i8")
    filled[found["at"].to_numpy()] = found["bits"].to_numpy()
    return filled.view("u1")


def _counted(batches: Iterator[pa.RecordBatch], count) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, ids in zip(batch["lang"].to_pylist(), batch["ids"]):
            columns = count(np.frombuffer(ids.as_py(), "<i4").astype("i8"))
            for at in range(0, len(columns[-1]), ROWS):
                some = [pa.array(c[at:at + ROWS], pa.int64()) for c in columns]
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(some[-1])), *some], ["lang", *"abcd"[:len(some)]])


def _neighbours(ids: np.ndarray) -> tuple[np.ndarray, ...]:
    both = (ids[:-1] > 0) & (ids[1:] > 0)
    return count_pairs(ids[:-1][both], ids[1:][both])


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)) in whole numbers of up to 38 digits."""
    whole = [c.cast("decimal(15,0)") for c in (a, left, right)]
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (whole[0] * whole[0]), whole[1] * whole[2])


def mine_phrases(documents: DataFrame, least: int = 10, inside: int = 50) -> DataFrame:
    """Phrases of two and three words of each language that occur ``least`` times and more.

    Columns: lang, phrase, a (occurrences), l and r (those of its two parts at
    the cut that scores lowest), n (words of the language) and score = floor(10^6 a a / (l r)).
    A phrase is left out if a longer one that holds it occurs at least ``inside``
    per cent as often. Words are split at blanks and tabs, and no phrase goes
    across a line end or one of .,;:!? Rows without a language count as 'und'; null texts are empty.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    blocks, blocks_path = write_stage(texts.mapInArrow(_blocks, "block string, lang string, codes binary, words array<string>, counts array<long>"), "word_blocks")
    spread = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("code", "w")).select("block", "lang", "code", "w.words", "w.counts")
    totals = spread.groupBy("lang", F.col("words").alias("word")).agg(F.sum("counts").alias("f"))
    sizes, _ = write_stage(totals.groupBy("lang").agg(F.sum("f").alias("n")), "language_sizes")
    ranked = ordered_positions(totals.where(F.col("f") >= least).withColumn("_rare", -F.col("f")), ["lang"], ["_rare", "word"], "id")
    words, _ = write_stage(ranked.select("lang", "word", "f", "id"), "frequent_words")

    known = spread.join(words.select("lang", F.col("word").alias("words"), "id"), ["lang", "words"])
    maps = known.groupBy("block").agg(F.collect_list(F.struct("code", "id")).alias("map"))  # one entry per distinct word of a block

    def recode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, codes, known_words in zip(batch["lang"], batch["codes"], batch["map"]):
                codes, entries = np.frombuffer(codes.as_py(), "<i4"), known_words.values
                ids = np.zeros(int(codes.max(initial=0)) + 2, "<i4")  # the last one stands for code -1
                if entries is not None:
                    ids[entries.field("code").to_numpy()] = entries.field("id").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()]), pa.array([ids[codes].tobytes()], pa.binary())], ["lang", "ids"])

    sequences, sequences_path = write_stage(
        blocks.select("block", "lang", "codes").join(maps, "block").select("lang", "codes", "map").mapInArrow(recode, "lang string, ids binary"), "word_ids")
    remove_stage(documents.sparkSession, blocks_path)

    counted = sequences.mapInArrow(lambda batches: _counted(batches, _neighbours), "lang string, a long, b long, c long")
    pairs, _ = write_stage(counted.groupBy("lang", F.col("a").alias("left"), F.col("b").alias("right")).agg(F.sum("c").alias("f"))
                           .where(F.col("f") >= least), "frequent_pairs")
    likely = documents.sparkSession.sparkContext.broadcast(_pair_filter(pairs))

    def triples(ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Frequent pairs, ranked as words of their own, with the word after them."""
        left, right = ids[:-1], ids[1:]
        slot = _slot(left, right)
        known_pair = (left > 0) & (right > 0) & (likely.value[slot >> 3] >> (slot & 7) & 1).astype(bool)
        at = np.flatnonzero(known_pair[:-1] & known_pair[1:])
        names, own, often = np.unique(left[at] << 32 | right[at], return_inverse=True, return_counts=True)
        order = np.argsort(-often, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(1, len(order) + 1)
        first, third, n = count_pairs(rank[own], ids[at + 2])
        pair = names[order[first - 1]] if len(first) else first
        return pair >> 32, pair & 0xFFFFFFFF, third, n

    threes = sequences.mapInArrow(lambda batches: _counted(batches, triples), "lang string, a long, b long, c long, d long")
    long, _ = write_stage(threes.groupBy("lang", "a", "b", "c").agg(F.sum("d").alias("f")).where(F.col("f") >= least), "frequent_triples")
    remove_stage(documents.sparkSession, sequences_path)

    def word(name: str, order: str) -> DataFrame:
        return words.select("lang", F.col("id").alias(order), F.col("word").alias(f"w_{order}"), F.col("f").alias(f"f_{order}"))

    holding = long.select("lang", F.explode(F.array(F.struct(F.col("a").alias("left"), F.col("b").alias("right")),
                                                    F.struct(F.col("b").alias("left"), F.col("c").alias("right")))).alias("p"), "f")
    longest = holding.groupBy("lang", "p.left", "p.right").agg(F.max("f").alias("_held"))
    twos = (pairs.join(longest, ["lang", "left", "right"], "left").where(F.col("_held").isNull() | (F.col("_held") * 100 < F.col("f") * inside))
            .join(word("left", "left"), ["lang", "left"]).join(word("right", "right"), ["lang", "right"])
            .select("lang", F.concat_ws(" ", "w_left", "w_right").alias("phrase"), F.col("f").alias("a"), F.col("f_left").alias("l"), F.col("f_right").alias("r"))
            .withColumn("score", _score(F.col("a"), F.col("l"), F.col("r"))))
    parts = (long.join(pairs.select("lang", F.col("left").alias("a"), F.col("right").alias("b"), F.col("f").alias("f_ab")), ["lang", "a", "b"])
             .join(pairs.select("lang", F.col("left").alias("b"), F.col("right").alias("c"), F.col("f").alias("f_bc")), ["lang", "b", "c"])
             .join(word("a", "a"), ["lang", "a"]).join(word("b", "b"), ["lang", "b"]).join(word("c", "c"), ["lang", "c"]))
    early, late = _score(F.col("f"), F.col("f_a"), F.col("f_bc")), _score(F.col("f"), F.col("f_ab"), F.col("f_c"))
    cut = F.least(F.struct(early.alias("score"), F.lit(1).alias("k"), F.col("f_a").alias("l"), F.col("f_bc").alias("r")),
                  F.struct(late.alias("score"), F.lit(2).alias("k"), F.col("f_ab").alias("l"), F.col("f_c").alias("r")))
    three = parts.withColumn("cut", cut).select("lang", F.concat_ws(" ", "w_a", "w_b", "w_c").alias("phrase"), F.col("f").alias("a"), "cut.l", "cut.r", "cut.score")
    return twos.unionByName(three).join(sizes, "lang").select("lang", "phrase", "a", "l", "r", "n", "score")
