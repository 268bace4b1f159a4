"""Token ids of a corpus in compressed, searchable shards.

Each shard is one file that holds a wavelet matrix: one bit-plane per bit of
the largest id, with running bit counts. The same compressed bytes give the
token at a position (``access``), the number of occurrences before a position
(``rank``) and the place of the k-th occurrence (``select``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tokens import text_encoder

#: Bits between two stored counts of a bit-plane.
STRIDE = 512

SHARD_SCHEMA = ("part int, shard int, part_start long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
                "zeros array<long>, planes binary, counts binary")


class WaveletMatrix:
    """A sequence of token ids as bit-planes, highest bit first.

    Below each plane the ids stand in a stable order, zeros before ones.
    """

    def __init__(self, length: int, zeros: list[int], planes: bytes, counts: bytes) -> None:
        self.length, self.zeros = length, zeros
        self.planes = np.frombuffer(planes, "u1").reshape(len(zeros), -1)
        self.counts = np.frombuffer(counts, "<u4").reshape(len(zeros), -1)

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        blocks = len(ids) // STRIDE + 1
        zeros, planes, counts = [], [], []
        ids = ids.astype("u2") if ids.max(initial=0) < 1 << 16 else ids
        for level in reversed(range(max(1, int(ids.max(initial=0)).bit_length()))):
            bits = (ids >> level & 1).astype(bool)
            plane = np.zeros(blocks * STRIDE // 8, "u1")
            packed = np.packbits(bits)
            plane[:len(packed)] = packed
            ones = np.bitwise_count(plane).reshape(blocks, -1).sum(1, dtype="u4")
            planes.append(plane)
            counts.append(np.concatenate([[0], np.cumsum(ones)]).astype("<u4"))
            zeros.append(int(len(ids) - bits.sum()))
            ids = np.concatenate([np.compress(~bits, ids), np.compress(bits, ids)])
        return cls(len(ids), zeros, b"".join(p.tobytes() for p in planes), b"".join(c.tobytes() for c in counts))

    def _ones(self, level: int, position: int) -> int:
        """Set bits of a plane before a position."""
        block, rest = divmod(position, STRIDE)
        start = block * STRIDE // 8
        inside = np.unpackbits(self.planes[level, start:start + (rest + 7) // 8], count=rest)
        return int(self.counts[level, block]) + int(inside.sum())

    def _place(self, level: int, bit: int, k: int) -> int:
        """Position of the k-th (from 0) set or clear bit of a plane."""
        before = self.counts[level].astype("i8")
        if not bit:
            before = np.arange(len(before)) * STRIDE - before
        block = int(np.searchsorted(before, k, "right")) - 1
        start = block * STRIDE // 8
        inside = np.unpackbits(self.planes[level, start:start + STRIDE // 8])
        return block * STRIDE + int(np.flatnonzero(inside == bit)[k - before[block]])

    def access(self, position: int) -> int:
        """The token at a position."""
        token = 0
        for level, zeros in enumerate(self.zeros):
            ones = self._ones(level, position)
            bit = self.planes[level, position // 8] >> (7 - position % 8) & 1
            token = token << 1 | int(bit)
            position = zeros + ones if bit else position - ones
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a token before ``end`` lie below the last plane."""
        low, high = 0, end
        for level, zeros in enumerate(self.zeros):
            ones = self._ones(level, low), self._ones(level, high)
            if token >> (len(self.zeros) - 1 - level) & 1:
                low, high = zeros + ones[0], zeros + ones[1]
            else:
                low, high = low - ones[0], high - ones[1]
        return low, high

    def rank(self, token: int, end: int | None = None) -> int:
        """Occurrences of a token before position ``end``, by default in the whole shard."""
        if token < 0 or token >> len(self.zeros):
            return 0
        low, high = self._range(token, self.length if end is None else end)
        return high - low

    def select(self, token: int, k: int) -> int:
        """Position of the k-th (from 0) occurrence of a token; IndexError if there are fewer."""
        if not 0 <= k < self.rank(token):
            raise IndexError(f"token {token} has no occurrence {k}")
        position = self._range(token, self.length)[0] + k
        for level in reversed(range(len(self.zeros))):
            bit = token >> (len(self.zeros) - 1 - level) & 1
            position = self._place(level, bit, position - self.zeros[level] if bit else position)
        return position

    def decode(self) -> np.ndarray:
        """All tokens in order."""
        ids = np.zeros(self.length, "<u4")
        for level in reversed(range(len(self.zeros))):
            bits = np.unpackbits(self.planes[level], count=self.length).astype(bool)
            above = np.empty_like(ids)
            above[~bits] = ids[:self.zeros[level]]
            above[bits] = ids[self.zeros[level]:] | np.uint32(1 << (len(self.zeros) - 1 - level))
            ids = above
        return ids


def write_token_store(documents: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      shard_tokens: int = 1 << 22) -> None:
    """Encodes every whole text and writes the ids to ``path`` in ascending order of ``doc_id``.

    Each document ends with ``end_id``; a null or empty text is that id alone.
    Null ids come first, and rows that share an id stand in the order of their
    texts' hashes. A shard closes with the document that takes it to
    ``shard_tokens``, so it holds at most that many ids and one more document.
    An empty table gives an empty store.
    """
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("tie"), F.monotonically_increasing_id().alias("row"))
    order = ["doc_id", "tie", "row"]  # also cuts the rows of one busy id into several partitions

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(tokenizer_file).encode, np.uint32(end_id).tobytes()
        state = {"shard": 0, "start": 0}
        ids, lengths, texts = [], [], []

        def close() -> pa.RecordBatch:
            tokens = WaveletMatrix.build(np.frombuffer(b"".join(texts), "<u4"))
            row = {"part": TaskContext.get().partitionId(), "shard": state["shard"], "part_start": state["start"],
                   "n_tokens": tokens.length, "doc_ids": list(ids), "doc_lengths": list(lengths), "zeros": tokens.zeros,
                   "planes": tokens.planes.tobytes(), "counts": tokens.counts.tobytes()}
            state["shard"] += 1
            state["start"] += tokens.length
            for kept in (ids, lengths, texts):
                kept.clear()
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int32()), ("shard", pa.int32()), ("part_start", pa.int64()), ("n_tokens", pa.int64()),
                ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())), ("zeros", pa.list_(pa.int64())),
                ("planes", pa.binary()), ("counts", pa.binary())]))

        size = 0
        for batch in batches:
            for doc_id, tokens in zip(batch["doc_id"], encode(t.as_py() for t in batch["text"])):
                texts.append(tokens + end)
                ids.append(doc_id.as_py())
                lengths.append(len(texts[-1]) // 4)
                size += lengths[-1]
                if size >= shard_tokens:
                    yield close()
                    size = 0
        if ids:
            yield close()

    (rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
     .mapInArrow(shards, SHARD_SCHEMA)
     .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path))


def _shards(spark: SparkSession, path: str) -> DataFrame:
    """The stored shards with ``first``, the number of ids before each in the whole store.

    The running total is over the writing job's partitions, so their starts
    are few enough to send to every task.
    """
    stored = spark.read.schema(SHARD_SCHEMA).parquet(path)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return stored.join(F.broadcast(starts), "part").withColumn("first", F.col("base") + F.col("part_start"))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Documents decoded from a store: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    unsigned 32-bit integers with the end id last.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = {name: batch[name][row].as_py() for name in batch.schema.names}
                data = WaveletMatrix(shard["n_tokens"], shard["zeros"], shard["planes"], shard["counts"]).decode()
                lengths = np.array(shard["doc_lengths"], "i8")
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([
                    pa.array(shard["doc_ids"], pa.int64()), pa.array(shard["first"] + ends - lengths), pa.array(lengths),
                    pa.array([data[e - n:e].tobytes() for e, n in zip(ends, lengths)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    needed = ["first", "n_tokens", "doc_ids", "doc_lengths", "zeros", "planes", "counts"]
    return _shards(spark, path).select(*needed).mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every place of a token in the store: ``doc_id`` and ``position`` within the document.

    Reads the bit-planes alone; no shard is decoded.
    """

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = {name: batch[name][row].as_py() for name in batch.schema.names}
                matrix = WaveletMatrix(shard["n_tokens"], shard["zeros"], shard["planes"], shard["counts"])
                found = np.array([matrix.select(token, k) for k in range(matrix.rank(token))], "i8")
                ends = np.cumsum(np.array(shard["doc_lengths"], "i8"))
                document = np.searchsorted(ends, found, "right")
                starts = np.concatenate([[0], ends])[document]
                yield pa.RecordBatch.from_arrays([
                    pa.array([shard["doc_ids"][d] for d in document], pa.int64()), pa.array(found - starts, pa.int64())],
                    ["doc_id", "position"])

    needed = ["n_tokens", "doc_ids", "doc_lengths", "zeros", "planes", "counts"]
    return spark.read.schema(SHARD_SCHEMA).parquet(path).select(*needed).mapInArrow(places, "doc_id long, position long")
