"""Packing of tokenised documents into training sequences of even attention cost."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .tokens import text_encoder

PIECE_SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64())])


def sequence_sizes(tokens: int, capacity: int) -> list[int]:
    """Sizes that hold exactly ``tokens``: full sequences, then falling powers of two."""
    full, rest = divmod(tokens, capacity)
    return [capacity] * full + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def balance(lengths: list[int], capacity: int, linear: float, quadratic: float) -> list[tuple[int, int, int, int]]:
    """Assigns documents to sequences: (document, start, length, sequence) for each piece.

    Documents go in descending order, each to the sequence of lowest cost
    that still has room for it. A piece of n tokens costs
    ``linear * n + quadratic * n ** 2``. A document that fits nowhere whole is
    cut: it fills the roomiest sequence and its rest is placed in turn.
    """
    room = np.array(sequence_sizes(sum(lengths), capacity), "i8")
    cost = np.zeros(len(room))
    waiting = [(-n, document, 0) for document, n in enumerate(lengths)]
    heapq.heapify(waiting)
    pieces = []
    while waiting:
        n, document, start = heapq.heappop(waiting)
        n = -n
        fits = room >= n
        sequence = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
        taken = min(n, int(room[sequence]))
        pieces.append((document, start, taken, sequence))
        room[sequence] -= taken
        cost[sequence] += linear * taken + quadratic * taken * taken
        if taken < n:
            heapq.heappush(waiting, (taken - n, document, start + taken))
    return pieces


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048,
                   group_tokens: int = 1 << 20, linear: float = 1.0, quadratic: float = 1 / 1024) -> DataFrame:
    """Packs every whole text into sequences of at most ``capacity`` tokens; one row per piece.

    A document is its ids and ``end_id``; a null or empty text is that id
    alone. What fills whole sequences leaves a document at once. The rest is
    balanced among the documents of a group of about ``group_tokens`` tokens,
    read one after the other by one task, so nothing is shuffled. Sequences
    are full, but for a few per group whose sizes are powers of two. Columns:
    ``doc_id``, ``start`` in the document, ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Repeated rows are packed each; an empty table gives no sequences.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(tokenizer_file).encode, np.uint32(end_id).tobytes()
        next_id = TaskContext.get().partitionId() << 40
        group: list[tuple[int | None, bytes, int]] = []

        def close() -> pa.RecordBatch:
            nonlocal next_id
            rows, filled = [], {}
            tails = []
            for doc_id, ids, total in group:
                whole = total - total % capacity
                for start in range(0, whole, capacity):
                    rows.append((doc_id, start, ids[4 * start:4 * (start + capacity)], total, next_id, 0))
                    next_id += 1
                if whole < total:
                    tails.append((doc_id, ids, total, whole))
            for tail, start, n, sequence in balance([t[2] - t[3] for t in tails], capacity, linear, quadratic):
                doc_id, ids, total, whole = tails[tail]
                offset = filled.get(sequence, 0)
                filled[sequence] = offset + n
                start += whole
                rows.append((doc_id, start, ids[4 * start:4 * (start + n)], total, next_id + sequence, offset))
            next_id += len(filled)
            group.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ARROW.types)], schema=_ARROW)

        size = 0
        for batch in batches:
            for doc_id, tokens in zip(batch["doc_id"], encode(t.as_py() for t in batch["text"])):
                ids = tokens + end
                group.append((doc_id.as_py(), ids, len(ids) // 4))
                size += len(ids) // 4
                if size >= group_tokens:
                    yield close()
                    size = 0
        if group:
            yield close()

    return documents.select("doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)
