"""Cheapest repair of conversations whose turns are missing, repeated, cut short or in the wrong role.

Repairing is a shortest path through the roles that may follow each other. Long
conversations are cut into chunks that search backwards at the same time,
each from guessed costs at its end. Chunks whose guess was wrong run again from
the costs that the next chunk found, until these differ from the last ones by a
constant only, which leaves every choice the same. A walk forwards along
the costs then takes the cheapest edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .groups import with_least
from .stages import remove_stage, write_stage

KEEP, REROLE, DELETE, INSERT = "KRDI"
_COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
_NAMES = {"u": "user", "a": "assistant"}
#: What has been said so far: nothing, the system's turn, a user's turn, an assistant's turn.
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The role that may come next besides a first system turn, and where it leads.
_NEXT = {_EMPTY: ("u", _USER), _SYSTEM: ("u", _USER), _USER: ("a", _ASSISTANT), _ASSISTANT: ("u", _USER)}
#: Cost to end from each state: a system turn alone lacks two turns, a user's turn one.
END = (0, 4, 2, 0)
_LEGAL = ("su", "ua", "au")

_CHUNK = "conv_id string, part int, seq int, turns array<long>, roles array<string>, texts array<string>, faults string, copies array<long>"
EDITS = "conv_id string, step long, edit string, turn long, fault string, illegal boolean, cost int, role string, text string"


def _step(state: int, role: str) -> int | None:
    """The state after keeping a turn, or None where it may not stand."""
    if role[:1] == "s" and state == _EMPTY:
        return _SYSTEM
    wanted, after = _NEXT[state]
    return after if role[:1] == wanted else None


def costs_before(role: str, fault: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cheapest cost to the end from each state before a turn, given those after it."""
    found = [_COST[DELETE] + cost for cost in after]
    if fault not in ("blank", "duplicate"):
        more = fault == "truncated"
        for state in range(4):
            found[state] = min(found[state], _COST[REROLE] + more + after[_NEXT[state][1]])
            kept = _step(state, role)
            if kept is not None:
                found[state] = min(found[state], more + after[kept])
    user, assistant = found[_USER], found[_ASSISTANT]
    found[_USER], found[_ASSISTANT] = min(user, 2 + assistant), min(assistant, 2 + user)
    for state in (_EMPTY, _SYSTEM):
        found[state] = min(found[state], 2 + found[_USER])
    return tuple(found)


def _turns(chunk: dict) -> list[tuple]:
    """Every turn of a chunk: turn, role, text, fault. Of equal turns all but the first are duplicates."""
    return [(turn, role, text, _FAULTS[f] if not i or f == "b" else "duplicate")
            for turn, role, text, f, n in zip(chunk["turns"], chunk["roles"], chunk["texts"], chunk["faults"], chunk["copies"])
            for i in range(n)]


_FAULTS = {"-": "", "b": "blank", "d": "duplicate", "t": "truncated"}


def _costs(turns: list[tuple], end: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Costs before every turn and at the end."""
    costs = [end]
    for _, role, _, fault in reversed(turns):
        costs.append(costs_before(role, fault, costs[-1]))
    return costs[::-1]


def _parallel(costs: tuple[int, ...]) -> tuple[int, ...]:
    """The same for all costs that differ by a constant only."""
    return tuple(c - min(costs) for c in costs)


def walk(turns: list[tuple], costs: list[tuple[int, ...]], state: int, last: bool) -> Iterator[tuple[str, int | None, str | None]]:
    """The cheapest edits from ``state`` on: edit, index of its turn and role after it; of equal ones the least by letter.

    Returns the state after the turns. Missing turns at the very end are added by the ``last`` chunk.
    """
    at = 0
    while at < len(turns) or (last and costs[at][state]):
        left = costs[at][state]
        role, after = _NEXT[state]
        if at < len(turns) and left == _COST[DELETE] + costs[at + 1][state]:
            yield DELETE, at, None
            at += 1
        elif left == _COST[INSERT] + costs[at][after]:
            yield INSERT, None, _NAMES[role]
            state = after
        else:
            more = turns[at][3] == "truncated"
            kept = _step(state, turns[at][1]) if left >= more else None
            if kept is not None and left == more + costs[at + 1][kept]:
                yield KEEP, at, turns[at][1]
                state = kept
            else:
                yield REROLE, at, _NAMES[role]
                state = after
            at += 1
    return state


def _chunks(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("turns", "roles", "texts", "faults", "copies")
        part, made, seq, conversation = TaskContext.get().partitionId(), [], 0, None
        chunk: dict[str, list] = {}

        def close() -> None:
            made.append({"conv_id": conversation, "part": part, "seq": seq, **chunk, "faults": "".join(chunk["faults"])})

        schema = pa.schema([("conv_id", pa.string()), ("part", pa.int32()), ("seq", pa.int32()), ("turns", pa.list_(pa.int64())),
                            ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string())), ("faults", pa.string()), ("copies", pa.list_(pa.int64()))])
        held = 0
        for batch in batches:
            for conv_id, *values in zip(*[column.to_pylist() for column in batch.columns]):
                if conv_id != conversation or held >= size:
                    if chunk:
                        close()
                    seq = seq + 1 if conv_id == conversation else 0
                    conversation, held, chunk = conv_id, 0, {name: [] for name in names}
                for name, value in zip(names, values):
                    chunk[name].append(value)
                held += 1 + len(values[2]) // 64
            if len(made) >= 1000:
                yield pa.RecordBatch.from_pylist(made, schema=schema)
                made.clear()
        if chunk:
            close()
        yield pa.RecordBatch.from_pylist(made, schema=schema)

    return cut


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs before each chunk, from those given for its end."""
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            row["before"] = _parallel(_costs(_turns(row), tuple(row["end"]))[0])
        yield pa.RecordBatch.from_pylist([{k: r[k] for k in ("conv_id", "part", "seq", "end", "before")} for r in rows], schema=pa.schema([
            ("conv_id", pa.string()), ("part", pa.int32()), ("seq", pa.int32()), ("end", pa.list_(pa.int64())), ("before", pa.list_(pa.int64()))]))


def _chunk_ends(chunks: DataFrame) -> DataFrame:
    """Costs at the end of every chunk that is not its conversation's last: conv_id, part, seq, end."""
    spark, place = chunks.sparkSession, ["conv_id", "part", "seq"]
    found = f"{_CHUNK.split(', turns')[0]}, end array<long>, before array<long>"
    sizes = Window.partitionBy("conv_id")  # over the chunks' keys, not the turns
    several = chunks.select(*place).withColumn("_n", F.count("*").over(sizes)).where("_n > 1").drop("_n")
    guess = F.array(*[F.lit(c).cast("long") for c in _parallel(END)])
    state, path = write_stage(chunks.join(several, place).withColumn("end", guess).mapInArrow(_search, found), "chunk_costs")
    following = F.lead("before").over(sizes.orderBy("part", "seq"))
    while True:
        seen = state.withColumn("_next", following)
        wrong = seen.where(F.col("_next").isNotNull() & (F.col("_next") != F.col("end")))
        if wrong.isEmpty():
            return seen.where("_next IS NOT NULL").select(*place, "end")
        again = chunks.join(wrong.select(*place, F.col("_next").alias("end")), place).mapInArrow(_search, found)
        after, after_path = write_stage(again.unionByName(state.join(wrong.select(*place), place, "left_anti")), "chunk_costs")
        remove_stage(spark, path)
        state, path = after, after_path


def repair_conversations(rows: DataFrame, chunk_turns: int = 20_000) -> DataFrame:
    """The cheapest edits that make each conversation an optional system turn and then user and assistant in turn.

    ``rows`` hold conv_id, turn, role and text. Turns are taken by number, nulls
    first, then by role and text; a null role or text is one blank. Rows without a
    conversation are left out. Kept turns cost nothing, other roles and
    added empty turns 2, deletions 3; turns that end in mid-sentence cost 1 more unless
    deleted. Blank and repeated turns must go. Of equally cheap repairs the one
    whose edits come first by letter is taken. One row per edit, numbered by
    ``step``: edit (K, R, D or I), turn, fault (blank, duplicate, truncated or empty), illegal
    (the turn may not follow the one before it), cost, and the role and text after it.
    """
    blank = F.lit(" ")
    columns = ["conv_id", "place", "role", "text"]
    turns = rows.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("string"), F.col("turn").cast("long"), F.coalesce("turn", F.lit(-(2 ** 63))).cast("long").alias("place"),
        F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"),
    ).groupBy("turn", *columns).agg(F.count("*").alias("copies"))
    same = F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256)
    told = with_least(turns, same, F.col("place"), "_first")
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "b").when(F.col("place") > F.col("_first"), "d")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t").otherwise("-"))
    ordered = told.withColumn("fault", fault).repartitionByRange(*columns).sortWithinPartitions(*columns)
    chunks, _ = write_stage(ordered.select("conv_id", "turn", "role", "text", "fault", "copies").mapInArrow(_chunks(chunk_turns), _CHUNK), "turn_chunks")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state, step, before = None, _EMPTY, 0, ""
        schema = pa.schema([("conv_id", pa.string()), ("step", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("fault", pa.string()),
                            ("illegal", pa.bool_()), ("cost", pa.int32()), ("role", pa.string()), ("text", pa.string())])
        for batch in batches:
            made = []
            for chunk in batch.to_pylist():
                if chunk["conv_id"] != conversation:
                    conversation, state, step, before = chunk["conv_id"], _EMPTY, 0, ""
                turns = _turns(chunk)
                last = chunk["end"] is None
                edits = walk(turns, _costs(turns, END if last else tuple(chunk["end"])), state, last)
                while True:
                    try:
                        kind, at, role = next(edits)
                    except StopIteration as done:
                        state = done.value
                        break
                    step += 1
                    turn, old, text, fault = turns[at] if at is not None else (None, "", "", "")
                    illegal = at is not None and bool(before) and before + old[:1] not in _LEGAL
                    before = before if at is None else old[:1] or " "
                    made.append((conversation, step, kind, turn, fault, illegal, _COST[kind] + (fault == "truncated" and kind != DELETE),
                                 role, None if kind == DELETE else text))
            yield pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*made) if made else [[]] * 9, schema.types)], schema=schema)

    place = ["conv_id", "part", "seq"]
    return chunks.join(_chunk_ends(chunks), place, "left").repartition("conv_id").sortWithinPartitions(*place).mapInArrow(edit, EDITS)


def repair_digests(edits: DataFrame) -> DataFrame:
    """Per conversation: its edits' letters, their cost, counts of faults and gaps, and a hash of the repaired turns.

    The turns of a conversation pass through one task in order, as a hash over
    them needs, but are never held together.
    """
    import hashlib

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.string()), *[(n, pa.int64()) for n in _COUNTS], ("audit", pa.string()), ("repaired_sha256", pa.string())])
        made, conversation = [], None

        def close() -> None:
            numbers = [low, high, distinct]
            gaps = 0 if low is None else numbers[1] - numbers[0] + 1 - numbers[2]
            made.append({"conv_id": conversation, "gaps": gaps, **counts, "audit": "".join(audit), "repaired_sha256": text.hexdigest()})

        for batch in batches:
            for row in batch.to_pylist():
                if row["conv_id"] != conversation:
                    if conversation is not None:
                        close()
                    conversation, low, high, distinct, audit = row["conv_id"], None, None, 0, []
                    counts, text, begun = dict.fromkeys(_COUNTS[1:], 0), hashlib.sha256(), False
                audit.append(row["edit"])
                counts["cost"] += row["cost"]
                counts["illegal"] += row["illegal"]
                if row["fault"]:
                    counts[row["fault"]] += 1
                if row["turn"] is not None and row["turn"] != high:
                    low, high, distinct = row["turn"] if low is None else low, row["turn"], distinct + 1
                if row["role"] is not None:
                    text.update(f"{chr(10) if begun else ''}{row['role']}:{row['text']}".encode())
                    begun = True
            if len(made) >= 1000:
                yield pa.RecordBatch.from_pylist(made, schema=schema)
                made.clear()
        if conversation is not None:
            close()
        yield pa.RecordBatch.from_pylist(made, schema=schema)

    kinds = f"conv_id string, {', '.join(f'{n} long' for n in _COUNTS)}, audit string, repaired_sha256 string"
    return edits.repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInArrow(digest, kinds)


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
