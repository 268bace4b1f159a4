"""Conversation repair against a plain search. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from markovwatch.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn int, role string, text string, fault string"


def plainly(rows):
    """Counts, cheapest edits and result of one conversation, by trying every edit at every turn."""
    rows = sorted(((-1 if t is None else t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows))
    counts, faults, seen = dict.fromkeys(("blank", "duplicate", "truncated"), 0), [], set()
    for _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
        if fault:
            counts[fault] += 1
    begin = {"": (0, "", ())}

    def better(best, state, option):
        if state not in best or option[:2] < best[state][:2]:
            best[state] = option

    def follows(state, role):
        return (role == "s" and state == "") or role == ("a" if state == "u" else "u")

    def added(best):
        for _ in range(2):
            for state, (cost, audit, out) in list(best.items()):
                role = "a" if state == "u" else "u"
                better(best, role, (cost + 2, audit + "I", (*out, ("assistant:" if role == "a" else "user:"))))
        return best

    best = added(begin)
    for (_, role, text), fault in zip(rows, faults):
        after = {}
        for state, (cost, audit, out) in best.items():
            better(after, state, (cost + 3, audit + "D", out))
            if fault in ("blank", "duplicate"):
                continue
            more = fault == "truncated"
            if follows(state, role[:1]):
                better(after, role[:1], (cost + more, audit + "K", (*out, f"{role}:{text}")))
            turn = "a" if state == "u" else "u"
            better(after, turn, (cost + more + 2, audit + "R", (*out, f"{'assistant' if turn == 'a' else 'user'}:{text}")))
        best = added(after)
    cost, audit, out = min((best[s] for s in ("", "a") if s in best), key=lambda b: b[:2])
    turns = {t for t, *_ in rows if t >= 0}
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *counts.values(),
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
            cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_repairs_match_a_plain_search(spark):
    rng = random.Random(5)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None, ""]
    texts = ["Yes.", "No!", "cut off", "", " \n", None, "Why? ", "é", *(f"Turn {i}." for i in range(30))]
    conversations = {c: [(rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.choice([1, 2, 5, 9]))] for c in range(300)}
    conversations[999] = [(t, rng.choice(roles), f"Turn {t}." if t % 3 else rng.choice(texts)) for t in range(700)]
    rows = [(c, *turn, "clash") for c, turns in conversations.items() for turn in turns]
    want = {str(c): plainly(turns) for c, turns in conversations.items()}
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", "")], SCHEMA)
    for size in (20_000, 7):  # whole conversations, and chunks that start from guessed costs
        got = {r.conv_id: tuple(r)[1:] for r in repair.repair_digests(repair.repair_conversations(table, size)).collect()}
        assert got == want
    assert repair.repair_conversations(table.limit(0)).count() == 0
