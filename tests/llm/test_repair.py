"""Conversation repair equals a plain search over all edits, on made-up conversations."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from geotally.llm.repair import EditTree, repair_conversations, repaired_hashes

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, edit STRING"
WHITE = " \t\n\x0b\f\r"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def plain_repair(turns: list[tuple]) -> tuple:
    """``(blank, duplicate, truncated, cost, audit, repaired turns)`` by a search in the order of cost and letters."""
    faults, seen = [], set()
    for _, role, text in turns:
        end = text.strip(WHITE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, end, turned = heapq.heappop(waiting)
        if i == len(turns) and end in ("", "a"):
            counts = (faults.count("blank"), faults.count("duplicate"), faults.count("truncated"))
            return (*counts, cost, audit, turned)
        if (i, end) in done:
            continue
        done.add((i, end))
        new = NEXT[end]
        heapq.heappush(waiting, (cost + 3, audit + "I", i, new, (*turned, (ROLES[new], ""))))
        if i < len(turns):
            _, role, text = turns[i]
            heapq.heappush(waiting, (cost + 4, audit + "D", i + 1, end, turned))
            if faults[i] not in ("blank", "duplicate"):
                cost += 3 * (faults[i] == "truncated")
                heapq.heappush(waiting, (cost + 3, audit + "R", i + 1, new, (*turned, (ROLES[new], text))))
                first = role[:1]
                if first == new or (first == "s" and end == ""):
                    heapq.heappush(waiting, (cost, audit + "K", i + 1, first, (*turned, (role, text))))


def made_up_conversations(seed: int = 3) -> list[tuple]:
    """Conversations of up to 120 turns with roles and texts in any disorder."""
    rng = random.Random(seed)
    rows = []
    for conversation in range(150):
        for turn in range(rng.choice((1, 2, 3, 5, 8, 13, 120))):
            role = rng.choice(("user", "assistant", "user", "assistant", "system", "tool", "", None))
            text = rng.choice((f"Yes {turn}.", f"No {turn}!", "Why?", f"Well {turn}", "", " \n", "Done. \t", None))
            rows.append((conversation, rng.choice((turn, turn, turn, turn + 3, None)), role, text, "extra"))
    return rows


@pytest.mark.parametrize("piece_turns", [8192, 7])
def test_repair_equals_a_plain_search(spark, piece_turns):
    rows = made_up_conversations()
    report, edits = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5), piece_turns)
    reports = {r["conv_id"]: r for r in report.collect()}
    hashes = {r["conv_id"]: r["sha256"] for r in repaired_hashes(edits).collect()}
    written: dict[int, list] = {}
    for r in sorted(edits.collect(), key=lambda r: (r["conv_id"], r["place"])):
        written.setdefault(r["conv_id"], []).append(r)
    assert len(reports) == 150
    for conversation, found in reports.items():
        turns = [(t, " " if r is None else r, " " if x is None else x) for c, t, r, x, _ in rows if c == conversation]
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        *expected, turned = plain_repair(turns)
        assert [found[c] for c in ("blank", "duplicate", "truncated", "cost", "audit")] == expected
        kept = [(r["role"], r["text"]) for r in written[conversation] if r["edit"] != "D"]
        assert kept == list(turned)
        text = "\n".join(f"{role}:{text}" for role, text in turned)
        assert hashes.get(conversation, hashlib.sha256(b"").hexdigest()) == hashlib.sha256(text.encode()).hexdigest()
        numbers = [t for t, _, _ in turns if t is not None]
        assert found["gaps"] == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
        assert found["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)


def test_repair_of_odd_tables(spark):
    report, edits = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.collect() == [] and edits.collect() == [] and repaired_hashes(edits).collect() == []
    # Made-up turns without a conversation id form one conversation; the text is long.
    rows = [(None, 0, "user", "word " * 200_000 + ".", None), (None, 1, "assistant", "Yes.", None)]
    report, edits = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert [(r["conv_id"], r["cost"], r["audit"]) for r in report.collect()] == [(None, 0, "KK")]
    assert repaired_hashes(edits).count() == 1


def test_edit_tree_orders_sequences_and_keeps_equal_ones_once():
    rng = random.Random(2)
    tree, known = EditTree(), {"": 0}
    for _ in range(2000):
        text = rng.choice(list(known))[: rng.randrange(60)]
        for letter in rng.choices("DIKR", k=3):
            node = tree.add(known[text], letter)
            text += letter
            assert known.setdefault(text, node) == node
    some = rng.sample(list(known), 300)
    for a, b in zip(some, some[1:]):
        assert tree.before(known[a], known[b]) == (a < b)
    assert all(tree.text(known[a]) == a for a in some)
