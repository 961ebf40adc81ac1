"""Repair of damaged conversations by the cheapest edits, found by dynamic programming over whole conversations.

A repaired conversation is empty, or a system turn (optional) followed by user
and assistant turns in alternation, ending with the assistant.  Edits are written as letters: ``K``
keeps a turn, ``R`` gives it the other role, ``D`` deletes it and ``I`` inserts an empty one.  Of all edits of
least cost, the first in alphabetical order are taken.

The program goes through the turns and keeps, for each role the repaired
conversation may end with, the best edits so far.  Edit sequences share their beginnings as
linked nodes, so a step adds one node and never copies a sequence.  Two
sequences of equal cost are compared where they first differ, which jumps over
ancestors in powers of two find in logarithmic time.  Nodes are looked up by a rolling hash of
their sequence, checked against the sequence itself, so equal sequences are one node.

Turns are sorted across tasks and cut into pieces, also within a
conversation.  Each piece is solved for every role it may start after, and the pieces
of a conversation are then chained.  A conversation of any length so spreads over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.llm.texts import saved

# What the repaired conversation ends with so far: nothing, the system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# For each of these, the turn that an insertion or a change of role gives.
NEXT = (USER, USER, ASSISTANT, USER)
COMPLETE = (NOTHING, ASSISTANT)
CHANGE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

# A turn's code is the letter after 'A' by fault * 4 + role.
FAULTS = ("none", "truncated", "blank", "duplicate")
ROLE_INITIALS = "sua"
OTHER_ROLE = len(ROLE_INITIALS)

PIECE_TURNS = 8_192
BLANKS = " \t\n\x0b\f\r"
HASH_BASE, HASH_PRIME = 1_000_003, (1 << 61) - 1


class EditTree:
    """Edit sequences as nodes of one tree; node 0 is the empty sequence."""

    def __init__(self) -> None:
        self.letter = [""]
        self.depth = [0]
        self.hash = [0]
        self.ancestors: list[list[int]] = [[]]  # 1, 2, 4, ... letters before
        self.by_hash: dict[int, list[int]] = {}

    def add(self, node: int, letter: str) -> int:
        """The sequence of ``node`` with one more letter."""
        key = (self.hash[node] * HASH_BASE + ord(letter)) % HASH_PRIME
        same_hash = self.by_hash.setdefault(key, [])
        for known in same_hash:
            if self.letter[known] == letter and self.ancestors[known][0] == node:
                return known
        above = [node]
        while len(self.ancestors[above[-1]]) >= len(above):
            above.append(self.ancestors[above[-1]][len(above) - 1])
        new = len(self.letter)
        self.letter.append(letter)
        self.depth.append(self.depth[node] + 1)
        self.hash.append(key)
        self.ancestors.append(above)
        same_hash.append(new)
        return new

    def cut(self, node: int, depth: int) -> int:
        """The first ``depth`` letters of the sequence."""
        while self.depth[node] > depth:
            node = self.ancestors[node][(self.depth[node] - depth).bit_length() - 1]
        return node

    def before(self, a: int, b: int) -> bool:
        """Whether sequence ``a`` comes before ``b`` in alphabetical order."""
        shorter = min(self.depth[a], self.depth[b])
        x, y = self.cut(a, shorter), self.cut(b, shorter)
        if x == y:
            return self.depth[a] < self.depth[b]
        # Jump back while the two differ, to just behind their longest common beginning.
        for jump in reversed(range(len(self.ancestors[x]))):
            if jump < len(self.ancestors[x]) and self.ancestors[x][jump] != self.ancestors[y][jump]:
                x, y = self.ancestors[x][jump], self.ancestors[y][jump]
        return self.letter[x] < self.letter[y]

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.ancestors[node][0]
        return "".join(reversed(letters))


def after(state: int, role: int) -> int | None:
    """What a conversation ends with when a turn of ``role`` is added, or None if that role may not follow."""
    if role == OTHER_ROLE:
        return None
    new = SYSTEM + role
    allowed = state == NOTHING if new == SYSTEM else new == NEXT[state]
    return new if allowed else None


@lru_cache(maxsize=100_000)
def cheapest_edits(codes: str, start: int) -> tuple[tuple[int, str] | None, ...]:
    """For each possible end, the cost and letters of the best edits of the coded turns after ``start``."""
    tree = EditTree()
    best: list[tuple[int, int] | None] = [None] * 4
    best[start] = (0, 0)

    def offer(options: list, state: int, cost: int, node: int) -> None:
        held = options[state]
        if held is None or cost < held[0] or (cost == held[0] and tree.before(node, held[1])):
            options[state] = (cost, node)

    def insert(options: list) -> None:
        # At most two insertions lead from any state to any other that can be reached.
        for _ in range(2):
            for state, held in enumerate(list(options)):
                if held is not None:
                    offer(options, NEXT[state], held[0] + INSERT_COST, tree.add(held[1], "I"))

    insert(best)
    for code in codes:
        fault, role = divmod(ord(code) - ord("A"), 4)
        options: list[tuple[int, int] | None] = [None] * 4
        for state, held in enumerate(best):
            if held is None:
                continue
            cost, node = held
            offer(options, state, cost + DELETE_COST, tree.add(node, "D"))
            if FAULTS[fault] not in ("blank", "duplicate"):
                cost += TRUNCATED_COST if FAULTS[fault] == "truncated" else 0
                kept = after(state, role)
                if kept is not None:
                    offer(options, kept, cost, tree.add(node, "K"))
                offer(options, NEXT[state], cost + CHANGE_COST, tree.add(node, "R"))
        insert(options)
        best = options
    return tuple(None if held is None else (held[0], tree.text(held[1])) for held in best)


class Chain:
    """Edits of consecutive pieces as a linked list that shares its beginnings."""

    def __init__(self, cost: int, before: Chain | None = None, start: int = NOTHING, edits: str = ""):
        self.cost, self.before, self.start, self.edits = cost, before, start, edits

    def parts(self) -> list[tuple[int, str]]:
        """``(start, edits)`` of each piece."""
        found, link = [], self
        while link.before:
            found.append((link.start, link.edits))
            link = link.before
        return found[::-1]

    def precedes(self, other: Chain) -> bool:
        """Whether it is cheaper than a chain over the same pieces or, at equal cost, first in alphabetical order."""
        if self.cost != other.cost:
            return self.cost < other.cost
        links, a, b = [], self, other
        while a is not b and a.before:
            links.append((a.edits, b.edits))
            a, b = a.before, b.before
        mine = theirs = ""
        for own, its in reversed(links):
            mine, theirs = mine + own, theirs + its
            both = min(len(mine), len(theirs))
            if mine[:both] != theirs[:both]:
                return mine < theirs
            mine, theirs = mine[both:], theirs[both:]
        return len(mine) < len(theirs)


def chained(pieces: list[list[dict]]) -> Chain:
    """The best edits of a whole conversation, given the solutions of its pieces in order."""
    best: list[Chain | None] = [Chain(0), None, None, None]
    for solutions in pieces:
        options: list[Chain | None] = [None] * 4
        for found in solutions:
            held, end = best[found["start"]], found["end"]
            if held is not None:
                link = Chain(held.cost + found["cost"], held, found["start"], found["edits"])
                if options[end] is None or link.precedes(options[end]):
                    options[end] = link
        best = options
    complete = [best[end] for end in COMPLETE if best[end] is not None]
    return complete[0] if len(complete) == 1 or complete[0].precedes(complete[1]) else complete[1]


def number_turns(piece_turns: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function that adds ``piece``, ``row_no`` and ``opens`` to turns sorted by conversation.

    Pieces are numbered in the order of the turns and never hold two
    conversations; ``opens`` tells that a piece surely begins one.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, row_no, opens, last = (TaskContext.get().partitionId() << 32) - 1, piece_turns, False, None
        for batch in batches:
            places = []
            for conversation in batch.column("conv_id").to_pylist():
                new = last is not None and conversation != last[0]
                if new or row_no == piece_turns:
                    piece, row_no, opens = piece + 1, 0, new
                places.append((piece, row_no, opens))
                row_no, last = row_no + 1, (conversation,)
            for name, column in zip(("piece", "row_no", "opens"), zip(*places, strict=True), strict=True):
                batch = batch.append_column(name, pa.array(column))
            yield batch

    return run


def solve_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``opens`` by the best edits of each piece for every role it may start after."""
    for batch in batches:
        solved = [
            [
                {"start": start, "end": end, "cost": found[0], "edits": found[1]}
                for start in ((NOTHING,) if opens else range(4))
                for end, found in enumerate(cheapest_edits(codes, start))
                if found is not None
            ]
            for codes, opens in zip(batch.column("codes").to_pylist(), batch.column("opens").to_pylist(), strict=True)
        ]
        kind = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "cost": pa.int64(), "edits": pa.string()}))
        at = batch.schema.get_field_index("opens")
        yield batch.set_column(at, "solved", pa.array(solved, type=kind))


def describe(pieces: list[dict]) -> dict:
    """Faults, best edits and their parts of one conversation, given its pieces in order."""
    chain = chained([p["solved"] for p in pieces])
    codes = "".join(p["codes"] for p in pieces)
    faults = np.frombuffer(codes.encode(), dtype=np.uint8) - ord("A")
    fault, role = np.divmod(faults, 4)
    pairs = role[:-1] * 4 + role[1:]
    legal = [ROLE_INITIALS.index(a) * 4 + ROLE_INITIALS.index(b) for a, b in ("su", "ua", "au")]
    turned = [p for p in pieces if p["first_turn"] is not None]
    gaps = 0
    if turned:
        met = sum(a["last_turn"] == b["first_turn"] for a, b in zip(turned, turned[1:]))
        gaps = turned[-1]["last_turn"] - turned[0]["first_turn"] + 1 - (sum(p["turns"] for p in turned) - met)
    parts, place = [], 0
    for piece, (start, edits) in zip(pieces, chain.parts(), strict=True):
        parts.append({"piece": piece["piece"], "codes": piece["codes"], "place": place, "start": start, "edits": edits})
        place += len(edits)
    counts = {name: int((fault == FAULTS.index(name)).sum()) for name in ("blank", "duplicate", "truncated")}
    return {"gaps": gaps, **counts, "illegal": int((~np.isin(pairs, legal)).sum()), "cost": chain.cost, "parts": parts}


def describe_conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation with its faults and best edits, from its sorted ``pieces``."""
    part = {"piece": pa.int64(), "codes": pa.string(), "place": pa.int64(), "start": pa.int32(), "edits": pa.string()}
    fields = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), pa.int64())
    kinds = {**fields, "parts": pa.list_(pa.struct(part))}
    for batch in batches:
        found = [describe(pieces) for pieces in batch.column("pieces").to_pylist()]
        columns = [batch.column("conv_id"), *(pa.array([f[n] for f in found], type=t) for n, t in kinds.items())]
        yield pa.RecordBatch.from_arrays(columns, names=["conv_id", *kinds])


def spell_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per edit: its place in the conversation, the turn it is about and the role it gives."""
    for batch in batches:
        for row in range(batch.num_rows):
            part = {n: batch.column(n)[row].as_py() for n in ("piece", "codes", "place", "start", "edits")}
            state, turn, turns, roles = part["start"], 0, [], []
            for edit in part["edits"]:
                kept = after(state, (ord(part["codes"][turn]) - ord("A")) % 4) if edit == "K" else None
                if edit != "D":
                    state = kept or NEXT[state]
                roles.append({USER: "user", ASSISTANT: "assistant"}[state] if edit in "RI" else None)
                turns.append(None if edit == "I" else turn)
                turn += edit != "I"
            n = len(turns)
            columns = [
                pc.take(batch.column("conv_id"), pa.array([row] * n, type=pa.int32())),
                pa.array([part["piece"]] * n, type=pa.int64()),
                pa.array(range(part["place"], part["place"] + n), type=pa.int64()),
                pa.array(list(part["edits"]), type=pa.string()),
                pa.array(turns, type=pa.int64()),
                pa.array(roles, type=pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "piece", "place", "edit", "row_no", "new_role"])


def turn_code(role: Column, text: Column) -> Column:
    """Code of a turn by its own fault and role, before repeats are known."""
    initial = F.substring(role, 1, 1)
    role_no = F.when(initial == "", F.lit(OTHER_ROLE))
    for i, letter in enumerate(ROLE_INITIALS):
        role_no = role_no.when(initial == letter, F.lit(i))
    end = F.right(F.rtrim(text, F.lit(BLANKS)), F.lit(1))
    fault = F.when(end == "", "blank").when(~end.isin(".", "!", "?"), "truncated").otherwise("none")
    fault_no = F.array_position(F.array(*map(F.lit, FAULTS)), fault) - 1
    return (fault_no * 4 + role_no.otherwise(F.lit(OTHER_ROLE))).cast("int")


def repair_conversations(conversations: DataFrame, piece_turns: int = PIECE_TURNS) -> tuple[DataFrame, DataFrame]:
    """The report and the edits that repair ``conversations(conv_id, turn, role, text)``.

    The report has one row per conversation: ``gaps`` (turn numbers missing
    between the first and the last), turns that are ``blank``, ``duplicate``
    (role and text seen earlier) or ``truncated`` (no closing ``.``, ``!`` or ``?``), each turn by
    its first fault, ``illegal`` pairs of neighbouring roles, the ``cost`` of the repair and its letters as ``audit``.

    The edits are ``(conv_id, place, edit, role, text)``: every turn of the
    conversation in order, with its role after the repair, the deleted and
    the inserted ones included.  Blank and duplicate turns are always deleted.

    Turns are taken by number, those without one first, and by role and text
    where numbers repeat.  Conversations longer than ``piece_turns`` are solved in
    pieces, with the same result.  A null role or text counts as one space.  Turns
    without ``conv_id`` form one conversation.  An empty table gives no rows; other columns are ignored.
    """
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    turns = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    own = F.concat(F.length("role"), F.lit(":"), F.col("role"), F.col("text"))
    coded = turns.withColumns({"code": turn_code(F.col("role"), F.col("text")), "digest": F.sha2(own, 256)})
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in coded.schema)
    numbered = saved(
        coded.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(number_turns(piece_turns), f"{schema}, piece BIGINT, row_no BIGINT, opens BOOLEAN"),
        "conversation-turns",
    )

    place = F.struct("piece", "row_no")
    repeated = (
        numbered.groupBy("conv_id", "digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    ).select(F.col("conv_id").alias("_conv"), F.col("digest").alias("_digest"), "first")
    same = (F.col("digest") == F.col("_digest")) & F.col("conv_id").eqNullSafe(F.col("_conv"))
    later = F.col("first").isNotNull() & (F.col("first") != place) & (F.floor(F.col("code") / 4) != FAULTS.index("blank"))
    code = F.when(later, F.lit(4 * FAULTS.index("duplicate")) + F.col("code") % 4).otherwise(F.col("code"))
    marked = numbered.drop("role", "text").join(repeated, same, "left").withColumn("code", F.char(code + ord("A")))
    in_order = F.array_sort(F.collect_list(F.struct("row_no", "code")))
    pieces = marked.groupBy("conv_id", "piece").agg(
        F.array_join(F.transform(in_order, lambda x: x["code"]), "").alias("codes"),
        F.min("turn").alias("first_turn"),
        F.max("turn").alias("last_turn"),
        F.size(F.collect_set("turn")).cast("long").alias("turns"),
        F.first("opens").alias("opens"),
    )
    key = f"conv_id {conversations.schema['conv_id'].dataType.simpleString()}"
    solved = pieces.mapInArrow(
        solve_pieces,
        f"{key}, piece BIGINT, codes STRING, first_turn BIGINT, last_turn BIGINT, turns BIGINT, "
        "solved ARRAY<STRUCT<start: INT, `end`: INT, cost: BIGINT, edits: STRING>>",
    )
    fields = [c for c in solved.columns if c != "conv_id"]
    together = solved.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("pieces"))
    described = saved(
        together.mapInArrow(
            describe_conversations,
            f"{key}, gaps BIGINT, blank BIGINT, duplicate BIGINT, truncated BIGINT, illegal BIGINT, cost BIGINT, "
            "parts ARRAY<STRUCT<piece: BIGINT, codes: STRING, place: BIGINT, start: INT, edits: STRING>>",
        ),
        "conversation-edits",
    )
    audit = F.array_join(F.transform("parts", lambda p: p["edits"]), "")
    report = described.withColumn("audit", audit).drop("parts")
    edits = described.select("conv_id", F.inline("parts")).mapInArrow(
        spell_out, f"{key}, piece BIGINT, place BIGINT, edit STRING, row_no BIGINT, new_role STRING"
    )
    written = edits.join(numbered.select("piece", "row_no", "role", "text"), ["piece", "row_no"], "left").select(
        "conv_id", "place", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return report, written


def hash_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the newline-joined lines of each conversation, from sorted rows; only the hash state is held."""
    held, state, kind = None, None, None
    for batch in batches:
        done, kind = [], batch.schema.field("conv_id").type
        for conversation, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist(), strict=True):
            if held is None or held[0] != conversation:
                if held is not None:
                    done.append((held[0], state.hexdigest()))
                held, state = (conversation,), hashlib.sha256(line.encode())
            else:
                state.update(b"\n" + line.encode())
        yield finished(done, kind)
    if held is not None:
        yield finished([(held[0], state.hexdigest())], kind)


def finished(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    ids, hashes = zip(*rows, strict=True) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, type=kind), pa.array(hashes, type=pa.string())], names=["conv_id", "sha256"])


def repaired_hashes(edits: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of the repaired ``role:text`` lines of each conversation that has any.

    A hash needs its text from start to end, so one task reads a
    conversation, but as a stream of which it holds one batch.
    """
    lines = edits.where("edit != 'D'").select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line")
    return ordered.mapInArrow(hash_lines, f"conv_id {edits.schema['conv_id'].dataType.simpleString()}, sha256 STRING")
