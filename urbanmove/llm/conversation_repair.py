"""Repairs the turn structure of conversations with the fewest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn. Keeping a
row costs nothing, changing its role 3, deleting it 4 and inserting an empty turn 3. Blank rows and repeated ones must
go; a row that breaks off in mid-sentence costs 3 more if it stays.

The edits of a conversation form a lattice: a node says how many rows are done and what the last turn left was. Two
Dijkstra searches, one from each end, meet in it. All crossings of the least cost are finished, and the audit (the
initials of the edits) that comes first in the alphabet decides between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanmove.sources.workspace import new_folder

SPACE = " \t\n\x0b\x0c\r"
START, SYSTEM, USER, ASSISTANT = range(4)
"""What the last turn left in the conversation was."""
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
"""The turn that an insertion or a change of role makes."""
ROLES = {USER: "user", ASSISTANT: "assistant"}
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

SEGMENT_ROWS = 256
"""Longer conversations are solved in segments, which are then joined pairwise."""

Path = tuple[int, str]


def row_edits(code: str) -> Iterator[tuple[int, int, int, str]]:
    """Edits of one row as (state before, state after, cost, initial).

    The code is the row's role initial (`o` for any that fits nowhere), in upper case if the row is truncated, or `x`
    if it must go.
    """
    for state in range(4):
        yield state, state, DELETE_COST, "D"
    if code != "x":
        extra = TRUNCATED_COST if code.isupper() else 0
        for state in range(4):
            if (state, code.lower()) in AFTER:
                yield state, AFTER[state, code.lower()], extra, "K"
            yield state, NEXT[state], REROLE_COST + extra, "R"


@lru_cache(None)
def _edges(code: str, forward: bool) -> tuple[tuple[tuple[int, int, str], ...], ...]:
    """Per state: the neighbouring states that an edit of the row leads to (or comes from), with cost and initial."""
    found: list[list] = [[] for _ in range(4)]
    for before, after, cost, initial in row_edits(code):
        found[before if forward else after].append((after if forward else before, cost, initial))
    return tuple(tuple(x) for x in found)


_INSERTIONS = {
    True: tuple(((after, INSERT_COST, "I"),) for _, after in sorted(NEXT.items())),
    False: tuple(tuple((before, INSERT_COST, "I") for before, after in NEXT.items() if after == state) for state in range(4)),
}


class _Search:
    """Dijkstra's search from one end. Of equal costs, the node with the fewest rows done comes first: free edits take a row each,
    so every audit of that cost has reached a node before it is settled with the least one."""

    def __init__(self, codes: str, start: int, forward: bool) -> None:
        self.codes, self.forward = codes, forward
        self.heap = [(0, 0, "", start)]
        self.settled: dict[tuple[int, int], Path] = {}

    def edges(self, done: int, state: int) -> Iterator[tuple[int, int, int, str]]:
        for other, cost, initial in _INSERTIONS[self.forward][state]:
            yield done, other, cost, initial
        if done < len(self.codes):
            for other, cost, initial in _edges(self.codes[done if self.forward else -1 - done], self.forward)[state]:
                yield done + 1, other, cost, initial

    def least(self) -> float:
        while self.heap and (self.heap[0][1], self.heap[0][3]) in self.settled:
            heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def settle(self) -> tuple[int, int]:
        """Settle the next node. Of the audits that lead to a node at equal cost, none is the start of another (only insertions, which
        cost, lead back to a node), so the one that comes first stays first whatever follows it."""
        cost, done, audit, state = heappop(self.heap)
        self.settled[done, state] = cost, audit
        for next_done, other, more, initial in self.edges(done, state):
            if (next_done, other) not in self.settled:
                heappush(self.heap, (cost + more, next_done, audit + initial if self.forward else initial + audit, other))
        return done, state


def cheapest_path(codes: str, start: int, end: int) -> Path | None:
    """Least cost and least audit of the edits that lead from one state to another over the rows."""
    ahead, back = _Search(codes, start, True), _Search(codes, end, False)
    best = float("inf")
    while (low := ahead.least()) + (other := back.least()) <= best and min(low, other) < float("inf"):
        one, two = (ahead, back) if low <= other else (back, ahead)
        done, state = one.settle()
        if (len(codes) - done, state) in two.settled:
            best = min(best, one.settled[done, state][0] + two.settled[len(codes) - done, state][0])
    crossings = []
    for (done, state), (cost, audit) in ahead.settled.items():
        for next_done, next_state, more, initial in ((done, state, 0, ""), *ahead.edges(done, state)):
            rest = back.settled.get((len(codes) - next_done, next_state))
            if rest:
                crossings.append((cost + more + rest[0], audit + initial + rest[1]))
    return min(crossings, default=None)


@lru_cache(1 << 16)
def _short_repair(codes: str) -> Path:
    return min(x for end in (START, ASSISTANT) if (x := cheapest_path(codes, START, end)))


def cheapest_repair(codes: str, segment: int = SEGMENT_ROWS) -> Path:
    """Least cost and least audit that make a sound conversation of the rows (see `row_edits` for their codes)."""
    if len(codes) <= segment:
        return _short_repair(codes)
    parts = [
        {(a, b): x for a in range(4) for b in range(4) if (x := cheapest_path(codes[i : i + segment], a, b))}
        for i in range(0, len(codes), segment)
    ]
    while len(parts) > 1:
        joined = []
        for one, two in zip(parts[::2], parts[1::2]):
            both: dict[tuple[int, int], Path] = {}
            for (a, b), (cost, audit) in one.items():
                for c in range(4):
                    if (b, c) in two:
                        path = (cost + two[b, c][0], audit + two[b, c][1])
                        both[a, c] = min(path, both.get((a, c), path))
            joined.append(both)
        parts = joined + parts[2 * len(joined) :]
    return min(parts[0][START, end] for end in (START, ASSISTANT) if (START, end) in parts[0])


AUDIT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
LEGAL = {"su", "ua", "au"}


def _turns(conversations: DataFrame) -> DataFrame:
    """The rows in order within their conversation, all rows of one in one task: by turn, then by role and text."""
    order = ["conversation", F.col("is_row"), F.col("turn").asc_nulls_first(), "role", "digest"]
    return conversations.repartition("conversation").sortWithinPartitions(*order)


def _groups(batches) -> Iterator[tuple[object, bool, pa.RecordBatch]]:
    """Runs of rows of one conversation, and whether a run is its first."""
    last: object = _groups
    for batch in batches:
        keys, low = batch.column("conversation").to_pylist(), 0
        for high in range(1, len(keys) + 1):
            if high == len(keys) or keys[high] != keys[low]:
                yield keys[low], keys[low] != last, batch.slice(low, high - low)
                last, low = keys[low], high


def _audits(batches) -> Iterator[pa.RecordBatch]:
    fields = [x.split()[0] for x in AUDIT.split(", ")]
    done: list[tuple] = []

    def finish(key, codes, counts, initials, turns):
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
        done.append((key, gaps, *counts, illegal, *cheapest_repair("".join(codes))))

    state, kind = None, None
    for key, first, rows in _groups(batches):
        kind = rows.schema.field("conversation").type
        if first:
            if state:
                finish(*state)
            state = [key, [], [0, 0, 0], [], None]
        _, codes, counts, initials, turns = state
        for turn, role, fault in zip(*(rows.column(x).to_pylist() for x in ("turn", "role", "fault"))):
            initials.append(role[:1])
            if fault:
                counts[fault - 1] += 1
            code = role[:1] if role[:1] in ("s", "u", "a") else "o"
            codes.append("x" if fault in (1, 2) else code.upper() if fault else code)
            if turn is not None:
                turns = (turn, turn, 1) if turns is None else (turns[0], turn, turns[2] + (turn != turns[1]))
        state[4] = turns
        if len(done) >= 4096:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done), [kind, *[pa.int64()] * 6, pa.string()])], ["conversation", *fields])
            done = []
    if state:
        finish(*state)
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done), [kind, *[pa.int64()] * 6, pa.string()])], ["conversation", *fields])


def _repaired(batches) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's audit, which comes before its rows."""
    audit, at, state, place = "", 0, START, 0
    for key, first, rows in _groups(batches):
        found: list[tuple] = []

        def insert():
            nonlocal at, state, place
            while at < len(audit) and audit[at] == "I":
                at, state, place = at + 1, NEXT[state], place + 1
                found.append((key, place, "I", ROLES[state], ""))

        for is_row, role, text, edits in zip(*(rows.column(x).to_pylist() for x in ("is_row", "role", "text", "audit"))):
            if not is_row:
                audit, at, state, place = edits, 0, START, 0
                insert()
                continue
            edit, at = audit[at], at + 1
            if edit != "D":
                state, place = (AFTER[state, role[:1]] if edit == "K" else NEXT[state]), place + 1
                found.append((key, place, edit, role if edit == "K" else ROLES[state], text))
            insert()
        if found:
            kinds = [rows.schema.field("conversation").type, pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), kinds)], ["conversation", "place", "edit", "role", "text"])


def repair_conversations(conversations: DataFrame, id_column: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """Audits and repaired turns of conversations given as rows of `id_column`, turn, role and text.

    The audits have one row for each conversation: gaps in the turn numbers, rows by their first fault (blank,
    duplicate of an earlier row, truncated), neighbouring roles that may not follow each other, the least cost, and the
    initials of the edits (keep, rerole, delete, insert) in order. The turns are `id_column`, place from 1, edit, role and
    text of every row that is left or new; a task yields each conversation's turns together and in order.

    Null roles and texts count as one space, rows without a turn come first, and rows of one turn are ordered by role and
    by their text's hash. A null id is a conversation of its own. An empty table gives two empty ones.
    """
    spark = conversations.sparkSession
    filled = {name: F.coalesce(F.col(name).cast("string"), F.lit(" ")) for name in ("role", "text")}
    rows = conversations.select(F.col(id_column).alias("conversation"), F.col("turn").cast("long").alias("turn"), *[c.alias(n) for n, c in filled.items()])
    rows = rows.withColumns({"digest": F.unhex(F.sha2("text", 256)), "is_row": F.lit(True)})
    trimmed = F.rtrim("text", F.lit(SPACE))
    again = F.row_number().over(Window.partitionBy("conversation", "role", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when(F.col("fault") == 1, 1).when(again, 2).when(F.col("fault") == 3, 3).otherwise(0)
    blank_or_cut = F.when(trimmed == "", 1).when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), 3)
    faults = rows.select("conversation", "turn", "role", "digest", "is_row", blank_or_cut.alias("fault")).repartition("conversation").withColumn("fault", fault)
    kind = conversations.schema[id_column].dataType.simpleString()
    folder = new_folder(spark, "conversation-audits")
    _turns(faults).mapInArrow(_audits, f"conversation {kind}, {AUDIT}").write.parquet(folder)
    audits = spark.read.parquet(folder)

    edits = audits.select("conversation", F.lit(False).alias("is_row"), "audit")
    turns = _turns(rows.unionByName(edits, allowMissingColumns=True)).mapInArrow(_repaired, f"conversation {kind}, place long, edit string, role string, text string")
    return audits.withColumnRenamed("conversation", id_column), turns.withColumnRenamed("conversation", id_column)


def conversation_hashes(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation's `role:text` lines, for turns as `repair_conversations` returns them.

    Reads the turns in the order and tasks in which the repair yields them, so texts are neither shuffled nor held.
    """
    import hashlib

    def digest(batches) -> Iterator[pa.RecordBatch]:
        held, total = None, None
        renamed = (batch.rename_columns(["conversation", *batch.schema.names[1:]]) for batch in batches)
        for key, first, rows in _groups(renamed):
            kind = rows.schema.field("conversation").type
            if first and total:
                yield pa.RecordBatch.from_arrays([pa.array([held], kind), pa.array([total.hexdigest()])], [id_column, "repaired_sha256"])
            total = hashlib.sha256() if first else total
            held = key
            for place, role, text in zip(*(rows.column(x).to_pylist() for x in ("place", "role", "text"))):
                total.update(f"{chr(10) if place > 1 else ''}{role}:{text}".encode())
        if total:
            yield pa.RecordBatch.from_arrays([pa.array([held], kind), pa.array([total.hexdigest()])], [id_column, "repaired_sha256"])

    ordered = turns.select(id_column, "place", "role", "text")
    return ordered.mapInArrow(digest, f"{id_column} {turns.schema[id_column].dataType.simpleString()}, repaired_sha256 string")
