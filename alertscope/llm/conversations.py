"""Repair of damaged conversations with the fewest edits.

A sound conversation has an optional system turn, then user and assistant in
turn, and ends with the assistant. Turns are kept, given another role or
deleted, and empty turns are inserted; blank and repeated turns must go, and
keeping a truncated one costs extra.

The least cost from each place in a conversation to its end comes from a
backward pass. Of all ways with that cost the one whose edits read least as a
string is taken: the optimal edits are ranked by their next 1, 2, 4, ... edits,
each round by joining two ranks of the round before, and pointers doubled in
the same way then list the chosen way. Both passes stream over turns in order,
so a conversation of any length needs constant memory; only narrow columns,
without texts, take part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertscope.workspace import job_dir, materialize, shuffle_width

#: Edits in the order in which they read.
DELETE, INSERT, KEEP, REROLE = range(4)
LETTERS = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5

#: What came last: nothing, system, user or assistant; and where each role may lead.
START, SYSTEM, USER, ASSISTANT = range(4)
MAY_FOLLOW = {SYSTEM: (START,), USER: (START, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
ROLES = np.array([None, "system", "user", "assistant"], dtype=object)

#: Faults of a turn, as coded with its role: role + 4 * fault.
SOUND, BLANK, REPEATED, TRUNCATED = range(4)
#: Stands for the end of a conversation, after its last turn.
END = 16


def _filled(state: int) -> int:
    """The role that may be inserted or given after ``state``."""
    return ASSISTANT if state == USER else USER


def _pack(costs: list[int]) -> int:
    """Costs from the four states, less the smallest, a byte each."""
    least = min(costs)
    return sum(c - least << 8 * s for s, c in enumerate(costs))


@lru_cache(maxsize=100_000)
def _optimal(code: int, later: int) -> tuple[int, tuple[tuple[int, int, int], ...]]:
    """Costs before a turn, given those after it, and the optimal edits there.

    An edit is (state, letter, target): the target is a state before the same
    turn (0 to 3) or after it (4 to 7).
    """
    arcs = [(s, INSERT, _filled(s), INSERT_COST) for s in range(4)]
    if code == END:
        costs = [0, 2 * INSERT_COST, INSERT_COST, 0]
        after = costs
    else:
        role, fault = code % 4, code // 4
        after = [later >> 8 * s & 255 for s in range(4)]
        arcs += [(s, DELETE, 4 + s, DELETE_COST) for s in range(4)]
        if fault in (SOUND, TRUNCATED):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            arcs += [(s, KEEP, 4 + role, extra) for s in MAY_FOLLOW.get(role, ())]
            arcs += [(s, REROLE, 4 + _filled(s), REROLE_COST + extra) for s in range(4)]
        costs = [min(c + after[t - 4] for s, _, t, c in arcs if s == state and t > 3) for state in range(4)]
        for _ in range(2):  # at most two inserts in a row ever pay
            costs = [min(costs[s], INSERT_COST + costs[_filled(s)]) for s in range(4)]
    known = costs + after
    return _pack(costs), tuple((s, e, t) for s, e, t, c in arcs if known[s] == c + known[t])


def _later_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Backward pass: conversations from their last turn to their first, each turn with the costs after it."""
    conversation, costs, fresh = None, 0, True
    for batch in batches:
        later, last = [], []
        for conv_id, code in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            ended = fresh or conv_id != conversation
            if ended:
                conversation, fresh, costs = conv_id, False, _optimal(END, 0)[0]
            later.append(costs)
            last.append(ended)
            costs = _optimal(code, costs)[0]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(later, pa.int64()), pa.array(last, pa.bool_())], ["conv_id", "place", "code", "later", "last"])


def least_edits(source: np.ndarray, letter: np.ndarray, target: np.ndarray, nodes: int) -> np.ndarray:
    """For each node the edit that begins its least string of edits, -1 where none goes on.

    Edits lead from ``source`` to ``target`` nodes and are ordered by source.
    Their rank covers twice as many letters after each round.
    """
    count = len(source)
    starts = np.flatnonzero(np.diff(source, prepend=-1))
    rank, reached = letter.astype(np.int64), target
    while True:
        best = np.full(nodes, -1)
        best[source[starts]] = np.minimum.reduceat(rank * count + np.arange(count), starts) % count
        following = best[reached]
        goes_on = following >= 0
        if not goes_on.any():
            return best
        joined = rank * (rank.max() + 2) + np.where(goes_on, rank[following] + 1, 0)
        rank = np.unique(joined, return_inverse=True)[1]
        reached = np.where(goes_on, reached[following], reached)


def listed_edits(first: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(way, edit) of all edits on the ways that begin with ``first``, by doubled pointers."""
    pointers = [following]
    while (pointers[-1] >= 0).any():
        jump = pointers[-1]
        pointers.append(np.where(jump >= 0, jump[jump], -1))
    at, length = first, np.ones(len(first), dtype=np.int64)
    for k in reversed(range(len(pointers))):
        there = pointers[k][at]
        length += (there >= 0).astype(np.int64) << k
        at = np.where(there >= 0, there, at)
    way = np.repeat(np.arange(len(first)), length)
    step = np.arange(len(way)) - np.repeat(np.cumsum(length) - length, length)
    at = first[way]
    for k, jump in enumerate(pointers):
        at = np.where(step >> k & 1, jump[at], at)
    return way, at


def _chosen_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Forward pass: the edits of each conversation in order, carried on from batch to batch."""
    state = START
    for batch in batches:
        if not batch.num_rows:
            continue
        code, later = (batch.column(k).to_numpy() for k in (2, 3))
        last = np.flatnonzero(batch.column(4).to_numpy(zero_copy_only=False))
        row = np.insert(np.arange(len(code)), last + 1, last)  # the end follows the last turn and goes by its place
        code, later = np.insert(code, last + 1, END), np.insert(later, last + 1, 0)
        kinds, kind = np.unique(later * 32 + code, return_inverse=True)
        options = [_optimal(int(k) % 32, int(k) // 32)[1] for k in kinds]
        width = max(map(len, options))
        table = np.full((len(kinds), width, 3), -1)
        for into, edits in zip(table, options):
            into[: len(edits)] = sorted(edits)
        laid = table[kind]
        at, nth = np.nonzero(laid[:, :, 0] >= 0)
        edits = laid[at, nth]
        source, letter, target = 4 * at + edits[:, 0], edits[:, 1], 4 * at + edits[:, 2]
        best = least_edits(source, letter, target, 4 * len(code) + 4)

        ends = np.flatnonzero(code == END)
        begins = np.concatenate([[0], ends + 1])
        begins = begins[begins < len(code)]
        entered = 4 * begins + START
        entered[0] += state
        way, edit = listed_edits(best[entered], best[target])
        open_end = code[-1] != END
        state = int(target[edit[-1]] % 4) if open_end else START
        place = row[at[edit]]
        given = np.where((letter[edit] == INSERT) | (letter[edit] == REROLE), target[edit] % 4, START)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).take(pa.array(place)),
                batch.column(1).take(pa.array(place)),
                pa.array(np.arange(len(edit)), pa.int64()),
                pa.array(np.array(list(LETTERS), dtype=object)[letter[edit]], pa.string()),
                pa.array(ROLES[given], pa.string()),
            ],
            ["conv_id", "place", "step", "edit", "given"],
        )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit of every conversation: (conv_id, place, step, edit, turn, role, text, given, fault, copies).

    Read by (place, step), the rows with edit K, R or I are the repaired
    conversation: the turn as it was, with the role ``given``, or an inserted
    empty turn of the role ``given``. Rows with edit D are the turns left out.

    Turns go by number, null first, then role and text; null roles and texts
    count as empty. Equal rows of a turn are one row with their number in
    ``copies``: all but the first are repeats and left out. ``fault`` is 1 for
    blank turns, 2 for those whose role and text came before, 3 for those that
    do not end with a full stop, question or exclamation mark, else 0. An empty
    table gives no rows.
    """
    spark = turns.sparkSession
    word = r"[^\x20\x09-\x0D]"
    columns = "conv_id", "turn", "role", "text"
    rows = turns.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in columns[2:]))
    rows = rows.groupBy(*columns).agg(F.count("*").alias("copies"))
    # ranges rather than groups, so that a long conversation is spread over many tasks
    ordered = rows.repartitionByRange(shuffle_width(rows), "conv_id", "turn", "role", F.substring("text", 1, 50)).sortWithinPartitions(*columns)
    ordered = materialize(ordered.withColumn("place", F.monotonically_increasing_id()), job_dir(spark, "conversations"))

    first = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = (
        F.when(~F.col("text").rlike(word), BLANK)
        .when(F.col("first").isNull(), REPEATED)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
        .otherwise(SOUND)
    )
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(START)
    judged = ordered.join(first, "place", "left").withColumn("fault", fault)

    codes = judged.select("conv_id", "place", (role + 4 * F.col("fault")).cast("long").alias("code"))
    key = codes.schema["conv_id"].dataType.simpleString()
    backward = codes.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("place"))
    costed = backward.mapInArrow(_later_costs, f"conv_id {key}, place bigint, code bigint, later bigint, last boolean")
    forward = costed.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    edits = forward.mapInArrow(_chosen_edits, f"conv_id {key}, place bigint, step bigint, edit string, given string")
    inserted = F.col("edit") == LETTERS[INSERT]
    return edits.join(judged.drop("conv_id", "first"), "place").select(
        "conv_id", "place", "step", "edit", "turn", "role", F.when(inserted, "").otherwise(F.col("text")).alias("text"), "given", "fault", "copies"
    )


class _Audit:
    """What is known of a conversation after some of its edits."""

    def __init__(self, conv_id):
        self.conv_id, self.text, self.letters = conv_id, hashlib.sha256(), []
        self.faults = [0] * 4
        self.illegal = self.cost = self.turns = 0
        self.first_turn = self.last_turn = self.initial = None
        self.written = False

    def add(self, edit, turn, role, text, given, fault, copies) -> None:
        self.letters.append(edit)
        if edit == "I":
            self.cost += INSERT_COST
        else:
            self.letters.append("D" * (copies - 1))
            self.cost += DELETE_COST * (copies - 1) + {"D": DELETE_COST, "R": REROLE_COST, "K": 0}[edit]
            self.cost += TRUNCATED_COST * (fault == TRUNCATED and edit != "D")
            self.faults[fault] += 1
            self.faults[BLANK if fault == BLANK else REPEATED] += copies - 1
            if self.initial is not None:
                self.illegal += self.initial + role[:1] not in ("su", "ua", "au")
            self.illegal += copies - 1
            self.initial = role[:1]
            if turn is not None and turn != self.last_turn:
                self.turns += 1
                self.first_turn = turn if self.first_turn is None else self.first_turn
                self.last_turn = turn
        if edit != "D":
            self.text.update(b"\n" * self.written + (given or role).encode() + b":" + text)
            self.written = True

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *self.faults[1:], self.illegal, self.cost, "".join(self.letters), self.text.hexdigest()


AUDIT = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"


def audit_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conv_id of ``conversations``: its faults, the cost and letters of its edits, and a digest of the repaired text.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose
    roles may not follow each other. Conversations without a turn have zeros
    and an empty text. A digest reads its conversation in order, so each one
    streams through one task, which holds no more than its letters.
    """
    edits = repair_conversations(turns)
    key = edits.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", *(f.split()[0] for f in AUDIT.split(", "))]
    types = [None, *[pa.int64()] * 6, pa.string(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, id_type = None, None

        def finished(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t or id_type) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            id_type, rows = batch.column(0).type, []
            for conv_id, *edit in zip(*(c.to_pylist() for c in batch.columns)):
                if audit is None or audit.conv_id != conv_id:
                    if audit:
                        rows.append(audit.row())
                    audit = _Audit(conv_id)
                audit.add(*edit)
            if rows:
                yield finished(rows)
        if audit:
            yield finished([audit.row()])

    in_order = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    in_order = in_order.select("conv_id", "edit", "turn", "role", F.col("text").cast("binary"), "given", "fault", "copies")
    audits = in_order.mapInArrow(run, f"conv_id {key}, {AUDIT}").withColumnRenamed("conv_id", "id")
    known = conversations.select("conv_id").distinct()
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return known.join(audits, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(
        "conv_id", *(F.coalesce(F.col(n), F.lit(empty.get(n, 0))).alias(n) for n in names[1:])
    )
