"""Cheapest repair of damaged conversations, with an audit of every edit.

A repaired conversation is empty, or an optional system turn followed by user
and assistant turns in alternation.  Rows are kept (K), given the role that is
due (R) or deleted (D), and empty turns are inserted (I).  Of all cheapest
repairs, the one with the least audit -- its edits' letters in order -- is made.

Costs are worked out from the end of each conversation.  The edits that lie on
cheapest repairs are arcs between nodes (row, role of the turn before).  Nodes
are ranked by the least audit that starts there, over 1, 2, 4, ... letters, each
time by joining a node's rank with that of the node which its doubled pointer
reaches.  The ranks select every node's arc, and the pointers, doubled again
over the selected arcs, give all letters of the path at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutpoint.sources.shared import shared_dir

#: The edits in the order of their letters, and what they cost; keeping or reroling a truncated row costs one more.
LETTERS, COSTS = "DIKR", {"D": 3, "I": 2, "K": 0, "R": 2}

#: The digest of a conversation without turns.
NOTHING_SHA256 = hashlib.sha256().hexdigest()

# States and initials: 0 start (or any other role), 1 system, 2 user, 3 assistant.
_INITIALS = "-sua"
_DUE = np.array([2, 2, 3, 2])
_AFTER = {(0, 1), (0, 2), (1, 2), (2, 3), (3, 2)}
_NEVER = 1 << 40
# A row's kind: its role's initial, plus 4 if it is truncated; 8 if it must go.
_GONE = 8
_KEEP = np.array([[kind // 4 if (state, kind % 4) in _AFTER and kind < _GONE else _NEVER for state in range(4)] for kind in range(9)])
_REROLE = np.array([COSTS["R"] + kind // 4 if kind < _GONE else _NEVER for kind in range(9)])
#: What it costs to end a conversation after each state: the turns that are still due.
_END = np.array([0, 4, 2, 0])


def _row_costs(after: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Cost to the end from before each row, by state, given the cost from after it."""
    kept = after[np.arange(len(kinds)), kinds % 4][:, None]
    edited = np.minimum(np.minimum(after + COSTS["D"], _KEEP[kinds] + kept), _REROLE[kinds][:, None] + after[:, _DUE])
    return np.minimum(np.minimum(edited, edited[:, _DUE] + COSTS["I"]), edited[:, _DUE[_DUE]] + 2 * COSTS["I"])


def _costs(kinds: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Cost to the end from each row and state; every piece has one more row at its end, which costs ``ends``."""
    costs = np.empty((len(kinds), 4), np.int64)
    costs[starts + sizes] = ends
    longest_first = np.argsort(-sizes, kind="stable")
    open_ = np.searchsorted(-sizes[longest_first], -np.arange(sizes.max()), "left")
    for i in range(sizes.max() - 1, -1, -1):
        rows = starts[longest_first[: open_[i]]] + i
        costs[rows] = _row_costs(costs[rows + 1], kinds[rows])
    return costs


def _least_audits(kinds: np.ndarray, starts: np.ndarray, sizes: np.ndarray, costs: np.ndarray) -> list[list[str]]:
    """The least audit of each piece, from each of the four states before it."""
    row, state = np.repeat(np.arange(len(kinds)), 4), np.tile(np.arange(4), len(kinds))
    below, last = np.minimum(row + 1, len(kinds) - 1), np.zeros(len(kinds), bool)
    last[starts + sizes] = True
    heads = np.stack([4 * below + state, 4 * row + _DUE[state], 4 * below + kinds[row] % 4, 4 * below + _DUE[state]], 1)
    spent = np.stack([np.full(len(row), COSTS["D"]), np.full(len(row), COSTS["I"]), _KEEP[kinds[row], state], _REROLE[kinds[row]]], 1)
    cheapest = spent + costs.ravel()[heads] == costs.ravel()[:, None]
    ended, nodes = last[row], np.arange(len(row))

    def doubled(arcs: np.ndarray) -> Iterator[np.ndarray]:
        """Pointers over 1, 2, 4, ... arcs, until all have reached an end."""
        reach = np.where(ended, nodes, heads[nodes, arcs])
        while True:
            yield reach
            if ended[reach].all():
                return
            reach = reach[reach]

    first = cheapest.argmax(1)
    ranks = np.where(ended, 0, first + 1)
    for reach in doubled(first):
        ranks = np.unique(ranks * (len(nodes) + 5) + ranks[reach], return_inverse=True)[1]
    order = np.where(cheapest, np.arange(4) * len(nodes) + ranks[heads], 4 * len(nodes))
    arcs = order.argmin(1)

    pointers = list(doubled(arcs))
    steps = (~ended).astype(np.int64)
    for reach in pointers:
        steps = steps + steps[reach]
    entries = (4 * starts[:, None] + np.arange(4)).ravel()
    lengths = steps[entries]
    cuts = np.concatenate([[0], np.cumsum(lengths)])
    place, at = np.arange(cuts[-1]) - np.repeat(cuts[:-1], lengths), np.repeat(entries, lengths)
    for i, reach in enumerate(pointers):
        at = np.where(place >> i & 1, reach[at], at)
    audit = np.frombuffer(LETTERS.encode(), np.uint8)[arcs[at]].tobytes().decode()
    audits = [audit[a:b] for a, b in zip(cuts, cuts[1:])]
    return [audits[i : i + 4] for i in range(0, len(audits), 4)]


def _plan(piece_rows: int):
    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come from each conversation's end to its start (position 1); long conversations are cut into pieces."""
        end = _END  # cost after the piece that comes next

        def pieces(rows: pa.Table) -> pa.RecordBatch:
            nonlocal end
            position, kinds = (rows.column(c).to_numpy()[::-1] for c in ("position", "kind"))
            starts = np.flatnonzero(np.concatenate([[True], position[1:] == 1]))
            sizes = np.diff(np.append(starts, len(position)))
            ends = np.tile(_END, (len(starts), 1))
            ends[-1] = end
            padded = np.insert(kinds, starts[1:], 0)
            padded, begins = np.append(padded, 0), starts + np.arange(len(starts))
            costs = _costs(padded, begins, sizes, ends)
            audits = _least_audits(padded, begins, sizes, costs)
            end = _END if position[0] == 1 else costs[0]
            return pa.RecordBatch.from_arrays([
                rows.column("conv_id").combine_chunks().take(pa.array(len(position) - 1 - starts)),
                pa.array(position[starts]),
                pa.array(audits, pa.list_(pa.string())),
            ], ["conv_id", "position", "audits"])

        waiting, n = [], 0
        for batch in batches:
            for i in range(0, batch.num_rows, piece_rows):
                waiting.append(batch.slice(i, piece_rows))
                n += waiting[-1].num_rows
                if n >= piece_rows:
                    yield pieces(pa.Table.from_batches(waiting))
                    waiting, n = [], 0
        if n:
            yield pieces(pa.Table.from_batches(waiting))

    return plan


_EDITS = "conv_id long, turn long, role string, text string, fault string, edit string, new_role string"
_NAMES = ["conv_id", "turn", "role", "text", "fault", "edit", "new_role"]
_TYPES = [pa.int64(), pa.int64(), *[pa.string()] * 5]


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in order, each piece's audits before its first row."""
    roles = [None, "system", "user", "assistant"]
    state, letters, conversation = 0, iter(""), None

    def inserted() -> tuple:
        nonlocal state
        state = int(_DUE[state])
        return (conversation, None, None, "", None, "I", roles[state])

    def closing() -> list[tuple]:
        return [inserted() for _ in range(int(_END[state]) // COSTS["I"])]

    for batch in batches:
        done = []
        for conv_id, position, turn, role, text, fault, kind, audits in zip(*(c.to_pylist() for c in batch.columns)):
            if audits is not None:
                if position == 1:
                    done += closing()
                    state, conversation = 0, conv_id
                letters = iter(audits[state])
                continue
            while (edit := next(letters)) == "I":
                done.append(inserted())
            if edit == "K":
                state = kind % 4
            elif edit == "R":
                state = int(_DUE[state])
            done.append((conv_id, turn, role, text, fault, edit, {"K": role, "R": roles[state], "D": None}[edit]))
        yield _batch(done, _NAMES, _TYPES)
    yield _batch(closing(), _NAMES, _TYPES)


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)


def _fault(text: Column, seen: Column) -> Column:
    """A row's first fault: blank, said before in the same role, or not ended by a full stop, exclamation or question mark."""
    trimmed = F.rtrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", "blank").when(seen > 1, "duplicate").when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated")


def repair_conversations(turns: DataFrame, piece_rows: int = 65_536) -> DataFrame:
    """Every edit of the cheapest repair of each conversation, in order.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.
    Returns conv_id, turn, role and text (of an inserted turn: only an empty
    text), fault (blank, duplicate, truncated or null), edit and new_role (null
    if deleted).  Blank and duplicate rows are always deleted.  Rows are taken
    by turn, missing turns first, equal turns by role and text.  A missing text
    is blank, a missing role is no role, and a missing conv_id is one
    conversation.  A conversation is streamed through one task in pieces of
    ``piece_rows`` rows, so it may be of any length.
    """
    spark = turns.sparkSession
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("said", F.md5(F.concat("role", F.lit("\n"), "text").cast("binary"))).repartition("conv_id")
    by_turn = F.col("turn").asc_nulls_first()
    rows = rows.withColumn("seen", F.row_number().over(Window.partitionBy("conv_id", "said").orderBy(by_turn)))
    rows = rows.withColumn("position", F.row_number().over(Window.partitionBy("conv_id").orderBy(by_turn, "role", "said", "seen")).cast("long"))
    rows = rows.withColumn("fault", _fault(F.col("text"), F.col("seen")))
    initial = F.greatest(F.instr(F.lit(_INITIALS), F.left("role", F.lit(1))), F.lit(1)) - 1
    kind = F.when(F.col("fault").isin("blank", "duplicate"), _GONE).otherwise(initial + F.when(F.col("fault").isNull(), 0).otherwise(4))
    rows = rows.select("conv_id", "position", "turn", "role", "text", "fault", kind.cast("long").alias("kind"))
    folder = shared_dir(spark, "turns")
    rows.write.parquet(folder)
    rows = spark.read.schema(rows.schema).parquet(folder)

    backwards = rows.select("conv_id", "position", "kind").repartition("conv_id").sortWithinPartitions("conv_id", F.desc("position"))
    plans = backwards.mapInArrow(_plan(piece_rows), "conv_id long, position long, audits array<string>")
    both = rows.unionByName(plans, allowMissingColumns=True).repartition("conv_id")
    return both.sortWithinPartitions("conv_id", "position", F.col("audits").isNull()).mapInArrow(_apply, _EDITS)


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`, whose rows must still be together and in order.

    Returns conv_id, gaps (turn numbers that are missing between the first and
    the last), the number of blank, duplicate and truncated rows, illegal
    (neighbouring rows whose roles do not follow each other), cost, audit, and
    repaired_sha256 of the repaired turns, written ``role:text`` on lines.
    """
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    types = [*[pa.int64()] * 7, pa.string(), pa.string()]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = None
        for batch in batches:
            done = []
            for conv_id, turn, role, text, fault, edit, new_role in zip(*(c.to_pylist() for c in batch.columns)):
                if one is None or one.conv_id != conv_id:
                    done += [one.row()] if one else []
                    one = _Summary(conv_id)
                one.add(turn, role, text, fault, edit, new_role)
            yield _batch(done, names, types)
        yield _batch([one.row()] if one else [], names, types)

    return edits.mapInArrow(summarise, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


class _Summary:
    """Running figures of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.first, self.turn, self.distinct = conv_id, None, None, 0
        self.faults, self.illegal, self.cost = dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0
        self.role, self.audit, self.lines, self.repaired = None, [], 0, hashlib.sha256()

    def add(self, turn: int | None, role: str | None, text: str, fault: str | None, edit: str, new_role: str | None) -> None:
        self.audit.append(edit)
        self.cost += COSTS[edit] + (fault == "truncated" and edit != "D")
        if edit != "I":
            if turn is not None and turn != self.turn:
                self.first, self.turn, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1
            if fault:
                self.faults[fault] += 1
            self.illegal += self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au")
            self.role = role
        if edit != "D":
            self.repaired.update(f"{chr(10) if self.lines else ''}{new_role}:{text}".encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.distinct if self.distinct else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.repaired.hexdigest())
