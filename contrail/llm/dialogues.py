"""Repair of damaged conversations by their cheapest edits.

A whole conversation is an optional system turn and then pairs of a user's and an assistant's turn.  Each turn is kept
(K), given the role that is due (R) or deleted (D), and missing turns are inserted (I).  The edits' letters in order
are the conversation's audit.  Among the cheapest repairs, the one with the least audit in ASCII order is taken.

Turns are read as a stream in order, so texts are never gathered.  One task holds a conversation's audit, the digests
of its turns and some arrays over its turns: about half a kilobyte a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from contrail.llm.tables import stored

BLANKS = " \t\n\x0b\f\r"
LEGAL_PAIRS = {"su", "ua", "au"}
DELETE, RENAME, INSERT, TRUNCATED = 2, 1, 5, 5  # costs; keeping a turn is free
LABELS = "-DIKR"  # in ASCII order; the first marks the end of an audit
# What is due: a system turn, the user's turn after it, the assistant's turn, or the next pair's user turn.
LEAD, FIRST, REPLY, PAIR = range(4)
DUE = "suau"
AFTER = (FIRST, REPLY, PAIR, REPLY)
END, DOOMED = ".", "-"
NEVER = 1 << 30
# Turns whose conversations are repaired together.
GROUP = 20_000

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPORT = [*(T.StructField(name, T.LongType()) for name in COUNTS), T.StructField("audit", T.StringType())]


@lru_cache(maxsize=None)
def _step(code: str, after: tuple[int, ...]) -> tuple[int, tuple[int, ...], tuple[int, ...], tuple[int, ...]]:
    """Costs of being at a turn with each role due, given those at the next turn.

    ``code`` is the turn's role initial, in upper case if its text is cut off, ``DOOMED`` if it must be deleted, or
    ``END`` after the last turn.  Returns the least cost, the costs above it, and each state's best arc: its label and
    how many nodes further it leads.  Costs differ by little, so there are few distinct steps and all are remembered.
    """
    arcs: list[list[tuple[int, int, int]]] = [[] for _ in DUE]
    for due, role in enumerate(DUE):
        ahead = 4 + AFTER[due] - due
        if code == END:
            if due == PAIR:
                arcs[due].append((0, 0, 0))
            continue
        arcs[due].append((DELETE + after[due], 1, 4))
        if code != DOOMED:
            extra = after[AFTER[due]] + (TRUNCATED if code.isupper() else 0)
            if code.lower() == role:
                arcs[due].append((extra, 3, ahead))
            if due != LEAD:
                arcs[due].append((extra + RENAME, 4, ahead))
    costs = [min((a[0] for a in options), default=NEVER) for options in arcs]
    for _ in DUE:  # insertions stay at the same turn
        costs = [c if due == LEAD else min(c, INSERT + costs[AFTER[due]]) for due, c in enumerate(costs)]
    for due in (FIRST, REPLY, PAIR):
        arcs[due].append((INSERT + costs[AFTER[due]], 2, AFTER[due] - due))
    best = [min((a[1:] for a in options if a[0] == cost), default=(1, 0)) for options, cost in zip(arcs, costs)]
    low = min(costs)
    return low, tuple(min(c - low, NEVER) for c in costs), tuple(b[0] for b in best), tuple(b[1] for b in best)


def least_audits(conversations: Sequence[str]) -> list[tuple[int, str]]:
    """The cost and audit of each conversation, given as a string of turn codes (see ``_step``).

    The costs are found from the last turn to the first.  Every node (a turn and the role due there) then has one arc
    for the least first letter of its cheapest audits, since a letter always leads to one node.  The nodes are ranked
    by their next 1, 2, 4, ... letters: twice as many letters are a node's own and those of the node that they lead
    to.  Of the two ways to begin, with or without a system turn, the ranks choose among the equally cheap.  The
    doubled pointers then give all nodes of the chosen path at once.
    """
    labels, ahead, firsts, begins = [], [], [], []
    size = 0
    for codes in conversations:
        total, costs, steps = 0, (0,) * 4, []
        for code in END + codes[::-1]:
            low, costs, letters, moves = _step(code, costs)
            total += low
            steps.append((letters, moves))
        for letters, moves in reversed(steps):
            labels.extend(letters)
            ahead.extend(moves)
        firsts.append(size)
        begins.append((total + costs[LEAD], total + costs[PAIR]))
        size += 4 * len(steps)
    letter = np.array(labels, np.int64)
    pointers = [np.arange(size, dtype=np.int32) + np.array(ahead, np.int32)]
    # Insertions never follow one another for long: an audit has at most two more letters than twice the turns.
    lengths = np.array([2 * len(codes) + 3 for codes in conversations])
    rank = letter
    for _ in range(int(lengths.max(initial=1)).bit_length()):
        rank = np.unique(rank * (rank.max() + 1) + rank[pointers[-1]], return_inverse=True)[1]
        pointers.append(pointers[-1][pointers[-1]])

    starts = np.array(
        [
            first + (LEAD if (lead, rank[first + LEAD]) < (pair, rank[first + PAIR]) else PAIR)
            for first, (lead, pair) in zip(firsts, begins)
        ],
        np.int64,
    )
    ends = np.cumsum(lengths)
    node = np.repeat(starts, lengths)
    step = np.arange(len(node)) - np.repeat(ends - lengths, lengths)
    for bit, pointer in enumerate(pointers):
        moved = (step >> bit) & 1 == 1
        node[moved] = pointer[node[moved]]
    letters = np.frombuffer(LABELS.encode(), np.uint8)[letter[node]].tobytes().decode()
    return [
        (min(costs), letters[end - length : end].rstrip(LABELS[0]))
        for costs, end, length in zip(begins, ends.tolist(), lengths.tolist())
    ]


def _stream(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Each id with its rows, from batches sorted by id; only one batch is held."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, itemgetter(0))


def _faults(turns: Iterator[tuple]) -> tuple[list[int], str]:
    """Counts of a conversation's faults, and its turn codes."""
    seen, codes = set(), []
    blank = duplicate = truncated = illegal = distinct = 0
    before = first = latest = None
    for _, turn, role, digest, last in turns:
        initial = (role or "")[:1]
        illegal += before is not None and before + initial not in LEGAL_PAIRS
        before = initial
        if turn != latest:
            first = turn if first is None else first
            latest, distinct = turn, distinct + 1
        code = initial if initial in ("s", "u", "a") else "o"
        if not last:
            blank, code = blank + 1, DOOMED
        elif (role, digest) in seen:
            duplicate, code = duplicate + 1, DOOMED
        elif last not in ".!?":
            truncated, code = truncated + 1, code.upper()
        seen.add((role, digest))
        codes.append(code)
    gaps = latest - first + 1 - distinct if distinct else 0
    return [gaps, blank, duplicate, truncated, illegal], "".join(codes)


def _in_order(turns: DataFrame, id: str, *first: str) -> DataFrame:
    """All turns of a conversation in one task, in order; Spark sorts them on disk if need be."""
    return turns.repartition(F.col(id)).sortWithinPartitions(id, *first, "turn", "role", "_digest")


def _light(turns: DataFrame, id: str, *more: str | Column) -> DataFrame:
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("_digest")
    return turns.select(F.col(id), F.col("turn").cast("long").alias("turn"), "role", digest, *more)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, GROUP)):
        columns = (pa.array(column, field.type) for column, field in zip(zip(*part), schema))
        yield pa.RecordBatch.from_arrays(list(columns), schema=schema)


def audit(turns: DataFrame, id: str = "conv_id") -> DataFrame:
    """Per conversation: its faults, the cost of its cheapest repair, and the audit.

    ``turns`` has ``turn`` (a whole number), ``role`` and ``text``.  Turns are taken in that order, NULLs first; those
    with the same number by role, then by the text's digest.  A turn's first fault counts: ``blank``, ``duplicate``
    (role and text occurred earlier) or ``truncated`` (the text doesn't end with ``.``, ``!`` or ``?``).  Blank and
    duplicate turns must be deleted.  ``gaps`` counts missing turn numbers, ``illegal`` the neighbours whose role
    initials can't follow one another.  A NULL text is blank; a NULL or empty role is never due.  Rows with a NULL id
    form one conversation.  Other columns are ignored, and no turns give no rows.
    """
    last = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS)), F.lit(1)).alias("_last")
    schema = T.StructType([turns.schema[id], *REPORT])
    fields = to_arrow_schema(schema)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solved() -> Iterator[tuple]:
            group, size = [], 0
            for key, rows in chain(_stream(batches), [(None, None)]):
                if rows is not None:
                    group.append((key, *_faults(rows)))
                    size += len(group[-1][2])
                if group and (rows is None or size >= GROUP):
                    audits = least_audits([codes for *_, codes in group])
                    yield from ((key, *counts, *found) for (key, counts, _), found in zip(group, audits))
                    group, size = [], 0

        return _batches(solved(), fields)

    return _in_order(_light(turns, id, last), id).mapInArrow(solve, schema)


def _edited(letters: str, rows: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn that a conversation has after its audit is applied."""
    due = "u"
    for letter in letters:
        role, text = next(rows)[-2:] if letter != "I" else (None, "")
        if letter == "D":
            continue
        if letter != "K":
            role = "assistant" if due == "a" else "user"
        due = "a" if role[0] == "u" else "u"
        yield role, text


def _with_audits(turns: DataFrame, audits: DataFrame, id: str) -> DataFrame:
    """Each conversation's report, then its turns in order."""
    reports = audits.select(F.col(id), F.struct(*(f.name for f in REPORT)).alias("_report"))
    rows = reports.unionByName(_light(turns, id, "text"), allowMissingColumns=True)
    led = _in_order(rows.withColumn("_turn", F.col("_report").isNull()), id, "_turn")
    return led.select(id, "_report", "role", "text")


def repaired_turns(turns: DataFrame, audits: DataFrame, id: str = "conv_id") -> DataFrame:
    """The repaired conversations, their turns numbered from 0; ``audits`` is what ``audit`` found in the same turns."""
    schema = T.StructType([turns.schema[id]]).add("turn", "long").add("role", "string").add("text", "string")
    fields = to_arrow_schema(schema)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edited = ((key, _edited(next(rows)[1]["audit"], rows)) for key, rows in _stream(batches))
        return _batches(((key, n, *turn) for key, turns in edited for n, turn in enumerate(turns)), fields)

    return _with_audits(turns, audits, id).mapInArrow(repair, schema)


def with_repaired_digests(turns: DataFrame, audits: DataFrame, id: str = "conv_id") -> DataFrame:
    """``audits`` with the SHA-256 of each repaired conversation, written as ``role:text`` lines.

    An audit of a conversation without turns is empty and gets the digest of the empty text.
    """
    schema = T.StructType([turns.schema[id], *REPORT]).add("repaired_sha256", "string")
    fields = to_arrow_schema(schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digested() -> Iterator[tuple]:
            for key, rows in _stream(batches):
                report = next(rows)[1]
                total, start = hashlib.sha256(), ""
                for role, text in _edited(report["audit"], rows):
                    total.update(f"{start}{role}:{text}".encode())
                    start = "\n"
                yield (key, *report.values(), total.hexdigest())

        return _batches(digested(), fields)

    return _with_audits(turns, audits, id).mapInArrow(digest, schema)


def repair_report(turns: DataFrame, ids: DataFrame, id: str = "conv_id") -> DataFrame:
    """Faults, audit and repaired digest of every conversation in ``ids``, those without any turn included."""
    audits = audit(turns, id).withColumnRenamed(id, "_id")
    every = ids.select(id).distinct()
    found = every.join(audits, every[id].eqNullSafe(audits["_id"]), "left")
    empty = {f.name: "" if f.name == "audit" else 0 for f in REPORT}
    return with_repaired_digests(turns, stored(found.drop("_id").fillna(empty, list(empty))), id)
