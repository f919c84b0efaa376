"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system message followed by pairs of a user and an
assistant message. Rows can be kept, deleted, given the other role, and missing messages can be
inserted; blank rows and repeats of an earlier row must go. Which edits are cheapest is a dynamic
program over the rows whose state is what the repaired conversation ended with so far.

Each conversation reaches one task as a sorted stream that holds its rows twice: first last to
first and without text, then first to last with text. The program runs over the first pass, from
the end to the start, and keeps one small number per row that says what to do from each state. The
second pass follows these numbers and lets the texts through. So the state is carried from one
Arrow batch to the next, no conversation is held in memory, and the numbers of giant conversations
are packed into compressed blocks.

Odd input: a null text is blank and a null role is an unknown role. A null conversation id is a
conversation of its own. Rows are taken by turn, null turns first, and rows of the same turn by role
and text, so the result doesn't depend on how the table is stored. Other columns are ignored. An
empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import zlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from featurelens.llm.expressions import WHITE_SPACE
from featurelens.session import ensure_importable

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Added where a message that was cut off stays.
TRUNCATED_COST = 5
FAULTS = ("", "blank", "duplicate", "truncated")
#: What the repaired conversation ended with so far: nothing, or a message of this role.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = (None, "system", "user", "assistant")
#: Inserts that each state still needs at the end, as (edit, role) pairs.
AT_END = ((), ((INSERT, USER), (INSERT, ASSISTANT)), ((INSERT, ASSISTANT),), ())
#: Decisions kept as plain numbers; beyond, they are packed.
BLOCK = 1 << 20

LOG = "step long, edit string, fault string, turn {turn}, role string, new_role string, text string"


class Planner:
    """Cheapest edits of one conversation: takes its rows last to first, then gives the edits first to last.

    A row's kind is ``4 * fault + role``: the place of its fault in ``FAULTS``, and its role
    (0 for unknown ones). Of equally cheap plans, the one whose edits spell the least string wins.
    """

    #: (costs from each state on, kind of row) -> (costs with the row, what all of them grew by, number of the decision)
    steps: dict[tuple, tuple] = {}
    #: Per decision: for each state, the (edit, role) pairs made at that row and the state after them.
    decisions: list[list[tuple]] = []

    def __init__(self) -> None:
        self.costs = tuple(len(edits) * COST[INSERT] for edits in AT_END)
        self.state, self.recent, self.packed = NOTHING, array("H"), []

    @classmethod
    def _step(cls, costs: tuple[int, ...], kind: int) -> tuple:
        fault, role = FAULTS[kind // 4], kind % 4
        best = []
        for state in range(4):
            options = [(COST[DELETE] + costs[state], [(DELETE, NOTHING)], state)]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED_COST if fault == "truncated" else 0
                for target in (USER, ASSISTANT):
                    other = USER + ASSISTANT - target
                    insert = [] if (target == ASSISTANT) == (state == USER) else [(INSERT, other)]
                    edits = [*insert, (KEEP if role == target else REROLE, target)]
                    options.append((sum(COST[e] for e, _ in edits) + extra + costs[target], edits, target))
                if role == SYSTEM and state == NOTHING:
                    options.append((extra + costs[SYSTEM], [(KEEP, SYSTEM)], SYSTEM))
            best.append(min(options))
        least = min(cost for cost, *_ in best)
        cls.decisions.append([(edits, after) for _, edits, after in best])
        return tuple(cost - least for cost, *_ in best), len(cls.decisions) - 1

    def add(self, kind: int) -> None:
        """Take the row before the ones seen so far."""
        step = self.steps.get((self.costs, kind))
        if step is None:
            step = self.steps[self.costs, kind] = self._step(self.costs, kind)
        self.costs, decision = step
        self.recent.append(decision)
        if len(self.recent) == BLOCK:
            self.packed.append(zlib.compress(self.recent.tobytes(), 1))
            self.recent = array("H")

    def next(self) -> list[tuple[str, int]]:
        """Edits at the next row, with the inserts before it, and behind it if it is the last."""
        if not self.recent:
            self.recent = array("H", zlib.decompress(self.packed.pop()))
        edits, self.state = self.decisions[self.recent.pop()][self.state]
        return edits if self.recent or self.packed else [*edits, *AT_END[self.state]]


def _twice(conversations: DataFrame) -> DataFrame:
    """Each conversation's rows in one partition: last to first without text, then first to last with it."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    equal = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    fault = (F.when(~F.col("text").rlike(f"[^{WHITE_SPACE[1:-2]}]"), 1).when(F.col("copy") > 1, 2)
             .when(~F.col("text").rlike(f"[.!?]{WHITE_SPACE[:-1]}*\\z"), 3).otherwise(0))
    initial = F.coalesce(F.array_position(F.array(*(F.lit(r[0]) for r in ROLES[1:])), F.substring("role", 1, 1)), F.lit(0))
    return (conversations.select("conv_id", "turn", role, text).repartition("conv_id")
            .withColumn("place", F.row_number().over(by_turn).cast("long"))
            .withColumn("copy", F.row_number().over(equal))
            .select("conv_id", "turn", "role", "text", "place", (4 * fault + initial).cast("int").alias("kind"),
                    F.explode(F.array(F.lit(False), F.lit(True))).alias("forward"))
            .withColumn("text", F.when(F.col("forward"), F.col("text")))
            .withColumn("place", F.when(F.col("forward"), F.col("place")).otherwise(-F.col("place")))
            .sortWithinPartitions("conv_id", "forward", "place"))


def repair(conversations: DataFrame) -> DataFrame:
    """Every edit of every conversation, in order: (conv_id, step, edit, fault, turn, role, new_role, text).

    ``edit`` is K(eep), R(erole), D(elete) or I(nsert). The rows that aren't deleted, with
    ``new_role`` and ``text``, are the repaired conversation. Inserted rows have no turn or old
    role, and an empty text. A conversation's rows lie together in one partition, ordered by step.
    """
    ensure_importable(conversations.sparkSession)
    rows = _twice(conversations)
    kind = {c: rows.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planner, planned, step = Planner(), True, 0
        for batch in batches:
            source, own, steps, edits, faults, roles = [], [], [], [], [], []
            for i, (kind, forward) in enumerate(zip(batch.column("kind").to_pylist(), batch.column("forward").to_pylist())):
                if not forward:
                    if planned:
                        planner, planned, step = Planner(), False, 0
                    planner.add(kind)
                    continue
                planned = True
                for edit, role in planner.next():
                    step += 1
                    source.append(i)
                    own.append(None if edit == INSERT else i)
                    steps.append(step)
                    edits.append(edit)
                    faults.append(None if edit == INSERT else FAULTS[kind // 4] or None)
                    # A kept role stays as it is written.
                    roles.append(ROLES[role] if edit != KEEP else "")
            own = pa.array(own, pa.int64())
            old = batch.column("role").take(own)
            new = pa.array(roles, pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id").take(pa.array(source, pa.int64())), pa.array(steps, pa.int64()), pa.array(edits, pa.string()),
                 pa.array(faults, pa.string()), batch.column("turn").take(own), old, pc.if_else(pc.equal(new, ""), old, new),
                 pc.fill_null(batch.column("text").take(own), "")],
                names=["conv_id", "step", "edit", "fault", "turn", "role", "new_role", "text"])

    return rows.mapInArrow(run, f"conv_id {kind['conv_id']}, " + LOG.format(turn=kind["turn"]))


class _Report:
    """Counts and digest of one conversation's edits, taken in order."""

    def __init__(self, conv_id) -> None:
        self.conv_id, self.cost, self.illegal, self.audit = conv_id, 0, 0, []
        self.faults = dict.fromkeys(FAULTS, 0)
        self.first = self.turn = self.initial = None
        self.turns, self.digest, self.separator = 0, hashlib.sha256(), b""

    def add(self, edit: str, fault: str | None, turn: int | None, role: bytes | None, new_role: bytes | None, text: bytes) -> None:
        self.audit.append(edit)
        self.cost += COST[edit]
        if edit != INSERT:
            self.faults[fault or ""] += 1
            self.cost += TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0
            if turn is not None and turn != self.turn:
                self.first = turn if self.first is None else self.first
                self.turn, self.turns = turn, self.turns + 1
            initial = role.decode()[:1]
            self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
            self.initial = initial
        if edit != DELETE:
            self.digest.update(self.separator + new_role + b":" + text)
            self.separator = b"\n"

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *(self.faults[f] for f in FAULTS[1:]), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def report(conversations: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong, what the repair costs, its edits, and a digest of the result.

    ``gaps`` counts the turn numbers missing between the first and last, ``illegal`` the neighbours
    whose roles can't follow each other, ``repaired_sha256`` hashes the repaired ``role:text`` lines.
    """
    log = repair(conversations)
    names = ["gaps", *FAULTS[1:], "illegal", "cost"]
    schema = [("conv_id", to_arrow_type(log.schema["conv_id"].dataType)), *((n, pa.int64()) for n in names),
              ("audit", pa.string()), ("repaired_sha256", pa.string())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_report, done = None, []
        for batch in batches:
            texts = (batch.column(c).cast(pa.binary()).to_pylist() for c in ("role", "new_role", "text"))
            plain = (batch.column(c).to_pylist() for c in ("conv_id", "step", "edit", "fault", "turn"))
            for conv_id, step, *edit in zip(*plain, *texts):
                if step == 1:
                    done += [open_report.row()] if open_report else []
                    open_report = _Report(conv_id)
                open_report.add(*edit)
            yield pa.RecordBatch.from_pylist([dict(zip([n for n, _ in schema], r)) for r in done], pa.schema(schema))
            done = []
        if open_report:
            yield pa.RecordBatch.from_pylist([dict(zip([n for n, _ in schema], open_report.row()))], pa.schema(schema))

    return log.mapInArrow(run, f"conv_id {log.schema['conv_id'].dataType.simpleString()}, " + ", ".join(f"{n} long" for n in names)
                          + ", audit string, repaired_sha256 string")
