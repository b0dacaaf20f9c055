"""Repairs the turn structure of conversations by the cheapest edits, with an audit of them.

A repaired conversation is empty, or an optional system message and then one or
more pairs of a user and an assistant message.  Every message is kept, given
the other role, or deleted, and empty messages may be inserted; each edit has a
cost.  Among equally cheap repairs the one whose audit, a letter per edit, comes
first in ASCII order is taken.

The search keeps the best audit for each state of the turn structure.  These
audits share their prefixes as linked nodes.  Equal prefixes are one node: a
rolling hash finds it and its parent and letter confirm it.  Each node knows its
ancestors at distances of powers of two, so the first difference of two long
audits takes few steps to find.  What all remaining audits begin with is
settled: its messages leave memory, so a conversation may be of any length.  A
run of messages that must all be deleted is one node.

Messages are taken by turn (null first), then role, then text.  A null role or
text counts as one space.  A null conv_id is a conversation of its own.  Rows
that repeat are duplicates.  An empty table gives no rows; other columns fall
away.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectra.llm.texts import arrow_schema, record_batch

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

#: How far a repaired conversation is: nothing yet, or what its last message is.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that may follow in each state, and the state after it; a system message may also start.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}

WHITE = " \t\n\v\f\r"
PRIME, BASE = (1 << 61) - 1, 1_000_003

REPORT = ("conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")
MESSAGES = "conv_id {id}, place long, role string, text string"


class Audits:
    """Strings of edits as nodes that share their prefixes; node 0 is the empty string.

    A node adds one edit's letter, or a run of deletions.
    """

    def __init__(self) -> None:
        self.parent, self.letter, self.depth, self.hash = [0], [""], [0], [0]
        self.above: list[list[int]] = [[]]  # the ancestors 1, 2, 4, ... letters before
        self.known: dict[int, list[int]] = {}

    def extend(self, node: int, letter: str) -> int:
        """The node of this string and one more edit."""
        code = (self.hash[node] * BASE + ord(letter[0])) % PRIME
        same = self.known.setdefault(code, [])
        for other in same:
            if self.parent[other] == node and self.letter[other] == letter:
                return other
        new = len(self.parent)
        same.append(new)
        self.parent.append(node)
        self.letter.append(letter)
        self.depth.append(self.depth[node] + 1)
        self.hash.append(code)
        above = [node]
        while len(self.above[above[-1]]) >= len(above):
            above.append(self.above[above[-1]][len(above) - 1])
        self.above.append(above)
        return new

    def less(self, a: int, b: int) -> bool:
        """Whether string ``a`` comes before string ``b``."""
        size_a, size_b = self.depth[a], self.depth[b]
        a, b = self._first(a, min(size_a, size_b)), self._first(b, min(size_a, size_b))
        if a == b:
            return size_a < size_b
        for k in reversed(range(len(self.above[a]))):
            if k < len(self.above[a]) and self.above[a][k] != self.above[b][k]:
                a, b = self.above[a][k], self.above[b][k]
        return self.letter[a] < self.letter[b]

    def _first(self, node: int, size: int) -> int:
        while (extra := self.depth[node] - size) > 0:
            node = self.above[node][extra.bit_length() - 1]
        return node

    def edits(self, node: int) -> list[str]:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.parent[node]
        return letters[::-1]


class Repair:
    """One conversation, message by message."""

    def __init__(self, conv_id: object, keep_messages: bool = False):
        self.conv_id = conv_id
        self.first_turn = self.last_turn = None
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.initial: str | None = None
        self.audits, self.best = Audits(), {START: (0, 0)}
        self._insert()
        self.waiting: list[tuple[str, str] | None] = []  # messages whose edit isn't settled; None for a run to delete
        self.gone = 0  # messages to delete since the last other one
        self.check_at = 256
        self.audit: list[str] = []
        self.state, self.place, self.digest = START, 0, hashlib.sha256()
        self.messages: list[tuple] | None = [] if keep_messages else None

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        initial = role[:1]
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        said = text.rstrip(WHITE)
        blank, cut = not said, bool(said) and said[-1] not in ".!?"
        self.blank += blank
        self.duplicate += repeated and not blank
        self.truncated += cut and not repeated
        if blank or repeated:
            self.gone += 1
            return
        self._delete_run()
        self.waiting.append((role, text))
        self._edit(initial, TRUNCATED_COST if cut else 0)
        if len(self.waiting) >= self.check_at:
            self._settle([self.audits.edits(node) for _, node in self.best.values()])
            self.check_at = 256 + 2 * len(self.waiting)

    def _delete_run(self) -> None:
        """Delete the messages that no repair keeps.  Nothing is inserted among them: after them it comes first in order."""
        if self.gone:
            run, cost = DELETE * self.gone, DELETE_COST * self.gone
            self.best = {state: (old + cost, self.audits.extend(node, run)) for state, (old, node) in self.best.items()}
            self._insert()
            self.waiting.append(None)
            self.gone = 0

    def _offer(self, best: dict, state: int, cost: int, node: int, letter: str) -> None:
        """Take ``node`` and ``letter`` as the state's audit if that is cheaper, or as cheap and earlier."""
        if (old := best.get(state)) is None or cost < old[0]:
            best[state] = cost, self.audits.extend(node, letter)
        elif cost == old[0]:
            new = self.audits.extend(node, letter)
            if self.audits.less(new, old[1]):
                best[state] = cost, new

    def _edit(self, initial: str, extra: int) -> None:
        before, self.best = self.best, {}
        for state, (cost, node) in before.items():
            self._offer(self.best, state, cost + DELETE_COST, node, DELETE)
            if (kept := KEPT.get((state, initial))) is not None:
                self._offer(self.best, kept, cost + extra, node, KEEP)
            self._offer(self.best, NEXT[state], cost + extra + REROLE_COST, node, REROLE)
        self._insert()
        # Whatever may follow an empty repair or a lone system message may follow an assistant message, too, but for
        # a system message, which can be deleted.  States that can't win any more would keep all messages waiting.
        if ASSISTANT in self.best:
            limit = self.best[ASSISTANT][0]
            for state, more in ((START, DELETE_COST), (SYSTEM, 0)):
                if state in self.best and self.best[state][0] > limit + more:
                    del self.best[state]

    def _insert(self) -> None:
        for _ in range(2):  # two inserted messages lead from any state to both others
            for state, (cost, node) in list(self.best.items()):
                self._offer(self.best, NEXT[state], cost + INSERT_COST, node, INSERT)

    def _settle(self, audits: list[list[str]]) -> None:
        """Carry out the edits that all audits begin with, and forget their messages and nodes."""
        settled = commonprefix(audits)
        done = 0
        for letter in settled:
            message = None
            if letter != INSERT:
                message, done = self.waiting[done], done + 1
            if letter[0] == DELETE:
                continue
            if letter == KEEP:
                role, text = message
                self.state = KEPT[self.state, role[:1]]
            else:
                self.state = NEXT[self.state]
                role, text = ROLE[self.state], message[1] if message else ""
            self.digest.update(("\n" if self.place else "").encode() + f"{role}:{text}".encode())
            if self.messages is not None:
                self.messages.append((self.conv_id, self.place, role, text))
            self.place += 1
        self.audit += settled
        del self.waiting[:done]
        self.audits, old = Audits(), self.best
        self.best = {}
        for (state, (cost, _)), audit in zip(old.items(), audits):
            node = 0
            for letter in audit[len(settled):]:
                node = self.audits.extend(node, letter)
            self.best[state] = cost, node

    def finish(self) -> tuple:
        """The report, after the last message."""
        self._delete_run()
        ends = [self.best[s] for s in (START, ASSISTANT) if s in self.best]
        cost, node = ends[0]
        for other_cost, other in ends[1:]:
            if other_cost < cost or (other_cost == cost and self.audits.less(other, node)):
                cost, node = other_cost, other
        self.best = {ASSISTANT: (cost, node)}
        self._settle([self.audits.edits(node)])
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, "".join(self.audit),
                self.digest.hexdigest())


def _repaired(conversations: DataFrame, schema: str, messages: bool) -> DataFrame:
    """Run a repair over every conversation; its rows reach one task in order, a batch at a time."""
    schema = schema.format(id=conversations.schema["conv_id"].dataType.simpleString())
    arrow = arrow_schema(schema)
    space = F.lit(" ")
    rows = conversations.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    # Repeats are found in a step of its own, in which a long conversation is spread over all tasks.
    alike = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = rows.withColumn("repeated", F.row_number().over(alike) > 1)
    ordered = rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "text", "repeated")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repair, out = None, []
        for batch in batches:
            for conv_id, *message in zip(*(c.to_pylist() for c in batch.columns)):
                if repair is None or conv_id != repair.conv_id:
                    if repair:
                        report = repair.finish()
                        out += repair.messages if messages else [report]
                    repair = Repair(conv_id, messages)
                repair.add(*message)
            if messages and repair:
                out += repair.messages
                repair.messages = []
            if out:
                yield record_batch(out, arrow)
                out = []
        if repair:
            report = repair.finish()
            if out := repair.messages if messages else [report]:
                yield record_batch(out, arrow)

    return ordered.mapInArrow(run, schema)


def repair_reports(conversations: DataFrame) -> DataFrame:
    """A row per conversation: its faults, the cost and audit of its repair, and the repaired text's SHA-256.

    ``gaps`` counts turn numbers missing between the first and the last.
    Every message counts for its first fault: ``blank``, ``duplicate`` (of an
    earlier one) or ``truncated`` (no end mark).  ``illegal`` counts neighbours
    whose roles may not follow each other.
    """
    return _repaired(conversations, REPORT, messages=False)


def repaired_messages(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the messages of every repaired conversation, numbered from 0."""
    return _repaired(conversations, MESSAGES, messages=True)
