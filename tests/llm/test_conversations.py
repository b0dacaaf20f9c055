"""Conversation repair against trying every repair.  All messages are made up for the test."""

import hashlib
import random

from inspectra.llm import conversations as c

SCHEMA = "conv_id long, turn long, role string, text string, audit int"


def cheapest(rows):
    """(cost, audit) over all repairs of (role initial, must go, truncated) rows, with at most three inserted messages."""
    best = None
    waiting = [(0, c.START, 0, "")]
    while waiting:
        i, state, cost, audit = waiting.pop()
        if best and cost > best[0]:
            continue
        if i == len(rows) and state in (c.START, c.ASSISTANT) and (best is None or (cost, audit) < best):
            best = cost, audit
        if len(audit) - i < 3:
            waiting.append((i, c.NEXT[state], cost + 5, audit + "I"))
        if i < len(rows):
            initial, gone, cut = rows[i]
            waiting.append((i + 1, state, cost + 2, audit + "D"))
            if not gone:
                waiting.append((i + 1, c.NEXT[state], cost + 1 + 5 * cut, audit + "R"))
                if (state, initial) in c.KEPT:
                    waiting.append((i + 1, c.KEPT[state, initial], cost + 5 * cut, audit + "K"))
    return best


def test_audits_are_the_cheapest_and_first_in_order():
    draw = random.Random(3)
    for _ in range(1500):
        rows = [(draw.choice(["system", "user", "user", "assistant", "assistant", " ", "tool"]), draw.choice(["", f"a{i}.", f"b{i}.", f"c{i}"]))
                for i in range(draw.randint(0, 7))]
        repair = c.Repair(1)
        for i, (role, text) in enumerate(rows):
            repair.add(i, role, text, False)
            if draw.random() < 0.5:
                repair._settle([repair.audits.edits(node) for _, node in repair.best.values()])
        assert repair.finish()[6:8] == cheapest([(r[:1], not t, t[-1:].isdigit()) for r, t in rows]), rows


def test_long_conversations_keep_few_messages_waiting():
    draw, repair, most = random.Random(1), c.Repair(1), 0
    for i in range(20_000):
        repair.add(i, draw.choice(["user", "assistant"]), f"message {i}.", draw.random() < 0.1)
        most = max(most, len(repair.waiting))
    assert most < 1000 and len(repair.finish()[7]) >= 20_000


def test_repair_takes_odd_rows_in_order(spark):
    rows = [(1, 2, "user", "How so?"), (1, 1, "assistant", "Hello."), (1, 0, "user", "Hi."), (1, None, None, None), (1, 2, "user", "How so?"),
            (1, 5, "assistant", "Because"), (2, None, "user", " "), (None, 0, "user", "Hi."), (None, 1, "assistant", "Yes!")]
    frame = spark.createDataFrame([(*r, 7) for r in rows], SCHEMA).repartition(3)
    found = {r.conv_id: r for r in c.repair_reports(frame).collect()}
    one = found[1]
    # In order: blank, Hi., Hello., How so?, its repeat, and an answer that breaks off.
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 1, 1, 1, 2, 8, "DKKDDD")
    assert one.repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Hello.").hexdigest()
    assert (found[2].gaps, found[2].blank, found[2].audit, found[None].audit) == (0, 0, "D", "KK")
    messages = sorted((r.place, r.role, r.text) for r in c.repaired_messages(frame).where("conv_id = 1").collect())
    assert messages == [(0, "user", "Hi."), (1, "assistant", "Hello.")]
    assert c.repair_reports(frame.limit(0)).count() == 0 and c.repaired_messages(frame.where("conv_id = 2")).count() == 0
