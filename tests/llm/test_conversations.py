"""Conversation repair against trying every edit.  All turns are made up for the tests."""

import hashlib
import re

import numpy as np
import pytest

from channelscope.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(turns):
    """Cost, edit letters and repaired turns of the best of all ways, with up to three inserted turns."""
    faults, seen, best = [], set(), (2 * len(turns), "D" * len(turns), [])
    for role, text in turns:
        words = text.strip(conversations.WHITE)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))

    def extend(i, cost, letters, left, inserted):
        nonlocal best
        initials = "".join(role[:1] or "-" for role, _ in left)
        if cost > best[0] or not re.fullmatch("s?(ua)*u?", initials):
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            best = min(best, (cost, letters, left), key=lambda way: way[:2])
        if inserted < 3:
            for role in ("user", "assistant"):
                extend(i, cost + 5, letters + "I", [*left, (role, "")], inserted + 1)
        if i < len(turns):
            (role, text), extra = turns[i], 5 * (faults[i] == "truncated")
            extend(i + 1, cost + 2, letters + "D", left, inserted)
            if faults[i] in (None, "truncated"):
                extend(i + 1, cost + extra, letters + "K", [*left, turns[i]], inserted)
                for other in ("user", "assistant"):
                    extend(i + 1, cost + extra + 1, letters + "R", [*left, (other, text)], inserted)

    extend(0, 0, "", [], 0)
    return faults, best


def test_repairs_are_the_cheapest(spark):
    rng = np.random.default_rng(1)
    roles, texts = ["system", "user", "assistant", "tool", ""], ["Yes.", "No", " \n", "Why? ", "Go on!", "So it is."]
    rows = [(c, t, str(rng.choice(roles, p=[0.2, 0.3, 0.3, 0.1, 0.1])), str(rng.choice(texts))) for c in range(60) for t in range(c % 7)]
    found = {r.conv_id: r for r in conversations.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert set(found) == {row[0] for row in rows}
    for c, report in found.items():
        turns = [row[2:] for row in rows if row[0] == c]
        faults, (cost, letters, left) = cheapest(turns)
        assert (report.cost, report.audit) == (cost, letters)
        assert [report.blank, report.duplicate, report.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert report.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert report.repaired_sha256 == hashlib.sha256("\n".join(map(":".join, left)).encode()).hexdigest()


def test_long_conversations_are_repaired_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(conversations, "SHORTEST_BLOCK", 4)
    names = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}
    codes = "".join(np.random.default_rng(2).choice(list("suuaaUAx-"), 900))
    rows = [(1, i, names.get(c.lower(), "user"), "" if c == "-" else f"{i}{'' if c.isupper() else '.'}") for i, c in enumerate(codes)]
    (report,) = conversations.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()
    edits, _ = conversations.cheapest_edits(codes, conversations.END, True, conversations.NOTHING)
    assert report.audit == "".join(edits)
    assert report.cost == conversations.costs_before(codes, conversations.END)[0][conversations.NOTHING]


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], []),
        ([(None, None, None, None)], [(None, 0, 1, 0, 2, "D")]),
        ([(1, None, "user", "Hi."), (1, 9, "assistant", "x" * 50_000 + "."), (1, 5, "user", "Hi.")], [(1, 3, 0, 1, 2, "KDK")]),
        ([(1, 2, "user", "Hi."), (1, 2, "user", "Hi.")], [(1, 0, 0, 1, 4, "DD")]),
    ],
)
def test_odd_conversations(spark, rows, expected):
    frame = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA + ", place string")
    found = conversations.repair_report(frame).collect()
    assert [(r.conv_id, r.gaps, r.blank, r.duplicate, r.cost, r.audit) for r in found] == expected
