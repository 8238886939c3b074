"""Repairs against all possible edits of short conversations, made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from widewright.llm.conversation_repair import Repair, Turn, repair_conversations, repair_report

ROLES = {"s": "system", "u": "user", "a": "assistant"}


def all_edits(turns):
    """Every way to edit the turns with few insertions per gap: cost, letters and the turns left."""
    gaps = [(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]
    gaps = gaps[:3] if len(turns) > 2 else gaps
    choices = [["K", "user", "assistant", "D"] if t.fault not in ("blank", "duplicate") else ["D"] for t in turns]
    for chosen in itertools.product(*choices):
        for inserted in itertools.product(gaps, repeat=len(turns) + 1):
            cost, letters, left = 0, "", []
            for i in range(len(turns) + 1):
                letters, cost = letters + "I" * len(inserted[i]), cost + 5 * len(inserted[i])
                left += [(role, "") for role in inserted[i]]
                if i == len(turns):
                    break
                turn, edit = turns[i], chosen[i]
                letters += edit if edit in "KD" else "R"
                cost += {"K": 0, "D": 2}.get(edit, 1) + (5 if turn.fault == "truncated" and edit != "D" else 0)
                if edit != "D":
                    left.append((turn.role if edit == "K" else edit, turn.text))
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in left)):
                yield cost, letters, left


def repaired(turns):
    repair = Repair()
    edits = [e for t in turns for e in repair.add(t)] + list(repair.finish())
    cost = sum({"K": 0, "R": 1, "D": 2, "I": 5}[e.letter] + (5 if e.fault == "truncated" and e.letter != "D" else 0) for e in edits)
    return cost, "".join(e.letter for e in edits), [(e.role, e.text) for e in edits if e.role is not None]


@pytest.mark.parametrize("length", [0, 1, 2, 3, 4])
def test_edits_are_the_cheapest_and_first_in_order(length):
    rng = random.Random(length)
    kinds = list(itertools.product(["system", "user", "assistant", "tool", " "], [None, None, "truncated", "blank"]))
    rounds = [kinds] * length if length < 3 else None
    cases = itertools.product(*rounds) if rounds is not None else ([rng.choice(kinds) for _ in range(length)] for _ in range(60 if length == 3 else 12))
    for case in cases:
        turns = [Turn(i, role, f"text {i}", fault) for i, (role, fault) in enumerate(case)]
        assert repaired(turns) == min(all_edits(turns))


def test_long_conversations_keep_few_turns_open():
    rng = random.Random(1)
    for roles in (["user", "assistant"], ["user", "assistant", "system", "tool"]):
        repair, most, emitted = Repair(), 0, 0
        for i in range(5000):
            role = roles[i % len(roles)] if len(roles) < 4 else rng.choice(roles)
            emitted += sum(1 for e in repair.add(Turn(i, role, "x.", rng.choice([None, None, "truncated"]) if len(roles) == 4 else None)) if e.letter != "I")
            most = max(most, len(repair._open))
        assert emitted + sum(1 for e in repair.finish() if e.letter != "I") == 5000
        assert most < 200


def test_report_of_conversations(spark):
    rows = [
        (1, 0, "user", "Hi.", 0), (1, 1, "assistant", "Hello!", 0), (1, 4, "user", "Hi.", 0), (1, 5, "user", "cut off", 0),
        (2, None, "system", "Be kind.", 0), (2, 3, "user", " \t", 0), (2, 3, "user", "Why?", 0), (2, 3, "user", "Why?", 0), (2, 4, None, "So.", 0),
        (3, 1, "user", None, 0), (None, 1, "user", "x" * 100_000 + ".", 0),
    ]
    df = spark.createDataFrame(rows, "id long, turn int, role string, text string, `role.before` int").repartition(4)
    edits = repair_conversations(df, "id")
    assert edits.columns == ["id", "letter", "turn", "role_before", "fault", "role", "text"]
    got = {r.id: tuple(r)[1:] for r in repair_report(edits, "id").collect()}

    def sha(*turns):
        return hashlib.sha256("\n".join(turns).encode()).hexdigest()

    assert got == {
        1: (2, 0, 1, 1, 1, 4, "KKDD", sha("user:Hi.", "assistant:Hello!")),
        2: (0, 1, 1, 0, 3, 5, "KDKDR", sha("system:Be kind.", "user:Why?", "assistant:So.")),
        3: (0, 1, 0, 0, 0, 2, "D", sha()),
        None: (0, 0, 0, 0, 0, 2, "D", sha()),
    }
    assert repair_report(repair_conversations(df.limit(0), "id"), "id").collect() == []


def test_ties_are_settled_at_the_end():
    # Whether the first turn goes depends on whether their number is odd.
    for n in (999, 1000):
        letters = repaired([Turn(i, "user", "x.", None) for i in range(n)])[1]
        assert letters == ("D" if n % 2 else "") + "KR" * (n // 2)
