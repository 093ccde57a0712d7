"""Repairs against every possible sequence of edits; all turns are made up for the test."""

import hashlib
import itertools
import random
import re

from doclayers.llm import conversation_repair as repair

SOUND = re.compile(r"(s?(ua)+)?")


def all_edits(marks):
    """Every way to keep, rewrite, delete and insert, with three insertions between two turns at most."""
    inserts = [(3 * n, "I" * n, roles) for n in range(4) for roles in itertools.product("ua", repeat=n)]
    choices = [inserts]
    for initial, gone, cut in marks:
        extra = 3 if cut else 0
        own = [(4, "D", ())] + ([] if gone else [(extra, "K", (initial,)), (3 + extra, "R", ("u",)), (3 + extra, "R", ("a",))])
        choices += [own, inserts]
    for steps in itertools.product(*choices):
        if SOUND.fullmatch("".join(r for s in steps for r in s[2])):
            yield sum(s[0] for s in steps), "".join(s[1] for s in steps)


def plain_costs(marks):
    """The same result for long conversations, state by state."""
    def inserted(best):
        for _ in range(4):
            for state, (cost, edits) in list(best.items()):
                after = repair.MADE[state][1]
                best[after] = min(best.get(after, (10**9, "")), (cost + 3, edits + "I"))
        return best

    best = inserted({repair.START: (0, "")})
    for initial, gone, cut in marks:
        now = {}
        for state, (cost, edits) in best.items():
            steps = [(state, 4, "D")]
            if not gone:
                steps.append((repair.MADE[state][1], 6 if cut else 3, "R"))
                if (state, initial) in repair.NEXT:
                    steps.append((repair.NEXT[state, initial], 3 if cut else 0, "K"))
            for after, more, edit in steps:
                now[after] = min(now.get(after, (10**9, "")), (cost + more, edits + edit))
        best = inserted(now)
    return min(best[s] for s in (repair.START, repair.PAIR) if s in best)


def made_up(draw, n):
    return [(draw.choice("suuaaat"), draw.random() < 0.2, draw.random() < 0.2) for _ in range(n)]


def test_short_conversations_against_all_edits():
    draw = random.Random(1)
    for marks in [[], [("s", False, False)], *(made_up(draw, draw.randint(1, 3)) for _ in range(25))]:
        assert repair.cheapest_edits(marks) == min(all_edits(marks))


def test_long_conversations_in_stretches():
    draw = random.Random(2)
    for n in [*range(4, 24), 63, 64, 65, 128, 300, 1000]:
        marks = made_up(draw, n)
        assert repair.cheapest_edits(marks) == plain_costs(marks)


TURNS = [
    # (conversation, turn, role, text)
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),  # sound
    (2, 3, "assistant", "Well."), (2, 1, "user", "So?"), (2, 1, "user", "So?"), (2, None, "user", None),  # repeated and missing
    (3, 0, None, "Who?"), (3, 4, "assistant", "cut off"),
    (4, 0, "user", "\n"), (4, None, "user", " "),
]


def test_report_and_repaired_turns(spark):
    rows = spark.createDataFrame([(*t, "own") for t in TURNS], "conv_id long, turn long, role string, text string, edit string")
    report = {r.conv_id: r for r in repair.repair_report(rows).collect()}
    turns = {}
    for r in sorted(repair.repair_conversations(rows).collect(), key=lambda r: (r.conv_id, r.turn)):
        turns.setdefault(r.conv_id, []).append((r.edit, r.role, r.text))
    assert tuple(report[1])[1:8] == (0, 0, 0, 0, 0, 0, "KKK")
    assert tuple(report[2])[1:8] == (1, 1, 1, 0, 2, 8, "DKDK")
    assert tuple(report[3])[1:8] == (3, 0, 0, 1, 1, 6, "RK")
    assert tuple(report[4])[1:8] == (0, 2, 0, 0, 1, 8, "DD")
    assert turns[2] == [("K", "user", "So?"), ("K", "assistant", "Well.")]
    assert turns[3] == [("R", "user", "Who?"), ("K", "assistant", "cut off")]
    assert 4 not in turns
    for key, row in report.items():
        text = "\n".join(f"{role}:{said}" for _, role, said in turns.get(key, []))
        assert row.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_no_rows_and_texts_that_wait_in_a_file(spark, monkeypatch):
    empty = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert repair.repair_report(empty).collect() == [] and repair.repair_conversations(empty).collect() == []
    monkeypatch.setattr(repair, "HELD_BYTES", 10)
    talk = repair._Conversation("x")
    for i in range(50):
        talk.add(i, "ua"[i % 2], f"Message {i}.")
    assert [text for _, _, text in talk.repaired(talk.repair()["audit"])] == [f"Message {i}." for i in range(50)]
