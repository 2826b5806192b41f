"""All conversations here are made up for the tests, many of them broken on purpose."""

import random
import re
from hashlib import sha256

from feedlens.llm.conversations import repair_conversations, repaired_turns

SCHEMA = "conv_id bigint, turn int, role string, text string"
SPACE = " \t\n\x0b\x0c\r"


def repairs_of(rows, inserts):
    """Every legal repair with at most so many insertions: (cost, edits, lines)."""
    seen, faults = set(), []
    for role, text in rows:
        said = text.strip(SPACE)
        faults.append("go" if not said or (role, text) in seen else "cut" if said[-1] not in ".!?" else "")
        seen.add((role, text))

    def walk(i, inserts, cost, edits, lines):
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(line[:1] for line in lines)):
            yield cost, edits, lines
        if inserts:
            for role in ("user", "assistant"):
                yield from walk(i, inserts - 1, cost + 2, edits + "I", [*lines, role + ":"])
        if i < len(rows):
            (role, text), fault = rows[i], faults[i]
            yield from walk(i + 1, inserts, cost + 3, edits + "D", lines)
            if fault != "go":
                more = cost + (fault == "cut")
                yield from walk(i + 1, inserts, more, edits + "K", [*lines, f"{role}:{text}"])
                for new in ("user", "assistant"):
                    yield from walk(i + 1, inserts, more + 2, edits + "R", [*lines, f"{new}:{text}"])

    return walk(0, inserts, 0, "", [])


def conversations(seed, count, most=4):
    rng = random.Random(seed)
    texts = ["Hello there.", "Why?", "cut off", "Done!", " \n", "", "Fine. ", "é漢!"]
    roles = ["system", "user", "assistant", "user", "assistant", "tool", " "]
    return {i: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, most))] for i in range(count)}


def test_cheapest_repairs_equal_brute_force(spark):
    made = conversations(5, 120)
    rows = [(i, turn, role, text) for i, turns in made.items() for turn, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    repairs = repair_conversations(table)
    found = {r.conv_id: r for r in repairs.collect()}
    assert found.keys() == made.keys()
    for i, turns in made.items():
        cost, audit, lines = min(repairs_of(turns, 3), key=lambda r: r[:2])
        assert (found[i].cost, found[i].audit) == (cost, audit), turns
        assert found[i].repaired_sha256 == sha256("\n".join(lines).encode()).hexdigest()
    left = {}
    for r in repaired_turns(table, repairs).orderBy("conv_id", "turn").collect():
        left.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for i in made:
        assert found[i].repaired_sha256 == sha256("\n".join(left.get(i, [])).encode()).hexdigest()


def test_faults_and_odd_rows(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 2, "user", "Hi!"), (1, 2, "user", "Hi!"), (1, 5, "assistant", "and then"), (1, None, "user", None),
        (2, None, None, "No role."), (3, 7, "user", ""), (None, 1, "user", "No id?"), (None, 2, "assistant", "None."),
    ]
    table = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("text", "TEXT")
    found = {r.conv_id: r for r in repair_conversations(table.withColumnRenamed("TEXT", "text")).collect()}
    faults = {i: (r.turns, r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in found.items()}
    assert faults == {
        1: (5, 3, 1, 1, 1, 2, 7, "DKKDK"),
        2: (1, 0, 0, 0, 0, 0, 3, "D"),
        3: (1, 0, 1, 0, 0, 0, 3, "D"),
        None: (2, 0, 0, 0, 0, 0, 0, "KK"),
    }
    assert found[3].repaired_sha256 == sha256(b"").hexdigest()
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_conversation_is_a_stream(spark):
    turns = 6000
    made = [(9, i, "user" if i % 3 else "assistant", f"Turn {i}.") for i in range(turns)]
    (found,) = repair_conversations(spark.createDataFrame(made, SCHEMA)).collect()
    assert found.turns == turns and len(found.audit.replace("I", "")) == turns
