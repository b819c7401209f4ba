"""All turns here are made up for the tests."""

import hashlib
import random
import re
from itertools import product

import pytest

from civicledger.llm.conversation_repair import cheapest_edits, repair_conversations, repaired_turns
from civicledger.llm.edit_paths import EditPaths

FORM = re.compile("(s?(ua)+)?")
FAULTS = [None, None, None, "blank", "duplicate", "truncated"]


def brute_force(turns, most_inserts=3):
    """The least (cost, letters) over every sequence of edits with at most ``most_inserts`` inserted turns."""
    found = []

    def go(place, initials, cost, audit, inserts):
        if place == len(turns) and FORM.fullmatch(initials):
            found.append((cost, audit))
        if inserts < most_inserts:
            for role in "ua":
                go(place, initials + role, cost + 5, audit + "I", inserts + 1)
        if place < len(turns):
            initial, fault = turns[place]
            go(place + 1, initials, cost + 2, audit + "D", inserts)
            if fault not in ("blank", "duplicate"):
                more = 5 if fault == "truncated" else 0
                go(place + 1, initials + initial, cost + more, audit + "K", inserts)
                for role in "ua":
                    go(place + 1, initials + role, cost + more + 1, audit + "R", inserts)

    go(0, "", 0, "", 0)
    return min(found)


@pytest.mark.parametrize("hash_size", [(1 << 61) - 1, 3])
def test_edits_equal_brute_force_even_when_hashes_collide(hash_size):
    chance = random.Random(5)
    for _ in range(400):
        turns = [(chance.choice("suuaa "), chance.choice(FAULTS)) for _ in range(chance.randrange(6))]
        assert cheapest_edits(iter(turns), EditPaths(hash_size)) == brute_force(turns, 2), turns


def test_sequences_compare_like_texts():
    paths = EditPaths(hash_size=11)
    texts = ["".join(p) for n in range(6) for p in product("DK", repeat=n)] + ["K" * 40 + c + "D" * 9 for c in "DIKR"]
    nodes = {}
    for text in texts:
        node = 0
        for letter in text:
            node = paths.extend(node, letter)
        nodes[text] = node
        assert paths.text(node) == text
    assert all(paths.before(nodes[a], nodes[b]) == (a < b) for a in texts for b in texts)


def expected(rows):
    conversations = {}
    for conv_id, turn, role, text, _ in rows:
        conversations.setdefault(conv_id, []).append((turn, " " if role is None else role, " " if text is None else text))
    out = []
    for conv_id, turns in conversations.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
        seen, faults = set(), []
        for _, role, text in turns:
            end = text.rstrip(" \t\n\x0b\x0c\r")
            faults.append(
                "blank" if not end else "duplicate" if (role, text) in seen else None if end[-1] in ".!?" else "truncated"
            )
            seen.add((role, text))
        initials = [role[:1] for _, role, _ in turns]
        numbers = {t for t, _, _ in turns if t is not None}
        cost, audit = brute_force(list(zip(initials, faults)), 2)
        lines = [f"{r}:{t}" for r, t in repaired_turns(audit, iter([t[1:] for t in turns]))]
        assert FORM.fullmatch("".join(line[0] for line in lines))
        out.append(
            (
                conv_id,
                max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
                sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                cost,
                audit,
                hashlib.sha256("\n".join(lines).encode()).hexdigest(),
            )
        )
    return sorted(out, key=repr)


def test_conversations_equal_a_plain_loop(spark):
    chance = random.Random(8)
    texts = ["Yes.", "No!\n", "Why", "", None, " \t", "Ünï?", "a ", "long " * 20_000 + "."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    rows = [
        (conv, chance.choice([None, 1, 2, 3, 4, 9]), chance.choice(roles), chance.choice(texts), "x")
        for conv in [*range(60), None]
        for _ in range(chance.randrange(1, 6))
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost string")
    got = sorted((tuple(r) for r in repair_conversations(turns).collect()), key=repr)
    assert got == expected(rows)


def test_one_long_conversation(spark):
    roles = ["user", "assistant"] * 4_000
    rows = [("a", i, role, f"Turn {i}.") for i, role in enumerate(roles) if i != 4_000]
    turns = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")
    row = repair_conversations(turns).first()
    assert (row.gaps, row.illegal, row.cost) == (1, 1, 2)
    assert sorted(row.audit) == sorted("K" * 7_998 + "D")


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
