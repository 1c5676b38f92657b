"""Repaired conversations against a plain search over all edits. All turns are made up for the tests."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest

from recspark.llm import conversation_repair
from recspark.llm.conversation_repair import audit_conversations, cheapest_edits, number_turns, repair_conversations, repaired_turns, turn_step

PROPER = re.compile(r"(s?(ua)+)?")


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        last = text.rstrip(" \t\n\x0b\f\r")[-1:]
        found.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
    return found


def plain_repair(rows):
    """Every list of edits with up to two inserts at each place, by cost and audit."""
    found = faults(rows)
    choices = []
    for (_, role, text), fault in zip(rows, found):
        more = int(fault == "truncated")
        own = [("D", 3, None)]
        if fault not in ("blank", "duplicate"):
            own += [("K", more, (role, text)), ("R", 2 + more, ("user", text)), ("R", 2 + more, ("assistant", text))]
        choices.append(own)
    inserts = [()] + [(role,) for role in ("user", "assistant")] + [("user", "assistant"), ("assistant", "user")]
    best = None
    for gaps in product(inserts, repeat=len(rows) + 1):
        if sum(map(len, gaps)) > 3:
            continue
        for edits in product(*choices):
            turns, audit, cost = [(role, "") for role in gaps[0]], "I" * len(gaps[0]), 2 * sum(map(len, gaps))
            for (letter, price, turn), gap in zip(edits, gaps[1:]):
                audit, cost = audit + letter + "I" * len(gap), cost + price
                turns += [turn] * (turn is not None) + [(role, "") for role in gap]
            if PROPER.fullmatch("".join(role[:1] for role, _ in turns)) and (best is None or (cost, audit) < best[:2]):
                best = (cost, audit, "\n".join(f"{role}:{text}" for role, text in turns))
    return best


def made_conversation(seed):
    made = np.random.default_rng(seed)
    rows = []
    for turn in range(made.integers(1, 5)):
        role = ("user", "assistant", "system", "tool", None)[made.choice(5, p=(0.35, 0.35, 0.15, 0.1, 0.05))]
        rows.append((int(turn + made.integers(0, 2)), role, ("Hi.", "So\n", " \n", None, f"Text {turn}!", f"Text {turn}")[made.integers(0, 6)]))
    return rows


def test_repairs_are_the_cheapest_of_all(spark):
    conversations = {k: made_conversation(k) for k in range(60)} | {100: [(None, "user", "a."), (None, "user", "a."), (3, "assistant", "b?")]}
    rows = [(k, *row, "extra") for k, own in conversations.items() for row in own] + [(None, 1, "user", "x", "extra")]
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position string")).collect()}
    assert set(got) == set(conversations)
    for k, own in conversations.items():
        own = sorted(((turn, role or " ", text or " ") for turn, role, text in own), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
        cost, audit, repaired = plain_repair(own)
        turns = [turn for turn, _, _ in own if turn is not None]
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(own, own[1:])]
        row = got[k]
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, hashlib.sha256(repaired.encode()).hexdigest()), own
        assert (row.blank, row.duplicate, row.truncated) == tuple(faults(own).count(name) for name in ("blank", "duplicate", "truncated"))
        assert row.gaps == (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0)
        assert row.illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)


@pytest.mark.parametrize("section", [2, 3])
def test_sections_join_to_the_same_edits(spark, monkeypatch, section):
    made = np.random.default_rng(3)
    rows = [(c, turn, ("user", "assistant", "system")[made.choice(3, p=(0.45, 0.45, 0.1))], f"Text {turn}{'.' * made.integers(0, 2)}") for c in range(6) for turn in range(5 + 4 * c)]
    numbered = number_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).checkpoint()
    whole = sorted(audit_conversations(numbered).collect())
    monkeypatch.setattr(conversation_repair, "SECTION", section)
    assert sorted(audit_conversations(numbered).collect()) == whole


def test_repaired_turns_are_proper(spark):
    rows = [(c, *row) for c in range(100, 160) for row in made_conversation(c)]
    numbered = number_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).checkpoint()
    initials = {}
    for row in repaired_turns(numbered, audit_conversations(numbered)).collect():
        initials[row.conv_id] = initials.get(row.conv_id, "") + row.role[0]
    assert initials and all(PROPER.fullmatch(roles) for roles in initials.values())


def test_a_long_conversation_takes_few_steps():
    made = np.random.default_rng(4)
    steps = [turn_step("sua-"[made.integers(0, 4)], "dt-"[made.integers(0, 3)]) for _ in range(1_000)]
    cost, audit = cheapest_edits(steps, 0, (0, 3))
    assert cost > 1_000 and len(audit.replace("I", "")) == 1_000


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
