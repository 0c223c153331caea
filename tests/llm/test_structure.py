"""Repaired conversations against a search over all edits.  All chat turns here are made up."""

import random
from functools import cache

import numpy as np
import pytest

from roadlake.llm import structure

WHITE = " \t\n\x0b\x0c\r"


def slow(turns):
    """(cost, edits, repaired turns, faults) of the best repair of (role, text) pairs."""
    faults = []
    for i, (role, text) in enumerate(turns):
        text = text.strip(WHITE)
        faults.append("blank" if not text else "duplicate" if turns[i] in turns[:i] else None if text[-1] in ".!?" else "truncated")

    @cache
    def best(i, last, inserted):
        """The cheapest repair from turn i on if the last one kept has the initial ``last``."""
        options = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        wanted = "assistant" if last == "u" else "user"

        def then(cost, edit, new, *rest):
            if found := best(*rest):
                options.append((cost + found[0], edit + found[1], new + found[2]))

        if inserted < 3:
            then(3, "I", ((wanted, ""),), i, wanted[0], inserted + 1)
        if i < len(turns):
            (role, text), extra = turns[i], 3 * (faults[i] == "truncated")
            then(4, "D", (), i + 1, last, 0)
            if faults[i] not in ("blank", "duplicate"):
                then(3 + extra, "R", ((wanted, text),), i + 1, wanted[0], 0)
                if role[:1] == wanted[0] or (role[:1] == "s" and not last):
                    then(extra, "K", ((role, text),), i + 1, role[0], 0)
        return min(options, default=None)

    return *best(0, "", 0), faults


@pytest.mark.parametrize("bits", [structure.PART_BITS, 1])
def test_equals_search(spark, monkeypatch, bits):
    """``bits`` 1 cuts conversations into parts of two turns."""
    monkeypatch.setattr(structure, "PART_BITS", bits)
    rng, rows = random.Random(bits), []
    for conv in range(250):
        for turn in range(rng.randrange(1, 12)):
            role = rng.choice(["user", "assistant"]) if rng.random() < 0.5 else ["assistant", "user"][turn % 2]
            role = rng.choice(["system", "tool", None, ""]) if rng.random() < 0.15 else role
            rows.append((conv, rng.choice([turn, turn, None]), role, rng.choice([None, " \n", "Yes.", "No", f"Fine {turn}! ", f"So {turn}", f"Well {turn}?\n"]), "x"))
    rows += [(None, 1, "user", "Hi.", "x")] + rows[:30]
    repairs = structure.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(4)).cache()
    summary = {r.conv_id: r for r in structure.summary(repairs).collect()}
    new, given = {}, {}
    for r in sorted(structure.repaired(repairs).collect(), key=lambda r: (r.place, r.step)):
        new.setdefault(r.conv_id, []).append((r.role, r.text))
    for r in sorted(repairs.collect(), key=lambda r: r.place):
        given.setdefault(r.conv_id, []).append(r)
    assert summary.keys() == given.keys() == set(range(250))
    for conv, own in given.items():
        key = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
        turns = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=key)]
        assert [(r.role, r.text) for r in own] == turns
        cost, edits, wanted, faults = slow(turns)
        assert (summary[conv].cost, summary[conv].audit, new.get(conv, [])) == (cost, edits, list(wanted))
        assert [r.fault for r in own] == faults
        numbers = [r[1] for r in rows if r[0] == conv and r[1] is not None]
        assert summary[conv].gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        initials = [role[:1] for role, _ in turns]
        assert summary[conv].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_chunks_agree_with_one_pass():
    rng = np.random.default_rng(4)
    for most in (8, 3):
        sizes = rng.integers(1, 400, 40)
        codes = rng.integers(0, most, sizes.sum()) if most == 8 else np.full(sizes.sum(), 3)
        ends = np.array([structure.FINISHED, [0.0, np.inf, np.inf, np.inf]] * 20)
        whole, parts = structure.backward(codes, sizes, ends, 1000), structure.backward(codes, sizes, ends, 7)
        assert (whole[2] == parts[2]).all()
        assert [len(a) for a in structure.backward(codes[:0], sizes[:0], ends[:0])] == [0, 0, 0]
        level = lambda costs: costs - costs.min(axis=1, keepdims=True)
        assert (level(whole[0]) == level(parts[0])).all() and (level(whole[1]) == level(parts[1])).all()


def test_one_long_conversation_and_none(spark):
    """A conversation of many turns, one of them repeated thousands of times."""
    said = lambda i: ("user", "Again.") if i % 3 == 0 else (["user", "assistant"][i % 2], f"Turn {i}.")
    rows = spark.createDataFrame([(7, i, *said(i)) for i in range(30_000)], "conv_id long, turn long, role string, text string")
    row = structure.summary(structure.repair(rows)).first()
    cost = {"K": 0, "I": 3, "D": 4, "R": 3}
    assert row.duplicate == 9_999 and row.cost == sum(cost[e] for e in row.audit) and len(row.audit.replace("I", "")) == 30_000
    assert structure.summary(structure.repair(rows.limit(0))).count() == 0
