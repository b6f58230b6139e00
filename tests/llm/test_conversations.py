"""Repaired conversations against a search through all edits. All turns are made up for these tests."""

import hashlib
import random
import re

import pytest

from idsift.llm import conversations

SOUND = "(s?(ua)+)?"


def cheapest_by_trial(turns):
    """Try every sequence of edits that costs no more than to delete all turns."""
    best = (3 * len(turns), "D" * len(turns))

    def go(at, roles, cost, edits, inserted):
        nonlocal best
        if cost > best[0]:
            return
        if at == len(turns) and re.fullmatch(SOUND, roles):
            best = min(best, (cost, edits))
        if inserted < len(turns) + 2:
            for role in "ua":
                go(at, roles + role, cost + 2, edits + "I", inserted + 1)
        if at < len(turns):
            role, fault = turns[at]
            go(at + 1, roles, cost + 3, edits + "D", inserted)
            if fault not in ("blank", "duplicate"):
                extra = int(fault == "truncated")
                go(at + 1, roles + (role or "?"), cost + extra, edits + "K", inserted)
                for other in "ua":
                    go(at + 1, roles + other, cost + 2 + extra, edits + "R", inserted)

    go(0, "", 0, "", 0)
    return best[1]


@pytest.mark.parametrize("block", [64, 1, 2])
def test_edits_equal_a_search_through_all(block, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK", block)
    monkeypatch.setattr(conversations, "WIDTH", 3 * block + 2)
    monkeypatch.setattr(conversations, "COST", 2 + 3 * (3 * block + 2))
    rng = random.Random(2)
    for _ in range(150):
        turns = [(rng.choice(["s", "u", "u", "a", "a", "t", ""]), rng.choice(["", "", "", "blank", "truncated", "duplicate"])) for _ in range(rng.randint(0, 4))]
        assert conversations.cheapest_edits(turns) == cheapest_by_trial(turns)


def test_long_conversations_end_sound():
    rng = random.Random(3)
    turns = [(rng.choice("suat"), rng.choice(["", "", "blank", "truncated"])) for _ in range(20_000)]
    edits = conversations.cheapest_edits(turns)
    assert len(edits.replace("I", "")) == len(turns)
    kept = [(role, fault) for (role, fault), edit in zip(turns, edits.replace("I", "")) if edit == "K"]
    assert kept and all(fault != "blank" for _, fault in kept)


def test_repairs_of_faulty_rows(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 3, "user", "Bye?"), (1, 4, "assistant", "See you. \n"),
        (2, 0, "system", "Be kind."), (2, 1, "user", "Hello"), (2, 2, "user", "Hello"), (2, 3, "assistant", " \t"),
        (3, None, None, None), (3, 5, "assistant", "Yes."), (4, 1, "tool", "Result."), (None, 0, "user", "Alone."),
    ]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, edit string")
    found = conversations.find_faults(turns).cache()
    faults = {r["conv_id"]: tuple(r)[1:] for r in conversations.count_faults(found).collect()}
    assert faults == {1: (1, 0, 0, 0, 0), 2: (0, 1, 1, 1, 1), 3: (0, 1, 0, 0, 1), 4: (0, 0, 0, 0, 0), None: (0, 0, 0, 0, 0)}
    repaired = conversations.repair_conversations(found).cache()
    told = {r["conv_id"]: r for r in conversations.summarize_repairs(repaired).collect()}
    assert {i: (r["cost"], r["audit"]) for i, r in told.items()} == {1: (0, "KKKK"), 2: (9, "KKDDI"), 3: (5, "DIK"), 4: (3, "D"), None: (2, "KI")}
    for conv_id, row in told.items():
        kept = sorted((r["step"], r["role"], r["text"]) for r in repaired.collect() if r["conv_id"] == conv_id and r["edit"] != "D")
        assert re.fullmatch(SOUND, "".join(role[0] for _, role, _ in kept))
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(f"{role}:{text}" for _, role, text in kept).encode()).hexdigest()
    empty = conversations.repair_conversations(conversations.find_faults(turns.limit(0)))
    assert conversations.summarize_repairs(empty).count() == 0
