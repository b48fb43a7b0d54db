"""Cheapest repairs of conversations against a search by cost over all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from tillroll.llm import conversations

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def by_cost(roles: str, faults: str) -> tuple[int, str]:
    """Cheapest edits, then the first in the alphabet: all edits in order of cost and letters."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, k, at = heapq.heappop(heap)
        if (k, at) in seen:
            continue
        seen.add((k, at))
        if k == len(roles) and at in ("", "a"):
            return cost, edits
        heapq.heappush(heap, (cost + 5, edits + "I", k, NEXT[at]))
        if k < len(roles):
            heapq.heappush(heap, (cost + 2, edits + "D", k + 1, at))
            if faults[k] not in "bd":
                more = 5 * (faults[k] == "t")
                if (at, roles[k]) in {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}:
                    heapq.heappush(heap, (cost + more, edits + "K", k + 1, roles[k]))
                heapq.heappush(heap, (cost + 1 + more, edits + "R", k + 1, NEXT[at]))


@pytest.mark.parametrize("most", [8, 120])
def test_cheapest_edits(most):
    r = random.Random(most)
    for _ in range(4000 // most):
        n = r.randint(0, most)
        roles, faults = ("".join(r.choice(letters) for _ in range(n)) for letters in ("uauauasx", "-----bdt"))
        assert conversations.repair(roles, faults) == by_cost(roles, faults)


def repaired(spark, turns: list[tuple]) -> dict:
    table = spark.createDataFrame([(*t, 7, "x") for t in turns], "conv_id long, turn long, role string, text string, part int, conv string").repartition(3)
    return {r.conv: r for r in conversations.with_digests(*conversations.repair_conversations(table)).collect()}


def digest(*turns: str) -> str:
    return hashlib.sha256("\n".join(turns).encode()).hexdigest()


def test_faults_and_repairs(spark):
    found = repaired(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One."), (2, 3, "user", "One."), (2, 4, "assistant", " \t"), (2, 5, "assistant", "It breaks o"),
        (3, None, "user", "First?"), (3, 1, None, "Who says this?"), (3, 1, "assistant", None),
        (None, 0, "assistant", "Alone."), (4, None, "user", "")])
    sound = found[1]
    assert (sound.gaps, sound.blank, sound.duplicate, sound.truncated, sound.illegal, sound.cost, sound.audit) == (0, 0, 0, 0, 0, 0, "KKK")
    assert sound.repaired_sha256 == digest("system:Be kind.", "user:Hi!", "assistant:Hello.")
    faulty = found[2]
    # Deleting all four costs 8; an answer for the first would cost 5 more than deleting it saves.
    assert (faulty.gaps, faulty.blank, faulty.duplicate, faulty.truncated, faulty.illegal, faulty.cost, faulty.audit) == (2, 1, 1, 1, 2, 8, "DDDD")
    # A turn without a role becomes the answer that is missing.
    assert (found[3].cost, found[3].repaired_sha256) == (3, digest("user:First?", "assistant:Who says this?"))
    assert (found[None].cost, found[None].audit, found[None].repaired_sha256) == (2, "D", digest())
    assert (found[4].gaps, found[4].blank, found[4].audit) == (0, 1, "D")


def test_one_very_long_conversation(spark):
    r = random.Random(3)
    turns = [(9, k, r.choice(["user", "assistant"]), r.choice(["Again.", f"Turn {k}.", f"turn {k}", ""])) for k in range(3000)]
    letters, seen, kept, at = "", set(), [], ""
    for _, _, role, text in turns:
        letters += "b" if not text else "d" if (role, text) in seen else "-" if text[-1] == "." else "t"
        seen.add((role, text))
    cost, edits = by_cost("".join(t[2][0] for t in turns), letters)
    given = iter(turns)
    for e in edits:
        turn = next(given) if e != "I" else (0, 0, "", "")
        if e != "D":
            role = turn[2] if e == "K" else {"u": "user", "a": "assistant"}[NEXT[at]]
            kept, at = [*kept, f"{role}:{turn[3]}"], role[0]
    found = repaired(spark, turns + [(8, 0, "user", "Short.")])[9]
    assert (found.cost, found.audit, found.repaired_sha256) == (cost, edits, digest(*kept))


def test_no_turns(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.with_digests(*conversations.repair_conversations(table)).collect() == []
