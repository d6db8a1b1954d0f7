"""Conversation repair against an exhaustive search, on chat turns made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random

from travelbill.llm import jobs, turns

SCHEMA = "conv_id long, turn int, role string, text string, place int, cost string"  # the last two clash
NEXT = {turns.START: "su", turns.SYSTEM: "u", turns.USER: "a", turns.ASSISTANT: "u"}


def exhaustive(symbols: str) -> tuple[int, str]:
    """Cheapest edits by trying them all in the order of cost, then letters."""
    heap = [(0, "", 0, turns.START)]
    while True:
        cost, letters, at, state = heapq.heappop(heap)
        if at == len(symbols) and state in (turns.START, turns.ASSISTANT):
            return cost, letters
        for role in NEXT[state]:
            then = turns.AFTER[role]
            if role != "s":
                heapq.heappush(heap, (cost + 5, letters + "I", at, then))
            if at < len(symbols) and symbols[at] not in turns.GOES:
                extra = 5 if symbols[at].isupper() else 0
                if symbols[at].lower() == role:
                    heapq.heappush(heap, (cost + extra, letters + "K", at + 1, then))
                elif role != "s":
                    heapq.heappush(heap, (cost + extra + 1, letters + "R", at + 1, then))
        if at < len(symbols):
            heapq.heappush(heap, (cost + 2, letters + "D", at + 1, state))


def test_cheapest_edits_equal_an_exhaustive_search():
    draw = random.Random(3)
    for _ in range(1500):
        symbols = "".join(draw.choice(draw.choice(["ua", turns.STAYS + turns.CUT_OFF + turns.GOES])) for _ in range(draw.randint(0, 7)))
        cost, edits = turns.cheapest_edits(symbols)
        assert (cost, "".join(letter for letter, _ in edits)) == exhaustive(symbols)


def test_long_conversations_are_searched_in_proportion():
    cost, edits = turns.cheapest_edits("uauSaU1o" * 4000)
    assert cost == sum({"D": 2, "I": 5, "K": 0, "R": 1}[letter] for letter, _ in edits) + 5 * sum(
        letter != "D" and symbol.isupper() for (letter, _), symbol in zip([e for e in edits if e[0] != "I"], "uauSaU1o" * 4000)
    )


def test_repaired_turns(spark, monkeypatch):
    monkeypatch.setattr(turns, "FRAGMENT", 3)  # conversations in several fragments
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 2, "user", "Hello?"), (1, 5, "assistant", " \t\n"),
        (2, None, "user", "One."), (2, 3, None, "Two. \n"), (2, 4, "assistant", "Two"),
        (3, 1, "tool", None), (3, 1, "user", ""),
        (4, 1, "user", "x" * 50000 + "."), (4, 2, "assistant", "Yes."), (4, 3, "user", "More."), (4, 4, "assistant", "No."),
        (None, 1, "user", "Lost."),
    ]
    given = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA).repartition(3)
    all_ids = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, 5)], "conv_id long")
    found = {row.conv_id: tuple(row)[1:] for row in jobs.repaired_conversations(given, all_ids).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found == {
        1: (2, 1, 1, 0, 2, 5, "KKDRD", digest("system:Be kind.", "user:Hi!", "assistant:Hello?")),
        2: (0, 0, 0, 1, 2, 3, "KRD", digest("user:One.", "assistant:Two. \n")),
        3: (0, 2, 0, 0, 1, 4, "DD", digest("")),
        4: (0, 0, 0, 0, 0, 0, "KKKK", digest("user:" + rows[10][3], "assistant:Yes.", "user:More.", "assistant:No.")),
        5: (0, 0, 0, 0, 0, 0, "", digest("")),
    }
    assert jobs.repaired_conversations(given.limit(0), all_ids).count() == 5


def test_inserted_turns_have_their_place(monkeypatch):
    monkeypatch.setattr(turns, "INSERT", 1)
    assert turns._repair("u") == (1, "KI", "K", [{"place": 2, "part": -1, "role": "assistant"}])
    assert turns._repair("a1") == (3, "IKD", "KD", [{"place": 1, "part": -3, "role": "user"}])
