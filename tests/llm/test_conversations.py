"""Repairs against a search over all edits. The conversations are made up for the test."""

import hashlib
import heapq
import itertools
import random
import re

from shopstream.llm.conversations import audit_conversations, cheapest_edits, repair_conversations

ROLES = ["user", "assistant", "system", "tool", ""]


def faults_of(turns: list[tuple]) -> list[str | None]:
    found, seen = [], set()
    for _, role, text in turns:
        core = text.strip(" \t\n\v\f\r")
        found.append("blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def brute_force(turns: list[tuple]) -> tuple[int, str, str]:
    """Cost, edits and repaired text by Dijkstra's algorithm over all edit sequences."""
    faults = faults_of(turns)
    heap, done = [(0, "", 0, ())], set()
    while heap:
        cost, edits, i, roles = heapq.heappop(heap)
        initials = "".join(r[0][:1] or "?" for r in roles)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, edits, "\n".join(f"{r}:{t}" for r, t in roles)
        if not re.fullmatch("s?(ua)*u?", initials) or (i, initials[-1:], edits) in done:
            continue
        done.add((i, initials[-1:], edits))
        if edits[-2:] != "II":
            for role in ("user", "assistant"):
                heapq.heappush(heap, (cost + 3, edits + "I", i, (*roles, (role, ""))))
        if i < len(turns):
            _, role, text = turns[i]
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, roles))
            if faults[i] in (None, "truncated"):
                more = 3 if faults[i] else 0
                heapq.heappush(heap, (cost + more, edits + "K", i + 1, (*roles, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + more + 3, edits + "R", i + 1, (*roles, (new, text))))
    raise AssertionError("no repair")


def test_repairs_equal_a_search_over_all_edits(spark):
    pick = random.Random(7)
    conversations = {}
    for conversation in range(250):
        numbers = sorted(pick.sample(range(9), pick.randint(1, 5)))
        texts = ["Yes.", "No!\n", "and", " ", "Why? ", "So \t."]
        conversations[conversation] = [(n, pick.choice(ROLES), pick.choice(texts)) for n in numbers]
    rows = [(c, *t) for c, turns in conversations.items() for t in turns]
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    found = {r["conv_id"]: r for r in audit_conversations(table).collect()}
    edits = repair_conversations(table).orderBy("conv_id", "place").collect()
    by_conversation = {c: list(g) for c, g in itertools.groupby(edits, key=lambda r: r["conv_id"])}
    assert set(found) == set(conversations)
    for c, turns in conversations.items():
        cost, letters, text = brute_force(turns)
        row, faults = found[c], faults_of(turns)
        assert (row["cost"], row["audit"]) == (cost, letters), turns
        assert row["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert "\n".join(f"{r['role']}:{r['text']}" for r in by_conversation[c] if r["edit"] != "D") == text
        assert (row["blank"], row["duplicate"], row["truncated"]) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert row["gaps"] == turns[-1][0] - turns[0][0] + 1 - len(turns)
        pairs = [a[1][:1] + b[1][:1] for a, b in itertools.pairwise(turns)]
        assert row["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)


def test_final_edits_leave_memory_while_turns_arrive():
    taken = 0

    def turns():
        nonlocal taken
        for i in range(100_000):
            taken = i
            yield i, ("user", "assistant")[i % 2 if i % 7 else 0], f"Turn {i}.", None

    behind = 0
    for turn, _ in cheapest_edits(turns()):
        behind = max(behind, taken - turn[0]) if turn else behind
    assert behind < 50


def test_nulls_repeated_rows_and_no_rows(spark):
    rows = [(1, None, None, "Hello."), (1, None, "user", None), (1, 3, "user", "Hi."), (1, 3, "user", "Hi."), (None, 1, "user", "Alone.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS place", "2 AS edit")
    found = {r["conv_id"]: r for r in audit_conversations(table).collect()}
    # The nameless role's turn becomes the user's; the blank and the repeated turn go.
    assert (found[1]["audit"], found[1]["gaps"], found[1]["blank"], found[1]["duplicate"]) == ("RDRD", 0, 1, 1)
    assert found[None]["audit"] == "KI"
    assert audit_conversations(table.limit(0)).count() == repair_conversations(table.limit(0)).count() == 0
