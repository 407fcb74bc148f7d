"""Conversation repair against a plain table of best prefixes."""

from __future__ import annotations

import hashlib
import random

import pytest

from stationcast.llm.turn_repair import block_paths, chain, repair_conversations, transcript_digests

NAMES = {"u": "user", "a": "assistant"}


def expected(messages: list[tuple]) -> tuple:
    """Cost, audit and lines of the best repair of messages (role, text) in order."""
    seen, best = set(), {"": (0, "", ())}

    def keep_least(table, role, way):
        if role not in table or way[:2] < table[role][:2]:
            table[role] = way

    def following(role):
        return "a" if role == "u" else "u"

    def with_insertions(table):
        table = dict(table)
        for _ in range(2):
            for role, (cost, audit, lines) in list(table.items()):
                new = following(role)
                keep_least(table, new, (cost + 5, audit + "I", (*lines, f"{NAMES[new]}:")))
        return table

    for role, text in messages:
        words = (text or "").strip()
        must_go = not words or (role, text) in seen
        seen.add((role, text))
        extra, initial, after = 0 if words[-1:] in (".", "!", "?") else 5, (role or "-")[0], {}
        for state, (cost, audit, lines) in with_insertions(best).items():
            keep_least(after, state, (cost + 2, audit + "D", lines))
            if must_go:
                continue
            new = following(state)
            keep_least(after, new, (cost + extra + 1, audit + "R", (*lines, f"{NAMES[new]}:{text}")))
            if initial == new or (initial == "s" and state == ""):
                keep_least(after, initial, (cost + extra, audit + "K", (*lines, f"{role}:{text}")))
        best = after
    best = with_insertions(best)
    return min((best[state] for state in ("", "a") if state in best), key=lambda way: way[:2])


# Made-up messages: contents, white space, cut ends and repetitions.
TEXTS = ["Rain?", "Yes.", "Wind!", "It was", " \n", "", None, "Sun. \t", "Fog."]
ROLES = ["user", "user", "user", "assistant", "assistant", "assistant", "system", "tool", None]


def test_random_conversations(spark):
    draw = random.Random(11)
    conversations = {i: [(draw.choice(ROLES), f"{i % 7}{t}" if (t := draw.choice(TEXTS)) and draw.random() < 0.7 else t)
                         for _ in range(draw.randint(1, 9))] for i in range(250)}
    conversations[900] = [("user", f"Number {i}.") if i % 2 == 0 else ("assistant", f"Number {i}") for i in range(700)]
    rows = [(i, turn, role, text, "x") for i, found in conversations.items() for turn, (role, text) in enumerate(found)]
    draw.shuffle(rows)
    report, repaired = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, step string"))
    digests = {row.conv_id: row.sha256 for row in transcript_digests(repaired).collect()}
    found = {row.conv_id: (row.cost, row.audit, digests.get(row.conv_id)) for row in report.collect()}
    best = {i: expected(messages) for i, messages in conversations.items()}
    assert found == {
        i: (cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)
        for i, (cost, audit, lines) in best.items()
    }


def test_report_of_faults(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 0, "user", "Hello."), (1, 3, "assistant", "Good mor"), (1, None, "system", "Be brief."),
        (2, None, "user", None), (None, 5, "user", "Rain?"), (None, 6, "assistant", "No."),
    ]
    report, repaired = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {row.conv_id: tuple(row)[1:] for row in report.collect()}
    assert found == {1: (2, 0, 1, 1, 1, 6, "RRDD"), 2: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 0, 0, "KK")}
    assert [tuple(row)[3:] for row in repaired.filter("conv_id = 1").orderBy("block", "step").collect()] == [
        ("user", "Be brief."), ("assistant", "Hello.")
    ]


def test_empty_table(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.collect() == [] and repaired.collect() == [] and transcript_digests(repaired).collect() == []


@pytest.mark.parametrize("size", [1, 2, 5])
def test_blocks_chain_to_the_same_repair(size):
    draw = random.Random(size)
    for _ in range(200):
        codes = "".join(draw.choices("suaua-UAx_", k=draw.randint(1, 14)))
        whole = block_paths(codes, True, True)
        parts = [codes[i : i + size] for i in range(0, len(codes), size)]
        blocks = [{"block": i, "codes": c, "paths": block_paths(c, i == 0, i == len(parts) - 1)} for i, c in enumerate(parts)]
        chained = chain(blocks)
        best = min((path["cost"], path["audit"]) for path in whole)
        assert (chained["cost"], "".join(part["audit"] for part in chained["parts"])) == best
