"""Repairs against a search through all edits.  All turns are made up for these tests."""

import hashlib
import random

import numpy as np

from matchform.llm import conversation_repair
from matchform.llm.conversation_repair import SPACE

SCHEMA = "conv_id long, turn long, role string, text string, row string"
NEXT = {"": "user", "s": "user", "a": "user", "u": "assistant"}


def plain_repair(rows):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, digest) of one conversation's (turn, role, text)."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode(), row[2].encode()))
    faults, seen = [], set()
    for _, role, text in rows:
        rest = text.rstrip(SPACE)
        faults.append("blank" if not rest else "duplicate" if (role, text) in seen else "truncated" if rest[-1] not in ".!?" else "")
        seen.add((role, text))
    # From each last role, the least (cost, audit, turns) of the turns that are still to come.
    best = {"": (0, "", ()), "a": (0, "", ())}
    for step in range(len(rows), -1, -1):
        if step < len(rows):
            (_, role, text), fault, after, best = rows[step], faults[step], best, {}
            for last in ("", "s", "u", "a"):
                options = [(after[last][0] + 4, "D" + after[last][1], after[last][2])]
                if fault in ("", "truncated"):
                    extra = 3 if fault else 0
                    if role[:1] == NEXT[last][0] or role[:1] == "s" and not last:
                        cost, audit, turns = after[role[0]]
                        options.append((cost + extra, "K" + audit, (f"{role}:{text}", *turns)))
                    cost, audit, turns = after[NEXT[last][0]]
                    options.append((cost + extra + 3, "R" + audit, (f"{NEXT[last]}:{text}", *turns)))
                best[last] = min(options)
        for last in ("u", "s", "", "a", "u"):
            if NEXT[last][0] in best:
                cost, audit, turns = best[NEXT[last][0]]
                best[last] = min(best.get(last, (cost + 4, "")), (cost + 3, "I" + audit, (f"{NEXT[last]}:", *turns)))
    numbers = [row[0] for row in rows if row[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, turns = best[""]
    return (gaps, *(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(turns).encode()).hexdigest())


def made_up(draw, conv_id, size):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", "Fine. ", "é.", "x" * 5000 + "."]
    return [(conv_id, draw.choice([None, *range(size)]), draw.choice(roles), draw.choice(texts), "own") for _ in range(size)]


def compare(spark, rows):
    report, turns = conversation_repair.repair(spark.createDataFrame(rows, SCHEMA))
    digests = {r.conv_id: r.digest for r in conversation_repair.conversation_digests(turns).collect()}
    found = {r.conv_id: (*r[1:], digests.get(r.conv_id, hashlib.sha256().hexdigest())) for r in report.collect()}
    conversations = {}
    for conv_id, turn, role, text, _ in rows:
        conversations.setdefault(conv_id, []).append((turn, role or "", text or ""))
    assert found == {conv_id: plain_repair(turns) for conv_id, turns in conversations.items()}


def test_repairs_are_the_cheapest_and_least(spark):
    draw = random.Random(5)
    compare(spark, [row for conv_id in [None, *range(150)] for row in made_up(draw, conv_id, draw.randint(1, 9))])


def test_long_conversations_are_worked_off_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "PIECE", 16)
    draw = random.Random(6)
    compare(spark, [row for conv_id, size in enumerate([300, 40, 3, 17]) for row in made_up(draw, conv_id, size)])


def test_pieces_give_the_same_path_as_the_whole():
    draw = np.random.default_rng(7)
    codes = draw.integers(0, 16, 500).astype(np.uint8)
    (whole_cost, whole), = conversation_repair.repair_codes([[codes]])
    (cost, parts), (other, _) = conversation_repair.repair_codes([np.split(codes, [1, 60, 61, 300]), [codes[:5]]])
    assert cost == whole_cost and other <= 20
    assert np.array_equal(np.concatenate([edits for edits, *_ in parts]), whole[0][0])


def test_nulls_and_empty_tables(spark):
    compare(spark, [(None, None, None, None, None), (1, None, "user", None, None), (1, None, "user", None, None)])
    report, turns = conversation_repair.repair(spark.createDataFrame([], SCHEMA))
    assert report.count() == turns.count() == conversation_repair.conversation_digests(turns).count() == 0
