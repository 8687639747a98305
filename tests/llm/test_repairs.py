"""Conversation repair against a brute-force search over all edits.  All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from rareclass.llm import repairs

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
FORM = re.compile("(s?(ua)+)?")


def cheapest(messages):
    """(cost, audit, repaired messages) over every sequence of edits, by dynamic programming over whole edit strings."""
    best = {("", ""): (0, [])}          # (roles said, edits) -> cost and messages; nothing is ever pruned but dead roles

    def inserted(options):
        for _ in range(2):
            for (roles, edits), (cost, said) in list(options.items()):
                for role in ("user", "assistant"):
                    key = (roles + role[0], edits + "I")
                    if alive(key[0]) and (key not in options or options[key][0] > cost + 3):
                        options[key] = cost + 3, said + [(role, "")]
        return options

    def alive(roles):
        return bool(FORM.fullmatch(roles) or FORM.fullmatch(roles + "a") or FORM.fullmatch(roles + "ua"))

    best = inserted(best)
    for role, text, fault in messages:
        after = {}
        for (roles, edits), (cost, said) in best.items():
            more = 3 * (fault == "truncated")
            options = [(roles, "D", 4, [])]
            if fault not in ("blank", "duplicate"):
                options += [(roles + role[:1], "K", more, [(role, text)])]
                options += [(roles + to[0], "R", 3 + more, [(to, text)]) for to in ("user", "assistant")]
            for new, edit, price, kept in options:
                key = (new, edits + edit)
                if alive(new) and (key not in after or after[key][0] > cost + price):
                    after[key] = cost + price, said + kept
        best = inserted(after)
    return min((cost, edits, said) for (roles, edits), (cost, said) in best.items() if FORM.fullmatch(roles))


def expected(rows):
    rows = sorted((t is not None, t or 0, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows)
    seen, messages, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, _, role, text in rows:
        said = text.strip(" \t\n\v\f\r")
        fault = ("blank" if not said else "duplicate" if (role, text) in seen else
                 "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
        messages.append((role, text, fault))
        if fault:
            faults[fault] += 1
    turns = {t for known, t, *_ in rows if known}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(messages, messages[1:]))
    cost, audit, said = cheapest(messages)
    text = "\n".join(f"{r}:{x}" for r, x in said)
    return (gaps, *faults.values(), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())


def test_equals_brute_force(spark):
    draw = random.Random(8)
    texts = ["Hello there.", "Why?", "cut off", "", " \n", "No!", "Trailing space. ", "a b", "Épée ", "One.", "Two."]
    rows = {}
    for i in range(120):
        roles = draw.choice([["user", "assistant"], ["system", "user", "assistant", "tool", None, "unknown"]])
        rows[i] = [(draw.choice([None, *range(9)]) if i % 3 else k, draw.choice(roles), draw.choice([*texts, None]))
                   for k in range(draw.randint(1, 4))]
        rows[i] += rows[i][:draw.choice([0, 0, 1])]
    table = spark.createDataFrame([(i, *r, "extra") for i, said in rows.items() for r in said] + [
        (None, 0, "user", "Nobody's.", "extra")], SCHEMA)
    got = {r[0]: tuple(r)[1:] for r in repairs.repair_reports(table).collect()}
    assert got == {i: expected(said) for i, said in rows.items()}
    edits = repairs.repaired_messages(table, at_once=7).orderBy("conv_id", "place").collect()
    for i in rows:
        mine = [r for r in edits if r.conv_id == i]
        assert [r.place for r in mine] == [*range(len(mine))] and "".join(r.edit for r in mine) == got[i][6]
        text = "\n".join(f"{r.role}:{r.text}" for r in mine if r.role is not None)
        assert hashlib.sha256(text.encode()).hexdigest() == got[i][7]
    assert repairs.repair_reports(table.limit(0)).count() == 0


def test_long_conversations():
    """Edits are settled soon, unless what comes last decides about the first message; then they still take linear time."""
    draw = random.Random(2)
    for roles, least_open in ((["user", "assistant"], 0), (["user"], 0), (["tool"], 1)):
        repair, most, given = repairs.Repair(), 0, 0
        for k in range(100_000):
            given += len(repair.read(draw.choice(roles), "cut" if k % 3 else "whole.", "truncated" if k % 3 else None))
            most = max(most, k - given)
        cost, rest = repair.finish()
        assert cost and given + len(rest) >= 100_000
        assert least_open or most < 100
