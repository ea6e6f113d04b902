"""Repairs of conversations against all possible edits. The turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from eventide.llm import conversation_repair as repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string"
ROLES = ["user", "assistant", "system", "tool", None, ""]
TEXTS = ["Yes.", "No!", "Why", "", " \t", None, "Then. "]


def plain_repair(turns):
    """Cost, edits and lines of the cheapest repair of ``(role, text)``, by trying all edits."""
    seen, choices = set(), []
    for role, text in turns:
        body = text.rstrip(repair.BLANKS)
        gone = not body or (role, text) in seen
        seen.add((role, text))
        more = 0 if gone or body[-1] in ".!?" else 1
        row = [("D", 3, None)]
        if not gone:
            row += [("K", more, (role, text)), ("Ru", 2 + more, ("user", text)),
                    ("Ra", 2 + more, ("assistant", text))]
        choices.append(row)
    extra = [("Iu", 2, ("user", "")), ("Ia", 2, ("assistant", ""))]
    inserts = [c for n in range(3) for c in product(extra, repeat=n)]
    best = None
    for edits in product(*choices):
        for added in product(inserts, repeat=len(turns) + 1):
            whole = [*added[0], *(e for edit, more in zip(edits, added[1:]) for e in (edit, *more))]
            cost = sum(c for _, c, _ in whole)
            if best and cost > best[0]:
                continue
            kept = [t for *_, t in whole if t]
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in kept)):
                found = cost, "".join(e[0] for e, *_ in whole), [f"{r}:{t}" for r, t in kept]
                best = min(best or found, found)
    return best


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(2)
    rows = [(i, t, rng.choice(ROLES), rng.choice(TEXTS), "clash")
            for i in range(40) for t in range(rng.randrange(1, 4))]
    return rows + [rows[0], (None, None, "user", "No id.", None), (None, 7, "user", "Why?", None)]


def test_repairs_match_all_possible_edits(spark, conversations):
    got = {r.conv_id: r for r in repair.repair_report(
        spark.createDataFrame(conversations, SCHEMA).repartition(3)).collect()}
    by_id: dict = {}
    for conv_id, turn, role, text, _ in conversations:
        by_id.setdefault(conv_id, []).append((-1 if turn is None else turn,
                                              " " if role is None else role,
                                              " " if text is None else text))
    assert got.keys() == by_id.keys()
    for conv_id, turns in by_id.items():
        cost, audit, lines = plain_repair([t[1:] for t in sorted(turns)])
        row = got[conv_id]
        assert (row.cost, row.audit) == (cost, audit), (conv_id, turns)
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_are_counted_once(spark):
    rows = [(1, None, "user", "a."), (1, 3, "user", "a."), (1, 3, "tool", ""), (1, 7, "tool", ""),
            (1, 8, "assistant", "b")]
    row = repair.repair_report(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string")).first()
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == (3, 2, 1, 1, 4)


def test_grammar_gives_back_its_strings():
    rng = random.Random(6)
    strings = ["".join(rng.choice("uad") for _ in range(rng.randrange(1, 60))) for _ in range(50)]
    strings += ["a" * n for n in range(1, 9)]
    rules, packed = repair.re_pair(strings)

    def expand(symbol):
        return symbol if isinstance(symbol, str) else "".join(map(expand, rules[symbol]))

    assert ["".join(map(expand, p)) for p in packed] == strings
    assert sum(map(len, packed)) + 2 * len(rules) < sum(map(len, strings))


def test_pieces_give_the_same_repair(spark):
    rng = random.Random(8)
    rows = [(i, t, rng.choice(ROLES), f"{t}{rng.choice(TEXTS) or ''}") for i in range(6)
            for t in range(120)]
    turns = repair.with_faults(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"))
    whole, cut = (sorted(map(tuple, repair.cheapest_edits(turns, n).collect())) for n in (500, 7))
    assert whole == cut and len(whole) == 6


def test_empty_table(spark):
    assert repair.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
