"""Conversations from quoted replies. The messages are made up for the test."""

from __future__ import annotations

import random

from branchlens.llm.quotations import build_conversations


def test_replies_are_linked_and_ordered(spark):
    rows = [
        (1, "t", "Shall we meet on Monday?\nThe room is free."),
        (2, "t", "> shall we  meet on monday?\nMonday is fine.\n"),
        (3, "t", ">> Shall we meet on Monday?\n> Monday is fine.\nGood, see you."),
        (4, "t", "> The room is free.\nIs it large?"),
        (5, "u", "> The room is free.\nOther thread."),
        (6, "t", None), (7, None, "> > nobody wrote this\nHello"), (8, "t", ""),
        (9, "t", "Monday is fine."), (10, "t", "> Monday is fine.\nAgreed."),
    ]
    messages = spark.createDataFrame(rows, "id long, thread string, text string")
    got = {r.id: (r.parent, r.root, r.depth, r.text) for r in build_conversations(messages).collect()}
    assert got == {
        1: (None, 1, 0, "Shall we meet on Monday?\nThe room is free."),
        2: (1, 1, 1, "Monday is fine."), 3: (2, 1, 2, "Good, see you."), 4: (1, 1, 1, "Is it large?"),
        5: (None, 5, 0, "Other thread."), 6: (None, 6, 0, None), 7: (None, 7, 0, "Hello"), 8: (None, 8, 0, ""),
        9: (None, 9, 0, "Monday is fine."), 10: (9, 9, 1, "Agreed."),
    }
    assert build_conversations(messages.limit(0)).count() == 0


def test_repeated_lines_and_turns(spark):
    signature = "With kind regards from all of us at the office"
    rows = [
        (1, "t", f"Can we start?\n{signature}"), (2, "t", f"Yes.\n{signature}"), (3, "t", f"> Yes.\n> {signature}\nFine."),
        (11, "u", "Tea?"), (12, "u", "> Tea?\nYes."), (13, "u", ">> Tea?\n> Yes.\nMilk?"), (14, "u", "> Milk?\nYes."),
        (15, "u", ">> Milk?\n> Yes.\nSugar?"), (16, "u", ">> Tea?\n> Yes.\nNow?"), (9000, "u", "> Yes.\nGood."),
    ]
    placed = build_conversations(spark.createDataFrame(rows, "id long, thread string, text string")).collect()
    parents = {r.id: r.parent for r in placed}
    assert parents == {1: None, 2: None, 3: 2, 11: None, 12: 11, 13: 12, 14: 13, 15: 14, 16: 12, 9000: 14}


def test_long_chains(spark):
    rows = [(i, "t", (f"> line {i - 1}\n" if i else "") + f"line {i}") for i in range(40)]
    placed = build_conversations(spark.createDataFrame(rows, "id long, thread string, text string")).collect()
    assert {(r.id, r.root, r.depth) for r in placed} == {(i, 0, i) for i in range(40)}


def expected_parents(rows):
    """Plain version for quotes of one level: all earlier authors of the rarest known line, or the latest of another.

    Leaves out quotes whose two rarest lines are equally rare.
    """
    own = {i: {line for line in text.split("\n") if line[0] != ">"} for i, _, text in rows}
    parents = {}
    for i, thread, text in rows:
        quoted = [line[2:] for line in text.split("\n") if line[0] == ">"]
        authors = {line: [j for j, t, _ in rows if t == thread and line in own[j]] for line in quoted}
        known = [line for line in quoted if authors[line] and authors[line][0] < i]
        rarity = sorted(len(authors[line]) for line in set(known))
        if known and rarity[:1] != rarity[1:2]:
            earlier = {line: [j for j in authors[line] if j < i] for line in known}
            candidates = {earlier[line][-1] for line in known} | set(earlier[min(known, key=lambda line: len(authors[line]))])
            parents[i] = max(candidates, key=lambda j: (sum(len(x) + 2 for x in known if x in own[j]), j))
    return parents


def test_lines_that_many_wrote_lead_to_the_one_that_wrote_both(spark):
    """Made-up messages: two popular lines stand together in one message only."""
    for crowd in (8, 90):
        others = [(i, "t", f"{('The plan is good.', 'The room is free.')[i % 2]}\nown {i}") for i in range(2, crowd)]
        rows = [(1, "t", "The plan is good.\nown 1\nThe room is free.")] + others
        rows += [(9000 + i, "t", f"> The plan is good.\n> The room is free.\nanswer {i}") for i in range(3)]
        placed = build_conversations(spark.createDataFrame(rows, "id long, thread string, text string")).collect()
        assert {r.id: r.parent for r in placed if r.parent} == {9000: 1, 9001: 1, 9002: 1}


def test_matches_a_plain_version(spark):
    """Made-up messages of random lines, some far more frequent than others."""
    chance = random.Random(5)
    line = lambda: f"line {int(12 * chance.random() ** 2)}"
    rows = []
    for i in range(1, 400):
        quotes = [f"> {line()}" for _ in range(chance.randrange(4))]
        rows.append((i * 37, "tu"[i % 5 == 0], "\n".join([*quotes, *{line() for _ in range(3)}])))
    placed = build_conversations(spark.createDataFrame(rows, "id long, thread string, text string")).collect()
    expected = expected_parents(rows)
    assert len(expected) > 200 and {r.id: r.parent for r in placed if r.id in expected} == expected
