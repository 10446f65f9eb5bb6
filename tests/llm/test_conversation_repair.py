"""Conversation repair against a plain search over all edits. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from cabflow.llm import conversation_repair
from cabflow.llm.conversation_repair import repair_report

TURNS = "conv_id bigint, turn bigint, role string, text string, row string, edit int"


def conversations(spark, rows):
    return spark.createDataFrame([(*row, "x", 1) for row in rows], TURNS).repartition(3)


def plain_repair(turns):
    """Cost, audit and lines of the cheapest edits of (role, text) pairs, by trying all."""
    faults = []
    for at, (role, text) in enumerate(turns):
        end = text.strip(" \t\n\x0b\f\r")[-1:]
        faults.append("unfit" if not end or (role, text) in turns[:at] else "" if end in ".!?" else "open")

    @cache
    def best(at, before, inserted):
        choices = []
        if at == len(turns) and before in ("", "assistant"):
            choices.append((0, "", ()))
        following = "assistant" if before == "user" else "user"
        if at < len(turns):
            role, text = turns[at]
            edits = [("D", 4, before, ())]
            if faults[at] != "unfit":
                extra = 3 * (faults[at] == "open")
                if role == following or role == "system" and not before:
                    edits.append(("K", extra, role, (f"{role}:{text}",)))
                edits.append(("R", 3 + extra, following, (f"{following}:{text}",)))
            for edit, own, after, line in edits:
                cost, audit, lines = best(at + 1, after, 0)
                choices.append((own + cost, edit + audit, line + lines))
        if inserted < 2:
            cost, audit, lines = best(at, following, inserted + 1)
            choices.append((3 + cost, "I" + audit, (f"{following}:", *lines)))
        return min(choices, key=lambda choice: choice[:2], default=(10 ** 9, "", ()))

    return best(0, "", 0)


@pytest.mark.parametrize("slice_size", [2, 1 << 16])
def test_repairs_equal_those_of_a_plain_search(spark, monkeypatch, slice_size):
    monkeypatch.setattr(conversation_repair, "SLICE", slice_size)
    chance = random.Random(11)
    made = {conv: [(chance.choice(["system", "user", "user", "assistant", "assistant", "tool"]),
                    chance.choice(["", " \n", "Yes.", "And then", "No!", f"Well {chance.random()}?"]))
                   for _ in range(chance.randint(1, 12))] for conv in range(150)}
    rows = [(conv, turn, *own) for conv, turns in made.items() for turn, own in enumerate(turns)]
    found = {r.conv_id: (r.cost, r.audit, r.repaired_sha256)
             for r in repair_report(conversations(spark, rows)).collect()}
    for conv, turns in made.items():
        cost, audit, lines = plain_repair(tuple(turns))
        assert found[conv] == (cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_faults_are_counted_by_conversation(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 2, "user", "Hello"), (1, 2, "user", "Hello"), (1, 5, "user", "\t"),
            (2, None, None, None), (3, 4, "assistant", "Hm."), (None, 1, "user", "Lost.")]
    found = {r.conv_id: tuple(r)[1:7] for r in repair_report(conversations(spark, rows)).collect()}
    # gaps, blank, duplicate, truncated, illegal, cost
    assert found == {1: (3, 1, 1, 1, 2, 14), 2: (0, 1, 0, 0, 0, 4), 3: (0, 0, 0, 0, 0, 3)}


def test_no_turns_give_no_conversations(spark):
    assert repair_report(conversations(spark, [])).count() == 0
