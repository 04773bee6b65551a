"""Conversation repair against all short edit sequences, and on odd rows made up for the tests."""

import hashlib
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from urbanmove.llm.conversation_repair import cheapest_repair, conversation_hashes, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def all_repairs(codes, budget):
    """Every sound result within the budget, by trying all edits."""
    found = []

    def walk(row, roles, cost, audit):
        if cost > budget:
            return
        if row == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
        if re.fullmatch("s?(ua)*u?", roles):
            for role in "ua":
                walk(row, roles + role, cost + 3, audit + "I")
            if row < len(codes):
                code = codes[row]
                walk(row + 1, roles, cost + 4, audit + "D")
                if code != "x":
                    more = 3 if code.isupper() else 0
                    walk(row + 1, roles + code.lower(), cost + more, audit + "K")
                    for role in "ua":
                        walk(row + 1, roles + role, cost + 3 + more, audit + "R")

    walk(0, "", 0, "")
    return found


def test_least_cost_and_least_audit():
    for codes in ["", *map("".join, product("suaUxo", repeat=2)), *map("".join, product("suAx", repeat=3)), "uaxsu", "auaus", "uuaoa"]:
        cost, audit = cheapest_repair(codes)
        assert (cost, audit) == min(all_repairs(codes, cost)), codes


def test_segments_give_what_the_whole_gives():
    rnd = random.Random(4)
    for _ in range(60):
        codes = "".join(rnd.choices("suaSUAox", k=rnd.randint(3, 40)))
        assert cheapest_repair(codes, rnd.randint(1, 7)) == cheapest_repair(codes)


@pytest.fixture(scope="module")
def rows():
    # Made-up chat turns with every kind of fault.
    return [
        (1, 0, "user", "Hi.", ""), (1, 1, "assistant", "Yes?", ""),
        (2, 0, "system", "Be brief.", ""), (2, 2, "user", "and then", ""), (2, 2, "user", "and then", ""), (2, 5, "assistant", " \t", ""),
        (3, None, None, None, ""), (3, None, "user", "Why?", ""),
        (4, 7, "assistant", "x" * 200_000 + ".", ""),
        (None, 1, "user", "A.", ""), (None, 2, "tool", "B.", ""),
    ]


def test_counts_audits_and_turns(spark, rows):
    audits, turns = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
    got = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (3, 1, 1, 1, 1, 14, "KKDDI"),
        3: (0, 1, 0, 0, 1, 7, "DKI"),
        4: (0, 0, 0, 0, 0, 3, "IK"),
        None: (0, 0, 0, 0, 1, 3, "KR"),
    }
    kept = {}
    for r in turns.orderBy("conv_id", "place").collect():
        kept.setdefault(r.conv_id, []).append((r.place, r.edit, r.role, r.text[:10]))
    assert kept[2] == [(1, "K", "system", "Be brief."), (2, "K", "user", "and then"), (3, "I", "assistant", "")]
    assert kept[None] == [(1, "K", "user", "A."), (2, "R", "assistant", "B.")]
    hashes = {r.conv_id: r.repaired_sha256 for r in conversation_hashes(turns).collect()}
    assert hashes[3] == hashlib.sha256(b"user:Why?\nassistant:").hexdigest()
    assert hashes[4] == hashlib.sha256(b"user:\nassistant:" + b"x" * 200_000 + b".").hexdigest()
    assert len(hashes) == 5


def test_no_conversations(spark):
    audits, turns = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert audits.count() == turns.count() == conversation_hashes(turns).count() == 0


def test_a_long_conversation_is_repaired_in_order(spark):
    rows = spark.range(3000).select(F.lit("c").alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat("id", F.lit(".")).alias("text"))
    audits, turns = repair_conversations(rows.repartition(5))
    assert audits.first().audit == "K" * 3000
    assert [int(r.text[:-1]) for r in turns.collect()] == list(range(3000))
