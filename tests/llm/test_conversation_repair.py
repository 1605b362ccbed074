"""Repair of conversations, compared with trying every edit."""

import random
import re
from hashlib import sha256

import pytest

from learnkit.llm.conversation_repair import repair, repair_conversations

LEGAL = re.compile(r"(s?(ua)+)?")


def cheapest(kinds):
    """(cost, audit) by trying all ways to keep, rename, delete and insert turns."""
    best, most = None, len(kinds) + 3

    def extend(i, roles, cost, audit):
        nonlocal best
        if best and (cost, audit) > best or len(roles) > most:
            return
        if i == len(kinds) and LEGAL.fullmatch(roles):
            best = min(best or (cost, audit), (cost, audit))
        if not re.fullmatch(r"s?(ua)*u?", roles):
            return
        for role in "ua":
            extend(i, roles + role, cost + 3, audit + "I")
        if i < len(kinds):
            extend(i + 1, roles, cost + 4, audit + "D")
            if kinds[i] != "-":
                cut = 3 * kinds[i].isupper()
                extend(i + 1, roles + kinds[i].lower(), cost + cut, audit + "K")
                for role in "ua":
                    extend(i + 1, roles + role, cost + 3 + cut, audit + "R")

    extend(0, "", 0, "")
    return best


def test_repair_is_cheapest_and_least():
    chance = random.Random(5)
    assert repair("") == (0, "")
    for _ in range(300):
        kinds = "".join(chance.choice("suaxSUAX-ua") for _ in range(chance.randint(1, 6)))
        assert repair(kinds) == cheapest(kinds), kinds


def test_long_conversation():
    cost, audit = repair("s" + "ua" * 20_000 + "uu-" + "ua" * 20_000)
    assert (cost, len(audit)) == (3 + 4, 80_004)


def test_rows(spark):
    # Made-up chat turns: conversation, turn, role, text.
    rows = [
        (1, 0, "user", "Hello?"), (1, 1, "assistant", "Hi."), (1, 1, "assistant", "Hi."), (1, 5, "user", " \t"), (1, 6, "user", "And then"),
        (2, None, "system", "Be brief."), (2, 3, "tool", "Done!"), (2, 4, "assistant", "Good. \n"),
        (None, 1, None, "Who?"), (3, 2, "assistant", None),
    ]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, conv string, name int")
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_conversations(df).collect()}

    def digest(*lines):
        return sha256("\n".join(lines).encode()).hexdigest()

    assert got == {
        # The unfinished question is cheaper to delete than to answer.
        1: (3, 1, 1, 1, 2, 12, "KKDDD", digest("user:Hello?", "assistant:Hi.")),
        2: (0, 0, 0, 0, 2, 3, "KRK", digest("system:Be brief.", "user:Done!", "assistant:Good. \n")),
        None: (0, 0, 0, 0, 0, 4, "D", digest()),
        3: (0, 1, 0, 0, 0, 4, "D", digest()),
    }
    assert repair_conversations(df.limit(0)).collect() == []


@pytest.mark.parametrize("turns", [30_000])
def test_one_long_conversation(spark, turns):
    rows = spark.range(turns).selectExpr(
        "7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('turn ', id, '.') as text")
    row = repair_conversations(rows).first()
    text = "\n".join(f"{('user', 'assistant')[i % 2]}:turn {i}." for i in range(turns))
    assert (row["cost"], row["audit"], row["repaired_sha256"]) == (0, "K" * turns, sha256(text.encode()).hexdigest())
