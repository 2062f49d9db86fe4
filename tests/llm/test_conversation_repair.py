"""Conversation repair against exhaustive search. All chat turns are made up for the tests."""

import itertools
import random
import re

from flightlens.llm.conversation_repair import apply_edits, cheapest_edits, repair, repair_conversations, repair_digests

MESSAGE = "conv_id long, turn long, role string, text string"


def every_repair(codes, inserts):
    """All (cost, letters) with at most ``inserts`` insertions, written down from the rules."""
    for extra in range(inserts + 1):
        for letters in set(itertools.permutations("I" * extra + "x" * len(codes))):
            for edits in itertools.product("KRD", repeat=len(codes)):
                left = iter(edits)
                audit = "".join(next(left) if c == "x" else "I" for c in letters)
                # Roles that an edit may choose stand as "?", an unknown kept role as "o".
                cost, roles, at = 0, "", 0
                for letter in audit:
                    code = "" if letter == "I" else codes[at]
                    at += letter != "I"
                    cost += {"K": 0, "R": 1, "D": 2, "I": 5}[letter]
                    if letter != "D":
                        cost += 5 * code.isupper() + 10_000 * (code == "-")
                        roles += code.lower() if letter == "K" else "?"
                if re.fullmatch(r"(s?([u?][a?])+)?", roles):
                    yield cost, audit


def test_search_equals_trying_everything():
    rng = random.Random(4)
    for _ in range(150):
        codes = "".join(rng.choice("suaSUAo-") for _ in range(rng.randint(0, 4)))
        assert cheapest_edits(codes) == min(every_repair(codes, 2)), codes


def test_long_conversations_stay_cheap_to_search():
    assert cheapest_edits("s" + "ua" * 20_000) == (0, "K" * 40_001)
    assert cheapest_edits("uu" * 3)[0] == 3


def test_edits_give_the_repaired_messages():
    said = [("system", "Be brief."), ("assistant", "Hello."), ("user", "Hi."), ("bot", "Yes.")]
    assert apply_edits(said, "KRRD") == [("system", "Be brief."), ("user", "Hello."), ("assistant", "Hi.")]
    assert apply_edits([("user", "Hi.")], "KI") == [("user", "Hi."), ("assistant", "")]


def test_each_message_counts_for_its_first_fault():
    found = repair([0, 1, 1, 5, 6, 9], [("user", "Go on."), ("assistant", "It is"), ("assistant", "It is"), ("user", " \t\n"),
                                        ("user", "Why?"), ("assistant", "So it is.  ")])
    assert (found["gaps"], found["blank"], found["duplicate"], found["truncated"], found["illegal"]) == (5, 1, 1, 1, 2)
    assert (found["cost"], found["audit"]) == (8, "DDDDKK")


def test_odd_rows_and_names(spark):
    rows = [(1, None, None, None), (2, 3, None, "Hm."), (2, None, "user", None), (None, 0, "user", "A."), (None, 1, "assistant", "B."),
            (3, 0, "user", "q\0?"), (3, 0, "user", "q\0?"), (3, 1, "assistant", "x" * 200_000 + ".")]
    messages = spark.createDataFrame(rows, MESSAGE).selectExpr("conv_id chat", "turn", "role id", "text", "1 as cost", "2 as messages")
    found = {r.chat: r for r in repair_conversations(messages, "chat", "turn", "id").collect()}
    assert found[1].asDict() | {"chat": 0} == dict(chat=0, gaps=0, blank=0, duplicate=0, truncated=0, illegal=0, cost=0, audit="", repaired=[])
    assert (found[2].blank, found[2].audit, found[2].cost) == (1, "DD", 4)
    assert [m.role for m in found[None].repaired] == ["user", "assistant"]
    assert (found[3].duplicate, found[3].audit, found[3].repaired[1].text) == (1, "KDK", rows[-1][3])
    digests = repair_digests(spark.createDataFrame(rows[:1], MESSAGE)).first()
    assert digests.repaired_sha256.startswith("e3b0c44298fc1c14")
    assert repair_conversations(spark.createDataFrame([], MESSAGE)).count() == 0
