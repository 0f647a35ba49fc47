"""All turns here are made up for the tests."""

import hashlib
import random
import re
from heapq import heappop, heappush

import pytest

from crashstar.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def searched(turns):
    """The best (cost, edits) by trying all repairs in the order of their cost."""
    heap = [(0, "", 0, "")]
    while True:
        cost, edits, done, roles = heappop(heap)
        if done == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if not re.fullmatch("s?(ua)*u?", roles) or len(roles) > len(turns) + 3:
            continue
        for role in "ua":
            heappush(heap, (cost + 2, edits + "I", done, roles + role))
        if done < len(turns):
            turn = turns[done]
            heappush(heap, (cost + 3, edits + "D", done + 1, roles))
            if not turn & conversations.MUST_GO:
                extra = turn // conversations.CUT_OFF
                heappush(heap, (cost + extra, edits + "K", done + 1, roles + "?sua"[turn & 3]))
                for role in "ua":
                    heappush(heap, (cost + extra + 2, edits + "R", done + 1, roles + role))


@pytest.mark.parametrize("stretch", [1, 3, 1000])
def test_edits_are_the_cheapest(stretch):
    draw = random.Random(stretch)
    for _ in range(150):
        turns = bytes(draw.choice([0, 1, 2, 2, 3, 3, 6, 10, 11]) for _ in range(draw.randrange(6)))
        assert conversations.cheapest_edits(turns, stretch) == searched(turns)


def test_long_conversations_are_solved_in_stretches():
    turns = bytes(random.Random(1).choices([0, 1, 2, 3, 6, 11], k=3000))
    assert conversations.cheapest_edits(turns, 100) == conversations.cheapest_edits(turns, 3000)


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"),
        (2, 0, "user", "Hello."), (2, 2, "user", "Hello."), (2, 5, "user", "And then"), (2, None, "assistant", " \n"),
        (3, 0, None, None), (4, 1, "tool", "Result."), (4, 1, "", "x?"),
        (None, 0, "system", "Be kind."), (None, 1, "user", "Yes."),
    ]
    return spark.createDataFrame([(*r, 0.5) for r in rows], SCHEMA + ", audit double")


def test_report_and_repaired_turns(spark, turns):
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (5,), (None,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(turns, ids).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found[1] == (0, 0, 0, 0, 0, 0, "KK", digest("user:Hello.", "assistant:Hi!"))
    assert found[2] == (3, 1, 1, 1, 2, 9, "DKDR", digest("user:Hello.", "assistant:And then"))
    assert found[3] == (0, 1, 0, 0, 0, 3, "D", digest(""))
    assert found[4][:6] == (0, 0, 0, 0, 1, 4) and found[4][6] == "RR"
    assert found[5] == (0, 0, 0, 0, 0, 0, "", digest(""))
    assert found[None] == (0, 0, 0, 0, 0, 2, "KKI", digest("system:Be kind.", "user:Yes.", "assistant:"))


def test_repaired_turns_are_in_order(turns):
    repaired = conversations.apply_edits(turns, conversations.find_edits(turns))
    assert [tuple(r)[1:] for r in repaired.where("conv_id = 2").collect()] == [(0, "user", "Hello."), (1, "assistant", "And then")]


def test_no_turns(turns):
    nothing = turns.limit(0)
    assert conversations.repair_report(nothing, nothing).count() == 0
