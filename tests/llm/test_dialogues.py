"""Conversation repair against a search over all edits; the turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import re

from contrail.llm.dialogues import audit, least_audits, repair_report, repaired_turns

WHOLE = re.compile(r"(s?(ua)+)?")


def cheapest(codes):
    """Least cost, then least audit, by trying edits in order of cost; inserts are limited to two in a row."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(codes) and WHOLE.fullmatch(roles):
            return cost, edits
        if not edits.endswith("II"):
            for role in "ua":
                heapq.heappush(queue, (cost + 5, edits + "I", at, roles + role))
        if at < len(codes):
            code = codes[at]
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, roles))
            if code != "-":
                more = cost + 5 * code.isupper()
                heapq.heappush(queue, (more, edits + "K", at + 1, roles + code.lower()))
                for role in "ua":
                    heapq.heappush(queue, (more + 1, edits + "R", at + 1, roles + role))


def test_least_audits_equal_a_search():
    conversations = ["".join(c) for n in range(4) for c in itertools.product("suaoUA-", repeat=n)]
    conversations += ["suauauaua", "uuaauuaa", "asuauusa", "saUaauu"]
    assert least_audits(conversations) == [cheapest(c) for c in conversations]


def test_long_conversation():
    cost, edits = least_audits(["ua" * 50_000 + "u" + "ua" * 50_000])[0]
    assert cost == 2 and len(edits) == 200_001 and edits.count("D") == 1


TURNS = [
    (1, 0, "system", "Hello."),
    (1, 1, "user", "How are you?"),
    (1, 1, "user", "How are you?"),
    (1, 4, "user", "Fine! \n"),
    (1, 5, "assistant", " \t"),
    (2, None, None, "No role."),
    (2, 3, "user", None),
    (3, 0, "user", "cut"),
]
SCHEMA = "conv_id int, turn int, role string, text string"


def test_report_and_repaired_turns(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA).selectExpr("*", "'x' AS audit", "1 AS _digest")
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (4,)], "conv_id int")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(map(tuple, repair_report(turns, ids).collect())) == [
        (1, 2, 1, 1, 0, 2, 5, "KKDRD", sha("system:Hello.\nuser:How are you?\nassistant:Fine! \n")),
        (2, 0, 1, 0, 0, 1, 4, "DD", sha("")),
        (3, 0, 0, 0, 1, 0, 2, "D", sha("")),
        (4, 0, 0, 0, 0, 0, 0, "", sha("")),
    ]
    rows = sorted(map(tuple, repaired_turns(turns, audit(turns)).collect()))
    assert rows == [(1, 0, "system", "Hello."), (1, 1, "user", "How are you?"), (1, 2, "assistant", "Fine! \n")]


def test_no_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert audit(nothing).collect() == repair_report(nothing, nothing).collect() == []
