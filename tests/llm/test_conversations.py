"""Repair of conversations against a search through all edits; all messages are made up for the tests."""

import hashlib
import random
import re
from itertools import product

from opsready.llm.conversations import BLANK, DUPLICATE, TRUNCATED, cheapest_edits, examined, repair_report, repaired

PATTERN = re.compile("(s?(ua)+)?")
INSERTIONS = [("", ""), *(("I" * len(x), x) for x in ("u", "a", "ua", "au"))]


def by_search(symbols):
    """Cheapest edits of a few messages, among all ways to edit each of them with up to two insertions before it."""
    ways = []
    for symbol in symbols:
        fault, role = divmod(symbol, 4)
        ways += [INSERTIONS, [("D", "")]]
        if fault < DUPLICATE:
            ways[-1] += [("K", "suax"[role]), ("R", "u"), ("R", "a")]
    cost = {"D": 3, "K": 0, "R": 2, "I": 2}
    best = None
    for way in product(*ways, INSERTIONS):
        if PATTERN.fullmatch("".join(roles for _, roles in way)):
            letters = "".join(made for made, _ in way)
            kept = [w[0] for w in way[1::2]]
            total = sum(cost[x] for x in letters) + sum(s // 4 == TRUNCATED and k in "KR" for s, k in zip(symbols, kept, strict=False))
            best = min(best or (total, letters), (total, letters))
    return best


def test_cheapest_edits_of_all_short_conversations():
    for symbols in [(), *product(range(13), repeat=1), *product(range(9), repeat=2)]:
        assert cheapest_edits(bytes(symbols)) == by_search(symbols), symbols


def test_cheapest_edits_of_longer_conversations():
    rng = random.Random(4)
    for _ in range(12):
        symbols = tuple(rng.choice((0, 1, 1, 2, 3, 5, 9)) for _ in range(4))
        assert cheapest_edits(bytes(symbols)) == by_search(symbols), symbols


def test_long_runs():
    n = 5000
    assert cheapest_edits(bytes([1] * n)) == (n, "KR" * (n // 2))
    assert cheapest_edits(bytes([1, 2] * n)) == (0, "K" * 2 * n)
    assert cheapest_edits(bytes([9] * n + [0])) == (3 * n + 3, "D" * (n + 1))


def test_report_and_repaired_messages(spark):
    long = "word " * 100_000 + "."
    rows = [(1, 0, "system", "Help."), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Yes"), (1, 4, "assistant", "Yes"), (1, None, "user", None),
            (2, 0, "user", long), (3, 5, "tool", " \n"), (None, 1, "user", "A?"), (None, 2, "assistant", "B.  "), (4, None, None, "x.")]
    messages = spark.createDataFrame([(*r, "more") for r in rows], "conv_id long, turn int, role string, text string, audit string")
    report = {r.conv_id: r for r in repair_report(messages).collect()}
    first = report[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal, first.cost, first.audit) == (2, 1, 1, 1, 2, 7, "DKKKD")
    assert first.repaired_sha256 == hashlib.sha256(b"system:Help.\nuser:Hi!\nassistant:Yes").hexdigest()
    assert (report[2].cost, report[2].audit) == (2, "KI")
    assert report[2].repaired_sha256 == hashlib.sha256(f"user:{long}\nassistant:".encode()).hexdigest()
    assert (report[3].audit, report[3].repaired_sha256) == ("D", hashlib.sha256().hexdigest())
    assert (report[None].audit, report[4].audit, report[4].gaps) == ("KK", "D", 0)
    kept = repaired(messages, examined(messages)).where("conv_id = 2").orderBy("place").collect()
    assert [(r.place, r.edit, r.role, len(r.text)) for r in kept] == [(0, "K", "user", len(long)), (1, "I", "assistant", 0)]


def test_empty_table(spark):
    assert repair_report(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_faults_are_numbered_in_order():
    assert TRUNCATED < DUPLICATE < BLANK
