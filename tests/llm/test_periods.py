"""Periodic runs against a search through all stretches; the texts are made up for the tests."""

import hashlib
import random

from opsready.llm.periods import collapsed, run_report


def by_search(words, least=12):
    """Every stretch that has a smallest period, repeats it and can't be longer."""
    n, runs = len(words), {}
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                runs.setdefault((start, end), period)
            start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in runs.items())


def without_repetitions(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    rng = random.Random(2)
    texts = [None, "", " \n\t", "a", "a " * 11, "a " * 12, "\x0ba" * 500, "é x " * 7 + "é", "a b " * 300 + "c " + "a b " * 300]
    for _ in range(300):
        words = rng.choices("abc"[:rng.randint(1, 3)], k=rng.randint(1, 60))
        words[5:5] = rng.choices("abcdefgh", k=rng.randint(1, 25)) * rng.randint(1, 4)
        texts.append(rng.choice((" ", "\n", "  ")).join(words))
    fibonacci = ["a", "a b"]
    while len(fibonacci) < 13:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    return [*texts, fibonacci[-1], texts[20], " ".join(rng.choices("ab", k=2000))]


def test_runs_match_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i if i % 9 else None, t, i) for i, t in enumerate(texts)], "id long, text string, runs long")
    for row, text in zip(collapsed(docs.coalesce(1)).collect(), texts, strict=True):
        words = (text or "").split()
        runs = by_search(words)
        assert [tuple(r) for r in row.runs] == runs, text
        assert row.collapsed == without_repetitions(words, runs)


def test_report(spark):
    docs = spark.createDataFrame([(7, "x " + "a b c " * 4 + "y"), (8, "x y")], "doc_id long, text string")
    found = {r.doc_id: r for r in run_report(docs).collect()}
    assert found[7][1:6] == (1, 1, 12, 3, 4000) and found[8][1:6] == (0, None, None, None, None)
    assert found[7].runs_sha256 == hashlib.sha256(b"1,12,3\n").hexdigest() and found[8].runs_sha256 == hashlib.sha256().hexdigest()
    assert found[7].collapsed_sha256 == hashlib.sha256(b"x a b c y").hexdigest()


def test_very_long_and_empty(spark):
    docs = spark.createDataFrame([(1, "la " * 200_000)], "doc_id long, text string")
    assert run_report(docs).first()[1:6] == (1, 0, 200_000, 1, 200_000_000)
    assert run_report(docs.where("doc_id = 2")).count() == 0
