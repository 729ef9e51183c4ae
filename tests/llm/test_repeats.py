"""Repeated strings and passages against a brute-force search, over small texts made up here."""

import hashlib
import random
import re
from collections import Counter

import pytest

from opsready.llm.factors import repeated_passages, without_repeated_passages
from opsready.llm.suffixes import maximal_repeats, repeated_bytes, without_repeats


def covered(sequences, length):
    """Per sequence, a 1 for every element that a repeated run of ``length`` covers."""
    seen = Counter(s[i:i + length] for s in sequences for i in range(len(s) - length + 1))
    marks = []
    for s in sequences:
        mark = bytearray(len(s))
        for i in range(len(s) - length + 1):
            if seen[s[i:i + length]] > 1:
                mark[i:i + length] = b"\1" * length
        marks.append(mark)
    return marks


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choices("abcdé", k=rng.randint(1, 7))) for _ in range(n))
    passages = [words(n) for n in (60, 45, 80)]
    made = [" ".join(rng.choice([words(rng.randint(1, 60)), rng.choice(passages)]) for _ in range(4)) for _ in range(60)]
    return [*made, made[0], made[0][:-5], "a" * 3000, "b " * 900, "", None, "x", words(3000), made[5] + "\t\n " + made[5]]


def test_bytes_match_brute_force(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    rows = {r.id: r for r in without_repeats(docs).collect()}
    raw = [(t or "").encode() for t in texts]
    for i, (text, mark) in enumerate(zip(raw, covered(raw, 200), strict=True)):
        assert bytes(rows[i].kept) == bytes(b for b, m in zip(text, mark, strict=True) if not m), i
        assert [(s.start, s.end) for s in rows[i].spans] == [m.span() for m in re.finditer(b"\1+", bytes(mark))]


def test_words_match_brute_force(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    rows = {r.id: r for r in without_repeated_passages(docs).collect()}
    raw = [tuple((t or "").split()) for t in texts]
    for i, (words, mark) in enumerate(zip(raw, covered(raw, 35), strict=True)):
        assert rows[i].kept == " ".join(w for w, m in zip(words, mark, strict=True) if not m), i
        assert (rows[i].n_words, rows[i].n_removed) == (len(words), sum(mark))


def test_empty_tables_and_null_ids(spark):
    empty = spark.createDataFrame([], "id long, text string")
    assert without_repeats(empty).count() == without_repeated_passages(empty).count() == 0
    docs = spark.createDataFrame([(None, "a" * 500), (None, "a" * 500)], "id long, text string")
    assert [len(r.kept) for r in without_repeats(docs).collect()] == [500, 500]


def test_maximal_repeats_have_all_occurrences():
    text = b"xabcdyabcdzabc"
    suffixes = [text[i:] for i in range(len(text))]
    found = {(n, tuple(sorted(at))) for n, at in maximal_repeats(suffixes, [-1, *text[:-1]], 3)}
    assert found == {(4, (1, 6)), (3, (1, 6, 11))}


def test_document_queries_list_every_document(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    strings, passages = repeated_bytes(spark, folder).collect(), repeated_passages(spark, folder).collect()
    assert {r.doc_id for r in strings} == {r.doc_id for r in passages} == set(texts)
    untouched = [r for r in strings if not r.n_removed]
    assert untouched and all(r.kept_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in untouched)
