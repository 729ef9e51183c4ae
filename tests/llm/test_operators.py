"""The other training-data operators: against brute force, as exact round trips, or by held-out accuracy.

All texts, insults and vectors here are made up for the tests."""

import os
import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from opsready.llm import decontamination, jaccard, language, licences, mixing, neighbours, tokens, toxicity
from opsready.llm.textarrays import as_texts

ODD = [None, "", " \t\n", "one", "one two", "Ünï cödé  x", "word " * 3000, "a　 b <b> 'tis we'll"]


def sentences(rng, n):
    return " ".join("".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    bases = [sentences(rng, n) for n in (40, 200, 12)]
    near = []
    for base in bases * 12:
        words = base.split()
        words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    texts = [*ODD, *near, *(sentences(rng, rng.randint(1, 90)) for _ in range(60)), bases[0], bases[0].upper(), "one TWO"]
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


def brute_components(rows):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    links = dict.fromkeys(sets, 0)
    for i in sets:
        for j in sets:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
                links[i], links[j] = links[i] + 1, links[j] + 1
    return {i: (len(sets[i]), root(i), links[i]) for i in sets}


def test_near_duplicates_match_brute_force(spark, rows):
    found = jaccard.jaccard_classes(spark.createDataFrame(rows, "id long, text string")).collect()
    assert {r.id: (r.n_ngrams, r.component, r.n_links) for r in found} == brute_components(rows)


def test_large_blocks_are_cut_without_losing_links(spark, rows, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 4)
    found = jaccard.jaccard_classes(spark.createDataFrame(rows, "id long, text string")).collect()
    assert {r.id: (r.n_ngrams, r.component, r.n_links) for r in found} == brute_components(rows)


def test_links_just_below_and_at_the_similarity(spark):
    # Texts of 75 to 87 shared words and an ending of their own: similarities lie on both sides of 0.75.
    rng = random.Random(8)
    base = sentences(rng, 90).split()
    rows = [(i, " ".join([*base[:75 + i % 13], *sentences(rng, 14 - i % 9).split()])) for i in range(120)]
    expected = brute_components(rows)
    assert 0 < sum(links for _, _, links in expected.values()) < 120 * 119
    found = jaccard.jaccard_classes(spark.createDataFrame(rows, "id long, text string")).collect()
    assert {r.id: (r.n_ngrams, r.component, r.n_links) for r in found} == expected


def test_repeated_rows_and_null_ids_link_as_rows(spark):
    text = "a b c d e f g h"
    rows = [(5, text), (5, text), (5, "other words stand in this text"), (None, text), (9, text.upper()), (10, None)]
    found = jaccard.jaccard_classes(spark.createDataFrame(rows, "id long, text string")).collect()
    assert sorted((r.id or 0, r.n_ngrams, r.component or 0, r.n_links) for r in found) == [
        (0, 4, 0, 0), (5, 2, 5, 0), (5, 4, 5, 2), (5, 4, 5, 2), (9, 4, 5, 2), (10, 0, 10, 0)]


def test_overlaps_match_set_intersections():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.zipf(1.2, rng.integers(1, 300)).clip(0, 500)).astype(np.uint64) for _ in range(90)]
    expected = [[0 if i == j else len(np.intersect1d(a, b)) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    assert jaccard.overlaps(sets).tolist() == expected


def test_near_duplicates_of_an_empty_table(spark):
    assert jaccard.jaccard_classes(spark.createDataFrame([], "id long, text string")).count() == 0


def test_token_files_hold_the_library_ids(spark, rows):
    from tokenizers import Tokenizer

    library, start = Tokenizer.from_file(tokens.byte_bpe_path()), 0
    found = {r.doc_id: r for r in tokens.token_output(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], np.uint32)
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes())), text
        start += len(ids)


def test_training_files_spread_the_copies_of_a_document(spark, tmp_path):
    docs = [(i, f"text {i}") for i in range(20) for _ in range(10)]
    spark.createDataFrame(docs, "doc_id long, text string").coalesce(1).write.parquet(str(tmp_path / "docs"))
    found = corpus_pipeline.write_tokens(spark, spark.read.parquet(str(tmp_path / "docs")), str(tmp_path)).orderBy("start").collect()
    order = [r.doc_id for r in found]
    assert sorted(order) == [i for i, _ in docs]
    assert sum(a == b for a, b in zip(order, order[1:])) < 40 and sum(a > b for a, b in zip(order, order[1:])) > 60


def test_token_file_round_trip_and_damage():
    ids = np.random.default_rng(1).zipf(1.3, 70_001).clip(0, 50_000).astype(np.uint32)
    file = tokens.pack(ids, np.array([7, 9]), np.array([70_000, 1]))
    got, docs, lengths = tokens.unpack(file)
    assert (got == ids).all() and docs.tolist() == [7, 9] and lengths.tolist() == [70_000, 1]
    with pytest.raises(ValueError):
        tokens.unpack(file[:-4])
    with pytest.raises(ValueError):
        tokens.unpack(file[:-40] + bytes(40))


def test_reordered_benchmark_passages_are_found(spark):
    rng = random.Random(8)
    first, second, other = (sentences(rng, 20) for _ in range(3))
    docs = spark.createDataFrame([(1, f"Well: {second.upper()}! {other} {first}."), (2, other), (3, first), (4, None), (5, "")], "doc_id long, text string")
    items = spark.createDataFrame([(10, f"{first} {second}"), (11, None), (12, "too short"), (None, first)], "item_id long, text string")
    found = {r.doc_id: r.leaks for r in decontamination.with_leaks(docs, items).collect()}
    assert [(x.item_id, x.n_tiles, x.coverage) for x in found[1]] == [(10, 2, 1.0)]
    assert not any(found[i] for i in (2, 3, 4, 5))


def test_tiles_do_not_overlap():
    # Words 0-9 of one text are words 0-9 of the other, and words 5-14 are words 20-29.
    x, y = np.array([*range(6), *range(5, 11)]), np.array([*range(6), *range(20, 26)])
    assert sorted(decontamination.tiles(x, y)) == [5, 10]


def test_mixing_reaches_the_weights_and_repeats_itself(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "CASE WHEN id % 3 = 0 THEN 'rare' WHEN id % 50 = 1 THEN NULL ELSE 'hot' END AS source", "'t' AS text", "1 AS copy")
    mixed = mixing.replicated(docs, {"rare": 3.0, "hot": 1.0}, size=8000).collect()
    counts = Counter(r.source for r in mixed)
    assert set(counts) == {"rare", "hot"} and abs(counts["rare"] - 6000) < 400 and abs(counts["hot"] - 2000) < 250
    assert mixed == mixing.replicated(docs.repartition(7), {"rare": 3.0, "hot": 1.0}, size=8000).collect()
    assert mixing.replicated(docs.limit(0)).count() == 0


def test_poisson_steps_have_the_wanted_mean():
    for rate in (0.01, 1.0, 900.0):
        steps = mixing.poisson_steps(rate)
        assert abs((1 - steps).sum() - rate) < 1e-6 * max(1, rate)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(2)
    insults = ("blorp", "snark", "grumf")
    made = [(i, sentences(rng, 60) + (f" {rng.choice(insults)} {rng.choice(insults)} you" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(900)]
    train = spark.createDataFrame(made[:600], "key long, text string, label int")
    model = toxicity.fit(train.select("key", "text"), train.select("key", "label"))
    scores = model.scores(as_texts(pa.array([t for _, t, _ in made[600:]])))
    assert np.mean((scores >= 0.5) == [label for _, _, label in made[600:]]) > 0.97
    odd = toxicity.score(spark.createDataFrame(list(enumerate(ODD)), "toxicity long, text string"), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.toxicity <= 1 for r in odd)


def test_toxicity_without_labels_is_even(spark):
    docs = spark.createDataFrame([(1, "x")], "key long, text string")
    assert toxicity.score(docs, toxicity.fit(docs, docs.selectExpr("key", "CAST(NULL AS INT) AS label"))).first().toxicity == 0.5


def test_language_model_counts_match_brute_force(spark, rows):
    docs = spark.createDataFrame(rows, "id long, text string")
    train = docs.where("id % 7 <> 1")
    counts = language.count_words(train)
    found = {r.id: r for r in language.score(docs, counts, language.fit(train, counts)).collect()}
    words = {i: [*(text or "").encode().lower().split(), None] for i, text in rows}
    seen = Counter(w for i in words if i % 7 != 1 for w in words[i])
    total = sum(seen.values()) + len(seen) + 1
    for i, own in words.items():
        assert (found[i].n_tokens, found[i].n_known) == (len(own), sum(w in seen for w in own))
        assert found[i].base == pytest.approx(sum(log10((seen[w] + 1) / total) for w in own))
        assert found[i].score < 0


def test_nearest_neighbours_find_most_of_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(900, 16))
    vectors[100:130] = vectors[100]  # equal vectors: ties go to the smaller id
    data = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [float("nan")] * 16)]
    table = spark.createDataFrame(data, "id long, vector array<double>")
    found = neighbours.nearest(table, table.where("id % 50 = 0")).collect()
    unit, hits = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 0
    for query in range(0, 900, 50):
        close = np.round(unit @ unit[query], 12)
        close[query] = -2
        hits += len(set(np.lexsort((np.arange(900), -close))[:5].tolist()) & {r.id for r in found if r.query == query})
    assert len(found) == 18 * 5 and hits >= 0.9 * len(found)
    assert [r.id for r in sorted(found, key=lambda r: r["rank"]) if r.query == 100] == [101, 102, 103, 104, 105]


def test_licence_notices_and_other_sentences(spark):
    docs = spark.createDataFrame([(1, "Some text. Released under the MIT License. More."), (2, "A license to drive is needed here."), (3, None), (4, "")], "doc_id long, text string")
    found = {(r.doc_id, r.family) for r in licences.licence_notices(docs, licences.fit(spark)).collect()}
    assert found == {(1, "mit"), (2, licences.UNKNOWN)}


def test_licences_wrapped_over_lines_and_side_by_side(spark):
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version %d of the License, or
# (at your option) any later version."""
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:"
    texts = {
        "gpl-3.0": gpl % 3, "bsd-3-clause": bsd, "apache-2.0": "Some words before.\nLicensed under the Apache License,\nVersion 2.0.\nAnd some after.",
        "mit": "MIT License", "mit ": "// SPDX-License-Identifier: MIT", "unknown": gpl % 2, "apache-2.0 mit": "License: MIT\nLicense: Apache-2.0",
        "cc-by-4.0 gpl-3.0": f"Licensed under CC BY 4.0.\n\n{gpl % 3}"}
    found = licences.licence_notices(spark.createDataFrame([(k, t) for k, t in texts.items()], "doc_id string, text string"), licences.fit(spark)).collect()
    assert {k: " ".join(sorted(r.family for r in found if r.doc_id == k)) for k in texts} == {k: k.strip() for k in texts}


def test_related_licences_are_told_apart(spark):
    """Wordings that are not among the notices of the training."""
    gnu = ("{} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software "
           "Foundation, either version 3 of the License, or (at your option) any later version.")
    texts = {
        "gpl-3.0": gnu.format("Sample", ""), "lgpl-3.0": gnu.format("Sample", "Lesser "), "agpl-3.0": gnu.format("Sample", "Affero "),
        "isc": "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.",
        "unknown": "This file is not released under the MIT License.", "mit": "This file is released under the MIT License."}
    found = licences.licence_notices(spark.createDataFrame([(k, t) for k, t in texts.items()], "doc_id string, text string"), licences.fit(spark)).collect()
    assert {r.doc_id: r.family for r in found} == {k: k for k in texts}


def test_tokenizer_folder_is_named():
    assert os.path.exists(tokens.byte_bpe_path())
