"""All stages of the corpus pipeline over a small corpus made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from opsready.llm import language, mixing

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, key int, toxicity string, leaks int, _source int, copy int, `a.b` int"


def sentences(rng, n):
    return " ".join("".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) for _ in range(n)) + "."


def rows(texts):
    return [(i, t, "en", "web" if n % 3 else "books", len(t or ""), 1, "kept", 2, 3, 4, 5) for n, (i, t) in enumerate(texts)]


def run_stages(spark, folder, names):
    """The documents after the named stages, each written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        if name in names:
            stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
            docs = spark.read.parquet(f"{folder}/{name}")
    return docs


@pytest.fixture()
def folder(spark, tmp_path):
    def write(docs, labels, items=()):
        spark.createDataFrame(rows(docs), DOCUMENTS).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
        spark.createDataFrame(list(items), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)
    return write


def test_documents_survive_without_labels(spark, folder):
    rng = random.Random(1)
    texts = [(i, sentences(rng, 30)) for i in range(50)]
    place = folder(texts, [(1, 0, None), (2, 0, 0), (999, 0, 1)])
    assert run_stages(spark, place, ["toxicity", "near_duplicates", "decontamination"]).count() == 50


def test_only_what_a_stage_rejects_is_lost(spark, folder):
    rng = random.Random(2)
    long, item = sentences(rng, 200), sentences(rng, 20)
    clean = [(i, sentences(rng, 40)) for i in range(100, 160)]
    rude = [(i, f"{sentences(rng, 10)} you stupid idiot {sentences(rng, 10)}") for i in range(200, 260)]
    odd = [(7, sentences(rng, 30)), (7, sentences(rng, 30)), (None, sentences(rng, 30)), (None, long), (8, long), (8, long), (9, long.replace(".", "")), (10, None), (11, ""),
           (12, f"{sentences(rng, 9)} {item}")]
    place = folder([*clean, *rude, *odd], [*((i, 1, 0) for i, _ in clean), *((i, 1, 1) for i, _ in rude)], [(1, item)])
    kept = run_stages(spark, place, ["toxicity", "near_duplicates", "decontamination"])
    assert kept.schema == spark.read.parquet(f"{place}/documents.parquet").schema
    found = sorted((r.doc_id or 0, r.text or "") for r in kept.collect() if r.text != long and r.doc_id != 9)
    assert found == sorted((i or 0, t or "") for i, t in [*clean, *odd[:3], *odd[7:9]])
    assert kept.where(F.length("text") >= len(long) - 1).count() == 1
    assert kept.where((F.col("toxicity") == "kept") & (F.col("leaks") == 2) & (F.col("`a.b`") == 5)).count() == kept.count()


def test_whole_run_and_empty_corpus(spark, folder):
    rng = random.Random(3)
    place = folder([(i, sentences(rng, 20)) for i in range(30)], [])
    tokens = corpus_pipeline.run(spark, place).orderBy("start").collect()
    assert tokens and tokens[0].start == 0 and all(a.start + a.n_tokens == b.start for a, b in zip(tokens, tokens[1:], strict=False))


def test_empty_corpus(spark, folder):
    assert corpus_pipeline.run(spark, folder([], [])).count() == 0


def test_mixing_keeps_clashing_columns(spark):
    docs = spark.createDataFrame([(i, "s", -i) for i in range(50)], "doc_id long, source string, _chance long")
    assert mixing.replicated(docs).columns == ["doc_id", "source", "_chance", "copy"]
    assert mixing.replicated(docs).where("_chance != -doc_id").count() == 0


def test_language_scores_of_repeated_rows_and_null_ids(spark):
    texts = [(1, "a b c"), (2, "a b new"), (2, "a b new"), (None, "a b new"), (3, None)]
    docs = spark.createDataFrame(texts, "id long, text string")
    counts = language.count_words(docs.where("id = 1"))
    model = language.fit(docs.where("id = 1"), counts)
    found = [(r.id, round(r.base, 9), round(r.score, 9)) for r in language.score(docs, counts, model).collect()]
    assert len(found) == 5 and len({f[1:] for f in found if f[0] in (2, None)}) == 1
    assert language.score(docs.where("id = 9"), counts, model).count() == 0
