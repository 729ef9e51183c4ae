"""From raw documents to mixed, clean training tokens.

``STAGES`` lists the steps in order.  Each takes (spark, docs, sf_dir) and returns
a table, which is written and read again before the next step.  All but the last return
the columns of documents: toxic documents, all but one document of each group of near
duplicates and documents that hold benchmark items are removed, then sources are
mixed in equal parts.  The last step writes token files in random order and lists what they hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsready.llm import decontamination, jaccard, mixing, tokens, toxicity
from opsready.llm.names import neutral
from opsready.llm.scratch import Scratch

# Decides the order of the training files.
SEED = 0


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity below 0.5, by a model trained on the labels in ``sf_dir``.

    Unless some documents are labelled toxic and others not, there is nothing to learn, and all documents stay."""
    labels, keyed = toxicity.training_labels(spark, sf_dir), docs.select(F.col("doc_id").alias("key"), "text")
    if labels.where("label in (0, 1)").join(keyed.select("key"), "key", "left_semi").select("label").distinct().count() < 2:
        return docs
    named = neutral(docs, "text")
    return toxicity.score(named, toxicity.fit(keyed, labels)).where("toxicity < 0.5").select(*named.columns).toDF(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates.

    ``docs`` is read from files, and its rows are told apart by their place in them: ids may be null or repeat."""
    placed = docs.select(F.struct("*").alias("doc"), "text", F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("at"))
    files = enumerate(sorted(r.path for r in placed.select("path").distinct().collect()))
    # One row for each input file: always small enough to broadcast.
    numbers = F.broadcast(spark.createDataFrame(list(files), "file long, path string"))
    rows = placed.join(numbers, "path").withColumn("id", F.shiftleft("file", 40) + F.col("at"))
    kept = jaccard.jaccard_classes(rows.select("id", "text")).where("id = component").select("id")
    return rows.select("id", "doc").join(kept, "id", "left_semi").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold none of the benchmark items in ``sf_dir``."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet").select(F.col("item_id").cast("long").alias("item_id"), "text")
    named = neutral(docs, "text")
    return decontamination.with_leaks(named, benchmark).where(F.size("leaks") == 0).select(*named.columns).toDF(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated by chance, so that all sources have equal parts, in shuffled order."""
    named = neutral(docs, "doc_id", "source")
    return mixing.replicated(named).select(*named.columns).toDF(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents in random order, and per document: doc_id, start, n_tokens, ids_crc32.

    ``docs`` is read from files.  A row's place in them decides its order, so copies of a document
    are spread; the part of a file's name that differs from run to run does not count."""
    file = F.regexp_replace("_metadata.file_name", "-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", "")
    return tokens.token_output(docs.withColumn("place", F.xxhash64(file, "_metadata.row_index", F.lit(SEED))), order="place")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    scratch, docs = Scratch(spark), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs
