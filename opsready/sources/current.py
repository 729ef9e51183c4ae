"""Current versions: the latest extract of each record.

Every extract can be re-sent with a later ``extracted_at`` and changed values,
arrive late, or repeat exactly.  Queries over "current records" keep, per id,
the row with the latest timestamp.  The selection is a ``row_number`` window
filtered to 1, which Spark turns into a partial group limit before the shuffle
(map-side reduction of repeats) and a final one after it, so the job shuffles
each distinct id at most once per input partition and never gathers a group.
Whole rows of a table are selected by their places in its files instead, so that
only ids, timestamps and places are sorted and shuffled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from opsready.sources.schemas import TABLES
from opsready.sources.tables import ARRIVAL_COLUMNS, read_table


def latest_versions(df: DataFrame, key: str, ts: str = "extracted_at", keep_arrival: bool = False) -> DataFrame:
    """One row per non-NULL ``key``: the row with the latest ``ts``.

    Rows that tie on (key, ts) but differ are resolved deterministically, so
    a recomputed partition (after a lost executor) picks the same row: by
    arrival order (the last row to arrive wins) when the frame carries the
    arrival columns of :func:`read_table`, else by the remaining columns.
    Arrival order also makes every query pick the same version of a record
    whichever columns it reads."""
    if all(c in df.columns for c in ARRIVAL_COLUMNS):
        tie_break = [F.col(c).desc() for c in ARRIVAL_COLUMNS]
    else:
        tie_break = [F.col(f.name).asc_nulls_first() for f in df.schema.fields
                     if f.name not in (key, ts) and not isinstance(f.dataType, (MapType, ArrayType))]
    w = Window.partitionBy(key).orderBy(F.col(ts).desc_nulls_last(), *tie_break)
    return (df.where(F.col(key).isNotNull())
            .withColumn("_version_rank", F.row_number().over(w))
            .where(F.col("_version_rank") == 1)
            .drop("_version_rank", *([] if keep_arrival else [c for c in ARRIVAL_COLUMNS if c in df.columns])))


# A row of the sets that ``latest_rows`` makes covers this many words of 64 rows.
_WORDS = 16


def latest_rows(df: DataFrame, key: str, ts: str, file: str = "_arrival_file", row: str = "_arrival_row",
                keep_arrival: bool = False) -> DataFrame:
    """The rows that :func:`latest_versions` selects, for wide rows with arrival columns.

    ``file`` and ``row`` name the place that each row of ``df`` has for itself.  The rows to
    keep are found from ids, timestamps and places alone.  They are sent to all tasks as a bit for each row
    (about 20 MB for 100 million rows), so wide rows are neither sorted nor shuffled."""
    place = [c for c in (file, row) if c not in ARRIVAL_COLUMNS]
    w = Window.partitionBy(key).orderBy(F.col(ts).desc_nulls_last(), *(F.col(c).desc() for c in (*ARRIVAL_COLUMNS, *place)))
    latest = (df.where(F.col(key).isNotNull()).select(key, ts, *ARRIVAL_COLUMNS, *place)
              .withColumn("_version_rank", F.row_number().over(w)).where(F.col("_version_rank") == 1))
    chunk = F.floor(F.col(row) / (64 * _WORDS)).alias("_chunk")
    word, bit = F.floor(F.col(row) / 64) % _WORDS, (F.col(row) % 64).cast("int")
    words = (latest.groupBy(F.col(file), chunk, word.alias("_word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits")))
    kept = words.groupBy(file, "_chunk").agg(
        F.array(*[F.max(F.when(F.col("_word") == i, F.col("_bits"))) for i in range(_WORDS)]).alias("_kept"))
    columns = [c for c in df.columns if c not in place and (keep_arrival or c not in ARRIVAL_COLUMNS)]
    return (df.withColumn("_chunk", chunk).join(F.broadcast(kept), [file, "_chunk"])
            .where(F.getbit(F.get("_kept", word.cast("int")), bit) == 1).select(*columns))


def current_records(spark, base_dir: str, name: str, columns=None) -> DataFrame:
    """Current rows of a raw extract, optionally pruned to ``columns`` first."""
    _, key, ts = TABLES[name]
    df = read_table(spark, base_dir, name, arrival=True)
    if columns is None:
        return latest_rows(df, key, ts)
    keep = [key] + [c for c in columns if c not in (key, ts)] + [ts, *ARRIVAL_COLUMNS]
    return latest_versions(df.select(*keep), key, ts)
