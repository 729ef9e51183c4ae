"""Reading the raw extracts under their declared schemas."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsready.sources.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


# Columns that record where a row arrived: the file's modification time, a
# hash of its path and the row's index within it.  They break ties between
# differing versions that share an id and a timestamp (the last row to arrive
# wins) and are fixed-width, so they add 24 bytes per row to a shuffle.
ARRIVAL_COLUMNS = ("_arrival_time", "_arrival_file", "_arrival_row")


def read_table(spark: SparkSession, base_dir: str, name: str, arrival: bool = False) -> DataFrame:
    """Read one Parquet extract with its declared schema.

    A missing input is an error (Spark raises on a path that does not exist);
    there is no fallback to generated data.  Columns are matched by name, so their
    order in the files doesn't matter.  ``csv_extracts`` reads extracts that arrive as CSV."""
    schema = TABLES[name][0]
    df = spark.read.schema(schema).parquet(table_path(base_dir, name))
    return df.select(*schema.fieldNames(), *(arrival_columns() if arrival else []))


def arrival_columns():
    """The arrival columns of a Parquet scan (batch or streaming)."""
    return [F.col("_metadata.file_modification_time").alias("_arrival_time"),
            F.xxhash64(F.col("_metadata.file_path")).alias("_arrival_file"),
            F.col("_metadata.row_index").alias("_arrival_row")]
