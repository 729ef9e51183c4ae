"""Extracts that arrive as CSV files with a header.

Source systems order their columns as they like, add new ones, and may change
both from one file to the next.  Each file's header is matched to the declared schema by name.
"""

import csv
import os
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from opsready.sources.export import READ_OPTIONS
from opsready.sources.schemas import TABLES


def file_headers(spark: SparkSession, path: str, names: list[str]) -> dict[str, tuple[list[str], bool]]:
    """Column names of each CSV file at ``path``, and whether text in it holds line breaks.

    The header is the line that holds all of ``names``; one pass over the lines finds those of all files."""
    is_header = reduce(lambda a, b: a & b, (F.contains("value", F.lit(name)) for name in names))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.text(path).groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.max(F.when(is_header, F.col("value"))).alias("header"), F.max(quotes % 2 == 1).alias("breaks"))
    headers = {r.file: (next(csv.reader([(r.header or "").lstrip("﻿")]), []), r.breaks) for r in lines.collect()}
    for file, (header, _) in headers.items():
        if missing := sorted(set(names) - set(header)):
            raise ValueError(f"{file} has no header with the declared columns {', '.join(missing)}")
    return headers


def read_csv_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The rows of extract ``name`` in ``folder``, ``<name>.csv`` being a file or a folder of files, under its declared schema.

    A file is read by several tasks, unless text in it holds line breaks: then one task reads it.
    Undeclared columns are ignored.  A missing file or declared column is an error, and so is a value that doesn't
    fit its type.  An empty field is NULL and a quoted empty one is empty text."""
    schema, path = TABLES[name][0], os.path.join(folder, f"{name}.csv")
    files_by_header = defaultdict(list)
    for file, (header, breaks) in file_headers(spark, path, schema.fieldNames()).items():
        files_by_header[tuple(header), breaks].append(file)
    parts = []
    for (header, breaks), files in files_by_header.items():
        fields = [schema[c] if c in schema.names else StructField(f"undeclared {i}", StringType()) for i, c in enumerate(header)]
        parts.append(spark.read.schema(StructType(fields)).options(**READ_OPTIONS | {"multiLine": breaks}).csv(files).select(*schema.names))
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], schema)
