"""Where jobs write their tables.

Output goes under the shared folder named by the session setting
``opsready.warehouse.dir``; when that is unset it goes under the cluster's
``spark.checkpoint.dir``.  Neither is ever a machine-local default: a job
without either setting fails instead of writing somewhere executors cannot see.
"""

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession


def _conf(spark: SparkSession, key: str):
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    value = _conf(spark, "spark.checkpoint.dir")
    if value is None:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return value


def warehouse_dir(spark: SparkSession) -> str:
    value = _conf(spark, "opsready.warehouse.dir")
    return value or os.path.join(checkpoint_dir(spark), "opsready_warehouse")


def source_namespace(base_dir: str) -> str:
    """Folder name for the tables derived from one extract location, so jobs
    over different extract folders never merge into each other's state."""
    clean = os.path.normpath(base_dir)
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    return f"{os.path.basename(clean) or 'root'}-{digest}"


def table_location(spark: SparkSession, name: str, base_dir: str = None) -> str:
    root = warehouse_dir(spark)
    if base_dir is not None:
        root = os.path.join(root, source_namespace(base_dir))
    return os.path.join(root, name)


def write_table(df: DataFrame, spark: SparkSession, name: str, base_dir: str = None, fmt: str = "parquet",
                path: str = None) -> DataFrame:
    """Overwrite a named table and return it read back.

    Overwrite makes a rerun after a stop leave exactly one copy; reading the
    written files back cuts the lineage for whatever the caller builds next."""
    location = path or table_location(spark, name, base_dir)
    df.write.mode("overwrite").format(fmt).save(location)
    return spark.read.format(fmt).load(location)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint in the cluster's
    checkpoint folder, cutting its lineage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
    return df.checkpoint(eager=True)
