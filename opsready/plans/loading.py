"""Loading of extracts that arrive as CSV files."""

from pyspark.sql import DataFrame, SparkSession

from opsready.sources.csv_extracts import read_csv_extract
from opsready.sources.schemas import WORKFLOWS
from opsready.sources.storage import write_table


def load_csv_extracts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Write the three workflow extracts in ``folder`` as typed tables, every row with its versions and repeats, and return them by name."""
    extracts = {name: read_csv_extract(spark, folder, name) for name, _, _ in WORKFLOWS.values()}
    return {name: write_table(rows, spark, f"loaded_{name}", folder) for name, rows in extracts.items()}
