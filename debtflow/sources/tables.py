"""Reading the model's input tables.

Inputs live in one folder as Parquet tables named after what they hold
(``observations.parquet``, ``scenarios.parquet``, ...). Only the columns a
plan uses are read, so Parquet column pruning and filter pushdown apply.

Fixed dimension tables (instruments, the series catalog) are small by design.
Where a plan needs their rows as literals (a pivot's value list, the set of
instruments a ledger expands over), :func:`collect_dimension` brings them to
the driver. Tables that grow with the data are never brought there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from debtflow.config import new_folder
from debtflow.functions.series import KEY

TABLES = (
    "observations",
    "scenarios",
    "sheet_rows",
    "simulations",
    "instruments",
    "rate_curves",
    "repayment_profiles",
    "series_catalog",
)


def table_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One input table from the folder ``path``."""
    return spark.read.parquet(table_path(path, name))


def collect_dimension(df: DataFrame) -> list[Row]:
    """Rows of a fixed dimension table, whose length does not depend on the data's."""
    return df.collect()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new shared folder and read from there, partitioned by scenario.

    For intermediate tables that a plan reads several times and would compute each time.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).repartition(*KEY)


class InputTables:
    """Lazily read input tables of one folder, each read once per instance."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.path, name)
        return self._cache[name]
