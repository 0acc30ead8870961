"""Read input tables with their declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tiffin.session import configure_session
from tiffin.sources.landing import read_landing, read_landing_stream
from tiffin.sources.responses import read_responses
from tiffin.tables import Table


@dataclass(frozen=True)
class Inputs:
    """The locations of a job's input tables.

    ``landed`` maps table names to JSON Lines landing folders, and ``responses`` to raw response
    folders. All other tables are read as Parquet, from their path in ``parquet`` or ``data_dir``.
    """

    spark: SparkSession
    data_dir: str | None = None
    parquet: Mapping[str, str] = field(default_factory=dict)
    landed: Mapping[str, str] = field(default_factory=dict)
    responses: Mapping[str, str] = field(default_factory=dict)

    def location(self, table: Table) -> str:
        """Return the path to the table's Parquet files."""
        if table.name in self.parquet:
            return self.parquet[table.name]
        if self.data_dir is None:
            raise FileNotFoundError(f"no location is given for {table.name}")
        return get_table_location(self.data_dir, table)

    def read(self, table: Table) -> DataFrame:
        """Read the table's current contents as a batch DataFrame."""
        if table.name in self.landed:
            return read_landing(self.spark, self.landed[table.name], table)
        if table.name in self.responses:
            return read_responses(self.spark, self.responses[table.name], table)
        return read_parquet(self.spark, self.location(table), table)

    def stream(self, table: Table) -> DataFrame:
        """Read the table's landing folder or Parquet folder as a streaming DataFrame."""
        if table.name in self.landed:
            return read_landing_stream(self.spark, self.landed[table.name], table)
        return read_landing_stream(self.spark, self.location(table), table, "parquet")


def get_table_location(data_dir: str, table: Table) -> str:
    """Return the table's Parquet path under ``data_dir``."""
    return f"{data_dir}/{table.name}.parquet"


def read_parquet(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read a table from a Parquet file or folder. Missing metadata columns are read as null."""
    return configure_session(spark).read.schema(table.schema).parquet(location)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read one input table from ``data_dir``."""
    return read_parquet(spark, get_table_location(data_dir, table), table)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read multiple input tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]
