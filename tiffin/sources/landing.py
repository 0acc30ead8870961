"""Read and write landing folders, where fetchers store raw responses from source systems.

Feeds land as JSON Lines, with one line per response or list element holding the raw text and its
arrival sequence number. These files are splittable and hold many responses each, and a truncated
response cannot corrupt adjacent records. Each run has its own ``run_ts=...`` partition, so loading
one run prunes all others. Batch jobs treat any visible run as complete, so a fetcher should move
its partition folder into place as its last step.
"""

from pyspark.sql import DataFrame, SparkSession

from tiffin.session import configure_session
from tiffin.tables import Table

FILES_PER_BATCH = 10_000

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
# Fail fast on a schema mismatch, which indicates a fetcher bug rather than bad source data.
_READ_OPTIONS = {**_TIMESTAMP_OPTIONS, "mode": "FAILFAST"}


def write_landing(df: DataFrame, folder: str, file_format: str = "json") -> None:
    """Append rows to a landing folder, partitioned by ``run_ts`` if that column is present."""
    partition_cols = [name for name in df.columns if name == "run_ts"]
    writer = df.write.mode("append").format(file_format).options(**_TIMESTAMP_OPTIONS)
    writer.partitionBy(*partition_cols).save(folder)


def read_landing(
    spark: SparkSession, folder: str, table: Table, file_format: str = "json"
) -> DataFrame:
    """Read all rows in a landing folder."""
    reader = (
        configure_session(spark)
        .read.format(file_format)
        .schema(_get_landing_schema(table))
    )
    return reader.options(**_READ_OPTIONS).load(folder).selectExpr(*table.names)


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    table: Table,
    file_format: str = "json",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a landing folder as a stream that processes each file once."""
    reader = (
        configure_session(spark)
        .readStream.format(file_format)
        .schema(_get_landing_schema(table))
    )
    stream = reader.options(**_READ_OPTIONS, maxFilesPerTrigger=files_per_batch).load(
        folder
    )
    return stream.selectExpr(*table.names)


def _get_landing_schema(table: Table) -> str:
    """Return the table's DDL schema with ``run_ts`` last.

    Spark puts partition columns last, so a stream started on an empty folder must use that order.
    """
    return ", ".join(
        sorted(table.columns, key=lambda column: column.startswith("run_ts "))
    )
