"""Read the courier and delivery JSON feeds from folders with one unmodified response per file::

    <couriers>/run_ts=2024-03-02 21%3A00%3A00/<arrival number>.json
    <pages>/run_ts=2024-03-02 21%3A00%3A00/<page_id>-<fetch_id>-<page_offset>.json

Writers that cannot control file names, such as Spark, may instead write each response to its own
``response=<name>`` folder. Spark skips zero-byte files, so they are treated as missing responses.

This is the simplest layout for a fetcher to write. With millions of responses, use
``landing.write_landing`` instead, which stores many responses per file.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tiffin.sources.arrays import read_elements, read_texts
from tiffin.storage.files import Folder
from tiffin.tables import COURIER_FEED, DELIVERY_PAGES, Table

# Maximum number of files per group in ``group_run_folders``, unless a single run exceeds it.
FILES_AT_ONCE = 50_000

# A courier's ``feed_id`` is its response's arrival number times this value, plus its array index.
_PLACES_PER_LIST = 2**31
_NAME = (
    r"regexp_extract(path, r'/run_ts=[^/]+/(?:response=)?([-\d]+)[^/]*(?:/[^/]+)?$', 1)"
)
_NUMBERS = rf"regexp_extract_all(concat('-', {_NAME}), r'-(-?\d+)')"


def read_responses(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a folder of raw responses as the courier feed or delivery pages table."""
    if table == DELIVERY_PAGES:
        return read_texts(spark, folder).selectExpr(
            f"bigint({_NUMBERS}[0]) AS page_id",
            f"bigint({_NUMBERS}[1]) AS fetch_id",
            "run_ts",
            f"int({_NUMBERS}[2]) AS page_offset",
            "body",
        )
    if table == COURIER_FEED:
        # A malformed response also yields one row, so that downstream loads quarantine it.
        feed_id_expr = (
            f"response_id * {_PLACES_PER_LIST} + coalesce(doc_index, 0) AS feed_id"
        )
        return read_response_elements(spark, folder).selectExpr(
            feed_id_expr, "run_ts", "payload"
        )
    raise ValueError(f"{table.name} does not come as JSON responses")


def read_response_elements(
    spark: SparkSession, folder: str, runs: Sequence[str] = ()
) -> DataFrame:
    """Call ``arrays.read_elements`` and add ``response_id``, the response name's first number."""
    elements = read_elements(spark, folder, runs)
    return elements.withColumn("response_id", expr(f"bigint({_NUMBERS}[0])")).drop(
        "path"
    )


def group_run_folders(spark: SparkSession, folder: str) -> list[list[str]]:
    """Group run subfolders for sequential reads. Returns one empty group if there are no runs.

    Spark keeps the status of every scanned file in memory, so a long history needs multiple scans.
    """
    root = Folder(spark, folder)
    groups, group_file_count = [[]], 0
    for run in root.matching("run_ts=*"):
        run_file_count = root.count_files(run)
        if group_file_count and group_file_count + run_file_count > FILES_AT_ONCE:
            groups.append([])
            group_file_count = 0
        groups[-1].append(run)
        group_file_count += run_file_count
    return groups
