"""Read the raw responses of both feeds to inspect what the source actually sent."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tiffin.session import settings
from tiffin.sources.documents import parse_courier_payloads, parse_delivery_payloads
from tiffin.sources.responses import read_response_elements, group_run_folders
from tiffin.storage.quarantine import quarantine
from tiffin.storage.scratch import materialize
from tiffin.storage.warehouse import Warehouse

QUALITY_STEP = "read_responses"

_SMALL_FILES_CONF = {
    # The default open cost of 4 MB per file would create a task for every few response pages.
    "spark.sql.files.openCostInBytes": "64KB",
    # Disable the file listing cache: a listing is never reused after its group has been read.
    "spark.sql.hive.filesourcePartitionFileCacheSize": "0",
}


def read_feed_responses(warehouse: Warehouse, folder: str) -> DataFrame:
    """Read all documents under ``couriers`` and ``deliveries`` with their source position and ids.

    Duplicates are kept. A response that is not a single well-formed array is quarantined under
    the key ``feed:id``.
    """
    spark = warehouse.spark

    def read_feed(feed: str) -> Iterator[DataFrame]:
        for runs in group_run_folders(spark, f"{folder}/{feed}"):
            elements = read_response_elements(spark, f"{folder}/{feed}", runs)
            yield materialize(elements.withColumn("feed", lit(feed)), "responses")

    with settings(spark, _SMALL_FILES_CONF):
        elements = reduce(
            DataFrame.union, [*read_feed("couriers"), *read_feed("deliveries")]
        )
    flagged = elements.withColumn(
        "reasons", expr("IF(broken, 'broken_response', NULL)")
    )
    quarantine(warehouse, QUALITY_STEP, flagged, "concat_ws(':', feed, response_id)")

    documents = elements.filter("is_document")
    id_columns = ["courier_ext_id", "delivery_id"]
    couriers = parse_courier_payloads(documents.filter("feed = 'couriers'"))
    deliveries = parse_delivery_payloads(
        documents.filter("feed = 'deliveries'"), id_columns
    )
    lineage_columns = ["feed", "response_id", "doc_index", "run_ts"]
    return couriers.unionByName(deliveries, allowMissingColumns=True).select(
        *lineage_columns, "courier_ext_id", "courier_name", "delivery_id", "payload"
    )
