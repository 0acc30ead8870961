"""Spark helpers shared by the operators: document keys, folds and materialization."""

import string
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from tiffin.session import configure_session, settings
from tiffin.storage.scratch import materialize, materialized

# Names of the columns returned by ``document_key_columns``.
IDENTITY = ["doc", "digest"]
# Maximum number of document keys (16 bytes each) to broadcast.
BROADCAST_IDENTITIES = 1_000_000

_NULL_ID = -(2**63)
# Shuffle files are not reused once a result is materialized, so free their disk space immediately.
_WHILE_SAVING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def document_key_columns() -> list[Column]:
    """Return a non-null join key that distinguishes documents even with duplicate or null ids."""
    return [
        coalesce(col("doc_id").cast("long"), lit(_NULL_ID)).alias("doc"),
        xxhash64("text").alias("digest"),
    ]


def select_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id`` (cast to long), ``text`` and any ``extra_columns``."""
    return docs.select(col("doc_id").cast("long"), "text", *extra_columns)


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on the document key, preserving all columns.

    A small ``rejected`` set is broadcast to avoid shuffling the texts; a large one is shuffled.
    """
    rejected = save(rejected.select(*IDENTITY), "rejected")
    if rejected.count() <= BROADCAST_IDENTITIES:
        rejected = broadcast(rejected)
    keyed_docs = docs.select(*document_key_columns(), struct("*").alias("row"))
    return keyed_docs.join(rejected, IDENTITY, "left_anti").select("row.*")


def in_fold(n_folds: int, fold: int) -> Column:
    """Test if the CRC-32 of the ``doc_id`` string modulo ``n_folds`` is ``fold``; false if null."""
    remainder = crc32(col("doc_id").cast("string").cast("binary")) % n_folds
    return remainder.eqNullSafe(fold)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def save(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage, which survives executor loss, and read it back."""
    with settings(configure_session(rows.sparkSession), _WHILE_SAVING):
        return materialize(rows, purpose)


@contextmanager
def saved(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``save``, but delete the files when the context exits."""
    with ExitStack() as stack:
        with settings(configure_session(rows.sparkSession), _WHILE_SAVING):
            materialized_df = stack.enter_context(materialized(rows, purpose))
        yield materialized_df
