"""Store token ids as Parquet list columns, laid out for selective reads.

Files, row groups and pages are all sorted by ``doc_id``, so readers can use statistics and page
indexes to fetch a range of documents without decoding the rest. ``n_tokens`` and the metadata are
separate columns, so they can be read without loading any tokens.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, xxhash64

from tiffin.llm.corpus import select_texts
from tiffin.llm.encoding import shared_encoder
from tiffin.llm.tasks import Batches, to_list_array, map_batches, pieces

_RESERVED_COLUMNS = {"doc_id", "text", "n_tokens", "ids"}
_CHUNK_BYTES = 3 << 20
_FILE_ORDER_STRIDE = 2**40


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet encoding and size settings. A page is the smallest unit a reader must decode."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 128

    def writer_options(self) -> dict[str, str]:
        """Return the Spark Parquet writer options for this layout."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": "zstd",
            # Override the session config to write one file per task, so part numbers give the order.
            "maxRecordsPerFile": "0",
            # The v2 writer delta-encodes integer columns that are not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary#doc_id": "false",
            "parquet.enable.dictionary#ids.list.element": str(
                self.encoding == "dictionary"
            ),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "1",
        }


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer_path: str,
    end_id: int,
    metadata: Sequence[str] = (),
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Write ``doc_id``, the ``metadata`` columns, ``n_tokens`` and ``ids`` to a new directory.

    Each text is tokenized in full and ``end_id`` is appended, so a null or empty text produces only
    that id. Null document ids sort first. Rows with duplicate ids are all written, in deterministic
    order. Empty input produces a readable, empty table. Metadata columns cannot use reserved names.
    """
    if conflicts := _RESERVED_COLUMNS.intersection(metadata):
        raise ValueError(f"metadata columns need other names than {sorted(conflicts)}")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize(batches: Batches) -> Batches:
        for chunk in pieces(batches, _CHUNK_BYTES):
            ids = _append_end_token(
                shared_encoder(tokenizer_json).encode(chunk["text"]), end_id
            )
            with_counts = chunk.drop_columns("text").append_column(
                "n_tokens", ids.value_lengths()
            )
            yield with_counts.append_column("ids", ids)

    # Sort before tokenizing, because the texts are smaller than their token ids.
    sort_cols = [col("doc_id"), xxhash64("text")]
    sorted_df = (
        select_texts(docs, *metadata)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    schema = f"{sorted_df.drop('text').schema.toDDL()}, n_tokens int, ids array<int>"
    map_batches(sorted_df, tokenize, schema).write.options(
        **layout.writer_options()
    ).parquet(location)


def read_token_files(
    spark: SparkSession, location: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read token files, optionally filtering to an inclusive ``doc_id`` range."""
    df = spark.read.parquet(location)
    return df if id_range is None else df.filter(col("doc_id").between(*id_range))


def file_order_key() -> Column:
    """Return a long column that orders ``read_token_files`` rows by part file, then row index."""
    part_number = regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    return part_number * _FILE_ORDER_STRIDE + col("_metadata.row_index")


def _append_end_token(ids: pa.ListArray, end_id: int) -> pa.ListArray:
    offsets = ids.offsets.to_numpy()
    values = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
    return to_list_array(offsets + np.arange(len(offsets)), values)
