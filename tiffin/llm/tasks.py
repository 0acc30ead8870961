"""Helpers for running NumPy and Arrow code on bounded-size batches inside Spark tasks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

import tiffin
from tiffin.session import configure_session
from tiffin.storage.files import Folder
from tiffin.storage.scratch import make_scratch_path

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
_ROW_BYTES = 32
_SLICE_SIZE = 8192

_shipped_to: set[str] = set()
_shipping_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured."""
    if configure_session(spark).conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    package_dir = Path(tiffin.__file__).parent
    sc = spark.sparkContext
    with _shipping_lock:
        # A package imported from an archive was already distributed with --py-files.
        if sc.applicationId not in _shipped_to and package_dir.is_dir():
            folder = Folder(spark, make_scratch_path(spark, "library"))
            folder.write_bytes("tiffin-library.zip", _zip_package(package_dir))
            sc.addPyFile(f"{folder.location}/tiffin-library.zip")
            _shipped_to.add(sc.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Prepare the workers, then apply ``func`` with ``mapInArrow``."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def sum_vectors(
    df: DataFrame,
    to_vectors: Callable[[Batches], Iterable[np.ndarray]],
    size: int,
    dtype: type = np.float64,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``to_vectors`` produces from each task's batches.

    Each task computes a partial sum. The partial sums are shuffled and merged slice by slice, so
    only the final total is collected to the driver.
    """

    def to_slices(total: np.ndarray) -> Batches:
        for offset in range(0, size, _SLICE_SIZE):
            if total[offset : offset + _SLICE_SIZE].any():
                yield pa.record_batch(
                    {
                        "at": [offset],
                        "values": [total[offset : offset + _SLICE_SIZE].tobytes()],
                    }
                )

    def sum_slices(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(size, dtype)
        for batch in batches:
            for offset, values in zip(batch["at"].to_pylist(), batch["values"]):
                total[offset : offset + _SLICE_SIZE] += np.frombuffer(
                    values.as_py(), dtype
                )
        return total

    def sum_partition(batches: Batches) -> Batches:
        return to_slices(
            sum(to_vectors(batches), np.zeros(size, dtype)).astype(dtype, copy=False)
        )

    schema = "at long, values binary"
    partial_sums = map_batches(df, sum_partition, schema).repartition("at")
    totals = map_batches(
        partial_sums, lambda batches: to_slices(sum_slices(batches)), schema
    )
    return sum_slices(totals.toArrow().to_batches())


def pieces(batches: Iterable[pa.RecordBatch], chunk_bytes: int) -> Batches:
    """Rebatch rows into chunks, ending each with the row where ``text`` reaches ``chunk_bytes``."""
    buffer, remaining_bytes = [], chunk_bytes
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        offsets = lengths_to_offsets(lengths + _ROW_BYTES)
        start = 0
        while start < len(batch):
            stop = min(
                len(batch),
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
            )
            buffer.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], chunk_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return texts.fill_null("").cast(pa.binary()).to_pylist()


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    return buffer.getvalue()
