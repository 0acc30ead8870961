"""Substring deduplication using distributed prefix doubling on a sparse suffix array.

1. Sort the suffixes that start at anchors (see ``anchors``) and rank them by their first two
   phrases.
2. Pair each position's rank with the rank 2, 4, 8, ... phrases ahead. Sort and rerank the pairs
   until a position's rank is unique, in which case it is dropped, or covers its whole core.
3. Positions with the same core and flanks have identical windows. Where flanks differ, at the ends
   of a repeat, a final sort ranks each window by core and flanks to get exact byte boundaries.

Sorting anchors instead of bytes makes each pass about 50 times smaller without missing any repeats.
Phrases and flanks are compared as 64-bit hashes, so a collision can cause a false match only between
two windows that are otherwise identical.
"""

from contextlib import ExitStack
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, inline, octet_length, posexplode, struct

from tiffin.llm.anchors import (
    CORE_PHRASES,
    MIN_LENGTH,
    find_anchors,
    hash_flanks,
    hash_prefixes,
)
from tiffin.llm.corpus import IDENTITY, document_key_columns, save, saved, select_texts
from tiffin.llm.ranking import shared_ranks
from tiffin.llm.tasks import (
    Batches,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    pieces,
    to_utf8_bytes,
)
from tiffin.operators.joins import skew_join
from tiffin.operators.rules import find_duplicate_keys

_POSITION_KEY = [*IDENTITY, "index"]
_ANCHOR_FIELDS = ["name", "phrases", "flanks", "first", "stop"]
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_CHUNK_BYTES = 1 << 20
_OFFSET_SENTINEL = 2**62


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    For each input row, returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, with
    ``start`` inclusive and ``end`` exclusive) and ``kept`` (the remaining UTF-8 bytes, which may be
    cut mid-character). All occurrences are removed, including overlapping ones within a document.
    Matches never cross document boundaries.

    Null text is treated as empty. Rows with identical text count as duplicates regardless of their
    ids, including null ids. Empty input produces empty output.
    """
    if length < MIN_LENGTH:
        raise ValueError(f"length must be at least {MIN_LENGTH}")
    texts = docs.select(*document_key_columns(), "text").filter(
        octet_length("text") >= length
    )
    # Clean up each step's intermediate files as soon as the next step has saved its output.
    with ExitStack() as comparison_stack:
        with ExitStack() as doubling_stack:
            with saved(_with_anchors(texts, length), "anchors") as anchors:
                duplicates = comparison_stack.enter_context(
                    saved(find_duplicate_keys(anchors, IDENTITY), "copies")
                )
                distinct_anchors = (
                    anchors
                    if duplicates.isEmpty()
                    else anchors.dropDuplicates(IDENTITY)
                )
                ranked = _compute_initial_ranks(distinct_anchors, doubling_stack)
            cores = comparison_stack.enter_context(
                saved(_find_shared_cores(ranked, doubling_stack), "cores")
            )
        full_doc_spans = duplicates.selectExpr(
            *IDENTITY, "0 AS start", f"{_OFFSET_SENTINEL} AS end"
        )
        spans = _find_repeated_windows(
            cores, texts, length, comparison_stack
        ).unionByName(full_doc_spans)
        spans = spans.groupBy(*IDENTITY).agg(
            expr("collect_list(struct(start, end)) AS covers")
        )
        spans = save(spans, "repeats")
    with_spans = (
        select_texts(docs, *document_key_columns())
        .join(spans, IDENTITY, "left")
        .drop(*IDENTITY)
    )
    return map_batches(
        with_spans,
        _remove_spans,
        f"doc_id long, n_bytes long, spans {_SPANS_TYPE}, kept binary",
    )


def _with_anchors(texts: DataFrame, length: int) -> DataFrame:
    """Compute each text's ``anchors``, omitting the last two because they do not start a core."""

    def build_anchor_matrix(data: bytes) -> np.ndarray:
        start, phrases, core_end, first, stop = find_anchors(data, length)
        flanks = hash_flanks(data, first, start, core_end, stop - 1 + length)
        trimmed_fields = (values[:-2] for values in (phrases, flanks, first, stop))
        return np.stack([hash_prefixes(data, start), *trimmed_fields])

    def extract_anchors(batches: Batches) -> Batches:
        for chunk in pieces(batches, _CHUNK_BYTES):
            matrices = [
                build_anchor_matrix(data) for data in to_utf8_bytes(chunk["text"])
            ]
            yield chunk.select(IDENTITY).append_column(
                "anchors", _to_struct_lists(matrices, _ANCHOR_FIELDS)
            )

    fields = ", ".join(f"{name}: long" for name in _ANCHOR_FIELDS)
    return map_batches(
        texts,
        extract_anchors,
        f"doc long, digest long, anchors array<struct<{fields}>>",
    )


def _compute_initial_ranks(anchors: DataFrame, stack: ExitStack) -> DataFrame:
    positions = anchors.select(
        *IDENTITY, posexplode("anchors").alias("index", "anchor")
    )
    positions = positions.select(*_POSITION_KEY, "anchor.*")
    return stack.enter_context(shared_ranks(positions, ["name"], _POSITION_KEY))


def _find_shared_cores(ranked: DataFrame, stack: ExitStack) -> DataFrame:
    """Use prefix doubling to find the positions that have windows and a duplicate ``core``.

    At the start of each pass, a rank represents ``prefix_len`` phrases. A position whose core is
    shorter than twice that is paired with a closer position, so the two prefixes overlap. If the
    paired position is missing, it was already dropped as unique.
    """
    prefix_len = 2
    finished = [ranked.filter(f"phrases <= {prefix_len}")]
    while (
        prefix_len < CORE_PHRASES
        and not ranked.filter(f"phrases > {prefix_len}").isEmpty()
    ):
        next_ranks = ranked.selectExpr(
            *IDENTITY, "index AS partner", "rank AS next_rank"
        )
        pairs = (
            ranked.filter(f"phrases > {prefix_len}")
            .withColumn("offset", expr(f"least({prefix_len}, phrases - {prefix_len})"))
            .withColumn("partner", expr("CAST(index + offset AS int)"))
            .join(next_ranks, [*IDENTITY, "partner"])
            .drop("partner")
        )
        sort_key = ["rank", "next_rank", "offset"]
        ranked = stack.enter_context(shared_ranks(pairs, sort_key, _POSITION_KEY))
        prefix_len *= 2
        finished.append(ranked.filter(f"phrases <= {prefix_len}"))
    # Ranks are comparable only within a pass, so include the phrase count to identify the pass.
    core_id = expr(f"rank * {CORE_PHRASES} + phrases")
    cores = (
        reduce(DataFrame.unionByName, finished)
        .filter("first < stop")
        .withColumn("core", core_id)
    )
    return cores.drop("rank", "phrases")


def _find_repeated_windows(
    cores: DataFrame, texts: DataFrame, length: int, stack: ExitStack
) -> DataFrame:
    """Return ``[start, end)`` byte ranges that together cover exactly the repeated windows.

    Among positions with the same core and flanks, only one representative is compared window by
    window, and only if that can affect the result. Exact duplicates and the interior of long
    repeats therefore add no extra work.
    """
    representative = F.min(struct(*_POSITION_KEY)).alias("example")
    variants = cores.groupBy("core", "flanks").agg(
        count("*").alias("copies"), representative
    )
    variants = stack.enter_context(saved(variants, "variants"))
    full_matches = cores.join(
        variants.filter("copies > 1"), ["core", "flanks"], "left_semi"
    )

    core_status = variants.groupBy("core").agg(
        expr("count(*) > 1 AND min(copies) = 1 AS open")
    )
    candidates = (
        skew_join(variants, core_status.filter("open"), ["core"], "left_semi")
        .select("example.*", "core")
        .groupBy(*IDENTITY)
        .agg(expr("collect_list(array(index, core)) AS positions"))
        .join(texts, IDENTITY)
        .dropDuplicates(IDENTITY)
    )
    schema = "doc long, digest long, windows array<struct<core: long, flanks: long, start: long>>"
    windows = map_batches(candidates, partial(_hash_windows, length), schema)
    windows = stack.enter_context(saved(windows, "windows")).select(
        *IDENTITY, inline("windows")
    )
    window_matches = stack.enter_context(
        shared_ranks(windows, ["core", "flanks"], ["doc", "start"])
    )
    return full_matches.selectExpr(
        *IDENTITY, "first AS start", f"stop - 1 + {length} AS end"
    ).union(window_matches.selectExpr(*IDENTITY, "start", f"start + {length} AS end"))


def _hash_windows(length: int, batches: Batches) -> Batches:
    def build_window_matrix(data: bytes, positions: list[list[int]]) -> np.ndarray:
        anchors = find_anchors(data, length)
        indices, core_ids = np.array(positions).T
        counts = (anchors.stop - anchors.first)[indices]
        anchor_idx = indices.repeat(counts)
        offsets = np.arange(len(anchor_idx)) - lengths_to_offsets(counts)[:-1].repeat(
            counts
        )
        starts = anchors.first[anchor_idx] + offsets
        flank_bounds = (
            starts,
            anchors.start[anchor_idx],
            anchors.core_end[anchor_idx],
            starts + length,
        )
        return np.stack(
            [core_ids.repeat(counts), hash_flanks(data, *flank_bounds), starts]
        )

    for chunk in pieces(batches, _CHUNK_BYTES):
        matrices = list(
            map(
                build_window_matrix,
                to_utf8_bytes(chunk["text"]),
                chunk["positions"].to_pylist(),
            )
        )
        windows = _to_struct_lists(matrices, ["core", "flanks", "start"])
        yield chunk.select(IDENTITY).append_column("windows", windows)


def _remove_spans(batches: Batches) -> Batches:
    for chunk in pieces(batches, _CHUNK_BYTES):
        ranges = chunk["covers"]
        offsets = ranges.offsets.to_pylist()
        starts, ends = (
            ranges.values.field(name).to_numpy() for name in ("start", "end")
        )
        texts, spans, cleaned_texts = to_utf8_bytes(chunk["text"]), [], []
        for data, low, high in zip(texts, offsets, offsets[1:]):
            spans.append(_merge_ranges(starts[low:high], ends[low:high], len(data)))
            bounds = [0, *spans[-1].T.ravel().tolist(), len(data)]
            cleaned_texts.append(
                b"".join(
                    data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": [len(data) for data in texts],
                "spans": _to_struct_lists(spans, ["start", "end"]),
                "kept": cleaned_texts,
            }
        )


def _merge_ranges(starts: np.ndarray, ends: np.ndarray, n_bytes: int) -> np.ndarray:
    """Merge overlapping or adjacent ranges, clipped to ``n_bytes``, and return starts and ends."""
    if not len(starts):
        return np.empty((2, 0), np.int64)
    starts = np.sort(starts)
    ends = np.sort(np.minimum(ends, n_bytes))
    has_gap = starts[1:] > ends[:-1]
    return np.stack([starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]])


def _to_struct_lists(matrices: list[np.ndarray], fields: list[str]) -> pa.ListArray:
    """Convert each matrix to a list of structs, with one matrix row per struct field."""
    structs = pa.StructArray.from_arrays(list(np.concatenate(matrices, axis=1)), fields)
    return to_list_array(
        lengths_to_offsets([matrix.shape[1] for matrix in matrices]), structs
    )
