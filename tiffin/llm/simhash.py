"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before the search, so exact duplicates add no search cost. The
distinct fingerprints are grouped into connected components by ``hamming.find_hamming_components``.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct
from xxhash import xxh64_intdigest

from tiffin.llm.corpus import (
    IDENTITY,
    document_key_columns,
    save,
    select_texts,
    exclude_documents,
)
from tiffin.llm.hamming import BITS, find_hamming_components
from tiffin.llm.tasks import Batches, map_batches, to_utf8_bytes
from tiffin.operators.joins import skew_join
from tiffin.operators.rules import find_duplicate_keys

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """Compute the SimHash of a text from the XXH64 hashes of its word shingles.

    A bit is set if it is set in more than half of the hashes, counting repeated shingles. ASCII
    letters are lowercased. A text with fewer than ``shingle`` words is a single shingle, and a text
    with no words returns 0.
    """
    words = text.lower().split()
    shifted = (islice(words, shift, None) for shift in range(min(shingle, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for offset in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLE_BATCH_SIZE].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle: int = 4,
    distance: int = 4,
    n_partitions: int | None = None,
) -> DataFrame:
    """Group documents into components, linking fingerprints at most ``distance`` bits apart.

    Returns ``doc_id``, the document key, ``fingerprint`` (a long), ``component_id`` and ``leads``
    for each input row. ``component_id`` is the smallest id in the component, and ``leads`` flags
    that document as the group's representative.

    Null and blank texts have fingerprint 0 and are linked like any other. A null id is used as the
    representative and ``component_id`` only if every id in the group is null. If different texts
    share the smallest id, only one is the representative; duplicate rows get identical results.
    Empty input produces empty output.
    """
    if shingle < 1:
        raise ValueError("a shingle needs at least one word")

    def add_fingerprints(batches: Batches) -> Batches:
        for batch in batches:
            codes = np.array(
                [fingerprint(text, shingle) for text in to_utf8_bytes(batch["text"])],
                "u8",
            )
            yield batch.drop_columns("text").append_column(
                "code", pa.array(codes.view(np.int64))
            )

    schema = "doc_id long, doc long, digest long, code long"
    fingerprints = save(
        map_batches(
            select_texts(docs, *document_key_columns()), add_fingerprints, schema
        ),
        "fingerprints",
    )
    sort_key = struct(isnull("doc_id").alias("nameless"), *IDENTITY)
    distinct_codes = save(
        fingerprints.groupBy("code").agg(F.min(sort_key).alias("first")), "codes"
    )

    components = find_hamming_components(distinct_codes, distance, n_partitions)
    representatives = components.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    # Both sides have about one row per document, so avoid a broadcast even if the files are small.
    code_representatives = skew_join(
        components.hint("merge"), representatives, ["component"]
    ).select("code", "leader")
    return fingerprints.join(code_representatives.hint("merge"), "code").select(
        "doc_id",
        *IDENTITY,
        col("code").alias("fingerprint"),
        expr("IF(leader.nameless, NULL, leader.doc) AS component_id"),
        (col("leader") == sort_key).alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, distance: int = 4
) -> DataFrame:
    """Return each group's representative row unchanged, only once even if it is duplicated."""
    groups = save(find_near_duplicate_groups(docs, shingle, distance), "groups")
    representatives = exclude_documents(docs, groups.filter("NOT leads"))
    if find_duplicate_keys(groups.filter("leads"), IDENTITY).isEmpty():
        return representatives
    keyed_rows = representatives.select(
        *document_key_columns(), struct("*").alias("row")
    )
    return keyed_rows.dropDuplicates(IDENTITY).select("row.*")
