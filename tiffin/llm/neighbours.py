"""Maximum inner product search using random rotation and one-bit quantization.

Based on Gao and Long, "RaBitQ" (2024). Each vector is mean-centred, randomly rotated and stored as
packed sign bits plus two scalars: a correction factor that makes the inner product estimate
unbiased, and a standard error used to bound that estimate. Only vectors whose upper bound reaches
the query's current top-k threshold are reranked exactly.

Each pair of a query block and an index block forms a tile of bounded size. Rows are assigned to
blocks by id hash, so duplicate vectors do not cause skew.
"""

from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, mode, row_number, size

from tiffin.llm.corpus import save, saved
from tiffin.llm.tasks import Batches, map_batches, sum_vectors

# Target size of an index or query block, measured as rows times code bits.
BLOCK_CELLS = 4 << 20
_QUERY_BATCH_SIZE = 64


@dataclass(frozen=True)
class Quantizer:
    """One-bit quantizer defined by a mean vector and a rotation with one column per code bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def drawn(cls, centre: np.ndarray, code_bits: int, seed: int) -> "Quantizer":
        """Create a random quantizer with at least ``max(code_bits, len(centre))`` bits."""
        n_bits = 64 * ceil(max(code_bits, len(centre)) / 64)
        basis, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((n_bits, len(centre)))
        )
        return cls(centre, basis.T)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the packed sign bits, correction factor and standard error of each vector."""
        n_bits = self.rotation.shape[1]
        unit_vectors, norms = _normalize_vectors(vectors - self.centre)
        rotated = unit_vectors @ self.rotation
        # Cosine similarity to the sign vector. A vector equal to the mean has no direction; use 1.
        cosine = np.where(norms > 0, np.abs(rotated).sum(axis=1) / sqrt(n_bits), 1)
        error = norms * np.sqrt(np.maximum(1 - cosine**2, 0) / (n_bits - 1)) / cosine
        return np.packbits(rotated > 0, axis=1), norms / (cosine * sqrt(n_bits)), error

    def upper_bounds(
        self,
        queries: np.ndarray,
        signs: np.ndarray,
        factor: np.ndarray,
        margin: np.ndarray,
    ) -> np.ndarray:
        """Return estimated inner products plus the error ``margin``, indexed by [query, vector]."""
        unit_queries, norms = _normalize_vectors(queries)
        products = (unit_queries @ self.rotation).astype(np.float32) @ signs.T
        return (products * factor + margin) * norms[:, None] + (queries @ self.centre)[
            :, None
        ]


@dataclass(frozen=True)
class BitIndex:
    """Index whose ``rows`` hold ``vec_id``, ``embedding``, ``code``, ``factor`` and ``error``."""

    quantizer: Quantizer
    rows: DataFrame

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        confidence: float = 2.3,
        block_cells: int = BLOCK_CELLS,
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query.

        ``queries`` has ``vec_id`` and ``embedding`` and is validated and deduplicated like the
        indexed rows. Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, excluding each
        query's own id. Scores are exact double-precision inner products, and ties go to the
        smaller id. A neighbour is missed only if its score is underestimated by more than
        ``confidence`` standard errors.
        """
        quantizer = self.quantizer
        queries = _deduplicate_vectors(
            _filter_valid_vectors(queries), len(quantizer.centre)
        )
        rows_per_block = max(1, block_cells // quantizer.rotation.shape[1])
        n_query_blocks, n_index_blocks = (
            df.count() // rows_per_block + 1 for df in (queries, self.rows)
        )

        def search_tile(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
            return _search_tile(quantizer, query_block, index_block, k, confidence)

        query_tiles = _group_into_tiles(
            queries, n_query_blocks, n_index_blocks, "own", "other"
        )
        index_tiles = _group_into_tiles(
            self.rows, n_index_blocks, n_query_blocks, "other", "own"
        )
        schema = "query_id long, vec_id long, score double"
        candidates = query_tiles.cogroup(index_tiles).applyInArrow(search_tile, schema)
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = candidates.withColumn("rank", row_number().over(rank_window))
        return ranked.filter(col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )


def build_index(vectors: DataFrame, code_bits: int = 256, seed: int = 0) -> BitIndex:
    """Build a quantized index from the valid rows of ``vectors`` (``vec_id``, ``embedding``).

    A row is dropped if its id or vector is null, or if the vector is all zeros, contains a null or
    non-finite value, or does not have the most common dimension. Rows are deduplicated by id,
    keeping the lexicographically largest vector. If no rows are valid, the index is empty.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    dimension = (
        valid_vectors.agg(mode(size("embedding"), deterministic=True)).first()[0] or 1
    )
    with saved(
        _deduplicate_vectors(valid_vectors, dimension), "vectors"
    ) as deduplicated:
        vector_sum = sum_vectors(
            deduplicated,
            lambda batches: (_to_matrix(batch).sum(axis=0) for batch in batches),
            dimension,
        )
        quantizer = Quantizer.drawn(
            vector_sum / max(deduplicated.count(), 1), code_bits, seed
        )

        def encode(batches: Batches) -> Batches:
            for batch in batches:
                codes, factor, error = quantizer.encode(_to_matrix(batch))
                columns = [
                    *batch.columns,
                    [code.tobytes() for code in codes],
                    factor,
                    error,
                ]
                yield pa.record_batch(
                    columns, [*batch.schema.names, "code", "factor", "error"]
                )

        schema = (
            f"{deduplicated.schema.toDDL()}, code binary, factor double, error double"
        )
        return BitIndex(
            quantizer, save(map_batches(deduplicated, encode, schema), "codes")
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> abs(x) < double('infinity'))"
    is_valid = f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    return vectors.select(col("vec_id").cast("long"), "embedding").filter(is_valid)


def _deduplicate_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    matching_vectors = vectors.filter(size("embedding") == dimension)
    return matching_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _group_into_tiles(
    df: DataFrame, n_blocks: int, n_replicas: int, query_col: str, index_col: str
) -> GroupedData:
    """Hash rows into blocks, replicate each per block on the other side, and group by tile."""
    replicated = df.selectExpr(
        "*",
        f"CAST(pmod(xxhash64(vec_id), {n_blocks}) AS int) AS own",
        f"explode(sequence(0, {n_replicas - 1})) AS other",
    )
    return replicated.withColumnsRenamed(
        {query_col: "across", index_col: "down"}
    ).groupBy("across", "down")


def _search_tile(
    quantizer: Quantizer,
    query_block: pa.Table,
    index_block: pa.Table,
    k: int,
    confidence: float,
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(query_block) and len(index_block):
        query_ids = query_block["vec_id"].to_numpy()
        queries = _to_matrix(query_block)
        ids = index_block["vec_id"].to_numpy()
        vectors = _to_matrix(index_block)
        bits = np.unpackbits(
            np.frombuffer(b"".join(index_block["code"].to_pylist()), np.uint8)
        )
        signs = bits.reshape(len(ids), -1).astype(np.float32) * 2 - 1
        factor = index_block["factor"].to_numpy()
        margin = confidence * index_block["error"].to_numpy()
        for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch_slice = slice(offset, offset + _QUERY_BATCH_SIZE)
            batch_bounds = quantizer.upper_bounds(
                queries[batch_slice], signs, factor, margin
            )
            for query_id, query, bounds in zip(
                query_ids[batch_slice], queries[batch_slice], batch_bounds
            ):
                bounds[ids == query_id] = -np.inf
                candidates = select_rerank_candidates(bounds, vectors, query, k)
                scores = _compute_exact_scores(vectors[candidates], query)
                top_k = np.lexsort((ids[candidates], -scores))[:k]
                results.append(
                    (
                        np.full(len(top_k), query_id),
                        ids[candidates[top_k]],
                        scores[top_k],
                    )
                )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def select_rerank_candidates(
    upper_bounds: np.ndarray, vectors: np.ndarray, query: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the vectors to rerank exactly.

    Shortlists the 2k vectors with the highest upper bounds, then adds any vector whose upper bound
    reaches the shortlist's k-th best exact score.
    """
    if len(upper_bounds) <= 2 * k:
        return np.flatnonzero(upper_bounds > -np.inf)
    shortlist = np.argpartition(upper_bounds, -2 * k)[-2 * k :]
    is_candidate = (
        upper_bounds >= np.sort(_compute_exact_scores(vectors[shortlist], query))[k]
    )
    is_candidate[shortlist] = True
    return np.flatnonzero(is_candidate)


def _compute_exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute inner products row by row, as a matrix product may round equal rows differently."""
    return (vectors * query).sum(axis=1)


def _to_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    values = pc.list_flatten(batch["embedding"]).to_numpy()
    return values.reshape(len(batch), -1).astype(np.float64)


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms
