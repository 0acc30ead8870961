"""Cluster 64-bit codes by Hamming distance using the generalised pigeonhole principle.

The method is from Qin et al., "GPH: Similarity Search in Hamming Space" (2018). Split the bits
into m partitions and assign each a threshold (-1 skips it) so that the thresholds sum to
distance - m + 1. Any two codes within the distance are then within the threshold in at least one
partition. Every such allocation finds all matches, so each code uses the one with the lowest
estimated cost, which avoids hot buckets.

Codes in a large near-duplicate cluster cannot avoid their own hot buckets, but do not need an
all-pairs comparison. The first pass joins each probe to one block of a hot bucket, which connects
most of the cluster. The second pass only compares pairs with at least one code outside the
bucket's largest component.
"""

from dataclasses import dataclass
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, collect_list, expr, posexplode

from tiffin.llm.corpus import save
from tiffin.llm.tasks import Batches, map_batches, sum_vectors
from tiffin.operators.components import connected_components
from tiffin.operators.joins import skew_join

BITS = 64
# A probe is a shuffled row, and costs about as much as verifying this many candidates.
PROBE_COST = 20
# Target number of codes per block. Buckets are split into blocks to spread them across tasks.
BLOCK_CODES = 256
_HISTOGRAM_BITS = 11
_PROBES_PER_BATCH = 1 << 18
_BUCKET = ["part", "key"]

BitPositions = tuple[int, ...]


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions and the distribution of the indexed codes over them."""

    bits: BitPositions
    n_codes: int
    # Per bit subgroup, the fraction of codes indexed by [value, distance from that value].
    nearby: dict[BitPositions, np.ndarray]

    def costs(self, codes: np.ndarray, distance: int) -> np.ndarray:
        """Estimate each code's search cost for every threshold from -1 to ``distance``."""
        fractions = np.zeros((len(codes), distance + 1))
        fractions[:, 0] = 1
        for bits, table in self.nearby.items():
            group_fractions = table[_extract_bits(codes, bits)]
            prev_fractions = fractions
            fractions = np.zeros_like(prev_fractions)
            for d in range(distance + 1):
                fractions[:, d:] += (
                    prev_fractions[:, [d]] * group_fractions[:, : distance + 1 - d]
                )
        probe_counts = np.array([comb(len(self.bits), d) for d in range(distance + 1)])
        total_costs = np.cumsum(
            self.n_codes * fractions + PROBE_COST * probe_counts, axis=1
        )
        return np.pad(total_costs, ((0, 0), (1, 0)))


def find_hamming_components(
    codes: DataFrame, distance: int, n_partitions: int | None = None
) -> DataFrame:
    """Add ``component``, the smallest code in each code's connected component.

    Two codes share an edge if they differ in at most ``distance`` bits. ``codes`` must have one
    distinct long ``code`` per row and is scanned several times. Fewer partitions mean more probes
    and fewer candidates; the default is about one partition for every two bits of distance.
    """
    n_partitions = n_partitions or max(2, distance // 2 + 1)
    if not (0 <= distance < BITS and 1 <= n_partitions <= BITS):
        raise ValueError("the distance and the number of partitions must fit 64 bits")
    partitions = _build_partition_histograms(
        codes, group_bits(_compute_bit_correlations(codes), n_partitions), distance
    )

    def generate_probe_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield from _generate_probes(
                _get_unsigned_codes(batch), partitions, distance
            )

    probes = map_batches(
        codes.select("code"), generate_probe_batches, "part long, key long, code long"
    )
    keys = array(
        *(col("code").bitwiseAND(_build_bit_mask(part.bits)) for part in partitions)
    )
    entries = save(codes.select("code", posexplode(keys).alias(*_BUCKET)), "entries")
    hot_buckets = save(
        entries.groupBy(*_BUCKET).count().filter(f"count > {BLOCK_CODES}"), "crowded"
    )

    salt = expr(f"coalesce(pmod(xxhash64(code), count DIV {BLOCK_CODES} + 1), 0)")
    join_inputs = (df.join(hot_buckets, _BUCKET, "left") for df in (probes, entries))
    edges = _links(*(df.withColumn("block", salt) for df in join_inputs), distance)
    components = connected_components(edges, "node", "component")
    if not hot_buckets.isEmpty():
        join_inputs = (
            df.join(hot_buckets, _BUCKET, "left_semi") for df in (probes, entries)
        )
        edges = _links(
            *_block_unlinked_candidates(
                *(_with_component(df, components) for df in join_inputs)
            ),
            distance,
        )
        components = connected_components(
            edges.unionByName(components), "node", "component"
        )
    return _with_component(codes, components)


def group_bits(correlations: np.ndarray, n_partitions: int) -> list[BitPositions]:
    """Build evenly sized partitions by greedily adding the most correlated unassigned bit.

    Keeping correlated bits together confines skew to one partition, which a code can then skip.
    """
    unassigned, groups = list(range(BITS)), []
    strength = np.abs(correlations) * (1 - np.eye(BITS))
    for size in map(len, np.array_split(unassigned, n_partitions)):
        group = [
            unassigned.pop(
                strength[np.ix_(unassigned, unassigned)].sum(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(strength[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        groups.append(tuple(group))
    return groups


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Return the minimum-cost valid thresholds, indexed by [partition, code].

    ``costs`` holds each partition's ``BitPartition.costs``. A threshold t uses t + 1 units from a
    budget of distance + 1. Dynamic programming finds the minimum cost of each budget over each
    prefix of the partitions, then backtracks to recover the thresholds.
    """
    n_codes, width = costs[0].shape
    units = np.arange(width)
    min_costs = np.broadcast_to(np.where(units == 0, 0, np.inf), (n_codes, width))
    prev_units = units[:, None] - units
    choices = []
    for cost in costs:
        totals = np.where(
            prev_units >= 0, min_costs[:, prev_units] + cost[:, None, :], np.inf
        )
        choices.append(totals.argmin(axis=2))
        min_costs = totals.min(axis=2)
    remaining = np.full(n_codes, width - 1)
    thresholds = []
    for choice in reversed(choices):
        allocated = choice[np.arange(n_codes), remaining]
        thresholds.append(allocated - 1)
        remaining -= allocated
    return np.array(thresholds[::-1])


def _compute_bit_correlations(codes: DataFrame) -> np.ndarray:
    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        bits = np.unpackbits(
            _get_unsigned_codes(batch).view(np.uint8), bitorder="little"
        ).reshape(-1, BITS)
        with_ones = np.pad(bits, ((0, 0), (0, 1)), constant_values=1).astype(float)
        return (with_ones.T @ with_ones).ravel()

    sums = sum_vectors(
        codes.select("code"),
        lambda batches: map(compute_moments, batches),
        (BITS + 1) ** 2,
    )
    means = sums.reshape(BITS + 1, -1) / max(sums[-1], 1)
    covariance = means[:BITS, :BITS] - np.outer(means[:BITS, BITS], means[:BITS, BITS])
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return covariance / np.outer(stddev, stddev)


def _build_partition_histograms(
    codes: DataFrame, groups: list[BitPositions], distance: int
) -> list[BitPartition]:
    """Build histograms over small bit subgroups to estimate candidate counts around any bucket."""
    step = _HISTOGRAM_BITS
    subgroups = [
        bits[i : i + step] for bits in groups for i in range(0, len(bits), step)
    ]

    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        values = (_extract_bits(_get_unsigned_codes(batch), bits) for bits in subgroups)
        return np.concatenate(
            [np.bincount(value, minlength=1 << step) for value in values]
        )

    n_bins = len(subgroups) << step
    counts = sum_vectors(
        codes.select("code"), lambda batches: map(compute_histograms, batches), n_bins
    )
    n_codes = int(counts.sum()) // len(subgroups)
    values = np.arange(1 << step)
    distance_tables = {}
    for bits, histogram in zip(subgroups, counts.reshape(len(subgroups), -1)):
        table = np.zeros((1 << step, distance + 1))
        table[:, 0] = histogram / max(n_codes, 1)
        for bit in range(len(bits)):
            table[:, 1:] += table[values ^ (1 << bit), :-1]
        distance_tables[bits] = table
    return [
        BitPartition(
            group,
            n_codes,
            {bits: distance_tables[bits] for bits in subgroups if bits[0] in group},
        )
        for group in groups
    ]


def _generate_probes(
    codes: np.ndarray, partitions: list[BitPartition], distance: int
) -> Batches:
    """Yield every bucket key within the allocated threshold for each code and partition."""
    thresholds = allocate_thresholds(
        [part.costs(codes, distance) for part in partitions]
    )
    for part_id, (part, part_thresholds) in enumerate(zip(partitions, thresholds)):
        for threshold in np.unique(part_thresholds[part_thresholds >= 0]).tolist():
            flip_masks = _build_flip_masks(part.bits, threshold)
            queries = codes[part_thresholds == threshold].view(np.int64)
            for chunk in np.array_split(
                queries, len(queries) * len(flip_masks) // _PROBES_PER_BATCH + 1
            ):
                keys = (
                    (chunk & _build_bit_mask(part.bits))[:, None] ^ flip_masks
                ).ravel()
                columns = [
                    np.full(len(keys), part_id),
                    keys,
                    chunk.repeat(len(flip_masks)),
                ]
                yield pa.record_batch(columns, ["part", "key", "code"])


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "code"), "code", "left")
    return joined.withColumn("component", coalesce("component", "code"))


def _block_unlinked_candidates(
    probes: DataFrame, entries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split hot buckets into blocks covering all pairs except those within the largest component.

    Entries outside a bucket's largest component are hashed to its first blocks. The largest
    component fills the remaining blocks, and only probes from outside it are replicated to those.
    """
    bucket_stats = (
        entries.groupBy(*_BUCKET, "component")
        .count()
        .groupBy(*_BUCKET)
        .agg(
            expr("max_by(component, count) AS main"),
            expr(f"ceil((sum(count) - max(count)) / {BLOCK_CODES}) AS outer_blocks"),
            expr(f"ceil(max(count) / {BLOCK_CODES}) AS main_blocks"),
        )
    )
    bucket_stats = save(bucket_stats, "buckets")
    block_sql = """IF(component = main, outer_blocks + pmod(xxhash64(code), main_blocks),
                                    pmod(xxhash64(code), outer_blocks))"""
    replicated_probes = (
        probes.join(bucket_stats, _BUCKET)
        .withColumn(
            "to_meet", expr("outer_blocks + IF(component = main, 0, main_blocks)")
        )
        .filter("to_meet > 0")
        .withColumn("block", expr("explode(sequence(0, to_meet - 1))"))
    )
    return replicated_probes, entries.join(bucket_stats, _BUCKET).withColumn(
        "block", expr(block_sql)
    )


def _links(probes: DataFrame, entries: DataFrame, distance: int) -> DataFrame:
    """Verify each probe against its ``block``, reducing matches before any are materialised."""
    join_keys = [*_BUCKET, "block"]
    blocks = entries.groupBy(*join_keys).agg(collect_list("code").alias("others"))
    neighbours_sql = f"filter(others, other -> other < code AND bit_count(other ^ code) <= {distance})"
    # Force a sort-merge join: Spark estimates one probe per code, not dozens, and would broadcast.
    candidates = skew_join(probes.hint("merge"), blocks, join_keys, "inner")
    matches = candidates.selectExpr("code", f"{neighbours_sql} AS close")
    return map_batches(
        matches.filter("size(close) > 0"),
        _build_spanning_forest,
        "node long, component long",
    )


def _build_spanning_forest(batches: Batches) -> Batches:
    """Reduce matches to edges from each code to the smallest code in its batch-local component."""
    for batch in batches:
        neighbours = batch["close"]
        queries = batch["code"].to_numpy().repeat(neighbours.value_lengths().to_numpy())
        codes, edges = np.unique(
            [queries, neighbours.flatten().to_numpy()], return_inverse=True
        )
        edges = edges.reshape(2, -1)
        root = np.arange(len(codes))
        while edges.size:
            np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            edges = root[edges]
            edges = edges[:, edges[0] != edges[1]]
        has_parent = codes != codes[root]
        yield pa.record_batch(
            {"node": codes[has_parent], "component": codes[root[has_parent]]}
        )


def _get_unsigned_codes(batch: pa.RecordBatch) -> np.ndarray:
    return batch["code"].to_numpy().view(np.uint64)


def _extract_bits(codes: np.ndarray, bits: BitPositions) -> np.ndarray:
    """Pack the given bits of each code into an integer."""
    return sum(
        (codes >> bit & 1) << position for position, bit in enumerate(bits)
    ).astype(np.int64)


def _build_bit_mask(bits: BitPositions) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


@cache
def _build_flip_masks(bits: BitPositions, threshold: int) -> np.ndarray:
    subsets = (
        subset for size in range(threshold + 1) for subset in combinations(bits, size)
    )
    return np.array([_build_bit_mask(subset) for subset in subsets], np.int64)
