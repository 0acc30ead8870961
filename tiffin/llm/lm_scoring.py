"""Score documents with a distributed n-gram model that does not need to fit on one machine.

Documents are grouped into bundles of about a million tokens, and n-grams are hash-partitioned into
shards of about the same size. Each bundle sends its distinct n-grams and their training counts to
the shards and receives the corpus-wide totals, so one round trip handles both training and lookup.
The bundle then builds and traverses the reachable part of the backoff automaton.

No n-gram is pruned and nothing is broadcast. Each n-gram is shuffled once per bundle, regardless
of its frequency. N-grams are identified by 63-bit hashes.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id
from xxhash import xxh3_64_intdigest

from tiffin.llm.backoff import BackoffAutomaton, Ngrams, Smoothing
from tiffin.llm.corpus import save, saved, select_texts
from tiffin.llm.packing import (
    COUNTS_SCHEMA,
    pack_counts,
    pack_numbers,
    pack_slices,
    unpack_counts,
    unpack_numbers,
    unpack_slices,
)
from tiffin.llm.tasks import (
    Batches,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    pieces,
    to_utf8_bytes,
)
from tiffin.llm.words import split_words

_START, _END = 0, 1
_BYTES_PER_TOKEN = 6
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BUNDLES_SCHEMA = (
    "doc_ids array<long>, learn array<boolean>, tokens binary, hashes binary"
)
_SCORES_SCHEMA = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"


def score_documents(
    docs: DataFrame,
    is_train: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    bundle_tokens: int = 800_000,
) -> DataFrame:
    """Score every row of ``docs`` with a model trained on the rows where ``is_train`` is true.

    Texts are tokenised into ASCII-lowercased words plus an end token. Returns ``doc_id``,
    ``learned``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens`` (N), ``score`` (the
    model's log10 probability of the text) and ``base_score``, its unigram equivalent. With
    vocabulary size V, a token seen c times has unigram probability (c + 0.5) / (N + 0.5 * (V + 1)).

    A null or empty text has only the end token. Duplicate rows are each counted and scored, and ids
    may be null. A null ``is_train`` is treated as false. With no training data, all scores are 0.
    """
    if order < 1:
        raise ValueError("the order must be positive")
    texts = select_texts(docs, coalesce(is_train, lit(False)).alias("learn"))
    bundles = map_batches(
        texts,
        partial(_pack_bundles, bundle_tokens),
        f"{_BUNDLES_SCHEMA}, size long, learned long",
    ).withColumn("bundle", monotonically_increasing_id())
    with ExitStack() as stack:
        bundles = stack.enter_context(saved(bundles, "bundles"))
        n_tokens, n_train_tokens = (
            n or 0 for n in bundles.agg(F.sum("size"), F.sum("learned")).first()
        )
        # Run the largest shuffle first, before any saved totals take up space.
        totals = [
            stack.enter_context(
                saved(
                    _aggregate_ngram_counts(bundles, n, n_tokens // bundle_tokens + 1),
                    "totals",
                )
            )
            for n in range(order, 0, -1)
        ]
        # The start marker is counted as context, but is not part of the vocabulary.
        vocab_size = max((totals[-1].agg(F.sum("types")).first()[0] or 0) - 1, 0)

        def score(bundle: pa.Table, ngram_counts: pa.Table) -> pa.Table:
            normaliser = n_train_tokens + 0.5 * (vocab_size + 1)
            return _score_bundle(
                next(_Bundle.read(bundle)), ngram_counts, order, normaliser, smoothing
            )

        counts_by_bundle = (
            reduce(DataFrame.union, totals).drop("types").groupBy("bundle")
        )
        scores = (
            bundles.groupBy("bundle")
            .cogroup(counts_by_bundle)
            .applyInArrow(score, _SCORES_SCHEMA)
        )
        return save(scores, "scores").withColumn(
            "train_tokens", lit(n_train_tokens).cast("long")
        )


@dataclass(frozen=True)
class _Bundle:
    """Documents concatenated into one array of token ids, each with start and end markers."""

    doc_ids: pa.Array
    learn: np.ndarray
    tokens: np.ndarray
    # Token ids are local to the bundle; these hashes identify tokens across bundles.
    hashes: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch | pa.Table) -> Iterator["_Bundle"]:
        for i in range(len(batch)):
            yield cls(
                batch["doc_ids"][i].values,
                batch["learn"][i].values.to_numpy(zero_copy_only=False),
                unpack_numbers(batch["tokens"][i].as_py(), batch["size"][i].as_py()),
                np.frombuffer(batch["hashes"][i].as_py(), np.uint64),
            )

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end positions and hash keys of n-grams that do not span documents."""
        token_hashes = self.hashes[self.tokens]
        keys = token_hashes
        is_complete = np.ones(len(token_hashes), bool)
        has_context = self.tokens != _START
        for _ in range(n - 1):
            prefix_keys = np.roll(keys, 1) * _HASH_MULTIPLIER
            keys = (
                (prefix_keys ^ (prefix_keys >> 32)) + token_hashes
            ) * _HASH_MULTIPLIER
            is_complete = np.roll(is_complete, 1) & has_context
        positions = np.flatnonzero(is_complete)
        return positions, keys[positions] >> 1


def _pack_bundles(bundle_tokens: int, batches: Batches) -> Batches:
    for batch in pieces(batches, bundle_tokens * _BYTES_PER_TOKEN):
        words = split_words(pc.ascii_lower(batch["text"]))
        markers = np.tile([_START, _END], len(batch))
        tokens = np.insert(words.ids + 2, words.offsets.repeat(2)[1:-1], markers)
        # Words never contain spaces, so they cannot collide with the start and end markers.
        vocabulary = [b" start", b" end", *to_utf8_bytes(words.vocabulary)]
        is_train = batch["learn"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "doc_ids": to_list_array(np.array([0, len(batch)]), batch["doc_id"]),
                "learn": to_list_array(np.array([0, len(batch)]), batch["learn"]),
                "tokens": [pack_numbers(tokens)],
                "hashes": [
                    np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64).tobytes()
                ],
                "size": [len(tokens)],
                "learned": [int((np.diff(words.offsets) + 1)[is_train].sum())],
            }
        )


def _aggregate_ngram_counts(bundles: DataFrame, n: int, n_shards: int) -> DataFrame:
    """Return corpus-wide counts of each bundle's n-grams, per shard and ordered by key."""

    def compute_partial_counts(batches: Batches) -> Batches:
        for batch in batches:
            for bundle_id, bundle in zip(
                batch["bundle"].to_pylist(), _Bundle.read(batch)
            ):
                positions, keys = bundle.ngrams(n)
                is_train = bundle.learn[np.cumsum(bundle.tokens == _START) - 1][
                    positions
                ]
                tagged_keys = np.sort(keys << 1 | is_train)
                runs = _find_run_boundaries(tagged_keys >> 1)
                keys = tagged_keys[runs[:-1]] >> 1
                counts = np.diff(lengths_to_offsets(tagged_keys & 1)[runs])
                shards = (keys // (2**63 // n_shards + 1)).astype(np.int64)
                offsets = _find_run_boundaries(shards)
                yield pa.record_batch(
                    {
                        "bundle": np.full(len(offsets) - 1, bundle_id),
                        "shard": shards[offsets[:-1]],
                        "keys": pack_slices(keys, offsets),
                        **pack_counts(counts, offsets),
                    }
                )

    def merge_counts(shard_counts: pa.Table) -> pa.Table:
        _, ngram_ids = np.unique(
            unpack_slices(shard_counts["keys"], np.uint64), return_inverse=True
        )
        totals = np.bincount(ngram_ids, unpack_counts(shard_counts))
        offsets = lengths_to_offsets(
            pc.binary_length(shard_counts["keys"]).to_numpy() // 8
        )
        return pa.table(
            {
                "bundle": shard_counts["bundle"],
                "shard": shard_counts["shard"],
                **pack_counts(totals[ngram_ids], offsets),
                "types": np.pad([np.count_nonzero(totals)], (0, len(shard_counts) - 1)),
            }
        )

    partial_counts = map_batches(
        bundles,
        compute_partial_counts,
        f"bundle long, shard long, keys binary, {COUNTS_SCHEMA}",
    )
    schema = f"bundle long, shard long, {COUNTS_SCHEMA}, types long"
    return (
        partial_counts.groupBy("shard")
        .applyInArrow(merge_counts, schema)
        .withColumn("n", lit(n))
    )


def _score_bundle(
    bundle: _Bundle,
    ngram_counts: pa.Table,
    order: int,
    normaliser: float,
    smoothing: Smoothing,
) -> pa.Table:
    def load_ngrams(n: int) -> Ngrams:
        positions, keys = bundle.ngrams(n)
        counts = unpack_counts(
            ngram_counts.filter(pc.equal(ngram_counts["n"], n)).sort_by("shard")
        )
        return Ngrams(positions, np.unique(keys, return_inverse=True)[1], counts)

    unigrams = load_ngrams(1)
    token_counts = np.zeros(len(bundle.hashes))
    token_counts[bundle.tokens] = unigrams.counts[unigrams.numbers]
    unigram_probs = (token_counts + 0.5) / normaliser
    ngrams_by_order = (
        unigrams if n == 1 else load_ngrams(n) for n in range(1, order + 1)
    )
    automaton = BackoffAutomaton(
        bundle.tokens, ngrams_by_order, unigram_probs, smoothing
    )
    is_scored = bundle.tokens != _START

    def sum_by_document(values: np.ndarray | int) -> np.ndarray:
        return np.add.reduceat(
            np.where(is_scored, values, 0), np.flatnonzero(~is_scored)
        )

    return pa.table(
        {
            "doc_id": bundle.doc_ids,
            "learned": bundle.learn,
            "n_tokens": sum_by_document(1),
            "n_known": sum_by_document(token_counts[bundle.tokens] > 0),
            "base_score": sum_by_document(np.log10(unigram_probs)[bundle.tokens]),
            "score": sum_by_document(automaton.traverse(bundle.tokens)),
        }
    )


def _find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)
