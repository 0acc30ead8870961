"""A toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

The method is from Wang and Manning, "Baselines and Bigrams" (2012). N-grams are hashed into
buckets. Each bucket's ratio measures how much likelier it is in a toxic text than in a clean one.
Every bucket is a logistic regression feature, scaled by its ratio. The L1 penalty alone determines
how many features get a nonzero weight.
"""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    xxhash64,
)

from tiffin.llm.corpus import saved
from tiffin.llm.tasks import (
    Batches,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    pieces,
    prepare_workers,
    sum_vectors,
    to_utf8_bytes,
)

NGRAM_ORDERS = (4, 5, 6, 8)
DEFAULT_THRESHOLD = 0.5

_HASH_BITS = 22
_NUM_BUCKETS = 1 << _HASH_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PADDING = " " * (max(NGRAM_ORDERS) - 1)
_CHUNK_SIZE = 1 << 16
_SLICE_BYTES = 128 << 10
_EXAMPLES_PER_TASK = 4096
_LENGTH_RATIO = -3
# Gradients are summed in fixed point with this unit, so the result is independent of row order.
_GRADIENT_UNIT = 2.0**-30
# Gradients of the total loss below this magnitude are treated as zero.
_LEVEL = 0.05
# Maximum buckets added to the working set in the first pass. The limit doubles with each pass.
_INITIAL_WORKING_SET_SIZE = 4096
# The optimizer stops when the relative loss reduction over its last steps is below this tolerance.
_TOLERANCE, _LAST_STEPS = 1e-3, 10


@dataclass(frozen=True)
class Features:
    """A sparse matrix of log counts by text and hash bucket, plus each text's log length."""

    rows: np.ndarray
    cells: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, bucket_mask: np.ndarray | None = None) -> "Features":
        """Extract features sorted by row and bucket, optionally filtered by ``bucket_mask``."""
        (code_points, offsets), key_dtype = _encode_code_points(
            texts
        ), np.min_scalar_type(len(texts) * _NUM_BUCKETS)
        sizes, keys = np.diff(offsets), []
        row_prefixes = (np.arange(len(texts), dtype=key_dtype) << _HASH_BITS).repeat(
            sizes
        )
        for start, buckets in _hash_ngrams(code_points):
            chunk_keys = row_prefixes[start : start + len(buckets)] + buckets
            keys.append(
                chunk_keys
                if bucket_mask is None
                else chunk_keys[bucket_mask.take(buckets)]
            )
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        rows = (keys >> _HASH_BITS).astype(int)
        buckets = (keys & (_NUM_BUCKETS - 1)).astype(int)
        return cls(
            rows, buckets, np.log1p(counts.astype(np.float32)), np.log1p(sizes / 1000)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over bucket log counts. ``cells`` lists the buckets with nonzero weight.

    ``weights`` already include the log-count ratios. ``length_weight`` applies to a text's log
    length, so a borderline word can count for less in a long text.
    """

    cells: np.ndarray
    weights: np.ndarray
    length_weight: float
    bias: float

    @cached_property
    def _by_cell(self) -> np.ndarray:
        weights = np.zeros(_NUM_BUCKETS, np.float32)
        weights[self.cells] = self.weights
        return weights

    @cached_property
    def _has_weight(self) -> np.ndarray:
        return _build_bucket_mask(self.cells)

    def margins(self, features: Features) -> np.ndarray:
        """Return the log odds that each text is toxic."""
        terms = features.values * self._by_cell.take(features.cells)
        sums = np.bincount(features.rows, terms, len(features.lengths))
        return sums + features.lengths * self.length_weight + self.bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each full text is toxic. Nulls are scored as empty texts."""
        margins = [
            self.margins(Features.of(batch["text"], self._has_weight))
            for batch in pieces([pa.record_batch({"text": texts})], _SLICE_BYTES)
        ]
        return _sigmoid(np.concatenate([[], *margins]))

    def score_column(
        self, spark: SparkSession, text_col: Column | str = "text"
    ) -> Column:
        """Return a column expression that applies ``scores`` as an Arrow UDF."""
        prepare_workers(spark)

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.scores(texts))

        return toxicity(text_col)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 16_384,
    l1_penalty: float = 0.5,
) -> ToxicityModel:
    """Fit a model to ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Training uses at most ``max_per_class`` distinct texts per class, sampled by text hash. This
    bounds the size of the broadcast labels and the cost of each training pass. ``l1_penalty``
    controls sparsity. Classes are partially rebalanced, using the square roots of their sizes.

    Labels other than 0 and 1, null ids and ids without a document are ignored. An id with
    conflicting labels is toxic, and an id's label applies to all its texts. Texts are deduplicated
    and count as toxic if at least half the duplicates are. With no labels, the model classifies
    nothing as toxic.
    """
    digest = xxhash64(coalesce("text", lit("")))
    texts = docs.select("doc_id", "text", digest.alias("digest"))
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .dropna()
        .filter("toxic IN (0, 1)")
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    valid_labels = (
        valid_labels.join(texts.select("doc_id", "digest").distinct(), "doc_id")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), expr("int(avg(toxic) >= 0.5) AS toxic"))
    )
    with saved(valid_labels, "labels") as valid_labels:
        labels_by_class = [
            valid_labels.filter(col("toxic") == label) for label in (0, 1)
        ]
        class_counts = np.array(
            valid_labels.selectExpr(
                "count_if(toxic = 0)", "count_if(toxic = 1)"
            ).first()
        )
        clean, toxic = (
            df.orderBy("digest").limit(max_per_class) for df in labels_by_class
        )
        examples = (
            texts.join(broadcast(clean.union(toxic)), ["doc_id", "digest"])
            .groupBy("digest", "toxic")
            .agg(F.max("text").alias("text"))
            .coalesce(2 * max_per_class // _EXAMPLES_PER_TASK + 1)
        )
        with saved(examples, "examples") as examples:
            return _fit(
                examples,
                class_counts,
                np.minimum(class_counts, max_per_class),
                l1_penalty,
            )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to the rows whose toxicity score is below ``threshold``."""
    return docs.filter(model.score_column(docs.sparkSession) < threshold)


def _encode_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and text offsets, padded so no n-gram spans two texts."""
    padded = [
        f"{_PADDING}{text.decode(errors='replace').lower()}{_PADDING}"
        for text in to_utf8_bytes(texts)
    ]
    code_points = np.frombuffer(
        "".join([*padded, _PADDING]).encode("utf-32-le"), np.uint32
    )
    return code_points, lengths_to_offsets([len(text) for text in padded])


def _hash_ngrams(code_points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the chunk offset and n-gram hash buckets for each chunk and n-gram order."""
    for start in range(0, len(code_points) - len(_PADDING), _CHUNK_SIZE):
        chunk = np.maximum(
            code_points[start : start + _CHUNK_SIZE + len(_PADDING)], ord(" ")
        )
        hashes = np.ones(len(chunk) - len(_PADDING), np.uint32)
        for order in range(1, max(NGRAM_ORDERS) + 1):
            hashes ^= hashes >> 15
            hashes += chunk[order - 1 : order - 1 + len(hashes)]
            hashes *= _HASH_MULTIPLIER
            if order in NGRAM_ORDERS:
                yield start, hashes >> (32 - _HASH_BITS)


def _count_document_frequencies(batches: Batches) -> Iterator[np.ndarray]:
    """Yield one vector of per-bucket document frequencies: clean counts, then toxic counts."""
    counts = np.zeros(2 * _NUM_BUCKETS, np.int32)
    for batch in pieces(batches, _SLICE_BYTES):
        for row, label in enumerate(batch["toxic"].to_pylist()):
            code_points, _ = _encode_code_points(batch["text"].slice(row, 1))
            buckets = np.concatenate(
                [buckets for _, buckets in _hash_ngrams(code_points)]
            )
            # Fancy indexing increments a repeated bucket only once.
            counts[label * _NUM_BUCKETS + buckets] += 1
    yield counts


def _compute_log_count_ratios(examples: DataFrame) -> np.ndarray:
    """Compute each bucket's log-count ratio, which is zero for buckets unseen in ``examples``."""
    counts = sum_vectors(
        examples, _count_document_frequencies, 2 * _NUM_BUCKETS, np.int32
    ).reshape(2, _NUM_BUCKETS)
    class_shares = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    clean, toxic = np.log1p(np.divide(counts, class_shares, dtype=np.float32))
    return toxic - clean


def _compute_gradient(
    model: ToxicityModel, importance: np.ndarray, batches: Batches
) -> Iterator[np.ndarray]:
    """Yield the per-bucket gradient of the logistic loss, in multiples of ``_GRADIENT_UNIT``."""
    gradient = np.zeros(_NUM_BUCKETS, np.int64)
    for batch in pieces(batches, _SLICE_BYTES):
        features = Features.of(batch["text"])
        labels = batch["toxic"].to_numpy()
        errors = (
            (_sigmoid(model.margins(features)) - labels)
            * importance[labels]
            / _GRADIENT_UNIT
        )
        terms = errors.take(features.rows) * features.values
        np.add.at(gradient, features.cells, terms.astype(np.int64))
    yield gradient


def _collect_features(
    examples: DataFrame, buckets: np.ndarray
) -> tuple[Features, np.ndarray]:
    """Collect the features in ``buckets`` and the labels to the driver, sorted by digest."""

    def featurize(batches: Batches) -> Batches:
        bucket_mask = _build_bucket_mask(buckets)
        for batch in pieces(batches, _SLICE_BYTES):
            features = Features.of(batch["text"], bucket_mask)
            offsets = features.rows.searchsorted(np.arange(len(batch) + 1))
            yield (
                batch.select(["digest", "toxic"])
                .append_column(
                    "cells", to_list_array(offsets, features.cells.astype(np.int32))
                )
                .append_column("values", to_list_array(offsets, features.values))
                .append_column("length", pa.array(features.lengths))
            )

    schema = (
        "digest long, toxic int, cells array<int>, values array<float>, length double"
    )
    table = map_batches(examples, featurize, schema).toArrow().sort_by("digest")
    indices, values = (table[name].combine_chunks() for name in ("cells", "values"))
    arrays = (
        indices.value_parent_indices(),
        indices.flatten(),
        values.flatten(),
        table["length"],
    )
    return Features(*(array.to_numpy() for array in arrays)), table["toxic"].to_numpy()


def _fit(
    examples: DataFrame,
    class_counts: np.ndarray,
    sample_counts: np.ndarray,
    l1_penalty: float,
) -> ToxicityModel:
    """Minimize the L1-regularized loss over all buckets using the working-set method.

    In each pass, Spark tasks sum the gradient for every bucket. Buckets whose weight should become
    nonzero are added to the working set, steepest gradient first, and the set is refitted. This
    repeats until no such bucket remains, so the result matches a full fit even though only the
    working set's counts are collected. ``class_counts`` holds the total numbers of clean and toxic
    texts, and ``sample_counts`` the numbers sampled into ``examples``.
    """
    working_set = np.zeros(0, int)
    params = np.array([np.log((sample_counts[1] + 1) / (sample_counts[0] + 2)), 0])
    model = ToxicityModel(working_set, np.zeros(0), 0.0, float(params[0]))
    if not sample_counts.all():
        return model
    class_weights = (
        np.sqrt(class_counts)
        / np.sqrt(class_counts).sum()
        * sample_counts.sum()
        / sample_counts
    )
    ratios = _compute_log_count_ratios(examples)
    blocks = []
    while True:
        gradient = sum_vectors(
            examples,
            partial(_compute_gradient, model, class_weights),
            _NUM_BUCKETS,
            np.int64,
        )
        gradient = gradient.astype(np.float32) * ratios * _GRADIENT_UNIT + l1_penalty
        gradient[working_set] = 0
        candidates = np.flatnonzero(gradient < -_LEVEL)
        if blocks and not len(candidates):
            return model
        steepest = gradient[candidates].argsort(kind="stable")[
            : _INITIAL_WORKING_SET_SIZE << len(blocks)
        ]
        new_buckets = np.sort(candidates[steepest])
        features, labels = _collect_features(examples, new_buckets)
        columns = (len(working_set) + new_buckets.searchsorted(features.cells)).astype(
            np.int32
        )
        blocks.append(
            (features.rows, columns, features.values * ratios[features.cells])
        )
        working_set = np.append(working_set, new_buckets)
        params = np.append(params, np.zeros(len(new_buckets)))
        params = _fit_working_set(
            params, blocks, features.lengths, labels, class_weights[labels], l1_penalty
        )
        weights = params[2:] * ratios[working_set]
        is_nonzero = weights != 0
        length_weight = float(params[1] * _LENGTH_RATIO)
        bias = float(params[0])
        model = ToxicityModel(
            working_set[is_nonzero], weights[is_nonzero], length_weight, bias
        )


def _fit_working_set(
    initial_params: np.ndarray,
    blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
    lengths: np.ndarray,
    labels: np.ndarray,
    importance: np.ndarray,
    l1_penalty: float,
) -> np.ndarray:
    """Fit the bias, length weight and bucket weights to sparse (rows, columns, values) blocks.

    Weights are constrained to be non-negative, so the model can shrink a ratio but not flip its sign.
    """
    lengths, num_features = lengths * _LENGTH_RATIO, len(initial_params) - 2

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        margins = params[0] + params[1] * lengths
        for rows, columns, values in blocks:
            margins += np.bincount(rows, params[2:].take(columns) * values, len(labels))
        errors = (_sigmoid(margins) - labels) * importance
        gradient = np.append(
            [errors.sum(), _dot(errors, lengths)], np.zeros(num_features)
        )
        for rows, columns, values in blocks:
            gradient[2:] += np.bincount(
                columns, errors.take(rows) * values, num_features
            )
        gradient[1:] += l1_penalty
        loss = _dot(np.logaddexp(0, margins) - labels * margins, importance)
        return loss + l1_penalty * params[1:].sum(), gradient

    return _minimize(objective, initial_params)


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize ``objective`` with projected L-BFGS. Only the first parameter may be negative."""
    loss, gradient = objective(params)
    losses = [loss]
    history = deque(maxlen=_LAST_STEPS)
    while (
        len(losses) <= _LAST_STEPS
        or losses[-1 - _LAST_STEPS] - loss > _TOLERANCE * loss
    ):
        free = np.flatnonzero(np.append(True, (params[1:] > 0) | (gradient[1:] < 0)))
        step = _compute_lbfgs_direction(
            gradient[free], [(s[free], y[free]) for s, y in history]
        )
        while -_dot(gradient[free], step) > _GRADIENT_UNIT:
            trial_params = params.copy()
            trial_params[free] += step
            trial_params[1:] = np.maximum(trial_params[1:], 0)
            trial_loss, trial_gradient = objective(trial_params)
            if trial_loss < loss:
                break
            step /= 4
        else:
            return params
        history.append((trial_params - params, trial_gradient - gradient))
        params = trial_params
        loss = trial_loss
        gradient = trial_gradient
        losses.append(loss)
    return params


def _compute_lbfgs_direction(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the L-BFGS direction from past parameter deltas ``s`` and gradient deltas ``y``."""
    pairs = [
        (*pair, curvature)
        for pair in history
        if (curvature := _dot(*pair)) > _GRADIENT_UNIT
    ]
    direction, alphas = -gradient, []
    if not pairs:
        return direction / max(_dot(direction, direction) ** 0.5, 1)
    for s, y, curvature in reversed(pairs):
        alphas.append(_dot(s, direction) / curvature)
        direction -= alphas[-1] * y
    _, y, curvature = pairs[-1]
    direction *= curvature / _dot(y, y)
    for s, y, curvature in pairs:
        direction += (alphas.pop() - _dot(y, direction) / curvature) * s
    return direction


def _build_bucket_mask(buckets: np.ndarray) -> np.ndarray:
    mask = np.zeros(_NUM_BUCKETS, bool)
    mask[buckets] = True
    return mask


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    return float((left * right).sum())


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
