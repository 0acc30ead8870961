"""Span-level language identification for mixed-language text.

A word's script narrows the candidates to the languages written in it, and each candidate is scored
on the word's character n-grams. Viterbi decoding then assigns a language to every word, with a
penalty for each switch. A document's language is the one whose spans contain the most letters.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tiffin.llm.corpus import select_texts
from tiffin.llm.scripts import N_SCRIPTS, NO_LETTER, lookup_scripts
from tiffin.llm.tasks import (
    Batches,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    pieces,
    sum_vectors,
    to_utf8_bytes,
)
from tiffin.llm.viterbi import decode_spans
from tiffin.llm.words import split_words

UNDETERMINED = "und"
# A language is a candidate for any script that accounts for at least this fraction of its letters.
MIN_SCRIPT_SHARE = 0.02
# Total n-gram hash buckets across all languages, four bytes each. Caps the broadcast model's size.
MODEL_CELLS = 1 << 24

_MAX_NGRAM_ORDER = 3
_FEWEST_CELL_BITS, _MOST_CELL_BITS = 8, 15
_PRIOR = 0.1
# Fixed-point scale for Viterbi scores, in integer units per nat.
_POINTS = 16
_EXCLUDED_SCORE = -(1 << 24)
# Size of the chunk a task scores at once, measured as text bytes times languages.
_CHUNK_CELLS = 8 << 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageProfiles:
    """Trained character n-gram and script profiles for each language."""

    languages: list[str]
    # Hash width in bits; n-grams are hashed into 2 ** cell_bits buckets.
    cell_bits: int
    # Indexed by [hash bucket, language]. The last bucket is all-zero padding for "no n-gram".
    log_probabilities: np.ndarray
    # Mask indexed by [script, language]. A script with no known language allows all languages.
    candidates: np.ndarray

    def word_scores(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's language scores, relative to its best score, and its letter count."""
        features = _extract_char_features(words, self.cell_bits)
        char_scores = sum(
            self.log_probabilities.take(buckets, axis=0) for buckets in features.cells
        )
        scores = np.add.reduceat(char_scores, features.starts) * (
            _POINTS / _MAX_NGRAM_ORDER
        )
        letter_counts = features.letters_by_script()
        scores = np.where(
            self.candidates[letter_counts.argmax(axis=1)], scores, -np.inf
        )
        relative_scores = np.maximum(
            scores - scores.max(axis=1, keepdims=True), _EXCLUDED_SCORE
        )
        return relative_scores.round().astype(np.int32), letter_counts.sum(axis=1)


def train_language_profiles(
    docs: DataFrame, model_cells: int = MODEL_CELLS
) -> LanguageProfiles:
    """Train profiles on the scripts and character n-grams of every ``text`` that has a ``lang``.

    The ``model_cells`` hash buckets are split evenly across languages, so very many languages mean
    more collisions. The default fits 65,536 languages, more than there are three-letter codes.

    Rows are not deduplicated. Languages whose texts contain no letters are dropped.
    """
    labelled = docs.selectExpr("text", "CAST(lang AS string)").dropna()
    max_languages = model_cells >> _FEWEST_CELL_BITS
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().head(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"lang has over {max_languages} values; if all are languages, raise model_cells"
        )
    bucket_budget = model_cells // max(len(languages), 1)
    hash_bits = min(bucket_budget.bit_length() - 1, _MOST_CELL_BITS)
    n_buckets = 1 << hash_bits
    n_features = n_buckets + N_SCRIPTS

    def count_features(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros((len(languages), n_features))
        for language in batch["lang"].unique().to_pylist():
            words = split_words(batch["text"].filter(pc.equal(batch["lang"], language)))
            word_counts = np.bincount(words.ids).astype(float)
            features = _extract_char_features(words.vocabulary, hash_bits)
            weights = word_counts[features.owners]
            ngram_counts = sum(
                np.bincount(buckets, weights, n_buckets + 1)
                for buckets in features.cells
            )
            script_counts = word_counts @ features.letters_by_script()
            counts[languages.index(language)] = np.append(
                ngram_counts[:n_buckets], script_counts
            )
        return counts.ravel()

    counts = sum_vectors(
        labelled,
        lambda batches: map(count_features, pieces(batches, 4 << 20)),
        len(languages) * n_features,
    ).reshape(len(languages), n_features)
    trained_ids = np.flatnonzero(counts.any(axis=1))
    ngram_counts = counts[trained_ids, :n_buckets].T + _PRIOR
    script_counts = counts[trained_ids, n_buckets:].T
    uses_script = script_counts >= MIN_SCRIPT_SHARE * script_counts.sum(axis=0)
    return LanguageProfiles(
        [languages[lang_id] for lang_id in trained_ids],
        hash_bits,
        np.pad(
            np.log(ngram_counts / ngram_counts.sum(axis=0)), ((0, 1), (0, 0))
        ).astype(np.float32, order="C"),
        uses_script | ~uses_script.any(axis=1, keepdims=True),
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, switch_penalty: float = 12.0
) -> DataFrame:
    """Predict each row's language from its text alone.

    Returns ``doc_id``, ``lang_pred``, ``score`` and ``spans``. ``spans`` lists the runs of
    same-language words as ``first_word`` (zero-based), ``n_words`` and ``lang``. ``score`` is the
    fraction of letters in spans of ``lang_pred``; ties go to the first language by name.
    ``switch_penalty`` is in nats.

    The result is ``UNDETERMINED`` with score 0 and no spans if the text is null or has no letters,
    or if ``profiles`` has no languages. Ids may be null or duplicated.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)
    penalty = max(1, round(switch_penalty * _POINTS))
    batch_bytes = _CHUNK_CELLS // max(len(profiles.languages), 4)

    def identify(batches: Batches) -> Batches:
        for batch in pieces(batches, batch_bytes):
            yield _identify_batch(batch, broadcast_profiles.value, penalty)

    spans_type = "array<struct<first_word: long, n_words: long, lang: string>>"
    schema = f"doc_id long, lang_pred string, score double, spans {spans_type}"
    return map_batches(select_texts(docs), identify, schema)


def _identify_batch(
    batch: pa.RecordBatch, profiles: LanguageProfiles, penalty: int
) -> pa.RecordBatch:
    words = split_words(batch["text"])
    labels = pa.array([*profiles.languages, UNDETERMINED])
    spans = np.empty((4, 0), np.int64)
    letter_counts = np.zeros((len(batch), len(labels)))
    if profiles.languages and len(words.ids):
        scores, lengths = profiles.word_scores(words.vocabulary)
        spans = decode_spans(scores.take(words.ids, axis=0), words.offsets, penalty)
        letter_offsets = lengths_to_offsets(lengths[words.ids])
        np.add.at(
            letter_counts,
            (spans[0], spans[3]),
            letter_offsets[spans[2]] - letter_offsets[spans[1]],
        )
    n_letters = letter_counts.sum(axis=1)
    row, start, end, lang_id = spans[:, n_letters[spans[0]] > 0]
    fields = [start - words.offsets[row], end - start, labels.take(lang_id)]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "lang_pred": labels.take(
                np.where(n_letters > 0, letter_counts.argmax(axis=1), len(labels) - 1)
            ),
            "score": letter_counts.max(axis=1) / np.maximum(n_letters, 1),
            "spans": to_list_array(
                lengths_to_offsets(np.bincount(row, minlength=len(batch))),
                pa.StructArray.from_arrays(fields, ["first_word", "n_words", "lang"]),
            ),
        }
    )


class _CharFeatures(NamedTuple):
    """Character-level features of concatenated words, each followed by a space."""

    # Start offset of each word, then the word index and script of each character.
    starts: np.ndarray
    owners: np.ndarray
    scripts: np.ndarray
    # For each n-gram order, the hash bucket of the n-gram ending at each character.
    cells: list[np.ndarray]

    def letters_by_script(self) -> np.ndarray:
        size = len(self.starts) * N_SCRIPTS
        counts = np.bincount(self.owners * N_SCRIPTS + self.scripts, minlength=size)
        return counts.reshape(-1, N_SCRIPTS) * (np.arange(N_SCRIPTS) != NO_LETTER)


def _extract_char_features(words: pa.Array, hash_bits: int) -> _CharFeatures:
    """Extract the script and hashed n-grams at each character.

    All non-letters map to a single boundary symbol, which may start or end an n-gram.
    """
    text = b" ".join([*to_utf8_bytes(words), b""]).decode(errors="replace").lower()
    codepoints = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lengths = np.diff(np.flatnonzero(codepoints == ord(" ")), prepend=-1)
    scripts = lookup_scripts(codepoints)
    is_letter = scripts != NO_LETTER
    follows_letter = np.roll(is_letter, 1)
    symbols = codepoints * is_letter
    hashes, buckets = np.ones_like(symbols), []
    for is_valid in (is_letter, is_letter | follows_letter, follows_letter):
        prev_hashes = np.roll(hashes, 1)
        hashes = ((prev_hashes ^ (prev_hashes >> 15)) + symbols) * _HASH_MULTIPLIER
        buckets.append(
            np.where(is_valid, hashes >> (32 - hash_bits), 1 << hash_bits).astype(
                np.intp
            )
        )
    word_indices = np.arange(len(lengths)).repeat(lengths)
    return _CharFeatures(
        lengths_to_offsets(lengths)[:-1], word_indices, scripts, buckets
    )
