"""Test the toxicity classifier's held-out accuracy using synthetic insults."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import collect_row_counts
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, document, generate_text
from tiffin.llm.toxicity import ToxicityModel, drop_toxic, train_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grumblewort", "snarfbag", "blathercrab"]


def make_text(seed: int) -> str:
    """Generate a text, inserting two insults if the seed is a multiple of five."""
    rng = random.Random(seed)
    words = generate_text(seed, 30 + seed * 37 % 300).split()
    for insult in rng.choices(INSULTS, k=2 * (seed % 5 == 0)):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def train_model(table, examples: list[tuple[str, int]]) -> ToxicityModel:
    """Train a toxicity model on (text, label) pairs."""
    docs = table([document(n, text) for n, (text, _) in enumerate(examples)])
    return train_toxicity(
        docs,
        table([(n, toxic) for n, (_, toxic) in enumerate(examples)], LABELS_SCHEMA),
    )


@pytest.fixture(scope="module")
def training(table):
    docs = table(
        [*(document(n, make_text(n)) for n in range(400)), *EDGE_CASE_DOCUMENTS]
    )
    edge_case_labels = [
        (5, 0),
        (5, 1),
        (1, None),
        (2, 7),
        (None, 1),
        (777, 1),
        (9001, 0),
        (9007, 0),
        (9008, 0),
    ]
    return docs, table(
        [*((n, int(n % 5 == 0)) for n in range(400)), *edge_case_labels], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity(*training, max_per_class=200)


def test_classifies_held_out_texts(model):
    held_out_seeds = range(1000, 1300)
    scores = model.scores(
        pa.array([make_text(n).upper().replace("SS", "ß") for n in held_out_seeds])
    )
    assert np.mean((scores >= 0.5) == [n % 5 == 0 for n in held_out_seeds]) >= 0.99


def test_scores_use_full_text_and_are_independent_of_batching(model):
    long_text = generate_text(1, 40_000)
    texts = [
        None,
        "",
        "snarf",
        "bag",
        long_text,
        f"{long_text} {' '.join(INSULTS * 5)}",
    ]
    batch_scores = model.scores(pa.array(texts)).tolist()
    assert batch_scores == [
        model.scores(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert (
        batch_scores[0] == batch_scores[1] < 0.5
        and batch_scores[4] < 0.5 < batch_scores[5] <= 1
    )


def test_training_is_deterministic(training, model):
    docs, labels = training
    retrained = train_toxicity(
        docs.repartition(2), labels.repartition(5), max_per_class=200
    )
    assert retrained.bias == model.bias and np.array_equal(
        retrained.weights, model.weights
    )


def test_unmatched_labels_are_excluded_from_sampling(table, training, model):
    docs, labels = training
    unmatched_labels = table([(n, n % 2) for n in range(20_000, 30_000)], LABELS_SCHEMA)
    retrained = train_toxicity(docs, labels.union(unmatched_labels), max_per_class=200)
    assert retrained.bias == model.bias and np.array_equal(
        retrained.weights, model.weights
    )


def test_training_deduplicates_texts(table):
    examples = [(make_text(n), int(n % 5 == 0)) for n in range(200)]
    duplicates = [
        (f"{generate_text(7000, 300)} {INSULTS[0]}", 1),
        (generate_text(7001, 300), 0),
    ]
    baseline, with_duplicates = (
        train_model(table, examples + duplicates * n_copies) for n_copies in (1, 200)
    )
    held_out_seeds = range(1000, 1300)
    scores = with_duplicates.scores(pa.array([make_text(n) for n in held_out_seeds]))
    assert (scores >= 0.5).tolist() == [n % 5 == 0 for n in held_out_seeds]
    assert with_duplicates.bias == baseline.bias and np.array_equal(
        with_duplicates.weights, baseline.weights
    )


def test_learns_large_toxic_vocabulary(table):
    # Use one ideograph per synthetic word, so that no two words share an n-gram.
    words = [chr(0x4E00 + n) for n in range(3000)]
    examples = [
        (f"{word}{' ' * 8}{k}", n % 2) for n, word in enumerate(words) for k in range(3)
    ]
    scores = train_model(table, examples).scores(pa.array(words))
    assert (scores >= 0.5).tolist() == [n % 2 == 1 for n in range(len(words))]


def test_drop_toxic_preserves_clean_rows(table, model):
    toxic_rows = [document(1, make_text(2000)), document(None, make_text(2005))]
    assert collect_row_counts(
        drop_toxic(table(EDGE_CASE_DOCUMENTS + toxic_rows), model)
    ) == collect_row_counts(table(EDGE_CASE_DOCUMENTS))
    assert drop_toxic(table([]), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_drops_no_rows_without_toxic_training_examples(table, training, labels):
    docs, _ = training
    assert (
        drop_toxic(docs, train_toxicity(docs, table(labels, LABELS_SCHEMA))).count()
        == docs.count()
    )
