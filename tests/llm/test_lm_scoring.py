"""Test the automaton's scores against the smoothing formula applied to raw n-gram counts."""

from collections import Counter
from math import log10

import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.made_up import EDGE_CASE_DOCUMENTS, document, generate_text
from tiffin.llm.backoff import Smoothing
from tiffin.llm.lm_scoring import score_documents

SMOOTHING = Smoothing(prior=3.0, floor=0.2)
ROWS = [
    *(document(n, generate_text(n, 13 * n, ["a", "B", "é"])) for n in range(60)),
    *EDGE_CASE_DOCUMENTS,
]


def tokens_of(text: str | None) -> tuple:
    return "start", *(text or "").encode().lower().split(), "end"


class ReferenceModel:
    def __init__(self, texts, order):
        self.order, self.counts = order, Counter()
        for tokens in map(tokens_of, texts):
            for n in range(1, order + 1):
                self.counts.update(
                    tokens[i : i + n] for i in range(len(tokens) - n + 1)
                )
        self.types = [
            ngram[0] for ngram in self.counts if len(ngram) == 1 and ngram != ("start",)
        ]
        self.total = sum(self.counts[token,] for token in self.types)

    def probability(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                self.total + 0.5 * (len(self.types) + 1)
            )
        backoff_prob = self.probability(ngram[1:])
        prior = SMOOTHING.prior
        ngram_prob = (self.counts[ngram] + prior * backoff_prob) / (
            self.counts[ngram[:-1]] + prior
        )
        return (1 - SMOOTHING.floor) * ngram_prob + SMOOTHING.floor * backoff_prob

    def score(self, tokens: tuple, order: int) -> float:
        ends = range(2, len(tokens) + 1)
        return sum(
            log10(self.probability(tokens[max(end - order, 0) : end])) for end in ends
        )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_across_bundles_and_shards(table, order):
    train_mask = [row[0] is not None and row[0] % 4 != 1 for row in ROWS]
    model = ReferenceModel(
        [row[1] for row, is_train in zip(ROWS, train_mask) if is_train], order
    )
    expected = []
    for (doc_id, text, *_), is_train in zip(ROWS, train_mask):
        tokens = tokens_of(text)
        n_known = sum((token,) in model.counts for token in tokens[1:])
        scores = model.score(tokens, 1), model.score(tokens, order)
        expected.append(
            (doc_id, is_train, len(tokens) - 1, n_known, *scores, model.total)
        )
    actual = score_documents(
        table(ROWS), expr("doc_id % 4 <> 1"), order, SMOOTHING, 2000
    )

    def sort_rows(rows):
        return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[4]))

    for row, expected_row in zip(
        sort_rows(actual.collect()), sort_rows(expected), strict=True
    ):
        assert row[:4] == expected_row[:4] and row[4:] == pytest.approx(
            expected_row[4:], rel=1e-10
        )


def test_reference_probabilities_sum_to_one_for_any_context():
    model = ReferenceModel([row[1] for row in ROWS[:20]], 3)
    for context in [("start",), (b"a", b"b"), (b"unseen", b"a"), (b"a", b"unseen")]:
        next_token_probs = (
            model.probability((*context, token)) for token in [*model.types, b"unseen"]
        )
        assert sum(next_token_probs) == pytest.approx(1)


def test_empty_training_set_and_empty_input(table):
    scores = score_documents(table(ROWS[:3]), lit(False)).collect()
    assert {
        (row.n_known, row.train_tokens, row.base_score, row.score) for row in scores
    } == {(0, 0, 0, 0)}
    assert score_documents(table([]), lit(True)).collect() == []
