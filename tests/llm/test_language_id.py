"""Test language span detection on synthetic languages, and Viterbi against the standard recurrence."""

import numpy as np
import pytest

from tests.compare import collect_row_counts
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, document, generate_text
from tiffin.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_profiles,
)
from tiffin.llm.tasks import lengths_to_offsets
from tiffin.llm.viterbi import decode_spans

SYLLABLES = {
    "aa": "ka lo mi ne su ra".split(),
    "bb": "th ing er st wh ou".split(),
    "cc": "да не то ми ро ва".split(),
}


def generate_language_text(lang: str, n_words: int, seed: int = 0) -> str:
    return generate_text(seed, n_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def profiles(table):
    seeds = range(1, 9)
    rows = [
        document(n, generate_language_text(lang, 200, n), lang=lang)
        for lang in SYLLABLES
        for n in seeds
    ]
    invalid_rows = [
        document(1, "word", lang=None),
        document(2, None, lang="xx"),
        document(3, "1 ?"),
    ]
    return train_language_profiles(
        table([*rows, *invalid_rows, document(4, "", lang="yy")])
    )


def test_training_skips_languages_without_letters(profiles):
    assert profiles.languages == ["aa", "bb", "cc"]


def test_spans_detect_language_switches_and_ignore_single_words(table, profiles):
    texts = [
        f"{generate_language_text('aa', 40)} {generate_language_text('bb', 400)} {generate_language_text('cc', 3)} {generate_language_text('aa', 20)}",
        f"{generate_language_text('aa', 30)} er {generate_language_text('aa', 30)}",
        generate_language_text("bb", 12).upper(),
        # These letters are absent from the training data, so only their script identifies the language.
        "щщщ жжж",
    ]
    docs = table([document(*row, lang="wrong") for row in enumerate(texts)])
    actual = identify_languages(docs, profiles).orderBy("doc_id").collect()
    assert [(row.lang_pred, list(map(tuple, row.spans))) for row in actual] == [
        ("bb", [(0, 40, "aa"), (40, 400, "bb"), (440, 3, "cc"), (443, 20, "aa")]),
        ("aa", [(0, 61, "aa")]),
        ("bb", [(0, 12, "bb")]),
        ("cc", [(0, 2, "cc")]),
    ]
    assert 0.8 < actual[0].score < 0.95 and actual[1].score == 1


def test_only_texts_without_letters_are_undetermined(table, profiles):
    rows = [*EDGE_CASE_DOCUMENTS, document(1, "12 + 3 😀"), document(2, "漢字")]
    predictions = identify_languages(table(rows), profiles)
    undetermined = predictions.filter(predictions.lang_pred == UNDETERMINED)
    assert predictions.count() == len(rows)
    assert collect_row_counts(undetermined, "doc_id", "score", "size(spans)") == {
        (doc_id, 0, 0): 1 for doc_id in (9001, 9002, 9003, None, 1)
    }


def test_model_size_is_bounded_with_many_languages(table):
    def make_text(lang_id: int, seed: int) -> str:
        return generate_text(
            seed, 80, [chr(ord("一") + 4 * lang_id + letter) for letter in range(4)]
        )

    lang_ids, model_cells = range(600), 1 << 20
    docs = table([document(n, make_text(n, 1), lang=f"l{n}") for n in lang_ids])
    model = train_language_profiles(docs, model_cells)
    assert model.log_probabilities[:-1].size <= model_cells
    predictions = identify_languages(
        table([document(n, make_text(n, 2)) for n in lang_ids]), model
    )
    assert collect_row_counts(predictions, "doc_id", "lang_pred") == {
        (n, f"l{n}"): 1 for n in lang_ids
    }
    with pytest.raises(ValueError, match="model_cells"):
        train_language_profiles(docs, model_cells=1 << 16)


def test_empty_tables(table, profiles):
    untrained_predictions = identify_languages(
        table(EDGE_CASE_DOCUMENTS), train_language_profiles(table([]))
    )
    assert {row.lang_pred for row in untrained_predictions.collect()} == {UNDETERMINED}
    assert identify_languages(table([]), profiles).collect() == []


@pytest.mark.parametrize(("penalty", "silence"), [(1, 0), (12, 0.3), (40, 0.995)])
def test_viterbi_paths_are_optimal(penalty, silence):
    rng = np.random.default_rng(penalty)
    offsets = lengths_to_offsets([0, 1, 5, 0, 128, 3000, 127, 2, 700])
    scores = rng.integers(-9, 1, (offsets[-1], 4), np.int32)
    scores[rng.random(len(scores)) < silence] = 0
    spans = decode_spans(scores, offsets, penalty).T
    for sequence in np.flatnonzero(np.diff(offsets)):
        best_scores = np.zeros(4)
        for step_scores in scores[offsets[sequence] : offsets[sequence + 1]]:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + step_scores
            )
        sequence_spans = spans[spans[:, 0] == sequence]
        assert [*sequence_spans[:, 1], offsets[sequence + 1]] == [
            offsets[sequence],
            *sequence_spans[:, 2],
        ]
        emission_score = sum(
            scores[start:end, label].sum() for _, start, end, label in sequence_spans
        )
        assert emission_score - penalty * (len(sequence_spans) - 1) == best_scores.max()
