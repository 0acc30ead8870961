"""Tests for benchmark overlap detection, using a brute-force sliding-window reference."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import get_physical_plan, collect_row_counts
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, document, generate_text
from tiffin.llm import corpus, decontamination
from tiffin.llm.decontamination import WORD, drop_contaminated, find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"
ITEM_WORDS = generate_text(1, 25).split()
ITEMS = [
    (2, " ".join(ITEM_WORDS)),
    (10, " ".join(ITEM_WORDS[5:18])),
    (10, " ".join(ITEM_WORDS[5:18])),
    (3, "Lone"),
    (4, "two, words"),
    (5, "just five short Words É"),
    (6, "echo " * 12),
    (7, "?!"),
    (8, None),
    (None, "an item without any id"),
    (9, " ".join(generate_text(9007, 90).split()[40:52])),
]
TEXTS = [
    f"{generate_text(2, 30)} {' '.join(ITEM_WORDS)} {generate_text(3, 30)}",
    "-".join(ITEM_WORDS[:10]).replace("k", "K"),
    " ".join(ITEM_WORDS[:9]),
    " ".join([*ITEM_WORDS[:9], "other", *ITEM_WORDS[10:19]]),
    " ".join(reversed(ITEM_WORDS)),
    "lone LONE alone two",
    "x two words; JUST five short words É but just five short words é",
    "echo " * 9,
    "echo " * 31,
    "here is an item without any id",
]
ROWS = [*(document(*row) for row in enumerate(TEXTS)), *EDGE_CASE_DOCUMENTS]


def extract_words(text: str | None) -> list[str]:
    return re.findall(WORD, (text or "").encode().lower().decode())


def find_contamination_brute_force(text: str | None, containment: float) -> tuple:
    words = extract_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, extract_words(item_text)) for item_id, item_text in ITEMS
    ):
        window_size = min(10, len(item_words))
        shingle_size = min(3, window_size)
        for window in (
            item_words[i : i + window_size]
            for i in range(len(item_words) - window_size + 1)
            if item_words
        ):
            offsets, window_vocab = range(window_size - shingle_size + 1), set(window)
            for i in range(len(words) - window_size + 1):
                if words[i + window_size // 2] not in window_vocab and containment == 1:
                    continue
                n_matches = sum(
                    words[i + o : i + o + shingle_size] == window[o : o + shingle_size]
                    for o in offsets
                )
                if n_matches >= containment * len(offsets):
                    matched_positions.update(range(i, i + window_size))
                    matched_ids.add(item_id)
    return len(words), len(matched_positions), tuple(sorted(matched_ids - {None}))


@pytest.mark.parametrize("containment", [1.0, 0.6])
def test_matches_brute_force_reference(table, containment):
    result_df = find_contamination(
        table(ROWS), table(ITEMS, BENCHMARK_SCHEMA), containment=containment
    )
    assert Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids))
        for row in result_df.collect()
    ) == Counter(
        (row[0], *find_contamination_brute_force(row[1], containment)) for row in ROWS
    )


def test_preserves_clean_rows_with_broadcast_disabled(table, many_tasks, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(corpus, "BROADCAST_IDENTITIES", 0)
    docs = table(ROWS)
    clean_df = docs.filter(
        "doc_id IS NULL OR doc_id NOT IN (0, 1, 5, 6, 8, 9, 9007, 9010)"
    )
    clean_df = clean_df.filter("text IS NULL OR NOT text RLIKE '(^| )lone( |$)'")
    assert collect_row_counts(
        drop_contaminated(docs, table(ITEMS, BENCHMARK_SCHEMA))
    ) == collect_row_counts(clean_df)


def test_empty_benchmark_produces_no_matches(table):
    result_df = find_contamination(table(ROWS), table([], BENCHMARK_SCHEMA))
    assert collect_row_counts(result_df, "n_hit", "size(item_ids)") == {
        (0, 0): len(ROWS)
    }


@pytest.fixture
def saved_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of each DataFrame that decontamination saves, keyed by purpose."""
    plans = {}

    def save_and_capture_plan(df, purpose):
        plans[purpose] = get_physical_plan(df)
        return corpus.save(df, purpose)

    monkeypatch.setattr(decontamination, "save", save_and_capture_plan)
    return plans


def test_joins_on_hash_before_building_shingle_text(table, saved_plans):
    find_contamination(table(ROWS), table(ITEMS, BENCHMARK_SCHEMA))
    before_join, after_join = re.split(
        r"\(\d+\) BroadcastHashJoin", saved_plans["shingles"]
    )
    assert "concat_ws" not in before_join and "Left keys [1]: [xxhash64(" in after_join


def test_large_benchmark_does_not_shuffle_document_word_arrays(
    table, saved_plans, many_tasks, monkeypatch
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 0)
    find_contamination(table(ROWS), table(ITEMS, BENCHMARK_SCHEMA))
    shuffle_inputs = "".join(
        re.findall(r"\(\d+\) Exchange\n(Input.*)", saved_plans["shingles"])
    )
    assert "here#" in shuffle_inputs and not re.search(r"\bwords#", shuffle_inputs)
    assert "Broadcast" not in saved_plans["shingles"]


def test_shingle_hash_collisions_do_not_cause_false_matches(table, monkeypatch):
    xxhash64 = F.xxhash64
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda *cols: xxhash64(*cols) % 2 if cols[1:] else xxhash64(*cols),
    )
    result_df = find_contamination(table(ROWS), table(ITEMS, BENCHMARK_SCHEMA))
    assert Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids))
        for row in result_df.collect()
    ) == Counter((row[0], *find_contamination_brute_force(row[1], 1.0)) for row in ROWS)


def test_splits_words_only_on_non_alphanumeric_ascii(table):
    code_points = [*range(0x180), 0x2028, 0x3000, 0x1F600]
    docs = table(
        [document(code_point, f"a{chr(code_point)}b") for code_point in code_points]
    )
    delimiters = {
        *range(0x30),
        *range(0x3A, 0x41),
        *range(0x5B, 0x61),
        *range(0x7B, 0x80),
    }
    result_df = find_contamination(docs, table(ITEMS, BENCHMARK_SCHEMA))
    assert collect_row_counts(result_df, "doc_id", "n_words") == Counter(
        (code_point, 2 if code_point in delimiters else 1) for code_point in code_points
    )
