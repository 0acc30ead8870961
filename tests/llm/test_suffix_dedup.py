"""Test substring deduplication against a brute-force count of every sliding window."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.made_up import EDGE_CASE_DOCUMENTS, document, generate_text
from tiffin.llm.anchors import find_anchors
from tiffin.llm.ranking import shared_ranks
from tiffin.llm.suffix_dedup import remove_repeats
from tiffin.session import settings


def remove_repeats_brute_force(rows, length) -> Counter:
    texts = [(row[1] or "").encode() for row in rows]
    starts_by_doc = [range(len(data) - length + 1) for data in texts]
    window_counts = Counter(
        data[i : i + length]
        for data, starts in zip(texts, starts_by_doc)
        for i in starts
    )
    result = Counter()
    for row, data, starts in zip(rows, texts, starts_by_doc):
        duplicate_mask = np.zeros(len(data), bool)
        for i in starts:
            duplicate_mask[i : i + length] |= window_counts[data[i : i + length]] > 1
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        retained_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        result[
            row[0],
            len(data),
            tuple(zip(boundaries[::2], boundaries[1::2])),
            retained_bytes,
        ] += 1
    return result


def collect_dedup_results(docs, length) -> Counter:
    rows = remove_repeats(docs, length).collect()
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    )


def test_removes_repeats_at_exact_byte_offsets(table):
    passage = generate_text(0, 400, list("abcdefgh"))
    lengths = (399, 400, 401, 902)
    texts = [
        *(
            f"{generate_text(n, 20)}{n % 10}{passage[:n]}{n % 10}{generate_text(-n, 9)}"
            for n in lengths
        ),
        f"<{passage[1000:1399]}>",
        f"[{passage[1000:1399]}]",
        passage[100:500],
        "x" * 400,
        "y" * 401,
        "ab" * 201,
        "spam and eggs " * 70,
        f"{generate_text(1, 100)}|{generate_text(2, 50)}|{generate_text(1, 100)}",
        generate_text(9010, 30_000)[56_000:62_000],
        *[generate_text(3, 200)] * 30,
    ]
    rows = [*(document(*row) for row in enumerate(texts)), *EDGE_CASE_DOCUMENTS]
    assert collect_dedup_results(table(rows), 400) == remove_repeats_brute_force(
        rows, 400
    )


@pytest.mark.parametrize(("length", "alphabet"), [(32, "ab"), (75, "abcé")])
def test_matches_brute_force_on_texts_with_shared_substrings(
    table, many_tasks, length, alphabet
):
    rng, texts = random.Random(length), [""]
    for _ in range(120):
        parts = []
        for _ in range(rng.randint(1, 6)):
            source = rng.choice(texts)
            generated = "".join(rng.choices(alphabet, k=rng.randint(1, 60)))
            copied = source[rng.randint(0, len(source)) :][
                : rng.randint(length - 9, 2 * length)
            ]
            parts.append(
                rng.choice(
                    [copied, copied, generated, generated[:3] * rng.randint(5, 30)]
                )
            )
        texts.append("".join(parts))
    rows = [document(*row) for row in enumerate(texts)]
    assert collect_dedup_results(table(rows), length) == remove_repeats_brute_force(
        rows, length
    )


def test_empty_input_returns_no_rows(table):
    assert remove_repeats(table([])).collect() == []


def test_every_window_has_one_anchor_and_contains_its_core():
    data = (generate_text(5, 25_000) + "z" * 900).encode()
    start, _, core_end, first_window, stop_window = find_anchors(data, 400)
    has_windows = first_window < stop_window
    assert (stop_window - first_window)[has_windows].sum() == len(data) - 399
    assert (start >= stop_window - 1)[has_windows].all() and (
        core_end <= first_window + 400
    )[has_windows].all()
    assert len(start) < len(data) / 30


def test_ranks_increase_and_hot_key_has_one_rank_across_partitions(spark, many_tasks):
    key_expr = (
        "CASE WHEN id < 900 THEN 1700 WHEN id < 1500 THEN id ELSE 2000 + id DIV 2 END"
    )
    df = spark.range(2000).selectExpr(
        "id", f"{key_expr} AS key", f"{key_expr} AS original"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "500"}):
        with shared_ranks(df, ["key"], ["id"]) as ranked:
            actual = ranked.collect()
    assert sorted(row.id for row in actual) == [*range(900), *range(1500, 2000)]
    pairs = sorted({(row.original, row.rank) for row in actual})
    assert len(pairs) == 251 and all(a[1] < b[1] for a, b in zip(pairs, pairs[1:]))
