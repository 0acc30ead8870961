"""Test mix targets against iterative redistribution, and blocks and passages against packed words."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import get_physical_plan, collect_row_counts
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, document
from tiffin.llm.mixing import permute_index, plan_mix
from tiffin.llm.queries import assign_cyclic_weights

SOURCES = ["a"] * 60 + ["b"] * 9 + ["c"] * 2 + ["é"] * 20 + [None] * 9
WEIGHTS = {"a": 1, "b": 2, "c": 3, "é": 1, None: 2}
# Each word encodes its document ID and position, so the output can be traced to the input.
ROWS = [
    document(n, "\n ".join(f"{n}:{position}" for position in range(n * 7 % 45)), source)
    for n, source in enumerate(SOURCES)
]
SOURCE_WORD_COUNTS = Counter(
    source for n, source in enumerate(SOURCES) for _ in range(n * 7 % 45)
)


def compute_redistributed_targets() -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in WEIGHTS.items() if source not in capped
        }
        scale = (SOURCE_WORD_COUNTS.total() - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            s: 3 * SOURCE_WORD_COUNTS[s]
            for s, weight in uncapped.items()
            if scale * weight > 3 * SOURCE_WORD_COUNTS[s]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def plan_small_mix(docs, **options):
    return plan_mix(
        docs, assign_cyclic_weights(docs), block_length=16, shard_blocks=10, **options
    )


@pytest.fixture(scope="module")
def docs(table):
    return table(ROWS)


@pytest.fixture(scope="module")
def mix(docs):
    return plan_small_mix(docs)


@pytest.fixture(scope="module")
def taken(mix):
    return mix.taken().collect()


def test_source_word_counts_match_capped_targets(taken):
    targets = compute_redistributed_targets()
    totals = Counter()
    assert targets["c"] == 3 * SOURCE_WORD_COUNTS["c"] and len(taken) == len(ROWS)
    for row in taken:
        assert (row.size, row.source_size) == (
            row.doc_id * 7 % 45,
            SOURCE_WORD_COUNTS[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        epochs = round(row.target) // row.source_size
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
        totals[row.source] += row.taken
    assert totals == {source: round(target) for source, target in targets.items()}


def test_blocks_fill_every_slot_with_consecutive_words_of_one_source(docs, mix, taken):
    words_by_source = defaultdict(list)
    for _, text, _, source, _ in ROWS:
        words_by_source[source] += text.split()
    blocks = mix.blocks(docs).collect()
    assert sorted(10 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    for block in blocks:
        offset = words_by_source[block.source].index(block.words[0])
        assert (
            offset % 16 == 0
            and block.words
            == words_by_source[block.source][offset : offset + len(block.words)]
        )
    for source, target in compute_redistributed_targets().items():
        epochs, remainder = divmod(round(target), SOURCE_WORD_COUNTS[source])
        lengths = (len(block.words) for block in blocks if block.source == source)
        tail_lengths = [SOURCE_WORD_COUNTS[source] % 16] * epochs + [remainder % 16]
        assert sorted(n for n in lengths if n != 16) == sorted(
            n for n in tail_lengths if n
        )
    assert len({block.source for block in blocks if block.shard == 0}) > 2
    doc_word_counts = Counter(
        int(word.split(":")[0]) for block in blocks for word in block.words
    )
    assert doc_word_counts == Counter({row.doc_id: row.taken for row in taken})

    passages = mix.passages(docs)
    assert passages.columns == docs.columns and "Python" not in get_physical_plan(
        passages
    )
    texts = [row.text for row in passages.collect()]
    assert Counter(" ".join(texts).split()) == Counter(
        w for block in blocks for w in block.words
    )
    assert all(text in ROWS[int(text.split(":")[0])][1] for text in texts)
    assert texts.count(ROWS[70][1]) == 3


def test_sampling_depends_on_seed_not_row_order(table, docs, taken):
    assert Counter(
        plan_small_mix(table(ROWS[::-1]).repartition(5)).taken().collect()
    ) == Counter(taken)
    assert Counter(plan_small_mix(docs, seed=1).taken().collect()) != Counter(taken)


def test_packs_edge_case_rows_and_excludes_unweighted_sources(table):
    docs = table(EDGE_CASE_DOCUMENTS)
    weights = table(
        [("a", 1.0), (None, None), ("unused", 5.0)], "source string, weight double"
    )
    mix = plan_mix(docs, weights, share=9, max_epochs=2)
    sizes = [
        (row[0], len((row[1] or "").encode().split()), row[3])
        for row in EDGE_CASE_DOCUMENTS
    ]
    expected = [
        (doc_id, size, 2 * size if source else 0) for doc_id, size, source in sizes
    ]
    assert collect_row_counts(mix.taken(), "doc_id", "size", "taken") == Counter(
        expected
    )
    nonempty_counts = collect_row_counts(docs.filter("source = 'a' AND n_chars > 20"))
    assert collect_row_counts(mix.passages(docs)) == nonempty_counts + nonempty_counts


def test_permute_index_is_bijective_for_any_size(spark):
    indices = spark.range(1, 70).selectExpr(
        "id AS n", "explode(sequence(0, id - 1)) AS i"
    )
    rows = indices.withColumn("to", permute_index(col("i"), col("n"), lit(5))).collect()
    assert sorted((row.n, row.to) for row in rows) == sorted(
        (row.n, row.i) for row in rows
    )
    assert sum(row.i == row.to for row in rows) < len(rows) / 15
