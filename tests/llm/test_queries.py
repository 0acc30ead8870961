"""Test the queries and the corpus pipeline on generated tables."""

import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import xxhash64
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import assert_matches_sql, collect_row_counts
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, document, generate_text
from tiffin.llm import queries
from tiffin.llm.encoding import get_tokenizer_path
from tiffin.llm.queries_sql import BENCHMARK_OVERLAP
from tiffin.storage.scratch import materialize

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def beside_documents(spark, folder):
    """Return a query runner that caches each result and joins it to the documents and labels."""
    docs = (
        pd.read_parquet(f"{folder}/documents.parquet").set_index("doc_id").sort_index()
    )
    docs = docs.join(pd.read_parquet(f"{folder}/labels.parquet").set_index("doc_id"))
    cache = {}

    def run_query(query) -> pd.DataFrame:
        if query not in cache:
            cache[query] = (
                query(spark, folder).toPandas().set_index("doc_id").sort_index()
            )
        assert cache[query].index.equals(docs.index)
        return docs.join(cache[query], rsuffix="_returned")

    return run_query


def test_benchmark_overlap_matches_reference_sql(spark, folder):
    assert assert_matches_sql(
        queries.benchmark_overlap(spark, folder), BENCHMARK_OVERLAP, folder
    )


def test_nearest_neighbours_recall(spark, folder):
    embeddings = pd.read_parquet(f"{folder}/embeddings.parquet")
    ids = embeddings.vec_id.to_numpy()
    vectors = np.stack(embeddings.embedding).astype(float)
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, -np.inf)
    nearest_ids = ids[similarities.argsort(axis=1)[:, -20:]]
    expected = {
        (query, neighbour)
        for query, row in zip(ids, nearest_ids)
        if query % 20 == 0
        for neighbour in row
    }
    actual = collect_row_counts(
        queries.nearest_neighbours(spark, folder), "query_id", "vec_id"
    )
    assert actual.total() == len(expected) and len(
        expected & set(actual)
    ) >= 0.98 * len(expected)


def test_held_out_toxicity_accuracy(beside_documents):
    rows = beside_documents(queries.toxicity_scores)
    assert list(rows.held_out) == [
        zlib.crc32(str(n).encode()) % 5 == 0 for n in rows.index
    ]
    eval_rows = rows[rows.held_out & rows.toxic.notna()]
    assert (eval_rows.predicted == eval_rows.toxic).mean() > max(
        0.9, 1 - eval_rows.toxic.mean()
    )


def test_held_out_language_accuracy(beside_documents):
    rows = beside_documents(queries.document_languages).query("held_out")
    assert (rows.lang_pred == rows.lang).mean() > 0.97


def test_ngram_model_beats_unigram_baseline_on_held_out_text(beside_documents):
    rows = beside_documents(queries.language_model_scores).query("held_out")
    assert (
        rows.score.sum() > rows.base_score.sum()
        and (rows.score > rows.base_score).mean() > 0.8
    )


def test_duplicates_are_grouped_and_removed(beside_documents):
    grouped = beside_documents(queries.simhash_groups)
    assert grouped.groupby("text").component_id.nunique().max() == 1
    rows = beside_documents(queries.repeated_passages)
    duplicates = rows[rows.text.duplicated(keep=False) & (rows.n_bytes >= 400)]
    assert (
        len(duplicates)
        and duplicates.n_removed.equals(duplicates.n_bytes)
        and (duplicates.n_spans == 1).all()
    )
    assert (rows.n_removed == 0).mean() > 0.5


def test_mix_size_matches_corpus_size(beside_documents):
    sources = beside_documents(queries.source_mix).groupby("source")
    assert sources.target.first().sum() == pytest.approx(sources["size"].sum().sum())
    assert (abs(sources.taken.sum() - sources.target.first()) <= 0.5).all()


def test_token_offsets_and_checksums(beside_documents, tokenizer_path):
    rows = beside_documents(queries.token_file_index)
    encoded = Tokenizer.from_file(tokenizer_path).encode_batch(list(rows.text))
    token_arrays = [np.array([*encoding.ids, 1], "<u4") for encoding in encoded]
    assert list(zip(rows.n_tokens, rows.ids_crc32)) == [
        (len(ids), zlib.crc32(ids)) for ids in token_arrays
    ]
    assert rows.start.equals(rows.n_tokens.cumsum() - rows.n_tokens)


def test_offsets_follow_file_order_when_doc_id_spans_files(
    spark, table, tmp_path, many_tasks
):
    docs = table([document(7, generate_text(n, 1 + n)) for n in range(200)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    texts_in_file_order = [row.text for row in docs.orderBy(xxhash64("text")).collect()]
    encoded = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER)).encode_batch(
        texts_in_file_order
    )
    expected = [zlib.crc32(np.array([*encoding.ids, 1], "<u4")) for encoding in encoded]
    actual = queries.token_file_index(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.ids_crc32 for row in actual] == expected


@pytest.fixture(scope="module")
def tokens(spark, folder) -> pd.DataFrame:
    """Return the corpus pipeline output as a pandas DataFrame."""
    return corpus_pipeline.run(spark, folder).toPandas()


def test_token_files_exclude_rejected_documents(tokens, beside_documents):
    retained_ids = sorted(set(tokens.doc_id))
    assert not beside_documents(queries.toxicity_scores).predicted[retained_ids].any()
    assert (
        not beside_documents(queries.benchmark_overlap).contaminated[retained_ids].any()
    )
    assert beside_documents(queries.simhash_groups).fingerprint[retained_ids].is_unique
    assert 500 < len(retained_ids) < len(tokens)
    assert all(ids[-1] == queries.END_ID for ids in tokens.ids)


def test_written_corpus_matches_pipeline_output_and_is_sorted(
    spark, folder, tokens, tmp_path
):
    def count_rows(df: pd.DataFrame) -> Counter:
        return Counter(zip(df.doc_id, df.lang, df.source, map(tuple, df.ids)))

    corpus_pipeline.write_corpus(spark, folder, str(tmp_path / "tokens"))
    written = pd.concat(map(pd.read_parquet, sorted(tmp_path.glob("tokens/*.parquet"))))
    assert (
        count_rows(written) == count_rows(tokens)
        and written.doc_id.is_monotonic_increasing
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_stages_handle_edge_cases_and_preserve_schema(spark, table, folder, rows):
    docs, ids_by_stage = table(rows), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == table([]).dtypes
        docs = materialize(stage(spark, docs, folder), name)
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )
    assert (
        ids_by_stage["toxicity"]
        >= ids_by_stage["near_duplicates"]
        == ids_by_stage["decontamination"]
    )
    assert (
        ids_by_stage["near_duplicates"][9007] <= 1
        and ids_by_stage["near_duplicates"][9002] == 0
    )
    assert ids_by_stage["mixing"] == ids_by_stage["token_ids"] and bool(
        ids_by_stage["mixing"]
    ) == bool(rows)
