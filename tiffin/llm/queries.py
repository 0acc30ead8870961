"""Queries that run each operator with production settings on the tables in a data directory."""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    expr,
    row_number,
    sha2,
    size,
    sort_array,
)

from tiffin.llm.corpus import in_fold, save
from tiffin.llm.decontamination import find_contamination
from tiffin.llm.encoding import get_tokenizer_path
from tiffin.llm.language_id import identify_languages, train_language_profiles
from tiffin.llm.lm_scoring import score_documents
from tiffin.llm.mixing import plan_mix
from tiffin.llm.neighbours import build_index
from tiffin.llm.simhash import find_near_duplicate_groups
from tiffin.llm.suffix_dedup import remove_repeats
from tiffin.llm.tasks import Batches, map_batches
from tiffin.llm.token_files import read_token_files, write_token_files, file_order_key
from tiffin.llm.toxicity import DEFAULT_THRESHOLD, ToxicityModel, train_toxicity
from tiffin.operators.ordering import with_running_total
from tiffin.session import configure_session
from tiffin.storage.scratch import make_scratch_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
# The document fold held out from each model's training, as (number of folds, fold index).
TOXICITY_HELD_OUT = (5, 0)
LM_HELD_OUT = (5, 1)
LANGUAGE_HELD_OUT = (4, 2)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return configure_session(spark).read.parquet(f"{data_dir}/{table}.parquet")


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    source_rank = row_number().over(Window.orderBy(asc_nulls_last("source")))
    return (
        docs.select("source").distinct().withColumn("weight", (source_rank - 1) % 3 + 1)
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents outside the held-out fold."""
    labels = read(spark, data_dir, "labels").filter(~in_fold(*TOXICITY_HELD_OUT))
    return train_toxicity(read(spark, data_dir, "documents"), labels)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each ``vec_id`` divisible by 20."""
    vectors = read(spark, data_dir, "embeddings")
    return build_index(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    scored = read(spark, data_dir, "documents").select(
        "doc_id",
        in_fold(*TOXICITY_HELD_OUT).alias("held_out"),
        train_toxicity_model(spark, data_dir).score_column(spark).alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= DEFAULT_THRESHOLD).cast("int")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings and hash the remaining text."""
    return remove_repeats(read(spark, data_dir, "documents"), length=400).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "CAST(size(spans) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model of the corpus."""
    scores = score_documents(read(spark, data_dir, "documents"), ~in_fold(*LM_HELD_OUT))
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    return scores.selectExpr(
        "doc_id", "NOT learned AS held_out", *count_cols, "base_score", "score"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's dominant language, its share and the number of monolingual spans."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_HELD_OUT)
    return identify_languages(
        docs, train_language_profiles(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and connected component at Hamming distance <= 4."""
    groups = find_near_duplicate_groups(
        read(spark, data_dir, "documents"), shingle=4, distance=4
    )
    fingerprint_hex = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return groups.selectExpr("doc_id", fingerprint_hex, "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mixture."""
    docs = read(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs)).taken()


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        expr("n_hit > 0 AS contaminated"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, and read back each one's offset, length and checksum."""
    location = make_scratch_path(spark, "tokens")
    docs = read(spark, data_dir, "documents")
    write_token_files(docs, location, get_tokenizer_path(TOKENIZER), END_ID)
    sort_key = file_order_key().alias("place")
    tokenized = read_token_files(spark, location).select("doc_id", sort_key, "ids")
    schema = "doc_id long, place long, n_tokens long, ids_crc32 long"
    checksums = save(map_batches(tokenized, _compute_checksums, schema), "checksums")
    return with_running_total(checksums, [], ["place"], "n_tokens", "end").selectExpr(
        "doc_id", "end - n_tokens AS start", "n_tokens", "ids_crc32"
    )


def _compute_checksums(batches: Batches) -> Batches:
    for batch in batches:
        ids = batch["ids"]
        values = ids.values.to_numpy().astype("<u4")
        checksums = [
            zlib.crc32(values[start:end])
            for start, end in pairwise(ids.offsets.to_pylist())
        ]
        lengths = ids.value_lengths().cast(pa.int64())
        with_counts = batch.drop_columns("ids").append_column("n_tokens", lengths)
        yield with_counts.append_column("ids_crc32", pa.array(checksums, pa.int64()))
