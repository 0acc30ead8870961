"""From raw documents to token ids: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the
``documents``, ``labels`` and ``benchmark`` tables. Every stage but the last preserves its input
columns, regardless of their names. All stages treat null text as an empty string and return an
empty result for empty input.

Run it as ``spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER``.
"""

import argparse
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tiffin.llm.decontamination import drop_contaminated
from tiffin.llm.encoding import get_tokenizer_path
from tiffin.llm.mixing import plan_mix
from tiffin.llm.queries import (
    END_ID,
    TOKENIZER,
    assign_cyclic_weights,
    read,
    train_toxicity_model,
)
from tiffin.llm.simhash import drop_near_duplicates
from tiffin.llm.token_files import read_token_files, write_token_files
from tiffin.llm.toxicity import drop_toxic
from tiffin.session import STARTUP_SETTINGS
from tiffin.storage.scratch import IterationCheckpointer, make_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop toxic rows, scored independently."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, by lowest id. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle=4, distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a word 10-gram from a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus to the same total word count, with source weights 1, 2, 3, 1, and so on.

    A document appears once per epoch that samples it, so ids are not unique. A document that spans
    the boundary of a sampled block is trimmed to the sampled words. Texts with no words are never
    sampled.
    """
    mixed_df = plan_mix(docs, assign_cyclic_weights(docs)).passages(docs)
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return each row's ``doc_id``, language, source, length and ``ids``."""
    output_path = make_scratch_path(spark, "tokens")
    _write_tokens(docs, output_path)
    return read_token_files(spark, output_path)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing between stages."""
    _, last_stage = STAGES[-1]
    with _run_upstream_stages(spark, sf_dir) as docs:
        return last_stage(spark, docs, sf_dir)


def write_corpus(spark: SparkSession, sf_dir: str, output_path: str) -> None:
    """Like ``run``, but write the token files directly to a new, persistent directory."""
    with _run_upstream_stages(spark, sf_dir) as docs:
        _write_tokens(docs, output_path)


@contextmanager
def _run_upstream_stages(spark: SparkSession, sf_dir: str) -> Iterator[DataFrame]:
    docs = read(spark, sf_dir, "documents")
    with IterationCheckpointer() as checkpointer:
        for name, stage in STAGES[:-1]:
            docs = checkpointer.advance(stage(spark, docs, sf_dir), name)
        yield docs


def _write_tokens(docs: DataFrame, output_path: str) -> None:
    metadata_columns = [name for name in ("lang", "source") if name in docs.columns]
    write_token_files(
        docs, output_path, get_tokenizer_path(TOKENIZER), END_ID, metadata_columns
    )


def main() -> None:
    """Run the pipeline and write its output to a new directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token files")
    args = parser.parse_args()
    builder = SparkSession.builder.config(map=STARTUP_SETTINGS).config(
        "spark.ui.enabled", "false"
    )
    write_corpus(builder.getOrCreate(), args.tables, args.output)


if __name__ == "__main__":
    main()
