"""Rank duplicate keys with a distributed sort, dropping unique keys."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, monotonically_increasing_id

from tiffin.llm.corpus import saved
from tiffin.llm.tasks import Batches, map_batches


@contextmanager
def shared_ranks(
    rows: DataFrame, key: Sequence[str], place: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the rows with a duplicate ``key``, replacing the key columns with ``rank``.

    The result is valid only inside the ``with`` block. Equal keys get equal ranks, and ranks
    increase in key order. All columns must be non-null integers. The ``place`` columns are added
    to the range partitioning so that a hot key can span multiple tasks. Runs split across
    partitions are merged using each partition's first and last row.
    """
    sorted_df = rows.repartitionByRange(*key, *place).sortWithinPartitions(*key)
    sorted_df = sorted_df.withColumn("run", monotonically_increasing_id())
    schema = f"{sorted_df.schema.toDDL()}, repeated boolean, edge boolean"
    with saved(
        map_batches(sorted_df, partial(_number_runs, key), schema), "ranks"
    ) as runs:
        yield (
            runs.join(broadcast(_merge_split_runs(runs, key)), "run", "left")
            .filter("repeated OR whole_run IS NOT NULL")
            .select(
                *rows.drop(*key).columns, coalesce("whole_run", "run").alias("rank")
            )
        )


def _number_runs(key: Sequence[str], batches: Batches) -> Batches:
    """Label each run of equal keys in a sorted partition with the id of its first row.

    Only rows with duplicate keys and the partition's first and last rows are emitted.
    """
    last_row = None
    for batch in batches:
        columns = {name: batch[name].to_numpy() for name in batch.schema.names}
        columns["repeated"], columns["edge"] = np.zeros((2, len(batch)), bool)
        if last_row is None:
            columns["edge"][0] = True
        else:
            columns = {
                name: np.concatenate([last_row[name], columns[name]])
                for name in columns
            }
        same_key = np.logical_and.reduce(
            [columns[name][1:] == columns[name][:-1] for name in key]
        )
        matches_prev = np.append(False, same_key)
        matches_next = np.append(same_key, False)
        columns["run"] = np.maximum.accumulate(
            np.where(matches_prev, 0, columns["run"])
        )
        columns["repeated"] |= matches_prev | matches_next
        # Buffer the last row until it can be compared with the first row of the next batch.
        last_row = {name: values[-1:] for name, values in columns.items()}
        keep_indices = np.flatnonzero((columns["repeated"] | columns["edge"])[:-1])
        yield pa.record_batch(
            {name: values[keep_indices] for name, values in columns.items()}
        )
    if last_row is not None:
        yield pa.record_batch(last_row | {"edge": [True]})


def _merge_split_runs(runs: DataFrame, key: Sequence[str]) -> DataFrame:
    """Map each ``run`` split across partitions to its merged id, ``whole_run``.

    Collects at most two boundary rows per partition to the driver.
    """
    runs_by_key = defaultdict(set)
    for *key_values, run_id in runs.filter("edge").select(*key, "run").collect():
        runs_by_key[tuple(key_values)].add(run_id)
    split_runs = [
        sorted(run_ids) for run_ids in runs_by_key.values() if len(run_ids) > 1
    ]
    mappings = [
        {"run": run_id, "whole_run": run_ids[0]}
        for run_ids in split_runs
        for run_id in run_ids
    ]
    schema = pa.schema({"run": pa.int64(), "whole_run": pa.int64()})
    return runs.sparkSession.createDataFrame(pa.Table.from_pylist(mappings, schema))
