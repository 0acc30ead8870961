"""Helpers for feed runs and their extraction windows.

A *run* is one value of ``run_ts``. Its *window* ends at ``run_ts`` truncated to seconds and starts
seven days earlier, with both bounds inclusive. There is one run per schedule interval regardless
of data volume, so tables with one row per run stay small.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr

from tiffin.functions.times import moment
from tiffin.operators.joins import join_small_lookup
from tiffin.sources.documents import parse_pages

WINDOW_DAYS = 7


def get_window_bounds(run_ts: datetime) -> tuple[datetime, datetime]:
    """Return the inclusive start and end of a run's extraction window."""
    end = run_ts.replace(microsecond=0)
    return end - timedelta(days=WINDOW_DAYS), end


def with_window(df: DataFrame) -> DataFrame:
    """Add ``window_from`` and ``window_to``, derived from each row's ``run_ts``."""
    end_expr = "run_ts - make_dt_interval(0, 0, 0, extract(SECOND FROM run_ts) % 1)"
    return df.selectExpr(
        "*",
        f"{end_expr} - INTERVAL {WINDOW_DAYS} DAYS AS window_from",
        f"{end_expr} AS window_to",
    )


def get_distinct_runs(feed: DataFrame) -> DataFrame:
    """Return the feed's distinct ``run_ts`` values."""
    return feed.select("run_ts").distinct()


def get_latest_run(feed: DataFrame) -> datetime | None:
    """Return the feed's latest ``run_ts``, or ``None`` if it has no runs."""
    return feed.agg(F.max("run_ts")).first()[0]


def create_runs_df(spark: SparkSession, runs: Sequence[datetime]) -> DataFrame:
    """Create a DataFrame from a non-empty list of run timestamps."""
    return spark.range(0, 1, 1, 1).select(
        explode(array(*map(moment, runs))).alias("run_ts")
    )


def filter_by_runs(feed: DataFrame, runs: Sequence[datetime]) -> DataFrame:
    """Filter the feed to the given runs."""
    return feed.filter(col("run_ts").isin([moment(run_ts) for run_ts in runs]))


def filter_by_run_range(
    feed: DataFrame, after: datetime | None, until: datetime | None
) -> DataFrame:
    """Filter the feed to ``after < run_ts <= until``. A bound of ``None`` is not applied."""
    if after is not None:
        feed = feed.filter(col("run_ts") > moment(after))
    if until is not None:
        feed = feed.filter(col("run_ts") <= moment(until))
    return feed


def iter_run_batches(
    feed: DataFrame,
    size: int,
    after: datetime | None = None,
    until: datetime | None = None,
) -> Iterator[list[datetime]]:
    """Yield run timestamps in ``(after, until]``, oldest first, in batches of at most ``size``."""
    if size < 1:
        raise ValueError("a batch holds at least one run")
    while True:
        batch_df = (
            get_distinct_runs(filter_by_run_range(feed, after, until))
            .orderBy("run_ts")
            .limit(size)
        )
        runs = [row.run_ts for row in batch_df.collect()]
        if runs:
            yield runs
        if len(runs) < size:
            return
        after = runs[-1]


def iter_successful_runs(pages: DataFrame) -> Iterator[datetime]:
    """Yield runs with at least one well-formed page, oldest first. Each run is parsed lazily."""
    for runs in iter_run_batches(pages, size=1):
        if (
            not parse_pages(filter_by_runs(pages, runs))
            .filter("elements IS NOT NULL")
            .isEmpty()
        ):
            yield from runs


def with_covering_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``covering_runs``, the runs whose window contains ``delivery_ts``, oldest first.

    Avoids a range join by using an equi-join on a calendar lookup table that maps each day to the
    few windows overlapping it.
    """
    run_days = with_window(runs).selectExpr(
        "struct(run_ts, window_from, window_to) AS run",
        "explode(sequence(unix_date(date(window_from)), unix_date(date(window_to)))) AS _day",
    )
    calendar = run_days.groupBy("_day").agg(
        expr("sort_array(collect_list(run)) AS _runs")
    )
    keyed_df = df.withColumn("_day", expr("unix_date(date(delivery_ts))"))
    covering_runs_expr = "filter(_runs, run -> delivery_ts BETWEEN run.window_from AND run.window_to).run_ts"
    return join_small_lookup(keyed_df, calendar, ["_day"]).selectExpr(
        *df.columns, f"coalesce({covering_runs_expr}, array()) AS covering_runs"
    )
