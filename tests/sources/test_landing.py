import pytest

from tests import awkward
from tests.compare import get_physical_plan, collect_row_counts
from tiffin.sources.landing import write_landing, read_landing
from tiffin.sources.runs import filter_by_runs
from tiffin.tables import BONUS_RANK_FEED, COURIER_FEED, DELIVERY_PAGES, RESTAURANT_FEED


@pytest.mark.parametrize(
    "table",
    [COURIER_FEED, DELIVERY_PAGES, RESTAURANT_FEED, BONUS_RANK_FEED],
    ids=lambda t: t.name,
)
def test_landing_round_trip_preserves_rows(spark, frame, tmp_path, table):
    df = frame(table, awkward.ROWS_BY_TABLE[table.name])
    write_landing(df, str(tmp_path))
    assert collect_row_counts(
        read_landing(spark, str(tmp_path), table)
    ) == collect_row_counts(df)


def test_filtering_by_run_prunes_partitions(spark, frame, tmp_path):
    write_landing(frame(DELIVERY_PAGES, awkward.DELIVERY_PAGES), str(tmp_path))
    run_df = filter_by_runs(
        read_landing(spark, str(tmp_path), DELIVERY_PAGES), [awkward.RUN_1]
    )
    assert {row.page_id for row in run_df.collect()} == {2, 3, 4, 5, 6}
    assert "PartitionFilters: [isnotnull(run_ts" in get_physical_plan(run_df)


def test_read_fails_on_malformed_landing_file(spark, tmp_path):
    # Synthetic record, truncated to simulate a fetcher crash.
    (tmp_path / "part.json").write_text('{"feed_id": 1, "payl')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_landing(spark, str(tmp_path), COURIER_FEED).collect()
