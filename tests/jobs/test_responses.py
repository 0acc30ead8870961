"""Tests for reading the courier and delivery feeds from raw files. All responses are synthetic."""

import json
from datetime import datetime
from urllib.parse import quote

import pytest

from tests.awkward import RUN_1
from tests.compare import get_quarantine_reasons, collect_row_counts
from tests.samples import document
from tiffin.jobs.responses import QUALITY_STEP, read_feed_responses
from tiffin.session import settings
from tiffin.sources import arrays, responses
from tiffin.tables import COURIER_FEED, DELIVERY_PAGES, LEDGER

RESPONSES = {
    ("couriers", "7"): json.dumps([None, {"_id": "ann", "name": "Аня"}], indent=1),
    ("deliveries", "1-1-0"): "<html>Bad gateway</html>",
    ("deliveries", "2-2-0"): json.dumps([document(1), 5, document(1)]),
    ("deliveries", "3-3-0"): "[]",
}


@pytest.fixture
def folder(tmp_path) -> str:
    for (feed, name), body in RESPONSES.items():
        run_dir = (
            tmp_path / "responses" / feed / f"run_ts={quote(str(RUN_1), safe=' ')}"
        )
        run_dir.mkdir(parents=True, exist_ok=True)
        (run_dir / f"{name}.json").write_text(body)
    return str(tmp_path / "responses")


def test_parses_metadata_from_paths_and_quarantines_malformed_files(warehouse, folder):
    assert set(
        collect_row_counts(read_feed_responses(warehouse, folder).drop("payload"))
    ) == {
        ("couriers", 7, 1, RUN_1, "ann", "Аня", None),
        ("deliveries", 2, 0, RUN_1, "ann", None, "d1"),
        ("deliveries", 2, 2, RUN_1, "ann", None, "d1"),
    }
    assert get_quarantine_reasons(warehouse, QUALITY_STEP) == {
        "deliveries:1": "broken_response"
    }


def test_batches_file_listing_by_run_and_coalesces_small_files(
    spark, warehouse, tmp_path, monkeypatch
):
    pages = [
        (response_id, datetime(2024, 3, 1 + response_id % 3))
        for response_id in range(120)
    ]
    (tmp_path / "couriers").mkdir()
    for response_id, run_ts in pages:
        run_dir = tmp_path / "deliveries" / f"run_ts={quote(str(run_ts), safe=' ')}"
        run_dir.mkdir(parents=True, exist_ok=True)
        (run_dir / f"{response_id}-1-0.json").write_text(
            json.dumps([document(response_id)])
        )
    scan_stats = []
    original_read_texts = arrays.read_texts

    def read_and_record_stats(*args, **kwargs):
        texts_df = original_read_texts(*args, **kwargs)
        scan_stats.append((len(texts_df.inputFiles()), texts_df.rdd.getNumPartitions()))
        return texts_df

    monkeypatch.setattr(arrays, "read_texts", read_and_record_stats)
    monkeypatch.setattr(responses, "FILES_AT_ONCE", 80, raising=False)
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        result_df = read_feed_responses(warehouse, str(tmp_path))
    assert sorted(result_df.select("response_id", "run_ts").collect()) == pages
    max_files, max_partitions = map(max, zip(*scan_stats))
    assert (max_files, max_partitions) == (80, 1)
