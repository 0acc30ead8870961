"""Tests for reading response files. All responses, valid or malformed, are synthetic."""

import json
from urllib.parse import quote

import pytest

from tests import awkward
from tests.awkward import RUN_1, RUN_2
from tiffin.sources.documents import parse_courier_documents
from tiffin.sources.inputs import Inputs
from tiffin.sources.responses import read_responses
from tiffin.tables import COURIER_FEED, DELIVERY_PAGES, ORDERS


def save(root, run_ts, file_stem: str, body: str) -> None:
    run_dir = root / f"run_ts={quote(str(run_ts), safe=' ')}"
    run_dir.mkdir(exist_ok=True)
    (run_dir / f"{file_stem}.json").write_text(body)


def test_page_files_load_as_delivery_pages_table(spark, tmp_path):
    pages = [row for row in awkward.DELIVERY_PAGES if row[-1] is not None]
    for page_id, fetch_id, run_ts, offset, body in pages:
        save(tmp_path, run_ts, f"{page_id}-{fetch_id}-{offset}", body)
    inputs = Inputs(spark, responses={DELIVERY_PAGES.name: str(tmp_path)})
    assert sorted(inputs.read(DELIVERY_PAGES).collect()) == pages


def test_courier_arrays_explode_to_one_row_per_element_in_arrival_order(
    spark, tmp_path
):
    ann = {"_id": "ann", "name": "Аня"}
    bob = {"_id": "bob", "name": "Bob"}
    save(tmp_path, RUN_1, "9", json.dumps([ann, None, json.dumps(bob)], indent=2))
    save(tmp_path, RUN_1, "10", json.dumps([bob]))
    save(tmp_path, RUN_2, "11", "[]")
    save(tmp_path, RUN_2, "12", '[{"_id": "cut')
    feed_df = read_responses(spark, str(tmp_path), COURIER_FEED)
    assert feed_df.dtypes == list(COURIER_FEED.types.items())

    rows = parse_courier_documents(feed_df).orderBy("feed_id").collect()
    assert [row.courier_name for row in rows] == ["Аня", None, None, "Bob", None]
    assert (rows[1].payload, rows[4].payload) == ("null", '[{"_id": "cut')


def test_read_responses_rejects_unsupported_table(spark, tmp_path):
    save(tmp_path, RUN_1, "1", "[]")
    with pytest.raises(ValueError, match="dm_orders"):
        read_responses(spark, str(tmp_path), ORDERS)
