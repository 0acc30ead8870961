"""Tests for reading JSON arrays in chunks. All payloads, valid or malformed, are synthetic."""

import json

import pytest

from tiffin.session import settings
from tiffin.sources import arrays
from tiffin.sources.documents import parse_courier_documents
from tiffin.sources.responses import read_responses, read_response_elements
from tiffin.tables import COURIER_FEED

EDGE_CASE_ELEMENTS = [
    {"_id": "a", "name": 'brace } and "quote" ]'},
    None,
    {"_id": "b\\", "name": "Аня 🛵", "nested": {"list": [{"x": 1}, {"y": [{}]}]}},
    "},{",
    [{"inner": "array"}],
    {},
    7,
] * 9
JSON_ARRAY = json.dumps(EDGE_CASE_ELEMENTS, ensure_ascii=False)
VALID_ARRAYS = [
    JSON_ARRAY,
    json.dumps([*EDGE_CASE_ELEMENTS, {}], indent=2) + "\n",
    " [ ] ",
    "[1, 2]",
]
MALFORMED_ARRAYS = [
    JSON_ARRAY[:-1],
    JSON_ARRAY[: JSON_ARRAY.rindex("}") + 1],
    JSON_ARRAY + "}",
    JSON_ARRAY + JSON_ARRAY,
    JSON_ARRAY.replace("{}, 7", "{} 7", 1),
    JSON_ARRAY.replace("{}, 7", "{},, 7", 1),
    '{"error": {"code": 1}}',
    "<html>",
]


@pytest.fixture
def run_folder(tmp_path):
    folder = tmp_path / "run_ts=2024-03-02 10%3A00%3A00"
    folder.mkdir()
    return folder


@pytest.mark.parametrize("whole_file_bytes", [0, 1500, 10**6])
def test_chunked_and_whole_file_reads_return_same_elements(
    spark, run_folder, monkeypatch, many_tasks, whole_file_bytes
):
    monkeypatch.setattr(arrays, "WHOLE_FILE_BYTES", whole_file_bytes)
    monkeypatch.setattr(arrays, "PART_BYTES", 1024 + whole_file_bytes)
    for response_id, text in enumerate(VALID_ARRAYS + MALFORMED_ARRAYS):
        (run_folder / f"{response_id}.json").write_text(text, encoding="utf-8")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "900"}):
        rows = read_response_elements(spark, str(run_folder.parent)).collect()

    elements = [
        (r.response_id, r.doc_index, json.loads(r.payload))
        for r in rows
        if not r.broken
    ]
    assert sorted(elements) == [
        (response_id, *entry)
        for response_id, text in enumerate(VALID_ARRAYS)
        for entry in enumerate(json.loads(text))
    ]
    malformed_indices = sorted(
        row.response_id - len(VALID_ARRAYS) for row in rows if row.broken
    )
    assert malformed_indices == list(range(len(MALFORMED_ARRAYS)))


@pytest.mark.slow
def test_reads_all_couriers_from_array_exceeding_json_size_limit(spark, run_folder):
    couriers = (
        {"_id": str(n), "name": f"Courier {n}", "note": "x" * 1000}
        for n in range(140_000)
    )
    path = run_folder / "1.json"
    path.write_text(f"[{','.join(map(json.dumps, couriers))}]")
    assert path.stat().st_size > 128 << 20
    parsed_df = parse_courier_documents(
        read_responses(spark, str(run_folder.parent), COURIER_FEED)
    )
    index_matches_expr = "count_if(courier_ext_id = string(feed_id % 2147483648))"
    assert tuple(parsed_df.selectExpr("count(*)", index_matches_expr).first()) == (
        140_000,
        140_000,
    )
