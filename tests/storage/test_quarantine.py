import json

from tests.awkward import RUN_1, RUN_2
from tests.compare import collect_row_counts
from tiffin.storage import quarantine as storage
from tiffin.storage.quarantine import CONTENT, quarantine, read_quarantine, report
from tiffin.tables import QUARANTINE

CHECKED_SCHEMA = "number int, run_ts timestamp_ntz, reasons string"
CHECKED_WITH_PAYLOAD_SCHEMA = f"{CHECKED_SCHEMA}, payload string"


def test_quarantine_appends_new_records_while_report_overwrites(warehouse, frame):
    first_df = frame(
        CHECKED_SCHEMA, [(1, RUN_1, "bad"), (2, RUN_2, "bad"), (3, RUN_2, None)]
    )
    for checked_df in (first_df, first_df, frame(CHECKED_SCHEMA, [(4, RUN_2, "bad")])):
        quarantine(warehouse, "kept", checked_df, "number")
        report(warehouse, "current", checked_df, "number")
    assert sorted(
        row.record_id for row in read_quarantine(warehouse, "kept").collect()
    ) == list("124")
    assert collect_row_counts(read_quarantine(warehouse, "current"), "record_id") == {
        ("4",): 1
    }


def test_deduplicates_by_content_and_keeps_earliest_record(warehouse, frame):
    first_batch = [
        (2, RUN_2, "bad", '{"a": 1, "b": 2}'),
        (1, RUN_1, "bad", '{"b":2,"a":1}'),
    ]
    second_batch = [
        (3, RUN_2, "bad", '{"a":1,\n"b":2}'),
        (4, RUN_2, "bad", '{"a": 1, "b": 2} x'),
    ]
    for rows in (first_batch, second_batch):
        quarantine(
            warehouse,
            "step",
            frame(CHECKED_WITH_PAYLOAD_SCHEMA, rows),
            "number",
            same=CONTENT,
        )
    records = collect_row_counts(
        read_quarantine(warehouse, "step"), "record_id", "first_run_ts"
    )
    assert records == {("1", RUN_1): 1, ("4", RUN_2): 1}


def test_folder_count_stays_bounded_across_loads(warehouse, frame, monkeypatch):
    monkeypatch.setattr(storage, "MAX_FOLDERS", 2)
    for number in range(4):
        quarantine(
            warehouse, "step", frame(CHECKED_SCHEMA, [(number, RUN_1, "bad")]), "number"
        )
    assert read_quarantine(warehouse, "step").count() == 4
    assert sum(map(len, warehouse.folders(QUARANTINE).values())) == 2


def test_row_without_payload_is_serialized_as_json(warehouse, frame):
    quarantine(warehouse, "step", frame(CHECKED_SCHEMA, [(1, RUN_1, "bad")]), "number")
    (record,) = read_quarantine(warehouse, "step").collect()
    assert (record.reasons, record.rejected) == ("bad", True)
    assert json.loads(record.payload) == {
        "number": 1,
        "run_ts": "2024-03-02 10:00:00.700000",
    }
