"""Tests for document parsing. All JSON, valid or malformed, is synthetic."""

import json
from decimal import Decimal

import pytest

from tests.compare import normalize_json
from tests.samples import ABSENT, at, document, page
from tiffin.sources.documents import (
    VALID_DELIVERY,
    parse_page_documents,
    parse_pages,
    parse_delivery_payloads,
)
from tiffin.tables import DELIVERY_PAGES

RUN_TS = at("2024-03-02 10:00:00")


def read_field(frame, json_key: str, column: str, json_values) -> dict:
    rows = [(text, f'{{"{json_key}": {text}}}') for text in json_values]
    parsed_df = parse_delivery_payloads(
        frame("text string, payload string", rows), [column]
    )
    return dict(parsed_df.select("text", column).collect())


def test_string_fields_accept_only_json_strings(frame):
    expected = {
        '" Mill Lane "': " Mill Lane ",
        '""': "",
        '"null"': "null",
        r'"Ж\n\"😀"': 'Ж\n"😀',
        json.dumps("Ж😀", ensure_ascii=True): "Ж😀",
        "12": None,
        "true": None,
        "null": None,
        '["a"]': None,
        '{"a": "b"}': None,
    }
    assert read_field(frame, "address", "address", expected) == expected


def test_timestamp_parsing_is_strict_and_ignores_time_zone(frame):
    expected = {
        '"2024-01-01 00:30:00"': at("2024-01-01 00:30:00"),
        '"2024-01-01T00:30:00+03:00"': at("2024-01-01 00:30:00"),
        '"2024-03-10T02:30:00.000001Z"': at("2024-03-10 02:30:00.000001"),
        '"2024-01-01 00:30:00.1234567"': None,
        '"2023-02-29 00:00:00"': None,
        '"2024-01-01 24:00:00"': None,
        '"2024-01-01 23:59:60"': None,
        '"2024-01-01"': None,
        '"2024-1-1 0:30:00"': None,
        r'"2024-01-01 00:30:00\n"': None,
        '"01.01.2024 00:30"': None,
        "1704069000": None,
    }
    assert read_field(frame, "order_ts", "order_ts", expected) == expected


def test_amounts_are_rounded_to_cents_and_may_be_quoted(frame):
    expected = {
        "10.005": Decimal("10.01"),
        "-10.005": Decimal("-10.01"),
        "-0.004": Decimal("0.00"),
        '"10.10"': Decimal("10.10"),
        "1.5e2": Decimal("150.00"),
        "2E10": Decimal("20000000000.00"),
        "999999999999.994": Decimal("999999999999.99"),
        "999999999999.995": None,
        "1e999": None,
        '"1e2"': None,
        '"54,55"': None,
        '" 5"': None,
        '"+5"': None,
        '""': None,
        "true": None,
        "[5]": None,
    }
    assert read_field(frame, "sum", "order_sum", expected) == expected


def test_rates_must_be_integers_within_int_range(frame):
    expected = {
        "5": 5,
        "5.0": 5,
        '"4"': 4,
        '"4.00"': 4,
        "-1": -1,
        "5e1": 50,
        "2e9": 2_000_000_000,
        "4.5": None,
        "5.000000000000000000001": None,
        "2147483648": None,
        "3e9": None,
        "true": None,
        '"five"': None,
    }
    assert read_field(frame, "rate", "rate", expected) == expected


def test_parser_matches_exact_top_level_keys_and_keeps_last_duplicate(frame):
    payloads = [
        '{"Rate": 1, "extra": {"rate": 2}}',
        '{"rate": 1, "rate": 2}',
        '[{"rate": 1}]',
    ]
    parsed_df = parse_delivery_payloads(
        frame("payload string", [(payload,) for payload in payloads]), ["rate"]
    )
    assert [row.rate for row in parsed_df.collect()] == [None, 2, None]


@pytest.mark.parametrize(
    ("changes", "missing", "unreadable", "valid"),
    [
        ({}, False, False, True),
        ({"rate": 50}, False, False, True),
        ({"sum": -1}, False, False, False),
        ({"address": ABSENT}, True, False, False),
        ({"address": None}, True, False, False),
        ({"address": 5}, False, True, False),
        ({"rate": 4.5, "tip_sum": None}, True, True, False),
    ],
)
def test_error_flags_distinguish_missing_from_unparseable_fields(
    frame, changes, missing, unreadable, valid
):
    df = frame("payload string", [(json.dumps(document(1, **changes)),)])
    parsed_df = parse_delivery_payloads(df, faults=True)
    flags = parsed_df.selectExpr(
        "missing_field", "unreadable_field", VALID_DELIVERY
    ).first()
    assert flags == (missing, unreadable, valid)


def test_page_body_must_be_exactly_one_json_array(frame):
    valid = ["[]", " [ null, 1 ]\n", '[{"a": []}]']
    malformed = [
        None,
        "",
        "null",
        "{}",
        '"[]"',
        "[{}",
        "[{},]",
        "[] []",
        "[],[]",
        "[]]",
        "<html>",
    ]
    pages = [
        page(page_id, RUN_TS, body)
        for page_id, body in enumerate(valid + malformed, start=1)
    ]
    parsed_df = parse_pages(frame(DELIVERY_PAGES, pages)).filter("elements IS NOT NULL")
    assert [row.body for row in parsed_df.select("body").collect()] == valid


def test_non_object_elements_are_skipped_without_shifting_doc_index(frame):
    body = [None, document(1), 7, "text", [document(2)], {}, document(3, sum="n/a")]
    documents_df = parse_page_documents(frame(DELIVERY_PAGES, [page(1, RUN_TS, body)]))
    assert documents_df.select("doc_index", "delivery_id", "order_sum").collect() == [
        (1, "d1", 1000),
        (5, None, None),
        (6, "d3", None),
    ]


@pytest.mark.parametrize(
    "text",
    [
        '{"address": "Дом \\"7\\" 🏠", "sum": 10.10, "extra": {"list": [1, null, true]}}',
        '{"sum": 0.004999999999999999999999, "big": 123456789012345678901234567890}',
    ],
)
def test_payload_preserves_original_json_value(frame, text):
    pages_df = frame(DELIVERY_PAGES, [page(1, RUN_TS, f"[null, {text}]")])
    (row,) = parse_page_documents(pages_df, payload=True).collect()
    assert normalize_json(row.payload) == normalize_json(text)
