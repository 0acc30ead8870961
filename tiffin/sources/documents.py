"""Parse raw feed JSON into typed rows.

A *document* is a JSON object. A delivery feed page is flagged ``broken`` unless its entire body is
one well-formed JSON array; non-object elements are not documents. Each JSON string is parsed once,
in the JVM, and only the requested fields are extracted and cast.
"""

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tiffin.functions import json_fields
from tiffin.functions.pay import RATE_IN_RANGE


class Field(NamedTuple):
    """A document field's JSON name, expected JSON type and extraction expression builder."""

    json_name: str
    json_type: str
    reader: Callable[[str], str]


# Field definitions for each feed, keyed by output column name.
DELIVERY_FIELDS = {
    "delivery_id": Field("delivery_id", "string", json_fields.text),
    "order_id": Field("order_id", "string", json_fields.text),
    "order_ts": Field("order_ts", "string", json_fields.timestamp),
    "courier_ext_id": Field("courier_id", "string", json_fields.text),
    "address": Field("address", "string", json_fields.text),
    "delivery_ts": Field("delivery_ts", "string", json_fields.timestamp),
    "rate": Field("rate", "number", json_fields.whole_number),
    "order_sum": Field("sum", "number", json_fields.amount),
    "tip_sum": Field("tip_sum", "number", json_fields.amount),
}
COURIER_FIELDS = {
    "courier_ext_id": Field("_id", "string", json_fields.text),
    "courier_name": Field("name", "string", json_fields.text),
}
RESTAURANT_FIELDS = {"restaurant_name": Field("name", "string", json_fields.text)}
MENU_ITEM_FIELDS = {
    "product_ext_id": Field("_id", "string", json_fields.text),
    "product_name": Field("name", "string", json_fields.text),
    "category": Field("category", "string", json_fields.text),
    "price": Field("price", "number", json_fields.amount),
}

ALL_FIELDS = tuple(DELIVERY_FIELDS)

# A delivery is valid if every field parses and no amount is negative. Its rate may be out of range.
VALID_DELIVERY = "({} AND order_sum >= 0 AND tip_sum >= 0)".format(
    " AND ".join(f"{name} IS NOT NULL" for name in ALL_FIELDS)
)
# These rules require deliveries parsed with ``faults=True``.
DELIVERY_VALIDATION_RULES = {
    "missing_field": "missing_field",
    "unreadable_field": "unreadable_field",
    "negative_money": "order_sum < 0 OR tip_sum < 0",
    "rate_out_of_range": f"NOT {RATE_IN_RANGE}",
}

# Identifies an element as ``page_id:doc_index``, or a page with no elements as ``page_id``.
ELEMENT_ID = "concat_ws(':', page_id, doc_index)"

_IS_DOCUMENT = f"{json_fields.is_object('document')} AS is_document"
_END_SENTINEL = "end of the JSON text"
# A variant is limited to 128 MiB and can be almost four times the size of its JSON text.
_MAX_SAFE_BYTES = 32 << 20
# Matches eight digits before or after a decimal point. Numbers with fewer on both sides fit in a
# double without losing precision.
_LONG_NUMBER_PATTERN = r"\.(?:\d{8}|(?<=\d{8}\.))"


def build_received_expr(arrival: str, position: str = "0") -> str:
    """Build the SQL expression for ``_received``, the sort key that orders documents by arrival."""
    return f"named_struct('run_ts', run_ts, 'arrival', {arrival}, 'position', {position}) AS _received"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page body into ``elements``, an array of variants, or null if it is malformed."""
    return _parse_json_strict(pages, "body", "array<variant>", "elements")


def explode_page_elements(pages: DataFrame, payload: bool = False) -> DataFrame:
    """Explode delivery pages with ``array_elements`` and add the ``_received`` sort key."""
    return array_elements(pages, payload).selectExpr(
        "*", build_received_expr("page_id", "doc_index")
    )


def array_elements(df: DataFrame, payload: bool = False) -> DataFrame:
    """Explode the JSON array in ``body``, keeping one row for each empty or malformed array.

    Adds ``broken``, ``doc_index``, ``is_document`` and the variant ``document``. If requested,
    ``payload`` holds the element's JSON text, or the raw body if it is malformed.
    """
    parsed = parse_pages(df).withColumn("broken", col("elements").isNull())
    passthrough_cols = [
        name for name in parsed.columns if name not in ("body", "elements")
    ]
    if payload:
        exploded = _explode_with_payloads(parsed, passthrough_cols)
    else:
        exploded = parsed.selectExpr(
            *passthrough_cols, "posexplode_outer(elements) AS (doc_index, document)"
        )
    return exploded.selectExpr("*", _IS_DOCUMENT)


def with_is_document(df: DataFrame) -> DataFrame:
    """Add ``is_document``, which is true if the entire ``payload`` is a single JSON object."""
    parsed = _parse_json_strict(df, "payload", "variant", "document")
    return parsed.selectExpr(*df.columns, _IS_DOCUMENT)


def parse_page_documents(
    pages: DataFrame, fields: Iterable[str] = ALL_FIELDS, payload: bool = False
) -> DataFrame:
    """Return one row per document in the well-formed pages, with ``fields`` parsed or null."""
    documents = (
        explode_page_elements(pages, payload)
        .filter("is_document")
        .drop("broken", "is_document")
    )
    return extract_delivery_fields(documents, fields)


def parse_valid_page_documents(pages: DataFrame) -> DataFrame:
    """Return the valid deliveries in the well-formed pages, with all fields parsed."""
    return parse_page_documents(pages).filter(VALID_DELIVERY)


def parse_delivery_payloads(
    df: DataFrame, fields: Iterable[str] = ALL_FIELDS, faults: bool = False
) -> DataFrame:
    """Parse the delivery document in each row's ``payload`` into typed columns."""
    return extract_delivery_fields(
        _parse_json_strict(df, "payload", "variant", "document"), fields, faults
    )


def extract_delivery_fields(
    df: DataFrame, fields: Iterable[str] = ALL_FIELDS, faults: bool = False
) -> DataFrame:
    """Replace ``document`` with a typed column for each of ``fields``.

    If ``faults`` is true, add ``missing_field`` and ``unreadable_field`` flags to explain nulls.
    """
    selected_fields = {name: DELIVERY_FIELDS[name] for name in fields}
    typed_df = _with_fields(df, selected_fields)
    if faults:
        is_missing = {
            name: json_fields.is_missing(field.json_name)
            for name, field in selected_fields.items()
        }
        missing_checks = (
            f"({name} IS NULL AND {is_missing[name]})" for name in selected_fields
        )
        unreadable_checks = (
            f"({name} IS NULL AND NOT {is_missing[name]})" for name in selected_fields
        )
        typed_df = _with_columns_evaluated_once(
            typed_df,
            {
                "missing_field": " OR ".join(missing_checks),
                "unreadable_field": " OR ".join(unreadable_checks),
            },
        )
    return typed_df.drop("document")


def parse_courier_payloads(df: DataFrame) -> DataFrame:
    """Extract ``courier_ext_id`` and ``courier_name`` from ``payload``, null where unparseable."""
    parsed = _parse_json_strict(df, "payload", "variant", "document")
    return _with_fields(parsed, COURIER_FIELDS).drop("document")


def parse_courier_documents(feed: DataFrame) -> DataFrame:
    """Parse the courier feed into typed columns and add the ``_received`` sort key."""
    return parse_courier_payloads(feed.selectExpr("*", build_received_expr("feed_id")))


def parse_restaurant_documents(feed: DataFrame) -> DataFrame:
    """Extract ``restaurant_name`` from the restaurant feed, null where unparseable."""
    parsed = _parse_json_strict(feed, "object_value", "variant", "document")
    return _with_fields(parsed, RESTAURANT_FIELDS).drop("document")


def explode_menu_items(feed: DataFrame) -> DataFrame:
    """Explode each restaurant's ``menu`` into typed rows, keeping one row for an empty menu."""
    passthrough_cols = [name for name in feed.columns if name != "object_value"]
    parsed = _parse_json_strict(feed, "object_value", "variant", "document")
    menus = _with_columns_evaluated_once(parsed, {"menu": json_fields.elements("menu")})
    items = menus.filter("menu IS NOT NULL").selectExpr(
        *passthrough_cols, "posexplode_outer(menu) AS (item_index, document)"
    )
    return _with_fields(items, MENU_ITEM_FIELDS).drop("document")


def _explode_with_payloads(parsed: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Explode ``elements`` into rows with a variant ``document`` and a JSON string ``payload``.

    Parsing a page as an array of strings is fast and preserves field order, but round-trips
    decimals through a double. Pages that could lose precision are serialized from their variants.
    """
    texts_expr = f"IF(broken OR body RLIKE r'{_LONG_NUMBER_PATTERN}', array(), from_json(body, 'array<string>'))"
    zipped = parsed.selectExpr(
        *passthrough_cols,
        "IF(broken, body, NULL) AS body",
        "elements",
        f"{texts_expr} AS texts",
    ).selectExpr(*passthrough_cols, "body", "arrays_zip(elements, texts) AS pairs")
    exploded = zipped.selectExpr(
        *passthrough_cols, "body", "posexplode_outer(pairs) AS (doc_index, pair)"
    )
    return exploded.selectExpr(
        *passthrough_cols,
        "doc_index",
        "pair.elements AS document",
        "coalesce(pair.texts, to_json(pair.elements), body) AS payload",
    )


def _parse_json_strict(
    df: DataFrame, json_col: str, data_type: str, output_col: str
) -> DataFrame:
    """Parse ``json_col`` into ``output_col``, or null unless the input is exactly one JSON value.

    Spark's parser ignores anything after the first value. To detect trailing content, the input is
    wrapped in an array with a sentinel that must parse as the second element. Input that may have
    failed only because of its size raises an error instead of being treated as malformed.
    """
    is_too_large = f"octet_length({json_col}) > {_MAX_SAFE_BYTES}"
    wrapped = F.expr(
        f"""coalesce(try_parse_json(concat('[', {json_col}, ',"{_END_SENTINEL}"]')),
                     IF({is_too_large}, raise_error('a JSON text is too large to judge'), NULL))"""
    )
    value_expr = f"""IF(try_variant_get(_wrapped, '$[1]', 'string') = '{_END_SENTINEL}',
                   try_variant_get(_wrapped, '$[0]', '{data_type}'), NULL) AS {output_col}"""
    return df.withColumn("_wrapped", wrapped).selectExpr(*df.columns, value_expr)


def _with_fields(df: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    return _with_columns_evaluated_once(
        df, {name: field.reader(field.json_name) for name, field in fields.items()}
    )


def _with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Add expensive columns through a single-row generator so they are evaluated only once.

    Spark inlines a projected expression into every downstream filter that references it, which
    would parse a document once per predicate. The generator blocks that predicate pushdown.
    """
    struct_fields = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
    return df.selectExpr("*", f"inline(array(struct({struct_fields})))")
