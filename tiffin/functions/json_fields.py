"""SQL expressions that extract one top-level field from the variant column ``document``.

Each returns null unless the field has exactly the expected format, so a malformed field never
affects another. Variants are used because ``from_json`` cannot distinguish ``5`` from ``"5"``, and
parses the amount ``"54,55"`` as 5455.
"""

# Accepted field formats. A time zone suffix is allowed but excluded from the capture group.
TIMESTAMP_PATTERN = (
    r"^((?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)?\z"
)
AMOUNT_PATTERN = r"^(-?\d+(?:\.\d+)?)\z"
INTEGER_PATTERN = r"^(-?\d+)(?:\.0+)?\z"


def is_object(variant: str) -> str:
    """Check whether a variant holds a JSON object."""
    return f"try_cast({variant} AS STRUCT<>) IS NOT NULL"


def is_missing(name: str) -> str:
    """Check whether the field is absent or JSON null."""
    return f"{_get_as_string(name)} IS NULL"


def text(name: str) -> str:
    """Extract an unescaped JSON string. Only strings cast to binary, so other types give null."""
    return f"CAST(try_variant_get(document, '$.{name}', 'binary') AS STRING)"


def timestamp(name: str) -> str:
    """Parse a valid timestamp matching ``TIMESTAMP_PATTERN``, ignoring any time zone suffix."""
    return f"try_cast({_extract_matching(name, TIMESTAMP_PATTERN)} AS TIMESTAMP_NTZ)"


def amount(name: str) -> str:
    """Parse a JSON number or quoted plain decimal, rounded to cents, if it fits decimal(14,2)."""
    number_expr = f"coalesce({_extract_matching(name, AMOUNT_PATTERN)}, {_get_non_string_value(name)})"
    return f"try_cast({number_expr} AS DECIMAL(14,2))"


def whole_number(name: str) -> str:
    """Parse a JSON number or quoted plain decimal if it has no fractional part and fits an int."""
    scientific_expr = (
        f"try_cast(regexp_substr({_get_non_string_value(name)}, '.*E.*') AS DOUBLE)"
    )
    return f"""coalesce(
        try_cast({_extract_matching(name, INTEGER_PATTERN)} AS INT),
        IF({scientific_expr} % 1 = 0, try_cast({scientific_expr} AS INT), NULL))"""


def elements(name: str) -> str:
    """Extract a JSON array as an array of variants."""
    return f"try_variant_get(document, '$.{name}', 'array<variant>')"


def json_type(variant: str) -> str:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    return f"""coalesce(
        map('STR', 'string', 'BOO', 'boolean', 'VOI', 'null', 'OBJ', 'object', 'ARR', 'array')
            [left(schema_of_variant({variant}), 3)],
        'number')"""


def _get_as_string(name: str) -> str:
    return f"try_variant_get(document, '$.{name}', 'string')"


def _extract_matching(name: str, pattern: str) -> str:
    return f"get(regexp_extract_all({_get_as_string(name)}, r'{pattern}', 1), 0)"


def _get_non_string_value(name: str) -> str:
    return f"IF({text(name)} IS NULL, {_get_as_string(name)}, NULL)"
