"""Strictly typed parsing of JSON objects.

Write requests must distinguish a missing key from an explicit null and a number from a numeric
string, and preserve all 20 digits of an amount. Parsing each declared key as a variant does both.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
    VariantType,
)

_SENTINEL_KEY = "_seal"
_CORRUPT_RECORD_COLUMN = "_unreadable"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_object(text: Column, keys: Iterable[str]) -> Column:
    """Parse the top-level `keys` of `text` for use with `is_object` and `get_member`.

    The parser ignores anything after the first complete value. To detect trailing content, the text
    is wrapped in an array, followed by its hash as a sentinel. The text is exactly one value if the
    sentinel is parsed as the second element.
    """
    item_schema = StructType([StructField(key, VariantType()) for key in keys]).add(
        _SENTINEL_KEY, "long"
    )
    schema = (
        StructType()
        .add("items", ArrayType(item_schema))
        .add(_CORRUPT_RECORD_COLUMN, "string")
    )
    sentinel = xxhash64(text).cast("string")
    envelope = concat(
        lit('{"items":['), text, lit(f',{{"{_SENTINEL_KEY}":'), sentinel, lit("}]}")
    )
    return from_json(envelope, schema, _STRICT_JSON_OPTIONS)


def is_object(text: Column, parsed: Column) -> Column:
    """Return whether `text` is exactly one well-formed JSON object, given its `parsed` result."""
    has_sentinel = get(parsed["items"], 1)[_SENTINEL_KEY].eqNullSafe(xxhash64(text))
    return (
        has_sentinel
        & get(parsed["items"], 0).isNotNull()
        & parsed[_CORRUPT_RECORD_COLUMN].isNull()
    )


def get_member(parsed: Column, key: str) -> Column:
    """Return the variant for `key`, which is SQL null only if the key is missing."""
    return get(parsed["items"], 0)[key]


def has_value(value: Column) -> Column:
    """Return whether a member is present and not an explicit JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def get_typed_member(
    text: Column, parsed: Column, key: str, data_type: DataType
) -> Column:
    """Return the member `key` as `data_type`, or null on a JSON type mismatch or overflow.

    Extra decimal places are rounded half away from zero, including for integer types.
    """
    value = get_member(parsed, key)
    type_name = data_type.simpleString()
    variant_type = schema_of_variant(value)
    if not isinstance(data_type, NumericType):
        return when(variant_type == type_name.upper(), value.try_cast(type_name))
    decimal_type = (
        DecimalType(38, 0) if isinstance(data_type, IntegralType) else data_type
    )
    # Variants store numbers with an exponent or more than 38 digits as doubles. Reparse those from
    # the raw JSON to preserve precision, unless they are too large or too small for any decimal.
    reparsed = from_json(text, StructType().add(key, decimal_type))[key]
    needs_reparse = (variant_type == "DOUBLE") & F.abs(
        value.try_cast("double")
    ).between(1e-40, 1e40)
    is_number = variant_type.isin("BIGINT", "DOUBLE") | variant_type.startswith(
        "DECIMAL"
    )
    return (
        when(needs_reparse, reparsed)
        .when(is_number, value.try_cast(decimal_type))
        .try_cast(type_name)
    )
