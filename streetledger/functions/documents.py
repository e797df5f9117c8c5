"""Strict JSON parsing."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    size,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# The key is random so that input text cannot close its envelope and inject another.
_SENTINEL = f"seal_{uuid.uuid4().hex}"


def _null_if_invalid(value: Column, predicate) -> Column:
    """Return `value` if it satisfies `predicate`, else null. Evaluates `value` only once."""
    return get(F.filter(array(value), predicate), 0)


def parse_json_strict(text: Column, data_type: DataType) -> Column:
    """Parse `text` as exactly one well-formed JSON document of `data_type`, or null if invalid.

    Plain `from_json` ignores trailing content, accepts a single object as an array and returns
    partial results for malformed input. Wrapping the text in an envelope detects all three cases.
    """
    # A map retains every parsed key, so a key injected by the input changes its size.
    envelope_schema = StructType().add(
        _SENTINEL, MapType(StringType(), ArrayType(data_type))
    )
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":{{"documents":['), text, lit(f'],"{_SENTINEL}":[]}}}}')
    )

    def get_documents(parsed: Column) -> Column:
        return get(map_values(parsed[_SENTINEL]), 0)

    def is_valid(parsed: Column) -> Column:
        has_expected_keys = map_keys(parsed[_SENTINEL]) == lit(["documents", _SENTINEL])
        return (
            parsed["damage"].isNull()
            & has_expected_keys
            & (size(get_documents(parsed)) == 1)
        )

    parsed = from_json(
        wrapped, envelope_schema.add("damage", "string"), _STRICT_JSON_OPTIONS
    )
    return get(get_documents(_null_if_invalid(parsed, is_valid)), 0)


def parse_json_object_array(text: Column, element_schema: StructType) -> Column:
    """Parse a well-formed JSON array containing only objects, or null if invalid."""
    return _null_if_invalid(
        parse_json_strict(text, ArrayType(element_schema)),
        lambda items: forall(items, lambda item: item.isNotNull()),
    )
