"""Strict JSON parsing on top of Spark's parser, which is permissive by default."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    explode,
    from_json,
    get,
    json_array_length,
    lit,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from vanehouse.schemas import BOOLEAN, STRING, record

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
# Spark ignores trailing content after the first JSON value. To detect it, wrap the text in an array
# followed by this sentinel, which is the second element only if the text is a single value.
_SENTINEL = "vanehouse_seal_7c1e"


def _parse_with_sentinel(text: Column, schema: StructType) -> Column:
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    wrapper_schema = record(
        **{_SENTINEL: ArrayType(record(schema, **{_SENTINEL: BOOLEAN}))}
    )
    return from_json(
        wrapped, record(wrapper_schema, malformed=STRING), _STRICT_JSON_OPTIONS
    )


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one strictly valid JSON value.

    Only a single value parses as both an object member and an array element. Both passes scan the
    text without materializing the value.
    """
    element_count = json_array_length(concat(lit("["), text, lit("]")))
    wrapped = concat(lit('{"value":'), text, lit("}"))
    is_well_formed = from_json(wrapped, record(malformed=STRING), _STRICT_JSON_OPTIONS)[
        "malformed"
    ].isNull()
    return element_count.eqNullSafe(1) & is_well_formed


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse a single JSON object matching ``schema``, returning null for any other input.

    The result is a one-row generator expression and must be selected as a top-level column. This
    prevents the optimizer from repeating the parse in every downstream filter and field access.
    """

    def extract_single_object(parsed: Column) -> Column:
        elements = when(parsed["malformed"].isNull(), parsed[_SENTINEL])
        is_single_value = (array_size(elements) == 2) & get(elements, 1)[_SENTINEL]
        return when(is_single_value, get(elements, 0).dropFields(_SENTINEL))

    return explode(
        transform(array(_parse_with_sentinel(text, schema)), extract_single_object)
    )
