"""Detect schema drift between landing documents and the declared schema.

Spark's schema inference widens conflicting types to string and doesn't report how many files
are affected, which hides the drift this module needs to detect.
"""

import json
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    is_valid_utf8,
    lit,
    lower,
    regexp_replace,
    schema_of_variant,
    sha2,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from vanehouse.functions.json_text import is_json
from vanehouse.schemas import DOCUMENT_SCHEMA
from vanehouse.session import materialize_with, overridden

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
}
# Matches a backtick-quoted field name or a numeric type in a variant schema string.
_QUOTED_NAME_OR_NUMERIC_TYPE_PATTERN = (
    r"(`[^`]*`)|(?<=: |ARRAY<)(?:DECIMAL\(\d+,\d+\)|BIGINT|DOUBLE)"
)
_NESTED = "^(OBJECT|ARRAY)"
_PLAIN_ARRAY = "^ARRAY<(?!OBJECT|ARRAY|VARIANT)"


def profile_fields(
    landing_df: DataFrame, declared_schema: StructType = DOCUMENT_SCHEMA
) -> DataFrame:
    """Count files per field path and JSON type, at any nesting depth.

    Files are grouped by inferred schema, and one sample per group is traversed. A file is traversed
    individually only if a mixed-type array or a duplicate key makes its schema ambiguous.
    """
    schema = schema_of_variant(try_parse_json("content"))
    schema_signature = when(~col("schema").contains("VARIANT"), col("schema"))
    return (
        landing_df.filter(is_json(col("content")) & is_valid_utf8("content"))
        .withColumn(
            "schema", regexp_replace(schema, _QUOTED_NAME_OR_NUMERIC_TYPE_PATTERN, "$1")
        )
        .groupBy(sha2(coalesce(schema_signature, "content"), 256))
        .agg(
            any_value("content").cast("binary").alias("content"),
            count("*").alias("files"),
        )
        .mapInArrow(_count_fields, "field_path string, json_type string, files bigint")
        .groupBy("field_path", "json_type")
        .agg(F.sum("files").alias("files"))
        .withColumn("is_declared", _is_declared(col("field_path"), declared_schema))
    )


def extract_undeclared_values(
    bronze_df: DataFrame, declared_schema: StructType = DOCUMENT_SCHEMA
) -> DataFrame:
    """Extract every string, number and boolean whose path isn't in the declared schema.

    Documents are flattened one level at a time. Declared arrays of scalars are not exploded.
    """
    value_type = col("kind")
    root_path = lit(None).cast("string")
    is_nested = value_type.rlike(_NESTED)
    leaf_dfs = []
    nested_remaining = True
    with overridden(
        bronze_df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        nodes_df = bronze_df.select(
            "source_file", root_path, root_path, try_parse_json("content")
        )
        while nested_remaining:
            members_df, nested_remaining = materialize_with(
                _explode_members(nodes_df, declared_schema), count_if(is_nested)
            )
            leaf_dfs.append(members_df.filter(~is_nested))
            nodes_df = members_df.filter(is_nested).drop("kind")

    json_type = when(value_type.isin("STRING", "BOOLEAN"), lower(value_type)).otherwise(
        "number"
    )
    value_cols = (
        when(json_type == name, col("value").try_cast(spark_type)).alias(
            f"{name}_value"
        )
        for name, spark_type in (
            ("string", "string"),
            ("number", "double"),
            ("boolean", "boolean"),
        )
    )
    return (
        reduce(DataFrame.union, leaf_dfs)
        .select("source_file", "field_path", json_type.alias("json_type"), *value_cols)
        .dropDuplicates(["source_file", "field_path"])
    )


def _explode_members(nodes_df: DataFrame, declared_schema: StructType) -> DataFrame:
    """Explode objects and arrays, keeping members that are or may contain undeclared values."""
    value_type, key = col("kind"), col("key")
    can_prune = (
        when(
            value_type.rlike(_PLAIN_ARRAY),
            _is_declared(concat("pattern", lit("[]")), declared_schema),
        )
        .when(value_type.rlike(_NESTED), False)
        .otherwise(
            (value_type == "VOID") | _is_declared(col("pattern"), declared_schema)
        )
    )

    def build_child_path(path_col: str, index: Column) -> Column:
        element_path = concat(path_col, lit("["), index, lit("]"))
        return (
            when(key.isNull(), element_path)
            .otherwise(concat_ws(".", path_col, key))
            .alias(path_col)
        )

    return (
        nodes_df.toDF("source_file", "field_path", "pattern", "node")
        .lateralJoin(nodes_df.sparkSession.tvf.variant_explode(col("node").outer()))
        .select(
            "source_file",
            build_child_path("field_path", col("pos")),
            build_child_path("pattern", lit("")),
            "value",
            schema_of_variant("value").alias("kind"),
        )
        .filter(~can_prune)
    )


def _is_declared(path: Column, declared_schema: StructType) -> Column:
    return path.isin(
        [
            p
            for field in declared_schema
            for p in _declared_paths(field.name, field.dataType)
        ]
    )


def _declared_paths(path: str, dtype: DataType) -> Iterator[str]:
    yield path
    if isinstance(dtype, ArrayType):
        yield from _declared_paths(f"{path}[]", dtype.elementType)
    elif isinstance(dtype, StructType):
        for field in dtype:
            yield from _declared_paths(f"{path}.{field.name}", field.dataType)


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter()
        for content, file_count in zip(
            batch["content"].to_pylist(), batch["files"].to_pylist()
        ):
            counts.update(dict.fromkeys(_extract_field_types(content), file_count))
        if counts:
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "field_path": _sanitize_path(path),
                        "json_type": json_type,
                        "files": file_count,
                    }
                    for (path, json_type), file_count in counts.items()
                ]
            )


def _extract_field_types(content: bytes) -> set[tuple[str, str]]:
    try:
        document = json.loads(
            content.decode(), parse_int=float, parse_constant=_reject_json_constant
        )
    except (ValueError, RecursionError):
        return set()
    field_types = set()
    stack = list(document.items()) if isinstance(document, dict) else []
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack.extend((f"{path}.{key}", member) for key, member in value.items())
        elif isinstance(value, list):
            sample_by_type = dict(zip(map(type, value), value))
            has_nested = dict in sample_by_type or list in sample_by_type
            stack.extend(
                (f"{path}[]", item)
                for item in (value if has_nested else sample_by_type.values())
            )
        if value is not None:
            field_types.add((path, _JSON_TYPES[type(value)]))
    return field_types


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _sanitize_path(path: str) -> str:
    # A JSON key may contain an escaped lone surrogate, which can't be encoded as UTF-8.
    return path.encode(errors="replace").decode()
