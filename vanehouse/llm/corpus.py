"""Helpers to annotate, join, filter and sample documents without shuffling their text."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from vanehouse.llm.arrays import lengths_to_offsets, run_start_mask
from vanehouse.operators.joins import prepare_lookup
from vanehouse.session import materialize, set_default_arrow_batch_size

DOCUMENT_KEY = ("doc_id", "text_hash")
"""Join key for matching results back to their documents; see :func:`select_key_and_text`."""

SLICE_BYTES = 2**18


def whole_text(column: str = "text") -> Column:
    """Cast a text column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8 replaced by U+FFFD, for character-level operators."""
    return make_valid_utf8(whole_text())


def select_key_and_text(docs_df: DataFrame) -> DataFrame:
    """Select :data:`DOCUMENT_KEY` and ``text``. The hash distinguishes texts that share an ID."""
    return docs_df.select(
        "doc_id", _text_hash().alias("text_hash"), whole_text().alias("text")
    )


def annotate(
    df: DataFrame,
    compute: Callable[..., Sequence],
    output_ddl: str,
    inputs: Sequence[Column | str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns declared in ``output_ddl`` by running ``compute`` in an Arrow UDF.

    ``compute`` receives the ``inputs`` (by default, only the text) as Arrow arrays and returns one
    array per output field. It is called on slices of about ``slice_bytes`` of the first input, so
    its memory use scales with the longest text rather than the partition size. Other columns stay
    in the JVM. A small Arrow batch size is set unless the session already configures one.
    """
    set_default_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_by_size(
                pc.binary_length(batch.field(0)).to_numpy(), slice_bytes
            ):
                results = zip(
                    compute(*batch[chunk].flatten()), arrow_fields, strict=True
                )
                arrays = [_as_arrow(result, field.type) for result, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    # Mark the UDF nondeterministic so Spark doesn't evaluate it again for a filter on its output.
    udf = arrow_udf(process_batches, schema).asNondeterministic()
    struct_col = _unique_column_name(df, "computed")
    computed = udf(struct(*inputs or [valid_utf8_text()]))
    return _flatten_struct(
        df.withColumn(struct_col, computed), struct_col, schema.names
    )


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split rows into contiguous slices that exceed ``target_size`` by less than one row."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(sizes)])]


def join_on_document_key(
    docs_df: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to ``lookup_df``, which must have at most one row per :data:`DOCUMENT_KEY`.

    The lookup's size is measured first. Texts are shuffled only if it is too large to broadcast.
    """
    struct_col = _unique_column_name(docs_df, "facts")
    hash_col = _unique_column_name(docs_df, "own_hash")
    lookup = col(struct_col)
    joined_df = docs_df.withColumn(hash_col, _text_hash()).join(
        prepare_lookup(lookup_df.select(struct("*").alias(struct_col))),
        (lookup["text_hash"] == col(hash_col))
        & lookup["doc_id"].eqNullSafe(col("doc_id")),
        how,
    )
    value_columns = [name for name in lookup_df.columns if name not in DOCUMENT_KEY]
    return _flatten_struct(joined_df.drop(hash_col), struct_col, value_columns)


def filter_kept_documents(docs_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``decisions_df``, matched on :data:`DOCUMENT_KEY`.

    If rows with the same ID and text have conflicting decisions, exactly one of them is kept.
    """
    outcomes_df = decisions_df.groupBy(*DOCUMENT_KEY).agg(
        bool_or("kept").alias("some"), bool_and("kept").alias("all")
    )
    flagged_df = materialize(outcomes_df.where(~col("all")))
    kept_df = join_on_document_key(
        docs_df, flagged_df.select(*DOCUMENT_KEY), "left_anti"
    )
    conflicts_df = flagged_df.where(col("some")).select(*DOCUMENT_KEY)
    if conflicts_df.isEmpty():
        return kept_df
    return kept_df.union(
        join_on_document_key(docs_df, conflicts_df, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` IDs by hash and return their documents with a ``label`` column.

    ``labels_df`` has ``doc_id`` and ``label``. Rows with a null in either are ignored, and an ID
    with several labels gets the largest. IDs are sampled first to avoid shuffling the text.
    """
    sampled_df = (
        labels_df.where(col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("label").cast("int")).alias("label"))
        .join(docs_df.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    return docs_df.drop("label").join(broadcast(sampled_df), "doc_id")


def _text_hash() -> Column:
    return xxhash64(whole_text())


def _as_arrow(values: Sequence, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )


def _unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _flatten_struct(
    df: DataFrame, struct_col: str, field_names: Sequence[str]
) -> DataFrame:
    return df.withColumns({name: col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )
