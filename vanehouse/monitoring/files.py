"""File lineage and reconciliation across the audit log, the landing folder and bronze."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    lit,
    min_by,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)

from vanehouse.operators.joins import prepare_lookup, materialize_and_check_size
from vanehouse.session import materialize

# Matches a JSON string (left unchanged) or -0.0, which equals 0.0 but serializes differently.
_NEGATIVE_ZERO_PATTERN = r'("(?:[^"\\]++|\\.)*+")|-(0\.0)(?!\d)'


def find_unloaded_files(landed_files: DataFrame, bronze: DataFrame) -> DataFrame:
    """Find landed files that are ``new``, or were ``relanded`` after loading and will be skipped."""
    loads = bronze.select(col("source_file").alias("file_path"), "load_timestamp")
    loaded_at = col("load_timestamp")
    status = when(loaded_at.isNull(), "new").when(
        col("modified_at") > loaded_at, "relanded"
    )
    return (
        landed_files.join(loads.hint("merge"), "file_path", "left")
        .select("file_path", status.alias("status"), "modified_at", "load_timestamp")
        .filter(col("status").isNotNull())
    )


def reconcile(
    entries: DataFrame, landed_files: DataFrame, bronze: DataFrame
) -> DataFrame:
    """Classify each known file path as ``unlogged``, ``loaded``, ``waiting`` or ``lost``."""

    def tag_paths(df: DataFrame, path_col: str, source: str) -> DataFrame:
        return df.select(col(path_col).alias("file_path"), lit(source).alias("place"))

    source = col("place")
    status = (
        when(col("logged_successes") == 0, "unlogged")
        .when(col("in_bronze"), "loaded")
        .when(col("in_landing"), "waiting")
        .otherwise("lost")
    )
    return (
        tag_paths(entries.filter("success"), "file_path", "log")
        .dropna()
        .union(tag_paths(landed_files, "file_path", "landing"))
        .union(tag_paths(bronze, "source_file", "bronze"))
        .groupBy("file_path")
        .agg(
            count_if(source == "log").alias("logged_successes"),
            bool_or(source == "landing").alias("in_landing"),
            bool_or(source == "bronze").alias("in_bronze"),
        )
        .withColumn("status", status)
    )


def sample_lineage(bronze: DataFrame, count: int = 5) -> DataFrame:
    """Return lineage for the first ``count`` documents by path, with the total bronze row count."""
    return (
        bronze.select(
            "source_file",
            "metadata.location",
            "metadata.ingestion_timestamp",
            "load_timestamp",
        )
        .orderBy("source_file")
        .limit(count)
        .withColumn("bronze_row_count", bronze.agg(F.count("*")).scalar())
    )


def copies(bronze: DataFrame) -> DataFrame:
    """Find exact duplicates of earlier documents, each with its original file.

    Contents are compared by their SHA-256 digest, so payloads are read once and never shuffled. A
    large duplicate group is partially aggregated before the shuffle and joined to a single row.
    """
    content = regexp_replace(
        to_json(struct("metadata", "raw_data")), _NEGATIVE_ZERO_PATTERN, "$1$2"
    )
    documents = materialize(
        _find_duplicate_candidates(bronze)
        .dropna(subset=["metadata", "raw_data"])
        .select("source_file", "load_timestamp", sha2(content, 256).alias("digest"))
    )
    earliest_file = min_by("source_file", struct("load_timestamp", "source_file"))
    originals = (
        documents.groupBy("digest")
        .agg(earliest_file.alias("original_file"), F.count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    return (
        documents.join(prepare_lookup(originals), "digest")
        .filter(col("source_file") != col("original_file"))
        .select("source_file", "load_timestamp", "original_file", "group_size")
    )


def _find_duplicate_candidates(bronze: DataFrame) -> DataFrame:
    # Digests are expensive, and only documents with identical metadata can be duplicates.
    # Prefiltering is worth a broadcast join, but not a shuffle of the payloads.
    hashed = bronze.withColumn("label", xxhash64("metadata"))
    duplicate_hashes, is_small = materialize_and_check_size(
        hashed.groupBy("label").count().filter("count > 1").drop("count")
    )
    return (
        hashed.join(broadcast(duplicate_hashes), "label", "left_semi")
        if is_small
        else bronze
    )
