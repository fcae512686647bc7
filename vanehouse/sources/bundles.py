"""Compact small landing files into JSON Lines bundles, partitioned by day.

File content is preserved exactly, except that invalid UTF-8 bytes become replacement characters.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, octet_length

from vanehouse.functions.paths import fetch_day_of
from vanehouse.operators.merge import anti_join
from vanehouse.schemas import LANDING_FILES_SCHEMA, STRING
from vanehouse.session import materialize
from vanehouse.sources import files, landing
from vanehouse.sources.tables import TableLayout, Partitioning, Table

# The key includes the modification time, so a rewritten file is kept alongside earlier versions.
BUNDLES_LAYOUT = TableLayout(
    LANDING_FILES_SCHEMA,
    keys=("file_path", "modified_at"),
    partitioning=Partitioning(
        "fetch_day", lambda: fetch_day_of(col("file_path")), STRING
    ),
    format="json",
    options={"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
)


def compact_folder(table: Table, root: str) -> None:
    """Append new landing files to the bundles table without reading those already compacted."""
    listing_df = materialize(landing.list_folder(table.spark, root))
    new_files_df = anti_join(
        listing_df, table.read(table.partitions_of(listing_df)), BUNDLES_LAYOUT.keys
    )
    table.append(files.read_files(new_files_df, root))


def summarize_bundles(bundles_df: DataFrame) -> DataFrame:
    """Compute daily totals for reconciliation with the landing directory before it is purged."""
    return bundles_df.groupBy("fetch_day").agg(
        count("*").alias("files"),
        count_if(col("content") == "").alias("empty_files"),
        F.sum(octet_length("content")).alias("content_bytes"),
        F.max("modified_at").alias("last_modified_at"),
    )
