"""Incremental exact deduplication of a corpus that arrives in batches.

The documents kept from each batch are written to an immutable snapshot: texts bucketed by SHA-256
digest, plus one binary fuse filter per bucket. A new batch first groups its own duplicates by
digest. The distinct digests are then checked against the filters, and only candidate matches are
shuffled to the buckets for a byte-for-byte comparison. Neither filters nor snapshots are
broadcast, and snapshot texts are never reshuffled.

Texts are duplicates if they are identical after ASCII lower-casing.
"""

import hashlib
import math
import string
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    percentile_approx,
    pmod,
    struct,
    translate,
    when,
)

from vanehouse.llm.arrays import to_utf8_bytes
from vanehouse.llm.corpus import (
    DOCUMENT_KEY,
    annotate,
    join_on_document_key,
    filter_kept_documents,
    select_key_and_text,
)
from vanehouse.llm.fuse_filter import FuseFilter
from vanehouse.operators.joins import prepare_lookup
from vanehouse.session import ScratchSpace, materialize, materialize_as_parquet
from vanehouse.sources.folders import get_qualified_path

BUCKET_BYTES = 64 * 2**20

_ENTRIES_SCHEMA = "doc_id bigint, text string, digest binary"
_FILTERS_SCHEMA = "bucket int, seed bigint, segment_length bigint, table binary"


@dataclass(frozen=True)
class Snapshot:
    """An immutable set of deduplicated texts from one batch."""

    buckets: int
    entries: DataFrame
    filters: DataFrame

    @classmethod
    def seal(
        cls, documents: DataFrame, path: str, bucket_bytes: int = BUCKET_BYTES
    ) -> "Snapshot":
        """Write a batch's kept documents to ``path``, which must not already contain a snapshot."""
        spark = documents.sparkSession
        texts = select_key_and_text(documents)
        total_bytes = texts.agg(F.sum(octet_length("text") + 64)).first()[0] or 0
        buckets = max(
            spark.sparkContext.defaultParallelism, math.ceil(total_bytes / bucket_bytes)
        )
        buckets = min(
            buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        )
        spark.range(1).select(lit(buckets).alias("buckets")).write.parquet(
            f"{path}/layout"
        )

        entries = _with_digest(texts.select(col("doc_id").cast("bigint"), "text"))
        with _temp_table_name(spark) as name:
            writer = entries.repartition(buckets, "digest").write.bucketBy(
                buckets, "digest"
            )
            writer.saveAsTable(
                name, "parquet", path=get_qualified_path(spark, f"{path}/entries")
            )
        digests = spark.read.schema("digest binary").parquet(f"{path}/entries")
        by_bucket = digests.withColumn("bucket", _bucket_id(buckets)).groupBy("bucket")
        by_bucket.applyInArrow(_build_filter, _FILTERS_SCHEMA).write.parquet(
            f"{path}/filters"
        )
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Snapshot":
        """Load an existing snapshot, declaring its bucketing to Spark."""
        buckets = spark.read.parquet(f"{path}/layout").first()["buckets"]
        location = (
            get_qualified_path(spark, f"{path}/entries")
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with _temp_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({_ENTRIES_SCHEMA}) USING parquet "
                f"CLUSTERED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
            )
            return cls(
                buckets, spark.table(name), spark.read.parquet(f"{path}/filters")
            )

    def screen(self, digests: DataFrame) -> DataFrame:
        """Return rows whose ``digest`` may be in this snapshot. Input digests must be distinct."""

        def probe_filter(incoming: pa.Table, filters: pa.Table) -> pa.Table:
            if not len(incoming) or not len(filters):
                return incoming[:0]
            _, seed, segment_length, table = filters.to_pylist()[0].values()
            fuse = FuseFilter(seed, segment_length, np.frombuffer(table, np.uint8))
            return incoming.filter(fuse.may_contain(_extract_filter_keys(incoming)))

        incoming = digests.withColumn("bucket", _bucket_id(self.buckets))
        cogrouped = incoming.groupBy("bucket").cogroup(self.filters.groupBy("bucket"))
        return cogrouped.applyInArrow(probe_filter, incoming.schema.toNullable()).drop(
            "bucket"
        )

    def confirm(self, candidates: DataFrame) -> DataFrame:
        """Return the ``digest`` and stored ``doc_id`` of each candidate whose ``text`` matches."""
        incoming = candidates.select("digest", col("text").alias("incoming"))
        is_match = (col("text") == col("incoming")) | (
            _ascii_lower("text") == _ascii_lower("incoming")
        )
        joined = self.entries.join(incoming.hint("shuffle_hash"), "digest")
        return joined.filter(is_match).select("digest", "doc_id")


def deduplicate_batch(
    batch: DataFrame, snapshots: Sequence[Snapshot] = ()
) -> DataFrame:
    """Flag duplicates in a batch, returning each row's key, ``digest``, ``keep_id`` and ``kept``.

    If a text is already in a snapshot, the stored copy takes precedence and ``keep_id`` is its id.
    Otherwise exactly one row per text is kept: the one with the largest ``doc_id``, with null
    treated as the smallest.
    """
    hashed = _with_digest(select_key_and_text(batch)).drop("text")
    rows = materialize(hashed.withColumn("serial", monotonically_increasing_id()))
    row_key = struct(*DOCUMENT_KEY, "serial")
    groups = rows.groupBy("digest").agg(
        F.max(row_key).alias("keeper"), F.count("*").alias("copies")
    )

    matches = groups.filter("copies > 1").select(
        "digest", struct(lit(False).alias("sealed"), "keeper.doc_id", "keeper.serial")
    )
    for snapshot in snapshots:
        candidates = snapshot.screen(
            groups.select("digest", "keeper.doc_id", "keeper.text_hash")
        )
        texts = join_on_document_key(
            select_key_and_text(batch), candidates, "inner"
        ).dropDuplicates(["digest"])
        snapshot_match = struct(
            lit(True).alias("sealed"), "doc_id", lit(-1).alias("serial")
        )
        matches = matches.union(
            snapshot.confirm(texts).select("digest", snapshot_match)
        )
    canonical = (
        matches.toDF("digest", "claim")
        .groupBy("digest")
        .agg(F.max("claim").alias("claim"))
    )

    is_unique = col("claim").isNull()
    return rows.join(prepare_lookup(canonical), "digest", "left").select(
        *DOCUMENT_KEY,
        "digest",
        when(is_unique, col("doc_id")).otherwise(col("claim.doc_id")).alias("keep_id"),
        (is_unique | (col("claim.serial") == col("serial"))).alias("kept"),
    )


def deduplicate(documents: DataFrame, num_batches: int = 2) -> DataFrame:
    """Flag duplicates in a corpus, returning :func:`deduplicate_batch` columns and ``group_size``.

    The corpus is processed in descending id ranges, each checked against snapshots of the earlier
    ranges, so the duplicate with the largest ``doc_id`` is kept regardless of ``num_batches``. Null
    and empty texts are treated as equal. Identical rows all count towards ``group_size``, and at
    most one of them is kept. Other columns are ignored.
    """
    with ScratchSpace(documents.sparkSession) as scratch:
        *batches, last_batch = _split_by_id_range(
            documents.select("doc_id", "text"), num_batches
        )
        snapshots, results = [], []
        for batch in batches:
            results.append(deduplicate_batch(batch, snapshots))
            deduplicated = filter_kept_documents(batch, results[-1])
            snapshots.append(Snapshot.seal(deduplicated, scratch.folder("snapshot")))
        rows = reduce(
            DataFrame.union, results, deduplicate_batch(last_batch, snapshots)
        )
        duplicate_counts = rows.filter(~col("kept")).groupBy("digest").count()
        joined = rows.join(prepare_lookup(duplicate_counts), "digest", "left")
        group_size = coalesce("count", lit(0)) + 1
        return materialize_as_parquet(
            joined.select(*rows.columns, group_size.alias("group_size"))
        )


def _split_by_id_range(documents: DataFrame, count: int) -> list[DataFrame]:
    quantiles = [i / count for i in range(1, count)]
    boundaries = (
        quantiles and documents.agg(percentile_approx("doc_id", quantiles)).first()[0]
    )
    batches = []
    for boundary in sorted(set(boundaries or ()), reverse=True):
        batches.append(documents.filter(col("doc_id") > boundary))
        documents = documents.filter(
            col("doc_id").isNull() | (col("doc_id") <= boundary)
        )
    return [*batches, documents]


def _with_digest(df: DataFrame) -> DataFrame:
    def compute_digests(texts: pa.Array) -> list:
        lowercased = pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
        return [[hashlib.sha256(text).digest() for text in lowercased]]

    return annotate(df, compute_digests, "digest binary", ["text"])


def _ascii_lower(column: str) -> Column:
    return translate(column, string.ascii_uppercase, string.ascii_lowercase)


def _bucket_id(buckets: int) -> Column:
    return pmod(F.hash("digest"), lit(buckets))


def _extract_filter_keys(table: pa.Table) -> np.ndarray:
    digests = to_utf8_bytes(table["digest"].combine_chunks()).values.reshape(
        len(table), -1
    )
    return digests[:, :8].copy().view("<u8").ravel()


def _build_filter(bucket: pa.Table) -> pa.Table:
    fuse = FuseFilter.build(_extract_filter_keys(bucket))
    return pa.table(
        {
            "bucket": bucket["bucket"][:1],
            "seed": [fuse.seed],
            "segment_length": [fuse.segment_length],
            "table": [fuse.table.tobytes()],
        }
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since bucketing metadata requires a catalog table."""
    name = f"snapshot_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
