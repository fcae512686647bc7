"""Filter out toxic, duplicate and benchmark-contaminated documents, then tokenize the rest.

Usage: spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER

TABLES_FOLDER contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage takes the
Spark session, the previous stage's output and that folder. All stages treat null text as an empty
string, accept empty tables and null ids, and never truncate text. The filter stages return rows
unchanged, including any extra columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size, struct

from vanehouse.llm import decontamination, exact_dedup, jaccard_join, pieces, toxicity
from vanehouse.llm.corpus import filter_kept_documents
from vanehouse.llm.queries import piece_model_path, read_table, read_training_labels
from vanehouse.session import ScratchSpace, build_session, materialize_as_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in ``sf_dir`` and keep documents below the threshold."""
    training_docs = read_table(spark, sf_dir, "documents")
    model = toxicity.train(training_docs, read_training_labels(spark, sf_dir, "toxic"))
    return (
        model.score(_wrap_rows_in_struct(docs))
        .filter(col("toxicity") < toxicity.THRESHOLD)
        .select("row.*")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the row with the largest id."""
    return filter_kept_documents(docs, exact_dedup.deduplicate(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each connected component."""
    return filter_kept_documents(docs, jaccard_join.link_similar_documents(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with any benchmark item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    overlap_df = decontamination.find_benchmark_passages(
        _wrap_rows_in_struct(docs), benchmark
    )
    return overlap_df.filter(col("n_hit") == 0).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into SentencePiece ids, with byte offsets and a round-trip flag."""
    encoded_df = pieces.encode(
        docs.select("doc_id", "text"), piece_model_path(), round_trip=True
    )
    return encoded_df.select(
        "doc_id",
        size("piece_ids").cast("bigint").alias("n_tokens"),
        "piece_ids",
        "piece_bounds",
        (col("decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in ``sf_dir``, materializing between stages."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_filters, last_filter, encode = (stage for _, stage in STAGES)
    with ScratchSpace(spark) as scratch:
        for stage in upstream_filters:
            docs = scratch.replace(stage(spark, docs, sf_dir))
        docs = materialize_as_parquet(last_filter(spark, docs, sf_dir))
    return encode(spark, docs, sf_dir)


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Copy each row into a struct so that a stage's output columns cannot overwrite its fields."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables_folder")
    parser.add_argument("output_folder")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables_folder).write.parquet(arguments.output_folder)
