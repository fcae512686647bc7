"""Audit reports that apply each corpus operator to a directory's full ``documents`` table.

The reports contain counts and digests instead of texts, spans and ids, so that two runs over a
corpus can be compared cheaply. Models are trained on three quarters of the documents; the rest are
marked ``held_out`` for evaluation.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    element_at,
    floor,
    log2,
    lower,
    sha2,
    size,
    transform,
)

from vanehouse.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    language_id,
    line_dedup,
    passage_dedup,
    personal_data,
    pieces,
    quality,
    toxicity,
)
from vanehouse.llm.personal_patterns import KINDS

PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def piece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the standard SentencePiece model path. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Return ``doc_id`` and ``label``, read from ``label_column``, for the training split."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return labels.select("doc_id", col(label_column).alias("label"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find e-mail and IP addresses and card and phone numbers. Per-kind counts use base spans."""
    documents = read_table(spark, data_dir, "documents")
    tagger = personal_data.train(personal_data.bootstrap_examples(documents))

    def count_base_spans(kind: str) -> Column:
        return _array_size(
            F.filter("base_spans", lambda span: span.kind == kind)
        ).alias(f"n_{kind}")

    def format_spans(column: str) -> Column:
        return transform(
            column, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )

    return personal_data.find_personal_data(documents, tagger).select(
        "doc_id",
        *map(count_base_spans, KINDS),
        _list_digest(format_spans("base_spans")).alias("base_sha256"),
        concat_ws(",", format_spans("spans")).alias("spans"),
        (_array_size("spans") - _array_size("base_spans")).alias("n_added"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate and near-duplicate lines, keeping the first occurrence in each group."""
    cleaned = line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_lines",
        _array_size("removed_lines").alias("n_removed"),
        concat_ws(",", col("removed_lines").cast("array<string>")).alias(
            "removed_lines"
        ),
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    matches = decontamination.find_benchmark_passages(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        _list_digest("item_ids").alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every byte covered by a 200-byte substring that occurs more than once in the corpus."""
    cleaned = passage_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("removed_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its toxic clauses."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.train(documents, read_training_labels(spark, data_dir, "toxic"))
    return model.score(documents).select(
        *_prediction_columns("toxicity", toxicity.THRESHOLD),
        _array_size("toxic_clauses").alias("n_clauses"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a confidence score and a low-confidence flag."""
    documents = read_table(spark, data_dir, "documents")
    model = language_id.train(documents.filter(~_is_held_out()))
    return model.identify(documents).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("closest_language").alias("lang_pred"),
        col("confidence").alias("score"),
        (col("confidence") < language_id.MIN_CONFIDENCE).alias("rejected"),
        "cross_entropy",
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document into SentencePiece ids and decode it again."""
    documents = read_table(spark, data_dir, "documents")
    encoded = pieces.encode(documents, piece_model_path(tokenizer_dir), round_trip=True)
    bytes_spanned = element_at("piece_bounds", -1) - element_at("piece_bounds", 1)
    return encoded.select(
        "doc_id",
        _array_size("piece_ids").alias("n_tokens"),
        _list_digest(col("piece_ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        bytes_spanned.cast("bigint").alias("n_bytes_spanned"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its words, its structure and its recorded size."""
    size_class = floor(log2(col("n_chars") + 1.0))
    documents = read_table(spark, data_dir, "documents").withColumn(
        "size_class", size_class
    )
    model = quality.train(
        documents, read_training_labels(spark, data_dir, "quality"), ["size_class"]
    )
    return model.score(documents).select(
        *_prediction_columns("quality", quality.THRESHOLD)
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more."""
    linked = jaccard_join.link_similar_documents(
        read_table(spark, data_dir, "documents")
    )
    return linked.select("doc_id", "n_shingles", "component_id", "n_links")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's largest id as kept."""
    dedup_results = exact_dedup.deduplicate(read_table(spark, data_dir, "documents"))
    digest = lower(F.hex("digest")).alias("text_sha256")
    return dedup_results.select("doc_id", "keep_id", "group_size", "kept", digest)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _prediction_columns(score_column: str, threshold: float) -> list[Column]:
    return [
        col("doc_id"),
        _is_held_out().alias("held_out"),
        col(score_column).alias("score"),
        (col(score_column) >= threshold).cast("int").alias("predicted"),
    ]


def _array_size(values: Column | str) -> Column:
    return size(values).cast("bigint")


def _list_digest(texts: Column | str) -> Column:
    return sha2(concat_ws(",", texts), 256)
