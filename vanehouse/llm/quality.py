"""A document quality classifier using word, structure and metadata features.

The model is a factorisation machine, so it can learn feature interactions: for example, a low
ratio of distinct words is normal in a long text but indicates poor quality in a short one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, lit, size, when, xxhash64

from vanehouse.llm.arrays import (
    Packed,
    lengths_to_offsets,
    run_start_mask,
    to_code_points,
    from_lists,
)
from vanehouse.llm.corpus import annotate, sample_labelled_documents, valid_utf8_text
from vanehouse.llm.factorisation import FactorisationMachine
from vanehouse.session import ScratchSpace

THRESHOLD = 0.7
MAX_TRAINING_DOCUMENTS = 20_000
MAX_TRAINING_VALUES = 5_000_000
RANK = 8

# Feature index layout: structure statistics, then hashed metadata, then hashed words.
_STATISTICS = 12
_METADATA_BUCKETS = 2**10
_WORD_BUCKETS = 2**16
_WORD_FEATURE_OFFSET = _STATISTICS + _METADATA_BUCKETS
_TRAINING_STEPS = 600


@dataclass(frozen=True)
class QualityModel:
    """A trained factorisation machine, its metadata columns, and each statistic's mean and scale."""

    machine: FactorisationMachine
    metadata: Sequence[str]
    means: np.ndarray
    spreads: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``quality``, the probability of label 1.

        Null and empty texts are scored as texts without words, and null metadata adds no
        feature. Rows are scored independently, so identical rows get the same score.
        """

        def predict_batch(texts: pa.Array, metadata_hashes: pa.Array) -> list:
            features, values = _extract_features(texts, metadata_hashes)
            values = _standardise(features, values, self.means, self.spreads)
            return [self.machine.chances(features, values)]

        return annotate(
            documents, predict_batch, "quality double", _input_columns(self.metadata)
        )


def train(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = RANK,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_values: int = MAX_TRAINING_VALUES,
) -> QualityModel:
    """Fit a model to ``labels``, which has ``doc_id`` and a ``label`` of 0 or 1.

    ``metadata`` names categorical columns of the documents. The model is fitted on a sample of at
    most ``max_documents`` labelled ids and ``max_values`` feature values. Null labels are ignored,
    and if there are no labels every document scores 0.5.
    """

    def vectorise_batch(texts: pa.Array, metadata_hashes: pa.Array) -> list:
        features, values = _extract_features(texts, metadata_hashes)
        return [features.to_lists(), Packed(values, features.bounds).to_lists()]

    inputs = documents.select("doc_id", *_input_columns(metadata)).toDF(
        "doc_id", "text", "tags"
    )
    sample = sample_labelled_documents(inputs, labels, max_documents)
    sample = annotate(
        sample,
        vectorise_batch,
        "features array<int>, values array<float>",
        ["text", "tags"],
    )
    with ScratchSpace(documents.sparkSession) as scratch:
        sample_key = xxhash64("doc_id", "text", "tags").alias("draw")
        stored = scratch.store(sample.select(sample_key, "label", "features", "values"))
        train_table = _sample_within_budget(stored.dropDuplicates(["draw"]), max_values)

    features, values = (
        from_lists(train_table[column].combine_chunks())
        for column in ("features", "values")
    )
    statistics = values.values[features.values < _STATISTICS].reshape(-1, _STATISTICS)
    statistics = statistics if len(train_table) else np.zeros((1, _STATISTICS))
    means = statistics.mean(axis=0)
    scales = statistics.std(axis=0) + 0.02
    values = Packed(_standardise(features, values.values, means, scales), values.bounds)
    model = FactorisationMachine.fit(
        features,
        values,
        train_table["label"].to_numpy(),
        _WORD_FEATURE_OFFSET + _WORD_BUCKETS,
        rank,
        _TRAINING_STEPS,
    )
    return QualityModel(model, tuple(metadata), means, scales)


def _input_columns(metadata: Sequence[str]) -> list[Column]:
    metadata_hashes = [
        when(col(column).isNotNull(), xxhash64(lit(column), column))
        for column in metadata
    ]
    return [
        valid_utf8_text(),
        array_compact(array(*metadata_hashes).cast("array<bigint>")),
    ]


def _sample_within_budget(df: DataFrame, max_values: int) -> pa.Table:
    """Collect rows in ascending ``draw`` order, up to a total of ``max_values`` feature values."""
    sizes = df.select("draw", size("values").alias("size")).toArrow().sort_by("draw")
    cutoff = np.cumsum(sizes["size"].to_numpy()).searchsorted(max_values, side="right")
    if cutoff < len(sizes):
        df = df.filter(col("draw") < sizes["draw"][cutoff].as_py())
    return df.toArrow().sort_by("draw")


def _extract_features(
    texts: pa.Array, metadata_hashes: pa.Array
) -> tuple[Packed, np.ndarray]:
    """Return each text's sparse feature vector as sorted indices and their values."""
    characters = to_code_points(pc.utf8_lower(texts))
    in_word = np.strings.isalnum(characters.values.view("U1"))
    starts, ends = characters.runs(in_word)
    word_hashes = Packed(
        characters.values[in_word], lengths_to_offsets(ends - starts)
    ).hashes()
    words = Packed(
        (word_hashes % _WORD_BUCKETS).view(np.int64),
        starts.searchsorted(characters.bounds),
    )

    metadata_hashes = from_lists(metadata_hashes)
    row_keys = np.arange(len(texts) + 1) << 32
    keys = [
        (row_keys[:-1, None] | np.arange(_STATISTICS)).ravel(),
        row_keys[metadata_hashes.owners()]
        | _STATISTICS + metadata_hashes.values % _METADATA_BUCKETS,
        row_keys[words.owners()] | _WORD_FEATURE_OFFSET + words.values,
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    features = Packed((keys & 0xFFFFFFFF).astype(np.int32), keys.searchsorted(row_keys))

    # Taking square roots of the relative term frequencies gives a vector with unit L2 norm.
    is_word = features.values >= _WORD_FEATURE_OFFSET
    term_freqs = (
        is_word * counts / np.repeat(np.maximum(words.lengths, 1), features.lengths)
    )
    values = np.where(is_word, np.sqrt(term_freqs), 0.5).astype(np.float32)

    def mean_per_word(weights: np.ndarray, groups: Packed = words) -> np.ndarray:
        return groups.sums(weights, np.int64) / np.maximum(words.lengths, 1)

    def character_ratio(mask: np.ndarray) -> np.ndarray:
        return characters.sums(mask, np.int32) / np.maximum(characters.lengths, 1)

    original_chars = to_code_points(texts).values.view("U1")
    is_period_or_comma = np.isin(characters.values, list(b".,"))
    statistics = [
        np.log1p(words.lengths) / 10,
        np.log1p(mean_per_word(ends - starts)),
        mean_per_word(ends - starts <= 3),
        mean_per_word(is_word, features),
        mean_per_word(~run_start_mask(words.owners(), words.values)),
        np.sqrt(features.sums(term_freqs**2)),
        character_ratio(np.strings.isupper(original_chars)),
        character_ratio(np.strings.isdigit(original_chars)),
        character_ratio(
            ~(in_word | is_period_or_comma | np.strings.isspace(original_chars))
        ),
        character_ratio(is_period_or_comma),
        character_ratio(characters.values == ord("\n")),
        words.lengths == 0,
    ]
    values[features.values < _STATISTICS] = np.column_stack(statistics).ravel()
    return features, values


def _standardise(
    features: Packed, values: np.ndarray, means: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    values = values.copy()
    is_statistic = features.values < _STATISTICS
    z_scores = (values[is_statistic].reshape(-1, _STATISTICS) - means) / scales
    values[is_statistic] = np.clip(z_scores / 2, -3, 3).ravel()
    return values
