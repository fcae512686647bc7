"""Identify a text's language by selecting the character model with the lowest cross-entropy.

Prediction confidence is calibrated on held-out texts. Each of them is also scored without its own
language's model to simulate a text in an unknown language.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, lit, pmod, sha2, struct, when, xxhash64

from vanehouse.llm.arrays import from_lists, sigmoid
from vanehouse.llm.corpus import annotate, valid_utf8_text
from vanehouse.llm.kneser_ney import (
    CharacterModel,
    StoredModels,
    extract_char_ngrams,
    count_ngrams,
    load,
    compute_ngram_weights,
)
from vanehouse.operators.joins import prepare_lookup
from vanehouse.session import ScratchSpace, materialize_as_parquet

UNDETERMINED = "und"
NGRAM_ORDER = 4
MAX_MODEL_NGRAMS = 400_000
CALIBRATION_DOCUMENTS = 5_000
MIN_CONFIDENCE = 0.5

_FOLDS = 10
# Assumed ratio of unknown-language texts to known-language texts.
_UNKNOWN_ODDS = 0.1
# Prior feature weights. Calibration is regularised towards them, which matters for small samples.
_PRIOR = np.array([1.0, 2.0, -2.0, 1.0])
_MAX_MARGIN = 2.0
_SLICE_BYTES = 2**20

Models = dict[str, CharacterModel] | StoredModels


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models, their baseline cross-entropies and the confidence weights."""

    order: int
    models: Models
    usual_bits: np.ndarray
    weights: np.ndarray

    def identify(
        self, documents: DataFrame, min_confidence: float = MIN_CONFIDENCE
    ) -> DataFrame:
        """Add ``closest_language``, ``cross_entropy``, ``confidence`` and ``language``.

        ``language`` is the closest language, or ``und`` if the confidence is too low. Both are
        ``und``, with confidence 0 and a null cross-entropy, if the text is null or has no letters,
        or if no language was trained. Ties are broken by language name. Only the text is read.
        """
        fields = "closest_language string, cross_entropy double, confidence double"
        predict = partial(_judge, list(self.models), self.usual_bits, self.weights)
        predictions = _annotate_from_entropies(
            documents, self.models, self.order, predict, fields
        )
        accepted = when(col("confidence") >= min_confidence, col("closest_language"))
        return predictions.withColumn("language", accepted.otherwise(UNDETERMINED))


def train(
    examples: DataFrame,
    order: int = NGRAM_ORDER,
    max_grams: int = MAX_MODEL_NGRAMS,
    calibration_documents: int = CALIBRATION_DOCUMENTS,
) -> LanguageIdentifier:
    """Train a language identifier on the examples with non-null ``text`` and ``lang``.

    Examples are not sampled and n-grams are not pruned. Models with up to ``max_grams`` n-grams in
    total are held in task memory; larger ones stay in shared storage and are joined, with the same
    results. Confidence is calibrated on at most ``calibration_documents`` held-out texts.
    """
    labelled = examples.filter(col("lang").isNotNull()).select(
        valid_utf8_text().alias("text"),
        col("lang").cast("string"),
        (pmod(xxhash64("text"), lit(_FOLDS)) == 0).alias("calibrates"),
    )
    with ScratchSpace(examples.sparkSession) as scratch:
        counts = scratch.store(count_ngrams(labelled, order))
        ngram_weights = scratch.store(compute_ngram_weights(counts))
        model_sizes = dict(ngram_weights.groupBy("lang").count().collect())
        train_weights = scratch.store(
            compute_ngram_weights(counts.filter("NOT calibrates"))
        )
        train_langs = [
            row.lang for row in train_weights.select("lang").distinct().collect()
        ]
        train_weights = train_weights.union(
            ngram_weights.filter(~col("lang").isin(train_langs))
        )
        if sum(model_sizes.values()) <= max_grams:
            models, calibration_models = load(ngram_weights), load(train_weights)
        else:
            models = StoredModels(
                sorted(model_sizes), materialize_as_parquet(ngram_weights)
            )
            calibration_models = StoredModels(sorted(model_sizes), train_weights)
        samples = _collect_calibration_samples(
            labelled, calibration_models, order, calibration_documents
        )
    if not samples:
        return LanguageIdentifier(
            order, models, np.full(len(model_sizes), np.inf), _PRIOR
        )
    _, langs, bits, lengths = zip(*samples)
    labels = np.array([list(models).index(lang) for lang in langs])
    return LanguageIdentifier(
        order, models, *_calibrate(np.array(bits), np.array(lengths), labels)
    )


def _collect_calibration_samples(
    labelled: DataFrame, models: Models, order: int, count: int
) -> list[Row]:
    def to_sample_columns(bits: np.ndarray, lengths: np.ndarray) -> list:
        return [bits.tolist(), lengths]

    held_out = labelled.filter(col("calibrates") & col("lang").isin(list(models)))
    return (
        _annotate_from_entropies(
            held_out,
            models,
            order,
            to_sample_columns,
            "bits array<double>, length long",
        )
        .filter("length > 0")
        .select(xxhash64("text", "lang").alias("draw"), "lang", "bits", "length")
        .distinct()
        .orderBy("draw")
        .limit(count)
        .collect()
    )


def _annotate_from_entropies(
    df: DataFrame, models: Models, order: int, compute: Callable[..., list], fields: str
) -> DataFrame:
    """Add the ``fields`` that ``compute`` derives from the texts' cross-entropies and lengths."""
    num_languages = len(list(models))

    def compute_from_texts(texts: pa.Array) -> list:
        return compute(*_compute_cross_entropies(models, order, texts))

    def compute_from_entropies(
        _digests: pa.Array, bits: pa.Array, lengths: pa.Array
    ) -> list:
        return compute(
            from_lists(bits).values.reshape(-1, num_languages), lengths.to_numpy()
        )

    if not isinstance(models, StoredModels):
        return annotate(df, compute_from_texts, fields, slice_bytes=_SLICE_BYTES)

    digest = sha2(valid_utf8_text(), 256)
    temp_col = f"sums_{uuid.uuid4().hex}"
    texts = df.select(
        digest.alias("digest"), valid_utf8_text().alias("text")
    ).distinct()
    with ScratchSpace(df.sparkSession) as scratch:
        counts = scratch.store(count_ngrams(texts, order))
        entropies = prepare_lookup(
            models.cross_entropies(counts, order).select(struct("*").alias(temp_col))
        )
    scores = col(temp_col)
    inputs = [
        digest.alias("digest"),
        coalesce(scores["bits"], lit([0.0] * num_languages)).alias("bits"),
        coalesce(scores["length"], lit(0)).alias("length"),
    ]
    joined = df.join(entropies, digest == scores["digest"], "left")
    return annotate(joined, compute_from_entropies, fields, inputs).drop(temp_col)


def _judge(
    languages: list[str],
    usual_bits: np.ndarray,
    weights: np.ndarray,
    bits: np.ndarray,
    lengths: np.ndarray,
) -> list:
    if not languages:
        return [[UNDETERMINED] * len(bits), [None] * len(bits), np.zeros(len(bits))]
    confidence = sigmoid(
        _compute_confidence_features(bits, lengths, usual_bits) @ weights
    )
    closest = np.array(languages, object)[bits.argmin(axis=1)]
    return [
        np.where(lengths > 0, closest, UNDETERMINED),
        pa.array(bits.min(axis=1), mask=lengths == 0),
        confidence * (lengths > 0),
    ]


def _compute_cross_entropies(
    models: dict[str, CharacterModel], order: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bits per character for each text and language, and each text's character count."""
    ngrams, sequences = extract_char_ngrams(texts, order)
    bits = np.empty((len(texts), len(models)))
    for lang_index, model in enumerate(models.values()):
        bits[:, lang_index] = sequences.sums(
            (-np.log2(model.probabilities(ngrams)))[sequences.values]
        )
    return bits / np.maximum(sequences.lengths, 1)[:, None], sequences.lengths


def _compute_confidence_features(
    bits: np.ndarray, lengths: np.ndarray, usual_bits: np.ndarray
) -> np.ndarray:
    """Build features from the best model's excess cross-entropy and margin over the runner-up."""
    best_bits = bits.min(axis=1)
    excess = np.maximum(best_bits - usual_bits[bits.argmin(axis=1)], 0)
    margin = np.sort(np.column_stack([bits, best_bits + _MAX_MARGIN]))[:, 1] - best_bits
    length_weight = lengths / (lengths + 30)
    return np.column_stack(
        [
            np.ones(len(bits)),
            length_weight,
            length_weight * excess,
            length_weight * margin,
        ]
    )


def _calibrate(
    bits: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit per-language baseline cross-entropies and a logistic regression for confidence."""
    label_mask = labels[:, None] == np.arange(bits.shape[1])
    label_bits = bits[label_mask]
    usual_bits = np.array(
        [
            np.median(label_bits[mask] if mask.any() else label_bits)
            for mask in label_mask.T
        ]
    )

    features = _compute_confidence_features(bits, lengths, usual_bits)
    is_correct = bits.argmin(axis=1) == labels
    sample_weights = np.ones(len(is_correct))
    if bits.shape[1] > 1:
        unknown_features = _compute_confidence_features(
            np.where(label_mask, np.inf, bits), lengths, usual_bits
        )
        features = np.vstack([features, unknown_features])
        is_correct = np.append(is_correct, 0 * is_correct)
        sample_weights = np.append(sample_weights, _UNKNOWN_ODDS * sample_weights)
    # Use an upper bound on the Hessian so that, unlike Newton steps, updates can't overshoot.
    inv_hessian_bound = np.linalg.inv(
        0.25 * (features.T * sample_weights) @ features + np.eye(len(_PRIOR))
    )
    weights = _PRIOR.copy()
    for _ in range(1000):
        errors = sample_weights * (sigmoid(features @ weights) - is_correct)
        weights -= inv_hessian_bound @ (errors @ features + weights - _PRIOR)
    return usual_bits, weights
