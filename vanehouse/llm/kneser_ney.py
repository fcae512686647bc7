"""Character n-gram language models with interpolated Kneser-Ney smoothing, trained with Spark.

Text is normalised to lower-cased runs of letters, each followed by a space. For each n-gram length,
a model stores sorted hash arrays that are queried by binary search. Models too large for a single
task stay in a DataFrame and compute the same probabilities through joins.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    left,
    lit,
    log2,
    map_from_entries,
    right,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from vanehouse.llm.arrays import (
    Packed,
    lengths_to_offsets,
    to_code_points,
    look_up,
    splitmix64,
    concat_ranges,
)
from vanehouse.llm.corpus import slice_by_size
from vanehouse.operators.joins import prepare_lookup

# Probability mass reserved for unseen characters is spread uniformly over an alphabet of this size.
ALPHABET_SIZE = 2**16

_COUNT_BATCH_BYTES = 2**21


@dataclass(frozen=True)
class Level:
    """The n-grams of one length, with the backoff weight of each context."""

    grams: np.ndarray
    masses: np.ndarray
    contexts: np.ndarray
    leftovers: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, masses: np.ndarray) -> "Level":
        """Index n-grams, given as rows of code points, with their discounted probabilities."""
        hashes = _hash_ngrams(ngrams.T)
        order = np.argsort(hashes)
        contexts, inverse = np.unique(
            _hash_ngrams(ngrams[order, :-1].T), return_inverse=True
        )
        return cls(
            hashes[order],
            masses[order],
            contexts,
            1 - np.bincount(inverse, masses[order]),
        )


@dataclass(frozen=True)
class CharacterModel:
    """An in-memory model of one language, with levels ordered by ascending n-gram length."""

    levels: dict[int, Level]

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context."""
        probs = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        for length, level in self.levels.items():
            probs *= look_up(
                level.contexts, level.leftovers, _hash_ngrams(ngrams.T[-length:-1]), 1.0
            )
            probs += look_up(
                level.grams, level.masses, _hash_ngrams(ngrams.T[-length:]), 0.0
            )
        return probs


@dataclass(frozen=True)
class StoredModels:
    """Language models in a :func:`compute_ngram_weights` table that no task loads in full."""

    languages: list[str]
    weighed: DataFrame

    def __iter__(self) -> Iterator[str]:
        return iter(self.languages)

    def cross_entropies(self, counts: DataFrame, order: int) -> DataFrame:
        """Return ``bits`` per character by language, and ``length``, per group of n-gram counts."""
        ngrams = counts.select("gram").distinct()
        frequency = col("frequency")
        probs = [col("chances")[i] for i in range(len(self.languages))]
        total_bits = [F.sum(-log2(prob) * frequency) for prob in probs]
        return (
            counts.join(prepare_lookup(self._chances(ngrams, order)), "gram")
            .groupBy(*counts.drop("gram", "frequency").columns)
            .agg(array(*total_bits).alias("bits"), F.sum(frequency).alias("length"))
            .withColumn("bits", transform("bits", lambda total: total / col("length")))
        )

    def _chances(self, ngrams: DataFrame, order: int) -> DataFrame:
        """Add ``chances``, the per-language probabilities of the last character of ``gram``."""

        def collect_by_language(column: str) -> Column:
            return map_from_entries(collect_list(struct("lang", column))).alias(column)

        def interpolate(prob: Column, lang: Column) -> Column:
            backoff, mass = (
                try_element_at(column, lang) for column in ("leftover", "mass")
            )
            return prob * coalesce(backoff, lit(1.0)) + coalesce(mass, lit(0.0))

        ngrams = ngrams.withColumn(
            "chances", lit([1 / ALPHABET_SIZE] * len(self.languages))
        )
        for length in range(1, order + 1):
            suffix = right("gram", lit(length))
            join_keys = {"ending": suffix, "context": left(suffix, lit(length - 1))}
            level = self.weighed.where(col("length") == length).withColumns(join_keys)
            masses = level.groupBy("ending").agg(collect_by_language("mass"))
            backoffs = level.groupBy("context", "lang").agg(
                (1 - F.sum("mass")).alias("leftover")
            )
            backoff_maps = backoffs.groupBy("context").agg(
                collect_by_language("leftover")
            )
            probs = zip_with("chances", lit(self.languages), interpolate)
            ngrams = (
                ngrams.withColumns(join_keys)
                .join(prepare_lookup(masses), "ending", "left")
                .join(prepare_lookup(backoff_maps), "context", "left")
                .select("gram", probs.alias("chances"))
            )
        return ngrams


def extract_char_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, Packed]:
    """Return the distinct n-grams as rows of code points, and each text as indices into them."""
    characters = to_code_points(pc.utf8_lower(texts))
    is_letter = np.strings.isalpha(characters.values.view("U1"))
    starts, ends = characters.runs(is_letter)
    word_offsets = lengths_to_offsets(ends - starts + 1)
    padded_starts = word_offsets[:-1] + (characters.owners(starts) + 1) * (order - 1)
    stream = np.full(word_offsets[-1] + (len(texts) + 1) * order, ord(" "), np.uint32)
    stream[concat_ranges(padded_starts, padded_starts + ends - starts)] = (
        characters.values[is_letter]
    )

    text_offsets = word_offsets[starts.searchsorted(characters.bounds)]
    padding = np.arange(len(texts)) * (order - 1)
    ngram_starts = concat_ranges(
        text_offsets[:-1] + padding, text_offsets[1:] + padding
    )
    windows = np.lib.stride_tricks.sliding_window_view(stream, order)
    ngram_ids, unique_hashes = pd.factorize(_hash_ngrams(windows.T)[ngram_starts])
    unique_starts = np.empty(len(unique_hashes), np.int64)
    unique_starts[ngram_ids] = ngram_starts
    return windows[unique_starts], Packed(ngram_ids, text_offsets)


def count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Compute the ``frequency`` of each ``gram`` in non-null ``text``, grouped by other columns."""
    labels = examples.drop("text")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.select(group_cols)
            for row_indices in keys.to_pandas().groupby(group_cols).indices.values():
                texts = batch["text"].take(row_indices)
                for chunk in slice_by_size(
                    pc.binary_length(texts).to_numpy(), _COUNT_BATCH_BYTES
                ):
                    ngrams, sequences = extract_char_ngrams(texts[chunk], order)
                    counts = keys.take(np.full(len(ngrams), row_indices[0]))
                    ngram_strings = pa.array(
                        np.ascontiguousarray(ngrams).view(f"U{order}").ravel()
                    )
                    counts = counts.append_column("gram", ngram_strings)
                    yield counts.append_column(
                        "frequency", np.bincount(sequences.values)
                    )

    group_cols = labels.columns
    counts = examples.mapInArrow(
        count_partition, f"{labels.schema.toDDL()}, gram string, frequency long"
    )
    return counts.groupBy(*group_cols, "gram").agg(
        F.sum("frequency").alias("frequency")
    )


def compute_ngram_weights(counts: DataFrame) -> DataFrame:
    """Compute the discounted ``mass`` and the ``share`` per ``lang``, ``length`` and ``gram``.

    Highest-order n-grams use raw counts, and lower orders use continuation counts (the number of
    distinct preceding characters). ``share`` is the fraction of the language's characters at which
    the n-gram ends.
    """
    order, length = F.length("gram"), col("length")
    adjusted_counts = (
        counts.withColumn("length", explode(sequence(lit(1), order)))
        .groupBy("lang", "length", right("gram", length + 1).alias("gram"))
        .agg(F.sum("frequency").alias("frequency"))
        .withColumn("n", when(length == order, col("frequency")).otherwise(1))
        .groupBy("lang", "length", right("gram", length).alias("gram"))
        .agg(F.sum("n").alias("n"), F.sum("frequency").alias("frequency"))
    )
    n1, n2 = (count_if(col("n") == count) + 1 for count in (1, 2))
    level_stats = adjusted_counts.groupBy("lang", "length").agg(
        (n1 / (n1 + 2 * n2)).alias("discount"), F.sum("frequency").alias("characters")
    )
    context_total = F.sum("n").over(
        Window.partitionBy("lang", left("gram", length - 1))
    )
    share = col("frequency") / col("characters")
    return (
        adjusted_counts.join(prepare_lookup(level_stats), ["lang", "length"])
        .withColumn("mass", (col("n") - col("discount")) / context_total)
        .select("lang", "length", "gram", "mass", share.alias("share"))
    )


def build_pruned_models(
    counts: DataFrame, max_ngrams: int
) -> dict[str, CharacterModel]:
    """Build compact in-memory models with at most ``max_ngrams`` n-grams in total.

    The n-grams that are rarest in their language are pruned, and their mass goes to lower orders.
    """
    return load(
        compute_ngram_weights(counts)
        .orderBy(desc("share"), "length", "gram", "lang")
        .limit(max_ngrams)
    )


def load(weights: DataFrame) -> dict[str, CharacterModel]:
    """Collect the output of :func:`compute_ngram_weights` into one in-memory model per ``lang``."""
    entries = weights.select("lang", "length", "gram", "mass").toArrow().to_pandas()
    models = {}
    for (lang, length), group in entries.groupby(["lang", "length"]):
        ngrams = (
            group["gram"].to_numpy(f"U{length}").view(np.uint32).reshape(-1, length)
        )
        level = Level.of(ngrams, group["mass"].to_numpy())
        models.setdefault(lang, CharacterModel({})).levels[int(length)] = level
    return models


def _hash_ngrams(columns: np.ndarray) -> np.ndarray:
    """Hash n-grams given as one array per position, packing three code points per mixing round."""
    hashes = np.zeros(columns.shape[1], np.uint64)
    for position, column in enumerate(columns):
        hashes = splitmix64(hashes) if position and position % 3 == 0 else hashes
        hashes ^= column.astype(np.uint64) << np.uint64(21 * (position % 3))
    return hashes
