"""Detect benchmark contamination: passages of benchmark questions and answers in documents.

All word n-grams of the benchmark go into one Aho-Corasick automaton, which scans each normalised
text once regardless of the number of n-grams. Documents are never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from vanehouse.llm.arrays import (
    Packed,
    lengths_to_offsets,
    coverage_mask,
    from_lists,
    group_into_lists,
    to_struct_array,
    to_utf8_bytes,
)
from vanehouse.llm.corpus import (
    DOCUMENT_KEY,
    annotate,
    join_on_document_key,
    select_key_and_text,
    whole_text,
)

WINDOW_WORDS = 10
# The automaton uses about 500 bytes of task memory per benchmark character.
MAX_AUTOMATON_CHARACTERS = 500_000

_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_SPANS_TYPE = (
    "array<struct<start: bigint, end: bigint, first_word: bigint, end_word: bigint>>"
)
_OUTPUT_SCHEMA = (
    f"n_words bigint, n_hit bigint, hit_spans {_SPANS_TYPE}, item_ids array<string>"
)

BenchmarkItem = tuple[str | None, str]


def find_benchmark_passages(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_characters: int = MAX_AUTOMATON_CHARACTERS,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans`` and ``item_ids`` to each document.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
    Each of the benchmark's ``fields``, such as a question or an answer, is split into all n-grams
    of ``window`` words; a shorter field is a single n-gram. A word is a hit if it is part of a
    matching n-gram. ``hit_spans`` holds the runs of hit words, both as code-point offsets in the
    original text and as word indices, with exclusive ends. ``item_ids`` lists the IDs of the
    matched items as sorted strings.

    Null and empty texts have no words in either input, and an empty benchmark matches nothing.
    Rows with the same ``item_id`` form one item; an item with a null ID produces hits but isn't
    listed. Duplicate documents get identical results. A benchmark larger than
    ``automaton_characters`` is processed in batches of that size, one scan per batch, with the
    same result.
    """
    items_df = benchmark_df.select(
        col("item_id").cast("string"), explode(array(*map(whole_text, fields)))
    )
    batches = _batch_items(items_df, automaton_characters)
    batch, prior_hits_df = next(batches), None
    for next_batch in batches:
        scanned_df = _scan(
            select_key_and_text(docs_df), _Scanner(batch, window), prior_hits_df
        )
        batch = next_batch
        prior_hits_df = scanned_df.filter("n_hit > 0").select(
            *DOCUMENT_KEY, "hit_spans", "item_ids"
        )
    return _scan(docs_df, _Scanner(batch, window), prior_hits_df)


def _batch_items(
    items_df: DataFrame, max_characters: int
) -> Iterator[list[BenchmarkItem]]:
    batch, size = [], 0
    for item_id, text in items_df.toLocalIterator():
        if batch and size + len(text) > max_characters:
            yield batch
            batch, size = [], 0
        batch.append((item_id, text))
        size += len(text) + 1
    yield batch


def _scan(
    docs_df: DataFrame, scanner: "_Scanner", prior_hits_df: DataFrame | None
) -> DataFrame:
    if prior_hits_df is None:
        prior_cols = [lit(None).cast(_SPANS_TYPE), lit(None).cast("array<string>")]
    else:
        docs_df = join_on_document_key(docs_df, prior_hits_df)
        prior_cols = ["hit_spans", "item_ids"]
    return annotate(docs_df, scanner, _OUTPUT_SCHEMA, [whole_text(), *prior_cols])


class _TokenizedTexts:
    """The words of a batch of texts as one space-delimited, space-padded string, with offsets."""

    def __init__(self, texts: pa.Array) -> None:
        self._source = to_utf8_bytes(pc.ascii_lower(texts))
        in_word = _IS_WORD_BYTE[self._source.values]
        starts, self.ends = self._source.runs(in_word)
        self.starts = Packed(starts, np.searchsorted(starts, self._source.bounds))
        self.gaps = lengths_to_offsets(self.ends - starts + 1)
        is_word_byte = np.ones(self.gaps[-1] + 1, bool)
        is_word_byte[self.gaps] = False
        stream_bytes = np.full(len(is_word_byte), ord(" "), np.uint8)
        stream_bytes[is_word_byte] = self._source.values[in_word]
        # Latin-1 decodes each byte to one character, so string indices match array indices.
        self.stream = str(stream_bytes, "latin-1")

    def original_offsets(
        self, text_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions to code-point offsets within their respective texts."""
        continuations = np.flatnonzero(self._source.values & 0xC0 == 0x80)
        starts = self._source.bounds[text_ids]
        return (
            positions
            - starts
            - (
                continuations.searchsorted(positions)
                - continuations.searchsorted(starts)
            )
        )


@dataclass
class _Scanner:
    """Matches texts against benchmark items. Each task builds its own automaton."""

    items: list[BenchmarkItem]
    window: int

    @cached_property
    def _windows(self) -> tuple[ahocorasick.Automaton, np.ndarray, list[set[str]]]:
        words = _TokenizedTexts(pa.array([text for _, text in self.items], pa.string()))
        bounds = words.starts.bounds
        ngram_items = defaultdict(set)
        for (item_id, _), begin, end in zip(self.items, bounds, bounds[1:]):
            ngram_length = max(1, min(self.window, end - begin))
            for start in range(begin, end - ngram_length + 1):
                ngram = words.stream[
                    words.gaps[start] : words.gaps[start + ngram_length] + 1
                ]
                ngram_items[ngram].add(item_id)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for ngram_id, ngram in enumerate(ngram_items):
            automaton.add_word(ngram, ngram_id)
        automaton.make_automaton()
        ngram_lengths = np.array(
            [ngram.count(" ") - 1 for ngram in ngram_items], np.int64
        )
        return (
            automaton,
            ngram_lengths,
            [item_ids - {None} for item_ids in ngram_items.values()],
        )

    def __call__(
        self, texts: pa.Array, prior_spans: pa.Array, prior_item_ids: pa.Array
    ) -> list:
        automaton, ngram_lengths, ngram_items = self._windows
        words = _TokenizedTexts(texts)
        word_starts = words.starts
        matches = chain.from_iterable(
            automaton.iter(words.stream) if ngram_items else ()
        )
        match_ends, ngram_ids = np.fromiter(matches, np.int64).reshape(-1, 2).T
        ends = words.gaps.searchsorted(match_ends)
        starts = ends - ngram_lengths[ngram_ids]
        text_ids = word_starts.owners(starts)
        in_bounds = ends <= word_starts.bounds[text_ids + 1]

        item_ids = [set(ids or ()) for ids in prior_item_ids.to_pylist()]
        for text_id, ngram_id in set(
            zip(text_ids[in_bounds].tolist(), ngram_ids[in_bounds].tolist())
        ):
            item_ids[text_id] |= ngram_items[ngram_id]

        is_hit = coverage_mask(
            starts[in_bounds], ends[in_bounds], len(word_starts.values)
        )
        prior_bounds = [
            from_lists(prior_spans, field) for field in ("first_word", "end_word")
        ]
        is_hit |= coverage_mask(
            *(b.values + word_starts.bounds[b.owners()] for b in prior_bounds),
            len(is_hit),
        )
        starts, ends = word_starts.runs(is_hit)
        text_ids = word_starts.owners(starts)
        spans = to_struct_array(
            start=words.original_offsets(text_ids, word_starts.values[starts]),
            end=words.original_offsets(text_ids, words.ends[ends - 1]),
            first_word=starts - word_starts.bounds[text_ids],
            end_word=ends - word_starts.bounds[text_ids],
        )
        return [
            word_starts.lengths,
            word_starts.sums(is_hit, np.int64),
            group_into_lists(text_ids, len(texts), spans),
            [sorted(ids) for ids in item_ids],
        ]
