"""Score document toxicity by clause, so "you idiot" scores high and "he is no idiot" scores low.

A lexicon maps words to classes, and the grammar in :mod:`vanehouse.llm.toxic_grammar` scores each
clause. Insults and their strengths are learned from labelled documents, both as whole words and as
stems to cover other inflections. Scoring requires no shuffle.
"""

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    sort_array,
    transform,
    xxhash64,
)

from vanehouse.llm import toxic_grammar as grammar
from vanehouse.llm.arrays import Packed, to_code_points, look_up
from vanehouse.llm.corpus import annotate, sample_labelled_documents, whole_text
from vanehouse.llm.transducers import Transducer
from vanehouse.operators.joins import prepare_lookup
from vanehouse.session import ScratchSpace

THRESHOLD = 0.3
MAX_TRAINING_DOCUMENTS = 20_000

_STEM_LENGTHS = (4, 5, 6, 7)
_LISTED_STRENGTH = 0.9
# Above this document frequency, the chance of a term being toxic-only by accident is negligible.
_RARE_TERM_THRESHOLD = 64
_CLEAN_DOCUMENT_COST = 4
_STOPS = ".!?;\n"
_PAUSES = ",:"
_QUOTES = '"“”„«»'
_OUTPUT_SCHEMA = (
    "toxicity double, "
    "toxic_clauses array<struct<start: bigint, end: bigint, kind: string, weight: double>>"
)


@dataclass
class ToxicityModel:
    """A scorer whose lexicon maps each term (a word, or a stem plus ``*``) to (class, strength)."""

    lexicon: dict[str, tuple[str, float]]

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``toxic_clauses``, with offsets in code points, and a ``toxicity`` score from 0 to 1.

        The score is the probability that at least one clause is toxic, treating clause weights as
        independent probabilities. Texts without toxic clauses, including null and empty texts,
        score 0. The score depends only on the text, so identical texts get identical scores.
        """
        return annotate(documents, self._judge, _OUTPUT_SCHEMA)

    @cached_property
    def _grammar(self) -> Transducer:
        return grammar.build_toxic_clause_transducer()

    @cached_property
    def _tables(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Sorted hashes and their lexicon indices, keyed by stem length (0 for whole words)."""
        terms = pa.array([term.rstrip("*") for term in self.lexicon], pa.string())
        hashes = to_code_points(terms).hashes()
        lengths = np.array(
            [(len(term) - 1) * term.endswith("*") for term in self.lexicon]
        )
        order = np.argsort(hashes)
        ids_by_length = {
            length: order[lengths[order] == length] for length in (*_STEM_LENGTHS, 0)
        }
        return {
            length: (hashes[ids], ids)
            for length, ids in ids_by_length.items()
            if len(ids)
        }

    def _judge(self, texts: pa.Array) -> list:
        # Both normalisation steps preserve code point offsets.
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"n['’]t\b", " no"
        )
        characters = to_code_points(normalised)
        positions, symbols, strengths = self._tokens(characters)
        delimiters = np.flatnonzero(_is_any_of(characters.values, _STOPS))
        clauses = Packed(
            characters.values, np.union1d(delimiters + 1, characters.bounds)
        )

        toxic_clauses = [[] for _ in texts]
        clean_probs = np.ones(len(texts))
        # The grammar rejects any clause without a candidate head.
        heads = positions[(symbols == grammar.INSULT) | (symbols == grammar.VIOLENCE)]
        for clause in np.unique(clauses.owners(heads)):
            span = clauses.bounds[clause : clause + 2]
            tokens = slice(*positions.searchsorted(span))
            weight, kinds = self._grammar.best_path(
                symbols[tokens], strengths[tokens].tolist()
            )
            if weight:
                text_index = characters.owners(span[0])
                toxic_clauses[text_index].append(
                    (*span - characters.bounds[text_index], kinds[0], weight)
                )
                clean_probs[text_index] *= 1 - weight
        return [1 - clean_probs, toxic_clauses]

    def _tokens(self, characters: Packed) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, class and strength of each word, comma, colon and quotation mark."""
        in_word = np.strings.isalnum(characters.values.view("U1"))
        starts, ends = characters.runs(in_word)
        token_ids = np.full(len(starts), len(self.lexicon))
        for length, (hashes, term_ids) in self._tables.items():
            eligible = np.flatnonzero(ends - starts >= length)
            terms = characters.cut(
                starts[eligible],
                starts[eligible] + length if length else ends[eligible],
            )
            token_ids[eligible] = look_up(
                hashes, term_ids, terms.hashes(), token_ids[eligible]
            )

        punct_positions = np.flatnonzero(
            _is_any_of(characters.values, _PAUSES + _QUOTES)
        )
        is_pause = _is_any_of(characters.values[punct_positions], _PAUSES)
        precedes_word = np.append(in_word, False)[punct_positions + 1]
        punct_ids = len(self.lexicon) + np.select([is_pause, precedes_word], [1, 2], 3)
        extra_classes = (grammar.WORD, grammar.PAUSE, grammar.QUOTE, grammar.UNQUOTE)
        classes, strengths = zip(
            *self.lexicon.values(), *((kind, 1.0) for kind in extra_classes)
        )

        insert_indices = starts.searchsorted(punct_positions)
        token_ids = np.insert(token_ids, insert_indices, punct_ids)
        positions = np.insert(starts, insert_indices, punct_positions)
        return (
            positions,
            np.array(classes, object)[token_ids],
            np.array(strengths)[token_ids],
        )


def train(
    documents: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> ToxicityModel:
    """Learn insults from the full text of labelled documents, using at most ``max_documents`` ids.

    ``labels`` has ``doc_id`` and ``label`` (1 toxic, 0 clean); nulls are ignored. Duplicates and
    most near-duplicates count once. Without labels, the model uses only the built-in vocabulary.
    """
    lexicon = {
        word: (kind, _LISTED_STRENGTH)
        for kind, words in grammar.VOCABULARY.items()
        for word in words.split()
    }
    with ScratchSpace(documents.sparkSession) as scratch:
        sample_df = sample_labelled_documents(
            documents.select("doc_id", "text"), labels, max_documents
        )
        examples_df = scratch.store(_deduplicate_examples(sample_df))
        n_toxic, n_examples = examples_df.agg(count_if("toxic"), count("*")).first()
        base_rate = (n_toxic + 1) / (n_examples + 10)
        terms_df = _explode_terms(examples_df)
        counts_df = scratch.store(_count_terms(terms_df))
        term_stats = _collect_term_stats(terms_df, counts_df)
        false_positives = _estimate_false_positives(counts_df, base_rate)

    for row in term_stats:
        if row.listed:
            precision = (row.hits + 2 * _LISTED_STRENGTH) / (row.hits + row.clean + 2)
            lexicon[row.term] = (
                grammar.INSULT,
                max(0.0, (precision - base_rate) / (1 - base_rate)),
            )
    for row, confidence in _select_significant_terms(term_stats, false_positives):
        kind, strength = lexicon.get(row.term, (grammar.INSULT, 0.0))
        lexicon[row.term] = (
            kind,
            max(strength, confidence * (row.hits - 1) / (row.hits + row.clean)),
        )
    return ToxicityModel(lexicon)


def _is_any_of(characters: np.ndarray, charset: str) -> np.ndarray:
    return np.logical_or.reduce([characters == ord(character) for character in charset])


def _deduplicate_examples(sample_df: DataFrame) -> DataFrame:
    words = regexp_extract_all(lower(whole_text()), lit(r"[\p{L}\p{N}]+"), 0)
    sketch = F.slice(sort_array(transform("words", lambda word: xxhash64(word))), 1, 4)
    return (
        sample_df.select(
            (col("label") == 1).alias("toxic"), array_distinct(words).alias("words")
        )
        .groupBy("toxic", xxhash64(sketch))
        .agg(F.min("words").alias("words"))
        .select("toxic", "words", monotonically_increasing_id().alias("example"))
    )


def _explode_terms(examples_df: DataFrame) -> DataFrame:
    def extract_stems(length: int) -> Column:
        eligible = F.filter("words", lambda word: F.length(word) >= length)
        return transform(
            eligible, lambda word: concat(word.substr(1, length), lit("*"))
        )

    terms = array_distinct(concat("words", *map(extract_stems, _STEM_LENGTHS)))
    return examples_df.select("toxic", "example", explode(terms).alias("term"))


def _count_terms(terms_df: DataFrame) -> DataFrame:
    return (
        terms_df.groupBy("term")
        .agg(count_if("toxic").alias("hits"), count_if(~col("toxic")).alias("clean"))
        .withColumn("stem", col("term").endswith("*"))
        .withColumn(
            "listed", col("term").isin(grammar.VOCABULARY[grammar.INSULT].split())
        )
        .filter("listed OR hits + clean > 1")
    )


def _collect_term_stats(terms_df: DataFrame, counts_df: DataFrame) -> list[Row]:
    """Collect counts and ``toxic`` example ids for built-in insults and candidate terms.

    A stem is never selected over a word or longer stem with the same stats, so it isn't collected.
    """
    gain = col("hits") - _CLEAN_DOCUMENT_COST * col("clean")
    candidates_df = counts_df.filter(col("listed") | (gain >= 2))
    toxic_terms_df = terms_df.filter("toxic").join(
        prepare_lookup(candidates_df.select("term")), "term"
    )
    postings_df = toxic_terms_df.groupBy("term").agg(
        sort_array(collect_list("example")).alias("toxic")
    )
    dedup_window = Window.partitionBy("toxic", "clean").orderBy(
        "stem", -F.length("term"), "term"
    )
    stats_df = (
        candidates_df.join(postings_df, "term", "left")
        .withColumn("choice", row_number().over(dedup_window))
        .filter("choice = 1 OR NOT stem")
        .drop("choice")
        .orderBy(desc("listed"), -gain, "term")
    )
    rows = stats_df.toLocalIterator(prefetchPartitions=True)
    return [Row(**row.asDict() | {"toxic": frozenset(row.toxic or ())}) for row in rows]


def _estimate_false_positives(
    counts_df: DataFrame, base_rate: float
) -> dict[int, float]:
    """Estimate, per document frequency, how many words occur only in toxic examples by chance."""
    frequencies_df = counts_df.filter("NOT stem").select(
        (col("hits") + col("clean")).alias("seen")
    )
    histogram_df = (
        frequencies_df.filter(col("seen") <= _RARE_TERM_THRESHOLD)
        .groupBy("seen")
        .count()
    )
    return {
        doc_freq: n_words * base_rate**doc_freq
        for doc_freq, n_words in histogram_df.collect()
    }


def _select_significant_terms(
    term_stats: list[Row], false_positives: dict[int, float]
) -> Iterator[tuple[Row, float]]:
    """Yield the terms to learn, each with the confidence that it is not a false positive.

    First select words found only in toxic examples, where there are far more than chance predicts.
    Then greedily select the words and stems that cover the most remaining toxic examples.
    """
    covered = set().union(
        *(row.toxic for row in term_stats if row.listed and row.hits > row.clean)
    )
    toxic_only = [
        row for row in term_stats if not row.clean and not row.stem and row.hits > 2
    ]
    # Several words with identical example sets just reflect one text and its near-duplicates.
    duplicate_groups = defaultdict(list)
    for example_ids, n_words in Counter(row.toxic for row in toxic_only).items():
        if n_words > 2:
            for example_id in example_ids:
                duplicate_groups[example_id].append(example_ids)
    toxic_only = [
        row
        for row in toxic_only
        if not any(map(row.toxic.issubset, duplicate_groups[min(row.toxic)]))
    ]
    observed = Counter(row.hits for row in toxic_only)
    for row in toxic_only:
        confidence = 1 - false_positives.get(row.hits, 0) / observed[row.hits]
        if confidence > 0.5:
            covered |= row.toxic
            yield row, confidence

    def marginal_gain(row: Row) -> int:
        return len(row.toxic - covered) - _CLEAN_DOCUMENT_COST * row.clean

    def heap_key(row: Row, index: int) -> tuple:
        return -marginal_gain(row), -row.hits, row.stem, -len(row.term), index

    # Lazy greedy selection: gains never increase, so the top term is best unless its key is stale.
    heap = sorted(heap_key(row, index) for index, row in enumerate(term_stats))
    while heap:
        queued_key = heapq.heappop(heap)
        best = term_stats[queued_key[-1]]
        if marginal_gain(best) < 2:
            continue
        if (current_key := heap_key(best, queued_key[-1])) != queued_key:
            heapq.heappush(heap, current_key)
        else:
            covered |= best.toxic
            yield best, 1.0
