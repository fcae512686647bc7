"""Detect and mask PII: e-mail and IP addresses, card and phone numbers, or learned entity kinds.

Strict regexes produce the base spans. A character-level tagger also scans each full text and adds
what they miss, such as ``jo [at] example [dot] org`` or a phone number without a country code.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    greatest,
    length,
    lit,
    nullif,
    pmod,
    regexp_instr,
    substring,
    xxhash64,
)

from vanehouse.llm.corpus import annotate, valid_utf8_text
from vanehouse.llm.personal_patterns import (
    find_pattern_spans,
    training_example,
    with_additions,
)
from vanehouse.llm.tagger import TRAINING_STEPS, Tagger

MAX_TRAINING_EXAMPLES = 4_000
MAX_TRAINING_CHARACTERS = 5_000_000

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_PASSAGE_CHARACTERS, _VARIANTS = 200, 4


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``base_spans`` (regex matches) and ``spans`` (regex matches plus tagger predictions).

    Offsets are in code points, end-exclusive, and spans are sorted by start and kind. A predicted
    span is added if it overlaps no base span and passes validation for its kind, such as the Luhn
    check. Null and empty texts have no spans. Rows are tagged independently, so identical texts
    get identical spans.
    """

    def detect_spans(batch: pa.Array) -> list:
        texts = batch.to_pylist()
        base_spans = [find_pattern_spans(text) for text in texts]
        return [
            base_spans,
            list(map(with_additions, texts, base_spans, tagger.find_spans(batch))),
        ]

    return annotate(
        documents, detect_spans, f"base_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}"
    )


def mask_personal_data(tagged_documents: DataFrame) -> DataFrame:
    """Add ``masked_text``, in which each of the ``spans`` is replaced by its kind in brackets.

    Overlapping spans are merged and use the kind of the first span.
    """

    def mask_text(text: str, spans: list[dict] | None) -> str:
        parts, cursor = [], 0
        for span in spans or ():
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind']}]"]
            cursor = max(cursor, span["end"])
        return "".join(parts) + text[cursor:]

    def mask_batch(texts: pa.Array, spans: pa.Array) -> list:
        return [list(map(mask_text, texts.to_pylist(), spans.to_pylist()))]

    return annotate(
        tagged_documents, mask_batch, "masked_text string", [valid_utf8_text(), "spans"]
    )


def train(
    examples: DataFrame,
    max_examples: int = MAX_TRAINING_EXAMPLES,
    max_characters: int = MAX_TRAINING_CHARACTERS,
    steps: int = TRAINING_STEPS,
) -> Tagger:
    """Train a tagger on labelled passages: rows with a ``text`` and its ``spans``, of any kind.

    The sample is capped by ``max_examples`` and ``max_characters``. Spans that are empty, have a
    null field or are out of bounds are ignored. A tagger trained without spans predicts none.
    """

    def is_valid_span(span: Column) -> Column:
        in_bounds = span["start"].between(0, span["end"] - 1) & (
            span["end"] <= length("text")
        )
        return in_bounds & span["kind"].isNotNull()

    cleaned = examples.select(
        valid_utf8_text().alias("text"), F.filter("spans", is_valid_span).alias("spans")
    )
    hash_ordered = cleaned.withColumn("draw", xxhash64("text", "spans")).orderBy("draw")
    sample, remaining_chars = [], max_characters
    for text, spans, _ in hash_ordered.limit(max_examples).toLocalIterator():
        if len(text) <= remaining_chars:
            sample.append(
                (text, [(span.kind, span.start, span.end) for span in spans or ()])
            )
            remaining_chars -= len(text)
    return Tagger.fit(sample, steps)


def bootstrap_examples(
    documents: DataFrame, count: int = MAX_TRAINING_EXAMPLES
) -> DataFrame:
    """Generate up to ``count`` examples for :func:`train` from an unlabelled corpus.

    Each is a passage of a document, centred on its first digit if it has one, labelled by the
    regexes and augmented by :func:`vanehouse.llm.personal_patterns.training_example`.
    """

    def generate_examples(passages: pa.Array, seeds: pa.Array) -> list:
        return list(
            zip(*map(training_example, passages.to_pylist(), seeds.to_pylist()))
        )

    keyed_texts = documents.select(
        xxhash64("doc_id").alias("draw"), valid_utf8_text().alias("text")
    )
    sampled_keys = (
        keyed_texts.select("draw").distinct().orderBy("draw").limit(count // _VARIANTS)
    )
    fallback_position = pmod("draw", length("text") + 1).cast("int")
    midpoint = coalesce(
        nullif(regexp_instr("text", lit("[0-9]")), lit(0)), fallback_position
    )
    start = greatest(midpoint - _PASSAGE_CHARACTERS // 2, lit(1))
    passages = (
        keyed_texts.join(broadcast(sampled_keys), "draw")
        .groupBy("draw")
        .agg(F.min(substring("text", start, _PASSAGE_CHARACTERS)).alias("passage"))
        .withColumn("variant", explode(lit(list(range(_VARIANTS)))))
    )
    input_columns = ["passage", xxhash64("draw", "variant")]
    return annotate(
        passages, generate_examples, f"text string, spans {_SPANS_TYPE}", input_columns
    )["text", "spans"]
