"""Test token IDs, decoding and byte offsets against the sentencepiece library."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, table
from vanehouse.llm import pieces
from vanehouse.llm.queries import piece_model_path

# Whitespace, characters that normalisation drops or expands, and combining characters.
EDGE_CASE_FRAGMENTS = [
    *"ab A\t\n\0\u200b\u00a0\u3000▁ﬁ㍿¨İ𓀀😀",
    "  ",
    *"ｶﾞe\u0301\u0323\u1100\u1161\u11a8",
]
TEXTS_STRATEGY = st.lists(
    st.one_of(st.text(), st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)),
    min_size=1,
)


def make_model_with_character_map(
    rule_name: str, remove_extra_whitespaces: bool
) -> bytes:
    """Return the default model with a precompiled sentencepiece character map as its normaliser."""
    defaults = {"add_dummy_prefix": True, "escape_whitespaces": True}
    normaliser = SentencePieceNormalizer(
        rule_name=rule_name,
        remove_extra_whitespaces=remove_extra_whitespaces,
        **defaults
    )
    spec = normaliser.serialized_normalizer_spec()
    length_varint = bytes(
        [len(spec) & 127 | 128, len(spec) >> 7 & 127 | 128, len(spec) >> 14]
    )
    return Path(piece_model_path()).read_bytes() + b"\x1a" + length_varint + spec


@pytest.fixture(
    scope="module", params=[None, ("nmt_nfkc", True), ("nmt_nfkc_cf", False)], ids=str
)
def models(request):
    default_proto = Path(piece_model_path()).read_bytes()
    model_proto = (
        make_model_with_character_map(*request.param)
        if request.param
        else default_proto
    )
    return pieces.PieceModel(model_proto), SentencePieceProcessor(
        model_proto=model_proto
    )


@settings(max_examples=200, deadline=None, database=None)
@given(texts=TEXTS_STRATEGY)
def test_ids_and_byte_spans_match_sentencepiece(models, texts):
    model, reference = models
    ids, bounds = (
        packed.to_lists().to_pylist() for packed in model.encode(pa.array(texts))
    )
    for text, actual_ids, actual_bounds in zip(texts, ids, bounds):
        expected = reference.encode_as_offset_mapping(text)
        spans = [
            tuple(len(text[:end].encode()) for end in span)
            for span in expected["offsets"]
        ]
        assert actual_ids == expected["ids"]
        assert list(zip(actual_bounds, actual_bounds[1:])) == spans


def test_edge_case_round_trip_matches_sentencepiece(spark):
    reference = SentencePieceProcessor(model_file=piece_model_path())
    documents_df = table(spark, EDGE_CASE_DOCUMENTS).withColumn("piece_ids", lit("?"))
    encoded_df = pieces.encode(documents_df, piece_model_path(), round_trip=True)
    decoded_df = pieces.decode(
        encoded_df.withColumnRenamed("decoded", "at_once"), piece_model_path()
    )
    assert decoded_df.count() == len(EDGE_CASE_DOCUMENTS)
    for row in decoded_df.collect():
        assert row.piece_ids == reference.encode(row.text or "")
        assert row.decoded == row.at_once == reference.decode(row.piece_ids)
        assert (row.piece_bounds[0], row.piece_bounds[-1]) == (
            0,
            len((row.text or "").encode()),
        )


def test_decode_ignores_null_ids(spark):
    ids_df = spark.createDataFrame([(None,), ([None, 264],)], "piece_ids array<bigint>")
    assert [
        row.decoded for row in pieces.decode(ids_df, piece_model_path()).collect()
    ] == ["", "a"]
