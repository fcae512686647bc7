"""SentencePiece tokenisation with a mapping from each piece to byte offsets in the original text.

Texts are normalised here, using the model's compiled character map, to track alignment with the
source. The sentencepiece library then tokenises them with its own normalisation disabled, and the
piece lengths are mapped back to source offsets through the alignment. No shuffle is required.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from io import BytesIO
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, arrow_udf
from sentencepiece import SentencePieceProcessor

from vanehouse.llm.arrays import Packed, lengths_to_offsets, from_lists, to_utf8_bytes
from vanehouse.llm.character_map import Normaliser
from vanehouse.llm.corpus import annotate

# SentencePiece protobuf field numbers for the model, its trainer spec and its normaliser spec.
_TRAINER, _NORMALISER = 2, 3
_SPACE_AS_SUFFIX = 24
_COMPILED_MAP = 2
_ADD_DUMMY = 3
_REMOVE_EXTRA = 4
_ESCAPE = 5
# A normaliser spec with an empty map and all three flags disabled. Appending it to a serialised
# model overrides the model's own spec.
_NO_NORMALISER = bytes.fromhex("1a08 1200 1800 2000 2800")


def encode(
    documents: DataFrame, model_path: str, round_trip: bool = False
) -> DataFrame:
    """Add ``piece_ids`` and ``piece_bounds`` for each text, plus ``decoded`` if ``round_trip``.

    The ids match the sentencepiece library's, without BOS or EOS ids. Piece ``i`` covers
    the UTF-8 bytes of the original text from ``piece_bounds[i]`` up to ``piece_bounds[i + 1]``.
    If one character produces several pieces, the last gets its span and the others get empty spans.
    A null or empty text has no pieces and one bound. Rows are encoded independently.
    """
    model = PieceModel(Path(model_path).read_bytes())
    schema = (
        "piece_ids array<int>, piece_bounds array<int>"
        + ", decoded string" * round_trip
    )

    def encode_batch(texts: pa.Array) -> list:
        ids, bounds = model.encode(texts)
        return [
            ids.to_lists(),
            bounds.to_lists(),
            *([model.decode(ids)] if round_trip else []),
        ]

    return annotate(documents, encode_batch, schema)


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``piece_ids`` into ``decoded``. Null lists count as empty and null ids are skipped."""
    model = PieceModel(Path(model_path).read_bytes())

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return model.decode(from_lists(ids))

    return df.withColumn(
        "decoded", decode_udf(array_compact("piece_ids").cast("array<int>"))
    )


@dataclass
class PieceModel:
    """A serialised SentencePiece model, loaded lazily by each task."""

    serialised: bytes = field(repr=False)

    @cached_property
    def normaliser(self) -> Normaliser:
        """The model's normalisation settings."""
        specs = {_TRAINER: {}, _NORMALISER: {}}
        for field_number, value in _iter_protobuf_fields(self.serialised):
            if field_number in specs:
                specs[field_number].update(_iter_protobuf_fields(value))
        settings = specs[_NORMALISER]
        return Normaliser(
            compiled_map=settings.get(_COMPILED_MAP, b""),
            add_dummy_space=bool(settings.get(_ADD_DUMMY, True)),
            remove_extra_spaces=bool(settings.get(_REMOVE_EXTRA, True)),
            escape_spaces=bool(settings.get(_ESCAPE, True)),
            space_as_suffix=bool(specs[_TRAINER].get(_SPACE_AS_SUFFIX, False)),
        )

    @cached_property
    def _segmenter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialised + _NO_NORMALISER)

    @cached_property
    def _decoder(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialised)

    @cached_property
    def _widths(self) -> np.ndarray:
        model = self._segmenter
        pieces = enumerate(model.id_to_piece(list(range(len(model)))))
        return np.array(
            [
                1 if model.is_byte(piece_id) else len(piece.encode())
                for piece_id, piece in pieces
            ]
        )

    def encode(self, texts: pa.Array) -> tuple[Packed, Packed]:
        """Return each text's piece ids and their byte offsets in the original text."""
        aligned = self.normaliser.normalise(to_utf8_bytes(texts))
        normalised = aligned.texts.to_binary().to_pylist()
        encoded = self._segmenter.encode_as_numpy(normalised, num_threads=1)
        ids = Packed(
            np.concatenate(encoded),
            lengths_to_offsets([len(sequence) for sequence in encoded]),
        )

        byte_lengths = self._widths[ids.values]
        # An unknown piece has the length of the text it replaced, so measure its surface form.
        for row_id in np.unique(
            ids.owners(np.flatnonzero(ids.values == self._segmenter.unk_id()))
        ):
            pieces = self._segmenter.encode_as_pieces(normalised[row_id].decode())
            byte_lengths[ids.bounds[row_id] : ids.bounds[row_id + 1]] = [
                len(piece.encode()) for piece in pieces
            ]
        starts = aligned.sources[lengths_to_offsets(byte_lengths)[:-1]]
        bounds = np.insert(starts, ids.bounds[1:], aligned.source_ends)
        return ids, Packed(bounds, lengths_to_offsets(ids.lengths + 1))

    def decode(self, ids: Packed) -> pa.Array:
        """Decode each sequence of ids to text."""
        sequences = np.split(ids.values, ids.bounds[1:-1])
        return pa.array(self._decoder.decode(sequences, num_threads=1), pa.string())


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a protobuf message."""
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or _read_varint(stream)
            )


def _read_varint(stream: BytesIO) -> int:
    byte = stream.read(1)[0]
    return byte if byte < 128 else byte - 128 + (_read_varint(stream) << 7)
