"""A character-level BiLSTM-CRF span tagger implemented in NumPy.

Texts are split into overlapping windows and scored in batches of hundreds. Each character takes its
scores from the window where it has context on both sides. The best path is then decoded over the
whole text, so a span can cross any number of windows.

Tags use BIO encoding: 0 is outside and, for kind ``k``, ``2k + 1`` is begin and ``2k + 2`` inside.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from vanehouse.llm import crf
from vanehouse.llm.arrays import (
    Packed,
    lengths_to_offsets,
    to_code_points,
    concat_ranges,
)

Span = tuple[str, int, int]
"""A (kind, start, exclusive end) tuple, with offsets in code points."""

WINDOW, MARGIN = 320, 24
EMBEDDING, HIDDEN = 7, 12
TRAINING_STEPS = 600

_WINDOWS_PER_BATCH = 512
_CROP = 64
_CROPS_PER_STEP = 48
_LEARNING_RATE = 0.04
_PADDING = ord("\n")
_FOREIGN_LETTER = 128
_FOREIGN_SIGN = 129


@dataclass
class Tagger:
    """A BiLSTM-CRF model, defined by its span kinds and named network parameters."""

    kinds: Sequence[str]
    parameters: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, kinds: Sequence[str]) -> "Tagger":
        """Initialise a tagger with random weights and similar embeddings for all letters."""
        rng = np.random.default_rng(0)
        n_tags = 1 + 2 * len(kinds)
        embeddings = rng.normal(0, 1, (_FOREIGN_SIGN + 1, EMBEDDING))
        letters = [code for code in range(128) if chr(code).isalpha()] + [
            _FOREIGN_LETTER
        ]
        embeddings[letters] = embeddings[ord("a")] + 0.1 * embeddings[letters]
        # Rows per direction: input, forget and output gates, then candidate. Last column: bias.
        gates = rng.normal(0, 0.15, (2, 4 * HIDDEN, HIDDEN + EMBEDDING + 1))
        gates[:, HIDDEN : 2 * HIDDEN, -1] = 1
        parameters = {
            "embeddings": embeddings,
            "gates": gates,
            "outputs": rng.normal(0, 0.15, (2, n_tags, HIDDEN)),
            "offsets": 2 * np.eye(n_tags, 1),
            "transitions": np.zeros((n_tags, n_tags)),
        }
        return cls(
            kinds,
            {name: param.astype(np.float32) for name, param in parameters.items()},
        )

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[str, Sequence[Span]]], steps: int = TRAINING_STEPS
    ) -> "Tagger":
        """Train with Adam on random crops of texts with labelled spans, using a fixed seed."""
        tagger = cls.untrained(
            sorted({kind for _, spans in examples for kind, _, _ in spans})
        )
        if not tagger.kinds:
            return tagger
        padded = [
            text + chr(_PADDING) * (1 + len(text) % MARGIN) for text, _ in examples
        ]
        texts = to_code_points(pa.array(padded))
        symbols = _encode_characters(texts.values)
        tags = np.zeros(len(texts.values), np.int64)
        for offset, (_, spans) in zip(texts.bounds, examples):
            for kind, start, end in spans:
                tags[offset + start : offset + end] = 2 * tagger.kinds.index(kind) + 2
                tags[offset + start] -= 1

        rng = np.random.default_rng(0)
        moments = {
            name: np.zeros((2, *param.shape))
            for name, param in tagger.parameters.items()
        }
        for step in range(1, steps + 1):
            crops = np.arange(_CROP)[:, None] + rng.integers(
                len(tags), size=_CROPS_PER_STEP
            )
            crops %= len(tags)
            learning_rate = _LEARNING_RATE * min(1, 3 * (1 - step / steps))
            for name, grad in tagger.gradients(symbols[crops], tags[crops]).items():
                first_moment, second_moment = moments[name]
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.02 * (grad**2 - second_moment)
                rms = np.sqrt(second_moment / (1 - 0.98**step)) + 1e-6
                tagger.parameters[name] -= (
                    learning_rate * first_moment / (1 - 0.9**step) / rms
                )
        return tagger

    def find_spans(self, texts: pa.Array) -> list[list[Span]]:
        """Predict the spans in each text, independently of the other texts in the batch."""
        characters = to_code_points(texts)
        scores = self._stitched_scores(characters)
        tags = crf.decode_best_paths(scores, self.parameters["transitions"], characters)
        kinds = (tags + 1) // 2
        is_continuation = np.zeros(len(tags) + 1, bool)
        is_continuation[1:-1] = tags[1:] == 2 * kinds[:-1]
        is_continuation[characters.bounds] = False
        starts = np.flatnonzero((tags > 0) & ~is_continuation[:-1])
        ends = np.flatnonzero((tags > 0) & ~is_continuation[1:]) + 1

        spans = [[] for _ in range(len(texts))]
        for text_index, start, end in zip(
            characters.owners(starts), starts.tolist(), ends.tolist()
        ):
            offset = int(characters.bounds[text_index])
            spans[text_index].append(
                (self.kinds[kinds[start] - 1], start - offset, end - offset)
            )
        return spans

    def scores(self, symbols: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Compute (position, tag, window) emission scores from (position, window) symbols."""
        length, n_windows = symbols.shape
        weights = self.parameters["gates"]
        output_weights = self.parameters["outputs"]
        embeddings = self.parameters["embeddings"]
        scores = np.tile(self.parameters["offsets"], (length, 1, n_windows))
        inputs = np.ones((2, HIDDEN + EMBEDDING + 1, n_windows), weights.dtype)
        hidden = inputs[:, :HIDDEN]
        cell = np.zeros((2, HIDDEN, n_windows), weights.dtype)
        hidden[:] = 0
        for step in range(length):
            positions = [step, length - 1 - step]
            inputs[:, HIDDEN:-1] = embeddings.take(symbols[positions], axis=0).mT
            gates = weights @ inputs
            np.tanh(gates, out=gates)
            gates[:, :-HIDDEN] += 1
            gates[:, :-HIDDEN] *= 0.5
            in_gate, forget_gate, out_gate, candidate = gates.reshape(
                2, 4, HIDDEN, n_windows
            ).swapaxes(0, 1)
            prev_cell, cell = cell, forget_gate * cell
            cell += in_gate * candidate
            if tape is not None:
                tape.append(
                    (
                        inputs.copy(),
                        in_gate,
                        forget_gate,
                        out_gate,
                        candidate,
                        prev_cell,
                        np.tanh(cell),
                    )
                )
            np.multiply(out_gate, np.tanh(cell), out=hidden)
            for position, logits in zip(positions, output_weights @ hidden):
                scores[position] += logits
        return scores

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Compute loss gradients by backpropagation through time.

        The loss is the CRF negative log-likelihood plus per-character cross-entropy. The second
        term encourages confident scores, which keeps the segments that need decoding short.
        """
        tape = []
        scores = self.scores(symbols, tape)
        targets = (tags[:, None] == np.arange(scores.shape[1])[:, None]).astype(
            scores.dtype
        )
        grad_scores, grad_transitions = crf.gradients(
            scores, self.parameters["transitions"], targets
        )
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        grad_scores = (
            grad_scores + exp_scores / exp_scores.sum(axis=1, keepdims=True) - targets
        ).astype(scores.dtype)

        inputs, in_gate, forget_gate, out_gate, candidate, prev_cell, tanh_cell = map(
            np.stack, zip(*tape)
        )
        grad_logits = np.stack([grad_scores, grad_scores[::-1]], axis=1)
        grad_from_scores = self.parameters["outputs"].mT @ grad_logits
        dh_dc = out_gate * (1 - tanh_cell**2)
        gate_partials = [
            candidate * in_gate * (2 - 2 * in_gate),
            prev_cell * forget_gate * (2 - 2 * forget_gate),
        ]
        gate_partials += [
            tanh_cell * out_gate * (2 - 2 * out_gate),
            in_gate * (1 - candidate**2),
        ]
        grad_gates = np.concatenate(gate_partials, axis=2)
        grad_inputs = np.empty_like(inputs)
        grad_hidden = grad_cell = 0
        for step in reversed(range(len(symbols))):
            grad_hidden = grad_hidden + grad_from_scores[step]
            grad_cell = grad_cell + grad_hidden * dh_dc[step]
            grad_gates[step] *= np.concatenate(
                [grad_cell, grad_cell, grad_hidden, grad_cell], axis=1
            )
            grad_inputs[step] = self.parameters["gates"].mT @ grad_gates[step]
            grad_hidden = grad_inputs[step, :, :HIDDEN]
            grad_cell = grad_cell * forget_gate[step]

        grad_embedded = grad_inputs[:, 0, HIDDEN:-1] + grad_inputs[::-1, 1, HIDDEN:-1]
        grad_embeddings = np.zeros_like(self.parameters["embeddings"])
        np.add.at(grad_embeddings, symbols, grad_embedded.mT)
        return {
            "embeddings": grad_embeddings,
            "gates": (grad_gates @ inputs.mT).sum(axis=0),
            "outputs": (grad_logits @ (out_gate * tanh_cell).mT).sum(axis=0),
            "offsets": grad_scores.sum(axis=(0, 2))[:, None],
            "transitions": grad_transitions,
        }

    def _stitched_scores(self, texts: Packed) -> np.ndarray:
        """Return (tag, position) emission scores, concatenated from the centre of each window."""
        stride = WINDOW - 2 * MARGIN
        counts = -(-texts.lengths // stride)
        padded_bounds = lengths_to_offsets(counts * stride + 2 * MARGIN)
        window_bounds = lengths_to_offsets(counts)
        padded = np.full(padded_bounds[-1], _PADDING, np.uint8)
        offsets = padded_bounds[:-1] + MARGIN
        padded[concat_ranges(offsets, offsets + texts.lengths)] = _encode_characters(
            texts.values
        )
        starts = np.repeat(padded_bounds[:-1], counts) + stride * concat_ranges(
            0 * counts, counts
        )

        n_tags = len(self.parameters["offsets"])
        core_scores = np.empty((n_tags, len(starts), stride), np.float32)
        n_batches = 1 + len(starts) // _WINDOWS_PER_BATCH
        for batch, batch_out in zip(
            np.array_split(starts, n_batches), np.array_split(core_scores, n_batches, 1)
        ):
            scores = self._core_scores(padded[np.arange(WINDOW)[:, None] + batch])
            batch_out[:] = scores.transpose(1, 2, 0)
        flat_scores, offsets = (
            core_scores.reshape(n_tags, -1),
            window_bounds[:-1] * stride,
        )
        unpadded = (
            flat_scores[:, start:end]
            for start, end in zip(offsets, offsets + texts.lengths)
        )
        return np.concatenate([flat_scores[:, :0], *unpadded], axis=1)

    def _core_scores(self, symbols: np.ndarray) -> np.ndarray:
        """Compute :meth:`scores` between the margins, in place and without a gradient tape.

        Each direction warms up on its leading margin and skips its trailing margin.
        """
        length, n_windows = symbols.shape
        embeddings = np.ascontiguousarray(self.parameters["embeddings"].T)
        scores = np.tile(
            self.parameters["offsets"], (length - 2 * MARGIN, 1, n_windows)
        )
        gates = np.empty((4 * HIDDEN, n_windows), scores.dtype)
        logits = np.empty_like(scores[0])
        in_gate, forget_gate, out_gate, candidate = gates.reshape(4, HIDDEN, n_windows)
        sigmoid_gates = gates[:-HIDDEN]
        for direction, stride in enumerate([1, -1]):
            # Gates and hidden state are scaled by 2. Halving the hidden weights undoes it exactly.
            weights = self.parameters["gates"][direction].copy()
            weights[:, :HIDDEN] *= 0.5
            output_weights = self.parameters["outputs"][direction] * 0.5
            inputs = np.ones((HIDDEN + EMBEDDING + 1, n_windows), scores.dtype)
            hidden = inputs[:HIDDEN]
            embedded = inputs[HIDDEN:-1]
            cell = np.zeros_like(forget_gate)
            hidden[:] = 0
            scores_view = scores[::stride]
            for position, step_symbols in enumerate(
                symbols[::stride][:-MARGIN], -MARGIN
            ):
                embeddings.take(step_symbols, axis=1, out=embedded, mode="clip")
                np.tanh(np.matmul(weights, inputs, out=gates), out=gates)
                sigmoid_gates += 1
                cell *= forget_gate
                in_gate *= candidate
                cell += in_gate
                cell *= 0.5
                np.tanh(cell, out=hidden)
                hidden *= out_gate
                if position >= 0:
                    scores_view[position] += np.matmul(
                        output_weights, hidden, out=logits
                    )
        return scores


def _encode_characters(characters: np.ndarray) -> np.ndarray:
    """Keep ASCII but map digits to "0"; non-ASCII letters and non-letters get one symbol each."""
    symbols = characters.astype(np.uint8)
    non_ascii = np.flatnonzero(characters > 127)
    is_letter = np.strings.isalpha(characters[non_ascii].view("U1"))
    symbols[non_ascii] = np.where(is_letter, _FOREIGN_LETTER, _FOREIGN_SIGN)
    symbols[(symbols >= ord("0")) & (symbols <= ord("9"))] = ord("0")
    return symbols
