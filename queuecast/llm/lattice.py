"""Word probabilities under a unigram model of subword pieces, marginalised over all segmentations.

See Kudo, "Subword Regularization", 2018. Words are encoded as UTF-8 with one leading space. Every single byte is a
piece, so every word has a segmentation.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece

from queuecast.llm.tasks import to_offsets_and_bytes
from queuecast.llm.tokenizing import TokenizerFile

WORD_START = "▁"


class PieceModel(NamedTuple):
    """Piece byte strings (``spellings``) and their ``probabilities``, followed by the end-of-text probability."""

    spellings: list[bytes]
    probabilities: np.ndarray

    @classmethod
    def from_weights(cls, weights: Mapping[bytes, float]) -> PieceModel:
        """Build a model by normalising the weights of the pieces that can occur in lower-case words.

        Missing single bytes get the minimum weight, and the end-of-text token gets the mean weight.
        """
        valid_weights = {
            piece: weight
            for piece, weight in weights.items()
            if piece == b" " or piece.lower().split() == [piece.removeprefix(b" ")]
        }
        all_weights = (
            dict.fromkeys(
                (bytes([byte]) for byte in range(256)), min(valid_weights.values())
            )
            | valid_weights
        )
        values = np.array(
            [*all_weights.values(), np.mean(list(valid_weights.values()))]
        )
        return cls(list(all_weights), values / values.sum())

    @classmethod
    def from_sentencepiece(cls, tokenizer_file: TokenizerFile) -> PieceModel:
        """Build a model from the pieces and scores of a SentencePiece file.

        In a unigram file the scores are log probabilities. In a BPE file they are integers that only rank the
        pieces, and are converted to weights using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(
            model_proto=tokenizer_file.content
        )
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = [
            i
            for i in range(len(processor))
            if not any(is_special(i) for is_special in special_checks)
        ]
        scores = np.array(processor.get_score(ids))
        ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
        weights = (
            1 / ranks if np.array_equal(scores, np.rint(scores)) else np.exp(scores)
        )
        pieces = (
            piece.replace(WORD_START, " ").encode()
            for piece in processor.id_to_piece(ids)
        )
        return cls.from_weights(dict(zip(pieces, weights)))


class Lattice:
    """Runs the forward and backward passes, vectorised across words, one byte position at a time."""

    def __init__(self, model: PieceModel):
        self._end = len(model.spellings)
        self._no_piece = self._end + 1
        self._log_weights = np.append(np.log(model.probabilities), -np.inf)
        # Number the trie nodes by prefix length, then lexicographically, so that the edge keys are in ascending order.
        prefixes = {
            piece[:n] for piece in model.spellings for n in range(len(piece) + 1)
        }
        nodes = {
            prefix: node_id
            for node_id, prefix in enumerate(
                sorted(prefixes, key=lambda p: (len(p), p))
            )
        }
        self._edges = np.array(
            [
                nodes[prefix[:-1]] * 256 + prefix[-1] if prefix else -1
                for prefix in nodes
            ]
        )
        self._piece_at = np.full(len(nodes), self._no_piece, np.int32)
        self._piece_at[[nodes[piece] for piece in model.spellings]] = np.arange(
            self._end
        )

    def log_probabilities(self, words: pa.Array) -> np.ndarray:
        """Return the natural log of each word's marginal probability. The empty word is the end-of-text token."""
        buffer = _WordBuffer(words)
        forward = self._forward(buffer, self._pieces(buffer.data))
        return np.where(
            buffer.is_end, self._log_weights[self._end], forward[buffer.lasts]
        )

    def expected_counts(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece and of the end-of-text token, given the word ``counts``."""
        buffer = _WordBuffer(words)
        pieces = self._pieces(buffer.data)
        forward = self._forward(buffer, pieces)
        # Propagate counts backwards from the end of each word, splitting them among pieces by posterior probability.
        node_counts = np.zeros(len(forward))
        edge_counts = np.zeros(pieces.shape)
        node_counts[buffer.lasts] = np.where(buffer.is_end, 0, counts)
        for ends, origins in buffer.steps(len(pieces), backwards=True):
            log_weights = self._log_weights[pieces[: len(origins), ends]]
            step_counts = (
                np.exp(forward[origins] + log_weights - forward[ends])
                * node_counts[ends]
            )
            node_counts[origins] += step_counts
            edge_counts[: len(origins), ends] = step_counts
        totals = np.bincount(pieces.ravel(), edge_counts.ravel(), self._no_piece + 1)
        return np.append(totals[: self._end], counts[buffer.is_end].sum())

    def _pieces(self, data: np.ndarray) -> np.ndarray:
        """Return, at ``[n, i]``, the id of the ``n + 1``-byte piece ending at byte ``i``. Pieces never span words."""
        by_length = []
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        while len(positions):
            keys = nodes * 256 + data[positions]
            nodes = np.searchsorted(self._edges, keys)
            has_edge = self._edges.take(nodes, mode="clip") == keys
            positions = positions[has_edge]
            nodes = nodes[has_edge]
            by_length.append(np.full(len(data), self._no_piece, np.int32))
            by_length[-1][positions] = self._piece_at[nodes]
            has_next = positions + 1 < len(data)
            positions = positions[has_next] + 1
            nodes = nodes[has_next]
        return np.stack(by_length)

    def _forward(self, buffer: _WordBuffer, pieces: np.ndarray) -> np.ndarray:
        """Return, for each byte, the log probability of the word prefix ending at that byte."""
        forward = np.zeros(len(buffer.data))
        for ends, origins in buffer.steps(len(pieces)):
            forward[ends] = np.logaddexp.reduce(
                forward[origins] + self._log_weights[pieces[: len(origins), ends]]
            )
        return forward


class _WordBuffer:
    """Words packed into one byte array, each after two spaces: a slot for its empty prefix, then its leading space."""

    def __init__(self, words: pa.Array):
        offsets, data = to_offsets_and_bytes(words)
        self.data = np.insert(data, np.repeat(offsets[:-1], 2), ord(" "))
        starts = offsets[:-1] + 2 * np.arange(len(words))
        lengths = np.diff(offsets) + 1
        self.lasts = starts + lengths
        self.is_end = lengths == 1
        self._starts_longest_first = starts[np.argsort(-lengths, kind="stable")]
        self._n_reaching = np.cumsum(np.bincount(lengths)[::-1])[::-1]

    def steps(
        self, max_piece_length: int, backwards: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(ends, origins)`` buffer indices for each byte position within a word.

        ``ends`` holds that byte for every word long enough, and ``origins`` the byte before each piece ending there.
        """
        piece_lengths = np.arange(1, max_piece_length + 1)[:, None]
        for position in range(1, len(self._n_reaching))[:: -1 if backwards else 1]:
            ends = self._starts_longest_first[: self._n_reaching[position]] + position
            yield ends, ends - piece_lengths[:position]
