"""An array-backed SentencePiece vocabulary, with a trie for vectorised piece lookup across a batch of words."""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from spendprint.llm.text_arrays import Ragged

SPACE = ord(" ")

# SentencePiece's whitespace marker, and its unknown-character penalty relative to the lowest piece score.
_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0
_NO_PIECE = -1


class Vocabulary:
    """A model's pieces as byte strings, with ``scores`` indexed by piece id.

    Scores are log-probabilities. BPE models store ranks instead, which cannot be meaningfully summed,
    so their pieces are assigned Zipf probabilities in vocabulary order.

    BPE merges depend on context, so per-piece scores alone cannot reproduce them. With ``follow_model``,
    pieces that deviate from the model's own segmentation are penalised enough for that segmentation to
    rank first. Words that do not round-trip through the model are not penalised.

    The model must have byte fallback for out-of-vocabulary characters, and no piece may extend
    from a word into the spaces after it.
    """

    def __init__(self, model: bytes, follow_model: bool = False) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        self._followed = processor if follow_model else None
        self.ids: dict[bytes, int] = {}
        self.byte_ids = np.full(256, _NO_PIECE)
        surfaces = [b""] * len(processor)
        for piece_id, piece in enumerate(
            map(processor.id_to_piece, range(len(processor)))
        ):
            if processor.is_byte(piece_id):
                surfaces[piece_id] = bytes([int(piece.strip("<>"), 16)])
                self.byte_ids[surfaces[piece_id][0]] = piece_id
            elif not any(
                test(piece_id)
                for test in (
                    processor.is_control,
                    processor.is_unknown,
                    processor.is_unused,
                )
            ):
                surfaces[piece_id] = piece.replace(_SPACE_MARK, " ").encode()
                self.ids[surfaces[piece_id]] = piece_id
        if _NO_PIECE in self.byte_ids or any(
            re.search(b"[^ ] ", surface) for surface in self.ids
        ):
            raise ValueError(
                "The model must have byte fallback, and pieces that stay within a word"
            )

        scores = np.array(list(map(processor.get_score, range(len(processor)))))
        self.scores = (
            _compute_zipf_scores(len(scores))
            if np.array_equal(scores, scores.round())
            else scores
        )
        self.scores[self.byte_ids] = self.scores.min() - _UNKNOWN_PENALTY
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._trie = _Trie(list(self.ids), list(self.ids.values()))

    def occurrences(self, words: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of each piece match within a word, with byte fallback for unknown characters."""
        data = words.values
        matches_by_length = self._trie.matches(
            data, limits=np.repeat(words.bounds[1:], words.sizes)
        )
        starts, ends, ids = map(np.concatenate, zip(*matches_by_length))
        char_index = np.cumsum(data & 0xC0 != 0x80)
        has_piece = np.zeros(len(data) + 1, bool)
        has_piece[char_index[starts[char_index[starts] == char_index[ends - 1]]]] = True
        fallback = np.flatnonzero(~has_piece[char_index])
        return (
            np.append(starts, fallback),
            np.append(ends, fallback + 1),
            np.append(ids, self.byte_ids[data[fallback]]),
        )

    def edge_scores(
        self, words: Ragged, starts: np.ndarray, ends: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return the score of each match that :meth:`occurrences` found in ``words``."""
        if self._followed is None:
            return self.scores[ids]
        return (
            self.scores[ids]
            + self._departs(words, ends, ids) * (ends - starts) * self.scores.min()
        )

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of ids to bytes, stripping the leading space added by encoding. Control ids are ignored."""
        pieces = Ragged.of_texts(self._surfaces.take(ids.values))
        texts = Ragged(pieces.values, pieces.bounds[ids.bounds]).to_binary()
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        )

    def _departs(self, words: Ragged, ends: np.ndarray, ids: np.ndarray) -> np.ndarray:
        # Strip each word's leading space, since the model adds it back when producing the reference encoding.
        texts = pc.binary_replace_slice(words.to_binary(), 0, 1, "")
        ref = Ragged.of_lists(
            pa.array(
                self._followed.encode(texts.to_pylist(), num_threads=1),
                pa.list_(pa.int32()),
            )
        )
        round_trips = pc.equal(self.decode(ref), texts).to_numpy(
            zero_copy_only=False
        ) & (ref.sizes > 0)

        ref_ids = ref.values[np.repeat(round_trips, ref.sizes)]
        in_round_trip_word = np.repeat(round_trips, words.sizes)
        ref_ends = np.cumsum(pc.binary_length(self._surfaces).to_numpy()[ref_ids])
        ref_id_by_end = np.full(len(words.values), _NO_PIECE)
        ref_id_by_end[np.flatnonzero(in_round_trip_word)[ref_ends - 1]] = ref_ids
        return in_round_trip_word[ends - 1] & (ref_id_by_end[ends - 1] != ids)


def _compute_zipf_scores(n_pieces: int) -> np.ndarray:
    """Return Zipf log-probabilities, rounded to float32 like stored scores so that their float64 sums are exact."""
    weights = 1 / np.arange(1, n_pieces + 1)
    return np.log(weights / weights.sum()).astype(np.float32).astype(float)


class _Trie:
    """A bitmap trie. Nodes are numbered breadth-first, so each child's index follows from its parent's bitmap."""

    def __init__(self, surfaces: Sequence[bytes], ids: Sequence[int]) -> None:
        prefixes = {
            surface[:end] for surface in surfaces for end in range(len(surface) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda text: (len(text), text))
            )
        }
        self._ids = np.full(len(nodes), _NO_PIECE, np.int32)
        self._ids[[nodes[surface] for surface in surfaces]] = ids

        transitions = np.array(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in nodes if prefix],
            np.uint32,
        )
        self._bitmaps = np.zeros(len(nodes) * 8, np.uint32)
        np.bitwise_or.at(self._bitmaps, transitions >> 5, 1 << (transitions & 31))
        self._first_children = 1 + np.cumulative_sum(
            np.bitwise_count(self._bitmaps), dtype="u4", include_initial=True
        )

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse the trie from all offsets at once, each up to its limit, yielding matches by increasing length."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.uint32)
        length = 0
        while True:
            transitions = nodes * 256 + data.take(starts + length)
            slots = (transitions >> 5).astype(np.intp)
            bits = 1 << (transitions & 31)
            bitmaps = self._bitmaps.take(slots)
            nodes = (
                self._first_children.take(slots)
                + np.bitwise_count(bitmaps & (bits - 1))
            ) * (bitmaps & bits > 0)
            length += 1
            ids = self._ids.take(nodes)
            matched = np.flatnonzero(ids != _NO_PIECE)
            yield starts[matched], starts[matched] + length, ids[matched]
            active = np.flatnonzero(
                (nodes > 0) & (starts + length < limits.take(starts))
            )
            if not len(active):
                return
            starts, nodes = starts[active], nodes[active]
