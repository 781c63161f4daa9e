"""SentencePiece lattice construction and n-best path search over a block of texts.

The forward Viterbi pass computes each node's best score from the start. This is an exact heuristic
for a backward A* search, which therefore completes paths in score order (Nagata, 1994).

If no piece can span two adjacent bytes, every path passes through that boundary. Texts are split
into segments at these boundaries, and the forward pass runs once per distinct segment in a block.
Scores are fixed-point integers, so equal paths tie exactly and the search can complete one of them
without expanding the others.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from itertools import count, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from coinsift.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    segment_ids,
    positions_in_segment,
    run_offsets,
    to_binary,
)

SCORE_UNIT = 2.0**-24

# SentencePiece's whitespace marker, its surface form for the unknown piece, and its penalty for an
# out-of-vocabulary character, relative to the lowest piece score.
_SPACE = "▁"
_UNKNOWN = " ⁇ "
_UNKNOWN_PENALTY = 10.0

# This byte never occurs in UTF-8, so no piece can span it.
_SEPARATOR = b"\xff"


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


class Vocabulary:
    """The pieces of a SentencePiece model, with their bytes and scores.

    A unigram model's scores are log-probabilities and are used directly. A BPE model stores only
    integer merge ranks, so its pieces are assigned Zipfian probabilities in id order.
    """

    def __init__(self, model: bytes) -> None:
        self._model = model = SentencePieceProcessor(model_proto=model)
        surfaces = []
        normal_ids = []
        self._byte_ids = np.full(256, -1, np.int32)
        for piece_id in range(model.vocab_size()):
            surface = model.id_to_piece(piece_id).replace(_SPACE, " ").encode()
            if model.is_byte(piece_id):
                surface = bytes([int(surface[1:-1], 16)])
                self._byte_ids[surface[0]] = piece_id
            elif model.is_unknown(piece_id) or model.is_control(piece_id):
                surface = _UNKNOWN.encode() if model.is_unknown(piece_id) else b""
            elif not model.is_unused(piece_id):
                normal_ids.append(piece_id)
            surfaces.append(surface)
        self._surfaces = pa.array(surfaces)
        self.scores = self._fixed_point_scores(normal_ids)
        self._index({surfaces[piece_id]: piece_id for piece_id in normal_ids})

    def _fixed_point_scores(self, normal_ids: list[int]) -> np.ndarray:
        piece_scores = np.array(
            [self._model.get_score(piece_id) for piece_id in normal_ids]
        )
        if (piece_scores == piece_scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
            piece_scores = np.log(zipf_weights / zipf_weights.sum())
        scores = np.full(
            self._model.vocab_size(), piece_scores.min() - _UNKNOWN_PENALTY
        )
        scores[normal_ids] = piece_scores
        return (scores / SCORE_UNIT).round().astype(np.int64)

    def _index(self, pieces: dict[bytes, int]) -> None:
        """Build a byte-level trie and record which adjacent byte pairs can occur within a piece."""
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self._piece_at = np.array(
            [pieces.get(prefix, -1) for prefix in prefixes], np.int32
        )
        self._trie = np.zeros((len(states), 256), np.min_scalar_type(len(states)))
        self._spanned = np.tile(_is_continuation_byte(np.arange(256)), (256, 1))
        for prefix in prefixes[1:]:
            self._trie[states[prefix[:-1]], prefix[-1]] = states[prefix]
            if len(prefix) > 1:
                self._spanned[prefix[-2], prefix[-1]] = True

    def segments(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        """Normalise and split `texts`. Return the segments and each text's offset into them."""
        normalized = [
            self._model.normalize(text).replace(_SPACE, " ") for text in texts
        ]
        data, offsets = from_binary(pa.array(normalized, pa.string()), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._spanned[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary(data, boundaries), boundaries.searchsorted(offsets)

    def edges(self, data: np.ndarray) -> list[np.ndarray]:
        """Return the start, end and id of every piece matched in `data`.

        Out-of-vocabulary characters use byte fallback if available, otherwise the unknown piece.
        """
        char_starts = np.flatnonzero(~_is_continuation_byte(data)).astype(np.int32)
        starts, state, matches = char_starts, 0, []
        for length in count(1):
            state = self._trie[state, data[starts + length - 1]]
            starts = starts[state > 0]
            state = state[state > 0]
            ids = self._piece_at[state]
            matches.append((starts[ids >= 0], starts[ids >= 0] + length, ids[ids >= 0]))
            if not len(starts):
                break
        char_ends = np.zeros(len(data), np.int32)
        char_ends[char_starts[:-1]] = char_starts[1:]
        is_known = data == _SEPARATOR[0]
        for start, end, _ in matches[:4]:
            is_known[start[char_ends[start] == end]] = True
        if self._byte_ids.min() < 0:
            unknown = char_starts[~is_known[char_starts]]
            matches.append(
                (
                    unknown,
                    char_ends[unknown],
                    np.full_like(unknown, self._model.unk_id()),
                )
            )
        else:
            widths = np.diff(char_starts, append=len(data))
            unknown = np.flatnonzero(np.repeat(~is_known[char_starts], widths)).astype(
                np.int32
            )
            matches.append((unknown, unknown + 1, self._byte_ids[data[unknown]]))
        return [np.concatenate(column) for column in zip(*matches, strict=True)]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to UTF-8 bytes. Invalid ids decode as the unknown piece."""
        flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._model.unk_id(),
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        pieces = pa.ListArray.from_arrays(
            offsets, self._surfaces.take(flat_ids), mask=ids.is_null()
        )
        texts = pc.binary_join(pieces, b"")
        if not self._model.normalize("a").startswith(_SPACE):
            return texts
        without_dummy_prefix = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), without_dummy_prefix, texts)


class Lattice:
    """All tokenisations of the given segments. Nodes are byte offsets; edges are sorted by end."""

    def __init__(self, vocabulary: Vocabulary, segments: pa.Array) -> None:
        separated = pc.binary_join_element_wise(segments, b"", _SEPARATOR)
        data, offsets = from_binary(separated, np.uint8)
        self._depth = positions_in_segment(offsets)
        self._last = offsets[1:] - 1
        start, end, piece = vocabulary.edges(data)
        by_end = end.argsort(kind="stable")
        self._start = start[by_end]
        end = end[by_end]
        self._piece = piece[by_end]
        self._into = lengths_to_offsets(np.bincount(end, minlength=len(data)))
        self._score = vocabulary.scores[self._piece]
        self._forward = self._viterbi(end)
        self.best_scores = self._forward[self._last]

        loss = self._forward[end] - self._forward[self._start] - self._score
        on_path = self._best_edges(end, loss)
        node_segments = segment_ids(offsets)
        path_offsets = end[on_path].searchsorted(offsets)
        self.best_ids = pa.ListArray.from_arrays(path_offsets, self._piece[on_path])

        # The second-best path deviates from the best once, rejoining it through a sidetrack edge.
        is_path_node = np.zeros(len(data), bool)
        is_path_node[end[on_path]] = True
        is_sidetrack = is_path_node[end] & ~on_path
        self.regrets = np.full(len(segments), np.iinfo(np.int64).max)
        np.minimum.at(
            self.regrets, node_segments[end[is_sidetrack]], loss[is_sidetrack]
        )

    def _viterbi(self, end: np.ndarray) -> np.ndarray:
        """Compute each node's best score from its segment's start, batching edges by depth."""
        forward = np.where(self._depth == 0, 0, np.iinfo(np.int64).min)
        depth = self._depth.astype(np.min_scalar_type(self._depth.max(initial=0)))[end]
        by_depth = depth.argsort(kind="stable")
        for first, stop in pairwise(run_offsets(depth[by_depth])):
            edges = by_depth[first:stop]
            np.maximum.at(
                forward, end[edges], forward[self._start[edges]] + self._score[edges]
            )
        return forward

    def _best_edges(self, end: np.ndarray, loss: np.ndarray) -> np.ndarray:
        backpointers = np.zeros(len(self._depth), np.int64)
        backpointers[end[loss == 0]] = np.flatnonzero(loss == 0)
        on_path = np.zeros(len(end), bool)
        nodes = self._last
        while len(nodes := nodes[self._depth[nodes] > 0]):
            on_path[backpointers[nodes]] = True
            nodes = self._start[backpointers[nodes]]
        return on_path

    def paths(self, segments: Sequence[int]) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield (score, ids per segment) for each path through consecutive `segments`, best first.

        A partial path's priority is its backward score plus the forward score of its current node.
        Ties go to the path nearest the start.
        """
        prefix_scores = lengths_to_offsets(self.best_scores[segments]).tolist()
        heap = [(-prefix_scores[-1], len(segments), 0, 0, 0, None)]
        tie_breaker = count(1)
        while heap:
            _, segment_idx, node, _, suffix_score, suffix = heappop(heap)
            if segment_idx == len(segments) or self._depth[node] == 0:
                if segment_idx == 0:
                    yield suffix_score, _backtrack(suffix, len(segments))
                    continue
                segment_idx, node = (
                    segment_idx - 1,
                    self._last[segments[segment_idx - 1]],
                )
            edges = slice(self._into[node], self._into[node + 1])
            starts, scores = self._start[edges], self._score[edges] + suffix_score
            priorities = scores + self._forward[starts] + prefix_scores[segment_idx]
            expansions = (
                column.tolist()
                for column in (priorities, starts, scores, self._piece[edges])
            )
            for priority, start, score, piece in zip(*expansions, strict=True):
                heappush(
                    heap,
                    (
                        -priority,
                        segment_idx,
                        start,
                        next(tie_breaker),
                        score,
                        (segment_idx, piece, suffix),
                    ),
                )


def _backtrack(path: tuple | None, num_segments: int) -> list[list[int]]:
    ids = [[] for _ in range(num_segments)]
    while path:
        segment_idx, piece, path = path
        ids[segment_idx].append(piece)
    return ids


def find_n_best(
    vocabulary: Vocabulary, texts: Sequence[str], n: int
) -> Iterator[tuple[int, int, float, np.ndarray]]:
    """Yield (text index, rank, score, ids) for up to `n` best segmentations of each text.

    Only the `n` - 1 segments with the smallest regret (the gap between their two best scores) are
    searched. They alone produce `n` paths at least as good as any that deviates from the Viterbi
    path elsewhere.
    """
    segments, offsets = vocabulary.segments(texts)
    encoded = segments.dictionary_encode()
    lattice = Lattice(vocabulary, encoded.dictionary)
    codes = encoded.indices.to_numpy()
    viterbi = lattice.best_ids.take(codes)
    ids = viterbi.values.to_numpy()
    id_offsets = viterbi.offsets.to_numpy()
    regrets = lattice.regrets[codes]
    for text_idx, (first, stop) in enumerate(pairwise(offsets)):
        candidates = first + np.sort(
            regrets[first:stop].argsort(kind="stable")[: n - 1]
        )
        fixed_ranges = zip([first, *candidates + 1], [*candidates, stop], strict=True)
        fixed_ids = [
            ids[id_offsets[start] : id_offsets[end]] for start, end in fixed_ranges
        ]
        fixed_score = np.delete(
            lattice.best_scores[codes[first:stop]], candidates - first
        ).sum()
        for rank, (score, candidate_ids) in enumerate(
            islice(lattice.paths(codes[candidates]), n), 1
        ):
            parts = [
                part
                for pair in zip(candidate_ids, fixed_ids[1:], strict=True)
                for part in pair
            ]
            path = np.concatenate([fixed_ids[0], *parts], dtype=np.int32)
            yield text_idx, rank, (fixed_score + score) * SCORE_UNIT, path
