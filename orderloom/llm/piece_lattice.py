"""Subword segmentation using suffix-array matching and Viterbi decoding.

The text is indexed with a suffix array, which is binary-searched for every vocabulary piece. The
occurrences form the edges of a lattice, which are sorted by position and relaxed in that order.

For a unigram model, the encoding is the highest-scoring path, so an edge updates its end node if
it improves that node's score.

For a BPE model, scores are merge priorities, so the highest-scoring path is not the encoding.
Instead, it is the unique path on which adjacent pieces are compatible: encoding their
concatenation yields the same two pieces. An edge therefore updates its end node if it is
compatible with the last piece at its start node.
"""

from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from orderloom.llm.batches import sizes_to_offsets, concat_ranges
from orderloom.llm.piece_model import NO_MERGE_RANK, PieceModel, iter_merge_steps

# Below this many edges, checking them individually is cheaper than vectorizing.
_FEW_EDGES = 32


def segment(char_ids: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Return each encoded piece's end offset and id. Character id 0 is always an unknown piece."""
    starts, pieces = _find_edges(char_ids, model)
    n_nodes = len(char_ids) + 1
    end_counts = np.bincount(starts + model.lengths[pieces], minlength=n_nodes)
    is_cut = np.cumsum(np.bincount(starts + 1, minlength=n_nodes) - end_counts) == 0
    viterbi = _viterbi_unigram if model.is_unigram else _viterbi_bpe
    last_piece = viterbi(model.letter_ids[char_ids], starts, pieces, is_cut, model)

    is_boundary = is_cut.copy()
    cursors = np.flatnonzero(is_cut)[1:]
    while len(cursors):
        cursors = cursors - model.lengths[last_piece[cursors]]
        cursors = cursors[~is_cut[cursors]]
        is_boundary[cursors] = True
    piece_ends = np.flatnonzero(is_boundary)[1:]
    return piece_ends, last_piece[piece_ends]


def suffix_array(char_ids: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix offsets sorted by their first ``depth`` characters, using prefix doubling."""
    keys = _sliding_windows(char_ids, 4, ">u8").astype(np.uint64)
    prefix_len = 4
    while prefix_len < depth:
        ranks = np.unique(keys, return_inverse=True)[1] + 1
        keys = ranks << 32 | np.pad(ranks, (0, prefix_len))[prefix_len:]
        prefix_len *= 2
    return np.argsort(keys)


def _find_edges(
    char_ids: np.ndarray, model: PieceModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and piece id of every occurrence of a multi-character piece."""
    suffixes = suffix_array(char_ids, model.width)
    bytes_dtype = f"S{2 * model.width}"
    windows = _sliding_windows(char_ids, model.width, bytes_dtype)
    char_mask = np.arange(model.width) < model.lengths[model.merged][:, None]
    lower_keys, upper_keys = (
        np.where(char_mask, model.merged_letters, padding)
        .astype(">u2")
        .view(bytes_dtype)
        .ravel()
        for padding in (0, 0xFFFF)
    )
    lo = np.searchsorted(windows, lower_keys, "left", suffixes)
    counts = np.searchsorted(windows, upper_keys, "right", suffixes) - lo
    return suffixes.astype(np.int32)[concat_ranges(lo, counts)], np.repeat(
        model.merged, counts
    )


def _sliding_windows(char_ids: np.ndarray, width: int, dtype: str) -> np.ndarray:
    """Return overlapping ``width``-character windows as values that sort lexicographically."""
    return np.ndarray(
        len(char_ids), dtype, np.pad(char_ids, (0, width)).astype(">u2"), strides=2
    )


def _steps(
    starts: np.ndarray, ends: np.ndarray, is_cut: np.ndarray
) -> Iterator[np.ndarray]:
    """Batch edge indices by the distance from the preceding cut point to the edge's end.

    A cut point is a position that no edge crosses. The spans between cut points are independent,
    so they are all processed in lockstep.
    """
    depths = (
        ends
        - np.maximum.accumulate(np.arange(len(is_cut), dtype=np.int32) * is_cut)[starts]
    )
    by_depth = np.argsort(
        depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
    )
    return (
        by_depth[lo:hi] for lo, hi in pairwise(sizes_to_offsets(np.bincount(depths)))
    )


def _viterbi_unigram(
    singles: np.ndarray,
    starts: np.ndarray,
    pieces: np.ndarray,
    is_cut: np.ndarray,
    model: PieceModel,
) -> np.ndarray:
    """Return the last piece of the best path to each position, preferring the longest on ties."""
    starts = np.append(starts, np.arange(len(singles)))
    pieces = np.append(pieces, singles)
    ends = starts + model.lengths[pieces]
    best_score = np.zeros(len(is_cut))
    last_piece = np.full(len(is_cut), model.unknown, np.int32)
    for edges in _steps(starts, ends, is_cut):
        start = starts[edges]
        end = ends[edges]
        piece = pieces[edges]
        path_scores = (
            np.where(is_cut[start], 0, best_score[start]) + model.scores[piece]
        )
        order = np.lexsort((start, -path_scores, end))
        best = order[np.diff(end[order], prepend=0) > 0]
        best_score[end[best]], last_piece[end[best]] = path_scores[best], piece[best]
    return last_piece


def _viterbi_bpe(
    singles: np.ndarray,
    starts: np.ndarray,
    pieces: np.ndarray,
    is_cut: np.ndarray,
    model: PieceModel,
) -> np.ndarray:
    """Return the last piece of the BPE encoding of each prefix of the text."""

    @cache
    def can_follow(left: int, right: int) -> bool:
        pair = [model.spellings[left], model.spellings[right]]
        return list(iter_merge_steps("".join(pair), model.ranks))[-1][1] == pair

    # Exactly one piece is valid at each position. Default to the single-character piece, which
    # applies when no longer piece does.
    last_piece = np.append(np.int32(model.unknown), singles)
    ends = starts + model.lengths[pieces]
    for edges in _steps(starts, ends, is_cut):
        is_valid = is_cut[starts[edges]]
        left_ids = last_piece[starts[edges[~is_valid]]]
        right_ids = pieces[edges[~is_valid]]
        if len(edges) < _FEW_EDGES:
            is_valid[~is_valid] = list(
                map(can_follow, left_ids.tolist(), right_ids.tolist())
            )
        else:
            is_valid[~is_valid] = _can_follow(left_ids, right_ids, model)
        last_piece[ends[edges[is_valid]]] = pieces[edges[is_valid]]
    return last_piece


def _can_follow(
    left_ids: np.ndarray, right_ids: np.ndarray, model: PieceModel
) -> np.ndarray:
    """Return whether each pair of pieces is compatible under BPE.

    Both pieces' merges are replayed in rank order. A pair is incompatible if a merge across the
    boundary between them takes priority at any step.
    """
    pairs = pa.array(
        left_ids.astype(np.int64) * model.size + right_ids
    ).dictionary_encode()
    left, right = np.multiply(
        np.divmod(pairs.dictionary.to_numpy(), model.size), model.width
    )
    pending = np.arange(len(left))
    is_compatible = np.ones(len(left), bool)
    while len(pending):
        left_rank = model.step_ranks.take(left)
        right_rank = model.step_ranks.take(right)
        cross_rank = model.pair_ranks(
            model.last_parts.take(left), model.first_parts.take(right)
        )
        # On equal ranks, the leftmost merge is applied first.
        merges_across = (cross_rank < left_rank) & (cross_rank <= right_rank)
        is_compatible[pending[merges_across]] = False
        is_active = ~merges_across & (np.minimum(left_rank, right_rank) < NO_MERGE_RANK)
        advance_left = left_rank <= right_rank
        left = left + advance_left
        right = right + ~advance_left
        pending = pending[is_active]
        left = left[is_active]
        right = right[is_active]
    return is_compatible[pairs.indices.to_numpy()]
