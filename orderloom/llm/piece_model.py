"""Lookup tables for encoding and decoding, built from a SentencePiece model file."""

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

SPACE_MARKER = "▁"
NO_MERGE_RANK = np.iinfo(np.int32).max

# Detects whether a model normalizes its input: any normalization would change this text.
_NORMALIZATION_PROBE = "  A\tﬁ１é \n "


class PieceModel:
    """A unigram or BPE model that adds a dummy prefix to each text.

    Piece strings use plain spaces instead of the space marker. ``normalizer`` is None if the model
    does not normalize text. A unigram model has ``scores``. In a BPE model, a piece's rank is its
    merge priority, lowest first. For each piece and each step of its merge sequence,
    ``step_ranks`` holds the rank of the next merge, and ``first_parts`` and ``last_parts`` hold
    the leftmost and rightmost pieces at that step.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.size, self.unknown = len(ids), model.unk_id()
        self.spellings = [
            model.id_to_piece(piece).replace(SPACE_MARKER, " ") for piece in ids
        ]
        self.byte_ids = np.int32(
            [model.piece_to_id(f"<0x{code:02X}>") for code in range(256)]
        )
        self.is_control = np.array(model.is_control(list(ids)))
        special_ids = {self.unknown, *self.byte_ids, *np.flatnonzero(self.is_control)}
        vocab = {
            self.spellings[piece]: piece for piece in ids if piece not in special_ids
        }
        _validate_model(model, vocab, path)

        self.is_unigram = _is_unigram(model)
        self.has_byte_fallback = model.is_byte(int(self.byte_ids[0]))
        is_identity = model.normalize(
            _NORMALIZATION_PROBE
        ) == f" {_NORMALIZATION_PROBE}".replace(" ", SPACE_MARKER)
        self.normalizer = None if is_identity else model
        self.width = max(map(len, vocab))
        self.lengths = np.ones(self.size, np.int32)
        if self.is_unigram:
            self.scores = np.array(model.get_score(list(ids)))
            self.lengths[list(vocab.values())] = list(map(len, vocab))
        else:
            costs = np.negative(model.get_score(list(vocab.values())))
            self.ranks = dict(
                zip(vocab, np.unique(costs, return_inverse=True)[1].tolist())
            )
            self._index_merges(vocab)
            self._index_pairs(vocab)
        self._index_characters(vocab)
        self._index_surfaces(model, vocab)

    def pair_ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of pieces, or ``NO_MERGE_RANK`` if it has none."""
        keys = left_ids.astype(np.int64) * self.size + right_ids
        indices = np.searchsorted(self._pair_keys, keys).clip(
            max=len(self._pair_keys) - 1
        )
        return np.where(
            self._pair_keys[indices] == keys, self._pair_ranks[indices], NO_MERGE_RANK
        )

    def _index_characters(self, vocab: Mapping[str, int]) -> None:
        """Build ``letters``, which maps code points to 1-based character ids, or 0 if unknown.

        ``merged`` lists the multi-character pieces that can appear in an encoding.
        """
        chars = [token for token in vocab if len(token) == 1]
        self.letters = np.zeros(0x110000, np.uint16)
        self.letters[list(map(ord, chars))] = np.arange(1, len(chars) + 1)
        self.letter_ids = np.int32([self.unknown, *(vocab[char] for char in chars)])
        self.merged = np.flatnonzero(self.lengths > 1).astype(np.int32)
        codes = np.array(
            [self.spellings[piece] for piece in self.merged], f"<U{self.width}"
        )
        self.merged_letters = self.letters[codes.view("<u4").reshape(-1, self.width)]

    def _index_merges(self, vocab: Mapping[str, int]) -> None:
        """Replay each piece's merges, and record the steps and lengths of reachable pieces."""
        steps = np.zeros((3, self.size, self.width), np.int32)
        for token, piece in vocab.items():
            states = iter_merge_steps(token, self.ranks)
            history = [
                (rank, vocab[parts[0]], vocab[parts[-1]]) for rank, parts in states
            ]
            if len(history) == len(token):
                steps[:, piece, : len(history)] = list(zip(*history))
                self.lengths[piece] = len(token)
        self.step_ranks, self.first_parts, self.last_parts = steps

    def _index_pairs(self, vocab: Mapping[str, int]) -> None:
        pairs = sorted(
            (vocab[token[:split]] * self.size + vocab[token[split:]], rank)
            for token, rank in self.ranks.items()
            for split in range(1, len(token))
            if token[:split] in vocab and token[split:] in vocab
        )
        self._pair_keys, self._pair_ranks = map(np.array, zip(*pairs))

    def _index_surfaces(
        self, model: SentencePieceProcessor, vocab: Mapping[str, int]
    ) -> None:
        """Build the id-to-bytes decoding table, with start-of-text forms offset by ``size``."""
        inner = {piece: token.encode() for token, piece in vocab.items()}
        leading = {
            piece: surface.removeprefix(b" ") for piece, surface in inner.items()
        }
        special = {piece: bytes([code]) for code, piece in enumerate(self.byte_ids)}
        special[self.unknown] = model.decode([self.unknown]).encode()
        tables = (inner | special, leading | special)
        ids = range(self.size)
        self.surfaces = pa.array(
            [table.get(piece, b"") for table in tables for piece in ids]
        )


def iter_merge_steps(
    text: str, ranks: Mapping[str, int]
) -> Iterator[tuple[int, list[str]]]:
    """Yield the next merge's rank and the current parts at each BPE step of a short text."""
    parts = list(text)
    while True:
        pair_ranks = [
            ranks.get(left + right, NO_MERGE_RANK) for left, right in pairwise(parts)
        ]
        rank = min(pair_ranks, default=NO_MERGE_RANK)
        yield rank, parts
        if rank == NO_MERGE_RANK:
            return
        pos = pair_ranks.index(rank)
        parts = [*parts[:pos], parts[pos] + parts[pos + 1], *parts[pos + 2 :]]


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which no other model type supports."""
    try:
        return bool(model.nbest_encode_as_ids("a", 1))
    except RuntimeError:
        return False


def _validate_model(
    model: SentencePieceProcessor, vocab: Mapping[str, int], path: str
) -> None:
    scores = model.get_score(list(vocab.values()))
    requirements = {
        "be a unigram or BPE model": _is_unigram(model)
        or all(map(float.is_integer, scores)),
        "add a dummy prefix": model.normalize("a").startswith(SPACE_MARKER)
        and " " in vocab,
        "have no unused pieces": not any(model.is_unused(list(vocab.values()))),
        "keep pieces within words": all(
            " " not in token.lstrip(" ") for token in vocab
        ),
        "have a piece for every character it merges": set("".join(vocab))
        <= vocab.keys(),
    }
    for requirement, is_met in requirements.items():
        if not is_met:
            raise ValueError(f"{path} must {requirement}")
