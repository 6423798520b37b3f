"""Tokenization, feature extraction and skip-edge construction for PII tagging."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.batches import PUNCTUATION, split_words
from orderloom.llm.pii_patterns import Span
from orderloom.llm.skip_chain import FREE, NO_FEATURE, FactorGraph

LABELS = ("other", "name", "secret", "account", "phone", "card")

# Groups of cue words that may precede PII, and filler words allowed between a cue and its value.
_CUES = (
    "mr mrs ms dr prof herr frau mme mlle monsieur madame sr sra señor señora",
    "name surname firstname lastname nachname vorname prénom apellido",
    "password passwd pwd passphrase passwort contraseña",
    "token key apikey secret bearer",
    "account acct iban passport konto",
    "ssn",
)
_FILLERS = "is was number no nr id"

# Cue ids start at 1. The id after the last group marks names that appear in an email address.
_ADDRESS, _FILLER = len(_CUES) + 1, len(_CUES) + 2
_CUE_WORDS = {
    word: cue for cue, words in enumerate(_CUES, start=1) for word in words.split()
}
_CUE_WORDS |= dict.fromkeys(_FILLERS.split(), _FILLER)

_LOWER, _TITLE, _UPPER, _SMALL_NUMBER, _NUMBER, _LONG_NUMBER, _CODE, _LONG_CODE = (
    _SHAPES
) = range(8)
_SPACE, _HYPHEN, _DOT, _ASSIGNMENT, _BREAK = _GAPS = range(5)
_TEMPLATE_COUNT = 4

FEATURE_COUNT = (_TEMPLATE_COUNT + 1) * _FILLER * len(_GAPS) * len(_SHAPES)

# ASCII character classes as bit flags. A token's or gap's flags are the bitwise OR over its bytes.
_DIGIT, _LETTER, _DASH, _POINT, _EQUALS, _STOP = (1 << bit for bit in range(6))
_BYTE_CLASSES = {
    **dict.fromkeys(range(256), _LETTER),
    **dict.fromkeys(PUNCTUATION, _STOP),
    **dict.fromkeys(b"0123456789", _DIGIT),
    **dict.fromkeys(b" \t\"'", 0),
    **dict.fromkeys(b"-", _DASH),
    **dict.fromkeys(b".", _POINT),
    **dict.fromkeys(b":=", _EQUALS),
}


class TokenBatch:
    """The alphanumeric tokens of a batch of texts."""

    def __init__(self, texts: pa.Array):
        # Typographic quotes and dashes also delimit words. Three ASCII quotes keep the byte length.
        normalized = pc.replace_substring_regex(texts, "[\u2000-\u206f]", "'''")
        self._texts = texts
        self._words = split_words(normalized, PUNCTUATION, lower=False)
        self._starts, self._ends = self._words.edges[::2], self._words.edges[1::2]
        self._text_of = np.repeat(np.arange(len(texts)), self._words.counts())
        self._strings = self._words.strings()
        self._lowered = pc.utf8_lower(self._strings)
        class_table = bytes(_BYTE_CLASSES[byte] for byte in range(256))
        flags = np.frombuffer(self._words.data.translate(class_table), np.uint8)
        flags = np.bitwise_or.reduceat(flags, self._words.edges)
        self._shapes = self._shapes_of(flags[::2])
        self._gaps = self._gaps_of(np.roll(flags[1::2], 1))

    def labels(self, spans: Sequence[Sequence[Span]], default: int = 0) -> np.ndarray:
        """Convert each text's spans to token labels. Kinds not in ``LABELS`` map to ``other``."""
        labels = np.full(len(self._starts), default)
        for row, row_spans in enumerate(spans):
            byte_offsets = self._character_places(row) if row_spans else None
            for start, end, kind in row_spans:
                first = (
                    np.searchsorted(self._words.edges, byte_offsets[start], "right")
                    // 2
                )
                last = (np.searchsorted(self._words.edges, byte_offsets[end]) + 1) // 2
                labels[first:last] = LABELS.index(kind) if kind in LABELS else 0
        return labels

    def spans(self, labels: np.ndarray) -> Iterator[tuple[int, Span]]:
        """Yield the row index and span for each run of adjacent tokens with the same PII label."""
        continues_span = (labels == np.roll(labels, 1)) & (self._gaps <= _HYPHEN)
        first_tokens = np.flatnonzero((labels > 0) & ~continues_span)
        last_tokens = np.flatnonzero((labels > 0) & ~np.roll(continues_span, -1))
        rows = self._text_of[first_tokens]
        byte_offsets = {row: self._character_places(row) for row in np.unique(rows)}
        for row, first, last in zip(rows, first_tokens, last_tokens):
            start, end = np.searchsorted(
                byte_offsets[row], [self._starts[first], self._ends[last]]
            )
            yield row, Span(int(start), int(end), LABELS[labels[first]])

    def graph(self, known_spans: Sequence[Sequence[Span]]) -> FactorGraph:
        """Build the factor graph, clamping the tokens inside ``known_spans``."""
        shapes = self._shapes
        gaps = self._gaps
        clamped = self.labels(known_spans, FREE)
        cue_indices = pc.index_in(
            self._lowered, pa.array(_CUE_WORDS, self._lowered.type)
        )
        cues = np.array([*_CUE_WORDS.values(), 0], np.int16)[
            cue_indices.fill_null(-1).to_numpy()
        ]
        is_filler = cues == _FILLER
        reachable = gaps != _BREAK

        # A cue applies to the next token, skipping fillers, and extends to tokens of the same shape.
        direct_cues = np.roll(cues * ~is_filler, 1) * reachable
        direct_cues[self._addressees(clamped == 0)] = _ADDRESS
        extended_cues = np.zeros_like(direct_cues)
        same_shape = (gaps <= _HYPHEN) & (
            _coarsen_shapes(shapes) == np.roll(_coarsen_shapes(shapes), 1)
        )
        for _ in range(2):
            direct_cues = np.maximum(
                direct_cues, np.roll(direct_cues * is_filler, 1) * reachable
            )
        for _ in range(2):
            extended_cues = (
                np.roll(np.maximum(direct_cues * ~is_filler, extended_cues), 1)
                * same_shape
            )
        direct_cues = direct_cues * (cues == 0)
        extended_cues = extended_cues * (cues == 0)

        templates = [
            (0, 0, shapes),
            (direct_cues, 0, shapes * (direct_cues > 0)),
            (direct_cues, gaps * (direct_cues > 0), 0),
            (extended_cues, 0, shapes * (extended_cues > 0)),
        ]
        features = [
            ((template_id * _FILLER + np.int16(cue)) * len(_GAPS) + gap) * len(_SHAPES)
            + shape
            for template_id, (cue, gap, shape) in enumerate(templates, start=1)
        ]
        has_evidence = (direct_cues > 0) | (extended_cues > 0) | (clamped > 0)
        hubs, leaves = self._skip_edges(has_evidence, clamped)

        # A mention without evidence shares its hub's potentials and has none of its own. Otherwise
        # enough such mentions would outweigh any evidence.
        has_potentials = np.ones(len(shapes), bool)
        has_potentials[leaves] = has_evidence[leaves]
        chained = (gaps <= _HYPHEN) & has_potentials & np.roll(has_potentials, 1)
        return FactorGraph(
            np.where(has_potentials, features, NO_FEATURE),
            chained,
            hubs,
            leaves,
            clamped,
        )

    def _addressees(self, in_address: np.ndarray) -> list[int]:
        """Return start indices of title-case bigrams that occur in an address in the same text."""

        def find_bigrams(mask: np.ndarray) -> dict[int, tuple]:
            starts = np.flatnonzero(
                mask[:-1] & mask[1:] & (np.diff(self._text_of) == 0)
            )
            words = (
                self._lowered.take(starts + offset).to_pylist() for offset in (0, 1)
            )
            return dict(
                zip(starts.tolist(), zip(self._text_of[starts].tolist(), *words))
            )

        address_bigrams = set(find_bigrams(in_address).values())
        return [
            start
            for start, bigram in find_bigrams(self._shapes == _TITLE).items()
            if bigram in address_bigrams
        ]

    def _skip_edges(
        self, has_evidence: np.ndarray, clamped: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Link similar tokens within a text to the first one with contextual evidence.

        Capitalized words and codes are similar if they differ only in case or a trailing "s", and
        numbers if they share their last four digits. A star topology needs one edge per mention.
        """
        linkable = (
            (self._shapes != _LOWER) & (self._shapes != _SMALL_NUMBER) & (clamped != 0)
        )
        mentions = np.flatnonzero(linkable & (self._ends - self._starts > 1))
        stems = pc.replace_substring_regex(
            self._lowered.take(mentions), r"^\d*(\d{4})$|s$", r"\1"
        )
        keys = (
            self._text_of[mentions] << 32 | stems.dictionary_encode().indices.to_numpy()
        )
        hub_keys, first_indices = np.unique(
            keys[has_evidence[mentions]], return_index=True
        )
        has_hub = np.isin(keys, hub_keys)
        hubs = mentions[has_evidence[mentions]][first_indices][
            np.searchsorted(hub_keys, keys[has_hub])
        ]
        leaves = mentions[has_hub]
        return hubs[hubs != leaves], leaves[hubs != leaves]

    def _shapes_of(self, flags: np.ndarray) -> np.ndarray:
        sizes = self._ends - self._starts
        is_number = flags == _DIGIT
        is_code = flags == _DIGIT | _LETTER
        conditions = {
            _SMALL_NUMBER: is_number & (sizes < 4),
            _NUMBER: is_number & (sizes < 6),
            _LONG_NUMBER: is_number,
            _CODE: is_code & (sizes < 16),
            _LONG_CODE: is_code,
            _TITLE: pc.utf8_is_title(self._strings).to_numpy(zero_copy_only=False),
            _UPPER: pc.not_equal(self._strings, self._lowered).to_numpy(
                zero_copy_only=False
            ),
        }
        return np.select(list(conditions.values()), np.int8(list(conditions)), _LOWER)

    def _gaps_of(self, flags: np.ndarray) -> np.ndarray:
        """Classify the gap before each token."""
        conditions = {
            _BREAK: (np.diff(self._text_of, prepend=-1) > 0) | (flags >= _STOP),
            _ASSIGNMENT: flags >= _EQUALS,
            _DOT: flags >= _POINT,
            _HYPHEN: flags >= _DASH,
        }
        return np.select(list(conditions.values()), np.int8(list(conditions)), _SPACE)

    def _character_places(self, row: int) -> np.ndarray:
        """Return the byte offsets of a text's characters, and of its end, in the joined buffer."""
        data = np.frombuffer(f"{self._texts[row].as_py()}\n".encode(), np.uint8)
        return self._words.offsets[row] + np.flatnonzero(data & 0xC0 != 0x80)


def _coarsen_shapes(shapes: np.ndarray) -> np.ndarray:
    """Collapse numeric shapes of all lengths into ``_NUMBER``."""
    return np.where(
        (shapes >= _SMALL_NUMBER) & (shapes <= _LONG_NUMBER), _NUMBER, shapes
    )
