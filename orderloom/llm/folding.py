"""Character folding for obfuscated text: homoglyphs, leetspeak and invisible characters."""

import unicodedata
from collections.abc import Sequence

import numpy as np

from orderloom.llm.batches import sizes_to_offsets, concat_ranges

# The Cyrillic, Greek and Latin homoglyphs of each Latin letter. Lowercase "l" resembles uppercase
# "I", and "1" can replace either, so all three fold to the same letter.
HOMOGLYPHS = {
    "a": "АаΑαɑ",
    "b": "ВвЬьΒβ",
    "c": "Ссϲ",
    "d": "ԁ",
    "e": "ЕеΕε",
    "g": "ɡ",
    "h": "НнһΗη",
    "i": "ІіΙιıӏLl",
    "j": "Јј",
    "k": "КкΚκ",
    "m": "МмΜ",
    "n": "Ν",
    "o": "ОоΟο",
    "p": "РрΡρ",
    "q": "ԛ",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "ХхΧχ",
    "y": "УуΥ",
    "z": "Ζ",
}

# Leetspeak substitutions, applied only when the digit or symbol is part of a word.
LEET_DIGITS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
LEET_SYMBOLS = {"@": "a", "$": "s", "!": "i", "|": "i"}

_INVISIBLE = 0
_BREAK = ord("\n")
_SPACE = ord(" ")
_LETTER, _DIGIT, _SYMBOL = 1, 2, 3

# Code points beyond the first two Unicode planes are ideographs or unassigned, and are not folded.
_CODE_POINT_LIMIT = 0x20000


class TextFolder:
    """Normalizes texts to lowercase words separated by single spaces, one line per text."""

    def __init__(self):
        to_latin = {
            glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
        }
        folded = [
            _fold_character(chr(code), to_latin) for code in range(_CODE_POINT_LIMIT)
        ]
        base_chars = (unicodedata.normalize("NFD", char)[0] for char in folded)
        leet_table = str.maketrans(LEET_DIGITS | LEET_SYMBOLS)
        self._folded = _to_code_points("".join(folded))
        self._bare = _to_code_points(
            "".join(to_latin.get(char, char) for char in base_chars)
        )
        self._meant = _to_code_points(bytes(range(128)).decode().translate(leet_table))
        self._kinds = np.array(
            [_classify_character(chr(code)) for code in range(129)], np.uint8
        )

    def fold(self, texts: Sequence[str]) -> str:
        """Fold each text into one line with a space on both sides of every word, keeping accents.

        Digit runs adjacent to a letter are decoded as leetspeak. So are runs of one or two symbols
        inside a word or, for dollar signs, at its start or end. All other symbols and punctuation
        are treated as word separators.
        """
        lines = [f" {unicodedata.normalize('NFC', text)} \n" for text in texts]
        codes = _translate_codes(self._folded, _to_code_points("".join(lines)))
        codes[sizes_to_offsets([len(line) for line in lines])[1:] - 1] = _BREAK
        codes = codes[codes != _INVISIBLE]
        kinds = self._kinds.take(codes, mode="clip")

        starts, ends = _find_runs(kinds == _DIGIT)
        in_word = (kinds[starts - 1] == _LETTER) | (kinds[ends] == _LETTER)
        digit_indices = concat_ranges(starts[in_word], (ends - starts)[in_word])
        codes[digit_indices] = self._meant[codes[digit_indices]]

        starts, ends = _find_runs(kinds == _SYMBOL)
        before, after = (
            np.isin(kinds[side], (_LETTER, _DIGIT)) for side in (starts - 1, ends)
        )
        in_word = np.where(codes[starts] == ord("$"), before | after, before & after)
        is_leet = np.repeat(in_word & (ends - starts <= 2), ends - starts)
        symbol_indices = concat_ranges(starts, ends - starts)
        codes[symbol_indices] = np.where(
            is_leet, self._meant[codes[symbol_indices]], _SPACE
        )

        is_space = codes == _SPACE
        return _from_code_points(codes[~(is_space & np.roll(is_space, 1))])

    def without_accents(self, folded: str) -> str:
        """Strip accents from folded text, preserving character offsets."""
        return _from_code_points(_translate_codes(self._bare, _to_code_points(folded)))


def _fold_character(char: str, to_latin: dict[str, str]) -> str:
    category = unicodedata.category(char)
    if category == "Cf" or "\u0300" <= char <= "\u036f":
        return chr(_INVISIBLE)
    normalized = to_latin.get(char) or unicodedata.normalize("NFKC", char)
    if len(normalized) > 1:
        normalized = char
    if not (
        normalized.isalnum() or normalized in LEET_SYMBOLS or category.startswith("M")
    ):
        return " "
    return (
        to_latin.get(normalized)
        or to_latin.get(normalized.lower())
        or normalized.lower()[0]
    )


def _classify_character(char: str) -> int:
    if char in LEET_SYMBOLS:
        return _SYMBOL
    return _DIGIT if char.isdigit() else _LETTER * (char >= "a")


def _find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(mask, prepend=False))
    return edges[::2], edges[1::2]


def _translate_codes(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.where(codes < len(table), table.take(codes, mode="clip"), codes)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _from_code_points(codes: np.ndarray) -> str:
    return codes.tobytes().decode("utf-32-le")
