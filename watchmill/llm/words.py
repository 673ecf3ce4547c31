"""Word tokenization, script detection and character n-gram hashing for batches of texts."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Unicode blocks of widely used scripts, as inclusive ranges. Letters from all other blocks share one fallback script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0030, 0x02FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [
        (0x3005, 0x3007),
        (0x3400, 0x4DBF),
        (0x4E00, 0x9FFF),
        (0xF900, 0xFAFF),
        (0x20000, 0x3FFFF),
    ],
}
SCRIPT_COUNT = len(SCRIPT_RANGES) + 2

# Combining diacritical marks are shared by all scripts and inherit the script of the preceding letter.
_ACCENTS = slice(0x0300, 0x0370)
_INHERITED = SCRIPT_COUNT
_LETTERS_END = 0x40000
_MARKS_END = 0x20000
_SCRIPT_SHIFT = 24
_CODE_MASK = (1 << _SCRIPT_SHIFT) - 1
_MAX_NGRAM_LENGTH = 8
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TokenizedBatch:
    """A batch of concatenated texts. ``starts`` and ``ends`` are word offsets into ``letters``, which is 0 outside words."""

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    first_words: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first_words)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def scripts(self) -> np.ndarray:
        """The script ID of each word, always less than ``SCRIPT_COUNT``."""
        return self.letters[self.starts] >> _SCRIPT_SHIFT

    def grams(self, lengths: Sequence[int]) -> list[np.ndarray]:
        """For each length, return an array with one 32-bit n-gram hash per letter and 0 outside words.

        A letter's n-gram starts one position before it and is truncated at the separator after its word.
        """
        size = len(self.letters) - _MAX_NGRAM_LENGTH
        in_word = self.letters != 0
        hashes = np.zeros_like(self.letters)
        running_hashes = hashes[1 : size + 1]
        is_active = in_word[1 : size + 1].copy()
        ngram_hashes = []
        for offset in range(max(lengths)):
            running_hashes += self.letters[offset : offset + size] * is_active
            running_hashes *= _MULTIPLIER
            if offset:
                is_active &= in_word[offset : offset + size]
            if offset + 1 in lengths:
                ngram_hashes.append(hashes.copy())
        return ngram_hashes

    def per_word(self, values: np.ndarray) -> np.ndarray:
        """Sum per-position ``values`` over each word. Values must be 0 outside words."""
        return np.add.reduceat(values, self.starts, dtype=values.dtype)


class WordTokenizer:
    """Splits text into lowercase words, defined as runs of letters and combining marks in a single script."""

    def __init__(self, with_digits: bool = False):
        code_points = np.arange(_LETTERS_END, dtype=np.uint32)
        self._is_letter = np.strings.isalpha(code_points.view("U1"))
        is_word_char = self._is_letter.copy()
        non_letters = np.flatnonzero(~is_word_char[:_MARKS_END]).tolist()
        is_word_char[
            [
                code
                for code in non_letters
                if unicodedata.category(chr(code)) in ("Mn", "Mc")
            ]
        ] = True
        is_word_char[ord("0") : ord("9") + 1] = with_digits
        for code in np.flatnonzero(np.strings.isupper(code_points.view("U1"))).tolist():
            code_points[code] = ord(chr(code).lower()[0])
        scripts = np.full(_LETTERS_END, SCRIPT_COUNT - 1, np.uint32)
        for script, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
            for first, last in ranges:
                scripts[first : last + 1] = script
        scripts[_ACCENTS] = _INHERITED
        self._letters = (scripts << _SCRIPT_SHIFT | code_points) * is_word_char

    def split(self, texts: Sequence[str]) -> TokenizedBatch:
        """Tokenize ``texts`` into a single batch of words."""
        joined = " ".join(["", *texts, " " * _MAX_NGRAM_LENGTH])
        letters = self._letters.take(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32), mode="clip"
        )
        scripts = letters >> _SCRIPT_SHIFT
        accent_indices = np.flatnonzero(scripts == _INHERITED)
        base_char_indices = np.maximum.accumulate(
            (accent_indices - 1) * (scripts[accent_indices - 1] != _INHERITED)
        )
        scripts[accent_indices] = scripts[base_char_indices]
        letters[accent_indices] *= scripts[accent_indices] != 0
        boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
        starts = boundaries[scripts[boundaries] != 0]
        ends = boundaries[scripts[boundaries - 1] != 0]
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        return TokenizedBatch(
            letters,
            starts,
            ends,
            text_starts[:-1],
            np.searchsorted(starts, text_starts),
        )

    def has_letter(self, words: TokenizedBatch) -> np.ndarray:
        """Return whether each text contains at least one letter, not counting combining marks or digits."""
        is_letter = self._is_letter.take(words.letters & _CODE_MASK)
        return np.logical_or.reduceat(is_letter, words.text_starts)
