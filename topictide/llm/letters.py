"""Letter-only text normalization for the classifiers."""

from __future__ import annotations

import sys
import unicodedata

import numpy as np

from topictide.llm.hashing import code_points

SPACE = ord(" ")


class LetterNormalizer:
    """Lowercases letters, preserves combining marks, and replaces other characters with spaces."""

    def __init__(self) -> None:
        """Allocate the lookup table, which is populated lazily as new characters are seen."""
        self._folded = np.zeros(sys.maxunicode + 1, np.uint32)

    def points(self, text: str) -> np.ndarray:
        """Return the normalized code points of a text."""
        codes = code_points(text)
        normalized = self._folded.take(codes)
        if normalized.all():
            return normalized
        for code in np.unique(codes[normalized == 0]).tolist():
            is_letter_or_mark = unicodedata.category(chr(code))[0] in "LM"
            self._folded[code] = (
                ord(chr(code).lower()[0]) if is_letter_or_mark else SPACE
            )
        return self._folded.take(codes)

    def text(self, text: str) -> str:
        """Return the normalized text."""
        return self.points(text).tobytes().decode("utf-32-le")
