"""Pre-tokenize text into pieces. BPE merges never cross piece boundaries."""

import re
import sys

import numpy as np
import regex
from tokenizers import Regex, normalizers

# Byte-level BPE split pattern: contractions, letters, numbers, other symbols, whitespace.
_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHARACTER_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}

# One- and two-byte UTF-8 characters plus general punctuation, which cover most alphabetic text.
_COMMON_CHARACTERS = "".join(map(chr, [*range(0x800), *range(0x2000, 0x2100)]))


class PreTokenizer:
    """Regex pre-tokenizer that classifies letters and numbers the same way as ``tokenizers``.

    Characters added to Unicode after that library was built are treated as symbols. Text with only
    common characters takes an equivalent fast path through Python's built-in ``re`` engine.
    """

    def __init__(self) -> None:
        self._as_signs = dict.fromkeys(
            map(ord, _find_unsupported_characters()), "\N{REPLACEMENT CHARACTER}"
        )
        common = _COMMON_CHARACTERS.translate(self._as_signs)
        char_classes = {
            name: "".join(regex.findall(pattern, common))
            for name, pattern in _CHARACTER_CLASSES.items()
        }
        self._for_common = re.compile(_PATTERN.format(**char_classes))
        self._uncommon = re.compile(f"[^{re.escape(_COMMON_CHARACTERS)}]")
        self._for_any = regex.compile(_PATTERN.format(**_CHARACTER_CLASSES))

    def split(self, text: str) -> list[str]:
        """Split text into pieces that concatenate back to the original."""
        if text.isascii() or not self._uncommon.search(text):
            return self._for_common.findall(text)
        matches = self._for_any.finditer(text.translate(self._as_signs))
        return [text[match.start() : match.end()] for match in matches]


def _find_unsupported_characters() -> str:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alphanumeric_pattern = r"[\p{L}\p{N}]+"
    alphanumeric_chars = "".join(regex.findall(alphanumeric_pattern, all_chars))
    return normalizers.Replace(Regex(alphanumeric_pattern), "").normalize_str(
        alphanumeric_chars
    )
