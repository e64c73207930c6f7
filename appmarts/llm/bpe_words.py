"""Pre-tokenization: split texts into the words that byte-level BPE encodes independently.

Custom patterns are matched one text at a time. The default pattern depends only on each character's
class and its neighbors, so splitting is vectorized over the whole batch, with no per-word copies.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from appmarts.llm.arrays import run_start_mask
from appmarts.llm.text_batches import concat_utf8

# The published split pattern for the 50k vocabularies, and the contraction suffixes it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

OTHER, LETTER, NUMBER, BLANK = range(4)
SURROGATES = slice(0xD800, 0xE000)


class WordSplitter:
    """Splits each text into a list of pattern matches as bytes, treating null as empty."""

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        self._classes = character_classes() if pattern == SPLIT_PATTERN else None

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._classes is None or len(texts) == 0:
            matches = [self._pattern.findall(text or "") for text in texts.to_pylist()]
            return pa.array(matches, pa.list_(pa.binary()))

        raw, text_offsets = concat_utf8(texts)
        chars = np.frombuffer(raw.decode().encode("utf-32-le"), "<u4")
        char_offsets = _char_offsets(raw)
        is_text_boundary = np.zeros(len(char_offsets), bool)
        is_text_boundary[np.searchsorted(char_offsets, text_offsets)] = True
        word_offsets = char_offsets[
            _find_word_boundaries(chars, self._classes[chars], is_text_boundary)
        ]
        return pa.ListArray.from_arrays(
            np.searchsorted(word_offsets, text_offsets),
            _split_at_offsets(raw, word_offsets),
        )


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Letters and digits are classified by Arrow, which follows Unicode 16 like tiktoken. The
    ``regex`` module uses a later version and would split differently around newer characters.
    """
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), SURROGATES)
    all_chars = code_points.tobytes().decode("utf-32-le")
    raw = all_chars.encode()
    chars = _split_at_offsets(raw, _char_offsets(raw)).view(pa.string())
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    classes[code_points[np.asarray(pc.utf8_is_alpha(chars))]] = LETTER
    classes[code_points[np.asarray(pc.utf8_is_numeric(chars))]] = NUMBER
    classes[[ord(char) for char in regex.findall(r"\s", all_chars)]] = BLANK
    return classes


def _char_offsets(raw: bytes) -> np.ndarray:
    """Return the byte offset of each UTF-8 character, followed by the end offset."""
    return np.flatnonzero((np.frombuffer(raw + b" ", np.uint8) & 0xC0) != 0x80)


def _split_at_offsets(raw: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(raw)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _find_word_boundaries(
    chars: np.ndarray, classes: np.ndarray, is_text_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of the word boundaries produced by ``SPLIT_PATTERN``.

    Like ``is_text_boundary``, the mask has length ``len(chars) + 1``.
    """
    is_word_boundary = is_text_boundary.copy()
    is_word_boundary[:-1] |= run_start_mask(classes)

    # Split off the last whitespace character before a word. If it is a space, it prefixes the word.
    is_whitespace = classes == BLANK
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
    )
    is_word_boundary[last_whitespace] = True
    is_word_boundary[last_whitespace + 1] = chars[last_whitespace] != ord(" ")

    apostrophes = np.flatnonzero(is_word_boundary[:-1] & (chars == ord("'")))
    for suffix in CONTRACTIONS:
        ends = apostrophes + 1
        for letter in suffix:
            ends = ends[~is_text_boundary[ends]]
            ends = ends[chars[ends] == ord(letter)] + 1
        is_word_boundary[ends - len(suffix)] = False
        is_word_boundary[ends] = True
    return is_word_boundary
