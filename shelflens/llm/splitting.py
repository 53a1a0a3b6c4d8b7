"""Pre-tokenization: split texts into the pieces within which byte-level BPE applies its merges.

With the default pattern, each piece boundary depends only on a few neighbouring characters. All boundaries in a
batch are therefore computed with vectorised operations, and the pieces are views into the text bytes.
"""

import sys
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex
from tokenizers.normalizers import Replace

from shelflens.llm.batches import (
    to_binary_array,
    as_bytes,
    to_list_array,
    lengths_to_offsets,
)

# GPT-2 pattern: contractions, then letters, digits or other symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_MARK, _LETTER, _DIGIT, _BLANK = range(4)
_SURROGATES = range(0xD800, 0xE000)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4")


def _character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Uses ``tokenizers`` because its Unicode version matches tiktoken's. Python's built-in tables classify fewer
    code points as letters, and those of ``regex`` classify more.
    """
    characters = (
        np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
        .tobytes()
        .decode("utf-32-le")
    )
    kinds = np.full(sys.maxunicode + 1, _MARK, dtype=np.uint8)
    for kind, negated_pattern in {
        _LETTER: r"\P{L}+",
        _DIGIT: r"\P{N}+",
        _BLANK: r"\S+",
    }.items():
        kinds[
            _code_points(Replace(Regex(negated_pattern), "").normalize_str(characters))
        ] = kind
    return kinds


def _piece_bounds(
    code_points: np.ndarray, kinds: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return the character offset of each :data:`SPLIT_PATTERN` match in concatenated texts, plus the end offset."""
    is_text_start = np.zeros(len(code_points) + 1, dtype=bool)
    is_text_start[text_offsets] = True
    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= kinds[1:] != kinds[:-1]

    # Split off the last whitespace character before non-whitespace. If it is a space, attach it to the next piece.
    is_whitespace = kinds == _BLANK
    is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    is_boundary[:-2] |= is_last_whitespace
    is_boundary[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_boundary[:-1] & (code_points == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], start=1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_boundary[matches + 1], is_boundary[matches + len(contraction)] = False, True
    return np.flatnonzero(is_boundary)


def _split_by_character_class(texts: pa.Array, kinds: np.ndarray) -> pa.ListArray:
    data = b"".join(as_bytes(texts))
    code_points = _code_points(data.decode())
    text_offsets = lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())
    piece_offsets = _piece_bounds(code_points, kinds.take(code_points), text_offsets)
    byte_offsets = np.flatnonzero(
        np.frombuffer(data + b"\0", dtype=np.uint8) >> 6 != 0b10
    )
    pieces = to_binary_array(byte_offsets[piece_offsets], pa.py_buffer(data)).view(
        pa.string()
    )
    return to_list_array(piece_offsets.searchsorted(text_offsets), pieces)


def _split_by_regex(
    texts: pa.Array, matches_in: Callable[[str], list[str]]
) -> pa.ListArray:
    return pa.array(
        [matches_in(text or "") for text in texts.to_pylist()], pa.list_(pa.string())
    )


def make_splitter(pattern: str = SPLIT_PATTERN) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that lists the pattern's matches for each text in an array. Null texts give empty lists."""
    if pattern == SPLIT_PATTERN:
        return partial(_split_by_character_class, kinds=_character_classes())
    compiled = regex.compile(pattern)
    if compiled.groups:
        raise ValueError("the split pattern must not have capturing groups")
    return partial(_split_by_regex, matches_in=compiled.findall)
