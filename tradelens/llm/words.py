"""Vectorized word boundary detection over a buffer of UTF-8 texts."""

from functools import cache

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

OTHER, LETTER, NUMBER, SPACE = range(4)

# Unicode has no letters, numbers or whitespace at or above this code point.
_CLASSIFIED_CODE_POINTS = 0x40000
_SURROGATES = range(0xD800, 0xE000)

# Contraction suffixes that byte-level tokenizers keep attached to the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


@cache
def character_classes() -> np.ndarray:
    """Build a lookup table of code point classes, using the same Unicode version as the ``tokenizers`` library."""
    characters = "".join(
        "\0" if code_point in _SURROGATES else chr(code_point)
        for code_point in range(_CLASSIFIED_CODE_POINTS)
    )
    char_classes = np.full(_CLASSIFIED_CODE_POINTS, OTHER, np.uint8)
    for char_class, pattern in (
        (LETTER, r"\P{L}+"),
        (NUMBER, r"\P{N}+"),
        (SPACE, r"\S+"),
    ):
        for _, (start, end) in Split(Regex(pattern), "removed").pre_tokenize_str(
            characters
        ):
            char_classes[start:end] = char_class
    return char_classes


def classify_bytes(data: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the UTF-8 character it belongs to."""
    padded = np.append(data, np.zeros(3, np.uint8))
    byte_classes = np.frombuffer(
        bytearray(padded).translate(char_classes[:256].tobytes()), np.uint8
    )
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    for width in (2, 3, 4):
        starts = lead_positions[widths == width]
        code_points = data[starts].astype(np.int64) & (0x7F >> width)
        for byte_index in range(1, width):
            code_points = (code_points << 6) | (padded[starts + byte_index] & 0x3F)
        byte_classes[starts[:, None] + np.arange(width)] = char_classes.take(
            code_points, mode="clip"
        )[:, None]
    return byte_classes[: len(data)]


def find_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of true values in ``mask`` within each text. Returns their starts, ends and per-text offsets."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return (
        starts,
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def split_on_whitespace(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each text on ASCII whitespace, returning word spans in the same format as ``find_runs``."""
    return find_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)


def pre_tokenize(
    data: np.ndarray, offsets: np.ndarray, char_classes: np.ndarray
) -> np.ndarray:
    """Return a mask of the bytes that start a byte-level pre-token, plus a sentinel for the end of the buffer.

    A pre-token is a contraction, a run of letters, numbers or other symbols with an optional leading space, or a run of
    whitespace. The last whitespace character before a word joins that word if it is a space, or else is split off.
    """
    byte_classes = classify_bytes(data, char_classes)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    is_whitespace_end = (
        (byte_classes[:-1] == SPACE)
        & (byte_classes[1:] != SPACE)
        & ~is_text_boundary[1:-1]
    )
    is_leading_space = is_whitespace_end & (data[:-1] == 0x20)
    is_start[1:-1] &= ~is_leading_space
    is_start[:-2] |= is_leading_space
    standalone_starts = np.flatnonzero(is_whitespace_end & ~is_leading_space)
    for _ in range(2):
        standalone_starts -= (data[standalone_starts] & 0xC0) == 0x80
    is_start[standalone_starts] = True

    after_apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1]) + 1
    for suffix in _CONTRACTIONS:
        matches = after_apostrophes
        for byte_index, letter in enumerate(suffix):
            matches = matches[~is_text_boundary[matches + byte_index]]
            matches = matches[data[matches + byte_index] == letter]
        is_start[matches], is_start[matches + len(suffix)] = False, True
    return is_start
