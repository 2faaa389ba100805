"""Flat array representations of text batches, for vectorized processing within a task."""

import unicodedata
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_SPACE = ord(" ")


class TokenizedWords(NamedTuple):
    """The words of a batch in order, each with its source text index and ``vocabulary`` index."""

    owners: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array


class NormalizedChars(NamedTuple):
    """The code points of a batch in order, each with its source text index and original offset."""

    points: np.ndarray
    owners: np.ndarray
    origins: np.ndarray


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split ``texts`` at text boundaries into slices of about ``slice_bytes`` each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        run_start_mask(sizes_to_offsets(sizes)[:-1] // slice_bytes)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), dtype=bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def split_words(texts: pa.Array) -> TokenizedWords:
    """Tokenize ``texts`` on ASCII whitespace. Null texts produce no words."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(tokens).filter(is_word)
    return TokenizedWords(
        text_indices.to_numpy(), words.indices.to_numpy(), words.dictionary
    )


def normalize_chars(texts: pa.Array, categories: str) -> NormalizedChars:
    """Lowercase the characters in the given Unicode categories and drop all others.

    Each run of dropped characters between two retained characters of a text becomes one space.
    """
    strings = texts.fill_null("").to_pylist()
    sizes = np.array([len(text) + 1 for text in strings], dtype=np.int64)
    code_points = np.frombuffer(
        " ".join([*strings, ""]).encode("utf-32-le"), dtype=np.uint32
    )

    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    lookup_table = np.full(code_points.max(initial=0) + 1, _SPACE, dtype=np.uint32)
    for code_point in distinct_code_points.tolist():
        if unicodedata.category(chr(code_point))[0] in categories:
            lookup_table[code_point] = ord(chr(code_point).lower()[0])
    code_points = lookup_table.take(code_points)

    is_non_space = code_points != _SPACE
    keep_mask = is_non_space.copy()
    keep_mask[1:] |= is_non_space[:-1]
    positions = np.flatnonzero(keep_mask)
    starts = sizes_to_offsets(sizes)
    counts = np.diff(np.searchsorted(positions, starts))
    # Strip the single trailing space that every non-empty normalized text has at this point.
    positions = np.delete(positions, np.cumsum(counts)[counts > 0] - 1)
    counts = np.maximum(counts - 1, 0)
    text_indices = np.repeat(np.arange(len(strings), dtype=np.int32), counts)
    return NormalizedChars(
        code_points.take(positions),
        text_indices,
        positions - np.repeat(starts[:-1], counts),
    )
